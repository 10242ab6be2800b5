"""Whitening of embeddings: their leading principal components, each scaled to unit variance.

The components are the right singular vectors of the centred vectors, found by block
Golub-Kahan-Lanczos bidiagonalisation. A step multiplies the rows by a few directions, V,
and the products, U, by the transposed rows again. U has a row per vector, so it is never
stored: it always equals the rows times a small matrix W, which is kept instead. Each step
is one pass that sends sums, not rows, to Spark's driver.

Entries are counted in steps of 1/256, so counts, sums and distances are exact whatever
the order of rows, and equal vectors weigh once when the components are fitted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

# Entries of more steps than this would overflow a vector's exact sum of squares.
LARGEST = 1 << 26
# A direction whose products are this much smaller than the largest ones holds nothing but rounding.
NOTHING = 1e-7


@dataclass
class Components:
    """``directions`` has one unit vector a column, by falling ``variances``; ``total`` is the variance of all dimensions."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total: float


def stepped(vectors: DataFrame, steps: int = 256) -> DataFrame:
    """Rows of ``vectors`` (vec_id, embedding) with x, the entries rounded down to 1/``steps``.

    Rows without a vector, or with an entry that is null, not finite or beyond ``LARGEST``
    steps, are left out. Vectors shorter than the longest one end in zeros.
    """
    fits = lambda c: c.isNotNull() & (F.abs(c) * steps <= LARGEST)
    rows = (vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
            .where(F.col("x").isNotNull() & F.forall("x", lambda c: F.coalesce(fits(c), F.lit(False))))
            .select("vec_id", F.transform("x", lambda c: F.floor(c * steps).cast("long")).alias("x")))
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    return rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    values = batch.column("x").flatten().to_numpy(zero_copy_only=False)
    return values.reshape(batch.num_rows, len(values) // batch.num_rows)


def _summed(rows: DataFrame, measure, kind: str) -> np.ndarray:
    """``measure`` of every batch's matrix, a flat array of fixed length, added up over all rows."""
    kinds = {"long": pa.int64(), "double": pa.float64()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(_matrix(batch))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total, kinds[kind])], ["at", "part"])

    parts = rows.select("x").mapInArrow(run, f"at long, part {kind}")
    exact = F.sum(F.col("part").cast("decimal(20,0)") if kind == "long" else F.col("part"))
    found = sorted(parts.groupBy("at").agg(exact).collect())
    return np.array([int(v) if kind == "long" else v for _, v in found], object if kind == "long" else float)


def _orthonormal(block: np.ndarray, basis: np.ndarray, least: float) -> np.ndarray:
    """Unit directions of the columns of ``block`` that ``basis`` lacks; columns below ``least`` are dropped."""
    for _ in range(2):
        block = block - basis @ (basis.T @ block)
        left, sizes, _ = np.linalg.svd(block, full_matrices=False)
        block = left[:, sizes > least]
        least = 0.5
    return block


def fit_components(distinct: DataFrame, components: int = 4, tolerance: float = 1e-13) -> Components | None:
    """The leading ``components`` of the rows x of ``distinct``, fewer if the vectors span fewer dimensions;
    None without vectors or entries.

    Steps go on until the residual of every component is below ``tolerance`` times the
    largest singular value, or all dimensions are used up. Directions are taken in blocks
    of as many vectors as there are components, so equal variances are all found.
    """
    count = distinct.count()
    if not count:
        return None
    sums = _summed(distinct, lambda x: x.sum(axis=0), "long")
    if not len(sums):
        return None
    mean, width = (sums / count).astype(float), len(sums)
    total = _summed(distinct, lambda x: ((x - mean)**2).sum(keepdims=True).ravel(), "double")[0] / count

    def products(w: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of u = Xw: Xᵀu, uᵀu, and its products with the columns of U found before."""
        def measure(x: np.ndarray) -> np.ndarray:
            x = x - mean
            u = x @ w
            return np.concatenate([(x.T @ u).ravel(), (u.T @ u).ravel(), ((x @ before).T @ u).ravel()])

        k = w.shape[1]
        flat = _summed(distinct, measure, "double")
        return flat[:width * k].reshape(width, k), flat[width * k:(width + k) * k].reshape(k, k), flat[(width + k) * k:].reshape(-1, k)

    size = min(components, width)
    none = np.zeros((width, 0))
    v = np.linalg.qr(np.random.Generator(np.random.PCG64(1)).standard_normal((width, size)))[0]
    basis, w_all, z_all = none, none, none  # V, W (U = XW) and Z = XᵀU
    joined = np.zeros((0, 0))  # B = UᵀXV
    while total > 0 and v.shape[1]:
        above = z_all.T @ v
        w = v - w_all @ above
        z, gram, again = products(w, w_all)
        above, w, z, gram = above + again, w - w_all @ again, z - z_all @ again, gram - again.T @ again
        sizes, turn = np.linalg.eigh(gram)
        largest = np.sqrt(max(sizes.max(), 0, np.linalg.norm(joined, 2)**2 if joined.size else 0))
        real = np.sqrt(np.maximum(sizes, 0)) > NOTHING * largest
        scale, turn = np.sqrt(sizes[real]), turn[:, real]
        basis, w_all, z_all = np.hstack([basis, v]), np.hstack([w_all, w @ turn / scale]), np.hstack([z_all, z @ turn / scale])
        joined = np.vstack([np.hstack([joined, above]), np.hstack([np.zeros((len(scale), joined.shape[1])), scale[:, None] * turn.T])])
        left, singular, right = np.linalg.svd(joined, full_matrices=False)
        rest = z_all - basis @ (basis.T @ z_all)
        residual = np.linalg.norm(rest @ left[:, :components], axis=0)
        if len(singular) >= size and residual.max() <= tolerance * singular[0]:
            break
        v = _orthonormal(rest[:, len(w_all.T) - len(scale):], basis, NOTHING * largest)
    if not joined.size:
        return Components(count, sums, none, np.zeros(0), total)
    real = singular[:components] > NOTHING * singular[0]
    directions = (basis @ right.T)[:, :components][:, real]
    return Components(count, sums, directions / np.linalg.norm(directions, axis=0), singular[:components][real]**2 / count, total)


def whiten(vectors: DataFrame, components: int = 4, steps: int = 256) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding; other columns are ignored) with its ``whitened``
    array: the vector, less the mean, along each leading component, in units of that component's deviation.

    Returned beside it: n (distinct vectors), deviation (decimal: the squared distance from the mean,
    in steps, times n²), explained (each component's share of all variance) and identity_error (how far
    the covariance of ``whitened`` over the distinct vectors is from the identity, at most). Rows that
    ``stepped`` leaves out are missing. Repeated rows are returned as often as they occur and count once
    in the fit. Where all vectors are equal there are no components, and the arrays are empty.
    """
    rows = cut_lineage(stepped(vectors, steps))
    distinct = cut_lineage(rows.select("x").distinct())
    fitted = fit_components(distinct, components)
    if fitted is None:  # no vectors, or none with entries
        return rows.select("vec_id", F.array().cast("array<double>").alias("whitened"), F.lit(distinct.count()).alias("n"),
                           F.lit(0).cast("decimal(38,0)").alias("deviation"), F.array().cast("array<double>").alias("explained"),
                           F.lit(0.0).alias("identity_error"))
    mean = (fitted.sums / fitted.count).astype(float)
    scaled = fitted.directions / np.sqrt(fitted.variances)
    reach = sum(map(abs, fitted.sums))

    def covariance(x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ scaled
        return np.concatenate([(y.T @ y).ravel(), y.sum(axis=0)])

    k = scaled.shape[1]
    error = 0.0
    if k:
        found = _summed(distinct, covariance, "double") / fitted.count
        error = float(np.abs(found[:k * k].reshape(k, k) - np.outer(found[k * k:], found[k * k:]) - np.eye(k)).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch)
                y = (x - mean) @ scaled
                # Plain integers hold the products unless entries are huge.
                kind = np.int64 if int(np.abs(x).max()) * reach < 1 << 62 else object
                along = x.astype(kind) @ fitted.sums.astype(kind)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.array(list(y), pa.list_(pa.float64())), pa.array((x * x).sum(axis=1)),
                     pa.array(list(map(str, along.tolist())))],
                    ["vec_id", "whitened", "squares", "along"])

    id_type = rows.schema["vec_id"].dataType.simpleString()
    exact = lambda c: F.col(c).cast("decimal(38,0)")
    n, whole = F.lit(fitted.count).cast("decimal(18,0)"), F.lit(str(sum(s * s for s in fitted.sums))).cast("decimal(38,0)")
    deviation = n * (n * exact("squares").cast("decimal(19,0)") - 2 * exact("along").cast("decimal(28,0)")) + whole
    explained = F.array(*[F.lit(float(e) / fitted.total) for e in fitted.variances]).cast("array<double>")
    return rows.mapInArrow(run, f"vec_id {id_type}, whitened array<double>, squares long, along string").select(
        "vec_id", "whitened", F.lit(fitted.count).cast("long").alias("n"), deviation.cast("decimal(38,0)").alias("deviation"),
        explained.alias("explained"), F.lit(error).alias("identity_error"))
