"""Toxicity scores from confirmed toxic texts and unlabelled ones.

Nobody labels all harmless texts, so the classifier learns from positives and from
unlabelled texts, which hold positives too. The class prior corrects the risk: what the
unlabelled texts say about negatives is reduced by what the positives say, and a
negative estimate is not allowed to fall below zero, where it would reward overfitting.
The classifier is linear in which words a text holds, without punctuation, hashed to
buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .words import NOT_ALPHANUMERIC, word_hashes

BUCKETS = 1 << 18


def _text_buckets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct buckets of each text's words."""
    for _, hashes, counts in word_hashes(texts, NOT_ALPHANUMERIC):
        buckets = (hashes >> np.uint64(46)).astype(np.int32)
        for words in np.split(buckets, np.cumsum(counts)[:-1]):
            yield np.unique(words)


def collect_buckets(docs: DataFrame) -> list[np.ndarray]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([b.tobytes() for b in _text_buckets(batch.column("text"))], pa.binary())], ["words"])

    return [np.frombuffer(r["words"], np.int32) for r in docs.select("text").mapInArrow(run, "words binary").collect()]


def train(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, min_texts: int = 5, min_lift: float = 3.0, steps: int = 400,
          rate: float = 0.05, sparsity: float = 2e-4) -> tuple[np.ndarray, float]:
    """Weights per bucket and the intercept, by non-negative positive-unlabelled learning.

    Only buckets in ``min_texts`` positives or more, and ``min_lift`` times as common there
    as in unlabelled texts, get a weight, so rare words can't mark single texts. Every step follows the whole risk's gradient (Adam) and then
    draws all weights towards zero, where those of words that tell nothing stay.
    """
    weights = np.zeros(BUCKETS)
    if not positive or not unlabelled:
        return weights, -np.log(1 / max(min(prior, 0.5), 1e-6) - 1)
    texts = np.bincount(np.concatenate(positive), minlength=BUCKETS)
    others = np.bincount(np.concatenate(unlabelled), minlength=BUCKETS)
    used = np.flatnonzero((texts >= min_texts) & (texts / len(positive) >= min_lift * others / len(unlabelled)))
    column = np.full(BUCKETS, -1)
    column[used] = np.arange(len(used))

    def entries(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, int]:
        at = column[np.concatenate(rows)]
        row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        return row[at >= 0], at[at >= 0], len(rows)

    sides = entries(positive), entries(unlabelled)
    w, first, second = np.zeros(len(used) + 1), 0.0, 0.0
    w[-1] = np.log(prior / (1 - prior))

    def slopes(side: tuple, pull: np.ndarray) -> np.ndarray:
        row, at, n = side
        return np.append(np.bincount(at, pull[row], minlength=len(used)), pull.sum()) / n

    for step in range(1, steps + 1):
        p, u = (1 / (1 + np.exp(-np.clip(np.bincount(row, w[at], minlength=n) + w[-1], -30, 30))) for row, at, n in sides)
        # Logistic losses: -log p for a positive, -log(1 - p) for a negative.
        negative_risk = -np.log1p(-np.minimum(u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
        negative = slopes(sides[1], u) - prior * slopes(sides[0], p)
        slope = prior * slopes(sides[0], p - 1) + negative if negative_risk >= 0 else -negative
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        scale = rate / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        w -= scale * first / (1 - 0.9**step)
        w[:-1] = np.sign(w[:-1]) * np.maximum(np.abs(w[:-1]) - scale[:-1] * sparsity, 0)
    weights[used] = w[:-1]
    return weights, float(w[-1])


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column, max_positive: int = 4000, max_unlabelled: int = 12000) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text; other columns are ignored): score, from 0
    to 1, and predicted (1 from 0.5 on). Null and empty texts hold no word and get a score too.

    Labels (doc_id, toxic) of documents for which ``learn`` holds train the classifier, at
    most ``max_positive`` confirmed toxic texts; ``max_unlabelled`` of all those documents,
    toxic or not, serve as unlabelled. Both are taken in the order of a hash of their ids. The class prior is the toxic share of those labels.
    """
    known = labels.where(learn & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total, toxic = known.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    prior = min(max(toxic / max(total, 1), 1e-4), 0.5)

    ids = docs.where(learn).select("doc_id").join(known.where("toxic = 1"), "doc_id", "left")
    chosen = F.xxhash64("doc_id", F.lit("train"))
    first = (ids.where("toxic = 1").orderBy(chosen).limit(max_positive)
             .unionAll(ids.orderBy(F.xxhash64("doc_id", F.lit("any"))).limit(max_unlabelled).withColumn("toxic", F.lit(None))))
    # The samples' bounds are those of the broadcast.
    sample = docs.select("doc_id", "text").join(F.broadcast(first), "doc_id").select("text", "toxic").persist()
    weights, intercept = train(collect_buckets(sample.where("toxic = 1")), collect_buckets(sample.where("toxic is null")), prior)
    sample.unpersist()
    model = docs.sparkSession.sparkContext.broadcast((weights, intercept))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, intercept = model.value
        for batch in batches:
            scores = []
            for _, hashes, counts in word_hashes(batch.column("text"), NOT_ALPHANUMERIC):
                buckets = (hashes >> np.uint64(46)).astype(np.int64)
                text = np.repeat(np.arange(len(counts)), counts)
                held = weights[buckets] != 0
                held = np.unique(text[held] * BUCKETS + buckets[held])
                logit = np.bincount(held // BUCKETS, weights[held % BUCKETS], minlength=len(counts)) + intercept
                scores.append(1 / (1 + np.exp(-np.clip(logit, -700, 700))))
            score = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                             ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")
