"""Finding credentials in text.

Three patterns find what has a known form: assignments to names such as ``password``,
access key ids and long hexadecimal strings. Credentials of no known form are found by
how their characters follow each other: two Markov models of character pairs, one of
random strings and one of ordinary words and identifiers, are trained from labelled
samples, and a long string more likely under the first is a finding.

Everything is built-in Spark expressions over one row per document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGNMENT = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
# A run shorter than its minimum can't hold a longer match, so the minimum stands in the pattern.
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"(?<![0-9a-f])[0-9a-f]{24,}"
STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}"
KINDS = ("assign", "access", "hex", "random")


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), lambda x: use(x)), 1)


def find_all(text: Column, kind: str, pattern: str, group: int = 0, keep=None) -> Column:
    """All matches of ``pattern`` as an array of (start, rank of the kind, end, kind), in
    code points, end exclusive. ``keep`` judges the text of ``group``.

    The texts between matches and the matches themselves add up to their positions.
    """
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")

    def place(parts: Column, gaps: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            part = F.get(parts, i)
            start = (state.at + F.length(F.get(gaps, i))).cast("int")
            end = (start + F.length(part.whole)).cast("int")
            span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"),
                                    F.lit(kind).alias("kind")))
            judged = F.lit(True) if keep is None else keep(part.group)
            return F.struct(end.alias("at"), F.when(judged, F.concat(state.spans, span)).otherwise(state.spans).alias("spans"))

        return F.aggregate(F.sequence(F.lit(0), F.size(parts) - 1), F.struct(F.lit(0).alias("at"), none.alias("spans")),
                           step, lambda s: s.spans)

    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(whole.alias("whole"), (F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole).alias("group"))
    return F.when(F.rlike(text, F.lit(pattern)), _let(
        parts, lambda p: _let(F.split(text, pattern, -1), lambda gaps: place(p, gaps)))).otherwise(none)


def labelled_samples(spark: SparkSession, docs: DataFrame, rows: int = 2000) -> DataFrame:
    """(text, random): about ``rows`` random strings of each usual alphabet, and the words
    of about ``rows`` documents, alone and joined to identifiers, known credentials left out."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    coded = F.base64(F.unhex(digest))
    random = spark.range(rows).select(F.explode(F.array(
        digest, F.substring(coded, 1, 40), F.translate(F.substring(coded, 1, 36), "+/=", "xYz"),
        F.upper(F.translate(F.substring(coded, 1, 30), "+/=", "XY7")))).alias("text"), F.lit(True).alias("random"))
    share = min(1.0, rows / max(1, docs.count()))
    known = "|".join((ASSIGNMENT, ACCESS_KEY, HEXADECIMAL))
    words = (docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
             .select(F.explode(F.regexp_extract_all(F.regexp_replace("text", known, " "), F.lit("[A-Za-z]{3,}"), F.lit(0))).alias("w")))
    low = F.lower("w")
    ordinary = words.select(F.explode(F.array(F.col("w"), F.concat_ws("_", low, low), F.concat_ws("-", low, low), F.upper("w"),
                                              F.concat(low, F.initcap("w")), F.concat_ws("/", low, F.lit("2024"), F.lit("10"), low)))
                            .alias("text"), F.lit(False).alias("random"))
    return random.unionAll(ordinary)


def character_model(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random to ordinary, of every pair of ASCII characters, at
    128 times the first one's code plus the second's. Pairs are counted in Spark; at most
    128 x 128 counts per label reach the driver, however many samples there are."""
    pairs = samples.where(F.length("text") > 1).select(
        "random", F.explode(F.transform(F.sequence(F.lit(1), F.length("text") - 1),
                                        lambda i: F.ascii(F.substr("text", i, F.lit(1))) * 128 + F.ascii(F.substr("text", i + 1, F.lit(1))))).alias("pair"))
    counts = {(r["random"], r["pair"]): r["count"] for r in pairs.where("pair < 16384").groupBy("random", "pair").count().collect()}

    def log_probabilities(random: bool) -> list[float]:
        out = []
        for first in range(128):
            row = [counts.get((random, first * 128 + second), 0) + 0.1 for second in range(128)]
            whole = math.log(sum(row))
            out += [math.log(x) - whole for x in row]
        return out

    return [a - b for a, b in zip(log_probabilities(True), log_probabilities(False))]


def randomness(text: Column, model: list[float]) -> Column:
    """Mean log-likelihood ratio of the text's character pairs."""
    table = F.split(F.lit(",".join(f"{x:.6g}" for x in model)), ",").cast("array<double>")
    # One pass that remembers the character before: looking each one up in the text would take ever longer.
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(-1).alias("before"))
    total = F.aggregate(F.transform(F.split(text, ""), F.ascii), start, lambda s, code: F.struct(
        (s.sum + F.when(s.before < 0, 0.0).otherwise(F.get(table, s.before * 128 + code))).alias("sum"), code.alias("before")),
        lambda s: s.sum)
    return total / (F.length(text) - 1)


def scan_secrets(docs: DataFrame, model: list[float] | None = None, min_length: int = 20, min_ratio: float = 0.5) -> DataFrame:
    """``docs`` with ``secrets``: per document all spans of known form, and those of strings of
    ``min_length`` characters whose mean log-likelihood ratio exceeds ``min_ratio`` and that
    don't overlap them, ordered by start, then kind. A null text has none.

    Without ``model``, one is trained from ``labelled_samples`` of ``docs``.
    """
    if model is None:
        model = character_model(labelled_samples(docs.sparkSession, docs.select("doc_id", "text")))
    text = F.coalesce("text", F.lit(""))
    known = F.concat(find_all(text, "assign", ASSIGNMENT, 2, lambda x: F.length(x) >= 6),
                     find_all(text, "access", ACCESS_KEY), find_all(text, "hex", HEXADECIMAL))
    strings = find_all(text, "random", STRING % min_length, 0, lambda x: randomness(x, model) > min_ratio)
    return (docs.withColumn("_known", known).withColumn("_strings", strings)
            .withColumn("secrets", F.array_sort(F.concat("_known", F.filter(
                "_strings", lambda x: ~F.exists("_known", lambda k: (k.start < x.end) & (x.start < k.end))))))
            .drop("_known", "_strings"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def redact(text: Column, spans: Column, mark: str = "[removed]") -> Column:
    """``text`` with ``mark`` in place of every span; overlapping spans share one."""
    def step(state: Column, s: Column) -> Column:
        between = F.substr(text, state.at + 1, F.greatest(s.start - state.at, F.lit(0)))
        out = F.when(s.start >= state.at, F.concat(state.out, between, F.lit(mark))).otherwise(state.out)
        return F.struct(out.alias("out"), F.greatest(state.at, s.end).alias("at"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        spans, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), step,
        lambda s: F.concat(s.out, F.substr(text, s.at + 1, F.length(text)))))
