"""Accepting or rejecting URLs: listed rules first, two character models for the rest.

The models are Markov chains of variable order over the characters of accepted and of
rejected URLs: each order's estimate is smoothed by the next lower one's, and counts for
more the more often its context was seen. A URL is rejected if its log-likelihood under
the rejected model exceeds that under the accepted one by more than a calibrated amount
per character.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Letters in either case, one symbol for all digits, these marks, and one for any other character and the ends.
MARKS = "/.-_?=&#%:+~"
SYMBOLS, ORDER = 26 + 1 + len(MARKS) + 1, 3
_CODE = np.full(256, SYMBOLS - 1, np.int64)
for _i in range(26):
    _CODE[[65 + _i, 97 + _i]] = _i
_CODE[48:58] = 26
for _i, _c in enumerate(MARKS):
    _CODE[ord(_c)] = 27 + _i


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, its A-Z in lower case, and the path of a URL; empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest of ``rules`` (verdict, host and path start) that fits, and its verdict.
    A rule fits its host and all hosts below it."""
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for kind, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = text.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit("." + name))) & F.startswith(path, F.lit(slash + start))
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(kind)).otherwise(verdict)
    return rule, verdict


def _contexts(urls: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all runs of ORDER + 1 symbols, and how many each URL has. Every URL stands
    between end symbols."""
    ends = bytes(ORDER)
    texts = [ends + u.partition("://")[2].encode() + ends[:1] for u in urls.fillna("")]
    symbols = _CODE[np.frombuffer(b"".join(texts), np.uint8)]
    codes = np.zeros(max(0, len(symbols) - ORDER), np.int64)
    for k in range(ORDER + 1):
        codes = codes * SYMBOLS + symbols[k:len(symbols) - ORDER + k]
    counts = np.array([len(t) - ORDER for t in texts], np.int64)
    own = np.ones(len(symbols), bool)
    begins = np.cumsum([0, *map(len, texts[:-1])])
    for k in range(ORDER):  # runs that reach into the next URL
        own[begins[1:] - 1 - k] = False
    return codes[own[:len(codes)]], counts


def count_runs(urls: DataFrame) -> DataFrame:
    """(verdict, code, times) of all symbol runs in ``urls`` (url, verdict)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for verdict, group in batch.groupby("verdict"):
                codes, times = np.unique(_contexts(group["url"])[0], return_counts=True)
                yield pd.DataFrame({"verdict": verdict, "code": codes, "times": times})

    return (urls.select("url", "verdict").mapInPandas(run, "verdict string, code long, times long")
            .groupBy("verdict", "code").agg(F.sum("times").alias("times")))


def log_likelihoods(counts: np.ndarray) -> np.ndarray:
    """Smoothed log-probabilities of a symbol after ORDER others, from their run counts."""
    p = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(ORDER + 1):
        seen = counts.reshape(-1, SYMBOLS ** order, SYMBOLS).sum(axis=0)
        kinds, total = (seen > 0).sum(axis=1, keepdims=True), seen.sum(axis=1, keepdims=True)
        # A context's rows repeat those of the context without its first symbol.
        lower = np.tile(p.reshape(-1, SYMBOLS), (len(seen) // (p.size // SYMBOLS), 1))
        p = (seen + (kinds + 1) * lower) / (total + kinds + 1)
    return np.log(p).ravel().astype(np.float32)


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]]) -> DataFrame:
    """One row per row of ``pages`` (page_id, url; other columns are ignored): host, path,
    rule (the longest that fits, or null) and verdict (the rule's, else the models').

    The models learn from all URLs that a rule decides, but for a fifth on which the
    border between the verdicts is set. Null and empty URLs, and all URLs without a rule
    if no rule decides any, are allowed.
    """
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = matching_rule(F.col("host"), F.col("path"), rules)
    ruled = parts.withColumn("rule", rule).withColumn("verdict", verdict)
    known = ruled.where("verdict is not null").withColumn("held", F.crc32("url") % 5 == 0)

    # At most SYMBOLS ** (ORDER + 1), 2.6 million, counts per verdict, however many URLs there are.
    counts = {v: np.zeros(SYMBOLS ** (ORDER + 1)) for v in ("allow", "block")}
    for name, rows in count_runs(known.where("not held")).toPandas().groupby("verdict"):
        counts[name][rows["code"].to_numpy()] = rows["times"].to_numpy()
    ratio = pages.sparkSession.sparkContext.broadcast(log_likelihoods(counts["block"]) - log_likelihoods(counts["allow"]))

    @F.pandas_udf("double")
    def per_character(urls: pd.Series) -> pd.Series:
        codes, sizes = _contexts(urls)
        sums = np.concatenate([[0.0], np.cumsum(ratio.value[codes], dtype=np.float64)])
        ends = np.cumsum(sizes)
        return pd.Series((sums[ends] - sums[ends - sizes]) / sizes)

    # The border that decides most of the held-out URLs rightly, from counts per hundredth.
    held = known.where("held").groupBy(F.round(per_character("url"), 2).alias("score")).agg(
        F.count_if(F.col("verdict") == "block").alias("block"), F.count_if(F.col("verdict") == "allow").alias("allow"))
    scores = held.toPandas().sort_values("score")
    border = 0.0
    if len(scores) and scores["block"].sum() and scores["allow"].sum():
        right = (scores["allow"] / scores["allow"].sum()).cumsum() - (scores["block"] / scores["block"].sum()).cumsum()
        border = float(scores["score"].iloc[int(right.to_numpy().argmax())]) + 0.005
    judged = F.when(per_character("url") > border, F.lit("block")).otherwise("allow")
    return (ruled.where("verdict is not null").select("page_id", "host", "path", "rule", "verdict")
            .unionAll(ruled.where("verdict is null").select("page_id", "host", "path", "rule", judged.alias("verdict"))))
