"""Counts of billions and very long strings, on values that the tests make up."""
import time
from math import comb

import pytest
from pyspark.sql import functions as F

from ordermill.llm.mixing import STEP, hypergeometric, permuted
from ordermill.llm.secrets import scan_secrets


def test_hypergeometric_draws(spark):
    draw = lambda u, total, good, draws: spark.range(1).select(hypergeometric(*[F.lit(x) for x in (u, total, good, draws)])).first()[0]
    # Half of eight billion blocks: near the mean, whatever the size.
    assert abs(draw(0.5, 8_000_000_000, 4_000_000_000, 4_000_000_000) - 2_000_000_000) < 100
    assert draw(0.99, 8_000_000_000, 4_000_000_000, 4_000_000_000) > 2_000_050_000
    chances = [comb(6, x) * comb(14, 5 - x) / comb(20, 5) for x in range(6)]
    for u in (0.01, 0.3, 0.5, 0.8, 0.999):
        assert draw(u, 20, 6, 5) == next(x for x in range(6) if sum(chances[:x + 1]) > u)


def test_permuted_blocks_are_distinct_and_fit(spark):
    blocks = 50_000_000_021
    places = [0, 1, 2, blocks // 2, blocks - 1]
    found = spark.createDataFrame([(p,) for p in places], "p long").select(permuted(F.col("p"), F.lit(blocks), F.lit(STEP))).collect()
    assert [r[0] for r in found] == [p * STEP % blocks for p in places]


def test_a_long_string_is_scanned_in_linear_time(spark):
    # Made-up strings: ordinary words beside a key, and one megabyte without a space.
    key = "q7Zx9KfP2vLm4TnR8sWb3Yc6"
    docs = [(i, f"some ordinary identifier_of_words here {i} " * 3) for i in range(30)] + [(100, f"see {key} here"), (101, "aGVsbG8gd29ybGQ" * 70_000)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    model = [2.0 if (chr(a).isdigit() != chr(b).isdigit()) or chr(a).isupper() != chr(b).isupper() else -1.0 for a in range(128) for b in range(128)]
    start = time.time()
    found = {r.doc_id: [(s.start, s.end) for s in r.secrets if s.kind == "random"] for r in scan_secrets(docs, model).collect()}
    assert found[100] == [(4, 4 + len(key))] and not any(found[i] for i in range(30))
    assert time.time() - start < 120
