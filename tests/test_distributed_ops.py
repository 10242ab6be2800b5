"""Distributed rank and percentile operators against brute force."""
import math
import random

from ordermill.operators.quantiles import nearest_rank
from ordermill.operators.ranking import global_rank


def test_nearest_rank_percentiles(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "b", None]), rng.randint(0, 50)) for _ in range(3000)] + [("c", 5), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    qs = {"p50": 0.5, "p95": 0.95, "p07": 0.07}
    got = {r.g: (r.p50, r.p95, r.p07) for r in nearest_rank(df, ["g"], "v", qs).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        vs = sorted(v for k, v in rows if k == g and v is not None)
        if vs:
            want[g] = tuple(vs[math.ceil(q * len(vs)) - 1] for q in qs.values())
    assert got == want


def test_global_rank_dense_and_gaps(spark):
    rng = random.Random(2)
    rows = [(i, rng.randint(0, 30)) for i in range(500)] + [(999, None)]
    df = spark.createDataFrame(rows, "id int, v int")
    values = [v for _, v in rows if v is not None]
    dense = {r.id: r.rank for r in global_rank(df, "v", dense=True, ranges=5).collect()}
    gaps = {r.id: r.rank for r in global_rank(df, "v", dense=False, ranges=5).collect()}
    distinct = sorted(set(values), reverse=True)
    for i, v in rows:
        if v is None:
            assert dense[i] is None and gaps[i] is None
        else:
            assert dense[i] == distinct.index(v) + 1
            assert gaps[i] == sum(1 for x in values if x > v) + 1
