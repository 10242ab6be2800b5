"""The trie of conversation prefixes against plain Python, on conversations that the tests make up."""
import hashlib
import random

import pytest

from ordermill.llm.prefix_trie import prefix_trie

COLUMNS = "conv_id long, turn long, role string, text string, key string, part string"  # key, part: names that the operator uses itself


def expected(conversations):
    """Every node by plain counting, from {conv_id: [(role, text), ...]}."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children = {p: [] for p in members}
    for p in members:
        if p:
            children[p[:-1]].append(p)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        leaves[p] = sum(leaves[c] for c in children[p]) or 1
        saved[p] = (len(members[p]) - 1) * (len(p[-1][1].encode()) if p else 0) + sum(saved[c] for c in children[p])
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, sorted(c for c in m if len(conversations[c]) == len(p)))).encode()).hexdigest())
                  for p, m in members.items())


def result(frame):
    rows = frame.collect()
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves,
                   r.saved_bytes, r.ends_sha256) for r in rows)


def rows_of(conversations):
    return [(c, i, *turn, "k", "p") for c, turns in conversations.items() for i, turn in enumerate(turns)]


@pytest.mark.parametrize("partitions", [1, 4, 23])
def test_equals_plain_counting(spark, partitions):
    choose = random.Random(partitions)
    words = ["yes", "no", "", "é" * 9, "a longer turn"]
    made_up = {c: [(choose.choice(["user", "bot"]), choose.choice(words[:2 + c % 4])) for _ in range(choose.randint(1, 7))] for c in range(300)}
    # Many copies of one conversation, beginnings of others, and one that is much longer.
    made_up |= {c: made_up[0][:] for c in range(300, 420)} | {c: made_up[c - 400][:2] for c in range(420, 480)}
    made_up[7] = made_up[7] + [("user", str(i)) for i in range(500)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        turns = spark.createDataFrame(rows_of(made_up), COLUMNS).repartition(3)
        empty = spark.createDataFrame([(c,) for c in (5, 900, 901, None)], "conv_id long")
        assert result(prefix_trie(turns, empty)) == expected(made_up | {900: [], 901: []})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_odd_rows(spark):
    rows = [(1, None, "user", "first", "", ""), (1, 0, None, None, "", ""), (1, 2, "a", "b", "", ""), (1, 2, "a", "b", "", ""),
            (2, -5, "user", "first", "", ""), (None, 0, "user", "first", "", ""), (3, 0, "us", "erfirst", "", "")]
    found = result(prefix_trie(spark.createDataFrame(rows, COLUMNS)))
    assert found == expected({1: [("user", "first"), ("", ""), ("a", "b"), ("a", "b")], 2: [("user", "first")], 3: [("us", "erfirst")]})


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], COLUMNS)).count() == 0
    assert prefix_trie(spark.createDataFrame([(None, 0, "user", "x", "", "")], COLUMNS)).count() == 0
