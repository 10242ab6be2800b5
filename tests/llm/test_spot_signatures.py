"""Spot signatures on texts that the tests make up, against plain Python."""
import random
import re

import pytest
from pyspark.sql import functions as F

from ordermill.llm.quality import COMMON_WORDS
from ordermill.llm.spot_signatures import find_similar, fingerprints, likeness

COLUMNS = "doc_id long, text string, n int, signatures string"  # n, signatures: names that the operator uses itself
COMMON = {w for words in COMMON_WORDS.values() for w in words}


def chains(text):
    """What each signature stands for: an anchor and the two content words after it."""
    words = re.findall(r"[^\W_]+", (text or "").lower())
    content = [(w, words[i - 1] if i else "") for i, w in enumerate(words) if w not in COMMON]
    found = {(a, w, *[x for x, _ in content[i + 1:i + 2]]) for i, (w, a) in enumerate(content) if a in COMMON or a == ""}
    return found or ({tuple(words)} if words else set())


def made_up_texts(n):
    choose = random.Random(n)
    words = ["the", "of", "und", "la"] + ["".join(choose.choice("abcdefg") for _ in range(4)) for _ in range(300)]
    texts = [" ".join(choose.choice(words[:4] if choose.random() < 0.3 else words) for _ in range(choose.randint(1, 120))) for _ in range(n)]
    for i in range(0, n, 3):  # near copies
        parts = texts[i].split()
        parts[choose.randrange(len(parts))] = "changed"
        texts.append(" ".join(parts))
    return texts + [texts[0]] * 5 + [None, "", " \n", "!?", "The of", "the OF", "Étoile, the été; of Île", "word" * 5000, "the word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 0, "") for i, t in enumerate(made_up_texts(150))], COLUMNS)


def test_signatures_and_likeness(docs):
    rows = fingerprints(docs).collect()
    want = {r.doc_id: chains(r.text) for r in docs.collect()}
    assert all(len(r.signatures) == len(want[r.doc_id]) and len(r.fingerprint) == 8 * len(r.signatures) for r in rows)
    prints = fingerprints(docs)
    pairs = prints.alias("a").join(prints.alias("b"), F.col("a.doc_id") % 40 == F.col("b.doc_id") % 40)
    for a, b, near in pairs.select("a.doc_id", "b.doc_id", likeness(F.col("a.signatures"), F.col("b.signatures"))).collect():
        both = want[a] | want[b]
        assert near == pytest.approx(len(want[a] & want[b]) / len(both) if both else 1.0)


@pytest.mark.parametrize("least", [0.8, 0.5, 1.0])
def test_search_equals_comparing_all(docs, least):
    want = {r.doc_id: chains(r.text) for r in docs.collect()}
    prints = fingerprints(docs)
    found = find_similar(prints.where("doc_id % 4 = 0"), prints, least).collect()
    smallest = {}
    for d in sorted(want):
        smallest.setdefault(frozenset(want[d]), d)
    expected = {(q, g) for q in want if q % 4 == 0 for s, g in smallest.items()
                if want[q] and s and len(want[q] & s) >= least * len(want[q] | s) - 1e-9}
    assert {(r.query_id, r.group_id) for r in found} == expected and len(found) == len(expected)
    assert any(q != g for q, g in expected)


def test_no_documents(spark):
    prints = fingerprints(spark.createDataFrame([], COLUMNS))
    assert prints.count() == 0 and find_similar(prints, prints).count() == 0
