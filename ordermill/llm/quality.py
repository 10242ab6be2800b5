"""Quality rules: does a text look like writing in its language?

Two base rules come first: a minimum number of words, and a maximum share of words
that sit in repeated five-word runs. Then the shares of character classes and of the
language's commonest words in a document are compared with those of all documents
in that language by the Jensen-Shannon distance. Histograms of short texts are too
noisy to judge, so each comparison needs a minimum length.

Everything is built-in Spark expressions over one row per document.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage

WORD, SPACE = r"[^\x20\x09-\x0D]+", r"[\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]+"
# Letters by case, digits, white space, and the marks of ordinary writing; the rest is a class of its own.
CHARACTER_CLASSES = {"lower": r"\p{Ll}+", "upper": r"\p{Lu}+", "digit": r"\p{Nd}+", "space": SPACE,
                     "mark": r"[.,;:'\"?()\-]+"}
# The commonest words of each language.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "it", "for"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del"],
}
N_COMMON = 10


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), lambda x: use(x)), 1)


def _covered(windows: Column, width: int) -> Column:
    """How many words lie in windows whose hash occurs more than once."""
    def positions(ordered: Column) -> Column:
        same = lambda s, i: (F.coalesce(s.hash == F.get(ordered, i - 1).hash, F.lit(False))
                             | F.coalesce(s.hash == F.get(ordered, i + 1).hash, F.lit(False)))
        return F.array_sort(F.transform(F.filter(ordered, same), lambda s: s.at))

    def length(at: Column) -> Column:
        own = F.transform(at, lambda x, i: F.least(F.lit(width), F.coalesce(F.get(at, i + 1) - x, F.lit(width))))
        return F.aggregate(own, F.lit(0), lambda s, x: s + x)

    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return _let(ordered, lambda o: _let(positions(o), length))


def repeated_words(words: Column, width: int = 5) -> Column:
    """Words in ``width``-word windows found twice or more in the text, the first included.
    Windows are compared by a 64-bit hash."""
    # The last windows reach past the end; they hold nulls and are cut off.
    hashes = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, width)])),
                     F.lit(1), F.size(words) - width + 1)
    return F.when(F.size(words) <= width, F.lit(0)).otherwise(_let(hashes, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(_covered(h, width))))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return F.when(F.contains(text, F.lit("\n")), _let(
        F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)),
        lambda lines: F.size(lines) - F.size(F.array_distinct(lines)))).otherwise(F.lit(0))


def _characters(text: str, runs: str) -> Column:
    """How many characters of column ``text`` lie in runs matching ``runs``."""
    return (F.length(text) - F.length(F.regexp_replace(text, runs, ""))).cast("long")


def measure(docs: DataFrame) -> DataFrame:
    """Language and counts of each document. A null text is an empty one; a language
    without a list of common words is the language "" and has none."""
    lists = [(F.col("language") == lang, F.array(*map(F.lit, words))) for lang, words in COMMON_WORDS.items()]
    common = reduce(lambda c, x: c.when(*x), lists[1:], F.when(*lists[0]))
    text = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                        F.when(F.col("lang").isin(*COMMON_WORDS), F.col("lang")).otherwise("").alias("language"))
            .withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).withColumn("common", common)
            .withColumn("found", _let(F.col("common"), lambda c: F.filter("words", lambda w: F.array_contains(c, w))))
            # What small letters and spaces leave is short: the other classes are counted there.
            .withColumn("large", F.regexp_replace("text", CHARACTER_CLASSES["lower"], ""))
            .withColumn("rest", F.regexp_replace("large", SPACE, "")))
    classes = [_characters("rest", CHARACTER_CLASSES[c]).alias(f"c_{c}") for c in ("upper", "digit", "mark")]
    times = [F.coalesce(F.size("found") - F.size(F.array_remove("found", F.get("common", F.lit(i)))), F.lit(0)) for i in range(N_COMMON)]
    return text.select(
        "doc_id", "language", F.length("text").cast("long").alias("n_chars"), F.size("words").cast("long").alias("n_words"),
        _characters("rest", SYMBOL).alias("n_symbols"), repeated_lines(F.col("text")).cast("long").alias("n_dup_lines"),
        _let(F.col("words"), repeated_words).cast("long").alias("n_repeat_words"),
        (F.length("text") - F.length("large")).cast("long").alias("c_lower"),
        (F.length("large") - F.length("rest")).cast("long").alias("c_space"), *classes,
        *[n.cast("long").alias(f"w_{i}") for i, n in enumerate(times)])


def jensen_shannon(p: list[Column], q: list[Column]) -> Column:
    """Jensen-Shannon distance of two histograms of shares, 0 (equal) to 1 (disjoint)."""
    def term(x: Column, mean: Column) -> Column:
        return F.when(x > 0, x * F.log2(x / mean)).otherwise(0.0)

    divergence = reduce(add, [term(a, (a + b) / 2) + term(b, (a + b) / 2) for a, b in zip(p, q)]) / 2
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def judge_quality(docs: DataFrame, min_words: int = 10, max_repeated: float = 0.20, max_class_distance: float = 0.2,
                  max_word_distance: float = 0.27, min_chars: int = 60, min_common_words: int = 40) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, lang; other columns are ignored).

    Returns n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, the two
    distances from the language's documents, base_failed and kept. The character
    comparison needs ``min_chars`` characters and the one of common words
    ``min_common_words`` words and a language with a list; a comparison that can't be
    made is null and rejects nothing.
    """
    measured = cut_lineage(measure(docs))
    classes, common = [f"c_{name}" for name in CHARACTER_CLASSES], [f"w_{i}" for i in range(N_COMMON)]

    def shares(columns: list[str], whole: Column) -> list[Column]:
        each = [F.col(c) / whole for c in columns]
        return [*each, F.greatest(1 - reduce(add, each), F.lit(0.0))]

    by_class, by_word = shares(classes, F.greatest("n_chars", F.lit(1))), shares(common, F.greatest("n_words", F.lit(1)))
    # Every document that passes the base rules counts alike, so no long one sets the reference.
    base_failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    reference = measured.where(~base_failed).groupBy("language").agg(
        *[F.avg(x).alias(f"rc_{i}") for i, x in enumerate(by_class)], *[F.avg(x).alias(f"rw_{i}") for i, x in enumerate(by_word)])
    class_distance = F.when(F.col("n_chars") >= min_chars, jensen_shannon(
        by_class, [F.col(f"rc_{i}") for i in range(len(by_class))]))
    word_distance = F.when((F.col("n_words") >= min_common_words) & (F.col("language") != ""), jensen_shannon(
        by_word, [F.col(f"rw_{i}") for i in range(len(by_word))]))
    # At most one row per language with a list, and one for all others.
    return (measured.join(F.broadcast(reference), "language", "left")
            .select("doc_id", "n_words", (F.col("n_chars") - F.col("c_space")).alias("word_chars"), "n_symbols", "n_dup_lines",
                    "n_repeat_words", class_distance.alias("class_distance"), word_distance.alias("word_distance"),
                    base_failed.alias("base_failed"))
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("class_distance") <= max_class_distance, F.lit(True))
                        & F.coalesce(F.col("word_distance") <= max_word_distance, F.lit(True))))
