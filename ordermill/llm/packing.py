"""Packing tokenized documents into sequences of a fixed window with little padding.

A document longer than the window fills whole windows first. What remains of it is
shorter than the window, so all remainders together are described by one count per
length. A plan is made on these counts alone, whatever the number of documents: for
each window a bitset of reachable sums finds the set of remaining lengths that leaves
the least slack, walking back through the bitsets recovers it, and the same set is
used as often as the counts allow. The documents then find their places in the plan
by their rank among remainders of equal length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator
from struct import pack

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

# Words whose ids a worker process remembers, twice as many at most, and the longest of them: about 40 MB.
REMEMBERED_WORDS, LONGEST_WORD = 100_000, 40
# The first character after the Latin letters that most European languages use.
LATIN_END = 0x180
# Bytes of token ids that are handed on at a time.
IDS_AT_ONCE = 1 << 20
# Remainders that are ranked in one window.
PIECES_PER_WINDOW = 1000


class WordIds:
    """Token ids of texts as little-endian unsigned 32-bit integers, for tokenizers that
    never join text across a space: every part between spaces is encoded by itself, and
    those met again while another ``REMEMBERED_WORDS`` are stay remembered."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}
        self.ends = {end: self.of_piece(end) for end in ".,"}
        # How the model is given each Latin letter. Those below U+0180 are whole characters, whatever stands beside them.
        normal, pieces = self.tokenizer.normalizer.normalize_str, self.tokenizer.pre_tokenizer.pre_tokenize_str
        self.letters = {i: "".join(piece for piece, _ in pieces(normal(chr(i)))) for i in range(LATIN_END) if chr(i).isalpha()}

    def of_piece(self, piece: str) -> bytes:
        ids = [t.id for t in self.model.tokenize(piece)]
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, part: str) -> bytes:
        """Ids of one non-empty part between spaces."""
        # A plain word is one piece for the model itself, without the search for pieces.
        word, end = (part[:-1], self.ends[part[-1]]) if part[-1] in self.ends else (part, b"")
        if not word.isalpha() or not word.isascii() and (ord(max(word)) >= LATIN_END or "İ" in word):  # İ is two characters in lower case
            ids = self.tokenizer.encode(part, add_special_tokens=False).ids
            return pack(f"<{len(ids)}I", *ids)
        low = word.lower()
        ids = self.known.get(low) or self.older.get(low)  # often met before without the capital or the stop
        return (ids or self.of_piece(low if low.isascii() else word.translate(self.letters))) + end

    def __call__(self, text: str) -> bytes:
        known, out = self.known, []
        for part in text.replace("\n", " ").split(" "):
            ids = known.get(part)
            if ids is None:
                ids = self.older.get(part)
                if ids is None:
                    ids = self.encode(part) if part else b""
                if len(part) <= LONGEST_WORD:
                    if len(known) >= REMEMBERED_WORDS:
                        self.older, self.known = known, {}
                        known = self.known
                    known[part] = ids
            out.append(ids)
        return b"".join(out)


_loaded: dict[str, WordIds] = {}


def word_ids(tokenizer_file: str) -> WordIds:
    """The encoder of this process for a tokenizer file."""
    if tokenizer_file not in _loaded:
        _loaded[tokenizer_file] = WordIds(tokenizer_file)
    return _loaded[tokenizer_file]


def cut_documents(docs: DataFrame, tokenizer_file: str, window: int, end_id: int, with_ids: bool) -> DataFrame:
    """One row per piece of each document: whole windows, then what remains of it."""

    columns = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "doc_tokens": pa.int64(), "ids": pa.binary()}

    def rows_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), columns.values())], list(columns))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = word_ids(tokenizer_file), end_id.to_bytes(4, "little")
        for batch in batches:
            rows, size = [], 0
            # Texts are taken from the batch one by one, so only one is held beside it.
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                doc_id, ids = doc_id.as_py(), memoryview(encode(text.as_py() or "") + end)
                tokens = len(ids) // 4
                for start in range(0, tokens, window):
                    part = ids[4 * start: 4 * (start + window)]
                    rows.append((doc_id, start, len(part) // 4, zlib.crc32(part), tokens, bytes(part) if with_ids else None))
                    size += len(part)
                    if size >= IDS_AT_ONCE:
                        yield rows_of(rows)
                        rows, size = [], 0
            if rows:
                yield rows_of(rows)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary")


def fullest_window(counts: dict[int, int], window: int) -> dict[int, int]:
    """The multiset of lengths, {length: times}, with the largest sum up to ``window``
    among those that hold the longest length left.

    ``counts`` holds how many pieces of each length are left. Bit s of a bitset is set
    if some choice among the lengths so far sums to s.
    """
    first = max(counts)
    room = window - first
    reach, steps = 1, []
    every = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        if length > room:
            continue
        left, chunk = min(counts[length] - (length == first), room // length), 1
        while left > 0:  # 1, 2, 4, ... copies at a time reach every count up to the limit
            times = min(chunk, left)
            steps.append((length, times, reach))
            reach |= (reach << (length * times)) & every
            left, chunk = left - times, chunk * 2
        if reach >> room & 1:
            break
    at = reach.bit_length() - 1
    chosen = Counter({first: 1})
    for length, times, before in reversed(steps):
        if not before >> at & 1:
            chosen[length] += times
            at -= length * times
    return dict(chosen)


def plan_windows(counts: dict[int, int], window: int) -> list[tuple[dict[int, int], int]]:
    """Window contents and how many windows hold them, for all pieces of ``counts``."""
    left, plan = {k: v for k, v in counts.items() if v > 0}, []
    while left:
        chosen = fullest_window(left, window)
        times = min(left[length] // n for length, n in chosen.items())
        plan.append((chosen, times))
        for length, n in chosen.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
    return plan


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, window: int = 2048, end_id: int = 1,
                   with_ids: bool = False) -> DataFrame:
    """Where every piece of every document of ``docs`` (doc_id, text) goes.

    Returns doc_id, start, length, ids_crc32 (of the piece's little-endian unsigned
    32-bit ids), doc_tokens, sequence_id and offset, and with ``with_ids`` the ids
    themselves. A null or empty text is its end token alone. Rows that share a doc_id
    are packed each for itself. ``tokenizer_file`` is by default word_bpe_49k.json in
    the folder that TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = cut_lineage(cut_documents(docs, tokenizer_file, window, end_id, with_ids))
    rest = pieces.where(F.col("length") < window)
    # One count per length below the window.
    counts = {r["length"]: r["count"] for r in rest.groupBy("length").count().collect()}

    # The plan as ranges of ranks: of the pieces of one length, those from rank ``low`` up
    # to ``high`` go ``times`` by ``times`` into the windows from ``sequence`` on.
    ranges, used, sequence = [], Counter(), 0
    for chosen, windows in plan_windows(counts, window):
        offset = 0
        for length, times in chosen.items():
            ranges.append((length, used[length], used[length] + times * windows, times, sequence, offset))
            used[length] += times * windows
            offset += length * times
        sequence += windows
    schema = "_length long, low long, high long, times long, sequence long, first long"
    places = docs.sparkSession.createDataFrame(ranges, schema)

    # Ranks within a length: by window of pieces, then within it.
    windows = max(1, sum(counts.values()) // PIECES_PER_WINDOW)
    rest = rest.withColumn("_window", F.pmod(F.xxhash64("doc_id", "ids_crc32"), F.lit(windows)))
    before = Window.partitionBy("length").orderBy("_window").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rest.groupBy("length", "_window").count().withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0)))
    within = Window.partitionBy("length", "_window").orderBy("doc_id", "ids_crc32")
    ranked = (rest.withColumn("_rank", F.row_number().over(within) - 1).join(sizes.drop("count"), ["length", "_window"])
              .withColumn("_rank", F.col("_rank") + F.col("_before")))
    at = F.col("_rank") - F.col("low")
    packed = (ranked.join(F.broadcast(places), (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("low"))
                          & (F.col("_rank") < F.col("high")))
              .withColumn("sequence_id", F.col("sequence") + F.floor(at / F.col("times")))
              .withColumn("offset", F.col("first") + F.pmod(at, F.col("times")) * F.col("length")))
    whole = (pieces.where(F.col("length") == window)
             .withColumn("sequence_id", F.lit(sequence) + F.monotonically_increasing_id()).withColumn("offset", F.lit(0).cast("long")))
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids]
    return packed.select(*columns).unionAll(whole.select(*columns))
