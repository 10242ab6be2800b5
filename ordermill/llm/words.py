"""Word hashes of whole Arrow batches of texts, computed with numpy inside Spark tasks.

A word is a run of characters other than the six ASCII white-space characters; A-Z
count as a-z. Words get 64-bit hashes straight from the batch's UTF-8 bytes, so no
Python string is made per text or word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text hashed at a time; a longer text is hashed alone.
CHUNK = 1 << 20

_rng = np.random.Generator(np.random.PCG64(20_240_229))
_BYTE = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
# Separators that leave only letters, digits and characters beyond ASCII in words.
NOT_ALPHANUMERIC = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def scramble(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every bit over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power_tables(size: int) -> list[np.ndarray]:
    if len(_powers[0]) < size:
        for i, base in enumerate((_BASE, _INVERSE)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[i] = np.multiply.accumulate(factors)
    return _powers


def _chunk_words(data: np.ndarray, bounds: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hashes of all words in ``data``, the number of words of each text, and each word's start and end."""
    space = separators[data]
    border = np.zeros(len(data) + 1, bool)
    border[bounds] = True
    before, after = border[:-1].copy(), border[1:].copy()
    before[1:] |= space[:-1]
    after[:-1] |= space[1:]
    starts, ends = np.flatnonzero(before & ~space), np.flatnonzero(after & ~space) + 1
    power, inverse = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[_LOWER[data]] * power[:len(data)], out=sums[1:])
    hashes = scramble((sums[ends] - sums[starts]) * inverse[starts])
    return hashes, np.diff(np.searchsorted(starts, bounds)), starts, ends


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts and where each begins; nulls are empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), offsets


def _chunks(offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    first, n = 0, len(offsets) - 1
    while first < n:
        last = min(n, max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK, "right")) - 1))
        yield first, last
        first = last


def word_hashes(texts: pa.Array, separators: np.ndarray = _SPACE) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, hashes of all words, words per text) for runs of texts.
    Nulls have no words."""
    data, offsets = _bytes(texts)
    for first, last in _chunks(offsets):
        hashes, counts, _, _ = _chunk_words(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], separators)
        yield first, hashes, counts


def distinct_words(texts: pa.Array, counted: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """All distinct words of ``texts``, and how often each is in those that are ``counted``."""
    data, offsets = _bytes(texts)
    parts = [(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)]
    for first, last in _chunks(offsets):
        hashes, counts, starts, ends = _chunk_words(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], _SPACE)
        own, at, word = np.unique(hashes, return_index=True, return_inverse=True)
        times = np.bincount(word, np.repeat(counted[first:last], counts), minlength=len(own)).astype(np.int64)
        parts.append((own, times, starts[at] + offsets[first], ends[at] + offsets[first]))
    hashes, times, starts, ends = (np.concatenate(x) for x in zip(*parts))
    own, at, word = np.unique(hashes, return_index=True, return_inverse=True)
    low = _LOWER[data].tobytes()
    return [low[i:j] for i, j in zip(starts[at].tolist(), ends[at].tolist())], np.bincount(word, times, minlength=len(own)).astype(np.int64)


_ORDER = _rng.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)


def shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """63-bit hashes of all runs of ``width`` words, as signed integers; of fewer words, of all as one."""
    if not len(hashes):
        return np.zeros(0, np.int64)
    width = min(width, len(hashes))
    total = np.full(len(hashes) - width + 1, width, np.uint64)
    for k in range(width):
        total += hashes[k:len(hashes) - width + 1 + k] * _ORDER[k]
    return (scramble(total) >> np.uint64(1)).astype(np.int64)
