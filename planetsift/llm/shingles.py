"""Hashes of words and word shingles for whole columns of text at a time.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.  A
word's hash is a sum over its bytes of a random value per byte times a power per
place, taken from running sums, so a few numpy steps hash all texts together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BYTES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_BYTES[65:91] = _BYTES[97:123]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ROOT = 0x9E3779B97F4A7C15
_INVERSE = pow(_ROOT, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    if base not in _POWERS or len(_POWERS[base]) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps)
    return _POWERS[base]


def scrambled(x: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and where each begins; null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Chunks of whole texts: the number of the first, the hashes of all words in
    the chunk, and where each text's words begin, with the end."""
    data, offsets = text_bytes(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, "right")) - 1)
        part, begins = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        word = np.zeros(len(part) + 1, bool)
        np.logical_not(_IS_SPACE[part], out=word[:-1])
        edge = np.zeros(len(part) + 1, bool)
        edge[begins] = True
        before = np.concatenate([[False], word[:-1]])
        starts = np.flatnonzero(word & (~before | edge))
        ends = np.flatnonzero(before & (~word | edge))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTES[part] * _powers(_ROOT, len(part))[: len(part)], out=sums[1:])
        hashes = scrambled((sums[ends] - sums[starts]) * _powers(_INVERSE, len(part) + 1)[starts])
        yield first, hashes, np.searchsorted(starts, begins)
        first = last


def shingle_sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``k``-word shingles; fewer
    words form one shingle, no words an empty set."""
    factors = _powers(_ROOT, k)[:k] * np.uint64(0x2545F4914F6CDD1D)
    for _, words, begins in word_hashes(texts):
        joined = np.zeros(max(0, len(words) - k + 1), np.uint64)
        for i in range(k):
            joined += words[i : i + len(joined)] * factors[i]
        joined = scrambled(joined)
        for a, b in zip(begins[:-1].tolist(), begins[1:].tolist()):
            if b - a >= k:
                s = np.sort(joined[a : b - k + 1])
                yield s[np.concatenate([[True], s[1:] != s[:-1]])]
            elif b > a:
                yield scrambled((words[a:b] * factors[: b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield words[:0]
