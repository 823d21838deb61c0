"""Canonical Huffman codes of limited length for token ids.

A code is fixed by the length of each id's code word alone: words of one length
follow each other by id.  Texts are packed from a byte border each, with a mark, the
number of bits, for every ``SPAN`` ids.  Marks say where each span begins, so that all
spans are decoded side by side: every step looks up the next bits of each span in
a table that gives the id and the length of its word.
"""

from __future__ import annotations

import numpy as np

SPAN = 64


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Length of each symbol's code word, at most ``limit``, with the fewest bits for
    ``counts`` (positive) in all.  Package-merge: every level pairs the cheapest items
    of the level below; a symbol gets a bit for each level that takes it."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.int64)
    order = np.argsort(counts, kind="stable")
    weights, pairs, leaves = counts[order].astype(np.int64), np.zeros(0, np.int64), []
    for _ in range(limit):
        items = np.concatenate([weights, pairs])
        rising = np.argsort(items, kind="stable")
        leaves.append(rising < n)
        pairs = items[rising][: len(items) // 2 * 2].reshape(-1, 2).sum(1)
    lengths, taken = np.zeros(n, np.int64), 2 * n - 2
    for leaf in reversed(leaves):
        symbols = int(leaf[:taken].sum())
        lengths[:symbols] += 1
        taken = 2 * (taken - symbols)
    out = np.empty(n, np.int64)
    out[order] = lengths
    return out


class Code:
    """Packs and unpacks ids; ``ids`` (ascending) have code words of ``lengths`` bits."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        self.limit = int(lengths.max(initial=1))
        order = np.argsort(lengths, kind="stable")
        ids, lengths = ids[order].astype(np.int64), lengths[order].astype(np.int64)
        room = 1 << (self.limit - lengths)
        words = (np.cumsum(room) - room) >> (self.limit - lengths)
        self.lengths, self.words = np.zeros(ids.max(initial=0) + 1, np.int64), np.zeros(ids.max(initial=0) + 1, np.uint64)
        self.lengths[ids], self.words[ids] = lengths, words
        self.table = np.zeros(1 << self.limit, np.uint32)
        self.table[: room.sum()] = np.repeat(ids << 5 | lengths, room)

    @classmethod
    def of(cls, ids: np.ndarray, counts: np.ndarray) -> Code:
        """The best code for ids that occur so often."""
        return cls(ids, code_lengths(counts, max(16, int(len(ids)).bit_length() + 1)))

    def pack(self, ids: np.ndarray, sizes: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The bits of texts with ``sizes`` ids, the bytes that each takes, and marks."""
        lengths, words = self.lengths[ids], self.words[ids]
        total = np.concatenate([[0], np.cumsum(lengths)])
        ends = np.cumsum(sizes)
        begins = ends - sizes
        n_bytes = (total[ends] - total[begins] + 7) // 8
        at = total[:-1] + np.repeat((np.cumsum(n_bytes) - n_bytes) * 8 - total[begins], sizes)
        out = np.zeros(int(n_bytes.sum()) // 8 + 2, np.uint64)
        if len(ids):
            cell, room = at >> 6, 64 - (at & 63) - lengths
            here = np.where(room >= 0, words << np.maximum(room, 0).astype(np.uint64), words >> np.maximum(-room, 0).astype(np.uint64))
            first = np.flatnonzero(np.concatenate([[True], cell[1:] != cell[:-1]]))
            out[cell[first]] = np.bitwise_or.reduceat(here, first)
            # A cell gets the rest of one word at most, the last of the cell before.
            over = np.flatnonzero(room < 0)
            out[cell[over] + 1] |= words[over] << (64 + room[over]).astype(np.uint64)
        first, last = _spans(sizes)
        return out.astype(">u8").tobytes()[: int(n_bytes.sum())], n_bytes, (total[last] - total[first]).astype(np.uint16)

    def unpack(self, data: bytes, sizes: np.ndarray, marks: np.ndarray) -> np.ndarray:
        """The ids of texts that lie packed in ``data`` one after the other."""
        n_spans = (sizes + SPAN - 1) // SPAN
        ends = np.cumsum(n_spans)
        total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
        n_bytes = (total[ends] - total[ends - n_spans] + 7) // 8
        at = total[:-1] + np.repeat((np.cumsum(n_bytes) - n_bytes) * 8 - total[ends - n_spans], n_spans)
        # Short spans run on past their end; what they read there is left out.
        data = data + bytes(SPAN * self.limit // 8 + 8)
        bits = np.ndarray(len(data) - 3, ">u4", data, strides=(1,))
        out = np.empty((SPAN, len(at)), np.uint32)
        for ids in out:
            found = self.table[bits[at >> 3].astype(np.uint32) << (at & 7).astype(np.uint32) >> np.uint32(32 - self.limit)]
            np.right_shift(found, 5, out=ids)
            at += found & 31
        first, last = _spans(sizes)
        return out.T[np.arange(SPAN) < (last - first)[:, None]]


def _spans(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First id and end of each span."""
    n_spans, ends = (sizes + SPAN - 1) // SPAN, np.cumsum(sizes)
    first = np.repeat(ends - sizes - SPAN * (np.cumsum(n_spans) - n_spans), n_spans) + SPAN * np.arange(n_spans.sum())
    return first, np.minimum(first + SPAN, np.repeat(ends, n_spans))
