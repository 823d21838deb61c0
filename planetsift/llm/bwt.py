"""Burrows-Wheeler transforms of many short texts, and their merge.

The texts of a shard are rows of equal length, padded with 0.  A shard keeps its
suffixes in order and, for each, the symbol before it (its transform).  Symbols are
pairs of bytes, which halves the number of steps.

Shards merge without sorting their suffixes anew.  All that is refined is the interleave:
which shard the suffix at each merged place comes from.  Reading the transforms in this
order, each shard from its start, gives the symbol before every merged suffix; sorting the
places by it gives the interleave for prefixes a symbol longer.  Where neighbours first
differ gives their common prefix, so what is together after all steps repeats.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Shard:
    """Suffixes in order, as positions in the flattened rows, and their transform."""

    suffixes: np.ndarray
    before: np.ndarray
    width: int


def _refine(before: np.ndarray, follows: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of all suffixes by their first ``steps`` symbols, and for each place
    whether it begins a new prefix.  ``follows[i]`` is the suffix that begins a
    symbol before suffix ``i``."""
    order = np.arange(len(before))
    group = np.zeros(len(before), np.int64)
    fresh = np.zeros(len(before), bool)
    for _ in range(steps):
        symbols = before[order]
        sort = np.argsort(symbols, kind="stable")
        symbols, group = symbols[sort], group[sort]
        order = follows[order[sort]]
        fresh = np.concatenate([[True], (symbols[1:] != symbols[:-1]) | (group[1:] != group[:-1])])
        group = np.cumsum(fresh)
    return order, fresh


def _earlier(positions: np.ndarray, width: int) -> np.ndarray:
    column = positions % width
    return positions - column + (column - 2) % width


def build(rows: np.ndarray, steps: int) -> Shard:
    """The transform of a shard, in order by ``steps`` symbols."""
    width = rows.shape[1]
    flat = rows.reshape(-1).astype(np.uint16)
    positions = np.arange(len(flat))
    earlier = _earlier(positions, width)
    row = earlier - earlier % width
    before = (flat[earlier] << 8) | flat[row + (earlier % width + 1) % width]
    order, _ = _refine(before, earlier, steps)
    return Shard(order, before[order], width)


def merge(shards: list[Shard], steps: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes of the shards in one order, numbered through, and for each
    place whether its first ``steps`` symbols differ from those before it.
    Shards are in order by as many symbols at least."""
    sizes = [len(s.suffixes) for s in shards]
    source = np.repeat(np.arange(len(shards), dtype=np.uint16 if len(shards) < 1 << 16 else np.int64), sizes)
    before = np.concatenate([s.before for s in shards])
    symbols, group, fresh = np.empty_like(before), np.zeros(len(before), np.int64), np.zeros(len(before), bool)
    for _ in range(steps):
        symbols[np.argsort(source, kind="stable")] = before
        sort = np.argsort(symbols, kind="stable")
        following, group, source = symbols[sort], group[sort], source[sort]
        fresh = np.concatenate([[True], (following[1:] != following[:-1]) | (group[1:] != group[:-1])])
        group = np.cumsum(fresh)
    merged = np.empty(len(before), np.int64)
    merged[np.argsort(source, kind="stable")] = np.concatenate([s.suffixes + a for s, a in zip(shards, np.cumsum([0, *sizes[:-1]]))])
    return merged, fresh
