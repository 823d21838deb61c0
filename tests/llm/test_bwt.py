"""Merged transforms against a plain sort of all suffixes."""

import numpy as np

from planetsift.llm import bwt

STEPS = 3


def merged_prefixes(shards, rows):
    order, fresh = bwt.merge(shards, STEPS)
    width = rows.shape[1]
    prefixes = [bytes(np.roll(rows[i // width], -(i % width))[: 2 * STEPS]) for i in order]
    return sorted(order.tolist()), prefixes, fresh.tolist()


def test_merge_orders_all_suffixes_and_finds_where_they_differ():
    r = np.random.default_rng(4)
    for sizes in ([1], [5, 3], [20, 1, 30, 7]):
        rows = r.integers(1, 3, (sum(sizes), 10)).astype(np.uint8)
        shards = [bwt.build(part, STEPS) for part in np.split(rows, np.cumsum(sizes)[:-1])]
        numbers, prefixes, fresh = merged_prefixes(shards, rows)
        assert numbers == list(range(rows.size)) and prefixes == sorted(prefixes)
        assert fresh == [True] + [a != b for a, b in zip(prefixes, prefixes[1:])]


def test_merge_relies_on_the_order_of_each_shard():
    rows = np.random.default_rng(4).integers(1, 9, (40, 10)).astype(np.uint8)
    good, bad = bwt.build(rows[:20], STEPS), bwt.build(rows[20:], STEPS)
    bad = bwt.Shard(bad.suffixes[::-1], bad.before[::-1], bad.width)
    _, prefixes, _ = merged_prefixes([good, bad], rows)
    assert prefixes != sorted(prefixes)
