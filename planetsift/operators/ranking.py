"""Ordered statistics that stay distributed: running totals, exact medians,
stratified folds.

A window ordered over a whole group puts that group in one task, and a group
here can be a whole table (one class, one model, one catalog).  Instead every
helper below splits the ordering key into value ranges first:

1. approximate range boundaries per group (``percentile_approx``, a small
   mergeable sketch),
2. totals per (group, range) - a small table - turned into exclusive prefix
   offsets,
3. a window within (group, range) only, plus the range's offset.

So no task ever holds more than about ``1 / buckets`` of a group, whatever
the skew between groups.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def _join_on(left: DataFrame, right: DataFrame, by: Sequence[str]) -> DataFrame:
    """``right`` has one row per group; broadcast, so no row of ``left`` is shuffled
    on a key with few values."""
    return left.join(F.broadcast(right), list(by)) if by else left.crossJoin(right)


def bucketize(df: DataFrame, by: Sequence[str], key: str, buckets: int = DEFAULT_BUCKETS,
              out: str = "_bucket") -> DataFrame:
    """Add ``out``: the value range of ``key`` within its group, 0..buckets-1.

    Ranges come from approximate quantiles of the group, so they are roughly
    equal in row count; equal keys always share a range, and a larger key
    never lands in a smaller range.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = df.groupBy(*by).agg(
        F.percentile_approx(F.col(key), probs, 10_000).alias("_bounds")
    )
    # Every ``step``-th boundary tells which few of the others a key is compared with.
    step = math.isqrt(buckets)
    marks = bounds.withColumn("_marks", F.expr(f"filter(_bounds, (b, i) -> i % {step} = {step - 1})"))
    passed = F.expr(f"{step} * size(filter(_marks, b -> b < `{key}`))")
    return _join_on(df, marks, by).withColumn("_passed", passed).withColumn(
        out, F.expr(f"_passed + size(filter(slice(_bounds, _passed + 1, {step}), b -> b < `{key}`))")
    ).drop("_bounds", "_marks", "_passed")


def running_totals(df: DataFrame, by: Sequence[str], order: Sequence[str],
                   sums: Sequence[str], buckets: int = DEFAULT_BUCKETS, ranges: Column | None = None) -> DataFrame:
    """Add ``cum_<c>`` for each ``c`` in ``sums``: the sum over rows of the same
    group that sort at or before this row by ``order`` (ascending).  ``ranges`` gives
    the number of a row's value range where it can be told from the value itself.

    ``order[0]`` must be numeric; later entries only break ties, and the full
    ``order`` should be unique within a group.
    """
    by = list(by)
    key = order[0]
    d = df.withColumn("_bucket", ranges) if ranges is not None else bucketize(df, by, key, buckets)
    totals = d.groupBy(*by, "_bucket").agg(*[F.sum(c).alias(f"_t_{c}") for c in sums])
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *by, "_bucket",
        *[F.coalesce(F.sum(f"_t_{c}").over(before), F.lit(0)).alias(f"_o_{c}") for c in sums],
    )
    d = d.join(offsets, by + ["_bucket"])
    upto = (
        Window.partitionBy(*by, "_bucket")
        .orderBy(*[F.col(c) for c in order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    for c in sums:
        d = d.withColumn(f"cum_{c}", F.col(f"_o_{c}") + F.sum(c).over(upto))
    return d.drop("_bucket", *[f"_o_{c}" for c in sums])


def exact_median(df: DataFrame, by: Sequence[str], value: str,
                 buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Exact median of non-null ``value`` per group: the middle value, or the
    mean of the two middle values for an even count.

    Returns ``by + [n_values, median]`` for groups with at least one value.
    Works on the table of distinct values with their counts, so repeated
    values cost nothing and no group is ever gathered into one task.
    """
    by = list(by)
    freq = (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, F.col(value).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    counts = freq.groupBy(*by).agg(F.sum("_n").alias("n_values"))
    cum = running_totals(freq, by, ["_v"], ["_n"], buckets)
    cum = _join_on(cum, counts, by)
    # 1-based ranks of the two middle values (equal for an odd count).
    lo = F.floor((F.col("n_values") + 1) / 2)
    hi = F.floor(F.col("n_values") / 2) + 1
    start = F.col("cum__n") - F.col("_n")

    def holds(rank: Column) -> Column:
        return (start < rank) & (F.col("cum__n") >= rank)

    picked = cum.where(holds(lo) | holds(hi))
    return picked.groupBy(*by).agg(
        F.first("n_values").alias("n_values"),
        ((F.sum(F.when(holds(lo), F.col("_v"))) + F.sum(F.when(holds(hi), F.col("_v")))) / 2.0)
        .alias("median"),
    )


def seeded_hash(seed: int, c: Column) -> Column:
    """A reproducible pseudo-random 64-bit key of ``c`` for a given seed."""
    return F.xxhash64(F.lit(int(seed)), c)


def stratified_folds(df: DataFrame, label: str, row_id: str, k: int = 10, seed: int = 42,
                     buckets: int | None = None) -> DataFrame:
    """Add ``fold`` in 0..k-1: within each label the rows are shuffled by a
    seeded hash of their id and dealt round-robin, so fold sizes of one class
    differ by at most one.  The result depends only on (id, seed) and the set
    of rows, never on partitioning or row order.

    Hashes are spread evenly, so equal parts of their range hold about equally many
    rows.  There are ``buckets`` parts or a few more, by default one for 100,000 rows.
    """
    bits = max(1, ((buckets or df.count() // 100_000 + 1) - 1).bit_length())
    d = df.withColumn("_h", seeded_hash(seed, F.col(row_id))).withColumn("_one", F.lit(1))
    ranked = running_totals(d, [label], ["_h", row_id], ["_one"], ranges=F.shiftright("_h", 64 - bits))
    return ranked.withColumn("fold", ((F.col("cum__one") - 1) % k).cast("int")).drop(
        "_h", "_one", "cum__one"
    )
