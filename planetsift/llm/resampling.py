"""Importance resampling of documents towards a target collection.

Words and short phrases fall into buckets.  A bucket's gain says how much commoner
it is in the target than in the documents; the gains make an array, and a document's
weight is the sum of the gains of its features.  Adding Gumbel noise that depends on
doc_id alone turns the highest scores into a draw without replacement in which a document's
chance follows its weight.

Scores are written once.  The lowest score drawn is found by bisection: each job counts
the rows in equal parts of the range that is left, and the same search over doc_id settles
the ties.  Drawn rows are then dealt into ranges of score, which gives their ranks without
one task seeing them all.

A null text has no features and weight 0.  Texts with too few words, and rows without
doc_id, are scored and never drawn.  Rows that repeat a doc_id with the same score are drawn
together or not at all, and then the draw is smaller by up to their number.  An empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planetsift.llm.decontamination import plain_case, words
from planetsift.llm.storage import written

PARTS = 64


def feature_buckets(table: DataFrame, longest: int, n_buckets: int) -> DataFrame:
    """``table`` with ``n_words`` and ``buckets``, one for each run of up to ``longest`` words."""
    split = table.withColumn("_words", words(plain_case(F.col("text"))))

    def bucket(feature: Column) -> Column:
        return (F.crc32(feature.cast("binary")) % n_buckets).cast("int")

    def runs(n: int) -> Column:
        starts = F.when(F.size("_words") >= n, F.sequence(F.lit(1), F.size("_words") - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: bucket(F.array_join(F.slice("_words", at, n), " ")))

    buckets = F.concat(F.transform("_words", bucket), *[runs(n) for n in range(2, longest + 1)])
    return split.withColumn("n_words", F.size("_words")).withColumn("buckets", buckets).drop("_words")


def bucket_counts(featured: DataFrame, n_buckets: int) -> list[int]:
    """How many features fall into each bucket."""
    counts = [0] * n_buckets
    for bucket, n in featured.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():
        counts[bucket] = n
    return counts


def bucket_gains(source: list[int], target: list[int]) -> list[int]:
    """Thousandths of the log ratio of each bucket's smoothed shares, target to source."""
    s_all, t_all = float(sum(source) + len(source)), float(sum(target) + len(target))
    return [math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(source, target)]


def scored(featured: DataFrame, gains: list[int], seed: int) -> DataFrame:
    """(doc_id, n_features, n_words, weight, score) of every document."""
    # Spark folds the parsed text into one constant array.
    table = F.split(F.lit(",".join(map(str, gains))), ",").cast("array<long>")
    weight = F.aggregate("buckets", F.lit(0).cast("long"), lambda total, b: total + F.get(table, b))
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.when(F.col("doc_id").isNotNull(), F.floor(-1000 * F.log(-F.log(uniform))))
    return featured.select("doc_id", F.size("buckets").cast("long").alias("n_features"), "n_words", weight.alias("weight")).withColumn(
        "score", F.col("weight") + noise
    )


def nth_value(rows: DataFrame, value: str, n: int) -> tuple[int, int]:
    """The ``n``-th smallest of whole numbers and how many are smaller.  Every job counts
    ``PARTS`` equal parts of the range that is left, several halvings at once."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    below = 0
    while low < high:
        width = (high - low) // PARTS + 1
        inside = rows.where(F.col(value).between(low, high))
        part = F.expr(f"int((cast({value} as decimal(20, 0)) - ({low})) div {width})")
        counts = dict(inside.groupBy(part.alias("part")).count().collect())
        for i in sorted(counts):
            if below + counts[i] >= n:
                low, high = low + i * width, min(high, low + (i + 1) * width - 1)
                break
            below += counts[i]
    return low, below


def draw(scores: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """``scores``, a written table, with ``rank`` (1, 2, 3 ...) for the ``percent`` of the
    ``eligible`` rows with the highest scores, ties to smaller doc_ids, and null for others."""
    eligible = F.coalesce(eligible & F.col("score").isNotNull(), F.lit(False))
    candidates = scores.where(eligible).select("doc_id", (-F.col("score")).alias("cost"))
    n = candidates.count() * percent // 100
    none = F.lit(None).cast("long")
    if not n:
        return scores.withColumn("rank", none)
    cost, before = nth_value(candidates, "cost", n)
    tied = candidates.where(F.col("cost") == cost)
    last, smaller = nth_value(tied, "doc_id", n - before)
    whole = before + smaller + tied.where(F.col("doc_id") == last).count() <= n
    among = F.col("doc_id") <= last if whole else F.col("doc_id") < last
    drawn = eligible & ((F.col("score") > -cost) | ((F.col("score") == -cost) & among))
    order = [F.desc("score"), F.asc("doc_id")]
    # In a sorted partition these ids count from the partition's number times 2^33.
    ranged = scores.where(drawn).repartitionByRange(*order).sortWithinPartitions(*order)
    ranged = written(ranged.withColumn("_place", F.monotonically_increasing_id()), "drawn")
    part = F.shiftright("_place", 33).cast("int")
    start, starts = 0, []
    # One row per range, of which there are as many as tasks.
    for number, size in ranged.groupBy(part.alias("part")).count().orderBy("part").collect():
        starts.append((number, start))
        start += size
    starts = ranged.sparkSession.createDataFrame(starts, "_part int, _start long")
    ranked = ranged.join(F.broadcast(starts), part == F.col("_part"))
    place = F.col("_start") + F.col("_place").bitwiseAND((1 << 33) - 1) + 1
    return scores.where(~drawn).withColumn("rank", none).union(ranked.select(*scores.columns, place.alias("rank")))


def resampled(
    docs: DataFrame, target: DataFrame, percent: int, longest: int = 1, n_buckets: int = 10_000, least_words: int = 20, seed: int = 2024
) -> DataFrame:
    """(doc_id, n_features, n_words, weight, score, rank) of every document; those drawn to
    resemble the texts of ``target`` have a rank.  doc_id is a whole number."""
    featured = written(feature_buckets(docs.select("doc_id", "text"), longest, n_buckets).drop("text"), "feature-buckets")
    wanted = feature_buckets(target.select("text"), longest, n_buckets)
    gains = bucket_gains(bucket_counts(featured, n_buckets), bucket_counts(wanted, n_buckets))
    return draw(written(scored(featured, gains, seed), "scores"), F.col("n_words") >= least_words, percent)


def benchmark_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts."""
    docs, target = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resampled(docs, target, percent=10).select("doc_id", "n_features", "weight", "score", "rank")
