"""Mixing sources to target weights, block by block.

The documents of a source are laid end to end in a pseudorandom order and cut
into blocks of ``block_words`` words; the last block of a source may be shorter.
A source gets as many slots in the mix as its target needs.  A multinomial draw says
how many of them each output shard gives to the source, and these counts alone decide
which slots a shard has; the source's total is exact.  Slot ``j`` of a source takes the block that a
pseudorandom permutation of its block numbers puts at ``j``; past the last block
a new permutation starts, so repeats are even and no block is taken more often
than the target allows.  Slots and documents meet in a join on the block number.

Running totals within a source are taken in buckets of documents, whose totals
are summed first, so that a source with a third of all rows is spread out.

Special cases: a null text has no words; null sources form one source, the last;
rows that repeat count each; sources without words take part in no sharing; an
empty table gives an empty result.  Everything depends on hashes of ids and
texts alone, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planetsift.llm.storage import written

BLOCK_WORDS = 64
MOST_REPEATS = 3
BUCKET_BITS = 10
SLOTS_PER_ROW = 1 << 14


def word_count(text: str = "text"):
    """Number of words; null counts as 0."""
    return F.size(F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0), block_words: int = BLOCK_WORDS):
    """One row per source: its size, target, number of blocks and of slots.

    Sources in code point order, null last, weigh ``weights`` in turn and share
    the size of all.  A target stops at ``MOST_REPEATS`` times its source's size and
    the excess goes to the others by weight.  With sources sorted by the share at
    which they stop, running sums show in one step which of them do."""
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    df = by_source.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
    df = df.withColumn("most", (MOST_REPEATS * F.col("source_size")).cast("double"))
    by_stop = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    df = df.withColumn("total", F.sum("source_size").over(Window.partitionBy()))
    left = F.col("total") - F.coalesce(F.sum("most").over(by_stop.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_stop.rowsBetween(0, Window.unboundedFollowing))
    df = df.withColumn("share", left / open_weight).withColumn("stops", F.col("most") < F.col("share") * F.col("weight"))
    level = F.first(F.when(~F.col("stops"), F.col("share")), ignorenulls=True).over(
        by_stop.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    df = df.withColumn("target", F.when(F.col("stops"), F.col("most")).otherwise(level * F.col("weight")))
    df = df.withColumn("n_blocks", F.ceil(F.col("source_size") / F.lit(block_words)).cast("long"))
    slots = F.round(F.col("target") * F.col("n_blocks") / F.col("source_size")).cast("long")
    df = df.withColumn("n_slots", F.when(F.col("source_size") > 0, slots).otherwise(F.lit(0)))
    return df.select("source", "source_size", "target", "n_blocks", "n_slots")


def _each_slot(runs: DataFrame, *keys: str) -> DataFrame:
    """A row per ``slot`` of runs that have ``first`` and ``slots``, their number."""
    chunks = runs.where("slots > 0").withColumn("chunk", F.explode(F.expr(f"sequence(0L, (slots - 1) div {SLOTS_PER_ROW})")))
    # A number of partitions keeps adaptive execution from joining these few rows in one task.
    n = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    numbers = f"sequence(first + chunk * {SLOTS_PER_ROW}, first + least(slots, (chunk + 1) * {SLOTS_PER_ROW}) - 1)"
    return chunks.repartition(n, *keys, "chunk").select(*keys, "n_blocks", F.explode(F.expr(numbers)).alias("slot"))


def draw_counts(targets: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """The multinomial draw: how many slots each output shard gives to each source, as
    (source, n_blocks, out_shard, first, slots) with ``first`` the slots of the source in
    shards before."""
    slots = _each_slot(targets.select("source", "n_blocks", F.lit(0).cast("long").alias("first"), F.col("n_slots").alias("slots")), "source")
    shard = F.pmod(F.xxhash64("source", "slot", F.lit(seed + 2)), F.lit(n_shards)).cast("int")
    counts = slots.groupBy("source", "n_blocks", shard.alias("out_shard")).agg(F.count("*").alias("slots"))
    before = Window.partitionBy("source").orderBy("out_shard").rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("first", F.coalesce(F.sum("slots").over(before), F.lit(0).cast("long")))


def draw_slots(counts: DataFrame, seed: int) -> DataFrame:
    """The plan of the mix: (source, slot, out_shard, block), a row per slot that
    ``counts`` gives to a source.

    A permutation maps ``j`` to ``a * j + b`` modulo the number of blocks, with a
    prime ``a`` that doesn't divide it."""
    rows = _each_slot(counts, "source", "out_shard")
    turn = F.expr("slot div n_blocks")
    primes = F.array(*[F.lit(p) for p in (1000003, 998244353, 104729, 15485863, 32452843, 49979687, 67867967, 86028121)])
    usable = F.filter(primes, lambda p: F.col("n_blocks") % p != 0)
    pick = F.pmod(F.xxhash64("source", turn, F.lit(seed)), F.size(usable)).cast("int")
    shift = F.pmod(F.xxhash64("source", turn, F.lit(seed + 1)), F.col("n_blocks"))
    step = F.get(usable, pick).cast("long") % F.col("n_blocks")
    # The product stays a whole number beyond 64 bits.
    block = (step.cast("decimal(19,0)") * (F.col("slot") % F.col("n_blocks")).cast("decimal(19,0)") + shift) % F.col(
        "n_blocks"
    ).cast("decimal(19,0)")
    return rows.select("source", "slot", "out_shard", block.cast("long").alias("block"))


def lay_out(sizes: DataFrame) -> DataFrame:
    """Adds ``start``: the words before the document in its source."""
    df = sizes.withColumn("bucket", F.shiftrightunsigned("order", 64 - BUCKET_BITS).cast("int"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    totals = totals.select(
        F.col("source").alias("_source"), F.col("bucket").alias("_bucket"), F.sum("words").over(before).alias("_before")
    )
    inside = Window.partitionBy("source", "bucket").orderBy("order", "row").rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_inside", F.sum("size").over(inside))
    df = df.join(totals, F.col("source").eqNullSafe(F.col("_source")) & (F.col("bucket") == F.col("_bucket")))
    start = F.coalesce("_before", F.lit(0)) + F.coalesce("_inside", F.lit(0))
    return df.select("row", "source", "size", start.alias("start"))


def pieces(laid: DataFrame, block_words: int) -> DataFrame:
    """Which words of which document each block holds: (source, block, row, first, words)."""
    spans = laid.where("size > 0").withColumn(
        "block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})"))
    )
    first = F.greatest(F.col("block") * block_words, F.col("start"))
    end = F.least((F.col("block") + 1) * block_words, F.col("start") + F.col("size"))
    return spans.select("source", "block", "row", (first - F.col("start")).alias("first"), (end - first).alias("words"))


def measured(docs: DataFrame) -> DataFrame:
    """The input of ``mix``, written once: a number for each row, its id, source
    and words, and its place in the pseudorandom order of its source."""
    return written(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            "source",
            word_count().alias("size"),
            F.xxhash64("doc_id", "text").alias("order"),
        ),
        "document-sizes",
    )


def mix(sizes: DataFrame, n_shards: int = 64, block_words: int = BLOCK_WORDS, seed: int = 7):
    """The mix of the documents in ``sizes`` (see ``measured``).

    Returns the targets of the sources, the plan (a row per slot: source, slot,
    out_shard, block) and the pieces of documents that the blocks hold."""
    targets = source_targets(sizes, block_words=block_words)
    return targets, draw_slots(draw_counts(targets, n_shards, seed), seed), pieces(lay_out(sizes), block_words)


def taken_words(docs: DataFrame) -> DataFrame:
    """(order, doc_id, size, source_size, target, taken) for every row of ``docs``."""
    sizes = measured(docs)
    targets, plan, held = mix(sizes)
    # Written, since Spark can't foresee how many slots come from a few rows and
    # would broadcast them all.
    times = written(plan.groupBy("source", "block").agg(F.count("*").alias("times")), "block-times")
    times = times.select(F.col("source").alias("_source"), F.col("block").alias("_block"), "times")
    met = held.join(times, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")))
    sums = met.groupBy("row").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    targets = targets.select(F.col("source").alias("_source"), "source_size", "target")
    # The targets have one row per source; adaptive execution broadcasts them if small.
    rows = sizes.join(sums, "row", "left").join(targets, F.col("source").eqNullSafe(F.col("_source")), "left")
    return rows.select(
        "order", "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")
    )


def mixed_copies(docs: DataFrame) -> DataFrame:
    """The mix as whole documents: each comes as often as its words are taken on
    average, the fraction rounded up or down by a hash, so totals stay near."""
    held = docs.select(F.xxhash64("doc_id", "text").alias("order"), F.struct("*").alias("held"))
    share = taken_words(docs).where("taken > 0").groupBy("order").agg(F.avg(F.col("taken") / F.col("size")).alias("share"))
    chance = F.shiftrightunsigned("order", 11) / F.lit(float(1 << 53))
    joined = held.join(share, "order").withColumn("copies", F.floor(F.col("share") + chance).cast("int")).where("copies > 0")
    return joined.select("held", F.explode(F.expr("sequence(1, copies)"))).select("held.*")


def mixed_documents(spark, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document."""
    rows = taken_words(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return rows.select("doc_id", "size", "source_size", "target", "taken")
