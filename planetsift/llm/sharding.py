"""Sharding through fixed virtual slots.

A record's key hashes to one of a fixed number of slots (thousands, whatever the
number of shards).  A small versioned table says which shard each slot belongs
to.  Only that table changes when shards are added or sizes drift: rebalancing
moves few slots, and records follow their slot.

The slot table is built from the bytes that each slot holds, so shards come out
near equal in size.  It has one row per slot, which bounds what the driver
handles and what is broadcast.  No record is shuffled except to number the rows
of a slot, and a slot holds a few thousandths of the data at most, since keys
are unique; rows that share a null or repeated key are spread by their text.

Special cases: a null text has size 1; an empty table gives an empty result; columns of
the input that are named like the added ones give way to them.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

N_SLOTS = 4096
ADDED = ("size", "text_crc32", "virtual_slot", "shard", "slot")
MAP_SCHEMA = "version INT, virtual_slot INT, shard INT, slot_bytes LONG, slot_rows LONG, first_row LONG"


def virtual_slot(*key: Column, n_slots: int = N_SLOTS) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(n_slots)).cast("int")


def slot_sizes(records: DataFrame) -> list:
    """Rows (virtual_slot, slot_bytes, slot_rows) of the slots in use."""
    return (
        records.groupBy("virtual_slot")
        .agg(F.sum("size").alias("slot_bytes"), F.count("*").alias("slot_rows"))
        .orderBy("virtual_slot")
        .collect()
    )


def assign_slots(sizes: list, n_shards: int, previous: dict[int, int] | None = None) -> dict[int, int]:
    """Shard of each slot.  Without ``previous``, the largest slots go first, each
    to the shard with the fewest bytes.  With it, slots stay where they are,
    except those of removed shards and those that must leave an overfull shard."""
    size = {s["virtual_slot"]: s["slot_bytes"] for s in sizes}
    shard_of = {s: k for s, k in (previous or {}).items() if s in size and k < n_shards}
    load = [0] * n_shards
    for s, k in shard_of.items():
        load[k] += size[s]
    fair = sum(size.values()) / n_shards
    for s in sorted(shard_of, key=lambda s: (-size[s], s)):
        if load[shard_of[s]] - size[s] >= fair:
            load[shard_of.pop(s)] -= size[s]
    heap = [(b, k) for k, b in enumerate(load)]
    heapq.heapify(heap)
    for s in sorted(size.keys() - shard_of.keys(), key=lambda s: (-size[s], s)):
        b, k = heapq.heappop(heap)
        shard_of[s] = k
        heapq.heappush(heap, (b + size[s], k))
    return shard_of


def slot_map(spark: SparkSession, sizes: list, shard_of: dict[int, int], version: int) -> DataFrame:
    """The slot table; ``first_row`` is the number of rows before the slot in its shard."""
    before: dict[int, int] = {}
    rows = []
    for s in sizes:
        k = shard_of[s["virtual_slot"]]
        rows.append((version, s["virtual_slot"], k, s["slot_bytes"], s["slot_rows"], before.get(k, 0)))
        before[k] = before.get(k, 0) + s["slot_rows"]
    return spark.createDataFrame(rows, MAP_SCHEMA)


def save_slot_map(table: DataFrame, path: str) -> None:
    """Adds a version to the stored map; earlier versions stay readable."""
    table.coalesce(1).write.mode("append").partitionBy("version").parquet(path)


def load_slot_map(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """One version of the stored map, the newest by default."""
    stored = spark.read.schema(MAP_SCHEMA).parquet(path)
    if version is None:
        version = stored.agg(F.max("version")).first()[0]
    return stored.where(F.col("version") == version)


def place(records: DataFrame, table: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``shard`` and ``slot``, the row's place in its shard counted from 0.
    ``records`` has ``virtual_slot``; the slot table has at most a row for each."""
    known = F.broadcast(table.select("virtual_slot", "shard", "first_row"))
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order)) - 1
    placed = records.withColumn("_within", within).join(known, "virtual_slot")
    return placed.withColumn("slot", F.col("first_row") + F.col("_within")).drop("_within", "first_row")


def _records(docs: DataFrame, keep: list[str]) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        "doc_id",
        F.struct(*[F.col(f"`{c}`") for c in keep if c not in ADDED]).alias("held"),
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    ).withColumn("virtual_slot", virtual_slot(F.col("doc_id"), F.col("text_crc32")))


def shard_documents(
    spark: SparkSession, docs: DataFrame, n_shards: int, map_path: str | None = None, keep: list[str] | None = None
) -> DataFrame:
    """Every document (``doc_id``, or the columns in ``keep``, which has it) with
    its size, checksum, virtual slot, shard and place.
    With ``map_path`` the stored map is edited and a new version is added."""
    records = _records(docs, keep or ["doc_id"])
    sizes = slot_sizes(records)
    previous, version = None, 1
    if map_path and _exists(spark, map_path):
        stored = load_slot_map(spark, map_path).collect()
        previous = {r["virtual_slot"]: r["shard"] for r in stored}
        version = stored[0]["version"] + 1 if stored else 1
    table = slot_map(spark, sizes, assign_slots(sizes, n_shards, previous), version)
    if map_path:
        save_slot_map(table, map_path)
    return place(records, table, ["doc_id", "text_crc32", "size"]).select("held.*", *ADDED)


def _exists(spark: SparkSession, path: str) -> bool:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def shard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal size."""
    placed = shard_documents(spark, spark.read.parquet(f"{data_dir}/documents.parquet"), 16)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )
