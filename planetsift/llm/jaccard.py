"""Near-duplicate documents: a Jaccard join on word shingles with prefix filtering.

Two documents link when their sets of shingles have a Jaccard similarity of at
least ``percent`` hundredths.  Shingles are ordered from rare to common.  Linked
documents then share a shingle among the first few of their sets (the prefix),
and prefixes hold rare shingles, which few documents share.

1. One pass gives each document the size of its set, a key that equal sets share
   and counts of its shingles by class, and counts shingles over all documents
   in a sketch of fixed size.  The counts only set the order of shingles.
2. Documents post their prefixes, equal sets once per task.  Postings that no
   other set shares are dropped.
3. In each posting list the document with the fewest rarer shingles is the hub.
   It is compared with the others; their links form components.
4. Posting lists are then joined with themselves for pairs whose documents lie in
   different components, so that groups of copies aren't compared pair by pair.

Pairs must pass the length filter and the positional filter, then the suffix
filter: class counts whose differences add up to more than linked sets can
differ rule a pair out.  What remains is compared once, whole set with whole set.

Texts that are null or have no words link with nothing; rows that repeat link
with each other; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planetsift.llm.links import components
from planetsift.llm.shingles import scrambled, shingle_sets
from planetsift.llm.storage import hinted, written

SKETCH_BITS = 20
BLOCK_BITS = 14
CLASSES = 64


def _binary(values: np.ndarray) -> bytes:
    return values.tobytes()


def _profiles(docs: DataFrame, k: int) -> DataFrame:
    """Rows of two kinds: documents (row, key, n, classes) and, per task, blocks
    of the sketch (block, counts)."""

    def read(batches):
        counts = np.zeros(1 << SKETCH_BITS, np.uint32)
        for batch in batches:
            keys, sizes, classes, sketched = [], [], [], []
            for s in shingle_sets(batch.column(1), k):
                sketched.append(s >> np.uint64(64 - SKETCH_BITS))
                keys.append(int(scrambled(s + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64)) if len(s) else None)
                sizes.append(len(s))
                classes.append(_binary(np.bincount((s & np.uint64(CLASSES - 1)).astype(np.int64), minlength=CLASSES).astype(np.int32)))
            if sketched:
                seen, times = np.unique(np.concatenate(sketched), return_counts=True)
                counts[seen.astype(np.int64)] += times.astype(np.uint32)
            nothing = pa.nulls(len(sizes))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()),
                 nothing.cast(pa.int32()), nothing.cast(pa.binary())],
                ["row", "key", "n", "classes", "block", "counts"],
            )
        if counts.any():
            blocks = counts.reshape(-1, 1 << BLOCK_BITS)
            nothing = pa.nulls(len(blocks))
            yield pa.RecordBatch.from_arrays(
                [nothing.cast(pa.int64()), nothing.cast(pa.int64()), nothing.cast(pa.int64()), nothing.cast(pa.binary()),
                 pa.array(range(len(blocks)), pa.int32()), pa.array([_binary(b) for b in blocks], pa.binary())],
                ["row", "key", "n", "classes", "block", "counts"],
            )

    return written(docs.mapInArrow(read, "row long, key long, n long, classes binary, block int, counts binary"), "profiles")


def _frequencies(profiles: DataFrame) -> np.ndarray:
    """The sketches of all tasks added up: fixed in size, whatever the corpus."""

    def add(batches):
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[block] = total.get(block, 0) + np.frombuffer(counts, np.uint32).astype(np.uint64)
        if total:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(total), pa.int32()), pa.array([_binary(c) for c in total.values()], pa.binary())], ["block", "counts"]
            )

    blocks = profiles.where("block IS NOT NULL").select("block", "counts").repartition("block")
    out = np.zeros((1 << SKETCH_BITS - BLOCK_BITS, 1 << BLOCK_BITS), np.uint64)
    for row in blocks.mapInArrow(add, "block int, counts binary").collect():
        out[row["block"]] += np.frombuffer(row["counts"], np.uint64)
    return np.minimum(out.reshape(-1), 65535)


def _postings(docs: DataFrame, k: int, percent: int, frequencies: np.ndarray) -> DataFrame:
    """(token, key, n, pos): the prefix of every set.  A token is a shingle's
    frequency followed by its hash, so tokens sort from rare to common."""
    shared = docs.sparkSession.sparkContext.broadcast(frequencies.astype(np.uint64) << np.uint64(47))

    def read(batches):
        rank, posted = shared.value, set()
        for batch in batches:
            tokens, keys, sizes, places = [], [], [], []
            for s in shingle_sets(batch.column(0), k):
                n = len(s)
                if not n:
                    continue
                key = int(scrambled(s + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64))
                if key in posted:
                    continue
                posted.add(key)
                prefix = n + (-percent * n // 100) + 1
                ordered = rank[(s >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)] | (s & np.uint64((1 << 47) - 1))
                if prefix < n:
                    ordered = np.partition(ordered, prefix - 1)[:prefix]
                tokens.append(np.sort(ordered))
                keys.append(np.full(prefix, key, np.int64))
                sizes.append(np.full(prefix, n, np.int32))
                places.append(np.arange(prefix, dtype=np.int32))
            if tokens:
                columns = [np.concatenate(x) for x in (tokens, keys, sizes, places)]
                columns[0] = columns[0].view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["token", "key", "n", "pos"])

    return docs.select("text").mapInArrow(read, "token long, key long, n int, pos int")


def _may_link(percent: int, n: str, pos: str, m: str, at: str) -> str:
    """Length and positional filter of two documents that share a token."""
    return (
        f"100L * least({n}, {m}) >= {percent}L * greatest({n}, {m})"
        f" AND {100 + percent}L * least({n} - {pos}, {m} - {at}) >= {percent}L * ({n} + {m})"
    )


def _suffix_filter(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    sides = profiles.where("key IS NOT NULL").groupBy("key").agg(F.first("classes").alias("classes"))
    both = pairs.join(sides.withColumnRenamed("key", "a"), "a").withColumnRenamed("classes", "x")
    both = both.join(sides.withColumnRenamed("key", "b"), "b").select("a", "b", "x", F.col("classes").alias("y"))

    def keep(batches):
        for batch in batches:
            x, y = (
                np.frombuffer(b"".join(batch.column(i).to_pylist()), np.int32).reshape(-1, CLASSES).astype(np.int64) for i in (2, 3)
            )
            differ = np.abs(x - y).sum(1)
            fits = (100 + percent) * differ <= (100 - percent) * (x.sum(1) + y.sum(1))
            yield batch.select(["a", "b"]).filter(pa.array(fits))

    return both.mapInArrow(keep, "a long, b long")


def _compare(docs: DataFrame, profiles: DataFrame, pairs: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs of keys that link, found by comparing whole sets."""
    wanted = pairs.select("a").union(pairs.select("b")).distinct()
    one = profiles.where("key IS NOT NULL").groupBy("key").agg(F.min("row").alias("row"))
    chosen = written(one.join(wanted, F.col("key") == F.col("a")).select("key", F.col("row").alias("_row")), "compared")

    def sets(batches):
        for batch in batches:
            found = [_binary(s) for s in shingle_sets(batch.column(1), k)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["key", "shingles"])

    texts = docs.join(hinted(chosen), F.col("row") == F.col("_row")).select("key", "text")
    held = written(texts.mapInArrow(sets, "key long, shingles binary"), "compared-sets")
    both = pairs.join(held.withColumnRenamed("key", "a"), "a").withColumnRenamed("shingles", "x")
    both = both.join(held.withColumnRenamed("key", "b"), "b").select("a", "b", "x", F.col("shingles").alias("y"))

    def similar(batches):
        for batch in batches:
            fits = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                common = int((y[at] == x).sum())
                fits.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(fits, pa.bool_()))

    return written(both.mapInArrow(similar, "a long, b long"), "similar")


def near_duplicates(docs: DataFrame, k: int = 4, percent: int = 85) -> DataFrame:
    """(row, n, key, component) for every row of ``docs`` (row, text).  ``row`` is a
    number that names the text; ``key`` is null for texts without words, and
    ``component`` is the same for all documents that links connect."""
    profiles = _profiles(docs.select("row", "text"), k)
    postings = _postings(docs, k, percent, _frequencies(profiles))
    by_token = Window.partitionBy("token")
    lists = postings.select(
        "*",
        F.min(F.struct("pos", "key", "n")).over(by_token).alias("hub"),
        F.min("key").over(by_token).alias("low"),
        F.max("key").over(by_token).alias("high"),
    )
    shared = written(lists.where("low < high").drop("low", "high"), "shared-postings")

    def linked(pairs):
        return _compare(docs, profiles, written(_suffix_filter(pairs, profiles, percent), "candidates"), k, percent)

    ordered = [F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")]
    star = shared.withColumn("other", F.col("hub.key")).where("key <> other")
    star = star.where(_may_link(percent, "n", "pos", "hub.n", "hub.pos")).select(*ordered).distinct()
    star = written(star, "hub-pairs")
    links = linked(star)
    named = components(links)

    known = shared.join(named, F.col("key") == F.col("node"), "left")
    known = known.select("token", "key", "n", "pos", F.coalesce("component", "key").alias("component")).distinct()
    known = written(known, "named-postings")
    other = known.select(
        "token", F.col("key").alias("other"), F.col("n").alias("m"), F.col("pos").alias("at"), F.col("component").alias("_c")
    )
    cross = known.join(other, "token").where("component < _c").where(_may_link(percent, "n", "pos", "m", "at"))
    cross = written(cross.select(*ordered).distinct().join(star, ["a", "b"], "left_anti"), "cross-pairs")
    named = components(links.union(linked(cross)))
    rows = profiles.where("block IS NULL").select("row", "key", "n")
    return rows.join(named, F.col("key") == F.col("node"), "left").select(
        "row", "n", "key", F.coalesce("component", "key").alias("component")
    )


def grouped_documents(docs: DataFrame, k: int = 4, percent: int = 85) -> DataFrame:
    """(doc_id, row, n_shingles, component_id) with the smallest doc_id that links
    reach; ``row`` is a hash of doc_id and text."""
    numbered = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), "text")
    ids = numbered.select("doc_id", F.col("row").alias("_row"))
    found = near_duplicates(numbered.select("row", "text"), k, percent).dropDuplicates(["row"])
    found = written(ids.join(found, F.col("row") == F.col("_row")).drop("_row"), "grouped")
    smallest = found.where("component IS NOT NULL").groupBy(F.col("component").alias("_c")).agg(F.min("doc_id").alias("_least"))
    joined = found.join(smallest, F.col("component") == F.col("_c"), "left")
    return joined.select("doc_id", "row", F.col("n").alias("n_shingles"), F.coalesce("_least", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, k: int = 4, percent: int = 85) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest
    doc_id, and every document that links with nothing, with all its columns."""
    kept = grouped_documents(docs, k, percent).where("doc_id <=> component_id").select(F.col("row").alias("_row")).distinct()
    held = docs.select(F.xxhash64("doc_id", "text").alias("hash"), F.struct("*").alias("held"))
    return held.join(kept, F.col("hash") == F.col("_row")).dropDuplicates(["hash"]).select("held.*")


def near_duplicate_groups(spark, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return grouped_documents(docs).select("doc_id", "n_shingles", "component_id")
