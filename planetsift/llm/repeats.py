"""Removal of long repeated byte strings across documents.

A byte goes if it lies in a string of ``LENGTH`` bytes that also begins in a document
with a smaller id.  Repeats are found with merged Burrows-Wheeler transforms, over
the parts of texts that can repeat:

0. Texts that equal one with a smaller id go whole.  Their strings are in the earlier
   document too, so they take no part in the search.
1. The anchor of a string of ``LENGTH`` bytes is the ``GRAM`` bytes in it with the smallest
   hash.  Strings that follow each other and have one anchor form a snippet.  Equal
   strings have equal anchors, so an anchor seen in a single document has no repeats.
2. Snippets with shared anchors are cut out.  Equal ones become one, with the smallest
   document id.
3. Snippets with equal anchors meet in a task.  Shards of them get their
   transforms, which are merged; intervals whose common prefix has ``LENGTH`` bytes
   are repeats, and the smallest id in an interval goes back to its snippets.  A
   snippet that shares its anchor with no other needs no transform.
4. Where a passage begins or ends, every document brings a snippet of its own to the
   same anchor.  Such large groups are dealt over tasks: a transform reduces each
   shard to its distinct strings, which meet by string in a second shuffle, and
   strings with a smaller id elsewhere go back to the shards that hold them.

Matches never cross documents.  A null text is empty; documents with equal ids don't
remove each other's bytes; a null id counts as the largest; an empty table gives an
empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from planetsift.llm.bwt import build, merge
from planetsift.llm.shingles import scrambled, text_bytes
from planetsift.llm.storage import hinted, written

LENGTH = 50
GRAM = 20
REACH = LENGTH - GRAM
SHARD_ROWS = 1024  # with so few, the arrays of a merge stay in the processor's cache
GROUP_ROWS = 8 * SHARD_ROWS
RUNS = "anchor long, name long, first int, last int, earliest long"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The anchors of one text, as hashes, and their snippets: the place of the first
    string times 32, plus the number of strings after it."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    wide = data.astype(np.uint64) + np.uint64(1)
    two = wide[:-1] * _FACTOR + wide[1:]
    four = scrambled(two[:-2] * _FACTOR + two[2:])
    eight = four[:-4] * _FACTOR + four[4:]
    sixteen = eight[:-8] * _FACTOR + eight[8:]
    least, span = scrambled(sixteen[: len(data) - GRAM + 1] * _FACTOR + four[16:]), 1
    while span <= REACH:
        step = min(span, REACH + 1 - span)
        least = np.minimum(least[: len(least) - step], least[step:])
        span += step
    starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
    ends = np.append(starts[1:], len(least))
    # Only text that repeats itself keeps an anchor for longer; it is cut into parts.
    parts = -(-(ends - starts) // (REACH + 1))
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first = np.repeat(starts, parts) + part * (REACH + 1)
    return least[first], first * 32 + np.minimum(np.repeat(ends, parts) - first, REACH + 1) - 1


def _shared_anchors(docs: DataFrame) -> DataFrame:
    """(doc, places): the snippets of documents whose anchors other documents have too,
    as structs of place, anchor and whether the anchor may have a large group."""

    def read(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(2))
            docs, ids = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for first in range(0, len(docs), 500):
                found = [_anchors(data[a:b]) for a, b in zip(offsets[first : first + 500], offsets[first + 1 : first + 501])]
                sizes = [len(places) for _, places in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate([anchors for anchors, _ in found]).view(np.int64)),
                        pa.array(np.repeat(docs[first : first + 500], sizes)),
                        pa.array(np.repeat(ids[first : first + 500], sizes)),
                        pa.array(np.concatenate([places for _, places in found])),
                    ],
                    ["anchor", "doc", "id", "place"],
                )

    posted = docs.select("doc", "id", "text").mapInArrow(read, "anchor long, doc long, id long, place long")
    same = Window.partitionBy("anchor")
    shared = posted.select(
        "anchor", "doc", "place", F.min("id").over(same).alias("low"), F.max("id").over(same).alias("high"), F.count("*").over(same).alias("n")
    )
    place = F.struct("place", "anchor", (F.col("n") > GROUP_ROWS).alias("crowded"))
    return shared.where("low < high").groupBy("doc").agg(F.collect_set(place).alias("places"))


def _packed(docs: DataFrame) -> DataFrame:
    """``docs`` with compressed texts: joins on the document may shuffle them all."""

    def read(batches):
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = pa.array([pack(t) for t in batch.column(at).cast(pa.large_binary()).to_pylist()], pa.binary())
            yield batch.set_column(at, "text", texts)

    schema = ", ".join(f"{name} {'binary' if name == 'text' else kind}" for name, kind in docs.dtypes)
    return docs.mapInArrow(read, schema)


def _snippets(docs: DataFrame, searched: DataFrame | None = None) -> DataFrame:
    """(id, doc, start, anchor, snippet, crowded, name) for every shared anchor, with
    ``name`` a hash of the snippet.  Only the documents in ``searched`` take part."""
    places = written(_shared_anchors(docs if searched is None else searched).withColumnRenamed("doc", "_doc"), "anchor-places")
    near = _packed(docs.select("doc", "id", "text")).join(places, F.col("doc") == F.col("_doc")).select("doc", "id", "text", "places")

    def read(batches):
        unpack = zstandard.ZstdDecompressor().decompress
        for whole in batches:
            for batch in (whole.slice(i, 200) for i in range(0, whole.num_rows, 200)):
                data, offsets = text_bytes(pa.array([unpack(t) for t in batch.column(2).to_pylist()], pa.large_binary()))
                sizes = pc.list_value_length(batch.column(3)).to_numpy()
                place, anchor, crowded = batch.column(3).flatten().flatten()
                place, raw = place.to_numpy(), data.tobytes()
                begin = np.repeat(offsets[:-1], sizes) + (place >> 5)
                cut = [raw[a:b] for a, b in zip(begin.tolist(), (begin + (place & 31) + LENGTH).tolist())]
                doc, own = (pa.array(np.repeat(batch.column(i).to_numpy(), sizes)) for i in (0, 1))
                start = pa.array((place >> 5).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [own, doc, start, anchor, pa.array(cut, pa.binary()), crowded], ["id", "doc", "start", "anchor", "snippet", "crowded"]
                )

    schema = "id long, doc long, start int, anchor long, snippet binary, crowded boolean"
    return written(near.mapInArrow(read, schema).withColumn("name", F.xxhash64("snippet")), "snippets", compression="zstd")


def _merged(snippets: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The snippets as padded rows, the order of their suffixes, whether each has
    ``LENGTH`` bytes, and where the intervals of equal strings start."""
    width = (REACH + LENGTH + 2) & ~1
    rows = np.frombuffer(b"".join(s.ljust(width, b"\0") for s in snippets), np.uint8).reshape(-1, width)
    shards = [build(rows[i : i + SHARD_ROWS], LENGTH // 2) for i in range(0, len(rows), SHARD_ROWS)]
    order, fresh = merge(shards, LENGTH // 2)
    sizes = np.array([len(s) for s in snippets])
    return rows, order, order % width + LENGTH <= sizes[order // width], np.flatnonzero(fresh)


def repeated_intervals(snippets: list[bytes], ids: np.ndarray) -> np.ndarray:
    """For each snippet and place, the smallest id of a snippet that has the string
    of ``LENGTH`` bytes that begins there; the largest
    number where the snippet is too short."""
    rows, order, whole, starts = _merged(snippets)
    width, none = rows.shape[1], np.iinfo(np.int64).max
    least = np.minimum.reduceat(np.where(whole, ids[order // width], none), starts)
    out = np.empty(len(order), np.int64)
    out[order] = np.where(whole, np.repeat(least, np.diff(np.append(starts, len(order)))), none)
    return out.reshape(-1, width)[:, : REACH + 1]


def distinct_strings(snippets: list[bytes], ids: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct strings of ``LENGTH`` bytes in the snippets, each with the smallest
    and the largest id of a snippet that has it."""
    rows, order, whole, starts = _merged(snippets)
    width, limits = rows.shape[1], np.iinfo(np.int64)
    least = np.minimum.reduceat(np.where(whole, ids[order // width], limits.max), starts)
    most = np.maximum.reduceat(np.where(whole, ids[order // width], limits.min), starts)
    some = np.logical_or.reduceat(whole, starts)
    row, column = np.divmod(order[starts[some]], width)
    strings = rows[row[:, None], (column[:, None] + np.arange(LENGTH)) % width]
    array = pa.FixedSizeBinaryArray.from_buffers(pa.binary(LENGTH), len(strings), [None, pa.py_buffer(strings.tobytes())])
    return array.cast(pa.binary()), least[some], most[some]


def _dealt(snippets: DataFrame) -> DataFrame:
    """(anchor, shard, snippet, id, name): the distinct snippets of large groups, dealt into
    shards of about ``GROUP_ROWS``."""
    crowded = written(snippets.where("crowded").groupBy("anchor", "snippet").agg(F.min("id").alias("id")), "crowded")
    sizes = crowded.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > GROUP_ROWS)
    shards = written(sizes.select("anchor", F.ceil(F.col("n") / GROUP_ROWS).alias("shards")), "large-groups")
    return crowded.join(hinted(shards), "anchor").select(
        "anchor", F.pmod(F.xxhash64("snippet"), "shards").cast("int").alias("shard"), "snippet", "id", F.xxhash64("snippet").alias("name")
    )


def _earliest_across(dealt: DataFrame) -> DataFrame:
    """What ``_earliest`` gives, for groups dealt into shards."""

    def reduced(batches):
        held, ids, shard = [], [], None

        def found():
            strings, least, most = distinct_strings(held, np.array(ids, np.int64))
            names = [pa.array([v] * len(strings), t) for v, t in zip(shard, (pa.int64(), pa.int32()))]
            return pa.RecordBatch.from_arrays([*names, strings, pa.array(least), pa.array(most)], ["anchor", "shard", "string", "least", "most"])

        for batch in batches:
            for *key, snippet, own, _ in zip(*(c.to_pylist() for c in batch.columns)):
                if key != shard:
                    if held:
                        yield found()
                    held, ids, shard = [], [], key
                held.append(snippet)
                ids.append(own)
        if held:
            yield found()

    def read(batches):
        earlier, shard = {}, None
        for batch in batches:
            runs = []
            for *key, snippet, own, name, is_string in zip(*(c.to_pylist() for c in batch.columns)):
                if key != shard:
                    earlier, shard = {}, key
                if is_string:
                    earlier[snippet] = own
                    continue
                ids = [min(own, earlier.get(snippet[i : i + LENGTH], own)) for i in range(len(snippet) - LENGTH + 1)]
                edges = [0, *(i for i in range(1, len(ids)) if ids[i] != ids[i - 1]), len(ids)]
                runs += [(key[0], name, a, b - 1, ids[a]) for a, b in zip(edges, edges[1:])]
            columns = zip(*runs) if runs else [[]] * 5
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["anchor", "name", "first", "last", "earliest"])

    by_shard = dealt.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard")
    strings = by_shard.mapInArrow(reduced, "anchor long, shard int, string binary, least long, most long")
    holder = F.struct("anchor", "shard", "most")
    met = strings.groupBy("string").agg(F.min("least").alias("id"), F.collect_list(holder).alias("holders"))
    back = met.select("string", "id", F.explode("holders").alias("in")).where("in.most > id")
    back = back.select("in.anchor", "in.shard", F.col("string").alias("snippet"), "id", F.lit(0).cast("long").alias("name"), F.lit(True).alias("is_string"))
    both = dealt.withColumn("is_string", F.lit(False)).unionByName(back).repartition("anchor", "shard")
    return both.sortWithinPartitions("anchor", "shard", F.desc("is_string")).mapInArrow(read, RUNS)


def _earliest(snippets: DataFrame) -> DataFrame:
    """(name, first, last, earliest): for each distinct snippet, runs of places and
    the smallest document id that has the strings there."""
    dealt = written(_dealt(snippets), "dealt")
    if dealt.isEmpty():
        return _earliest_together(snippets)
    large = hinted(written(dealt.select("anchor").distinct(), "large-anchors"))
    return _earliest_together(snippets.join(large, "anchor", "left_anti")).unionByName(_earliest_across(dealt))


def _earliest_together(snippets: DataFrame) -> DataFrame:
    """What ``_earliest`` gives, for groups that fit into a task."""
    distinct = snippets.groupBy("anchor", "snippet").agg(F.min("id").alias("id")).withColumn("name", F.xxhash64("snippet"))

    def read(batches):
        held, begin, previous = [], 0, None

        def found():
            anchors, snippets, ids, names = zip(*held)
            table = repeated_intervals(snippets, np.array(ids, np.int64))
            change = np.ones(table.shape, bool)
            change[:, 1:] = table[:, 1:] != table[:, :-1]
            row, first = np.nonzero(change)
            last = np.append(first[1:] - 1, REACH)
            last[np.append(row[1:] != row[:-1], True)] = REACH
            columns = [np.array(anchors)[row], np.array(names)[row], first.astype(np.int32), last.astype(np.int32), table[row, first]]
            real = columns[-1] < np.iinfo(np.int64).max
            return pa.RecordBatch.from_arrays([pa.array(c[real]) for c in columns], schema)

        for batch in batches:
            alone = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] != previous:
                    if len(held) - begin == 1:
                        # The only snippet with its anchor is one interval, whole.
                        anchor, snippet, own, name = held.pop()
                        alone.append((anchor, name, 0, len(snippet) - LENGTH, own))
                    begin, previous = len(held), row[0]
                    if begin >= 4 * SHARD_ROWS:
                        yield found()
                        held.clear()
                        begin = 0
                held.append(row)
            columns = zip(*alone) if alone else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], schema)
        if held:
            yield found()

    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64()]
    schema = ["anchor", "name", "first", "last", "earliest"]
    return distinct.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(read, RUNS)


def _copies(docs: DataFrame) -> DataFrame:
    """(doc, runs): documents whose whole text an earlier one has too."""
    sized = docs.select("doc", "id", F.octet_length("text").alias("size"), F.unhex(F.md5("text")).alias("print")).where(F.col("size") >= LENGTH)
    groups = sized.groupBy("print").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    groups = hinted(written(groups.select("print", "low"), "equal-texts"))
    later = sized.join(groups, "print").where("id > low").dropDuplicates(["doc"])
    return later.select("doc", F.array(F.struct(F.lit(0).alias("a"), F.col("size").alias("b"))).alias("runs"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc, runs): the bytes to remove, as sorted (a, b) that may overlap."""
    copies = written(_copies(docs), "copies")
    snippets = _snippets(docs, docs.join(hinted(copies.select("doc")), "doc", "left_anti"))
    met = snippets.select("doc", "id", "start", "anchor", "name").join(_earliest(snippets), ["anchor", "name"]).where("earliest < id")
    runs = met.select("doc", (F.col("start") + F.col("first")).alias("a"), (F.col("start") + F.col("last") + LENGTH).alias("b"))
    return runs.groupBy("doc").agg(F.array_sort(F.collect_set(F.struct("a", "b"))).alias("runs")).unionByName(copies)


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, spans, kept): the removed spans of every document, joined
    where they touch, and the bytes that stay."""
    own = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1))
    texts = docs.select("doc_id", own.alias("id"), F.xxhash64("doc_id", "text").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    runs = written(repeated_spans(texts).withColumnRenamed("doc", "_doc"), "repeats")
    both = _packed(texts.select("doc_id", "doc", "text")).join(runs, F.col("doc") == F.col("_doc"), "left").select("doc_id", "text", "runs")

    def read(batches):
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            out = []
            for doc_id, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
                data, spans = unpack(text), []
                for run in runs or ():
                    if spans and run["a"] <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], run["b"])
                    else:
                        spans.append({"start": run["a"], "end": run["b"]})
                ends = [0] + [s["end"] for s in spans]
                starts = [s["start"] for s in spans] + [len(data)]
                kept = b"".join(data[a:b] for a, b in zip(ends, starts))
                out.append({"doc_id": doc_id, "n_bytes": len(data), "spans": spans, "kept": kept})
                if len(out) == 500:
                    yield pa.RecordBatch.from_pylist(out, schema)
                    out = []
            yield pa.RecordBatch.from_pylist(out, schema)

    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("spans", spans), ("kept", pa.binary())])
    return both.mapInArrow(read, "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary")


def repeated_bytes(spark, data_dir: str) -> DataFrame:
    """How much of every document repeats an earlier one, and what stays."""
    found = without_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return found.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
