"""Token files: the ids of all documents, in order of doc_id, in compact blocks.

``write_tokens`` encodes texts with a tokenizer, counts all ids, and derives one
canonical Huffman code from the counts.  Documents are packed with it, dealt into ranges
of doc_id and written as blocks.  A block holds whole documents, its own marks and the
number of ids before it in its range, so it is read alone; any set of blocks can go to
any task.

The folder has three Parquet tables:

* ``code`` (id, length): the length of each id's code word, which fixes the code;
* ``ranges`` (range, start): how many ids precede each range of documents;
* ``blocks`` (range, start, doc_id, n_tokens, marks, bits): the documents of a block, how
  many ids each has, the bits of every 64 of them, and the packed ids.

A null text is empty and holds the end id alone, as an empty one does.  Rows that
repeat a doc_id stay apart, next to each other; a null doc_id comes first.  An empty table
gives files without blocks.  Columns other than doc_id and text are ignored.
"""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planetsift.llm.huffman import Code
from planetsift.llm.storage import written
from planetsift.session import run_dir

BLOCK_TOKENS = 1 << 18
# Sizes that bound a task's memory; results don't depend on them.
_ROWS, _WORDS, _KNOWN, _TOKENS = 2000, 50_000, 1_500_000, 1 << 20


class _Encoder:
    """Encodes texts; with ``by_word`` every distinct word once, as long as it is remembered."""

    def __init__(self, path: str, by_word: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores already
        from tokenizers import Tokenizer

        self.tokenizer, self.by_word = Tokenizer.from_file(path), by_word
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        self.number, self.ids, self.begins = {}, np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [np.zeros(0, np.uint32)], np.zeros(len(texts), np.int64)
        for at in range(0, len(texts), _WORDS):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[at : at + _WORDS], add_special_tokens=False)]
            sizes[at : at + len(found)] = [len(f) for f in found]
            ids.append(np.fromiter(itertools.chain.from_iterable(found), np.uint32))
        return np.concatenate(ids), sizes

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row and how many each text has."""
        if not self.by_word:
            return self._encode(texts.to_pylist())
        if len(self.number) > _KNOWN:
            self._forget()
        split = pc.ascii_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        new = [w for w in words if w not in self.number]
        ids, sizes = self._encode(new)
        self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
        self.ids = np.concatenate([self.ids, ids])
        self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum(sizes)])
        number = np.fromiter((self.number[w] for w in words), np.int64, len(words))[coded.indices.to_numpy()]
        begins, sizes = self.begins[number], self.begins[number + 1] - self.begins[number]
        total = np.concatenate([[0], np.cumsum(sizes)])
        borders = total[split.offsets.to_numpy() - split.offsets[0].as_py()]
        return self.ids[np.repeat(begins - total[:-1], sizes) + np.arange(total[-1])], np.diff(borders)


@functools.lru_cache(1)
def _encoder(path: str, by_word: bool) -> _Encoder:
    """One for all tasks of a Python worker, so that words are remembered between them."""
    return _Encoder(path, by_word)


def token_ids(docs: DataFrame, tokenizer: str, end_id: int | None = None, by_word: bool = False) -> DataFrame:
    """(doc_id, ids) with the ids of each whole text as unsigned 32-bit integers,
    little-endian, and ``end_id`` after them.  ``tokenizer`` is a file of the tokenizers
    library that all machines have.  Set ``by_word`` for tokenizers that drop white space and
    never join what it parts: every distinct word is then encoded once, with equal results."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer, by_word)
        for batch in (b.slice(at, _ROWS) for b in batches for at in range(0, b.num_rows, _ROWS)):
            ids, sizes = encoder(batch.column(1).fill_null(""))
            if end_id is not None:
                ids, sizes = np.insert(ids, np.cumsum(sizes), end_id), sizes + 1
            yield pa.RecordBatch.from_arrays([batch.column(0), _binaries(ids.astype("<u4"), sizes * 4)], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {_kind(docs)}, ids binary")


def _kind(df: DataFrame) -> str:
    return df.schema["doc_id"].dataType.simpleString()


def _binaries(data: np.ndarray | bytes, n_bytes: np.ndarray) -> pa.Array:
    """``data`` cut into values of so many bytes."""
    offsets = np.concatenate([[0], np.cumsum(n_bytes)]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(n_bytes), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _content(values: pa.Array) -> tuple[memoryview, np.ndarray]:
    """The bytes of all values in a row and where each begins."""
    offsets = np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1].astype(np.int64)
    data = values.buffers()[2]
    return memoryview(data if data is not None else b"")[offsets[0] : offsets[-1]], offsets - offsets[0]


def id_counts(tokens: DataFrame) -> DataFrame:
    """(id, n): how often each id occurs in all of ``tokens`` (ids)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            found = np.bincount(np.frombuffer(_content(batch.column(0))[0], "<u4"), minlength=len(total))
            found[: len(total)] += total
            total = found
        ids = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total[ids])], ["id", "n"])

    return tokens.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def _packed(tokens: DataFrame, code: Code) -> DataFrame:
    """(doc_id, n_tokens, marks, bits) of every document."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, begins = _content(batch.column(1))
            ids, begins, a = np.frombuffer(data, "<u4"), begins // 4, 0
            while a < batch.num_rows:
                b = max(a + 1, int(np.searchsorted(begins, begins[a] + _TOKENS, "right")) - 1)
                sizes = np.diff(begins[a : b + 1])
                bits, n_bytes, marks = code.pack(ids[begins[a] : begins[b]], sizes)
                columns = [pa.array(sizes), _binaries(marks.astype("<u2"), (sizes + 63) // 64 * 2), _binaries(bits, n_bytes)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), *columns], ["doc_id", "n_tokens", "marks", "bits"])
                a = b

    return tokens.select("doc_id", "ids").mapInArrow(pack, f"doc_id {_kind(tokens)}, n_tokens long, marks binary, bits binary")


def _blocks(ordered: DataFrame) -> DataFrame:
    """Neighbouring documents of a partition as blocks of about ``BLOCK_TOKENS`` ids."""

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, held, n_held = TaskContext.get().partitionId(), 0, [], 0

        def block() -> pa.RecordBatch:
            table = pa.Table.from_batches(held).combine_chunks()
            lists = [pa.array([table.column(i).to_pylist()], pa.list_(table.schema.field(i).type)) for i in (0, 1)]
            binaries = [pa.array([b"".join(table.column(i).to_pylist())], pa.binary()) for i in (2, 3)]
            return pa.RecordBatch.from_arrays(
                [pa.array([part]), pa.array([start]), *lists, *binaries], ["range", "start", "doc_id", "n_tokens", "marks", "bits"]
            )

        for batch in batches:
            total, a = np.concatenate([[0], np.cumsum(batch.column(1).to_numpy())]), 0
            while a < batch.num_rows:
                b = min(int(np.searchsorted(total, total[a] + BLOCK_TOKENS - n_held)), batch.num_rows)
                held.append(batch.slice(a, b - a))
                n_held, a = n_held + int(total[b] - total[a]), b
                if n_held >= BLOCK_TOKENS:
                    yield block()
                    start, held, n_held = start + n_held, [], 0
        if held:
            yield block()

    kind = _kind(ordered)
    schema = f"range long, start long, doc_id array<{kind}>, n_tokens array<long>, marks binary, bits binary"
    return ordered.mapInArrow(join, schema)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None, by_word: bool = False) -> None:
    """Writes the token files of ``docs`` to the new folder ``path``."""
    spark = docs.sparkSession
    tokens = written(token_ids(docs, tokenizer, end_id, by_word), "token-ids", compression="zstd")
    # One row per id of the vocabulary at most.
    counts = id_counts(tokens).orderBy("id").toArrow()
    ids = counts["id"].to_numpy()
    code = Code.of(ids, counts["n"].to_numpy())
    lengths = [(int(i), int(code.lengths[i])) for i in ids]
    spark.createDataFrame(lengths, "id long, length long").coalesce(1).write.parquet(f"{path}/code")
    # The checksum deals and orders documents that share a doc_id.
    order = ["doc_id", F.crc32("bits")]
    ordered = _packed(tokens, code).repartitionByRange(*order).sortWithinPartitions(*order)
    _blocks(ordered).write.option("compression", "none").parquet(f"{path}/blocks")
    sizes = spark.read.parquet(f"{path}/blocks").select("range", F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"))
    start, ranges = 0, []
    # One row per range, of which there are as many as tasks.
    for row in sizes.groupBy("range").agg(F.sum("n").alias("n")).orderBy("range").collect():
        ranges.append((row["range"], start))
        start += row["n"]
    spark.createDataFrame(ranges, "range long, start long").coalesce(1).write.parquet(f"{path}/ranges")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in token files: how many ids
    precede it, how many it has, and they as unsigned 32-bit integers, little-endian."""
    table = spark.read.parquet(f"{path}/code").orderBy("id").toArrow()
    code = Code(table["id"].to_numpy(), table["length"].to_numpy())
    ranges = spark.read.parquet(f"{path}/ranges").withColumnRenamed("start", "before")
    blocks = spark.read.parquet(f"{path}/blocks").join(F.broadcast(ranges), "range")

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, doc_ids, sizes, marks, bits = (column[i] for column in batch.columns)
                sizes = sizes.values.to_numpy()
                ids = code.unpack(bits.as_py(), sizes, np.frombuffer(marks.as_py(), "<u2"))
                columns = [pa.array(start.as_py() + np.cumsum(sizes) - sizes), pa.array(sizes), _binaries(ids.astype("<u4"), sizes * 4)]
                yield pa.RecordBatch.from_arrays([doc_ids.values, *columns], ["doc_id", "start", "n_tokens", "ids"])

    kind = blocks.schema["doc_id"].dataType.elementType.simpleString()
    stored = blocks.select((F.col("start") + F.col("before")).alias("start"), "doc_id", "n_tokens", "marks", "bits")
    return stored.mapInArrow(unpack, f"doc_id {kind}, start long, n_tokens long, ids binary")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, number and checksum of the ids of every document, read back from token files."""
    path = run_dir(spark, "token-files")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2, by_word=True)
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
