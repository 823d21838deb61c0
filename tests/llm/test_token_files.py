"""Token files against the tokenizer itself, and the code against plain Huffman coding."""

import heapq
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from planetsift.llm import token_files
from planetsift.llm.huffman import SPAN, Code, code_lengths

# Made up: white space of all kinds, marks that combine, contractions, digits, long runs.
TEXTS = [
    None, "", " \n\t ", "One two.\nOne TWO", "it's 42 naïve cafés ́x", "Ὀδυσσεύς ΣΑΣ", "中文 text", "a b\rc",
    "x" * 3000, "word " * 70_000, "<|endoftext|> end", "One two.\nOne TWO", "#",
]


def ids_of(rows):
    return [(r.doc_id, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) for r in rows]


@pytest.mark.parametrize("name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_files_give_back_what_the_tokenizer_said(spark, tmp_path, name, by_word):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    docs = spark.createDataFrame([(100 - i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, start int").repartition(5)
    token_files.write_tokens(docs, str(tmp_path / "files"), path, end_id=2, by_word=by_word)
    got = sorted(ids_of(token_files.read_tokens(spark, str(tmp_path / "files")).collect()))
    plain, start = Tokenizer.from_file(path), 0
    for doc_id, text, found in zip(range(101 - len(TEXTS), 101), reversed(TEXTS), got):
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert found == (doc_id, start, len(ids), ids)
        start += len(ids)


def test_repeated_and_missing_ids_and_no_rows(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c"), (1, "d")], "doc_id long, text string")
    token_files.write_tokens(docs, str(tmp_path / "some"), path, end_id=2)
    got = sorted(ids_of(token_files.read_tokens(spark, str(tmp_path / "some")).collect()), key=lambda r: r[1])
    assert [r[0] for r in got] == [None, 1, 1, 1] and [r[1] for r in got] == np.cumsum([0] + [r[2] for r in got[:-1]]).tolist()
    token_files.write_tokens(docs.limit(0), str(tmp_path / "none"), path, end_id=2)
    assert token_files.read_tokens(spark, str(tmp_path / "none")).count() == 0


def test_blocks_are_cut_and_joined_alike(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 50)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.expr("repeat('word ', int(id % 30))").alias("text"))
    token_files.write_tokens(docs, str(tmp_path / "files"), path, end_id=2)
    assert spark.read.parquet(str(tmp_path / "files/blocks")).count() > 30
    rows = sorted(token_files.read_tokens(spark, str(tmp_path / "files")).collect())
    assert [r.n_tokens for r in rows] == [i % 30 + 1 for i in range(200)]
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows[:-1]]).tolist()


def test_code_words_are_as_short_as_can_be():
    r = np.random.default_rng(5)
    for n in (2, 3, 17, 900):
        counts = r.integers(1, 10_000, n)
        heap, bits = counts.tolist(), 0
        heapq.heapify(heap)
        while len(heap) > 1:
            both = heapq.heappop(heap) + heapq.heappop(heap)
            heapq.heappush(heap, both)
            bits += both
        lengths = code_lengths(counts, 30)
        assert (lengths * counts).sum() == bits and (0.5**lengths).sum() == 1
    # Fibonacci counts want a word of 29 bits; with a limit all words still fit.
    fib = [1, 1]
    while len(fib) < 30:
        fib.append(fib[-1] + fib[-2])
    assert code_lengths(np.array(fib), 40).max() == 29
    limited = code_lengths(np.array(fib), 6)
    assert limited.max() == 6 and (0.5**limited).sum() == 1


def test_words_of_one_length_follow_each_other():
    code = Code(np.array([3, 5, 8, 9]), np.array([2, 1, 3, 3]))
    assert [(int(code.words[i]), int(code.lengths[i])) for i in (5, 3, 8, 9)] == [(0, 1), (2, 2), (6, 3), (7, 3)]
    data, n_bytes, marks = code.pack(np.array([5, 3, 8, 9, 5]), np.array([3, 0, 2]))
    assert data == bytes([0b01011000, 0b11100000]) and n_bytes.tolist() == [1, 0, 1] and marks.tolist() == [6, 4]


def test_spans_of_every_length():
    r = np.random.default_rng(6)
    sizes = np.array([0, 1, SPAN - 1, SPAN, SPAN + 1, 10 * SPAN, 0, 777])
    ids = r.zipf(1.3, sizes.sum()) % 60_000
    code = Code.of(*np.unique(ids, return_counts=True))
    data, _, marks = code.pack(ids, sizes)
    assert (code.unpack(data, sizes, marks) == ids).all()
