"""The corpus pipeline on small tables made up here, with odd rows and clashing columns."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "zo", "pa") for b in ("n", "sta", "ri", "na", "lum", "vek", "do")]
# Names that the stages use for columns of their own.
CLASHING = ["size", "shard", "text_crc32", "slot", "virtual_slot", "_hash", "_row", "_share", "_order", "_copies", "_copy", "_bad", "doc", "held"]


def prose(r, n):
    return " ".join(r.choice(WORDS) + r.choice(["", "", "", ",", "."]) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    r = random.Random(12)
    passage = prose(r, 40)
    good = [prose(r, 120) for _ in range(60)]
    texts = {i: t for i, t in enumerate(good)}
    texts |= {100: good[0], 101: good[1] + " more", 102: prose(r, 30) + " " + passage, 103: None, 104: "", 105: "too short", 106: "word " * 200}
    return texts, passage


def write(spark, folder, texts, passage, repeat=()):
    rows = [(i, t, "en", ["a", "b", None][i % 3], len(t or ""), *["own"] * len(CLASHING)) for i, t in [*texts.items(), *repeat]]
    schema = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{c} string" for c in CLASHING)
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("x", passage), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_whole_pipeline(spark, tmp_path, corpus):
    texts, passage = corpus
    write(spark, tmp_path, texts, passage, repeat=[(5, texts[5])])
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in rows}
    # Copies, the benchmark passage and texts without substance are gone; the mix may leave out a few documents.
    assert kept <= set(range(60)) and len(kept) > 20
    assert all(r.text == texts[r.doc_id] and r["_hash"] == r.held == "own" for r in rows)
    assert {r.shard for r in rows} <= set(range(16))
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_stages_keep_columns_and_take_effect(spark, tmp_path, corpus):
    texts, passage = corpus
    write(spark, tmp_path, texts, passage, repeat=[(5, texts[5])])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    gone = {"quality rules": {103, 104, 105, 106}, "near duplicates": {100, 101}, "benchmark decontamination": {102}}
    for name, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        if name in gone:
            ids = {r.doc_id for r in out.select("doc_id").collect()}
            assert not ids & gone[name] and ids >= set(range(60))


def test_no_documents(spark, tmp_path):
    write(spark, tmp_path, {1: "x"}, "y")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").where(F.lit(False))
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path))
        assert not docs.count()
