"""A training corpus from raw documents, stage by stage.

Each stage reads what the one before kept and writes its own result, so a run that
breaks off loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from planetsift.llm.decontamination import clean_documents
from planetsift.llm.jaccard import one_of_each
from planetsift.llm.mixing import mixed_copies
from planetsift.llm.quality_rules import keep_good
from planetsift.llm.sharding import shard_documents
from planetsift.llm.storage import written


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates on five-word shingles."""
    return one_of_each(docs, k=5, percent=80)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages."""
    return clean_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_copies(docs)


def sharding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The corpus with the shard of each document and its place there."""
    return shard_documents(spark, docs, 16, keep=docs.columns)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
