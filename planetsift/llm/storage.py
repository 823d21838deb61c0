"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planetsift.session import run_dir


def written(df: DataFrame, name: str, **options: str) -> DataFrame:
    """``df`` as a Parquet table of its own: computed once, and safe when executors are lost."""
    path = run_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hinted(df: DataFrame, most_rows: int = 200_000, most_bytes: int = 16 << 20) -> DataFrame:
    """``df``, a written table, marked for broadcast if it has few rows and its files are small;
    beyond that Spark plans the join by itself."""
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return F.broadcast(df) if size <= most_bytes and df.count() <= most_rows else df
