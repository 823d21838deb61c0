"""Scans and sinks.

Tables are read from a data folder holding one Parquet dataset per table
(``<folder>/<name>.parquet``).  Where a job depends on file order - "keep the
first row" - the scan also returns the file path and the row's index inside
that file, read from Parquet's own metadata, so order survives any later
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_FILE = "_src_file"
ORDER_ROW = "_src_row"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, keep_order: bool = False) -> DataFrame:
    """One table of a data folder; with ``keep_order`` adds its file position."""
    df = spark.read.parquet(table_path(data_dir, name))
    if keep_order:
        cols = [F.col(c) for c in df.columns]
        df = df.select(
            *cols,
            F.col("_metadata.file_path").alias(ORDER_FILE),
            F.col("_metadata.row_index").alias(ORDER_ROW),
        )
    return df


def file_order(prefix_rank: int | None = None):
    """Sort key of a row in input order: (source rank, file path, row index)."""
    parts = [F.col(ORDER_FILE), F.col(ORDER_ROW)]
    if prefix_rank is not None:
        parts.insert(0, F.lit(prefix_rank))
    return F.struct(*parts)
