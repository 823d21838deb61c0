"""Tables that are replaced as a whole while others read them.

A table is a folder with one numbered folder per version, each with its ``rows`` and the
``changes`` that led to it.  Changes are written last; the mark that Spark leaves when they
are complete is what makes the version valid.  So a job that fails at any point leaves the
table as it was, and a reader never sees half a version.  Versions stay until an owner
removes them.  One job at a time may write a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Each version's number and whether it is complete."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return {}
    names = [f.getPath().getName() for f in files.listStatus(folder) if f.isDirectory()]
    return {int(n): files.exists(hadoop.Path(f"{path}/{n}/changes/_SUCCESS")) for n in names if n.isdigit()}


def current_version(spark: SparkSession, path: str) -> int | None:
    """The newest complete version."""
    return max((n for n, complete in _versions(spark, path).items() if complete), default=None)


def read_version(spark: SparkSession, path: str, version: int | None = None, part: str = "rows") -> DataFrame:
    """The rows, or the ``changes``, of a version; the current one by default."""
    version = current_version(spark, path) if version is None else version
    if version is None:
        raise FileNotFoundError(f"{path} has no complete version")
    return spark.read.parquet(f"{path}/{version}/{part}")


def new_version(spark: SparkSession, path: str) -> str:
    """The folder for the next version: unused, also by versions that were never finished."""
    return f"{path}/{max(_versions(spark, path), default=0) + 1}"
