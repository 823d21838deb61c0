"""Comparison of a Spark result with a DuckDB result over the same tables."""

import math
import os

import duckdb

TABLES = ("koi_catalog", "k2_catalog", "toi_catalog", "training_set", "fold_scores", "scoring_requests")


def duck(sql: str, data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def same_rows(spark_df, sql: str, data_dir: str):
    """Assert equal multisets of rows over the DuckDB result's columns."""
    cols, expected = duck(sql, data_dir)
    got = spark_df.select(*cols).collect()
    a = sorted((tuple(_norm(x) for x in r) for r in got), key=repr)
    b = sorted((tuple(_norm(x) for x in r) for r in expected), key=repr)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from DuckDB"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
