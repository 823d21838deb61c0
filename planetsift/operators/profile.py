"""Profiling of the unified table and audit of the raw catalogs.

Every statistic here is one aggregate pass (partial aggregation on each
executor, one small merge) followed by work on the tiny result: counts,
shares, correlations and non-null counts never need the rows in order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planetsift.functions.columns import parse_number
from planetsift.operators.harmonize import harmonized_columns
from planetsift.spec import (
    AUDIT_ERROR_TOKENS,
    AUDIT_META_WORDS,
    AUDIT_REASONS,
    AUDIT_REDUNDANT_WORDS,
    AUDIT_SKY_PREFIXES,
    AUDIT_TIME_WORDS,
    DEPTH_CONVERSION_TEXT,
    NUMERIC_TARGETS,
    CatalogSpec,
)


def _is_missing(c: Column, numeric: bool) -> Column:
    return (c.isNull() | F.isnan(c)) if numeric else c.isNull()


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Rows per value of ``col``, with rank by count descending, ties by value."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy(F.col("rows").desc(), F.col(col).asc_nulls_first())
    return counts.withColumn("rank", F.row_number().over(w))


def class_balance(df: DataFrame, by: str = "mission", label: str = "label") -> DataFrame:
    """Rows per (source, class); rank orders classes by rows within a source."""
    counts = df.groupBy(by, label).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy(by).orderBy(F.col("rows").desc(), F.col(label).asc_nulls_first())
    return counts.withColumn("rank", F.row_number().over(w))


def missingness(df: DataFrame, top: int | None = 20) -> DataFrame:
    """Share of missing (NULL or NaN) values per column, highest first, ties by
    name; the first ``top`` with rank.  One aggregate pass over the table."""
    numeric = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    shares = df.agg(*[
        F.avg(_is_missing(F.col(c), c in numeric).cast("double")).alias(c) for c in df.columns
    ])
    stack = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    long = shares.selectExpr(f"stack({len(df.columns)}, {stack}) as (column_name, missing_share)")
    w = Window.orderBy(F.col("missing_share").desc_nulls_last(), F.col("column_name"))
    ranked = long.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= top) if top else ranked


def correlated_pairs(df: DataFrame, columns: Sequence[str], threshold: float = 0.90) -> DataFrame:
    """Pairs of columns whose absolute Pearson r, over rows where both are
    present, is at least ``threshold``.

    Each Arrow batch gives the sums of all pairs as products of two small
    matrices, so only one row per pair and task is shuffled.  Values are taken
    relative to the column's smallest, which keeps large offsets such as dates from
    swallowing the digits.  A constant side or fewer than two rows leaves r
    undefined instead of failing; NaN and infinite values count as missing.
    """
    pairs = list(combinations(columns, 2))
    if not pairs:
        return df.sparkSession.createDataFrame(
            [], "column_a string, column_b string, abs_r double, n_rows bigint, rank int"
        )

    def clean(c: str) -> Column:
        x = F.col(c).cast("double")
        return F.when(F.abs(x) < float("inf"), x)

    values = df.select(*[clean(c).alias(f"c{i}") for i, c in enumerate(columns)])
    least = values.agg(*[F.min(c) for c in values.columns]).first()
    origin = np.array([x or 0.0 for x in least])
    first, second = (np.array(side) for side in zip(*combinations(range(len(columns)), 2)))

    def sums(batches):
        total = np.zeros((6, len(pairs)))
        for batch in batches:
            x = np.stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns], 1) - origin
            there = (~np.isnan(x)).astype(float)
            x = np.nan_to_num(x)
            n, one, two, both = there.T @ there, x.T @ there, (x * x).T @ there, x.T @ x
            total += np.stack([m[i, j] for m, i, j in (
                (n, first, second), (one, first, second), (one, second, first),
                (two, first, second), (two, second, first), (both, first, second),
            )])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(pairs), dtype=np.int32)), *map(pa.array, total)], ["pair", "n", "x", "y", "xx", "yy", "xy"]
        )

    added = values.mapInArrow(sums, "pair int, n double, x double, y double, xx double, yy double, xy double")
    added = added.groupBy("pair").agg(*[F.sum(c).alias(c) for c in ("n", "x", "y", "xx", "yy", "xy")])
    moments = added.where("n >= 2").selectExpr(
        "pair", "n AS n_rows", "xy - x * y / n AS sxy", "xx - x * x / n AS sxx", "yy - y * y / n AS syy"
    )
    names = df.sparkSession.createDataFrame(
        [(i, a, b, columns.index(a), columns.index(b)) for i, (a, b) in enumerate(pairs)],
        "pair int, column_a string, column_b string, pos_a int, pos_b int",
    )
    r = F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))
    scored = moments.where((F.col("n_rows") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)).select(
        "pair", F.least(F.abs(r), F.lit(1.0)).alias("abs_r"), F.col("n_rows").cast("long").alias("n_rows")
    )
    kept = scored.where(F.col("abs_r").isNotNull() & ~F.isnan("abs_r") & (F.col("abs_r") >= threshold))
    # The pair list is fixed by the column list (n * (n - 1) / 2 rows).
    kept = kept.join(F.broadcast(names), "pair")
    # Rounded, so that equal correlations tie whatever order their sums were added in.
    w = Window.orderBy(F.round("abs_r", 12).desc(), F.col("pos_a"), F.col("pos_b"))
    return kept.withColumn("rank", F.row_number().over(w)).select(
        "column_a", "column_b", "abs_r", "n_rows", "rank"
    )


# ---------------------------------------------------------------- raw audit


def column_roles(spec: CatalogSpec, columns: Sequence[str]) -> dict[str, list[str]]:
    """Raw column names by role, resolved against a catalog's header."""
    present = set(columns)
    label = [c for c in spec.label_columns if c in present]
    used: list[str] = []
    for target in ("object_id",) + NUMERIC_TARGETS:
        chosen = spec.resolve(columns, target)
        if chosen is not None and chosen not in used and chosen not in label:
            used.append(chosen)
    alias = [a for a in spec.aliases(columns, "object_id") if a not in used and a not in label]
    return {"label": label, "used": used, "alias": alias}


def drop_reason(name: Column) -> Column:
    """Why an unused raw column is dropped: first matching rule on its
    lower-cased name."""
    low = F.lower(name)
    tokens = F.split(low, "_")
    err = F.arrays_overlap(tokens, F.array(*[F.lit(t) for t in AUDIT_ERROR_TOKENS]))
    sky = F.lit(False)
    for p in AUDIT_SKY_PREFIXES:
        sky = sky | low.startswith(p)
    meta = F.lit(False)
    for w in AUDIT_META_WORDS:
        meta = meta | low.contains(w)
    time = F.lit(False)
    for w in AUDIT_TIME_WORDS:
        time = time | low.contains(w)
    time = time & ~low.contains("tran")
    vetting = low.contains("disposition") | low.contains("tfopwg") | (low.contains("vet") & ~low.contains("fpflag"))
    redundant = F.lit(False)
    for w in AUDIT_REDUNDANT_WORDS:
        redundant = redundant | low.contains(w)
    tests = [err, sky, meta, time, vetting, redundant]
    expr = F.lit(AUDIT_REASONS[-1])
    for test, reason in reversed(list(zip(tests, AUDIT_REASONS[:-1]))):
        expr = F.when(test, F.lit(reason)).otherwise(expr)
    return expr


def non_null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, non_null_cells) for each column, from one aggregate."""
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"c{i}") for i, c in enumerate(columns)])
    rows = ", ".join(f"'{c}', c{i}" for i, c in enumerate(columns))
    return counts.selectExpr(f"stack({len(columns)}, {rows}) as (column_name, non_null_cells)")


def column_audit(catalogs: Mapping[CatalogSpec, DataFrame]) -> DataFrame:
    """One row per raw column of each catalog: role, drop reason, non-null cells."""
    out = None
    for spec, df in catalogs.items():
        columns = [c for c in df.columns if not c.startswith("_src_")]
        roles = column_roles(spec, columns)
        name = F.col("column_name")
        role = (
            F.when(name.isin(roles["label"]), "label")
            .when(name.isin(roles["used"]), "used")
            .when(name.isin(roles["alias"]), "alias")
            .otherwise("dropped")
        )
        part = non_null_counts(df, columns).select(
            F.lit(spec.mission).alias("mission"),
            name.alias("column_name"),
            role.alias("role"),
            F.when(role == "dropped", drop_reason(name)).alias("reason"),
            F.col("non_null_cells").cast("long").alias("non_null_cells"),
        )
        out = part if out is None else out.unionByName(part)
    return out


LINEAGE_TARGETS: tuple[str, ...] = ("object_id", "source_id_raw", "label") + NUMERIC_TARGETS


def feature_lineage(spark: SparkSession, catalogs: Mapping[CatalogSpec, DataFrame],
                    factors: Mapping[str, dict]) -> DataFrame:
    """Per catalog and unified target: chosen raw column, unchosen present
    aliases, depth conversion, and rows filled or lost to coercion (one
    aggregate pass per catalog)."""
    out = None
    for spec, df in catalogs.items():
        columns = [c for c in df.columns if not c.startswith("_src_")]
        raw = {t: spec.resolve(columns, t) for t in LINEAGE_TARGETS}
        base = df
        h = harmonized_columns(base, spec, dict(factors))
        aggs = []
        for i, t in enumerate(LINEAGE_TARGETS):
            aggs.append(F.count(h[t]).alias(f"f{i}"))
            lost = F.count_if(F.col(raw[t]).isNotNull() & h[t].isNull()) if raw[t] else F.lit(0)
            aggs.append(lost.cast("long").alias(f"l{i}"))
        counts = base.agg(*aggs)
        rows = ", ".join(f"{i}, f{i}, l{i}" for i in range(len(LINEAGE_TARGETS)))
        long = counts.selectExpr(f"stack({len(LINEAGE_TARGETS)}, {rows}) as (pos, rows_filled, rows_lost)")
        meta = spark.createDataFrame(
            [
                (spec.mission, t, raw[t], spec.aliases(columns, t) if raw[t] else [], i)
                for i, t in enumerate(LINEAGE_TARGETS)
            ],
            "mission string, target string, chosen_column string, aliases array<string>, pos int",
        )
        unit = factors.get(spec.mission, {}).get("unit")
        part = meta.join(long, "pos")
        conv = F.lit(DEPTH_CONVERSION_TEXT.get(unit)).cast("string")
        part = part.select(
            "mission", "target", "chosen_column", "aliases",
            F.when((F.col("target") == "depth_ppm") & F.col("chosen_column").isNotNull(), conv).alias("conversion"),
            F.col("rows_filled").cast("long").alias("rows_filled"),
            F.col("rows_lost").cast("long").alias("rows_lost"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def column_usage(audit: DataFrame, lineage: DataFrame) -> DataFrame:
    """Per catalog: used, label-only and alias counts (an alias counts once per
    target it could feed) and the total number of raw columns."""
    a = audit.groupBy("mission").agg(
        F.count_if(F.col("role") == "used").alias("used_columns"),
        F.count_if(F.col("role") == "label").alias("label_only"),
        F.count(F.lit(1)).alias("total_columns"),
    )
    l = lineage.groupBy("mission").agg(F.sum(F.size("aliases")).alias("alias_count"))
    return a.join(l, "mission", "left").select(
        "mission",
        F.col("used_columns").cast("long"),
        F.col("label_only").cast("long"),
        F.coalesce(F.col("alias_count"), F.lit(0)).cast("long").alias("alias_count"),
        F.col("total_columns").cast("long"),
    )


def unparsable_values(catalogs: Mapping[CatalogSpec, DataFrame]) -> DataFrame:
    """Raw texts in numeric source columns that the decimal rule rejects."""
    out = None
    for spec, df in catalogs.items():
        sources = spec.numeric_sources(df.columns)
        seen = []
        for col in sources.values():
            if col not in seen:
                seen.append(col)
        if not seen:
            continue
        stack = ", ".join(f"'{c}', `{c}`" for c in seen)
        long = df.selectExpr(f"stack({len(seen)}, {stack}) as (source_column, raw_value)")
        bad = long.where(F.col("raw_value").isNotNull() & parse_number(F.col("raw_value")).isNull())
        part = bad.groupBy("source_column", "raw_value").agg(F.count(F.lit(1)).alias("cells")).select(
            F.lit(spec.mission).alias("mission"), "source_column", "raw_value", "cells"
        )
        out = part if out is None else out.unionByName(part)
    return out
