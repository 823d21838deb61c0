"""Training-table preparation: load labelled rows, learn per-feature
statistics, fill gaps, weight classes, find exported copies.

Per-feature statistics are computed on the long form (feature, value) so that
all features share one aggregate; their results are one row per feature, a
bound fixed by the feature list.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from planetsift.functions.columns import finite_or_null, parse_number
from planetsift.operators.ranking import exact_median
from planetsift.spec import FEATURES


def parse_label(c: Column) -> Column:
    """0 or 1 when the trimmed text is a number equal to 0 or 1 ('1.0' is 1);
    anything else - 'NA', empty, other text, other numbers - is NULL."""
    v = parse_number(c)
    return F.when(v.isin(0.0, 1.0), v.cast("int"))


def labelled_rows(df: DataFrame, label: str = "label", features: Sequence[str] = FEATURES,
                  keep: Sequence[str] = ("row_id", "mission")) -> DataFrame:
    """Rows with a 0/1 label, label as INT, non-finite feature values as NULL."""
    return df.select(
        *[F.col(c) for c in keep],
        parse_label(F.col(label)).alias("label"),
        *[finite_or_null(F.col(f)).alias(f) for f in features],
    ).where(F.col("label").isNotNull())


def long_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """(feature, position, value) for every row and feature; value may be NULL."""
    entries = F.array(*[
        F.struct(F.lit(f).alias("feature"), F.lit(i + 1).alias("position"), F.col(f).cast("double").alias("value"))
        for i, f in enumerate(features)
    ])
    return df.select(F.inline(entries))


def feature_list(spark: SparkSession, features: Sequence[str] = FEATURES) -> DataFrame:
    return spark.createDataFrame([(f, i + 1) for i, f in enumerate(features)], "feature string, position int")


def feature_medians(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature: non-null count, whether it is wholly missing (dropped) and
    its exact median (NULL when dropped)."""
    spark = df.sparkSession
    long = long_features(df, features)
    counts = long.groupBy("feature").agg(F.count("value").alias("non_null"))
    medians = exact_median(long, ["feature"], "value").select("feature", "median")
    return (
        feature_list(spark, features)
        .join(counts, "feature", "left")
        .join(medians, "feature", "left")
        .select(
            "feature",
            F.col("position").cast("int"),
            F.coalesce(F.col("non_null"), F.lit(0)).cast("long").alias("non_null"),
            (F.coalesce(F.col("non_null"), F.lit(0)) == 0).alias("dropped"),
            F.col("median").cast("double"),
        )
    )


def fill_values(stats: DataFrame) -> dict[str, float | None]:
    """Feature -> fill value; one row per feature, so bounded by the feature list."""
    return {r["feature"]: (None if r["dropped"] else r["median"]) for r in stats.collect()}


def impute(df: DataFrame, fills: Mapping[str, float | None], features: Sequence[str] = FEATURES) -> DataFrame:
    """Missing kept features take their fill value; dropped ones stay NULL."""
    out = []
    for c in df.columns:
        if c in features and fills.get(c) is not None:
            out.append(F.coalesce(F.col(c), F.lit(float(fills[c]))).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Both weighting schemes from class counts: 'balanced' n / (2 * n_class)
    and 'pos_ratio' (positives weigh neg / (pos + 1e-9), negatives 1)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    totals = df.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col(label) == 1).alias("_pos"),
        F.count_if(F.col(label) == 0).alias("_neg"),
    )
    # ``totals`` is a single global aggregate row.
    joined = counts.crossJoin(F.broadcast(totals))
    balanced = joined.select(
        F.lit("balanced").alias("mode"), F.col(label).cast("int").alias("label"),
        F.col("rows").cast("long"), (F.col("_n") / (2.0 * F.col("rows"))).alias("weight"),
    )
    pos_ratio = joined.select(
        F.lit("pos_ratio").alias("mode"), F.col(label).cast("int").alias("label"),
        F.col("rows").cast("long"),
        F.when(F.col(label) == 1, F.col("_neg") / (F.col("_pos") + F.lit(1e-9))).otherwise(F.lit(1.0)).alias("weight"),
    )
    return balanced.unionByName(pos_ratio)


def weight_column(df: DataFrame, mode: str | None, label: str = "label", out: str = "weight") -> DataFrame:
    """Attach per-row class weights computed from ``df`` itself (one training
    split), or weight 1 when ``mode`` is None."""
    if mode is None:
        return df.withColumn(out, F.lit(1.0))
    w = class_weights(df, label).where(F.col("mode") == mode).select(
        F.col("label").alias("_wl"), F.col("weight").alias(out)
    )
    # At most one row per class.
    return df.join(F.broadcast(w), df[label] == F.col("_wl")).drop("_wl")


def duplicate_groups(df: DataFrame, key_cols: Sequence[str], id_col: str = "row_id") -> DataFrame:
    """Groups of rows equal on ``key_cols`` (NULL equals NULL, NaN equals NaN,
    as in grouping) that hold two or more rows."""
    groups = df.groupBy(*key_cols).agg(
        F.min(id_col).alias("first_row_id"),
        F.count(F.lit(1)).alias("copies"),
        F.sort_array(F.collect_list(id_col)).alias("row_ids"),
    )
    return groups.where(F.col("copies") >= 2).select(
        F.col("first_row_id").cast("long"), F.col("copies").cast("long"), "row_ids"
    )


def approx_quantiles(df: DataFrame, probs: Sequence[float] = (0.1, 0.5, 0.9), accuracy: int = 10_000,
                     features: Sequence[str] = FEATURES) -> DataFrame:
    """Approximate quantiles per feature (rank error about 1 / accuracy) with
    exact non-null counts; each quantile is one of the feature's values."""
    long = long_features(df, features).where(F.col("value").isNotNull())
    return long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("non_null"),
        F.percentile_approx("value", list(probs), accuracy).alias("_q"),
    )
