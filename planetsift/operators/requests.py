"""Scoring requests: redelivery dedup, feature alignment, validation and the
request-stream analytics.

A request carries a MAP of feature values under free-form keys.  Alignment
turns it into the 21 ordered numeric columns by exact key match, so every
later step - rules, models, validation - works on plain columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planetsift.spec import FEATURES

VALID_MODELS: tuple[str, ...] = ("stacking", "random_forest", "lightgbm", "adaboost")
DEFAULT_MODEL = "stacking"
INF = float("inf")


def first_received(df: DataFrame, order_cols: Sequence[str] = ()) -> DataFrame:
    """One row per request_id: the copy with the least received_at (ties by
    ``order_cols``, e.g. file position).  An aggregate, so a redelivered id
    with many copies is combined map-side, never gathered whole."""
    rest = [c for c in df.columns if c != "request_id" and c not in order_cols]
    key = F.struct(F.col("received_at"), *[F.col(c) for c in order_cols])
    kept = df.groupBy("request_id").agg(F.min_by(F.struct(*[F.col(c) for c in rest]), key).alias("_r"))
    return kept.select("request_id", *[F.col(f"_r.{c}").alias(c) for c in rest])


def resolved_model(c: Column) -> Column:
    """The model a request asks for; NULL means the default stack."""
    return F.coalesce(c, F.lit(DEFAULT_MODEL))


def feature_value(features: Column, name: str) -> Column:
    """Map value under exactly ``name``; absent, NULL and NaN are missing,
    infinities are kept."""
    v = F.try_element_at(features, F.lit(name))
    return F.when(~F.isnan(v), v)


def align_features(df: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ()) -> DataFrame:
    """Request rows to ordered feature columns, the resolved model, the count
    of known keys and the sorted list of unknown keys."""
    keys = F.map_keys(F.col("features"))
    known = F.array(*[F.lit(f) for f in features])
    return df.select(
        "request_id",
        *[F.col(c) for c in keep],
        resolved_model(F.col("model_name")).alias("model"),
        *[feature_value(F.col("features"), f).alias(f) for f in features],
        F.size(F.filter(keys, lambda k: F.array_contains(known, k))).cast("int").alias("known_keys"),
        F.array_sort(F.filter(keys, lambda k: ~F.array_contains(known, k))).alias("unknown_keys"),
    )


def is_infinite(c: Column) -> Column:
    return F.coalesce(F.abs(c) == F.lit(INF), F.lit(False))


def bad_features(features: Sequence[str] = FEATURES) -> Column:
    """Names of features holding +/-Infinity, in feature order."""
    named = F.array(*[F.when(is_infinite(F.col(f)), F.lit(f)) for f in features])
    return F.filter(named, lambda x: x.isNotNull())


def error_reason(model: Column, bad: Column) -> Column:
    """Why a request cannot be scored, or NULL when it can."""
    return F.when(~model.isin(list(VALID_MODELS)), F.lit("unknown model")).when(
        F.size(bad) > 0, F.lit("non-finite feature")
    )


def validation_errors(aligned: DataFrame) -> DataFrame:
    """The aligned requests that cannot be scored, with the reason."""
    bad = bad_features()
    reason = error_reason(F.col("model"), bad)
    return aligned.select("request_id", "model", reason.alias("reason"), bad.alias("bad_features")).where(
        F.col("reason").isNotNull()
    )


def feature_missingness(aligned: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature: share of requests missing it, share with an infinite
    value, and the number of requests with any unknown key."""
    aggs = [F.count_if(F.size("unknown_keys") > 0).alias("_unknown")]
    for i, f in enumerate(features):
        aggs.append(F.avg(F.col(f).isNull().cast("double")).alias(f"m{i}"))
        aggs.append(F.avg(is_infinite(F.col(f)).cast("double")).alias(f"i{i}"))
    wide = aligned.agg(*aggs)
    rows = ", ".join(f"'{f}', m{i}, i{i}" for i, f in enumerate(features))
    long = wide.selectExpr("_unknown", f"stack({len(features)}, {rows}) as (feature, missing_share, infinite_share)")
    return long.select("feature", "missing_share", "infinite_share", F.col("_unknown").cast("long").alias("unknown_key_requests"))
