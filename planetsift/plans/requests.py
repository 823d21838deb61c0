"""Jobs over the scoring-request log: alignment, validation, rule vetting and
request analytics.

Every request is first reduced to its earliest-received copy (an aggregate
keyed by request_id) and aligned to the 21 feature columns; rule vetting is
then a single projection, with no join between the rule outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planetsift.functions import rules as RU
from planetsift.functions.columns import utc_day
from planetsift.operators import requests as Q
from planetsift.plans.catalogs import unified_table
from planetsift.session import run_dir
from planetsift.sources.tables import ORDER_FILE, ORDER_ROW, read_table
from planetsift.spec import FEATURES


def raw_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_requests", keep_order=True)


def unique_requests(spark: SparkSession, data_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """One row per request_id, from its earliest-received copy; ``columns``
    limits what is carried through the dedup (the feature map is the widest
    column and analytics rarely need it)."""
    raw = raw_requests(spark, data_dir)
    if columns is not None:
        keep = ["request_id", "received_at", *[c for c in columns if c not in ("request_id", "received_at")]]
        raw = raw.select(*keep, ORDER_FILE, ORDER_ROW)
    return Q.first_received(raw, [ORDER_FILE, ORDER_ROW])


def aligned_requests(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    return Q.align_features(unique_requests(spark, data_dir), keep=keep)


def align_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's feature map as 21 ordered columns, with unknown keys."""
    return aligned_requests(spark, data_dir)


def request_validation_errors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Requests that cannot be scored, with the reason.  They are written apart
    from the scorable ones, and the quarantined table is returned."""
    out_dir = out_dir or run_dir(spark, "request_validation_errors")
    aligned = aligned_requests(spark, data_dir)
    Q.validation_errors(aligned).write.parquet(f"{out_dir}/quarantine.parquet")
    scorable = aligned.where(Q.error_reason(F.col("model"), Q.bad_features()).isNull())
    scorable.write.parquet(f"{out_dir}/scorable.parquet")
    return spark.read.parquet(f"{out_dir}/quarantine.parquet")


def request_feature_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of requests missing each feature or sending it as infinite."""
    return Q.feature_missingness(aligned_requests(spark, data_dir))


def _features() -> dict[str, Column]:
    return {f: F.col(f) for f in FEATURES}


def rule_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-match rule class and fixed confidence of every request."""
    f = _features()
    cls, conf = RU.cascade(f)
    return aligned_requests(spark, data_dir).select(
        "request_id",
        cls.alias("classification"),
        conf.alias("confidence_score"),
        RU.cascade_probabilities(cls).alias("probabilities"),
        RU.cascade_importance(f).alias("importance"),
        F.lit("rule-based").alias("model_used"),
    )


def plausibility_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible-range score, flag count and class of every request."""
    flags, score, cls = RU.plausibility(_features())
    return aligned_requests(spark, data_dir).select(
        "request_id", flags.alias("flags"), score.alias("score"), cls.alias("classification")
    )


def rule_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive, clamped rule confidence of every request."""
    f = _features()
    _, _, cls = RU.plausibility(f)
    return aligned_requests(spark, data_dir).select(
        "request_id", cls.alias("classification"), RU.rule_confidence(f, cls).alias("confidence")
    )


def rule_reasoning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable explanation of every request's rule verdict."""
    f = _features()
    _, _, verdict = RU.plausibility(f)
    n, listed, mes_above, band, text = RU.rule_reasoning(f, verdict)
    return aligned_requests(spark, data_dir).select(
        "request_id", verdict.alias("verdict"), n.alias("n_params"), listed.alias("flags_listed"),
        mes_above.alias("mes_above"), band.alias("snr_band"), text.alias("reasoning"),
    )


def vetting_columns() -> list[Column]:
    """All rule outputs of one aligned request, as one projection."""
    f = _features()
    c_cls, c_conf = RU.cascade(f)
    _, score, p_cls = RU.plausibility(f)
    text = RU.rule_reasoning(f, p_cls)[4]
    return [
        F.col("request_id"),
        c_cls.alias("cascade_class"),
        c_conf.alias("cascade_confidence"),
        score.alias("plausibility_score"),
        p_cls.alias("plausibility_class"),
        RU.rule_confidence(f, p_cls).alias("rule_confidence"),
        text.alias("reasoning"),
    ]


def vet(aligned: DataFrame) -> DataFrame:
    return aligned.select(*vetting_columns())


def vet_requests_rules(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole rule-vetting job: every request vetted, written as one table."""
    out_dir = out_dir or run_dir(spark, "vet_requests_rules")
    vet(aligned_requests(spark, data_dir)).write.mode("errorifexists").parquet(f"{out_dir}/vetted.parquet")
    return spark.read.parquet(f"{out_dir}/vetted.parquet")


def rule_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade verdict against plausibility verdict over all requests."""
    f = _features()
    c_cls, _ = RU.cascade(f)
    _, _, p_cls = RU.plausibility(f)
    both = aligned_requests(spark, data_dir).select(c_cls.alias("cascade_class"), p_cls.alias("plausibility_class"))
    return both.groupBy("cascade_class", "plausibility_class").agg(F.count(F.lit(1)).alias("requests")).select(
        "cascade_class", "plausibility_class", "requests",
        (F.col("cascade_class") == F.col("plausibility_class")).alias("agree"),
    )


def rules_vs_catalog_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the two rule verdicts line up with catalog labels."""
    unified = unified_table(spark, data_dir)
    f = {c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in FEATURES}
    c_cls, _ = RU.cascade(f)
    _, _, p_cls = RU.plausibility(f)
    entries = F.array(
        F.struct(F.lit("cascade").alias("rule"), c_cls.alias("rule_class")),
        F.struct(F.lit("plausibility").alias("rule"), p_cls.alias("rule_class")),
    )
    long = unified.select(F.col("label"), F.inline(entries))
    return long.groupBy("rule", "rule_class").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"),
    )


def hot_candidate_requests(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The candidates scored most often, with first and last submission."""
    reqs = unique_requests(spark, data_dir, ("candidate_ref", "model_name", "submitted_at")).where(
        F.col("candidate_ref").isNotNull()
    )
    counts = reqs.groupBy("candidate_ref").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("model_name").alias("models"),
        F.min("submitted_at").alias("first_submitted"),
        F.max("submitted_at").alias("last_submitted"),
    )
    ranked = counts.orderBy(F.col("requests").desc(), F.col("candidate_ref")).limit(top)
    return ranked.select(
        "candidate_ref", F.col("requests").cast("long"), F.col("models").cast("long"),
        "first_submitted", "last_submitted",
        F.row_number().over(Window.orderBy(F.col("requests").desc(), F.col("candidate_ref"))).alias("rank"),
    )


def late_request_report(spark: SparkSession, data_dir: str, late_after_seconds: float = 3600.0) -> DataFrame:
    """Per submission day: requests, late arrivals and the longest delay."""
    reqs = unique_requests(spark, data_dir, ("submitted_at",))
    delay = F.unix_micros("received_at") - F.unix_micros("submitted_at")
    return (
        reqs.select(utc_day(F.col("submitted_at")).alias("day"), (delay / 1e6).alias("delay"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("delay") > late_after_seconds).alias("late_requests"),
            F.max("delay").alias("max_delay_seconds"),
        )
    )


def approx_distinct_candidates_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per submission day: exact distinct requests and approximate distinct
    candidates (HyperLogLog++, about 1% relative standard error)."""
    reqs = raw_requests(spark, data_dir).withColumn("day", utc_day(F.col("submitted_at")))
    # Counted apart: together, each request would carry the sketch of candidates, 13 KB.
    requests = reqs.groupBy("day").agg(F.count_distinct("request_id").alias("requests"))
    candidates = reqs.groupBy(F.col("day").alias("same_day")).agg(
        F.approx_count_distinct("candidate_ref", 0.01).cast("double").alias("approx_candidates")
    )
    return requests.join(candidates, F.col("day").eqNullSafe(F.col("same_day"))).drop("same_day")


# ------------------------------------------ expected-result SQL (DuckDB)

UNIQUE_REQUESTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at) AS rn FROM scoring_requests
) WHERE rn = 1
"""

LATE_REQUEST_REPORT_SQL = f"""
SELECT CAST(timezone('UTC', submitted_at) AS DATE) AS day, count(*) AS requests,
  count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(submitted_at) > 3600e6) AS late_requests,
  max((epoch_us(received_at) - epoch_us(submitted_at)) / 1e6) AS max_delay_seconds
FROM ({UNIQUE_REQUESTS_SQL}) GROUP BY ALL
"""

HOT_CANDIDATE_REQUESTS_SQL = f"""
SELECT candidate_ref, count(*) AS requests, count(DISTINCT model_name) AS models,
  min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted,
  CAST(row_number() OVER (ORDER BY count(*) DESC, candidate_ref) AS INTEGER) AS rank
FROM ({UNIQUE_REQUESTS_SQL}) WHERE candidate_ref IS NOT NULL
GROUP BY candidate_ref ORDER BY rank LIMIT 20
"""
