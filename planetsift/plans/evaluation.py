"""Evaluation jobs over archived out-of-fold scores.

The input is ``fold_scores`` (model, row, fold, predicted class, score) joined
to the labels of the training table.  Every job is one or two aggregates;
curve statistics go through the distinct-score table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planetsift.functions import records as R
from planetsift.operators import metrics as M
from planetsift.plans.training_data import load_training_rows
from planetsift.session import run_dir
from planetsift.sources.tables import read_table

THRESHOLDS = tuple(round(0.05 * i, 2) for i in range(1, 20))


def stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fold_scores")


def scored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """fold_scores with the training label and mission of each row; rows
    without a 0/1 label drop out."""
    labels = load_training_rows(spark, data_dir).select("row_id", "label", "mission")
    return stored_scores(spark, data_dir).join(labels, "row_id")


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled confusion counts and ratios of each model's predicted classes."""
    return M.confusion_counts(scored_rows(spark, data_dir), ["model_name"])


def roc_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of each model's scores, ties counting half."""
    return M.binary_auc_summary(scored_rows(spark, data_dir), ["model_name"], "label", "oof_score").select(
        "model_name", "n_scored", "n_pos", "n_neg", "roc_auc"
    )


def pr_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points of each model's scores, with the anchor."""
    return M.pr_curve(scored_rows(spark, data_dir), ["model_name"], "label", "oof_score")


def pr_auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trapezoid area under each model's precision-recall curve."""
    return M.binary_auc_summary(scored_rows(spark, data_dir), ["model_name"], "label", "oof_score").select(
        "model_name", "pr_auc"
    )


def comparison(rows: DataFrame) -> DataFrame:
    """Side-by-side evaluation of every model in ``rows``."""
    base = rows.groupBy("model_name").agg(
        F.count_distinct("fold").cast("int").alias("folds"), F.count(F.lit(1)).alias("n_rows")
    )
    conf = M.confusion_counts(rows, ["model_name"])
    auc = M.binary_auc_summary(rows, ["model_name"], "label", "oof_score").select("model_name", "roc_auc", "pr_auc")
    return (
        base.join(conf, "model_name")
        .join(auc, "model_name", "left")
        .select(
            "model_name", "folds", F.col("n_rows").cast("long"), "support_pos", "support_neg",
            "tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1", "roc_auc", "pr_auc",
        )
    )


def model_comparison_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole evaluation job: writes the comparison table and returns it."""
    out_dir = out_dir or run_dir(spark, "model_comparison_report")
    comparison(scored_rows(spark, data_dir)).write.mode("errorifexists").parquet(f"{out_dir}/comparison.parquet")
    written = spark.read.parquet(f"{out_dir}/comparison.parquet")
    report = written.select(F.format_string(
        "%-14s folds=%d rows=%d acc=%.4f prec=%.4f rec=%.4f f1=%.4f roc_auc=%.4f pr_auc=%.4f tn=%d fp=%d fn=%d tp=%d",
        "model_name", "folds", "n_rows", "accuracy", "precision", "recall", "f1",
        F.coalesce("roc_auc", F.lit(float("nan"))), F.coalesce("pr_auc", F.lit(float("nan"))),
        "tn", "fp", "fn", "tp",
    ).alias("value"))
    report.coalesce(1).write.mode("errorifexists").text(f"{out_dir}/comparison.txt")
    return written


def metrics_by_mission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and mission: confusion counts, ratios and ROC area."""
    rows = scored_rows(spark, data_dir)
    keys = ["model_name", "mission"]
    conf = M.confusion_counts(rows, keys)
    auc = M.binary_auc_summary(rows, keys, "label", "oof_score").select(*keys, "roc_auc")
    return conf.join(auc, keys, "left")


def metrics_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and held-out fold: confusion counts, ratios and ROC area."""
    rows = scored_rows(spark, data_dir)
    keys = ["model_name", "fold"]
    conf = M.confusion_counts(rows, keys)
    auc = M.binary_auc_summary(rows, keys, "label", "oof_score").select(*keys, "roc_auc")
    return conf.join(auc, keys, "left")


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score against observed positive rate per model and score decile."""
    return M.calibration(scored_rows(spark, data_dir), ["model_name"], "label", "oof_score").select(
        "model_name", "bin", F.col("rows").cast("long"), "mean_score", "positive_rate"
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of each model at thresholds 0.05 .. 0.95."""
    swept = M.threshold_sweep(scored_rows(spark, data_dir), ["model_name"], "label", "oof_score", THRESHOLDS)
    return swept.select("model_name", "threshold", "tp", "fp", "fn", "tn", "precision", "recall", "f1")


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each pair of models predicts the same class for a row."""
    scores = stored_scores(spark, data_dir)
    # Distinct model names: one entry per trained model.
    models = [r[0] for r in scores.select("model_name").distinct().collect()]
    return M.pairwise_agreement(scores, "row_id", "model_name", "oof_pred", models)


def approx_roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area from 0.001-wide score bins: bounded state per model."""
    return M.binned_roc_auc(scored_rows(spark, data_dir), ["model_name"], "label", "oof_score", bins=1000)


# ------------------------------------------------------- stored predictions


def records(scores: DataFrame) -> DataFrame:
    """Prediction records from stored scores (P(1) in ``oof_score``)."""
    s = F.col("oof_score")
    ok = s.isNotNull()
    cls = F.when(~ok, F.lit(R.ERROR)).when(F.col("oof_pred") == 1, F.lit("Confirmed")).otherwise(F.lit("False Positive"))
    conf = F.when(ok, R.confidence_of(s)).otherwise(F.lit(0.0))
    return scores.select(
        "model_name",
        "row_id",
        cls.alias("classification"),
        conf.alias("confidence_score"),
        F.when(ok, R.binary_probabilities(s)).otherwise(R.empty_map()).alias("probabilities"),
        R.empty_map().alias("feature_importance"),
        F.col("model_name").alias("model_used"),
        F.when(ok, R.explanation(cls, conf)).otherwise(R.failed_reason(F.lit("no score"))).alias("prediction_reasoning"),
    )


def records_from_stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction records, as served, built from stored model scores."""
    return records(stored_scores(spark, data_dir))


def gate_stored_scores(spark: SparkSession, data_dir: str, threshold: float = R.DEFAULT_THRESHOLD) -> DataFrame:
    """Stored predictions below the confidence threshold become Uncertain."""
    rec = records_from_stored_scores(spark, data_dir)
    gated = R.gate(F.col("classification"), F.col("confidence_score"), threshold)
    return rec.select(
        "model_name", "row_id", "classification", "confidence_score",
        gated.alias("gated_class"),
        R.gate_summary(F.col("model_name"), gated, F.col("confidence_score"), threshold).alias("summary"),
    )


def explain_stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence band and explanation of each stored prediction."""
    rec = records_from_stored_scores(spark, data_dir).where(F.col("classification") != R.ERROR)
    return rec.select(
        "model_name", "row_id", "classification", "confidence_score",
        R.band(F.col("confidence_score")).alias("band"),
        R.kind(F.col("classification")).alias("kind"),
        F.col("prediction_reasoning").alias("reasoning"),
    )


def confidence_band_counts(spark: SparkSession, data_dir: str, threshold: float = R.DEFAULT_THRESHOLD) -> DataFrame:
    """Stored predictions per model, class and band, and how many are gated."""
    ex = explain_stored_scores(spark, data_dir)
    return ex.groupBy("model_name", "classification", "band").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("confidence_score") < threshold).alias("uncertain_rows"),
    )


# ------------------------------------------ expected-result SQL (DuckDB)

# Labelled rows as the jobs read them: label text that is a number 0 or 1.
LABELLED_SCORES_SQL = """
WITH labels AS (
  SELECT row_id, mission, CAST(TRY_CAST(trim(label) AS DOUBLE) AS INTEGER) AS label
  FROM training_set WHERE TRY_CAST(trim(label) AS DOUBLE) IN (0, 1)
)
SELECT s.*, l.label, l.mission FROM fold_scores s JOIN labels l USING (row_id)
"""

CONFUSION_METRICS_SQL = f"""
WITH s AS ({LABELLED_SCORES_SQL}),
c AS (
  SELECT model_name,
    count(*) FILTER (WHERE label = 0 AND oof_pred = 0) AS tn,
    count(*) FILTER (WHERE label = 0 AND oof_pred = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND oof_pred = 0) AS fn,
    count(*) FILTER (WHERE label = 1 AND oof_pred = 1) AS tp
  FROM s GROUP BY model_name
),
r AS (
  SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
            CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall
  FROM c
)
SELECT model_name, tp + fn AS support_pos, tn + fp AS support_neg, tn, fp, fn, tp,
  (tp + tn) / (tp + tn + fp + fn) AS accuracy, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r
"""

# Brute-force pair counting: every (positive, negative) pair of one model.
ROC_AUC_BY_MODEL_SQL = f"""
WITH s AS (SELECT * FROM ({LABELLED_SCORES_SQL}) WHERE oof_score IS NOT NULL),
n AS (SELECT model_name, count(*) AS n_scored, count(*) FILTER (WHERE label = 1) AS n_pos,
             count(*) FILTER (WHERE label = 0) AS n_neg FROM s GROUP BY model_name),
d AS (SELECT model_name, oof_score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label = 0) AS neg FROM s GROUP BY model_name, oof_score),
w AS (
  SELECT p.model_name, sum(p.pos * q.neg * CASE WHEN p.oof_score > q.oof_score THEN 1.0
                                               WHEN p.oof_score = q.oof_score THEN 0.5 ELSE 0 END) AS wins
  FROM d p JOIN d q ON p.model_name = q.model_name GROUP BY p.model_name
)
SELECT n.model_name, n_scored, n_pos, n_neg,
  CASE WHEN n_pos > 0 AND n_neg > 0 THEN wins / (n_pos * n_neg) END AS roc_auc
FROM n JOIN w USING (model_name)
"""

CALIBRATION_BINS_SQL = f"""
SELECT model_name, CAST(least(floor(10 * oof_score), 9) AS INTEGER) AS bin, count(*) AS rows,
  avg(oof_score) AS mean_score, avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS positive_rate
FROM ({LABELLED_SCORES_SQL}) WHERE oof_score IS NOT NULL GROUP BY ALL
"""

THRESHOLD_SWEEP_SQL = f"""
WITH s AS (SELECT * FROM ({LABELLED_SCORES_SQL}) WHERE oof_score IS NOT NULL),
t AS (SELECT CAST(round(0.05 * i, 2) AS DOUBLE) AS threshold FROM range(1, 20) r(i)),
c AS (
  SELECT model_name, threshold,
    count(*) FILTER (WHERE label = 1 AND oof_score >= threshold) AS tp,
    count(*) FILTER (WHERE label = 0 AND oof_score >= threshold) AS fp,
    count(*) FILTER (WHERE label = 1 AND oof_score < threshold) AS fn,
    count(*) FILTER (WHERE label = 0 AND oof_score < threshold) AS tn
  FROM s, t GROUP BY model_name, threshold
),
r AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
                CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT model_name, threshold, tp, fp, fn, tn, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM r
"""

MODEL_AGREEMENT_SQL = """
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS common_rows,
  count(*) FILTER (WHERE a.oof_pred = b.oof_pred) AS agree_rows,
  count(*) FILTER (WHERE a.oof_pred = b.oof_pred) / count(*) AS agreement
FROM fold_scores a JOIN fold_scores b ON a.row_id = b.row_id AND a.model_name < b.model_name
GROUP BY ALL
"""

CONFIDENCE_BAND_COUNTS_SQL = """
WITH r AS (
  SELECT model_name, CASE WHEN oof_pred = 1 THEN 'Confirmed' ELSE 'False Positive' END AS classification,
    100 * greatest(oof_score, 1 - oof_score) AS confidence_score
  FROM fold_scores WHERE oof_score IS NOT NULL
)
SELECT model_name, classification,
  CASE WHEN confidence_score > 80 THEN 'high' WHEN confidence_score > 60 THEN 'moderate' ELSE 'lower' END AS band,
  count(*) AS rows, count(*) FILTER (WHERE confidence_score < 70) AS uncertain_rows
FROM r GROUP BY ALL
"""
