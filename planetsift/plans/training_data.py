"""Jobs over the preprocessed training table: labelled rows, the fitted
preprocessing statistics, folds, class weights and exported copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planetsift.operators import prepare as P
from planetsift.operators.ranking import stratified_folds as assign_folds
from planetsift.sources.tables import read_table
from planetsift.spec import FEATURES


def load_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled training rows: label as INT, non-finite features as NULL."""
    return P.labelled_rows(read_table(spark, data_dir, "training_set"))


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which features are wholly missing, and the exact median of the rest."""
    return P.feature_medians(load_training_rows(spark, data_dir))


def impute_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows with every kept feature's gaps filled by its median."""
    rows = load_training_rows(spark, data_dir)
    return P.impute(rows, P.fill_values(P.feature_medians(rows)))


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 42) -> DataFrame:
    """Ten shuffled folds that keep class proportions."""
    rows = load_training_rows(spark, data_dir).select("row_id", "label")
    return assign_folds(rows, "label", "row_id", k, seed).select("row_id", "label", "fold")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 'balanced' and 'pos_ratio' class weights of the labelled rows."""
    return P.class_weights(load_training_rows(spark, data_dir))


def training_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of training rows exported more than once under different ids."""
    raw = read_table(spark, data_dir, "training_set")
    return P.duplicate_groups(raw, ["mission", *FEATURES, "label"])


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of every training feature."""
    q = P.approx_quantiles(load_training_rows(spark, data_dir))
    return q.select(
        "feature", F.col("non_null").cast("long"),
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )


# ------------------------------------------ expected-result SQL (DuckDB)

FEATURE_LIST_SQL = "('" + "', '".join(FEATURES) + "')"

LOAD_TRAINING_ROWS_SQL = (
    "SELECT row_id, mission, CAST(TRY_CAST(trim(label) AS DOUBLE) AS INTEGER) AS label, "
    + ", ".join(f"CASE WHEN isfinite({f}) THEN {f} END AS {f}" for f in FEATURES)
    + " FROM training_set WHERE TRY_CAST(trim(label) AS DOUBLE) IN (0, 1)"
)

FEATURE_MEDIANS_SQL = f"""
WITH t AS ({LOAD_TRAINING_ROWS_SQL}),
long AS (UNPIVOT t ON {", ".join(FEATURES)} INTO NAME feature VALUE v),
f AS (SELECT * FROM (VALUES {", ".join(f"('{f}', {i + 1})" for i, f in enumerate(FEATURES))}) x(feature, position)),
m AS (SELECT feature, count(v) AS non_null, median(v) AS median FROM long GROUP BY feature)
SELECT f.feature, f.position, coalesce(m.non_null, 0) AS non_null, coalesce(m.non_null, 0) = 0 AS dropped,
  m.median FROM f LEFT JOIN m USING (feature)
"""

CLASS_WEIGHTS_SQL = f"""
WITH t AS ({LOAD_TRAINING_ROWS_SQL}),
c AS (SELECT label, count(*) AS rows FROM t GROUP BY label),
n AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM t)
SELECT 'balanced' AS mode, label, rows, n / (2.0 * rows) AS weight FROM c, n
UNION ALL
SELECT 'pos_ratio', label, rows, CASE WHEN label = 1 THEN neg / (pos + 1e-9) ELSE 1.0 END FROM c, n
"""

TRAINING_DUPLICATE_ROWS_SQL = f"""
SELECT min(row_id) AS first_row_id, count(*) AS copies, list_sort(list(row_id)) AS row_ids
FROM training_set GROUP BY mission, {", ".join(FEATURES)}, label HAVING count(*) >= 2
"""
