"""Compares what a classifier learns from different sets of a catalog's columns."""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planetsift.models.preparing import ColumnSelection, EmptyColumnDropper, MedianImputer, NumericSelector
from planetsift.models.validation import out_of_fold, with_folds
from planetsift.operators import harmonize as H
from planetsift.operators import metrics as M
from planetsift.operators.prepare import weight_column
from planetsift.session import run_dir
from planetsift.sources.tables import read_table
from planetsift.spec import CATALOG_TABLES, FEATURES, KEPLER

KEEP = ["kepoi_name", "kepid", "label", "weight", "fold"]
METRICS = ("tn", "fp", "fn", "tp", "accuracy", "precision", "recall", "f1", "roc_auc")


def default_classifier() -> Estimator:
    return LogisticRegression(labelCol="label", weightCol="weight", regParam=0.001, maxIter=25, tol=1e-4)


def learner(classifier: Estimator) -> Pipeline:
    """``classifier`` after the preprocessing, all of it learned from the training rows."""
    return Pipeline(stages=[NumericSelector(keep=KEEP), EmptyColumnDropper(keep=KEEP), MedianImputer(keep=KEEP), classifier])


def kepler_feature_sets(catalog: DataFrame) -> dict[str, list[str]]:
    """'all' numeric columns but the id and the catalog's own score; the 'unified' columns that
    harmonization takes; and these with 'no_flags'.  Columns without numbers are left out."""
    numeric = NumericSelector(keep=["kepid", "koi_score", "label"]).fit(catalog).getOrDefault("columns")
    sources = KEPLER.numeric_sources(catalog.columns)
    unified = list(dict.fromkeys(sources[f] for f in FEATURES if f in sources))
    filled = ColumnSelection(columns=list(dict.fromkeys([*numeric, *unified]))).transform(catalog)
    found = EmptyColumnDropper().fit(filled).getOrDefault("columns")
    unified = [c for c in unified if c in found]
    return {
        "all": [c for c in numeric if c in found],
        "unified": unified,
        "no_flags": [c for c in unified if not c.startswith("koi_fpflag")],
    }


def evaluate_feature_sets(
    rows: DataFrame, sets: dict[str, list[str]], classifier: Estimator, out_dir: str, k: int = 10, seed: int = 42
) -> DataFrame:
    """One row of out-of-fold metrics per set of columns.  ``rows`` has kepoi_name, kepid, a 0/1
    label and the columns of all sets; candidates of one star share a fold.

    Writes the scores to ``out_dir``/oof/<set> and the learner fitted on all rows to
    ``out_dir``/model/<set>.  Metrics are NULL, and nothing is written, where the training
    folds lack a class or a set has no columns.
    """
    spark = rows.sparkSession
    folded = with_folds(rows, "kepoi_name", k, seed, group="kepid").checkpoint()
    supports = folded.agg(F.count_if(F.col("label") == 1).alias("support_pos"), F.count_if(F.col("label") == 0).alias("support_neg"))
    out = None
    for name, columns in sets.items():
        part = folded.select("kepoi_name", "kepid", "label", "fold", *columns)
        scores = out_of_fold(learner(classifier), part, "kepoi_name", k, class_weight="balanced") if columns else None
        facts = supports.withColumn("feature_set", F.lit(name)).withColumn("n_features", F.lit(len(columns)))
        if scores is None:
            found = facts.select("*", *[F.lit(None).cast("long" if m in ("tn", "fp", "fn", "tp") else "double").alias(m) for m in METRICS])
        else:
            scores.write.parquet(f"{out_dir}/oof/{name}")
            learner(classifier).fit(weight_column(part, "balanced")).write().save(f"{out_dir}/model/{name}")
            stored = spark.read.parquet(f"{out_dir}/oof/{name}").withColumn("feature_set", F.lit(name))
            counts = M.confusion_counts(stored, ["feature_set"], "label", "oof_pred").drop("support_pos", "support_neg")
            area = M.binary_auc_summary(stored, ["feature_set"], "label", "oof_score").select("feature_set", "roc_auc")
            found = facts.join(counts, "feature_set").join(area, "feature_set", "left")
        found = found.select("feature_set", "n_features", "support_pos", "support_neg", *METRICS)
        out = found if out is None else out.unionByName(found)
    out.write.parquet(f"{out_dir}/metrics")
    return spark.read.parquet(f"{out_dir}/metrics")


def compare_feature_sets(spark: SparkSession, data_dir: str, classifier: Estimator | None = None, out_dir: str | None = None) -> DataFrame:
    """Does a model gain from the Kepler columns that unification drops, and what does it lose
    without the vetting flags?  Any probabilistic classifier with ``label`` and ``weight``
    as its columns can take the place of the logistic regression."""
    catalog = read_table(spark, data_dir, CATALOG_TABLES["KEPLER"])
    labelled = catalog.withColumn("label", H.map_label(catalog, KEPLER)).where("label IS NOT NULL").dropDuplicates(["kepoi_name"])
    out_dir = out_dir or run_dir(spark, "compare_feature_sets")
    sets = kepler_feature_sets(labelled)
    columns = list(dict.fromkeys(c for s in sets.values() for c in s))
    numbers = ColumnSelection(keep=["kepoi_name", "kepid", "label"], columns=columns).transform(labelled)
    return evaluate_feature_sets(numbers, sets, classifier or default_classifier(), out_dir)
