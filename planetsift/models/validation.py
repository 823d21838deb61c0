"""Out-of-fold evaluation of any ``pyspark.ml`` classifier or pipeline."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Estimator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planetsift.operators.prepare import weight_column
from planetsift.operators.ranking import seeded_hash, stratified_folds
from planetsift.session import shared_dir


def with_folds(rows: DataFrame, row_id: str, k: int, seed: int, label: str = "label", group: str | None = None) -> DataFrame:
    """Adds ``fold``, 0 to k - 1: equal shares of each class, or with ``group`` the same fold
    for all rows of a group, so that no group is both learned from and tested on."""
    if group is None:
        return stratified_folds(rows, label, row_id, k, seed)
    return rows.withColumn("fold", F.pmod(seeded_hash(seed, F.col(group)), F.lit(k)).cast("int"))


def out_of_fold(
    estimator: Estimator, folded: DataFrame, row_id: str, k: int, label: str = "label", class_weight: str | None = None, side_by_side: int = 8
) -> DataFrame | None:
    """(row_id, fold, label, oof_pred, oof_score): each row of ``folded`` once, scored by a copy
    of ``estimator`` fitted on the other folds.

    ``estimator`` is a classifier or a pipeline that ends in one; its label column is
    ``label``.  The score is the probability of class 1, or the margin of classifiers
    without probabilities.  ``class_weight`` ('balanced' or 'pos_ratio') adds a column
    ``weight``, computed from the training folds alone.  None if they lack a class.
    """
    shared_dir(folded.sparkSession)
    folded = folded.checkpoint()
    classes = {(r["fold"], r[label]) for r in folded.groupBy("fold", label).count().collect()}
    numbers = sorted({fold for fold, _ in classes})
    if any({y for f, y in classes if f != fold} != {0, 1} for fold in numbers):
        return None

    def scored(fold: int) -> DataFrame:
        train = weight_column(folded.where(F.col("fold") != fold), class_weight, label)
        out = estimator.copy().fit(train).transform(folded.where(F.col("fold") == fold).withColumn("weight", F.lit(1.0)))
        score = vector_to_array("probability" if "probability" in out.columns else "rawPrediction")[1]
        return out.select(row_id, "fold", label, F.col("prediction").cast("int").alias("oof_pred"), score.alias("oof_score"))

    with ThreadPoolExecutor(side_by_side) as pool:
        return reduce(DataFrame.unionByName, pool.map(scored, numbers))
