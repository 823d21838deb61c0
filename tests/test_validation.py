"""Preprocessing stages, out-of-fold scores of any classifier, and comparison of feature sets."""

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.sql import functions as F

from planetsift.models.preparing import EmptyColumnDropper, MedianImputer, NumericSelector
from planetsift.models.validation import out_of_fold, with_folds
from planetsift.operators.metrics import binary_auc_summary
from planetsift.plans import feature_sets

# Made up: numbers as text with junk, a name, an empty column and all kinds of gaps.
ROWS = [
    (1, " 1.5 ", "K1", None, 1.0, 5, True),
    (2, "n/a", "K2", None, math.nan, None, True),
    (3, "7", "3", None, 3.0, 7, None),
    (4, None, "K4", None, math.inf, 6, False),
]
SCHEMA = "id long, `a.b` string, name string, none double, gaps double, whole int, yes boolean"


def test_stages_learn_their_columns_and_survive_a_reload(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    stages = [NumericSelector(keep=["id"]), EmptyColumnDropper(keep=["id"]), MedianImputer(keep=["id"], outputCol="x")]
    model = Pipeline(stages=stages).fit(df)
    assert [m.getOrDefault("columns") for m in model.stages] == [["a.b", "none", "gaps", "whole"], *[["a.b", "gaps", "whole"]] * 2]
    assert model.stages[2].getOrDefault("fills") == [1.5, 1.0, 6.0]
    model.write().save(str(tmp_path / "model"))
    for m in (model, PipelineModel.load(str(tmp_path / "model"))):
        out = m.transform(df).orderBy("id")
        assert out.columns == ["id", "a.b", "gaps", "whole", "x"]
        assert [r.x.toArray().tolist() for r in out.collect()] == [[1.5, 1.0, 5.0], [1.5, 1.0, 6.0], [7.0, 3.0, 7.0], [1.5, 1.0, 6.0]]
        other = spark.createDataFrame([(9, 4.0, "new")], "whole int, gaps double, more string")
        assert m.transform(other).first().x.toArray().tolist() == [1.5, 4.0, 9.0]


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up candidates: ``flag`` tells the label but for a tenth, ``noise`` doesn't."""
    u = lambda seed: F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(997)) / 997.0
    df = spark.range(300).select(F.col("id").cast("string").alias("kepoi_name"), "id", (u(1) > 0.4).cast("int").alias("label"))
    flag = F.when(u(2) < 0.1, 1 - F.col("label")).otherwise(F.col("label")).cast("double")
    return df.select("*", (F.col("id") % 40).alias("kepid"), u(3).alias("noise"), flag.alias("flag")).checkpoint()


def auc(scores):
    return binary_auc_summary(scores.withColumn("m", F.lit(1)), ["m"], "label", "oof_score").first()["roc_auc"]


@pytest.mark.parametrize("kind", [LogisticRegression, LinearSVC])
def test_any_classifier_scores_each_row_once(rows, kind):
    keep = ["kepoi_name", "id", "kepid", "label", "fold", "weight"]
    learner = Pipeline(stages=[MedianImputer(keep=keep), kind(labelCol="label", weightCol="weight", maxIter=10)])
    scores = out_of_fold(learner, with_folds(rows, "id", 4, 1), "id", 4, class_weight="balanced").checkpoint()
    assert scores.columns == ["id", "fold", "label", "oof_pred", "oof_score"]
    assert sorted(r.id for r in scores.collect()) == list(range(300))
    assert auc(scores) > 0.8


def test_groups_share_a_fold_and_single_classes_give_no_scores(rows):
    folded = with_folds(rows, "id", 5, 1, group="kepid")
    assert folded.groupBy("kepid").agg(F.count_distinct("fold").alias("n")).where("n > 1").count() == 0
    assert folded.select("fold").distinct().count() == 5
    assert out_of_fold(LogisticRegression(), folded.where("label = 1"), "id", 5) is None


def test_feature_sets_are_compared_on_the_same_folds(spark, rows, tmp_path):
    sets = {"all": ["noise", "flag"], "no_flags": ["noise"], "empty": []}
    got = feature_sets.evaluate_feature_sets(rows, sets, feature_sets.default_classifier(), str(tmp_path), k=3)
    got = {r.feature_set: r for r in got.collect()}
    assert {(r.support_pos, r.support_neg) for r in got.values()} == {(rows.where("label = 1").count(), rows.where("label = 0").count())}
    assert got["all"].roc_auc > 0.8 > 0.62 > got["no_flags"].roc_auc > 0.38
    assert got["empty"].n_features == 0 and got["empty"].roc_auc is None and got["empty"].tp is None
    assert spark.read.parquet(f"{tmp_path}/oof/all").select("kepoi_name").distinct().count() == 300
    assert PipelineModel.load(f"{tmp_path}/model/all").transform(rows.drop("noise", "label")).count() == 300
