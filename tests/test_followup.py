"""Follow-up jobs on small hand-worked rows."""

import os

import pytest
from pyspark.sql import functions as F
from planetsift.spec import FEATURES


def _candidates(spark, periods):
    rows = spark.createDataFrame([(p,) for p in periods], "period_d double")
    return rows.select(*[F.col(f) if f == "period_d" else F.lit(None).cast("double").alias(f) for f in FEATURES])


def test_rationale_gives_a_reason_for_every_unified_column(spark, sf001, tmp_path):
    from planetsift.plans.reports import feature_rationale_report
    from planetsift.spec import UNIFIED_COLUMNS

    lines = feature_rationale_report(spark, sf001, str(tmp_path)).where("section = 'features'").orderBy("position").collect()
    assert [r["line"].split("**")[1] for r in lines] == list(UNIFIED_COLUMNS)
    text = [row["value"] for row in spark.read.text(str(tmp_path / "feature_rationale.txt")).collect()]
    assert {r["line"] for r in lines} <= set(text)
