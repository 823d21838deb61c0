"""Distinct requests and candidates by day."""

from datetime import datetime

from planetsift.plans.requests import approx_distinct_candidates_daily


def test_days_count_requests_without_a_sketch_for_each(spark, tmp_path):
    # Made-up requests: one is delivered twice, one has no candidate, one no time.
    at = datetime(2024, 5, 1, 10)
    rows = [(1, at, "a"), (1, at, "a"), (2, at, None), (3, at, "b"), (4, None, "a")]
    spark.createDataFrame(rows, "request_id long, submitted_at timestamp, candidate_ref string").write.parquet(f"{tmp_path}/scoring_requests.parquet")
    df = approx_distinct_candidates_daily(spark, str(tmp_path))
    assert {(r.day and r.day.day, r.requests, r.approx_candidates) for r in df.collect()} == {(1, 3, 2.0), (None, 1, 1.0)}
    aggregates = [line for line in df._jdf.queryExecution().executedPlan().toString().split("\n") if "approx_count_distinct" in line]
    assert aggregates and not any("request_id" in line for line in aggregates)
