"""Value ranges of ordered statistics."""

import pytest
from pyspark.sql import functions as F

from planetsift.operators.ranking import bucketize


@pytest.mark.parametrize("buckets", [2, 10, 256])
def test_a_range_is_the_number_of_boundaries_below_a_key(spark, buckets):
    rows = spark.range(3000).select((F.col("id") % 3).alias("g"), (F.col("id") * F.col("id") % 997).cast("double").alias("key"))
    bounds = rows.groupBy("g").agg(F.percentile_approx("key", [i / buckets for i in range(1, buckets)], 10_000).alias("b"))
    found = bucketize(rows, ["g"], "key", buckets).join(bounds, "g").collect()
    assert len(found) == 3000
    assert all(r["_bucket"] == sum(b < r["key"] for b in r["b"]) for r in found)
