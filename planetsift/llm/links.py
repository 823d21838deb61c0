"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planetsift.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named
    after its smallest node.  Each step takes the smallest name among a node's
    neighbours and then the name that this name has, so long chains fold up fast.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    named = written(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "named")
    while True:
        near = both.join(named, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        closer = named.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("was"), F.least("component", "near").alias("component")
        )
        names = named.select(F.col("node").alias("_node"), F.col("component").alias("_of"))
        jumped = closer.join(names, F.col("component") == F.col("_node"), "left").select(
            "node", "was", F.least("component", "_of").alias("component")
        )
        named = written(jumped, "named")
        if not named.where("component < was").limit(1).count():
            return named.select("node", "component")
