"""Keeps a stored unified table up to date with newer catalog exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planetsift.operators import harmonize as H
from planetsift.sources.versions import current_version, new_version, read_version
from planetsift.spec import UNIFIED_COLUMNS, CatalogSpec


def changed_objects(old: DataFrame, new: DataFrame) -> DataFrame:
    """(object_id, change, old_label, new_label) of every object whose row differs between two
    states of one mission's table, each with a row per object_id (null is one too).

    ``change`` is 'added', 'removed', 'relabelled', or 'remeasured' where the label stayed.
    Both states go through one aggregate on object_id, so each row is shuffled once.
    """
    state = F.struct("label", F.struct(*UNIFIED_COLUMNS).alias("row"))
    both = old.select("object_id", state.alias("old"), F.lit(None).alias("new")).unionByName(
        new.select("object_id", F.lit(None).alias("old"), state.alias("new"))
    )
    pairs = both.groupBy("object_id").agg(*[F.first(c, ignorenulls=True).alias(c) for c in ("old", "new")])
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(~F.col("old.label").eqNullSafe(F.col("new.label")), "relabelled")
        .when(~F.col("old.row").eqNullSafe(F.col("new.row")), "remeasured")
    )
    return pairs.select(
        "object_id", change.alias("change"), F.col("old.label").alias("old_label"), F.col("new.label").alias("new_label")
    ).where(F.col("change").isNotNull())


def unified_mission(catalog: DataFrame, spec: CatalogSpec) -> DataFrame:
    """The unified rows of one raw catalog with file position."""
    factors = H.depth_factors(H.depth_units(catalog.sparkSession, {spec: catalog}))
    return H.unify([H.harmonize(catalog, spec, factors, keep_order=True)])


def refresh_mission(table: str, catalog: DataFrame, spec: CatalogSpec) -> DataFrame:
    """Brings a mission's stored table to what unification gives for ``catalog``, a newer
    export with file position, and returns the objects that changed.

    ``table`` is a folder of versions (:mod:`planetsift.sources.versions`), one for each
    mission, so that other missions' rows aren't rewritten.  The new version becomes valid
    with its last file; until then, and if the refresh fails, readers get the old one.  The
    first refresh creates the table and reports all objects as added.
    """
    spark = catalog.sparkSession
    version, folder = current_version(spark, table), new_version(spark, table)
    unified_mission(catalog, spec).write.parquet(f"{folder}/rows")
    new = spark.read.parquet(f"{folder}/rows")
    old = new.limit(0) if version is None else read_version(spark, table, version)
    changed_objects(old, new).write.parquet(f"{folder}/changes")
    return spark.read.parquet(f"{folder}/changes")
