"""Harmonization: raw mission catalogs to one labelled, deduplicated table.

Per catalog, one ``select`` maps raw text columns onto the unified columns
(:func:`harmonize`).  The only data-dependent input is the depth unit, decided
from the whole raw catalog by :func:`depth_units` - one small aggregate that
is joined back as a single row.  :func:`unify` then stacks the catalogs,
drops unlabelled rows, guards against label leakage and keeps the first row
of each object in input order (:func:`dedup_first`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from planetsift.functions.columns import (
    disposition_token,
    label_from_token,
    null_double,
    parse_number,
)
from planetsift.operators.ranking import exact_median
from planetsift.sources.tables import ORDER_FILE, ORDER_ROW
from planetsift.spec import (
    DEPTH_FACTORS,
    FEATURES,
    FORBIDDEN_WORDS,
    UNIFIED_COLUMNS,
    CatalogSpec,
)

ORDER = "_order"

UNIFIED_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("mission", "object_id", "source_id_raw")]
    + [T.StructField("label", T.IntegerType())]
    + [T.StructField(c, T.DoubleType()) for c in FEATURES + ("epoch_bjd_raw", "epoch_bjd")]
)

DEPTH_UNIT_SCHEMA = T.StructType([
    T.StructField("mission", T.StringType()),
    T.StructField("source_column", T.StringType()),
    T.StructField("n_values", T.LongType()),
    T.StructField("max_value", T.DoubleType()),
    T.StructField("median_value", T.DoubleType()),
    T.StructField("unit", T.StringType()),
    T.StructField("factor", T.DoubleType()),
])


def pick_numeric(df: DataFrame, candidates: Sequence[str]) -> Column:
    """First candidate present in the table, coerced to a finite double.

    The choice is per table: a present but empty first candidate wins over a
    filled second one.  No candidate gives a typed all-NULL column.
    """
    for name in candidates:
        if name in df.columns:
            return parse_number(F.col(name))
    return null_double()


def pick_text(df: DataFrame, candidates: Sequence[str]) -> Column:
    """First candidate present in the table, as text exactly as stored."""
    for name in candidates:
        if name in df.columns:
            return F.col(name).cast("string")
    return F.lit(None).cast("string")


def map_label(df: DataFrame, spec: CatalogSpec) -> Column:
    """1, 0 or NULL from the first present label column and the vocabularies."""
    chosen = spec.resolve(df.columns, "label")
    if chosen is None:
        return F.lit(None).cast("int")
    return label_from_token(disposition_token(F.col(chosen)), spec.positive, spec.negative)


def classify_unit(max_value: Column, median_value: Column) -> Column:
    """'fraction', 'percent' or 'ppm' from the maximum and median of depths."""
    return (
        F.when(max_value.isNull() | median_value.isNull(), F.lit(None).cast("string"))
        .when((max_value <= 1) & (median_value <= 0.2), F.lit("fraction"))
        .when((max_value <= 100) & (median_value <= 10), F.lit("percent"))
        .otherwise(F.lit("ppm"))
    )


def unit_factor(unit: Column) -> Column:
    expr = F.lit(None).cast("double")
    for name, factor in DEPTH_FACTORS.items():
        expr = F.when(unit == name, F.lit(factor)).otherwise(expr)
    return expr


def depth_units(spark: SparkSession, catalogs: Mapping[CatalogSpec, DataFrame]) -> DataFrame:
    """Depth unit of each catalog from every raw row that holds a finite depth.

    One row per catalog: mission, source_column, n_values, max_value,
    median_value (exact), unit and factor.  A catalog without a depth column,
    or without any finite depth, has n_values 0 and NULL statistics.
    """
    names = spark.createDataFrame(
        [(spec.mission, spec.resolve(df.columns, "depth_ppm")) for spec, df in catalogs.items()],
        "mission string, source_column string",
    )
    parts = [
        df.select(F.lit(spec.mission).alias("mission"), parse_number(F.col(col)).alias("v"))
        for spec, df in catalogs.items()
        if (col := spec.resolve(df.columns, "depth_ppm")) is not None
    ]
    if not parts:
        stats = spark.createDataFrame([], "mission string, n_values long, max_value double, median_value double")
    else:
        values = parts[0]
        for p in parts[1:]:
            values = values.unionByName(p)
        values = values.where(F.col("v").isNotNull())
        maxima = values.groupBy("mission").agg(F.max("v").alias("max_value"))
        medians = exact_median(values, ["mission"], "v")
        stats = medians.join(maxima, "mission").select(
            "mission", "n_values", "max_value", F.col("median").alias("median_value")
        )
    out = names.join(stats, "mission", "left")
    unit = classify_unit(F.col("max_value"), F.col("median_value"))
    return out.select(
        "mission",
        "source_column",
        F.coalesce(F.col("n_values"), F.lit(0)).cast("long").alias("n_values"),
        "max_value",
        "median_value",
        unit.alias("unit"),
        unit_factor(unit).alias("factor"),
    )


def depth_factors(units: DataFrame) -> dict[str, dict]:
    """Mission -> {'unit', 'factor'} from :func:`depth_units`.

    The unit table has exactly one row per catalog spec, so bringing it to the
    driver is bounded by the number of catalogs; the factors then enter every
    row's expression as literals, with no join against the statistics.
    """
    return {r["mission"]: {"unit": r["unit"], "factor": r["factor"]}
            for r in units.select("mission", "unit", "factor").collect()}


def harmonized_columns(base: DataFrame, spec: CatalogSpec, factors: dict[str, dict]) -> dict[str, Column]:
    """Unified column name -> expression over a raw catalog; ``factors`` as
    returned by :func:`depth_factors`."""
    depth_factor = factors.get(spec.mission, {}).get("factor")
    ident = pick_text(base, spec.id_columns)
    out: dict[str, Column] = {
        "mission": F.lit(spec.mission),
        "object_id": ident,
        "source_id_raw": ident,
        "label": map_label(base, spec),
    }
    factor = F.lit(depth_factor).cast("double")
    for target in FEATURES:
        value = pick_numeric(base, spec.candidates(target))
        out[target] = value * factor if target == "depth_ppm" else value
    epoch = pick_numeric(base, spec.candidates("epoch_bjd_raw"))
    out["epoch_bjd_raw"] = epoch
    out["epoch_bjd"] = epoch + F.lit(spec.epoch_offset) if spec.epoch_offset else epoch
    return out


def harmonize(df: DataFrame, spec: CatalogSpec, factors: dict[str, dict],
              keep_order: bool = False) -> DataFrame:
    """One raw catalog mapped onto the 27 unified columns, one row per raw row.

    ``factors`` maps missions to depth factors (:func:`depth_factors`).  With
    ``keep_order`` the file-position columns of the scan are carried along.
    """
    exprs = harmonized_columns(df, spec, factors)
    cols = [exprs[c].alias(c) for c in UNIFIED_COLUMNS]
    if keep_order:
        cols += [F.col(ORDER_FILE), F.col(ORDER_ROW)]
    return df.select(*cols)


def union_sources(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union of harmonized catalogs; each frame's position in ``frames``
    becomes the leading part of the input-order key ``_order``."""
    out = None
    for rank, frame in enumerate(frames):
        ordered = frame.withColumn(ORDER, F.struct(F.lit(rank).alias("src"), F.col(ORDER_FILE).alias("file"), F.col(ORDER_ROW).alias("row")))
        ordered = ordered.drop(ORDER_FILE, ORDER_ROW)
        out = ordered if out is None else out.unionByName(ordered)
    return out


def check_leakage(columns: Sequence[str], forbidden: Sequence[str] = FORBIDDEN_WORDS) -> None:
    """Raise if any column name, lower-cased, contains a forbidden word."""
    bad = [c for c in columns if any(w in c.lower() for w in forbidden)]
    if bad:
        raise ValueError(f"label leakage: columns {bad} carry vetting outcomes")


def training_rows(df: DataFrame, forbidden: Sequence[str] = FORBIDDEN_WORDS) -> DataFrame:
    """Labelled rows only, label as INT; fails on leaking column names."""
    check_leakage(df.columns, forbidden)
    return df.where(F.col("label").isNotNull()).withColumn("label", F.col("label").cast("int"))


def dedup_first(df: DataFrame, keys: Sequence[str], order: str = ORDER) -> DataFrame:
    """Keep the first row in ``order`` of every key; NULL keys form one group.

    An aggregate (``min_by``) rather than a window: it combines map-side, so a
    key holding a large share of the rows is reduced before the shuffle
    instead of landing whole in one task.
    """
    rest = [c for c in df.columns if c not in keys and c != order]
    kept = df.groupBy(*keys).agg(F.min_by(F.struct(*[F.col(c) for c in rest]), F.col(order)).alias("_first"))
    return kept.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in rest])


def unify(frames: Sequence[DataFrame]) -> DataFrame:
    """Harmonized catalogs (with file order) to the unified training table."""
    stacked = union_sources(frames)
    labelled = training_rows(stacked)
    kept = dedup_first(labelled, ["mission", "object_id"])
    return kept.select(*UNIFIED_COLUMNS)
