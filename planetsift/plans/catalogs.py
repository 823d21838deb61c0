"""Catalog jobs: harmonize, unify, profile and audit the raw mission catalogs.

Each public function takes a SparkSession and a data folder holding the raw
tables (``koi_catalog``, ``k2_catalog``, ``toi_catalog``) and returns a
DataFrame.  Jobs that must leave files behind (the unified table, reports)
write them under the session's shared folder and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planetsift.functions.columns import disposition_token, label_from_token, parse_number
from planetsift.operators import harmonize as H
from planetsift.operators import profile as P
from planetsift.operators.metrics import binary_auc_summary
from planetsift.session import run_dir
from planetsift.sources.exports import read_catalog
from planetsift.sources.tables import read_table
from planetsift.spec import CATALOG_TABLES, FEATURES, K2, KEPLER, PRESETS, TESS, UNIFIED_COLUMNS, CatalogSpec


def load_catalogs(spark: SparkSession, data_dir: str, specs=PRESETS) -> dict[CatalogSpec, DataFrame]:
    """Raw catalogs by spec, every column as stored, with file position."""
    return {s: read_table(spark, data_dir, CATALOG_TABLES[s.mission], keep_order=True) for s in specs}


def harmonized_frames(spark: SparkSession, data_dir: str, specs=PRESETS) -> tuple[list[DataFrame], DataFrame]:
    """Harmonized catalogs (in input order, with file position) and their
    depth-unit table."""
    catalogs = load_catalogs(spark, data_dir, specs)
    units = H.depth_units(spark, catalogs)
    factors = H.depth_factors(units)
    frames = [H.harmonize(df, spec, factors, keep_order=True) for spec, df in catalogs.items()]
    return frames, units


def unscaled_frames(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Harmonized catalogs with depths as stored, for jobs that only count rows or gaps:
    they need no pass that finds the depth units."""
    factors = {s.mission: {"factor": 1.0} for s in PRESETS}
    return [H.harmonize(df, spec, factors, keep_order=True) for spec, df in load_catalogs(spark, data_dir).items()]


def unified_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled, deduplicated 27-column table, written once for all who read it."""
    frames, _ = harmonized_frames(spark, data_dir)
    path = run_dir(spark, "unified-table")
    H.unify(frames).write.parquet(path)
    return spark.read.parquet(path)


def _harmonize_one(spark: SparkSession, data_dir: str, spec: CatalogSpec) -> DataFrame:
    catalogs = load_catalogs(spark, data_dir, (spec,))
    factors = H.depth_factors(H.depth_units(spark, catalogs))
    return H.harmonize(catalogs[spec], spec, factors)


def harmonize_kepler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kepler objects of interest mapped onto the unified columns."""
    return _harmonize_one(spark, data_dir, KEPLER)


def harmonize_k2(spark: SparkSession, data_dir: str) -> DataFrame:
    """K2 planets and candidates mapped onto the unified columns."""
    return _harmonize_one(spark, data_dir, K2)


def harmonize_tess(spark: SparkSession, data_dir: str) -> DataFrame:
    """TESS objects of interest mapped onto the unified columns."""
    return _harmonize_one(spark, data_dir, TESS)


def depth_unit_by_mission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog, whether its transit depth is a fraction, percent or ppm."""
    return H.depth_units(spark, load_catalogs(spark, data_dir))


def unify_catalogs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole harmonization job.

    Writes the unified table as UTF-8 CSV with a header and as Parquet, plus
    the column audit (dropped-column lists) and the feature lineage, then
    returns the Parquet table it wrote.  The leakage guard runs before
    anything is written.
    """
    return write_unified(load_catalogs(spark, data_dir), out_dir or run_dir(spark, "unify_catalogs"))


def write_unified(catalogs: dict[CatalogSpec, DataFrame], out_dir: str) -> DataFrame:
    """The files of :func:`unify_catalogs` for raw catalogs with file position."""
    H.check_leakage(UNIFIED_COLUMNS)
    spark = next(iter(catalogs.values())).sparkSession
    factors = H.depth_factors(H.depth_units(spark, catalogs))
    unified = H.unify([H.harmonize(df, spec, factors, keep_order=True) for spec, df in catalogs.items()])
    unified.write.mode("errorifexists").parquet(f"{out_dir}/unified.parquet")
    written = spark.read.parquet(f"{out_dir}/unified.parquet")
    # Spark's defaults trim texts and escape quotes with a backslash.
    written.write.mode("errorifexists").options(
        header=True, encoding="UTF-8", escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    ).csv(f"{out_dir}/unified.csv")
    audit = P.column_audit(catalogs)
    audit.where(F.col("role") == "dropped").write.mode("errorifexists").partitionBy("mission").option(
        "header", True
    ).csv(f"{out_dir}/dropped_columns")
    P.feature_lineage(spark, catalogs, factors).write.mode("errorifexists").json(f"{out_dir}/feature_lineage")
    return written


def unify_exports(spark: SparkSession, exports: dict[CatalogSpec, str], out_dir: str | None = None) -> DataFrame:
    """:func:`unify_catalogs` from the files that users download: ``exports`` names the
    file or folder of each catalog (:func:`read_catalog` says what they may hold).

    Each export is parsed once and stored as Parquet, which all later steps read.
    """
    out_dir = out_dir or run_dir(spark, "unify_exports")
    catalogs = {}
    for spec, path in exports.items():
        stored = f"{out_dir}/catalogs/{spec.mission}.parquet"
        read_catalog(spark, path).write.parquet(stored)
        catalogs[spec] = spark.read.parquet(stored)
    return write_unified(catalogs, out_dir)


# ----------------------------------------------------------------- profiles


def rows_by_mission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified rows per mission, largest first."""
    counts = P.value_counts(H.unify(unscaled_frames(spark, data_dir)), "mission")
    return counts.select("mission", F.col("rows").cast("long"), F.col("rank").cast("int"))


def rows_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified rows per label class with their share, largest first."""
    counts = P.value_counts(H.unify(unscaled_frames(spark, data_dir)), "label")
    total = F.sum("rows").over(Window.partitionBy())
    return counts.select(
        "label", F.col("rows").cast("long"), (F.col("rows") / total).alias("share"), F.col("rank").cast("int")
    )


def class_balance_by_mission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unified rows per (mission, class), ranked within the mission."""
    return P.class_balance(H.unify(unscaled_frames(spark, data_dir))).select(
        "mission", "label", F.col("rows").cast("long"), F.col("rank").cast("int")
    )


def missingness_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty unified columns with the largest share of missing values."""
    return P.missingness(H.unify(unscaled_frames(spark, data_dir)), 20).select(
        "column_name", "missing_share", F.col("rank").cast("int")
    )


CORRELATION_COLUMNS: tuple[str, ...] = ("label",) + FEATURES + ("epoch_bjd_raw", "epoch_bjd")


def correlated_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric unified column pairs with absolute Pearson r of at least 0.90."""
    return P.correlated_pairs(unified_table(spark, data_dir), CORRELATION_COLUMNS, 0.90).select(
        "column_a", "column_b", "abs_r", "n_rows", F.col("rank").cast("int")
    )


def column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role, drop reason and non-null count of every raw catalog column."""
    return P.column_audit(load_catalogs(spark, data_dir))


def feature_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source column, aliases, conversion and coverage of every unified target."""
    catalogs = load_catalogs(spark, data_dir)
    units = H.depth_units(spark, catalogs)
    return P.feature_lineage(spark, catalogs, H.depth_factors(units))


def column_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mission, raw columns feeding features, labels or aliases, of all."""
    catalogs = load_catalogs(spark, data_dir)
    units = H.depth_units(spark, catalogs)
    lineage = P.feature_lineage(spark, catalogs, H.depth_factors(units))
    return P.column_usage(P.column_audit(catalogs), lineage)


def unparsable_numeric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw texts in numeric source columns that do not parse as numbers."""
    return P.unparsable_values(load_catalogs(spark, data_dir)).select(
        "mission", "source_column", "raw_value", F.col("cells").cast("long")
    )


def disposition_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every raw disposition spelling maps to label 1, 0 or missing."""
    out = None
    for spec, df in load_catalogs(spark, data_dir).items():
        col = spec.resolve(df.columns, "label")
        if col is None:
            continue
        raw = F.col(col)
        token = disposition_token(raw)
        part = (
            df.select(raw.alias("raw"), token.alias("token"))
            .groupBy("token")
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(F.coalesce(F.col("raw"), F.lit("\u0000null"))).alias("raw_variants"),
            )
            .select(
                F.lit(spec.mission).alias("mission"),
                "token",
                label_from_token(F.col("token"), spec.positive, spec.negative).alias("label"),
                F.col("rows").cast("long"),
                F.col("raw_variants").cast("long"),
            )
        )
        out = part if out is None else out.unionByName(part)
    return out


def _labelled_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.training_rows(H.union_sources(unscaled_frames(spark, data_dir)))


def duplicate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects with several labelled rows before dedup, and whether they conflict."""
    labelled = _labelled_in_order(spark, data_dir)
    groups = labelled.groupBy("mission", "object_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("label").alias("distinct_labels"),
        F.min_by("label", H.ORDER).alias("kept_label"),
    )
    return groups.where(F.col("rows") >= 2).select(
        "mission",
        "object_id",
        F.col("rows").cast("long"),
        F.col("distinct_labels").cast("long"),
        F.col("kept_label").cast("int"),
        (F.col("distinct_labels") > 1).alias("conflicting"),
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mission: raw, labelled and kept rows, and the class split kept."""
    stacked = H.union_sources(unscaled_frames(spark, data_dir))
    before = stacked.groupBy("mission").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count("label").alias("labelled_rows")
    )
    kept = H.dedup_first(H.training_rows(stacked), ["mission", "object_id"]).groupBy("mission").agg(
        F.count(F.lit(1)).alias("kept_rows"),
        F.count_if(F.col("label") == 1).alias("kept_pos"),
        F.count_if(F.col("label") == 0).alias("kept_neg"),
    )
    missions = spark.createDataFrame([(s.mission,) for s in PRESETS], "mission string")
    return (
        missions.join(before, "mission", "left")
        .join(kept, "mission", "left")
        .select(
            "mission",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
              for c in ("raw_rows", "labelled_rows", "kept_rows", "kept_pos", "kept_neg")],
        )
    )


def catalog_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the Kepler catalog's own vetting score separates the classes."""
    df = read_table(spark, data_dir, CATALOG_TABLES["KEPLER"])
    scored = df.select(
        H.map_label(df, KEPLER).alias("label"), parse_number(F.col("koi_score")).alias("score")
    ).where(F.col("label").isNotNull() & F.col("score").isNotNull())
    found = binary_auc_summary(scored.withColumn("_all", F.lit(1)), ["_all"], "label", "score")
    # A total over at most one row: it also gives one where nothing is scored.
    counts = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_pos", "n_neg")]
    return found.agg(*counts, F.max("roc_auc").alias("roc_auc"), F.max("pr_auc").alias("pr_auc"))



# ------------------------------------------ expected-result SQL (DuckDB)

# Text that is a decimal number after trimming surrounding white space.
_NUM = "CASE WHEN regexp_matches(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"

DEPTH_UNIT_BY_MISSION_SQL = f"""
WITH v AS (
  SELECT 'KEPLER' AS mission, 'koi_depth' AS source_column, {_NUM.format(c="koi_depth")} AS v FROM koi_catalog
  UNION ALL SELECT 'K2', 'pl_trandep', {_NUM.format(c="pl_trandep")} FROM k2_catalog
  UNION ALL SELECT 'TESS', 'pl_trandep', {_NUM.format(c="pl_trandep")} FROM toi_catalog
),
s AS (SELECT mission, source_column, count(v) AS n_values, max(v) AS max_value, median(v) AS median_value
      FROM v WHERE isfinite(v) OR v IS NULL GROUP BY ALL),
u AS (SELECT *, CASE WHEN max_value IS NULL THEN NULL
                     WHEN max_value <= 1 AND median_value <= 0.2 THEN 'fraction'
                     WHEN max_value <= 100 AND median_value <= 10 THEN 'percent' ELSE 'ppm' END AS unit FROM s)
SELECT *, CASE unit WHEN 'fraction' THEN 1000000.0 WHEN 'percent' THEN 10000.0 WHEN 'ppm' THEN 1.0 END AS factor FROM u
"""

_TOKEN = "upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"

DISPOSITION_LABEL_MAP_SQL = f"""
WITH t AS (
  SELECT 'KEPLER' AS mission, koi_disposition AS raw, {_TOKEN.format(c="koi_disposition")} AS token FROM koi_catalog
  UNION ALL SELECT 'K2', disposition, {_TOKEN.format(c="disposition")} FROM k2_catalog
  UNION ALL SELECT 'TESS', tfopwg_disp, {_TOKEN.format(c="tfopwg_disp")} FROM toi_catalog
)
SELECT mission, token,
  CASE
    WHEN mission = 'KEPLER' AND token IN ('CONFIRMED', 'CANDIDATE', 'KOI', 'PC') THEN 1
    WHEN mission = 'KEPLER' AND token IN ('FALSE POSITIVE', 'FP', 'REFUTED') THEN 0
    WHEN mission = 'K2' AND token IN ('CONFIRMED', 'CANDIDATE', 'PC', 'KP', 'KNOWN PLANET') THEN 1
    WHEN mission = 'K2' AND token IN ('FALSE POSITIVE', 'FP', 'REFUTED', 'FA', 'FALSE ALARM') THEN 0
    WHEN mission = 'TESS' AND token IN ('CP', 'KP', 'PC', 'CONFIRMED', 'CANDIDATE', 'KNOWN PLANET') THEN 1
    WHEN mission = 'TESS' AND token IN ('FP', 'FA', 'FALSE POSITIVE', 'FALSE ALARM', 'REFUTED') THEN 0
  END AS label,
  count(*) AS rows, count(DISTINCT coalesce(raw, chr(0) || 'null')) AS raw_variants
FROM t GROUP BY mission, token
"""
