"""Text reports built from the profiling and audit tables.

The reports are formatted with Spark string functions over the (small)
statistics tables and written as text; each returns its lines as a
DataFrame of (section, position, line) so callers can show or store them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planetsift.operators import harmonize as H
from planetsift.operators import profile as P
from planetsift.plans import catalogs as C
from planetsift.session import run_dir
from planetsift.spec import UNIFIED_COLUMNS

# What each unified column means and why it is kept.
FEATURE_REASONS = {
    "mission": "Which telescope's catalog the row comes from; noise and depth units differ between them.",
    "object_id": "Names the object, so that repeated rows can be found; never a model input.",
    "source_id_raw": "The identifier as the catalog spells it, to trace a row back.",
    "label": "1 for planets and candidates, 0 for false positives: what models learn.",
    "period_d": "Days between transits; very short ones are often binary stars.",
    "dur_h": "Hours a transit lasts, which must fit the period and the size of the star.",
    "depth_ppm": "Share of starlight lost; deep dips point to a star rather than a planet.",
    "impact": "How far from the star's centre the object crosses; grazing eclipses look like planets.",
    "ror": "Radius of the object relative to its star, which the depth should confirm.",
    "prad_re": "Radius in Earth radii; beyond about two Jupiters no planet is known.",
    "a_au": "Distance from the star, tied to the period by Kepler's third law.",
    "a_over_rstar": "Distance in stellar radii, which sets how long a transit can last.",
    "insol_earth": "Light received relative to Earth, from the star and the distance.",
    "teq_k": "Expected temperature of the object; extreme values hint at wrong parameters.",
    "teff_k": "Temperature of the star, to judge depth and radius by.",
    "logg_cgs": "Surface gravity of the star; low values mark giants, around which dips mislead.",
    "radius_rsun": "Radius of the star, which turns a depth into a size.",
    "mass_msun": "Mass of the star, which turns a period into a distance.",
    "feh_dex": "Metal content of the star; giant planets favour rich ones.",
    "mes": "Strength of the detection over all transits together.",
    "snr": "Depth of the transit relative to noise; weak signals are often chance.",
    "fpflag_nt": "Marks light curves that don't have the shape of a transit.",
    "fpflag_ss": "Marks a second eclipse, as binary stars show.",
    "fpflag_co": "Marks light that moves off the target during transit: a neighbour's eclipse.",
    "fpflag_ec": "Marks a period shared with another star, hence contamination.",
    "epoch_bjd_raw": "Time of a transit as the catalog gives it.",
    "epoch_bjd": "The same time on one scale for all missions.",
}


def _section(df: DataFrame, name: str, line, order) -> DataFrame:
    w = Window.orderBy(*order)
    return df.select(F.lit(name).alias("section"), F.row_number().over(w).alias("position"), line.alias("line"))


def _write(lines: DataFrame, path: str) -> DataFrame:
    lines.write.mode("errorifexists").parquet(path + ".parquet")
    written = lines.sparkSession.read.parquet(path + ".parquet")
    written.orderBy("section", "position").select("line").coalesce(1).write.mode("errorifexists").text(path + ".txt")
    return written


def unified_profile_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Counts by mission and class, top missingness, correlated pairs and
    class balance of the unified table, as report lines."""
    out_dir = out_dir or run_dir(spark, "unified_profile_report")
    unified = C.unified_table(spark, data_dir)
    by_mission = P.value_counts(unified, "mission")
    by_class = P.value_counts(unified, "label")
    missing = P.missingness(unified, 20)
    pairs = P.correlated_pairs(unified, C.CORRELATION_COLUMNS, 0.90)
    balance = P.class_balance(unified)
    pair_count = pairs.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("3 correlated pairs").alias("section"), F.lit(0).alias("position"),
        F.format_string("pairs with |r| >= 0.90: %d", F.col("n")).alias("line"),
    )
    lines = (
        _section(by_mission, "1 rows by mission", F.format_string("%s: %d", "mission", "rows"), ["rank"])
        .unionByName(_section(by_class, "2 rows by class", F.format_string("label %d: %d", "label", "rows"), ["rank"]))
        .unionByName(pair_count)
        .unionByName(_section(
            pairs, "3 correlated pairs",
            F.format_string("%s ~ %s: |r| = %.3f over %d rows", "column_a", "column_b", F.round("abs_r", 3), "n_rows"),
            ["rank"],
        ))
        .unionByName(_section(
            missing, "4 missingness", F.format_string("%s: %.1f%%", "column_name", F.round(F.col("missing_share") * 100, 1)),
            ["rank"],
        ))
        .unionByName(_section(
            balance, "5 class balance", F.format_string("%s label %d: %d", "mission", "label", "rows"),
            ["mission", "rank"],
        ))
    )
    return _write(lines, f"{out_dir}/unified_profile")


def feature_rationale_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-catalog dropped-column lists with reasons, why each unified column is kept,
    and a Markdown line per target naming its source column, aliases and conversion."""
    out_dir = out_dir or run_dir(spark, "feature_rationale_report")
    catalogs = C.load_catalogs(spark, data_dir)
    units = H.depth_units(spark, catalogs)
    audit = P.column_audit(catalogs).where(F.col("role") == "dropped")
    lineage = P.feature_lineage(spark, catalogs, H.depth_factors(units))
    dropped = audit.select(
        F.concat(F.lit("dropped "), F.col("mission")).alias("section"),
        F.row_number().over(Window.partitionBy("mission").orderBy("reason", "column_name")).alias("position"),
        F.format_string("%s - %s (%d non-null cells)", "column_name", "reason", "non_null_cells").alias("line"),
    )
    source = F.coalesce(F.concat(F.lit("`"), F.col("chosen_column"), F.lit("`")), F.lit("no source column"))
    aliases = F.when(F.size("aliases") > 0, F.concat(F.lit("; aliases: "), F.array_join("aliases", ", "))).otherwise(F.lit(""))
    conversion = F.coalesce(F.concat(F.lit("; "), F.col("conversion")), F.lit(""))
    rationale = lineage.select(
        F.concat(F.lit("rationale "), F.col("mission")).alias("section"),
        F.row_number().over(Window.partitionBy("mission").orderBy("target")).alias("position"),
        F.concat(
            F.lit("- **"), F.col("target"), F.lit("** from "), source, aliases, conversion,
            F.format_string("; %d rows filled, %d lost to coercion", "rows_filled", "rows_lost"),
        ).alias("line"),
    )
    reasons = spark.createDataFrame(
        [("features", i, f"- **{name}**: {FEATURE_REASONS[name]}") for i, name in enumerate(UNIFIED_COLUMNS, 1)],
        "section string, position int, line string",
    )
    return _write(dropped.unionByName(rationale).unionByName(reasons), f"{out_dir}/feature_rationale")
