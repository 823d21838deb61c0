"""Declarative description of the unified table and of each source catalog.

A :class:`CatalogSpec` says, for one source catalog, which raw column feeds
each unified column.  Every target lists candidate columns in priority order;
the first candidate that exists in the catalog's header wins, for the whole
table (the choice is made per table, never per row).  The three mission
presets at the bottom are the shipped configuration for transit vetting;
any other tabular source can be harmonized by writing another spec.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The 21 model features, in the fixed order every model and request uses.
FEATURES: tuple[str, ...] = (
    "period_d", "dur_h", "depth_ppm", "impact", "ror", "prad_re", "a_au",
    "a_over_rstar", "insol_earth", "teq_k", "teff_k", "logg_cgs",
    "radius_rsun", "mass_msun", "feh_dex", "mes", "snr",
    "fpflag_nt", "fpflag_ss", "fpflag_co", "fpflag_ec",
)

FLAGS: tuple[str, ...] = ("fpflag_nt", "fpflag_ss", "fpflag_co", "fpflag_ec")

# Numeric targets filled from source columns: the features plus the raw epoch.
NUMERIC_TARGETS: tuple[str, ...] = FEATURES + ("epoch_bjd_raw",)

# Output columns of the unified table, in order.
UNIFIED_COLUMNS: tuple[str, ...] = (
    ("mission", "object_id", "source_id_raw", "label")
    + FEATURES
    + ("epoch_bjd_raw", "epoch_bjd")
)

# Words that must never appear in a unified column name: a column carrying
# them would leak the vetting outcome into the features.
FORBIDDEN_WORDS: tuple[str, ...] = ("disposition", "tfopwg")

# Depth units, the factor that turns each into ppm, and the lineage text.
DEPTH_FACTORS: dict[str, float] = {"fraction": 1_000_000.0, "percent": 10_000.0, "ppm": 1.0}
DEPTH_CONVERSION_TEXT: dict[str, str] = {
    "fraction": "fraction → ppm (×1,000,000)",
    "percent": "percent → ppm (×10,000)",
    "ppm": "depth already in ppm",
}


@dataclass(frozen=True, eq=False)
class CatalogSpec:
    """How one source catalog maps onto the unified columns."""

    mission: str
    id_columns: tuple[str, ...]
    label_columns: tuple[str, ...]
    positive: tuple[str, ...]
    negative: tuple[str, ...]
    numbers: dict[str, tuple[str, ...]] = field(default_factory=dict)
    depth_column: str = "depth_ppm"
    epoch_offset: float = 0.0

    def candidates(self, target: str) -> tuple[str, ...]:
        if target in ("object_id", "source_id_raw"):
            return self.id_columns
        if target == "label":
            return self.label_columns
        return self.numbers.get(target, ())

    def resolve(self, columns: list[str] | tuple[str, ...], target: str) -> str | None:
        """The first candidate for ``target`` that is present in ``columns``."""
        present = set(columns)
        for name in self.candidates(target):
            if name in present:
                return name
        return None

    def aliases(self, columns: list[str] | tuple[str, ...], target: str) -> list[str]:
        """Present candidates of ``target`` that lost to the chosen one.

        Label sources are not aliases: a second disposition column is a label
        column in its own right.
        """
        if target == "label":
            return []
        present = set(columns)
        chosen = self.resolve(columns, target)
        return [c for c in self.candidates(target) if c in present and c != chosen]

    def numeric_sources(self, columns: list[str] | tuple[str, ...]) -> dict[str, str]:
        """Target -> chosen raw column, for every numeric target that resolves."""
        out = {}
        for target in NUMERIC_TARGETS:
            chosen = self.resolve(columns, target)
            if chosen is not None:
                out[target] = chosen
        return out


# Kepler objects of interest.  Label vocabularies: disposition tokens that
# mean planet or candidate (1) and false positive (0).
KEPLER = CatalogSpec(
    mission="KEPLER",
    id_columns=("kepid", "kepoi_name", "kepler_name"),
    label_columns=("koi_disposition", "koi_pdisposition"),
    positive=("CONFIRMED", "CANDIDATE", "KOI", "PC"),
    negative=("FALSE POSITIVE", "FP", "REFUTED"),
    numbers={
        "period_d": ("koi_period",),
        "dur_h": ("koi_duration",),
        "depth_ppm": ("koi_depth",),
        "impact": ("koi_impact",),
        "ror": ("koi_ror",),
        "prad_re": ("koi_prad",),
        "a_au": ("koi_sma",),
        "a_over_rstar": ("koi_dor",),
        "insol_earth": ("koi_insol",),
        "teq_k": ("koi_teq",),
        "teff_k": ("koi_steff",),
        "logg_cgs": ("koi_slogg",),
        "radius_rsun": ("koi_srad",),
        "mass_msun": ("koi_smass",),
        "feh_dex": ("koi_smet",),
        "mes": ("koi_max_mult_ev",),
        "snr": ("koi_model_snr",),
        "fpflag_nt": ("koi_fpflag_nt",),
        "fpflag_ss": ("koi_fpflag_ss",),
        "fpflag_co": ("koi_fpflag_co",),
        "fpflag_ec": ("koi_fpflag_ec",),
        "epoch_bjd_raw": ("koi_time0bk",),
    },
    # Kepler epochs are BKJD: BJD minus 2454833.0.
    epoch_offset=2454833.0,
)

# K2 planets and candidates.
K2 = CatalogSpec(
    mission="K2",
    id_columns=("pl_name", "hostname"),
    label_columns=("disposition",),
    positive=("CONFIRMED", "CANDIDATE", "PC", "KP", "KNOWN PLANET"),
    negative=("FALSE POSITIVE", "FP", "REFUTED", "FA", "FALSE ALARM"),
    numbers={
        "period_d": ("pl_orbper",),
        "dur_h": ("pl_trandur", "pl_trandurh"),
        "depth_ppm": ("pl_trandep",),
        "impact": ("pl_imppar",),
        "ror": ("pl_ratror",),
        "prad_re": ("pl_rade",),
        "a_au": ("pl_orbsmax",),
        "a_over_rstar": ("pl_ratdor",),
        "insol_earth": ("pl_insol",),
        "teq_k": ("pl_eqt",),
        "teff_k": ("st_teff",),
        "logg_cgs": ("st_logg",),
        "radius_rsun": ("st_rad",),
        "mass_msun": ("st_mass",),
        "feh_dex": ("st_met",),
        "mes": ("mes",),
        "snr": ("snr",),
        "fpflag_nt": ("fpflag_nt",),
        "fpflag_ss": ("fpflag_ss",),
        "fpflag_co": ("fpflag_co",),
        "fpflag_ec": ("fpflag_ec",),
        "epoch_bjd_raw": ("pl_tranmid",),
    },
)

# TESS objects of interest.  The planet/star radius ratio has no fallback:
# pl_ratdor is the scaled separation, a different quantity.
TESS = CatalogSpec(
    mission="TESS",
    id_columns=("toi", "tid"),
    label_columns=("tfopwg_disp",),
    positive=("CP", "KP", "PC", "CONFIRMED", "CANDIDATE", "KNOWN PLANET"),
    negative=("FP", "FA", "FALSE POSITIVE", "FALSE ALARM", "REFUTED"),
    numbers={
        "period_d": ("pl_orbper",),
        "dur_h": ("pl_trandurh", "pl_trandur"),
        "depth_ppm": ("pl_trandep",),
        "impact": ("pl_imppar",),
        "ror": ("pl_ratror",),
        "prad_re": ("pl_rade",),
        "a_au": ("pl_orbsmax",),
        "a_over_rstar": ("pl_ratdor",),
        "insol_earth": ("pl_insol",),
        "teq_k": ("pl_eqt",),
        "teff_k": ("st_teff",),
        "logg_cgs": ("st_logg",),
        "radius_rsun": ("st_rad",),
        "mass_msun": ("st_mass",),
        "feh_dex": ("st_met",),
        "mes": ("mes",),
        "snr": ("snr",),
        "fpflag_nt": ("fpflag_nt",),
        "fpflag_ss": ("fpflag_ss",),
        "fpflag_co": ("fpflag_co",),
        "fpflag_ec": ("fpflag_ec",),
        "epoch_bjd_raw": ("pl_tranmid",),
    },
)

PRESETS: tuple[CatalogSpec, ...] = (KEPLER, K2, TESS)

# Table name of each mission's raw catalog in a data folder.
CATALOG_TABLES: dict[str, str] = {
    "KEPLER": "koi_catalog",
    "K2": "k2_catalog",
    "TESS": "toi_catalog",
}

# Column-audit vocabularies, tested on the lower-cased column name in order.
# 1. underscore-separated tokens that mark uncertainties and limits
AUDIT_ERROR_TOKENS = ("err", "err1", "err2", "unc", "ulim", "llim", "sigma", "errp", "errm")
# 2. prefixes of sky coordinates and astrometry
AUDIT_SKY_PREFIXES = ("ra", "dec", "glat", "glon", "elon", "elat", "pmra", "pmdec", "par", "parallax", "dist")
# 3. substrings of identifiers, names and provenance metadata
AUDIT_META_WORDS = (
    "_id", "id_", "name", "tic", "kic", "kepoi", "kepid", "hostname", "url", "source",
    "facility", "ref", "bib", "disc", "fov", "sector", "camera", "ccd",
)
# 4. substrings of timestamps (unless the name also contains "tran")
AUDIT_TIME_WORDS = ("date", "mjd", "jd", "bjd", "time")
# 6. substrings of alternate encodings of used quantities
AUDIT_REDUNDANT_WORDS = ("depth", "trandep", "tran", "ratror", "ratdor")

AUDIT_REASONS = (
    "uncertainty/limits (excluded for v1)",
    "sky coordinates/astrometry",
    "metadata/IDs/provenance",
    "timestamps/metadata",
    "label/vetting-only",
    "redundant/alternate encoding",
    "other/unmapped for v1",
)
