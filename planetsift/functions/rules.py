"""Rule-based vetting as column expressions: no model, no Python per row.

Each builder takes a mapping feature name -> Column (so the same rules run on
scoring requests and on the unified catalog table) and returns Columns.
Missing values are NULL; infinities compare as numbers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from planetsift.spec import FEATURES, FLAGS

CONFIRMED, CANDIDATE, FALSE_POSITIVE = "Confirmed", "Candidate", "False Positive"
CLASS_NAMES = (FALSE_POSITIVE, CANDIDATE, CONFIRMED)

# Plausible ranges per feature: (low, high, closed).  Open intervals unless
# closed is True.
PLAUSIBLE_RANGES: dict[str, tuple[float, float, bool]] = {
    "period_d": (0.5, 1000.0, False),
    "dur_h": (0.5, 24.0, False),
    "depth_ppm": (100.0, 50000.0, False),
    "impact": (0.0, 1.0, True),
    "ror": (0.001, 0.5, False),
    "prad_re": (0.1, 20.0, False),
    "a_au": (0.001, 10.0, False),
    "a_over_rstar": (1.0, 1000.0, False),
    "insol_earth": (0.1, 10000.0, False),
    "teq_k": (100.0, 3000.0, False),
    "teff_k": (2000.0, 10000.0, False),
    "logg_cgs": (3.0, 5.0, False),
    "radius_rsun": (0.1, 10.0, False),
    "mass_msun": (0.1, 5.0, False),
    "feh_dex": (-2.0, 1.0, False),
}

# Thresholds on the multiple event statistic and signal-to-noise ratio.
MES_STRONG = 7.1
MES_WEAK = 5.0
SNR_CASCADE = 10.0

# Confidence adjustments of the additive rule score.
CONFIDENCE_START = 50
CONFIDENCE_FLAG_PENALTY = {"fpflag_nt": 20, "fpflag_ss": 15, "fpflag_co": 15, "fpflag_ec": 25}
CONFIDENCE_CLASS_BONUS = {CONFIRMED: 15, CANDIDATE: 5, FALSE_POSITIVE: -10}
CONFIDENCE_MIN, CONFIDENCE_MAX = 15, 95

# Readable meaning of each false-positive flag, in listing order.
FLAG_MEANINGS = {
    "fpflag_nt": "not transit-like",
    "fpflag_ss": "significant secondary",
    "fpflag_co": "centroid offset",
    "fpflag_ec": "ephemeris match",
}


def _gt(c: Column, v: float) -> Column:
    """c > v, false when missing (and for NaN, which is never a number here)."""
    return F.coalesce((c > F.lit(v)) & ~F.isnan(c), F.lit(False))


def _is_one(c: Column) -> Column:
    return F.coalesce(c == F.lit(1.0), F.lit(False))


def cascade(f: Mapping[str, Column]) -> tuple[Column, Column]:
    """First-match class and fixed confidence from the flags, MES and SNR;
    missing inputs count as 0."""
    z = {k: F.coalesce(f[k], F.lit(0.0)) for k in FLAGS + ("mes", "snr")}
    flag_sum = z["fpflag_nt"] + z["fpflag_ss"] + z["fpflag_co"] + z["fpflag_ec"]
    flagged = _gt(flag_sum, 0.0)
    strong = _gt(z["mes"], MES_STRONG) & _gt(z["snr"], SNR_CASCADE)
    weak = _gt(z["mes"], MES_WEAK)
    cls = (
        F.when(flagged, F.lit(FALSE_POSITIVE))
        .when(strong, F.lit(CONFIRMED))
        .when(weak, F.lit(CANDIDATE))
        .otherwise(F.lit(FALSE_POSITIVE))
    )
    conf = F.when(flagged, 85.0).when(strong, 80.0).when(weak, 65.0).otherwise(70.0)
    return cls, conf.cast("double")


def cascade_probabilities(cls: Column) -> Column:
    """0.7 for the chosen class, 0.1 for each other."""
    return F.create_map(*[
        x for name in CLASS_NAMES for x in (F.lit(name), F.when(cls == name, 0.7).otherwise(0.1))
    ])


def cascade_importance(f: Mapping[str, Column], features=FEATURES) -> Column:
    """Each present feature mapped to abs(value) / 100."""
    entries = F.array(*[F.struct(F.lit(n).alias("k"), (F.abs(f[n]) / 100.0).alias("v")) for n in features])
    present = F.filter(entries, lambda e: e["v"].isNotNull())
    return F.map_from_entries(present)


def flag_count(f: Mapping[str, Column]) -> Column:
    """Number of flags exactly equal to 1."""
    total = F.lit(0)
    for k in FLAGS:
        total = total + _is_one(f[k]).cast("int")
    return total


def in_range(c: Column, low: float, high: float, closed: bool) -> Column:
    if closed:
        test = (c >= F.lit(low)) & (c <= F.lit(high))
    else:
        test = (c > F.lit(low)) & (c < F.lit(high))
    return F.coalesce(test & ~F.isnan(c), F.lit(False))


def plausibility(f: Mapping[str, Column]) -> tuple[Column, Column, Column]:
    """(flags, score, class): points for values in plausible ranges, +2 for
    strong MES, +1 for SNR above 5, -2 for one flag; two or more flags mean
    a false positive with no score."""
    flags = flag_count(f)
    points = F.when(flags == 1, F.lit(-2)).otherwise(F.lit(0))
    for name, (low, high, closed) in PLAUSIBLE_RANGES.items():
        points = points + in_range(f[name], low, high, closed).cast("int")
    points = points + F.when(_gt(f["mes"], MES_STRONG), 2).otherwise(0)
    points = points + F.when(_gt(f["snr"], 5.0), 1).otherwise(0)
    score = F.when(flags < 2, points).cast("int")
    cls = (
        F.when(flags >= 2, F.lit(FALSE_POSITIVE))
        .when(score >= 12, F.lit(CONFIRMED))
        .when(score >= 8, F.lit(CANDIDATE))
        .otherwise(F.lit(FALSE_POSITIVE))
    )
    return flags.cast("int"), score, cls


def rule_confidence(f: Mapping[str, Column], cls: Column) -> Column:
    """Additive confidence from MES, SNR, flags and the class, clamped."""
    total = F.lit(CONFIDENCE_START)
    total = total + F.when(_gt(f["mes"], MES_STRONG), 15).otherwise(0)
    total = total + F.when(_gt(f["mes"], 10.0), 10).otherwise(0)
    total = total + F.when(_gt(f["snr"], 10.0), 10).otherwise(0)
    total = total + F.when(_gt(f["snr"], 20.0), 5).otherwise(0)
    for k, penalty in CONFIDENCE_FLAG_PENALTY.items():
        total = total - F.when(_is_one(f[k]), penalty).otherwise(0)
    bonus = F.lit(0)
    for name, b in CONFIDENCE_CLASS_BONUS.items():
        bonus = F.when(cls == name, F.lit(b)).otherwise(bonus)
    total = total + bonus
    return F.least(F.greatest(total, F.lit(CONFIDENCE_MIN)), F.lit(CONFIDENCE_MAX)).cast("int")


def snr_band(snr: Column) -> Column:
    return F.when(_gt(snr, 10.0), "excellent").when(_gt(snr, 5.0), "good").otherwise("moderate")


def params_given(f: Mapping[str, Column], features=FEATURES) -> Column:
    total = F.lit(0)
    for n in features:
        total = total + f[n].isNotNull().cast("int")
    return total.cast("int")


def flags_listed(f: Mapping[str, Column]) -> Column:
    named = F.array(*[F.when(_is_one(f[k]), F.lit(text)) for k, text in FLAG_MEANINGS.items()])
    return F.filter(named, lambda x: x.isNotNull())


def _num(c: Column) -> Column:
    return F.when(c.isNull(), F.lit("unknown")).otherwise(F.format_string("%.4g", c))


def rule_reasoning(f: Mapping[str, Column], verdict: Column) -> tuple[Column, ...]:
    """(n_params, flags_listed, mes_above, snr_band, reasoning text)."""
    n = params_given(f)
    listed = flags_listed(f)
    mes_above = _gt(f["mes"], MES_STRONG)
    band = snr_band(f["snr"])
    flag_text = F.when(
        F.size(listed) > 0, F.concat(F.lit("False-positive flags raised: "), F.array_join(listed, ", "), F.lit("."))
    ).otherwise(F.lit("No false-positive flags raised."))
    verdict_text = (
        F.when(
            verdict == CONFIRMED,
            F.concat(
                F.lit("Verdict: Confirmed - a plausible planet with period "), _num(f["period_d"]),
                F.lit(" d, duration "), _num(f["dur_h"]), F.lit(" h and depth "), _num(f["depth_ppm"]),
                F.lit(" ppm."),
            ),
        )
        .when(verdict == CANDIDATE, F.lit("Verdict: Candidate - plausible, but needs follow-up."))
        .otherwise(F.lit("Verdict: False Positive - the signal is unlikely to be a planet."))
    )
    mes_text = F.when(mes_above, F.lit("MES is above the 7.1 detection threshold.")).otherwise(
        F.lit("MES is at or below the 7.1 detection threshold, or not given.")
    )
    text = F.concat_ws(
        " ",
        F.format_string("Based on %d of 21 parameters.", n),
        flag_text,
        verdict_text,
        mes_text,
        F.concat(F.lit("Signal-to-noise is "), band, F.lit(".")),
    )
    return n, listed, mes_above, band, text
