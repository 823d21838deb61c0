"""Hand-worked cases for the column rules, metrics and ordered statistics."""

import random

import pytest
from pyspark.sql import functions as F
from planetsift.functions import rules as RU
from planetsift.functions.columns import parse_number
from planetsift.operators import harmonize as H
from planetsift.operators import metrics as M
from planetsift.operators import prepare as P
from planetsift.operators.profile import correlated_pairs
from planetsift.operators.ranking import exact_median, stratified_folds
from planetsift.spec import FEATURES, K2, KEPLER, TESS


def test_number_rule(spark):
    df = spark.createDataFrame([(" 1.5 ",), ("1e3",), ("x",), ("NaN",), ("1d",), ("inf",), ("\t-2.5e-1\t",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_number(F.col("t"))).collect()]
    assert got == [1.5, 1000.0, None, None, None, None, -0.25, None]


def test_first_present_candidate_wins_even_when_empty(spark):
    df = spark.createDataFrame([(None, "2.0"), (None, "3.0")], "a string, b string")
    assert [r[0] for r in df.select(H.pick_numeric(df, ["a", "b"])).collect()] == [None, None]
    assert [r[0] for r in df.select(H.pick_numeric(df, ["zz", "b"])).collect()] == [2.0, 3.0]


@pytest.mark.parametrize("spec,raw,expected", [
    (KEPLER, " confirmed ", 1), (TESS, "CP", 1), (KEPLER, "CP", None), (K2, "FA", 0), (KEPLER, "FA", None),
    (TESS, "apc", None), (K2, "\tfalse alarm\n", 0),
])
def test_label_vocabularies(spark, spec, raw, expected):
    col = spec.label_columns[0]
    df = spark.createDataFrame([(raw,)], f"{col} string")
    assert df.select(H.map_label(df, spec)).first()[0] == expected


@pytest.mark.parametrize("values,unit", [
    ([0.1, 0.2, 1.0], "fraction"), ([0.3, 0.5, 1.0], "percent"), ([1.0, 10.0, 100.0], "percent"),
    ([1.0, 11.0, 50.0], "ppm"), ([], None),
])
def test_depth_unit_rule(spark, values, unit):
    rows = [(str(v),) for v in values] or [("n/a",)]
    df = spark.createDataFrame(rows, "pl_trandep string")
    units = H.depth_units(spark, {K2: df}).first()
    assert units["unit"] == unit


def test_epoch_offset_and_leakage_guard(spark):
    koi = spark.createDataFrame([("1", "170.5", "CONFIRMED")], "kepid string, koi_time0bk string, koi_disposition string")
    toi = spark.createDataFrame([("1.01", "170.5", "PC")], "toi string, pl_tranmid string, tfopwg_disp string")
    assert H.harmonize(koi, KEPLER, {}).first()["epoch_bjd"] == 2455003.5
    assert H.harmonize(toi, TESS, {}).first()["epoch_bjd"] == 170.5
    with pytest.raises(ValueError):
        H.check_leakage(["mission", "Koi_Disposition"])


def test_dedup_keeps_first_labelled_row(spark):
    rows = [("KEPLER", "7", None, 0), ("KEPLER", "7", 0, 1), ("KEPLER", "7", 1, 2), ("KEPLER", None, 1, 3), ("KEPLER", None, 0, 4)]
    df = spark.createDataFrame(rows, "mission string, object_id string, label int, pos int").withColumn(
        "_order", F.struct(F.lit(0), F.col("pos"))
    )
    kept = H.dedup_first(H.training_rows(df.drop("pos")), ["mission", "object_id"]).collect()
    got = {r["object_id"]: r["label"] for r in kept}
    assert got == {"7": 0, None: 1}


def test_correlation_with_nulls_and_constant(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 3.0, 5.0), (None, 9.0, 5.0), (3.0, 4.0, 5.0)], "a double, b double, c double")
    rows = correlated_pairs(df, ["a", "b", "c"], 0.9).collect()
    assert len(rows) == 1 and rows[0]["column_a"] == "a" and abs(rows[0]["abs_r"] - 0.98198) < 1e-5


def test_exact_median_matches_brute_force(spark):
    rng = random.Random(7)
    data = [(g, float(rng.randint(0, 40))) for g in range(4) for _ in range(rng.randint(1, 60))] + [(9, None)]
    df = spark.createDataFrame(data, "g int, v double")
    got = {r["g"]: r["median"] for r in exact_median(df, ["g"], "v", buckets=8).collect()}
    for g in range(4):
        vals = sorted(v for k, v in data if k == g)
        n = len(vals)
        assert got[g] == (vals[(n - 1) // 2] + vals[n // 2]) / 2
    assert 9 not in got
    one = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "v double")
    assert exact_median(one, [], "v").first()["median"] == 2.5


def test_stratified_folds_laws(spark):
    rows = [(i, 1 if i % 3 else 0) for i in range(1, 500)]
    df = spark.createDataFrame(rows, "row_id long, label int")
    a = {r["row_id"]: r["fold"] for r in stratified_folds(df, "label", "row_id", 10, 42, buckets=16).collect()}
    b = {r["row_id"]: r["fold"] for r in stratified_folds(df.repartition(7).orderBy(F.rand(3)), "label", "row_id", 10, 42, buckets=16).collect()}
    assert a == b and len(a) == len(rows)
    for cls in (0, 1):
        sizes = [sum(1 for i, lab in rows if lab == cls and a[i] == f) for f in range(10)]
        assert max(sizes) - min(sizes) <= 1
    c = {r["row_id"]: r["fold"] for r in stratified_folds(df, "label", "row_id", 10, 7, buckets=16).collect()}
    assert c != a


def test_curve_areas_on_the_worked_example(spark):
    df = spark.createDataFrame([(0, 0.9), (1, 0.9), (1, 0.6), (0, 0.2)], "label int, s double").withColumn("m", F.lit("x"))
    r = M.binary_auc_summary(df, ["m"], "label", "s").first()
    assert r["roc_auc"] == pytest.approx(0.625) and r["pr_auc"] == pytest.approx(2 / 3, abs=1e-4)
    pts = M.pr_curve(df, ["m"], "label", "s").collect()
    assert sorted((p["threshold"] is None, p["recall"]) for p in pts) == [(False, 0.5), (False, 1.0), (True, 0.0)]


def test_roc_auc_matches_pair_counting(spark):
    rng = random.Random(3)
    data = [(rng.randint(0, 1), round(rng.random(), 1)) for _ in range(300)]
    df = spark.createDataFrame(data, "label int, s double").withColumn("m", F.lit("x"))
    pos = [s for y, s in data if y == 1]
    neg = [s for y, s in data if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    got = M.binary_auc_summary(df, ["m"], "label", "s").first()["roc_auc"]
    assert got == pytest.approx(wins / (len(pos) * len(neg)))
    binned = M.binned_roc_auc(df, ["m"], "label", "s").first()["approx_roc_auc"]
    assert abs(binned - got) <= 0.005


def test_published_confusion_ratios(spark):
    df = spark.createDataFrame([("rf", 5154, 1031, 243, 10833), ("none", 10, 0, 5, 0)], "m string, tn long, fp long, fn long, tp long")
    r = {x["m"]: x for x in M.with_ratios(df).collect()}
    assert round(r["rf"]["accuracy"], 4) == 0.9262 and round(r["rf"]["precision"], 4) == 0.9131
    assert round(r["rf"]["recall"], 4) == 0.9781 and round(r["rf"]["f1"], 4) == 0.9445
    assert r["none"]["precision"] == 0.0 and r["none"]["f1"] == 0.0


def test_class_weights_example(spark):
    df = spark.createDataFrame([(1,)] * 11076 + [(0,)] * 6185, "label int")
    w = {(r["mode"], r["label"]): r["weight"] for r in P.class_weights(df).collect()}
    assert round(w[("balanced", 1)], 4) == 0.7792 and round(w[("balanced", 0)], 4) == 1.3954
    assert round(w[("pos_ratio", 1)], 4) == 0.5584 and w[("pos_ratio", 0)] == 1.0


SAMPLE = [3.52, 2.5, 1200, 0.3, 0.1, 1.08, 0.05, 10, 388, 1500, 5777, 4.4, 1, 1, 0, 15, 15.3, 0, 0, 0, 0]
STELLAR = ("teff_k", "logg_cgs", "radius_rsun", "mass_msun", "feh_dex")


def _variant(**changes):
    row = dict(zip(FEATURES, [float(v) for v in SAMPLE]))
    for k, v in changes.items():
        if k == "stellar":
            for s in STELLAR:
                row[s] = v
        else:
            row[k] = v
    return row


RULE_CASES = [
    (_variant(), "Confirmed", 80.0, 18, "Confirmed", 95),
    (_variant(fpflag_nt=1.0), "False Positive", 85.0, 16, "Confirmed", 80),
    (_variant(fpflag_nt=1.0, fpflag_ec=1.0), "False Positive", 85.0, None, "False Positive", 30),
    (_variant(mes=7.1), "Candidate", 65.0, 16, "Confirmed", 75),
    (_variant(mes=5.0, snr=5.0), "False Positive", 70.0, 15, "Confirmed", 65),
    (_variant(stellar=None, ror=None), "Confirmed", 80.0, 12, "Confirmed", 95),
    (_variant(stellar=None, mes=None), "False Positive", 70.0, 11, "Candidate", 65),
    ({f: 0.0 for f in FEATURES}, "False Positive", 70.0, 2, "False Positive", 40),
    ({**{f: 0.0 for f in FEATURES}, "fpflag_nt": 1.0, "fpflag_ss": 1.0, "fpflag_co": 1.0, "fpflag_ec": 1.0},
     "False Positive", 85.0, None, "False Positive", 15),
    ({f: None for f in FEATURES}, "False Positive", 70.0, 0, "False Positive", 40),
]


@pytest.mark.parametrize("row,c_cls,c_conf,score,p_cls,conf", RULE_CASES)
def test_rules_worked_by_hand(spark, row, c_cls, c_conf, score, p_cls, conf):
    df = spark.createDataFrame([tuple(row[f] for f in FEATURES)], ", ".join(f"{f} double" for f in FEATURES))
    f = {n: F.col(n) for n in FEATURES}
    cc, cf = RU.cascade(f)
    _, sc, pc = RU.plausibility(f)
    r = df.select(cc.alias("a"), cf.alias("b"), sc.alias("c"), pc.alias("d"), RU.rule_confidence(f, pc).alias("e")).first()
    assert (r["a"], r["b"], r["c"], r["d"], r["e"]) == (c_cls, c_conf, score, p_cls, conf)
