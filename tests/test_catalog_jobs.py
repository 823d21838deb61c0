"""Catalog jobs on three tiny catalogs, made up here, with results worked out by hand."""

import csv

import pytest

from planetsift.operators import requests as Q
from planetsift.plans import catalogs as C

KOI = [
    # kepid, kepoi_name, koi_disposition, koi_period, koi_depth, koi_time0bk, koi_period_err1, ra
    ("1", "K1.01", " confirmed", "10.5", "100", "100.5", "0.1", "290"),
    ("1", "K1.02", "CANDIDATE", "11", "200", "1", None, "290"),  # same star: only the first stays
    ("2", "K2.01", "FALSE POSITIVE", "n/a", "3000", None, None, "291"),
    ("3", "K3.01", "NOT DISPOSITIONED", "5", "400", "2", None, "292"),
]
K2 = [
    # pl_name, hostname, disposition, pl_orbper, pl_trandep (percent)
    ("K2-1 b", "EPIC 1", "REFUTED", "1e1", "0.5"),
    ("K2-1 b", "EPIC 1", "CONFIRMED", "9", "1.5"),
    ("K2-2 b", "EPIC 2", "CONFIRMED", "8", None),
]
TOI = [
    # toi, tid, tfopwg_disp, pl_orbper, pl_trandep, pl_tranmid
    ("7.10", "7", "PC", "3", "500", "2459000.5"),
    ("8.01", "8", "APC", "4", "600", "2459001"),
    ("9.01", "9", "FA", None, "70000", None),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("catalogs")
    for name, rows, columns in (
        ("koi_catalog", KOI, "kepid kepoi_name koi_disposition koi_period koi_depth koi_time0bk koi_period_err1 ra"),
        ("k2_catalog", K2, "pl_name hostname disposition pl_orbper pl_trandep"),
        ("toi_catalog", TOI, "toi tid tfopwg_disp pl_orbper pl_trandep pl_tranmid"),
    ):
        schema = ", ".join(f"{c} string" for c in columns.split())
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_harmonized_catalogs(spark, data_dir):
    columns = ("object_id", "label", "period_d", "depth_ppm", "epoch_bjd_raw", "epoch_bjd", "ror")
    assert rows(C.harmonize_kepler(spark, data_dir), *columns) == [
        ("1", 1, 10.5, 100.0, 100.5, 2454933.5, None), ("1", 1, 11.0, 200.0, 1.0, 2454834.0, None),
        ("2", 0, None, 3000.0, None, None, None), ("3", None, 5.0, 400.0, 2.0, 2454835.0, None),
    ]
    assert rows(C.harmonize_k2(spark, data_dir), *columns[:4]) == [
        ("K2-1 b", 0, 10.0, 5000.0), ("K2-1 b", 1, 9.0, 15000.0), ("K2-2 b", 1, 8.0, None)
    ]
    assert rows(C.harmonize_tess(spark, data_dir), *columns[:4], "epoch_bjd") == [
        ("7.10", 1, 3.0, 500.0, 2459000.5), ("8.01", None, 4.0, 600.0, 2459001.0), ("9.01", 0, None, 70000.0, None)
    ]


KEPT = [("K2", "K2-1 b", 0, 5000.0), ("K2", "K2-2 b", 1, None), ("KEPLER", "1", 1, 100.0), ("KEPLER", "2", 0, 3000.0), ("TESS", "7.10", 1, 500.0), ("TESS", "9.01", 0, 70000.0)]


def test_unified_table_and_its_files(spark, data_dir, tmp_path):
    unified = C.unify_catalogs(spark, data_dir, str(tmp_path))
    assert rows(unified, "mission", "object_id", "label", "depth_ppm") == KEPT
    found = []
    for part in (tmp_path / "unified.csv").glob("*.csv"):
        with open(part, encoding="utf-8", newline="") as f:
            found += list(csv.DictReader(f))
    assert sorted((r["mission"], r["object_id"], int(r["label"])) for r in found) == [k[:3] for k in KEPT]
    dropped = spark.read.option("header", True).csv(f"{tmp_path}/dropped_columns")
    assert rows(dropped, "mission", "column_name", "reason") == [
        ("KEPLER", "koi_period_err1", "uncertainty/limits (excluded for v1)"), ("KEPLER", "ra", "sky coordinates/astrometry")
    ]
    lineage = {(r.mission, r.target): r for r in spark.read.json(f"{tmp_path}/feature_lineage").collect()}
    period = lineage["KEPLER", "period_d"]
    assert (period.chosen_column, period.rows_filled, period.rows_lost) == ("koi_period", 3, 1)
    assert lineage["K2", "depth_ppm"].conversion.startswith("percent") and lineage["K2", "object_id"].aliases == ["hostname"]


def test_counts(spark, data_dir):
    assert rows(C.rows_by_mission(spark, data_dir), "mission", "rows", "rank") == [("K2", 2, 1), ("KEPLER", 2, 2), ("TESS", 2, 3)]
    assert rows(C.rows_by_class(spark, data_dir), "label", "rows", "share", "rank") == [(0, 3, 0.5, 1), (1, 3, 0.5, 2)]
    assert rows(C.class_balance_by_mission(spark, data_dir), "mission", "label", "rows", "rank")[:2] == [("K2", 0, 1, 1), ("K2", 1, 1, 2)]
    missing = {r.column_name: r.missing_share for r in C.missingness_top20(spark, data_dir).collect()}
    assert len(missing) == 20 and missing["ror"] == 1.0 and missing["epoch_bjd"] == pytest.approx(4 / 6)
    assert rows(C.cleaning_funnel(spark, data_dir), "mission", "raw_rows", "labelled_rows", "kept_rows", "kept_pos", "kept_neg") == [
        ("K2", 3, 3, 2, 1, 1), ("KEPLER", 4, 3, 2, 1, 1), ("TESS", 3, 2, 2, 1, 1)
    ]
    assert rows(C.duplicate_objects(spark, data_dir), "mission", "object_id", "rows", "kept_label", "conflicting") == [
        ("K2", "K2-1 b", 2, 0, True), ("KEPLER", "1", 2, 1, False)
    ]


def test_counting_rows_needs_no_depth_units(spark, data_dir, monkeypatch):
    monkeypatch.setattr(C.H, "depth_units", None)
    assert C.rows_by_mission(spark, data_dir).count() == 3


def test_audit_and_usage(spark, data_dir):
    audit = {(r.mission, r.column_name): (r.role, r.non_null_cells) for r in C.column_audit(spark, data_dir).collect()}
    assert audit["KEPLER", "kepid"] == ("used", 4) and audit["KEPLER", "koi_period_err1"] == ("dropped", 1)
    assert audit["KEPLER", "koi_disposition"] == ("label", 4) and audit["TESS", "tid"] == ("alias", 3)
    usage = {r[0]: tuple(r)[1:] for r in C.column_usage(spark, data_dir).collect()}
    # hostname could feed both object_id and source_id_raw.
    assert usage["K2"] == (3, 1, 2, 5)
    assert rows(C.unparsable_numeric_values(spark, data_dir), "mission", "source_column", "raw_value", "cells") == [("KEPLER", "koi_period", "n/a", 1)]


def test_catalog_score_without_scored_rows(spark, data_dir, tmp_path):
    spark.createDataFrame([("1", "CONFIRMED", None)], "kepid string, koi_disposition string, koi_score string").write.parquet(f"{tmp_path}/koi_catalog.parquet")
    assert [tuple(r) for r in C.catalog_score_auc(spark, str(tmp_path)).collect()] == [(0, 0, None, None)]


def test_aligned_requests(spark):
    features = {"snr": 5.0, " snr": 1.0, "Mes": 2.0, "mes": float("nan"), "dur_h": float("-inf")}
    df = spark.createDataFrame([(1, None, features), (2, "adaboost", {})], "request_id long, model_name string, features map<string,double>")
    one, two = Q.align_features(df).orderBy("request_id").collect()
    assert (one.model, one.snr, one.mes, one.dur_h, one.known_keys, one.unknown_keys) == ("stacking", 5.0, None, float("-inf"), 3, [" snr", "Mes"])
    assert (two.model, two.snr, two.known_keys, two.unknown_keys) == ("adaboost", None, 0, [])
    assert [tuple(r) for r in Q.validation_errors(Q.align_features(df)).collect()] == [(1, "stacking", "non-finite feature", ["dur_h"])]
