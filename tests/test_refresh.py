"""Refreshing a stored table from a newer export: hand-worked changes, laws, and failures."""

import pytest
from pyspark.sql import functions as F

from planetsift.plans import refresh
from planetsift.sources.versions import current_version, read_version
from planetsift.spec import TESS


def export(spark, rows):
    """A made-up TESS export: toi, disposition, period."""
    columns = "tid string, toi string, tfopwg_disp string, pl_orbper string, _src_file string, _src_row int"
    return spark.createDataFrame([("9", *r, "file", i) for i, r in enumerate(rows)], columns)


OLD = [("1.01", "PC", "3.5"), ("2.01", "FP", "1"), ("3.01", "CP", "8"), ("4.01", "PC", "2"), ("5.01", None, "7"), ("6.01", "PC", None), (None, "PC", "1")]
NEW = [("4.01", "PC", "2.0"), ("1.01", "FA", "3.5"), ("3.01", "KP", "8.1"), ("5.01", "PC", "7"), ("6.01", "CP", "n/a"), ("2.01", "APC", "1"), (None, "FP", "1")]
CHANGES = {
    ("1.01", "relabelled", 1, 0),
    ("2.01", "removed", 0, None),  # its new disposition is no label
    ("3.01", "remeasured", 1, 1),
    ("5.01", "added", None, 1),
    (None, "relabelled", 1, 0),
}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_reports_changes_once_and_equals_a_rebuild(spark, tmp_path):
    table = str(tmp_path / "tess")
    first = refresh.refresh_mission(table, export(spark, OLD), TESS)
    assert {r.change for r in first.collect()} == {"added"} and first.count() == 6
    assert set(map(tuple, refresh.refresh_mission(table, export(spark, NEW), TESS).collect())) == CHANGES
    assert rows(read_version(spark, table)) == rows(refresh.unified_mission(export(spark, NEW), TESS))
    assert refresh.refresh_mission(table, export(spark, NEW), TESS).count() == 0
    assert current_version(spark, table) == 3
    assert set(map(tuple, read_version(spark, table, 2, "changes").collect())) == CHANGES


@pytest.mark.parametrize("broken", ["rows", "changes"])
def test_a_refresh_that_fails_leaves_the_table_as_it_was(spark, tmp_path, monkeypatch, broken):
    table = str(tmp_path / "tess")
    refresh.refresh_mission(table, export(spark, OLD), TESS)
    before = rows(read_version(spark, table))
    with monkeypatch.context() as patch:
        step = "unified_mission" if broken == "rows" else "changed_objects"
        whole = getattr(refresh, step)
        # Fails in the tasks that write the last rows.
        fails = F.when(F.col("object_id") == "3.01", F.raise_error(F.lit("lost disk")).cast("string")).otherwise(F.col("object_id"))
        patch.setattr(refresh, step, lambda *a: whole(*a).withColumn("object_id", fails))
        with pytest.raises(Exception, match="lost disk"):
            refresh.refresh_mission(table, export(spark, NEW), TESS)
    assert current_version(spark, table) == 1 and rows(read_version(spark, table)) == before
    assert set(map(tuple, refresh.refresh_mission(table, export(spark, NEW), TESS).collect())) == CHANGES


def test_no_version_yet(spark, tmp_path):
    assert current_version(spark, str(tmp_path / "none")) is None
    with pytest.raises(FileNotFoundError):
        read_version(spark, str(tmp_path / "none"))
