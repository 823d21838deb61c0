"""Catalog exports: separators, comments, line breaks in fields, and the job over them."""

import csv
import io

import pytest
from pyspark.sql import functions as F

from planetsift.plans import catalogs
from planetsift.sources.exports import find_separator, read_catalog, write_catalog_csv
from planetsift.spec import K2, KEPLER, TESS

# Made up to trouble a reader of separated text.
CELLS = [
    "plain", "", " padded ", "100007.10", 'a "quoted" word', "a,b;c\td", "#1 star", "two\nlines", "\n# not a comment\n", '"', "\r\n", "é\n\n\nè", "tail\n",
]


def cells(spark, path, *args):
    df = read_catalog(spark, path, *args)
    names = [c for c in df.columns if not c.startswith("_src_")]
    return names, [tuple(r[n] for n in names) for r in df.orderBy("_src_file", "_src_row").collect()]


@pytest.fixture
def small_blocks(spark):
    """Files are cut into blocks of a few lines each."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "250b")
    spark.conf.set("spark.sql.files.openCostInBytes", "50b")
    yield
    for k, v in old.items():
        spark.conf.set(k, v)


def test_separator_is_found_outside_quotes():
    assert [find_separator(h) for h in ("a,b", "a\tb", "a;b,c;d", "a|b", "single")] == [",", "\t", ";", "|", ","]
    assert find_separator('"mass, in suns, or so"\tradius') == "\t"


@pytest.mark.parametrize("sep, end", [(",", "\n"), ("\t", "\r\n")])
def test_reads_what_a_csv_writer_wrote_in_numbered_files(spark, tmp_path, small_blocks, sep, end):
    rows = [(str(i), CELLS[i % len(CELLS)], CELLS[i * 5 % 11], "z") for i in range(220)]
    for number in range(11):
        text = io.StringIO(newline="")
        text.write(f'# file {number}, with a " mark{end}#{end}')
        writer = csv.writer(text, delimiter=sep, lineterminator=end)
        writer.writerow(["id", "first", "second one", "last"])
        writer.writerows(rows[number * 20 : number * 20 + 20])
        (tmp_path / f"catalog_{number}.csv").write_text(text.getvalue(), newline="", encoding="utf-8")
    names, got = cells(spark, str(tmp_path))
    assert names == ["id", "first", "second one", "last"]
    assert got == [tuple(c or None for c in r) for r in rows]
    assert read_catalog(spark, str(tmp_path)).select("_src_row.block").distinct().count() > 2


def test_one_plain_file_is_read_by_several_tasks(spark, tmp_path, small_blocks):
    (tmp_path / "plain.csv").write_text("# note\na,b\n" + "".join(f"{i},x\n# aside\n\n" for i in range(300)))
    df = read_catalog(spark, str(tmp_path / "plain.csv"))
    assert df.rdd.getNumPartitions() > 3
    assert cells(spark, str(tmp_path / "plain.csv"))[1] == [(str(i), "x") for i in range(300)]


def test_writer_and_reader_agree(spark, tmp_path):
    df = spark.createDataFrame([(i, c, None) for i, c in enumerate(CELLS)], "n int, `odd,name` string, none string").coalesce(1)
    path = write_catalog_csv(df, str(tmp_path / "out"), ["one", "two"], "\t")
    names, got = cells(spark, path)
    assert names == df.columns and got == [(str(i), c or None, None) for i, c in enumerate(CELLS)]


def test_files_that_do_not_fit_stop_the_job(spark, tmp_path):
    for name, texts in {"headers": ["a,b\n1,2\n", "b,a\n1,2\n"], "comments": ["# only\n"], "fields": ["a,b\n1,2\n3\n"]}.items():
        (tmp_path / name).mkdir()
        for i, text in enumerate(texts):
            (tmp_path / name / f"{i}.csv").write_text(text)
    for name in ("headers", "comments"):
        with pytest.raises(ValueError):
            read_catalog(spark, str(tmp_path / name))
    with pytest.raises(Exception, match="MALFORMED"):
        read_catalog(spark, str(tmp_path / "fields")).collect()


def test_exports_unify_like_the_tables_they_were_written_from(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    exports = {}
    for spec, df in catalogs.load_catalogs(spark, data_dir).items():
        ordered = df.repartitionByRange(3, "_src_file", "_src_row").sortWithinPartitions("_src_file", "_src_row").drop("_src_file", "_src_row")
        exports[spec] = write_catalog_csv(ordered, str(tmp_path / spec.mission), ["made from a table"], "\t" if spec is TESS else ",")
    got = catalogs.unify_exports(spark, exports, str(tmp_path / "out"))
    blank = {
        s: df.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) if not c.startswith("_src_") else c for c in df.columns])
        for s, df in catalogs.load_catalogs(spark, data_dir).items()
    }
    expected = catalogs.write_unified(blank, str(tmp_path / "expected"))
    assert list(exports) == [KEPLER, K2, TESS] and got.columns == expected.columns
    assert got.count() > 500 and got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    for name in ("unified.csv", "dropped_columns", "feature_lineage"):
        assert (tmp_path / "out" / name / "_SUCCESS").exists()
