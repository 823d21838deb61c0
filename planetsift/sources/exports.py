"""Catalog exports as users download them: delimited text under comment lines.

An export is one file or a folder of numbered files, each with lines that start with '#',
a header and one record per row.  A large file is read by several tasks.  Where a quoted
field holds a line break, a task can't tell from its own block whether it begins inside a
field, so blocks are first read under both assumptions and then chained
(:func:`_joined_records`).  Exports without such fields skip that step.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from planetsift.session import run_dir
from planetsift.sources.tables import ORDER_FILE, ORDER_ROW

SEPARATORS = (",", "\t", ";", "|")


def find_separator(header: str) -> str:
    """The most frequent of comma, tab, semicolon and pipe outside quotes."""
    plain = re.sub(r'"[^"]*"', "", header)
    return max(SEPARATORS, key=plain.count)


def read_catalog(spark: SparkSession, path: str, sep: str | None = None) -> DataFrame:
    """All records of an export in text columns, with their place like :func:`read_table`.

    Whole lines that start with '#' are comments; a comment mark elsewhere, also after a
    line break inside quotes, is data.  Empty fields are NULL, and white space is kept.
    Without ``sep`` the separator is found in the header.  Files of one export must have the
    same header, and a record with another number of fields stops the job.  An export
    without a header line is an error.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        # File names that differ in their number alone sort by it, padded or not.
        F.concat(F.lpad(F.length("_metadata.file_path").cast("string"), 5, "0"), "_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        "value",
    )
    comment = F.startswith("value", F.lit("#"))
    files = lines.where(~comment & (F.trim(F.replace("value", F.lit("\r"))) != "")).groupBy("file").agg(
        F.min_by("value", F.struct("block", "row")).alias("header"), F.bool_or(_odd_quotes()).alias("broken")
    )
    headers = files.groupBy(_without_return("header").alias("header")).agg(F.bool_or("broken")).take(2)
    if len(headers) != 1:
        raise ValueError(f"{path}: " + ("files have different headers" if headers else "no header line"))
    header, broken = headers[0]
    sep = sep or find_separator(header)
    names = next(csv.reader([header], delimiter=sep))
    records = _joined_records(lines) if broken else lines.where(~comment)
    record = _without_return("value")
    schema = ", ".join(f"`{n.replace('`', '``')}` string" for n in names)
    options = {"sep": sep, "quote": '"', "escape": '"', "mode": "FAILFAST", "multiLine": "true", "maxCharsPerColumn": "-1",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    parsed = records.where((record != "") & (record != header)).select(
        F.from_csv(record, schema, options).alias("r"), F.col("file").alias(ORDER_FILE), F.struct("block", "row").alias(ORDER_ROW)
    )
    return parsed.select("r.*", ORDER_FILE, ORDER_ROW)


def _odd_quotes() -> Column:
    return (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2 == 1


def _without_return(line: str) -> Column:
    """Lines of files from Windows end with a carriage return."""
    return F.regexp_replace(line, "\r$", "")


def _followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds to each line whether it begins inside quotes, if its block begins outside
    them (``if_out``) and if it begins inside (``if_in``)."""
    here, states = None, (False, True)
    for batch in batches:
        odd = [n % 2 for n in pc.count_substring(batch.column(3), '"').to_pylist()]
        comments = pc.starts_with(batch.column(3), "#").to_pylist()
        inside = []
        for place, turns, comment in zip(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()), odd, comments):
            if place != here:
                here, states = place, (False, True)
            inside.append(states)
            if turns:
                states = tuple(not s and not comment for s in states)
        added = [pa.array(s, pa.bool_()) for s in zip(*inside)] if inside else [pa.array([], pa.bool_())] * 2
        yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "if_out", "if_in"])


def _joined_records(lines: DataFrame) -> DataFrame:
    """(file, block, row, value) of every record, those over several lines put together.

    Whether a line begins inside a quoted field depends on all lines before it.  So each
    block is followed from both states and stored; one row per block then tells which of
    them was right.  Only the lines of records over several lines are grouped, within
    their block first; what crosses blocks is at most two pieces of each.
    """
    spark, place = lines.sparkSession, F.struct("block", "row")
    path = run_dir(spark, "export-lines")
    lines.mapInArrow(_followed, "file string, block long, row long, value string, if_out boolean, if_in boolean").write.parquet(path)
    stored = spark.read.parquet(path)
    comment = F.startswith("value", F.lit("#"))

    def after(state: str) -> Column:
        return F.max_by(F.when(_odd_quotes(), ~F.col(state) & ~comment).otherwise(F.col(state)), "row").alias(state)

    starts, inside, last = [], False, None
    # One row per block of a file, as many as the tasks that read them.
    for file, block, *ends in stored.groupBy("file", "block").agg(after("if_out"), after("if_in")).orderBy("file", "block").collect():
        inside = inside and file == last
        starts.append((file, block, inside))
        inside, last = ends[inside], file
    begins = F.broadcast(spark.createDataFrame(starts, "file string, block long, begins boolean"))
    known = stored.join(begins, ["file", "block"]).withColumn("inside", F.when(F.col("begins"), F.col("if_in")).otherwise(F.col("if_out")))
    known = known.where(F.col("inside") | ~comment).withColumn("open", F.col("inside") != _odd_quotes())
    whole = known.where(~F.col("inside") & ~F.col("open")).select("file", "block", "row", "value")

    within = Window.partitionBy("file", "block").orderBy("row")
    first = F.max(F.when(~F.col("inside"), F.col("row"))).over(within)
    pieces = known.where(F.col("inside") | F.col("open")).withColumn("first", first).groupBy("file", "block", "first").agg(
        F.min("row").alias("row"), _in_order("row", "value"), F.max_by("open", "row").alias("open")
    )
    done = F.col("first").isNotNull() & ~F.col("open")
    number = F.count("first").over(Window.partitionBy("file").orderBy("block", "row"))
    crossing = pieces.where(~done).withColumn("number", number).groupBy("file", "number").agg(
        F.min(place).alias("place"), _in_order(place, "value")
    )
    columns = ["file", "block", "row", "value"]
    return whole.union(pieces.where(done).select(columns)).union(crossing.select("file", "place.*", "value"))


def _in_order(order: str | Column, text: str) -> Column:
    """The texts of a group, in order, with the line breaks between them."""
    pairs = F.array_sort(F.collect_list(F.struct(F.struct(order) if isinstance(order, str) else order, text)))
    return F.array_join(F.transform(pairs, lambda p: p[text]), "\n").alias(text)


def write_catalog_csv(df: DataFrame, path: str, comments: list[str] | None = None, sep: str = ",") -> str:
    """Writes ``df`` as a comment-headed UTF-8 export.

    Every output part starts with the comment lines and the header, so each part is a
    complete catalog file on its own.  NULL cells are empty fields; fields that hold a
    separator, quote or line break, or start with '#', are double-quoted with inner quotes
    doubled.  Rows keep their order within each part.
    """
    special = f'[{re.escape(sep)},"\t\r\n]'

    def field(c: Column) -> Column:
        text = c.cast("string")
        quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
        # Plain CSV has one spelling for NULL and the empty string: an empty field.
        return F.coalesce(F.when(text.rlike(f"^#|{special}"), quoted).otherwise(text), F.lit(""))

    names = ['"' + n.replace('"', '""') + '"' if re.search(special, n) else n for n in df.columns]
    head = [*(f"# {c}" for c in comments or []), sep.join(names)]

    def with_header(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array(head)], ["value"])
        for batch in batches:
            yield pa.RecordBatch.from_arrays(batch.columns, ["value"])

    lines = df.select(F.concat_ws(sep, *[field(F.col(f"`{c}`")) for c in df.columns]).alias("value"))
    lines.mapInArrow(with_header, "value string").write.option("lineSep", "\n").text(path)
    return path
