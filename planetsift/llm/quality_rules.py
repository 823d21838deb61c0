"""Quality rules as a short-circuit cascade.

Every document gets a handful of text statistics, then a list of rules decides
whether it stays.  The rules run as one ``CASE`` expression, so a document
leaves the cascade at the first rule that rejects it and later rules are not
evaluated for it.  Their order is chosen from a sample: each rule states the
work it does per document, the sample gives the average work and the share of
documents that the rule rejects, and rules with the most rejections per unit
of work come first.  The order changes the running time, never the verdict.

Everything is built from column expressions; nothing is shuffled.

Special cases: a null or empty text has no words and fails the base rule; rows
that repeat are judged one by one; an empty table gives an empty result; other
columns of the input never clash with the names used here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 8
WORD_BREAK = r"[\x20\x09-\x0D]+"
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """``rejects`` and ``work`` (steps taken per document) are expressions over
    the statistics and the columns ``text``, ``words`` and ``word_hashes``."""

    name: str
    rejects: str
    work: str = "1"


BASE_RULE = Rule("base", "n_words < 20 OR 100 * n_repeat_words > 30 * n_words")

RULES = (
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > size(split(text, '\n'))", "length(text)"),
    Rule(
        "capitals",
        r"2 * length(regexp_replace(text, '[^\\p{Lu}]+', '')) > word_chars",
        "3 * length(text)",
    ),
    Rule(
        "stuttering",
        "5 * size(filter(zip_with(word_hashes, slice(word_hashes, 2, n_words), (a, b) -> a = b),"
        " same -> same)) > n_words",
        "20 * n_words",
    ),
)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), "")


def _pair_hashes(hashes: Column, gap: int) -> Column:
    """Hash of each element with the one ``gap`` places on; the last ``gap``
    results are meaningless and cut off by the caller."""
    return F.zip_with(hashes, F.slice(hashes, gap + 1, F.size(hashes)), lambda a, b: F.xxhash64(a, b))


def with_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (the other columns), ``text``, ``words``, ``word_hashes`` and the
    statistics in ``STATS``.

    Repeated windows are found on 64-bit window hashes, built by doubling.  Only
    documents with an equal pair of them sort their windows to mark the words.
    """
    others = [F.col(f"`{c}`") for c in docs.columns if c != text] or [F.lit(None).alias("none")]
    df = docs.select(F.struct(*others).alias("row"), F.col(text).alias("text"))
    df = df.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("words", _words(F.col("text")))
    df = df.withColumn("word_hashes", F.transform("words", lambda w: F.xxhash64(w)))
    df = df.withColumn("two", _pair_hashes(F.col("word_hashes"), 1))
    df = df.withColumn("four", _pair_hashes(F.col("two"), 2))
    df = df.withColumn(
        "windows", F.slice(_pair_hashes(F.col("four"), 4), 1, F.greatest(F.size("words") - (WINDOW - 1), F.lit(0)))
    ).drop("two", "four")
    df = df.withColumn(
        "ranked",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.expr("sort_array(transform(windows, (h, i) -> struct(h, i)))"),
        ),
    ).drop("windows")
    df = df.withColumn(
        "starts",
        F.expr(
            "sort_array(transform(filter(ranked, (w, k) -> w.h = get(ranked, k - 1).h OR w.h = get(ranked, k + 1).h),"
            " w -> w.i))"
        ),
    ).drop("ranked")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    df = df.withColumn("lines", lines)
    stats = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(
            F.expr(
                f"aggregate(zip_with(starts, slice(starts, 2, size(starts)), (a, b) -> least({WINDOW},"
                f" coalesce(b - a, {WINDOW}))), 0L, (total, x) -> total + x)"
            ),
            F.lit(0),
        ).alias("n_repeat_words"),
    )
    # A filter on a statistic would be pushed below the steps above and repeat
    # them, nested; it can't pass a one-element inline.
    return df.select("row", "text", "words", "word_hashes", F.inline(F.array(stats)))


def order_rules(docs: DataFrame, rules=RULES, text: str = "text", sample_rows: int = 1000) -> list[Rule]:
    """Rules by rejections per unit of work, estimated on ``sample_rows`` rows.

    They are taken from as few input files as hold them; ``limit`` would shuffle
    that many rows of every file."""
    rows = docs.select(text).take(sample_rows)
    sample = docs.sparkSession.createDataFrame(rows, docs.select(text).schema)
    sample = with_statistics(sample, text).where(f"NOT ({BASE_RULE.rejects})")
    found = sample.agg(
        *[F.expr(f"avg(CAST({r.rejects} AS INT))").alias(f"rejected_{i}") for i, r in enumerate(rules)],
        *[F.expr(f"avg({r.work})").alias(f"work_{i}") for i, r in enumerate(rules)],
    ).first()
    gain = {r: (found[f"rejected_{i}"] or 0.0) / max(found[f"work_{i}"] or 1.0, 1.0) for i, r in enumerate(rules)}
    work = {r: found[f"work_{i}"] or 1.0 for i, r in enumerate(rules)}
    return sorted(rules, key=lambda r: (-gain[r], work[r], r.name))


def judge(docs: DataFrame, rules=RULES, text: str = "text") -> DataFrame:
    """``row``, ``text``, the statistics, ``base_failed``, ``rejected_by`` (name of the
    first rule that rejects the document, else null) and ``kept``."""
    first = F.when(F.expr(BASE_RULE.rejects), F.lit(BASE_RULE.name))
    for rule in order_rules(docs, rules, text):
        first = first.when(F.expr(rule.rejects), F.lit(rule.name))
    judged = with_statistics(docs, text).select("row", "text", *STATS, first.alias("rejected_by"))
    return judged.select(
        "row",
        "text",
        *STATS,
        F.expr(BASE_RULE.rejects).alias("base_failed"),
        "rejected_by",
        F.col("rejected_by").isNull().alias("kept"),
    )


def keep_good(docs: DataFrame, rules=RULES, text: str = "text") -> DataFrame:
    """The documents that pass every rule, with their own columns."""
    return judge(docs, rules, text).where("kept").select(
        *[F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns]
    )


def quality_verdicts(spark, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document."""
    judged = judge(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return judged.select("row.doc_id", *STATS, "base_failed", "kept", "rejected_by")
