"""Evaluation of binary classifiers from (label, predicted class, score) rows.

Everything starts from aggregates: confusion counts are conditional counts,
and curve statistics start from the table of *distinct* scores per group with
their positive and negative counts, so heavily tied scores shrink the work
before any ordering happens.  Running totals over scores use the bucketed
prefix sums of :mod:`planetsift.operators.ranking`, so one model with
billions of distinct scores never lands in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from planetsift.functions.columns import safe_ratio
from planetsift.operators.ranking import running_totals


def confusion_counts(df: DataFrame, by: Sequence[str], label: str = "label", pred: str = "oof_pred") -> DataFrame:
    """Pooled confusion counts and ratios per group; zero denominators give 0."""
    y, p = F.col(label), F.col(pred)
    counts = df.groupBy(*by).agg(
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 1) & (p == 1)).alias("tp"),
    )
    return with_ratios(counts)


def with_ratios(counts: DataFrame) -> DataFrame:
    """Add supports, accuracy, precision, recall and F1 to tn/fp/fn/tp counts."""
    tn, fp, fn, tp = (F.col(c).cast("long") for c in ("tn", "fp", "fn", "tp"))
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    keep = [c for c in counts.columns if c not in ("tn", "fp", "fn", "tp")]
    return counts.select(
        *keep,
        (tp + fn).alias("support_pos"),
        (tn + fp).alias("support_neg"),
        tn.alias("tn"), fp.alias("fp"), fn.alias("fn"), tp.alias("tp"),
        safe_ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        safe_ratio(2 * precision * recall, precision + recall).alias("f1"),
    )


def score_table(df: DataFrame, by: Sequence[str], label: str, score: str) -> DataFrame:
    """Distinct scores per group with their positive and negative counts, and
    for each score the counts at or above it (``tp``, ``fp``) and the group
    totals (``n_pos``, ``n_neg``)."""
    by = list(by)
    y = F.col(label)
    distinct = (
        df.where(F.col(score).isNotNull() & y.isin(0, 1))
        .groupBy(*by, F.col(score).cast("double").alias("_s"))
        .agg(F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg"))
        .withColumn("_desc", -F.col("_s"))
    )
    totals = distinct.groupBy(*by).agg(F.sum("_pos").alias("n_pos"), F.sum("_neg").alias("n_neg"))
    cum = running_totals(distinct, by, ["_desc"], ["_pos", "_neg"])
    # One row per group: without the broadcast all rows would be shuffled on the group.
    joined = cum.join(F.broadcast(totals), by) if by else cum.crossJoin(totals)
    return joined.withColumnRenamed("cum__pos", "tp").withColumnRenamed("cum__neg", "fp")


def pair_count() -> Column:
    """Pairs of a positive and a negative row; as a double, since whole numbers
    overflow beyond some billions of each."""
    return F.col("n_pos").cast("double") * F.col("n_neg")


def _precision(tp: Column, fp: Column) -> Column:
    # The curve's anchor: before any threshold, precision is 1.
    return F.when(tp + fp == 0, F.lit(1.0)).otherwise(tp / (tp + fp))


def _curve_kept(t: DataFrame) -> Column:
    """Points up to and including the first where recall reaches 1."""
    return (F.col("tp") - F.col("_pos")) < F.col("n_pos")


def binary_auc_summary(df: DataFrame, by: Sequence[str], label: str, score: str) -> DataFrame:
    """Per group: n_scored, n_pos, n_neg, exact ROC area (ties count half) and
    trapezoid PR area anchored at (recall 0, precision 1).

    ROC area is the sum over distinct scores of pos * (negatives below +
    negatives tied / 2) over P * N.  The PR area adds, for each curve point,
    the trapezoid back to the previous point, whose counts are this point's
    cumulative counts minus its own - no ordered window over the curve.
    """
    by = list(by)
    t = score_table(df, by, label, score)
    pos, neg, tp, fp = (F.col(c) for c in ("_pos", "_neg", "tp", "fp"))
    n_pos, n_neg = F.col("n_pos"), F.col("n_neg")
    roc_term = pos * (n_neg - fp + neg / 2.0)
    tp0, fp0 = tp - pos, fp - neg
    recall, recall0 = tp / n_pos, tp0 / n_pos
    pr_term = F.when(_curve_kept(t), (recall - recall0) * (_precision(tp, fp) + _precision(tp0, fp0)) / 2.0)
    agg = t.groupBy(*by).agg(
        F.first("n_pos").alias("n_pos"),
        F.first("n_neg").alias("n_neg"),
        F.sum(roc_term).alias("_roc"),
        F.sum(pr_term).alias("_pr"),
    )
    defined = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return agg.select(
        *by,
        (F.col("n_pos") + F.col("n_neg")).cast("long").alias("n_scored"),
        F.col("n_pos").cast("long").alias("n_pos"),
        F.col("n_neg").cast("long").alias("n_neg"),
        F.when(defined, F.col("_roc") / pair_count()).alias("roc_auc"),
        F.when(defined, F.col("_pr")).alias("pr_auc"),
    )


def pr_curve(df: DataFrame, by: Sequence[str], label: str, score: str) -> DataFrame:
    """Precision-recall points per distinct score, high to low, up to the
    first point with recall 1, plus the (recall 0, precision 1) anchor with a
    NULL threshold; groups without positives give no rows."""
    by = list(by)
    t = score_table(df, by, label, score).where(F.col("n_pos") > 0)
    points = t.where(_curve_kept(t)).select(
        *by,
        F.col("_s").alias("threshold"),
        F.col("tp").cast("long").alias("tp"),
        F.col("fp").cast("long").alias("fp"),
        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
        (F.col("tp") / F.col("n_pos")).alias("recall"),
    )
    anchors = t.select(*by).distinct().select(
        *by,
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0).cast("long").alias("tp"),
        F.lit(0).cast("long").alias("fp"),
        F.lit(1.0).alias("precision"),
        F.lit(0.0).alias("recall"),
    )
    return points.unionByName(anchors)


def binned_roc_auc(df: DataFrame, by: Sequence[str], label: str, score: str, bins: int = 1000) -> DataFrame:
    """ROC area from scores grouped into ``bins`` equal-width bins over [0, 1]
    (pairs within a bin count one half).  The per-group state is at most
    ``bins + 1`` rows whatever the table size, so a plain window suffices;
    the error is bounded by the mass of pairs sharing a bin."""
    by = list(by)
    y = F.col(label)
    b = F.floor(F.col(score) * bins).cast("long")
    hist = (
        df.where(F.col(score).isNotNull() & y.isin(0, 1))
        .groupBy(*by, b.alias("_bin"))
        .agg(F.count_if(y == 1).alias("_pos"), F.count_if(y == 0).alias("_neg"))
    )
    below = Window.partitionBy(*by).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("_neg_below", F.coalesce(F.sum("_neg").over(below), F.lit(0)))
    agg = hist.groupBy(*by).agg(
        F.sum("_pos").alias("n_pos"),
        F.sum("_neg").alias("n_neg"),
        F.sum(F.col("_pos") * (F.col("_neg_below") + F.col("_neg") / 2.0)).alias("_roc"),
    )
    defined = (F.col("n_pos") > 0) & (F.col("n_neg") > 0)
    return agg.select(
        *by,
        (F.col("n_pos") + F.col("n_neg")).cast("long").alias("n_scored"),
        F.when(defined, F.col("_roc") / pair_count()).alias("approx_roc_auc"),
    )


def calibration(df: DataFrame, by: Sequence[str], label: str, score: str, bins: int = 10) -> DataFrame:
    """Per group and score bin (floor(bins * score), the top edge in the last
    bin): rows, mean score and observed positive rate."""
    s = F.col(score)
    b = F.least(F.floor(s * bins), F.lit(bins - 1)).cast("int")
    return (
        df.where(s.isNotNull())
        .groupBy(*by, b.alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(s).alias("mean_score"),
            F.avg((F.col(label) == 1).cast("double")).alias("positive_rate"),
        )
    )


def threshold_sweep(df: DataFrame, by: Sequence[str], label: str, score: str,
                    thresholds: Sequence[float]) -> DataFrame:
    """Confusion counts and ratios at each fixed threshold (positive when
    score >= threshold), from one aggregate with a pair of conditional sums
    per threshold - no join against a threshold table."""
    by = list(by)
    y, s = F.col(label), F.col(score)
    scored = df.where(s.isNotNull() & y.isin(0, 1))
    aggs = [F.count_if(y == 1).alias("_p"), F.count_if(y == 0).alias("_n")]
    for i, t in enumerate(thresholds):
        aggs.append(F.count_if((y == 1) & (s >= F.lit(t))).alias(f"tp{i}"))
        aggs.append(F.count_if((y == 0) & (s >= F.lit(t))).alias(f"fp{i}"))
    wide = scored.groupBy(*by).agg(*aggs)
    rows = ", ".join(f"CAST({t!r} AS DOUBLE), tp{i}, fp{i}" for i, t in enumerate(thresholds))
    long = wide.selectExpr(*[f"`{c}`" for c in by], "_p", "_n",
                           f"stack({len(thresholds)}, {rows}) as (threshold, tp, fp)")
    counts = long.select(
        *by, "threshold", "tp", "fp",
        (F.col("_p") - F.col("tp")).alias("fn"),
        (F.col("_n") - F.col("fp")).alias("tn"),
    )
    return with_ratios(counts)


def pairwise_agreement(df: DataFrame, item: str, model: str, pred: str, models: Sequence[str]) -> DataFrame:
    """For each unordered pair of models: items both predicted, items where the
    predictions agree, and the agreement rate.

    One row per item (a pivot on the known model names), then one aggregate
    with a pair of counts per model pair - no self-join, no pair rows.
    """
    models = sorted(models)
    wide = df.groupBy(item).pivot(model, models).agg(F.first(pred))
    aggs = []
    pairs = [(a, b) for i, a in enumerate(models) for b in models[i + 1:]]
    for i, (a, b) in enumerate(pairs):
        both = F.col(f"`{a}`").isNotNull() & F.col(f"`{b}`").isNotNull()
        aggs.append(F.count_if(both).alias(f"c{i}"))
        aggs.append(F.count_if(both & (F.col(f"`{a}`") == F.col(f"`{b}`"))).alias(f"a{i}"))
    if not pairs:
        return df.sparkSession.createDataFrame(
            [], "model_a string, model_b string, common_rows bigint, agree_rows bigint, agreement double"
        )
    counts = wide.agg(*aggs)
    rows = ", ".join(f"'{a}', '{b}', c{i}, a{i}" for i, (a, b) in enumerate(pairs))
    long = counts.selectExpr(f"stack({len(pairs)}, {rows}) as (model_a, model_b, common_rows, agree_rows)")
    return long.select(
        "model_a", "model_b",
        F.col("common_rows").cast("long"),
        F.col("agree_rows").cast("long"),
        F.try_divide(F.col("agree_rows").cast("double"), F.col("common_rows").cast("double")).alias("agreement"),
    )
