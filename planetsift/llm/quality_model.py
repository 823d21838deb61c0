"""Quality scores from regularised quadratic discriminant analysis.

Each text becomes a vector of transformed statistics.  For each label the mean and
covariance of the labelled vectors are found with one aggregate; covariances are
shrunk towards their diagonal.  A text's score compares its Mahalanobis
log-densities under both labels, computed with Cholesky factors that are kept.

A null or empty text has all statistics at 0 and is scored like any other.
Without labels of both kinds every score is 0.5.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planetsift.llm.language import held_out
from planetsift.llm.shingles import text_bytes, word_hashes
from planetsift.llm.storage import written

FEATURES = ("words", "word_length", "symbols", "capitals", "digits", "marks", "variety", "stutter", "repeats", "lines")
SHRINKAGE = 0.1
TEMPER = 0.25
_KINDS = {"symbols": b"#*$%&|<>", "capitals": bytes(range(65, 91)), "digits": b"0123456789", "marks": b".,;:!?\"'()-", "lines": b"\n"}


def _features(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    sizes = np.diff(offsets)
    out = np.zeros((len(sizes), len(FEATURES)))
    share = {}
    for name, kind in _KINDS.items():
        table = np.zeros(256, np.uint8)
        table[list(kind)] = 1
        total = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
        share[name] = total[offsets[1:]] - total[offsets[:-1]]
    n_words = np.zeros(len(sizes))
    for first, words, begins in word_hashes(texts):
        same = words[1:] == words[:-1]
        for i, (a, b) in enumerate(zip(begins[:-1].tolist(), begins[1:].tolist())):
            n = b - a
            if n:
                own = np.sort(words[a:b])
                # Long texts repeat words more; the exponent makes up for that.
                variety = (1 + np.count_nonzero(own[1:] != own[:-1])) / n**0.95
                pairs = np.sort(words[a : b - 1] * np.uint64(3) + words[a + 1 : b])
                repeats = np.count_nonzero(pairs[1:] == pairs[:-1]) / n
                n_words[first + i] = n
                out[first + i, 6:9] = variety, same[a : b - 1].sum() / n, repeats
    n = np.maximum(n_words, 1)
    out[:, 0] = np.log1p(n_words)
    out[:, 1] = np.log1p(sizes / n)
    for i, name in enumerate(("symbols", "capitals", "digits", "marks"), 2):
        out[:, i] = np.sqrt(share[name] / n)
    out[:, 7:9] = np.sqrt(out[:, 7:9])
    out[:, 9] = np.log1p(share["lines"])
    return out


def statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, one column per feature) of every document."""

    def read(batches):
        # Slices bound the memory that the running sums take.
        for batch in (b.slice(at, 250) for b in batches for at in range(0, b.num_rows, 250)):
            table = _features(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c) for c in table.T]], ["doc_id", *FEATURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, " + ", ".join(f"{f} double" for f in FEATURES))


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> list[tuple[float, np.ndarray, np.ndarray, float]]:
    """For labels 0 and 1: log share, mean, inverse Cholesky factor of the shrunk
    covariance and its log determinant.  ``labelled`` has the features and ``label``."""
    d = len(FEATURES)
    pairs = [(i, j) for i in range(d) for j in range(i, d)]
    sums = [F.sum(f) for f in FEATURES] + [F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])) for i, j in pairs]
    found = {r[0]: r[1:] for r in labelled.groupBy("label").agg(F.count("*"), *sums).collect() if r[0] in (0, 1)}
    if len(found) < 2:
        return []
    total, out = sum(r[0] for r in found.values()), []
    for label in (0, 1):
        n, mean = found[label][0], np.array(found[label][1 : d + 1]) / found[label][0]
        cov = np.zeros((d, d))
        for (i, j), s in zip(pairs, found[label][d + 1 :]):
            cov[i, j] = cov[j, i] = s / n - mean[i] * mean[j]
        cov = (1 - shrinkage) * cov + shrinkage * np.diag(np.diag(cov)) + 1e-3 * np.eye(d)
        factor = np.linalg.cholesky(cov)
        out.append((float(np.log(n / total)), mean, np.linalg.inv(factor), 2 * float(np.log(np.diag(factor)).sum())))
    return out


def score(stats: DataFrame, model: list, temper: float = TEMPER) -> DataFrame:
    """Adds ``score``, the tempered probability of label 1, in place of the features."""
    keep = [c for c in stats.columns if c not in FEATURES]

    def read(batches):
        for batch in batches:
            x = np.stack([batch.column(batch.schema.get_field_index(f)).to_numpy() for f in FEATURES], 1)
            density = [p - 0.5 * (logdet + (((x - mean) @ inverse.T) ** 2).sum(1)) for p, mean, inverse, logdet in model]
            gap = np.clip(temper * (density[1] - density[0]), -500, 500) if model else np.zeros(len(x))
            yield pa.RecordBatch.from_arrays([*batch.select(keep).columns, pa.array(1 / (1 + np.exp(-gap)))], [*keep, "score"])

    schema = ", ".join(f"`{c}` {stats.schema[c].dataType.simpleString()}" for c in keep)
    return stats.mapInArrow(read, f"{schema}, score double")


def document_quality(spark, data_dir: str) -> DataFrame:
    """The quality score of every document."""
    stats = written(statistics(spark.read.parquet(f"{data_dir}/documents.parquet")), "document-statistics")
    stats = stats.withColumn("held_out", F.coalesce(held_out(), F.lit(False)))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select(F.col("doc_id").alias("_id"), F.col("quality").alias("label"))
    model = fit(stats.where("NOT held_out").join(labels, F.col("doc_id") == F.col("_id")))
    return score(stats, model).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
