"""Centroid clustering with Orchard's search for the nearest centroid.

Each centroid keeps a list of the others by rising distance.  A search starts at some
centroid and walks its list; when it meets a closer one it goes on in that one's list,
and skips those it has visited.  It stops at a centroid strictly beyond twice the current
distance: by the triangle inequality no later one can be closer or tie.  Here
the vectors of a batch take each step together.

Components are integers, so all sums are exact and every run gives the same clusters.
Vectors are read from storage in every round; a round sends one row of sums per task and
cluster, and the driver holds the centroids alone.

Vectors of another length, null ones, and those with a null or non-finite component are
left out.  Components beyond 2^27 after scaling count as 2^27, so that distances fit a
long.  Of repeated rows each is clustered; an empty table, or one without usable vectors,
gives no rows.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from planetsift.llm.storage import written

_MOST = 1 << 27


def scaled_vectors(table: DataFrame, key: str, vector: str, size: int, scale: int = 64) -> DataFrame:
    """(vec_id, x): usable vectors with each component as floor(scale * component)."""
    x = F.col(vector)
    usable = (F.size(x) == size) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    most = F.lit(float(_MOST))
    whole = F.transform(x, lambda v: F.floor(F.greatest(F.least(v.cast("double") * scale, most), -most)).cast("int"))
    return table.where(F.coalesce(usable, F.lit(False))).select(F.col(key).alias("vec_id"), whole.alias("x"))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """``k`` vectors by rising SHA-256 of ``seed:vec_id``."""
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("vec_id").cast("string")), 256)
    return np.array([r["x"] for r in vectors.orderBy(order, "vec_id", "x").limit(k).collect()], np.int64)


class Orchard:
    """Nearest centroids, ties to the smaller number."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.apart = ((centroids[:, None] - centroids[None]) ** 2).sum(2)
        self.lists = np.argsort(self.apart, axis=1, kind="stable")

    def __call__(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of the nearest centroid of each row of ``x``."""
        rows, k = np.arange(len(x)), len(self.centroids)
        best, place = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
        distance = ((x - self.centroids[0]) ** 2).sum(1)
        visited = np.zeros((len(x), k), bool)
        visited[:, 0] = True
        while len(rows):
            current = best[rows]
            seen = self.lists[current, place[rows]]
            # Squared distances: beyond twice the distance is beyond four times its square.
            going = self.apart[current, seen] <= 4 * distance[rows]
            rows, seen = rows[going], seen[going]
            place[rows] += 1
            fresh = ~visited[rows, seen]
            at, number = rows[fresh], seen[fresh]
            visited[at, number] = True
            found = ((x[at] - self.centroids[number]) ** 2).sum(1)
            closer = (found < distance[at]) | ((found == distance[at]) & (number < best[at]))
            at, number = at[closer], number[closer]
            best[at], distance[at], place[at] = number, found[closer], 0
            rows = rows[place[rows] < k]
        return best, distance


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64).reshape(-1, size)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floor of its vectors' mean; one without vectors stays."""
    k, size = centroids.shape
    search = Orchard(centroids)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, sums = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for batch in batches:
            x = _matrix(batch.column(0), size)
            cluster, _ = search(x)
            order = np.argsort(cluster, kind="stable")
            found, first = np.unique(cluster[order], return_index=True)
            sums[found] += np.add.reduceat(x[order], first)
            n += np.bincount(cluster, minlength=k)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(k), pa.int32()), pa.array(n), pa.array(sums.tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"])

    parts = vectors.select("x").mapInArrow(total, "cluster int, n long, sums array<long>")
    exact = [F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(size)]
    out = centroids.copy()
    for cluster, n, *sums in parts.groupBy("cluster").agg(F.sum("n"), *exact).collect():
        if n:
            out[cluster] = [int(s) // n for s in sums]
    return out


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance) of every vector."""
    search, size = Orchard(centroids), centroids.shape[1]

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = search(_matrix(batch.column(1), size))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "x").mapInArrow(nearest, f"vec_id {kind}, cluster int, distance long")


def clusters(vectors: DataFrame, k: int, rounds: int, seed: int) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, cluster, distance) of all ``vectors`` (vec_id, x), and the centroids."""
    centroids = first_centroids(vectors, k, seed)
    if not len(centroids):
        return vectors.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        centroids = moved(vectors, centroids)
    return assigned(vectors, centroids), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable embeddings in 16 clusters, with the inertia of each and of all."""
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = written(scaled_vectors(table, "vec_id", "embedding", 64), "scaled-vectors")
    found, centroids = clusters(vectors, k=16, rounds=3, seed=1)
    found = written(found, "clusters")
    # One row per cluster.
    inertia = {r[0]: r[1] for r in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    rows = [(c, n, sum(inertia.values()), digests[c]) for c, n in inertia.items()]
    facts = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(facts), "cluster").select("vec_id", "cluster", "distance", *facts.columns[1:])
