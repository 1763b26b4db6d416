"""Clustering embeddings around centroids, with distances to fixed pivots as a filter.

Every vector's distances to a few fixed pivots are computed once and stored
beside it. In each round the centroids' distances to the same pivots bound all
distances from below (by the triangle inequality, no centroid is nearer than the
difference of two distances to a pivot). Only centroids that may still be the
nearest get an exact distance.

Components are integers (``floor(64 * component)``), so distances, sums and
centroids are exact and don't depend on the order of rows. A round sends one
row per task, cluster and component to the shuffle; the driver holds nothing but
the centroids.

Vectors that are null, of another dimension, or hold null, non-finite or huge
components are left out. Rows that repeat a ``vec_id`` count as vectors of their own.
An empty table gives an empty result, and fewer vectors than ``clusters`` give one
cluster each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.common import read_table, stage
from tollgate.llm.vectors import integer_vectors, matrix

#: Pivots, and the vectors that they are picked from (those with the smallest hashes).
PIVOTS, PIVOT_SAMPLE = 8, 256


def squared_distances(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.square(x - centre).sum(axis=1)


def far_apart(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` of the sample's vectors, each as far as possible from those picked before it."""
    picked = [0]
    total = np.sqrt(squared_distances(sample, sample[0]))
    while len(picked) < min(count, len(sample)):
        total[picked] = -1
        picked.append(int(total.argmax()))
        total += np.sqrt(squared_distances(sample, sample[picked[-1]]))
    return sample[picked]


def pivot_distances(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.stack([squared_distances(x, p) for p in pivots], axis=1))


def nearest(x: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the smallest of equally near ones) and the exact squared distance to it."""
    bounds = np.abs(to_pivots[:, None] - pivot_distances(centroids, pivots)).max(axis=2)
    cluster = bounds.argmin(axis=1)
    distance = squared_distances(x, centroids[cluster])
    rounding = 1e-9 * (1 + to_pivots.max(axis=1))
    for number, centroid in enumerate(centroids):
        left = np.flatnonzero(bounds[:, number] <= np.sqrt(distance) * (1 + 1e-9) + rounding)
        exact = squared_distances(x[left], centroid)
        better = (exact < distance[left]) | (exact == distance[left]) & (number < cluster[left])
        cluster[left[better]], distance[left[better]] = number, exact[better]
    return cluster, distance


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            distances = pivot_distances(matrix(batch.column("x")), pivots)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(distances.tolist(), pa.list_(pa.float64()))], ["vec_id", "x", "to_pivots"])

    return vectors.mapInArrow(run, "vec_id bigint, x array<bigint>, to_pivots array<double>")


def _moved(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: the floor of each cluster's mean; a cluster without vectors keeps its centroid."""
    count, width = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, width + 1), np.int64)  # the last column counts the vectors
        for batch in filter(len, batches):
            x = matrix(batch.column("x"))
            cluster, _ = nearest(x, matrix(batch.column("to_pivots")), centroids, pivots)
            for number in np.unique(cluster):
                own = x[cluster == number]
                sums[number] += np.append(own.sum(axis=0), len(own))
        number, place = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(number.astype(np.int32)), pa.array(place.astype(np.int32)), pa.array(sums[number, place])], ["cluster", "place", "part"])

    parts = table.select("x", "to_pivots").mapInArrow(run, "cluster int, place int, part bigint")
    totals = np.zeros((count, width + 1), object)
    for row in parts.groupBy("cluster", "place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect():
        totals[row.cluster, row.place] = int(row.total)
    return np.array([(t[:-1] // t[-1]).astype(np.int64) if t[-1] else c for t, c in zip(totals, centroids, strict=True)])


def _assigned(table: DataFrame, centroids: np.ndarray, pivots: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cluster, distance = nearest(matrix(batch.column("x")), matrix(batch.column("to_pivots")), centroids, pivots)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return table.mapInArrow(run, "vec_id bigint, cluster int, distance bigint")


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimension: int = 64, seed: int = 1) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` for every usable row of ``vectors``.

    ``vectors`` has ``vec_id`` and ``embedding``. Centroids start as the vectors
    whose ``seed:vec_id`` has the smallest SHA-256. ``distance`` is squared;
    the inertias are its sums over the cluster and over all vectors (null if
    they don't fit a long). ``centroid_sha256`` digests the centroid's
    components as decimal numbers joined by commas.
    """
    spark = vectors.sparkSession
    usable = integer_vectors(vectors, dimension)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = usable.orderBy(order.asc_nulls_last(), "x").select("x").limit(max(clusters, PIVOT_SAMPLE)).collect()
    sample = np.array([r.x for r in first], np.int64).reshape(len(first), dimension)
    centroids, pivots = sample[:clusters], far_apart(sample, PIVOTS) if len(sample) else sample

    table = stage(_with_pivot_distances(usable, pivots), "pivot-distances")
    for _ in range(rounds if len(sample) else 0):
        centroids = _moved(table, centroids, pivots)
    assigned = stage(_assigned(table, centroids, pivots), "clusters")

    inertia = {r.cluster: int(r.total) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    fits = lambda n: n if n < 1 << 63 else None
    rows = [(k, fits(n), fits(sum(inertia.values())), hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest()) for k, n in inertia.items()]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sixteen clusters of the stored embeddings of 64 components, after three rounds."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
