"""Whitening of embeddings, with a covariance that is exact until the last step.

The covariance comes from variances alone: for two components ``a`` and ``b``,
``2 cov(a, b) = var(a + b) - var(a) - var(b)``. So tasks add up one thing, the
squares of every centred component and of every sum of two, in integers. The
driver gets one number per pair of dimensions, whatever the number of vectors,
assembles the matrix and decomposes it.

Components are the integers ``floor(64 * component) + 1000000``. The fit uses
each distinct vector once, so frequent copies don't turn the axes; every row is
whitened, copies included.

Vectors that are null, or hold null, non-finite or huge components, are left
out, and so are vectors of another dimension than most. Axes without
variance can't be scaled and are not returned: an empty table, or one distinct
vector, gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.common import read_table, stage
from tollgate.llm.vectors import integer_vectors, matrix

OFFSET = 1_000_000
#: Axes with a smaller share of the variance are rounding noise.
LEAST_SHARE = 1e-10
SCHEMA = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def _sums(fit: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """``measure`` gives several sums over a block of vectors; this adds them up over all vectors."""
    arrow = pa.decimal128(38) if kind.startswith("decimal") else pa.float64()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in filter(len, batches):
            total = total + measure(matrix(batch.column("x")))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist(), arrow)], ["place", "part"])

    totals = fit.select("x").mapInArrow(run, f"place int, part {kind}").groupBy("place").agg(F.sum("part").alias("total")).collect()
    return np.array([r.total for r in sorted(totals)])


def squares(y: np.ndarray) -> np.ndarray:
    """Sums of squares of each component and of each sum of two, by rows of the upper triangle; whole numbers of any size."""
    width = y.shape[1]
    total = np.zeros(width * (width + 1) // 2, object)
    most = max(1, 2**62 // int(2 * np.abs(y).max() + 1) ** 2)  # rows whose squares add up within 64 bits
    for start in range(0, len(y), most):
        part = y[start : start + most]
        rows = []
        for i in range(width):
            sums = part[:, i:] + part[:, i : i + 1]
            sums[:, 0] = part[:, i]
            rows.append(np.einsum("ij,ij->j", sums, sums))
        total += np.concatenate(rows)
    return total


def covariance(squared: np.ndarray, rest: list[int], n: int) -> np.ndarray:
    """The covariance matrix from ``squares`` of all vectors, whose components add up to ``rest``."""
    width = len(rest)
    i, j = np.triu_indices(width)
    # n * n * variance, still in whole numbers
    spread = [n * int(s) - (rest[a] + (rest[b] if a != b else 0)) ** 2 for s, a, b in zip(squared, i, j, strict=True)]
    own = [s for s, a, b in zip(spread, i, j, strict=True) if a == b]
    out = np.empty((width, width))
    for s, a, b in zip(spread, i, j, strict=True):
        out[a, b] = out[b, a] = (2 * s if a == b else s - own[a] - own[b]) / (2 * n * n)
    return out


def whiten(vectors: DataFrame, components: int = 16, dimension: int | None = None) -> DataFrame:
    """One row per usable vector and principal axis, up to ``components`` axes in order of falling variance.

    ``whitened`` is the centred vector's projection on the axis, divided by the
    root of the axis' variance. ``explained`` is the axis' share of all
    variance, ``n`` the number of distinct vectors, and ``deviation`` the exact
    squared distance from the mean times ``n * n`` (null if it doesn't fit a
    long). ``identity_error`` measures the result: the largest difference
    between the covariance of the whitened distinct vectors and the identity.
    ``dimension`` defaults to the most frequent one.
    """
    spark = vectors.sparkSession
    if dimension is None:
        sizes = vectors.where("size(embedding) > 0").groupBy(F.size("embedding").alias("size")).count()
        common = sizes.orderBy(F.desc("count"), F.desc("size")).first()
        dimension = common["size"] if common else 1
    usable = integer_vectors(vectors, dimension).withColumn("x", F.transform("x", lambda c: c + OFFSET))
    fit = stage(usable.select("x").distinct(), "distinct-vectors")
    n = fit.count()
    if not n:
        return spark.createDataFrame([], SCHEMA)

    sums = [int(s) for s in _sums(fit, lambda x: x.sum(axis=0).astype(object), "decimal(38,0)")]
    middle = np.array([s // n for s in sums])
    rest = [s % n for s in sums]  # what the whole middle leaves of the sums
    v = covariance(_sums(fit, lambda x: squares(x - middle), "decimal(38,0)"), rest, n)
    values, axes = np.linalg.eigh(v)
    chosen = [k for k in np.argsort(-values, kind="stable")[:components] if values[k] > LEAST_SHARE * np.trace(v)]
    if not chosen:
        return spark.createDataFrame([], SCHEMA)
    scaled = axes[:, chosen] / np.sqrt(values[chosen])
    explained = (values[chosen] / np.trace(v)).tolist()
    mean = np.array([r / n for r in rest])
    project = lambda x: (x - middle - mean) @ scaled

    def products(x: np.ndarray) -> np.ndarray:
        white = project(x)
        return np.append(white.sum(axis=0), (white.T @ white).ravel())

    checked = _sums(fit, products, "double") / n
    means = checked[: len(chosen)]
    error = float(np.abs(checked[len(chosen) :].reshape(len(chosen), -1) - np.outer(means, means) - np.eye(len(chosen))).max())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            x = matrix(batch.column("x"))
            centred = x - middle
            small = dimension * (n * (int(np.abs(centred).max()) + 1)) ** 2 < 1 << 62
            apart = (centred if small else centred.astype(object)) * n - np.array(rest, np.int64 if small else object)
            deviation = [d if d < 1 << 63 else None for d in (apart**2).sum(axis=1).tolist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(deviation, pa.int64()), pa.array(project(x).tolist(), pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"]
            )

    rows = usable.mapInArrow(run, "vec_id bigint, deviation bigint, whitened array<double>")
    rows = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    share = F.array(*map(F.lit, explained))[F.col("place")]
    return rows.select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", share.alias("explained"), F.lit(error).alias("identity_error")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored embeddings on their sixteen strongest axes, scaled to unit variance."""
    return whiten(read_table(spark, data_dir, "embeddings"))
