"""Exact integer coordinates of embeddings, shared by the operators that compute with them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps per unit of a component.
STEPS = 64
#: Components of this size or more can't be squared and added exactly in 64 bits; their vectors are left out.
TOO_LARGE = 1 << 20


def integer_vectors(vectors: DataFrame, dimension: int, *more: str) -> DataFrame:
    """``vec_id``, the columns ``more`` and ``x``: each component as ``floor(64 * component)``.

    Only vectors of ``dimension`` components stay, all of them present, finite and below ``TOO_LARGE``.
    """
    sound = F.expr(f"size(embedding) = {dimension} AND forall(embedding, c -> c IS NOT NULL AND abs(double(c)) < {TOO_LARGE})")
    return vectors.where(sound).select(F.col("vec_id").cast("bigint").alias("vec_id"), *more, steps(F.col("embedding")).alias("x"))


def steps(embedding: Column) -> Column:
    return F.transform(embedding, lambda c: F.floor(c.cast("double") * STEPS).cast("bigint"))


def matrix(column: pa.Array) -> np.ndarray:
    """A list column whose rows are equally long, as one row per vector."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
