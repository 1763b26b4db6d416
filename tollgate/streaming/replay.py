"""Land a stored table into a file-stream source folder, one arrival at a time.

The rows are split into ``arrivals`` slices by quantiles of an ordering
column (every row falls in exactly one slice) and each slice is written by as
many tasks as read the table. A job started between arrivals sees only
what has landed so far; restarting it with the same checkpoint picks up the
next arrival without rereading the earlier ones.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _ordinal(df: DataFrame, order_col: str):
    """``order_col`` as a number: timestamps as microseconds, others cast to double."""
    dtype = df.schema[order_col].dataType.typeName()
    if dtype.startswith("timestamp"):
        return F.unix_micros(F.col(order_col).cast("timestamp")).cast("double")
    return F.col(order_col).cast("double")


def arrival_bounds(df: DataFrame, order_col: str, arrivals: int) -> list[float]:
    """Interior split points of ``order_col``, from approximate quantiles."""
    if arrivals <= 1:
        return []
    probs = [i / arrivals for i in range(1, arrivals)]
    numeric = df.select(_ordinal(df, order_col).alias("_o"))
    return sorted(set(numeric.approxQuantile("_o", probs, 0.001)))


def land_arrivals(
    df: DataFrame, source_dir: str, order_col: str, arrivals: int = 2
) -> Iterator[int]:
    """Write slice after slice into ``source_dir``; yield the slice index after each."""
    bounds = arrival_bounds(df, order_col, arrivals)
    edges = [None, *bounds, None]
    o = _ordinal(df, order_col)
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (o >= lo)
        if hi is not None:
            cond = cond & (o < hi)
        if i == 0:
            cond = cond | o.isNull()
        df.where(cond).write.mode("append").parquet(source_dir)
        yield i
