"""Writers: Parquet tables, headed CSV exports and JSON Lines.

``materialize`` writes a frame once and returns a frame over the written
files. Reports that are also exported are computed once this way, and a job
that fans out to several outputs does not recompute its inputs per output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def materialize(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return a frame reading it back."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_csv(df: DataFrame, path: str, order_by: Sequence[str]) -> None:
    """Write a headed CSV sorted by ``order_by`` (part files in key order)."""
    df.orderBy(*order_by).write.mode("overwrite").option("header", True).csv(path)


def _sorted_value(col, dtype):
    if isinstance(dtype, StructType):
        fields = sorted(dtype.fields, key=lambda f: f.name)
        return F.struct(*[_sorted_value(col[f.name], f.dataType).alias(f.name) for f in fields])
    return col


def sorted_keys(df: DataFrame) -> DataFrame:
    """Reorder columns, and fields of struct columns, by name."""
    fields = sorted(df.schema.fields, key=lambda f: f.name)
    return df.select(*[_sorted_value(F.col(f.name), f.dataType).alias(f.name) for f in fields])


def write_jsonl(df: DataFrame, path: str) -> None:
    """JSON Lines with keys sorted in every object and null fields kept."""
    sorted_keys(df).write.mode("overwrite").option("ignoreNullFields", False).json(path)
