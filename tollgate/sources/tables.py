"""Reading the onboarding tables.

Every table is Parquet, one folder or file per name under a data folder.
``row_id`` adds a deterministic identity for each stored row: the file path
and the row index inside it. It survives task retries (unlike
``monotonically_increasing_id``) and separates exact repeated rows, so
"first occurrence" logic can use aggregates instead of windows over hot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROW_ID = "_row_id"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, row_id: bool = False) -> DataFrame:
    """Read table ``name`` from ``data_dir``; with ``row_id`` add its row identity."""
    df = spark.read.parquet(table_path(data_dir, name))
    if row_id:
        df = df.withColumn(
            ROW_ID, F.struct(F.col("_metadata.file_path").alias("f"), F.col("_metadata.row_index").alias("i"))
        )
    return df


def ensure_row_id(df: DataFrame) -> DataFrame:
    """Add a row identity when the frame has none (frames built in memory)."""
    if ROW_ID in df.columns:
        return df
    return df.withColumn(ROW_ID, F.struct(F.lit("").alias("f"), F.monotonically_increasing_id().alias("i")))


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster before heavy per-row work when the scan is narrow.

    A table stored as a few large row groups scans as a few partitions, and
    the per-row parsing that follows would run on that many cores. Large
    inputs already scan as many splits and are left as they are.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df
