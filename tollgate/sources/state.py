"""State that a job keeps between its runs.

A run writes its new state to a folder of its own and then records that
folder, as its last step. A run that was cut off left no record, so the next one
starts from the state before it. Earlier states stay until their owner removes
them. Runs of one job must follow each other.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_SCHEMA = "run bigint, folder string"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


class JobState:
    """The recorded states of one job under ``path``, a folder that all executors reach."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.new = f"{self.path}/states/{uuid.uuid4().hex}"

    def _newest(self) -> tuple[int, str | None]:
        if not path_exists(self.spark, f"{self.path}/runs"):
            return 0, None
        last = self.spark.read.schema(RUN_SCHEMA).parquet(f"{self.path}/runs").agg(F.max(F.struct("run", "folder")).alias("r")).first().r
        return (last.run, last.folder) if last else (0, None)

    def read(self, table: str, schema: str) -> DataFrame:
        """A table of the recorded state; empty before the first run."""
        _, folder = self._newest()
        if folder is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/states/{folder}/{table}")

    def record(self) -> None:
        """Make the tables under ``new`` the state that the next run starts from."""
        run, _ = self._newest()
        entry = self.spark.createDataFrame([(run + 1, self.new.rsplit("/", 1)[1])], RUN_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/runs")
