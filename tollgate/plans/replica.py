"""Jobs that keep a replicated table: a full load while changes go on, and versions that expire."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import cdc
from tollgate.plans.streams import REPLICATED_TABLES
from tollgate.session import run_folder
from tollgate.sources.state import JobState, path_exists
from tollgate.sources.tables import read_table
from tollgate.sources.writers import materialize

LOADED_SCHEMA = "customer_id string, email string, updated_at timestamp_ntz, position bigint"
LOG_SCHEMA = "op string, customer_id string, email string, updated_at timestamp_ntz, seq bigint, commit_ts timestamp_ntz"
MARK_SCHEMA = "latest timestamp_ntz, horizon_seq bigint"


class KeyRange(NamedTuple):
    """Keys from ``first`` up to the first one of the next range; the lowest range also takes all keys before it."""

    number: int
    first: str | None


def load_in_ranges(spark: SparkSession, ranges: list[KeyRange], read: Callable[[KeyRange], tuple[DataFrame, int]], path: str) -> DataFrame:
    """Read a source range by range into ``path``; ``customer_id, email, updated_at, position`` of all ranges.

    ``read`` gives a range's rows and the log position at which they were read.
    Ranges that ``path`` holds complete are not read again, so a load that was
    stopped goes on where it was.
    """
    parts = [f"{path}/range={r.number}" for r in ranges]
    for key_range, part in zip(ranges, parts, strict=True):
        if not path_exists(spark, f"{part}/_SUCCESS"):
            rows, position = read(key_range)
            rows.select("customer_id", "email", "updated_at", F.lit(position).cast("bigint").alias("position")).write.mode("overwrite").parquet(part)
    return spark.read.schema(LOADED_SCHEMA).parquet(*parts) if parts else spark.createDataFrame([], LOADED_SCHEMA)


def merge_live_load(loaded: DataFrame, changes: DataFrame, positions: DataFrame) -> DataFrame:
    """The replica after all ``changes``, whenever its rows were loaded.

    A loaded row is as new as the log position at which it was read, so it
    gives way to every later change and outdoes every earlier one. ``positions``
    has one row per range (``key_range, first, position``); a key belongs to
    the last range whose first key isn't above it.
    """
    rows = loaded.select("customer_id", "email", "updated_at", F.col("position").alias("seq"), F.lit(False).alias("deleted"))
    state = cdc.merge_changes(rows, cdc.as_state(changes)).where("NOT deleted")
    ordered = positions.agg(F.array_sort(F.collect_list(F.struct("key_range", "first", "position"))).alias("ranges"))
    own = F.expr("element_at(filter(ranges, r -> r.first IS NULL OR r.first <= customer_id), -1)")
    placed = state.crossJoin(F.broadcast(ordered)).withColumn("own", own)  # one row with the few ranges
    return placed.select("customer_id", "email", "updated_at", "own.key_range", (F.col("seq") > F.col("own.position")).alias("changed_after_load"))


def expire_versions(entries: DataFrame, path: str, days: int = 30) -> DataFrame:
    """Add log entries to the versions kept under ``path``, and drop what no state of the last ``days`` needs.

    Kept are the entries after the horizon and, for each key, the last one
    before it, unless that is a delete. The horizon only moves forward, so
    expiring after every batch, in ``seq`` order, keeps the same entries as
    expiring once. Each run writes the kept versions anew, in files sized for
    reading, so the number of files that a run reads doesn't grow with the runs.
    """
    state = JobState(entries.sparkSession, path)
    known = state.read("versions", LOG_SCHEMA).unionByName(entries).dropDuplicates(["customer_id", "seq"])
    known = materialize(known, f"{state.new}/all_versions")
    before = state.read("marks", MARK_SCHEMA).first()
    latest = known.agg(F.max("commit_ts")).first()[0]
    latest = max(filter(None, [latest, before and before.latest]), default=None)
    horizon = F.lit(latest).cast("timestamp_ntz") - F.expr(f"INTERVAL {days * 24} HOURS")
    passed = known.where(F.col("commit_ts") <= horizon).agg(F.max("seq")).first()[0]
    bound = max(cdc.SNAPSHOT_SEQ if passed is None else passed, before.horizon_seq if before else cdc.SNAPSHOT_SEQ)

    last = known.where(F.col("seq") <= bound).groupBy("customer_id").agg(F.max_by(F.struct(*known.columns), "seq").alias("entry")).select("entry.*")
    kept = known.where(F.col("seq") > bound).unionByName(last.where("op != 'D'"))
    kept = materialize(kept.hint("rebalance"), f"{state.new}/versions")
    state.spark.createDataFrame([(latest, bound)], MARK_SCHEMA).coalesce(1).write.parquet(f"{state.new}/marks")
    state.record()
    return kept


def replica_version_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versions of the replicated table that the states of its last 30 days need."""
    log = cdc.capture_log(read_table(spark, data_dir, "replica_snapshot"), read_table(spark, data_dir, "replica_changes"), REPLICATED_TABLES)
    kept = expire_versions(log, run_folder(spark, "replica_version_expiry"))
    return kept.select("customer_id", "seq", "op", "email", "updated_at", "commit_ts")
