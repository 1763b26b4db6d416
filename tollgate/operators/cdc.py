"""Change data capture: capture log, replica state and key history.

The log holds the full load as op ``L`` with ``seq`` -1, then the changes
(``I``, ``U``, ``D``) of the replicated table in ``seq`` order. Commit times
can tie, so ``seq`` alone orders changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

LOG_COLUMNS = ["op", "customer_id", "email", "updated_at", "seq", "commit_ts"]
REPLICA_COLUMNS = ["customer_id", "email", "updated_at", "seq"]
SNAPSHOT_SEQ = -1


def capture_log(snapshot: DataFrame, changes: DataFrame, tables: list[str]) -> DataFrame:
    """Full load plus the distinct changes of the included tables.

    Redelivered changes share their ``seq`` and are identical, so one copy per
    ``seq`` is kept (an aggregate, combined map-side).
    """
    load = snapshot.select(
        F.lit("L").alias("op"),
        "customer_id",
        "email",
        "updated_at",
        F.lit(SNAPSHOT_SEQ).cast("bigint").alias("seq"),
        F.lit(None).cast(changes.schema["commit_ts"].dataType).alias("commit_ts"),
    )
    captured = changes.where(F.col("table_name").isin(tables)).dropDuplicates(["seq"]).select(*LOG_COLUMNS)
    return load.unionByName(captured)


def replica_state(log: DataFrame) -> DataFrame:
    """Latest entry per key by ``seq``; keys whose latest entry is a delete are removed."""
    latest = log.groupBy("customer_id").agg(
        F.max_by(F.struct("op", "email", "updated_at", "seq"), F.col("seq")).alias("w")
    )
    return latest.where(F.col("w.op") != "D").select("customer_id", "w.email", "w.updated_at", "w.seq")


def merge_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a batch of log entries into a replica state that keeps tombstones.

    Both sides carry ``customer_id, email, updated_at, seq, deleted``; per key
    the entry with the largest ``seq`` wins, so replaying a batch, or an older
    change arriving late, changes nothing.
    """
    both = state.select(*REPLICA_COLUMNS, "deleted").unionByName(changes.select(*REPLICA_COLUMNS, "deleted"))
    latest = both.groupBy("customer_id").agg(
        F.max_by(F.struct("email", "updated_at", "seq", "deleted"), F.col("seq")).alias("w")
    )
    return latest.select("customer_id", "w.email", "w.updated_at", "w.seq", "w.deleted")


def as_state(log: DataFrame) -> DataFrame:
    """Log entries in replica-state form, deletes as tombstones."""
    return log.select(*REPLICA_COLUMNS, (F.col("op") == "D").alias("deleted"))


def key_history(log: DataFrame, partitions: int | None = None) -> DataFrame:
    """Versions per key with validity intervals.

    Snapshot, insert and update entries are versions; a version is valid from
    its commit time (snapshot: updated_at) until the commit time of the key's
    next entry of any kind.

    The next entry is found without a window over a whole key: the log is
    range-partitioned by ``(customer_id, seq)``, so a key with a third of all
    changes spans several ranges; each range looks up the next entry within
    itself, and the last entry of a range takes the first entry of the key's
    next range (one row per range and key).
    """
    if partitions is None:
        partitions = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = log.repartitionByRange(partitions, "customer_id", "seq").withColumn("_range", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    within = Window.partitionBy("_range", "customer_id").orderBy("seq")
    local = ranged.withColumn("_next_seq", F.lead("seq").over(within)).withColumn(
        "_next_ts", F.lead("commit_ts").over(within)
    )
    firsts = ranged.groupBy("_range", "customer_id").agg(F.min_by("commit_ts", "seq").alias("_first_ts"))
    following = Window.partitionBy("customer_id").orderBy("_range")
    firsts = firsts.withColumn("_following_ts", F.lead("_first_ts").over(following)).drop("_first_ts")
    entries = local.join(firsts, ["_range", "customer_id"], "left")
    entries = entries.withColumn(
        "valid_to", F.when(F.col("_next_seq").isNull(), F.col("_following_ts")).otherwise(F.col("_next_ts"))
    ).withColumn("valid_from", F.when(F.col("op") == "L", F.col("updated_at")).otherwise(F.col("commit_ts")))
    versions = entries.where(F.col("op") != "D")
    return versions.select(
        "customer_id",
        "seq",
        "op",
        "email",
        F.col("valid_from").cast("timestamp_ntz").alias("valid_from"),
        F.col("valid_to").cast("timestamp_ntz").alias("valid_to"),
        F.col("valid_to").isNull().alias("is_current"),
    )
