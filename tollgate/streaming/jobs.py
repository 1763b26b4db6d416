"""Streaming jobs over landed records, messages and change logs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.operators import cdc, live, stream_events as se
from tollgate.sources.state import path_exists

DEFAULT_MAX_FILES = 2


def run_available(query_builder: Callable[[], "object"]) -> None:
    """Start a query with the available-now trigger and wait until it stops."""
    q = query_builder()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def file_stream(spark: SparkSession, source_dir: str, schema, max_files: int | None = None) -> DataFrame:
    """A streaming frame over a Parquet source folder, in bounded batches.

    By default a batch takes one file for each core, so that all of them have work
    and the number of batches, each of which commits its state, stays small.
    """
    if max_files is None:
        max_files = max(DEFAULT_MAX_FILES, spark.sparkContext.defaultParallelism)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(source_dir)


def ingest(stream: DataFrame, sink_dir: str, checkpoint: str) -> None:
    """Append every record, unchanged, to a Parquet landing table (exactly once)."""
    run_available(
        lambda: stream.writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def deduplicate(stream: DataFrame, keys: list[str], sink_dir: str, checkpoint: str) -> None:
    """Emit the first copy of each key; seen keys live in checkpointed state."""
    run_available(
        lambda: stream.dropDuplicates(keys)
        .writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def trim_messages(stream: DataFrame, sink_dir: str, checkpoint: str) -> None:
    """Trim each real-time message and emit it to a Parquet sink."""
    run_available(
        lambda: live.trimmed(stream)
        .writeStream.format("parquet")
        .option("path", sink_dir)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Overwrite this batch's partition only, so a replayed batch writes the same rows."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


ROUTE_COLUMNS = ["record_offset", "shard", "arrived_at", "route", "reason", "event_id", "email", "message_id"]


RETRY_SCHEMA = "record_offset bigint, shard string, retry_id string, reason string, batch_id bigint"


def route_stream(stream: DataFrame, out_dir: str, checkpoint: str, max_attempts: int | None = None) -> None:
    """The event router: decode, validate, then per micro-batch write the
    route log, the keyed store log, quarantine entries, alerts and retries.

    Every sink overwrites the partition of its batch id, so a batch replayed
    after a failure rewrites the same rows. With ``max_attempts``, a record
    whose message id was already retried that many times in earlier batches
    is quarantined as ``retry_exhausted``.
    """
    routed = se.route_events(se.decode_envelopes(stream))
    retry_path = f"{out_dir}/retries"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        if max_attempts is not None and path_exists(spark, retry_path):
            seen = spark.read.schema(RETRY_SCHEMA).parquet(retry_path).where(F.col("batch_id") < batch_id)
            attempts = seen.where(F.col("retry_id").isNotNull()).groupBy("retry_id").agg(
                F.count(F.lit(1)).alias("_attempts")
            )
            batch = batch.join(attempts, batch["message_id"] == attempts["retry_id"], "left").drop("retry_id")
            exhausted = (F.col("route") == "retry") & (F.coalesce(F.col("_attempts"), F.lit(0)) >= max_attempts)
            batch = batch.withColumn("reason", F.when(exhausted, F.lit("retry_exhausted")).otherwise(F.col("reason")))
            batch = batch.withColumn("route", F.when(exhausted, F.lit("quarantined")).otherwise(F.col("route")))
        _write_batch(batch.select(*ROUTE_COLUMNS), f"{out_dir}/routes", batch_id)
        _write_batch(se.stored_events(batch), f"{out_dir}/store_log", batch_id)
        letters = se.dead_letters(batch)
        _write_batch(letters.select("record_offset", "shard", "error", "record"), f"{out_dir}/quarantine", batch_id)
        _write_batch(letters.select("record_offset", "shard", "alert_message"), f"{out_dir}/alerts", batch_id)
        _write_batch(se.retries(batch), retry_path, batch_id)
        batch.unpersist()

    run_available(
        lambda: routed.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def route_summary(out_dir: str, spark: SparkSession) -> DataFrame:
    """Per route: records and distinct non-null event ids, from the route log."""
    routes = spark.read.parquet(f"{out_dir}/routes")
    return routes.groupBy("route").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("event_id").alias("distinct_event_ids")
    )


def store_view(out_dir: str, spark: SparkSession) -> DataFrame:
    """The keyed event store: last write per event id over the store log."""
    return se.keyed_store(spark.read.parquet(f"{out_dir}/store_log"))


def count_attempts(
    deliveries: DataFrame, out_dir: str, checkpoint: str, max_attempts: int = 3, groups: int = se.STATE_GROUPS
) -> None:
    """Count the attempts at each queue message and quarantine what keeps failing.

    Each batch logs the outcomes of the messages that it brings deliveries for;
    what earlier batches brought lies in checkpointed state. Messages that the
    batch brings into quarantine get an entry and an alert. All outputs overwrite
    the partition of their batch, so a replayed batch changes nothing. The state is
    kept in ``groups`` groups of messages.
    """
    outcomes = se.message_outcomes(se.delivery_attempts(deliveries), max_attempts, groups)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write_batch(batch.select(*OUTCOME_COLUMNS), f"{out_dir}/outcomes", batch_id)
        fresh = batch.where("newly_quarantined")
        _write_batch(fresh.select("message_id", "attempts", F.col("reason").alias("error"), "record"), f"{out_dir}/quarantine", batch_id)
        _write_batch(fresh.select("message_id", F.col("reason").alias("alert_message")), f"{out_dir}/alerts", batch_id)
        batch.unpersist()

    run_available(
        lambda: outcomes.writeStream.outputMode("update")
        .foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


OUTCOME_COLUMNS = ["message_id", "attempts", "outcome", "reason", "last_attempt_at"]


def latest_outcomes(out_dir: str, spark: SparkSession, time: str = "timestamp_ntz") -> DataFrame:
    """The latest outcome of each message; no rows if no delivery could be counted."""
    schema = f"message_id string, attempts bigint, outcome string, reason string, last_attempt_at {time}, batch_id bigint"
    logged = spark.read.schema(schema).parquet(f"{out_dir}/outcomes")
    latest = logged.groupBy("message_id").agg(F.max_by(F.struct(*OUTCOME_COLUMNS[1:]), "batch_id").alias("o"))
    return latest.select("message_id", "o.*")


def window_stream(stream: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Per category and minute: running counts and totals, late events included.

    Copies are dropped by (partition, offset); aggregates are emitted in update
    mode and logged per batch; the final value of a window is its latest update.
    """
    valid = live.valid_messages(stream.dropDuplicates(["partition_id", "msg_offset"]))
    agg = live.category_windows(valid)
    run_available(
        lambda: agg.writeStream.outputMode("update")
        .foreachBatch(lambda df, i: _write_batch(df, f"{out_dir}/window_updates", i))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


WINDOW_UPDATES = "category string, window_start timestamp, event_count bigint, total_amount double, batch_id bigint"


def final_windows(out_dir: str, spark: SparkSession) -> DataFrame:
    """The latest update of each window; no rows if no valid message came."""
    updates = spark.read.schema(WINDOW_UPDATES).parquet(f"{out_dir}/window_updates")
    latest = updates.groupBy("category", "window_start").agg(
        F.max_by(F.struct("event_count", "total_amount"), "batch_id").alias("w")
    )
    return latest.select("category", "window_start", "w.event_count", "w.total_amount")


REPLICA_BUCKETS = 16


def _bucket(col: str = "customer_id", buckets: int = REPLICA_BUCKETS):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def _version_folders(spark: SparkSession, replica_dir: str, before: int | None) -> list[str]:
    """Folders of the completely written versions, of earlier batches than ``before`` if given."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(replica_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(path)]
    numbers = [int(n.removeprefix("version=")) for n in names if n.startswith("version=")]
    found = [f"{replica_dir}/version={n}" for n in numbers if before is None or n < before]
    return [f for f in found if path_exists(spark, f"{f}/_SUCCESS")]


def _replica(spark: SparkSession, replica_dir: str, before: int | None = None) -> DataFrame:
    """Replica rows with tombstones: each bucket from the newest version that holds it."""
    versions = spark.read.option("basePath", replica_dir).parquet(*_version_folders(spark, replica_dir, before))
    newest = versions.groupBy("bucket").agg(F.max("version").alias("version"))
    return versions.join(newest, ["bucket", "version"]).drop("version")


def load_replica(snapshot: DataFrame, replica_dir: str, buckets: int = REPLICA_BUCKETS) -> None:
    """Write the full load as the first version of the replica, bucketed by key."""
    state = snapshot.select(
        "customer_id",
        "email",
        "updated_at",
        F.lit(cdc.SNAPSHOT_SEQ).cast("bigint").alias("seq"),
        F.lit(False).alias("deleted"),
    )
    state.withColumn("bucket", _bucket(buckets=buckets)).write.mode("overwrite").partitionBy("bucket").parquet(
        f"{replica_dir}/version=-1"
    )


def upsert_stream(
    changes: DataFrame, tables: list[str], replica_dir: str, checkpoint: str, buckets: int = REPLICA_BUCKETS
) -> None:
    """Merge each batch of changes into the replica by key, in seq order.

    A batch writes the buckets it touches as a new version and leaves earlier
    versions as they are. A batch that was cut off left no complete version, so
    its replay starts from the same rows as the first try. Deletes stay as
    tombstones so an older change arriving later cannot revive a key.
    """

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        entries = batch.where(F.col("table_name").isin(tables)).dropDuplicates(["seq"]).select(*cdc.LOG_COLUMNS)
        incoming = cdc.as_state(entries).withColumn("bucket", _bucket(buckets=buckets)).persist()
        touched = incoming.select("bucket").distinct()
        current = _replica(batch.sparkSession, replica_dir, batch_id).join(touched, "bucket", "left_semi")
        merged = cdc.merge_changes(current.drop("bucket"), incoming.drop("bucket"))
        merged.withColumn("bucket", _bucket(buckets=buckets)).write.mode("overwrite").partitionBy("bucket").parquet(
            f"{replica_dir}/version={batch_id}"
        )
        incoming.unpersist()

    run_available(
        lambda: changes.writeStream.foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def live_replica(replica_dir: str, spark: SparkSession) -> DataFrame:
    """Replica rows without tombstones."""
    return _replica(spark, replica_dir).where(~F.col("deleted")).select(*cdc.REPLICA_COLUMNS)
