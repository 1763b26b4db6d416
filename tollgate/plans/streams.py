"""Batch views of the event stream, real-time messages and change capture.

The same column logic drives the streaming jobs in ``tollgate.streaming``;
these functions run it over the landed tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgate.operators import cdc, live, stream_events as se
from tollgate.session import run_folder
from tollgate.sources.tables import read_table, spread
from tollgate.sources.writers import materialize
from tollgate.streaming import jobs
from tollgate.streaming.replay import land_arrivals

REPLICATED_TABLES = ["public.customers"]


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "stream_records"))


def _routed(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.route_events(se.decode_envelopes(_records(spark, data_dir)))


def envelope_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    decoded = se.decode_envelopes(_records(spark, data_dir))
    return decoded.select("record_offset", "shard", "message_id", "decode_error", "payload_kind")


def stream_event_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return _routed(spark, data_dir).select("record_offset", "shard", "route", "reason", "event_id", "email")


def keyed_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest payload of each event id to the event store; return the store."""
    store = se.keyed_store(se.stored_events(_routed(spark, data_dir)))
    store = materialize(store, f"{run_folder(spark, 'keyed_event_store')}/store")
    return store.select("event_id", "customer_id", "email", "amount", "record_offset")


def dead_letter_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a quarantine entry and an alert for each rejected record; return them side by side."""
    folder = run_folder(spark, "dead_letter_alerts")
    letters = materialize(se.dead_letters(_routed(spark, data_dir)), f"{folder}/quarantine")
    letters.select("record_offset", "shard", "alert_message").write.parquet(f"{folder}/alerts")
    return letters


def stream_retry_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.retries(_routed(spark, data_dir))


def stream_quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return se.quarantine_summary(_routed(spark, data_dir))


def stream_message_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    return live.trimmed(read_table(spark, data_dir, "live_messages"))


def _distinct_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "live_messages")).dropDuplicates(["partition_id", "msg_offset"])


def live_late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    run_folder(spark, "live_late_messages")
    return live.late_messages(live.valid_messages(_distinct_messages(spark, data_dir)))


def cdc_capture_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the load and changes, append them to a Parquet log, return the log."""
    log = cdc.capture_log(
        read_table(spark, data_dir, "replica_snapshot"), read_table(spark, data_dir, "replica_changes"), REPLICATED_TABLES
    )
    path = f"{run_folder(spark, 'cdc_capture_log')}/log"
    log.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.capture_log(
        read_table(spark, data_dir, "replica_snapshot"), read_table(spark, data_dir, "replica_changes"), REPLICATED_TABLES
    )


def cdc_replica_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdc.replica_state(_log(spark, data_dir))


def replica_key_history(spark: SparkSession, data_dir: str) -> DataFrame:
    run_folder(spark, "replica_key_history")
    return cdc.key_history(_log(spark, data_dir))


def customer_replication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the log as Parquet in change order, then apply it to a replica table."""
    folder = run_folder(spark, "customer_replication")
    _log(spark, data_dir).repartitionByRange("seq", "customer_id").sortWithinPartitions("seq", "customer_id").write.mode("append").parquet(f"{folder}/log")
    replica = cdc.replica_state(spark.read.parquet(f"{folder}/log"))
    replica.write.mode("overwrite").parquet(f"{folder}/replica")
    return spark.read.parquet(f"{folder}/replica")


# Streaming jobs -------------------------------------------------------------------

ARRIVALS = 2


def stream_ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the record stream in bounded batches, stopping after each arrival and resuming."""
    folder = run_folder(spark, "stream_ingest_resume")
    table = read_table(spark, data_dir, "stream_records")
    for _ in land_arrivals(table, f"{folder}/source", "record_offset", ARRIVALS):
        jobs.ingest(jobs.file_stream(spark, f"{folder}/source", table.schema), f"{folder}/landing", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/landing")


def stream_redelivery_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one record per (shard, offset) across restarts, with seen keys in state."""
    folder = run_folder(spark, "stream_redelivery_dedup")
    table = read_table(spark, data_dir, "stream_records")
    for _ in land_arrivals(table, f"{folder}/source", "arrived_at", ARRIVALS):
        stream = jobs.file_stream(spark, f"{folder}/source", table.schema)
        jobs.deduplicate(stream, ["shard", "record_offset"], f"{folder}/distinct", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/distinct")


def event_stream_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the record stream across a restart; summarise the route log."""
    folder = run_folder(spark, "event_stream_routing")
    table = read_table(spark, data_dir, "stream_records")
    for _ in land_arrivals(table, f"{folder}/source", "record_offset", ARRIVALS):
        stream = jobs.file_stream(spark, f"{folder}/source", table.schema)
        jobs.route_stream(stream, f"{folder}/out", f"{folder}/checkpoint")
    return jobs.route_summary(f"{folder}/out", spark)


def stream_retry_attempts(spark: SparkSession, data_dir: str, max_attempts: int = 3) -> DataFrame:
    """Count the attempts at each queue message across restarts; those that keep failing are quarantined."""
    folder = run_folder(spark, "stream_retry_attempts")
    table = read_table(spark, data_dir, "queue_deliveries")
    time = table.schema["received_at"].dataType.simpleString()
    for _ in land_arrivals(table, f"{folder}/source", "delivery_no", ARRIVALS):
        stream = jobs.file_stream(spark, f"{folder}/source", table.schema)
        jobs.count_attempts(stream, f"{folder}/out", f"{folder}/checkpoint", max_attempts)
    return jobs.latest_outcomes(f"{folder}/out", spark, time)


def realtime_trim_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim real-time messages as a stream into a Parquet sink; return the sink."""
    folder = run_folder(spark, "realtime_trim_stream")
    table = read_table(spark, data_dir, "live_messages")
    for _ in land_arrivals(table, f"{folder}/source", "msg_offset", ARRIVALS):
        stream = jobs.file_stream(spark, f"{folder}/source", table.schema)
        jobs.trim_messages(stream, f"{folder}/sink", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/sink")


def live_category_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute category windows over the message stream, late events included."""
    folder = run_folder(spark, "live_category_windows")
    table = read_table(spark, data_dir, "live_messages")
    for _ in land_arrivals(table, f"{folder}/source", "received_at", ARRIVALS):
        stream = jobs.file_stream(spark, f"{folder}/source", table.schema)
        jobs.window_stream(stream, f"{folder}/out", f"{folder}/checkpoint")
    return jobs.final_windows(f"{folder}/out", spark)


def cdc_streaming_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot, then merge the change stream batch by batch across a restart."""
    folder = run_folder(spark, "cdc_streaming_upsert")
    jobs.load_replica(read_table(spark, data_dir, "replica_snapshot"), f"{folder}/replica")
    changes = read_table(spark, data_dir, "replica_changes")
    for _ in land_arrivals(changes, f"{folder}/source", "seq", ARRIVALS):
        stream = jobs.file_stream(spark, f"{folder}/source", changes.schema)
        jobs.upsert_stream(stream, REPLICATED_TABLES, f"{folder}/replica", f"{folder}/checkpoint")
    return jobs.live_replica(f"{folder}/replica", spark)


# Expected-result SQL (DuckDB, tables as views under their names), used by the tests of these jobs.
CDC_CAPTURE_LOG_SQL = """
SELECT 'L' AS op, customer_id, email, updated_at, CAST(-1 AS BIGINT) AS seq, CAST(NULL AS TIMESTAMP) AS commit_ts
FROM replica_snapshot
UNION ALL
SELECT DISTINCT op, customer_id, email, updated_at, seq, commit_ts
FROM replica_changes WHERE table_name = 'public.customers'
"""

CDC_REPLICA_STATE_SQL = f"""
WITH log AS ({CDC_CAPTURE_LOG_SQL}),
latest AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY seq DESC) AS r FROM log)
SELECT customer_id, email, updated_at, seq FROM latest WHERE r = 1 AND op <> 'D'
"""

REPLICA_KEY_HISTORY_SQL = f"""
WITH log AS ({CDC_CAPTURE_LOG_SQL}),
entries AS (
  SELECT *, lead(commit_ts) OVER (PARTITION BY customer_id ORDER BY seq) AS valid_to FROM log
)
SELECT customer_id, seq, op, email,
       CASE WHEN op = 'L' THEN updated_at ELSE commit_ts END AS valid_from,
       valid_to, valid_to IS NULL AS is_current
FROM entries WHERE op <> 'D'
"""

STREAM_MESSAGE_TRIM_SQL = """
SELECT msg_offset, partition_id, regexp_replace(value, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS trimmed
FROM live_messages
"""
