"""Event stream routing, real-time messages and change capture on made-up rows."""

from __future__ import annotations

import base64
import collections
import datetime as dt
import json
import os

import pytest
from helpers import write_tables
from pyspark.sql import functions as F

from tollgate.plans import streams
from tollgate.streaming import jobs

RECORD_SCHEMA = "record_offset bigint, shard string, arrived_at timestamp_ntz, channel string, record string"
T0 = dt.datetime(2026, 3, 1, 9, 0)


def _log(offset, payload_text, event_id="ev"):
    data = base64.b64encode(payload_text.encode()).decode()
    return json.dumps({"eventID": f"{event_id}-{offset}", "kinesis": {"partitionKey": "c-1", "data": data}})


def _queue(offset, payload_text, upper=False):
    if upper:
        return json.dumps({"MessageId": f"m-{offset}", "ReceiptHandle": "r", "Body": payload_text})
    return json.dumps({"messageId": f"m-{offset}", "body": payload_text})


def _payload(**kw):
    return json.dumps(kw)


# Made-up envelopes covering each route; emails and ids are invented.
RECORDS = [
    (0, "s0", _log(0, _payload(event_id="a", customer_id="c-1", email="  Ann@Example.COM ", amount=5.5))),
    (1, "s0", _queue(1, _payload(event_id="b", customer_id="c-2", email="bo@example.com", amount=1))),
    (2, "s1", _queue(2, _payload(event_id="c", customer_id="c-3", email="cy@example.com", amount="x"), upper=True)),
    (3, "s1", _queue(3, _payload(event_id="d", email="no-at-sign"))),
    (4, "s1", json.dumps({"eventID": "e-4", "kinesis": {"data": "not base64!"}})),
    (5, "s2", json.dumps({"eventSource": "other", "payload": "{}"})),
    (6, "s2", "not json at all"),
    (7, "s2", _queue(7, json.dumps("just text"))),
    (8, "s2", _queue(8, _payload(event_id="e", email=42))),
    (9, "s3", _queue(9, _payload(event_id="f"))),
    (10, "s3", _queue(10, _payload(email="x@example.com"))),
    (11, "s3", _queue(11, '{"event_id": "g", "email": ')),
    (12, "s3", json.dumps({"body": json.dumps("text")})),
    (13, "s0", _log(13, _payload(event_id="a", customer_id="c-1", email="ann@example.com", amount=6.5))),
]
ROWS = [(o, s, T0 + dt.timedelta(hours=o), "queue", r) for o, s, r in RECORDS]
ROWS.append(ROWS[1])  # redelivered copy: same shard and offset, same row
EXPECTED_ROUTES = {
    0: ("stored", None), 1: ("stored", None), 2: ("stored", None), 3: ("quarantined", "invalid email"),
    4: ("quarantined", "invalid_base64"), 5: ("quarantined", "unsupported_event_source"),
    6: ("quarantined", "invalid_envelope"), 7: ("retry", "payload_not_object"), 8: ("retry", "email_not_string"),
    9: ("quarantined", "missing_email"), 10: ("quarantined", "missing_event_id"), 11: ("quarantined", "invalid_json"),
    12: ("retry", "payload_not_object"), 13: ("stored", None),
}

MESSAGE_SCHEMA = "msg_offset bigint, partition_id int, received_at timestamp_ntz, value string"


def _msg(i, minute, category="hotel", amount=10.0, late_by=0, pad=""):
    event_time = T0 + dt.timedelta(minutes=minute - late_by, seconds=7)
    value = pad + json.dumps({"event_id": f"r-{i}", "event_time": event_time.isoformat() + "Z", "category": category, "amount": amount}) + pad
    return (i, i % 2, T0 + dt.timedelta(minutes=minute, seconds=30), value)


# Made-up real-time messages: padding, a late event, bad JSON, text amounts, offsets, a copy.
MESSAGES = [
    _msg(0, 0), _msg(1, 0, "rail", 5.0, pad=" \n"), _msg(2, 1), _msg(3, 30), _msg(4, 31, late_by=25),
    _msg(5, 32, "HOTEL"), (6, 0, T0 + dt.timedelta(minutes=33), '{"event_id": "r-6", "event_time": '),
    (7, 1, T0 + dt.timedelta(minutes=34), json.dumps({"event_id": "r-7", "event_time": "2026-03-01T09:34:00Z", "category": "hotel", "amount": "9"})),
    (8, 0, T0 + dt.timedelta(minutes=35), json.dumps({"event_id": "r-8", "event_time": "2026-03-01T11:35:10+02:00", "category": "hotel", "amount": 2})),
    (9, 1, T0 + dt.timedelta(minutes=36), "   "),
]
MESSAGES.append(MESSAGES[2])

CHANGE_SCHEMA = (
    "seq bigint, op string, table_name string, customer_id string, email string, updated_at timestamp_ntz, commit_ts timestamp_ntz"
)
SNAPSHOT = [("k1", "one@example.com", T0), ("k2", "two@example.com", T0), ("k3", "three@example.com", T0)]
C = "public.customers"
CHANGES = [
    (1, "U", C, "k1", "one-b@example.com", T0, T0 + dt.timedelta(hours=1)),
    (2, "D", C, "k2", None, T0, T0 + dt.timedelta(hours=1)),
    (3, "U", C, "k2", "two-back@example.com", T0, T0 + dt.timedelta(hours=2)),
    (4, "D", C, "k9", None, T0, T0 + dt.timedelta(hours=2)),
    (5, "U", C, "k7", "seven@example.com", T0, T0 + dt.timedelta(hours=2)),
    (6, "I", "public.audit_log", "k1", "audit@example.com", T0, T0 + dt.timedelta(hours=3)),
    (7, "D", C, "k3", None, T0, T0 + dt.timedelta(hours=3)),
    (8, "I", C, "k4", "FOUR@example.com", T0, T0 + dt.timedelta(hours=3)),
]
CHANGES.append(CHANGES[2])


@pytest.fixture(scope="module")
def stream_dir(spark, tmp_path_factory):
    return write_tables(
        spark,
        str(tmp_path_factory.mktemp("streams")),
        {
            "stream_records": (ROWS, RECORD_SCHEMA),
            "live_messages": (MESSAGES, MESSAGE_SCHEMA),
            "replica_snapshot": (SNAPSHOT, "customer_id string, email string, updated_at timestamp_ntz"),
            "replica_changes": (CHANGES, CHANGE_SCHEMA),
        },
    )


def test_routes(spark, stream_dir):
    rows = streams.stream_event_validation(spark, stream_dir).collect()
    assert len(rows) == len(ROWS)
    got = {r.record_offset: (r.route, r.reason) for r in rows}
    assert got == EXPECTED_ROUTES
    emails = {r.record_offset: r.email for r in rows}
    assert emails[0] == "ann@example.com"


def test_decode(spark, stream_dir):
    rows = {r.record_offset: r for r in streams.envelope_decode(spark, stream_dir).collect()}
    assert rows[0].message_id == "ev-0" and rows[2].message_id == "m-2"
    assert rows[7].payload_kind == "string" and rows[6].payload_kind is None


def test_store_last_write_wins(spark, stream_dir):
    store = {r.event_id: r for r in streams.keyed_event_store(spark, stream_dir).collect()}
    assert set(store) == {"a", "b", "c"}
    assert store["a"].amount == 6.5 and store["a"].record_offset == 13
    assert store["c"].amount is None


def test_dead_letters_and_retries(spark, stream_dir):
    letters = streams.dead_letter_alerts(spark, stream_dir).collect()
    assert len(letters) == 7 and all(r.error == r.alert_message for r in letters)
    retries = {r.record_offset: r.retry_id for r in streams.stream_retry_routes(spark, stream_dir).collect()}
    assert retries == {7: "m-7", 8: "m-8", 12: None}


def test_streaming_jobs_match_batch(spark, stream_dir):
    landed = streams.stream_ingest_resume(spark, stream_dir).collect()
    assert collections.Counter(tuple(r) for r in landed) == collections.Counter(ROWS)
    distinct = streams.stream_redelivery_dedup(spark, stream_dir).collect()
    assert sorted(tuple(r) for r in distinct) == sorted(set(ROWS))
    summary = {r.route: (r.records, r.distinct_event_ids) for r in streams.event_stream_routing(spark, stream_dir).collect()}
    assert summary == {"stored": (5, 3), "quarantined": (7, 2), "retry": (3, 1)}


def test_retry_attempts(spark, tmp_path):
    """A message is settled by its first attempt that isn't to be retried, or by its third."""
    good, odd = _payload(event_id="a", email="a@example.com"), _payload(event_id="b", email=7)
    # Made-up deliveries: (number, message, payload, fault of the event store).
    given = [
        (1, "passes", good, "busy"), (2, "fails", odd, None), (3, "hot", good, "busy"), (4, "open", good, "busy"),
        (5, "passes", good, None), (6, "fails", good, "busy"), (7, "bad", _payload(email="none"), "busy"), (8, "fails", odd, None),
        (9, "passes", good, "busy"), (10, "fails", good, None), (11, "bad", good, None), (12, "open", odd, None),
        *[(n, "hot", good, "busy") for n in range(13, 60)],
    ]
    rows = [(n, T0 + dt.timedelta(minutes=n), json.dumps({"messageId": m, "body": p}), e) for n, m, p, e in given]
    rows += [rows[0], rows[3], rows[3], (60, T0, json.dumps({"body": good}), None), (61, T0, "no envelope", None)]
    folder = write_tables(spark, str(tmp_path), {"queue_deliveries": (rows, "delivery_no bigint, received_at timestamp_ntz, record string, store_error string")})
    got = {r.message_id: tuple(r)[1:] for r in streams.stream_retry_attempts(spark, folder).collect()}
    at = lambda n: T0 + dt.timedelta(minutes=n)
    assert got == {
        "passes": (2, "stored", None, at(5)),
        "fails": (3, "quarantined", "email_not_string", at(8)),
        "hot": (3, "quarantined", "store_failed", at(14)),
        "open": (2, "retry", "email_not_string", at(12)),
        "bad": (1, "quarantined", "invalid email", at(7)),
    }

    # Deliveries that come in any order, one file and batch after the other, settle messages alike.
    source, out = f"{tmp_path}/files", f"{tmp_path}/out"
    table = spark.read.parquet(f"{folder}/queue_deliveries.parquet")
    for part in (F.col("delivery_no") >= 14, F.col("delivery_no").between(5, 13), F.col("delivery_no") < 5):
        table.where(part).coalesce(1).write.mode("append").parquet(source)
        jobs.count_attempts(jobs.file_stream(spark, source, table.schema), out, f"{tmp_path}/checkpoint")
    assert {r.message_id: tuple(r)[1:] for r in jobs.latest_outcomes(out, spark).collect()} == got
    alerts = [r.message_id for r in spark.read.parquet(f"{out}/alerts").collect()]
    assert sorted(alerts) == ["bad", "fails", "hot"] == sorted(r.message_id for r in spark.read.parquet(f"{out}/quarantine").collect())


def test_messages_share_states(spark, tmp_path):
    """Each state costs a call, so their number must not grow with the messages."""
    odd = _payload(event_id="b", email=7)
    # Made-up deliveries: message m-i comes i % 4 + 1 times and never passes.
    given = [(f"m-{i}", k) for k in range(4) for i in range(40) if k <= i % 4]
    rows = [(n, T0 + dt.timedelta(minutes=n), json.dumps({"messageId": m, "body": odd}), None) for n, (m, _) in enumerate(given)]
    table = spark.createDataFrame(rows, "delivery_no bigint, received_at timestamp_ntz, record string, store_error string")
    source, out, checkpoint = f"{tmp_path}/files", f"{tmp_path}/out", f"{tmp_path}/checkpoint"
    for part in ("delivery_no >= 50", "delivery_no < 50"):
        table.where(part).coalesce(1).write.mode("append").parquet(source)
        jobs.count_attempts(jobs.file_stream(spark, source, table.schema), out, checkpoint, groups=3)
    got = {r.message_id: (r.attempts, r.outcome) for r in jobs.latest_outcomes(out, spark).collect()}
    assert got == {f"m-{i}": (min(i % 4 + 1, 3), "quarantined" if i % 4 > 1 else "retry") for i in range(40)}
    assert spark.read.format("statestore").load(checkpoint).count() == 3


def test_cut_off_replica_batch_is_replayed(spark, stream_dir, tmp_path):
    """A version without its success mark is what a batch leaves when it is cut off."""
    from tollgate.streaming import jobs

    replica, source = f"{tmp_path}/replica", f"{stream_dir}/replica_changes.parquet"
    jobs.load_replica(spark.read.parquet(f"{stream_dir}/replica_snapshot.parquet"), replica)
    half = spark.read.parquet(f"{replica}/version=-1").where("customer_id = 'k1'").withColumn("seq", F.lit(99).cast("bigint"))
    half.write.partitionBy("bucket").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{replica}/version=0")
    assert {r.customer_id: r.seq for r in jobs.live_replica(replica, spark).collect()} == {"k1": -1, "k2": -1, "k3": -1}
    changes = jobs.file_stream(spark, source, spark.read.parquet(source).schema)
    jobs.upsert_stream(changes, [C], replica, f"{tmp_path}/checkpoint")
    assert {r.customer_id: r.seq for r in jobs.live_replica(replica, spark).collect()} == {"k1": 1, "k2": 3, "k7": 5, "k4": 8}


def test_no_valid_message_gives_no_window(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), {"live_messages": ([MESSAGES[9]], MESSAGE_SCHEMA)})
    assert streams.live_category_windows(spark, folder).collect() == []


def _valid_messages():
    out = {}
    for offset, part, received, value in MESSAGES:
        try:
            m = json.loads(value.strip())
        except ValueError:
            continue
        if isinstance(m, dict) and isinstance(m.get("amount"), (int, float)) and isinstance(m.get("category"), str):
            t = dt.datetime.fromisoformat(m["event_time"].replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
            out[(part, offset)] = (received, offset, part, t, m)
    return out


def test_live_windows_and_late(spark, stream_dir):
    valid = _valid_messages()
    expected = collections.defaultdict(lambda: [0, 0.0])
    for _, _, _, t, m in valid.values():
        key = (m["category"], t.replace(second=0, microsecond=0))
        expected[key][0] += 1
        expected[key][1] += m["amount"]
    got = {(r.category, r.window_start): [r.event_count, r.total_amount] for r in streams.live_category_windows(spark, stream_dir).collect()}
    assert got == dict(expected)
    ordered = sorted(valid.values(), key=lambda v: (v[0], v[1], v[2]))
    late, seen = set(), None
    for received, offset, part, t, m in ordered:
        if seen is not None and t < seen - dt.timedelta(minutes=10):
            late.add((part, offset))
        seen = t if seen is None else max(seen, t)
    got_late = {(r.partition_id, r.msg_offset) for r in streams.live_late_messages(spark, stream_dir).collect()}
    assert got_late == late == {(0, 4)}


def test_trim(spark, stream_dir):
    rows = {r.msg_offset: r.trimmed for r in streams.stream_message_trim(spark, stream_dir).collect()}
    assert rows[9] == "" and rows[1].startswith("{")
    streamed = streams.realtime_trim_stream(spark, stream_dir).collect()
    assert len(streamed) == len(MESSAGES)


def test_replica(spark, stream_dir):
    replica = {r.customer_id: (r.email, r.seq) for r in streams.cdc_replica_state(spark, stream_dir).collect()}
    assert replica == {
        "k1": ("one-b@example.com", 1),
        "k2": ("two-back@example.com", 3),
        "k7": ("seven@example.com", 5),
        "k4": ("FOUR@example.com", 8),
    }
    assert {r.customer_id: (r.email, r.seq) for r in streams.customer_replication(spark, stream_dir).collect()} == replica
    assert {r.customer_id: (r.email, r.seq) for r in streams.cdc_streaming_upsert(spark, stream_dir).collect()} == replica
    log = streams.cdc_capture_log(spark, stream_dir).collect()
    assert len(log) == len(SNAPSHOT) + 7


def test_key_history(spark, stream_dir):
    rows = {(r.customer_id, r.seq): r for r in streams.replica_key_history(spark, stream_dir).collect()}
    assert rows[("k2", -1)].valid_to == T0 + dt.timedelta(hours=1) and not rows[("k2", -1)].is_current
    assert rows[("k2", 3)].is_current
    assert rows[("k3", -1)].valid_to == T0 + dt.timedelta(hours=3)
    assert ("k9", 4) not in rows


def test_key_history_hot_key_across_ranges(spark):
    from tollgate.operators import cdc

    # made-up log: one key with many changes (spans several ranges) and a few quiet keys
    rows = [("L", "hot", "h@example.com", T0, -1, None)]
    rows += [("U", "hot", f"h{i}@example.com", T0, i, T0 + dt.timedelta(minutes=i)) for i in range(1, 200)]
    rows += [("L", f"k{i}", "k@example.com", T0, -1, None) for i in range(5)]
    rows += [("D", "k1", None, T0, 300, T0 + dt.timedelta(hours=9))]
    log = spark.createDataFrame(rows, "op string, customer_id string, email string, updated_at timestamp_ntz, seq bigint, commit_ts timestamp_ntz")
    got = {(r.customer_id, r.seq): r.valid_to for r in cdc.key_history(log, partitions=6).collect()}
    assert got[("hot", -1)] == T0 + dt.timedelta(minutes=1)
    assert all(got[("hot", i)] == T0 + dt.timedelta(minutes=i + 1) for i in range(1, 199))
    assert got[("hot", 199)] is None
    assert got[("k1", -1)] == T0 + dt.timedelta(hours=9) and ("k1", 300) not in got
    assert got[("k0", -1)] is None


def test_messages_at_the_same_place_are_not_earlier(spark):
    from tollgate.operators.live import late_messages

    at = lambda minute: T0 + dt.timedelta(minutes=minute)
    # made-up messages: two partitions deliver offset 1 at the same moment
    rows = [(1, 0, at(0), "a", at(60)), (1, 1, at(0), "b", at(0)), (2, 0, at(1), "c", at(0)), (2, 1, at(1), "d", at(90)), (2, 2, at(1), "e", at(61))]
    df = spark.createDataFrame(rows, "msg_offset bigint, partition_id int, received_at timestamp, event_id string, event_time timestamp")
    assert [r.event_id for r in late_messages(df, partitions=3).collect()] == ["c"]


def test_a_batch_takes_a_file_for_each_core(spark, tmp_path):
    source, out, files = f"{tmp_path}/source", f"{tmp_path}/out", max(3, spark.sparkContext.defaultParallelism)
    numbers = spark.range(100).repartition(files)
    numbers.write.parquet(source)
    jobs.ingest(jobs.file_stream(spark, source, numbers.schema), out, f"{tmp_path}/checkpoint")
    assert spark.read.parquet(out).count() == 100
    assert len([f for f in os.listdir(f"{tmp_path}/checkpoint/commits") if f.isdigit()]) <= -(-files // max(2, spark.sparkContext.defaultParallelism))
