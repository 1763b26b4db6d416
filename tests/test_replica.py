"""Loads that overlap with changes, expiring versions and profiles of growing feeds, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from helpers import CUSTOMER_SCHEMA, EVENT_LINE_SCHEMA

from tollgate.operators import cdc
from tollgate.plans.growing_profile import update_profile
from tollgate.plans.replica import LOG_SCHEMA, KeyRange, expire_versions, load_in_ranges, merge_live_load

T0 = dt.datetime(2026, 1, 1)
RANDOM = random.Random(4)
KEYS = [f"k{i:02d}" for i in range(20)]
#: A full load and 200 changes over 100 days; commit times are not quite in order.
LOG = [("L", k, f"{k}@a.example", T0, -1, None) for k in KEYS[:12]]
for seq in range(200):
    op, key, at = RANDOM.choice("IUUD"), RANDOM.choice(KEYS), T0 + dt.timedelta(hours=12 * seq + RANDOM.randrange(30))
    LOG.append((op, key, None if op == "D" else f"{key}@{seq}.example", at, seq, at))


def state_at(entries, position):
    latest = {}
    for row in sorted((e for e in entries if e[4] <= position), key=lambda e: e[4]):
        latest[row[1]] = row
    return {k: (r[2], r[3]) for k, r in latest.items() if r[0] != "D"}


def test_rows_loaded_late_never_overwrite_newer_changes(spark, tmp_path):
    log = spark.createDataFrame(LOG, LOG_SCHEMA)
    ranges, positions, reads = [KeyRange(0, None), KeyRange(1, "k07"), KeyRange(2, "k15")], {0: 20, 1: 199, 2: 90}, []

    def read(r):
        if len(reads) == 2 and r.number == 2:
            reads.append("stopped")
            raise RuntimeError("stopped")
        reads.append(r.number)
        end = {0: "k07", 1: "k15", 2: "z"}[r.number]
        rows = [(k, *v) for k, v in state_at(LOG, positions[r.number]).items() if (r.first or "") <= k < end]
        return spark.createDataFrame(rows, "customer_id string, email string, updated_at timestamp_ntz"), positions[r.number]

    try:
        load_in_ranges(spark, ranges, read, f"{tmp_path}/loaded")
    except RuntimeError:
        pass
    loaded = load_in_ranges(spark, ranges, read, f"{tmp_path}/loaded")
    assert reads == [0, 1, "stopped", 2]
    places = spark.createDataFrame([(r.number, r.first, positions[r.number]) for r in ranges], "key_range int, first string, position bigint")
    found = {r.customer_id: r for r in merge_live_load(loaded, log.where("op != 'L'"), places).collect()}
    assert {k: (r.email, r.updated_at) for k, r in found.items()} == state_at(LOG, 200)
    for key, row in found.items():
        assert row.key_range == (key >= "k07") + (key >= "k15")
        assert row.changed_after_load == any(e[1] == key and e[4] > positions[row.key_range] for e in LOG)


def test_expired_versions_are_needed_by_no_recent_state(spark, tmp_path):
    frame = lambda rows: spark.createDataFrame(rows, LOG_SCHEMA)
    columns = ["op", "customer_id", "email", "updated_at", "seq", "commit_ts"]
    once = {tuple(r) for r in expire_versions(frame(LOG), f"{tmp_path}/once").select(columns).collect()}
    for start in range(0, len(LOG), 71):
        last = expire_versions(frame(LOG[start : start + 71]), f"{tmp_path}/batches")
    assert {tuple(r) for r in last.select(columns).collect()} == once
    assert {tuple(r) for r in expire_versions(frame([]), f"{tmp_path}/batches").select(columns).collect()} == once
    horizon = max(e[5] for e in LOG if e[5]) - dt.timedelta(days=30)
    bound = max(e[4] for e in LOG if e[5] and e[5] <= horizon)
    assert len(once) < len(LOG) - 100 and {e for e in LOG if e[4] > bound} <= once
    for position in range(bound, 200, 7):
        assert state_at(once, position) == state_at(LOG, position)


def test_a_growing_profile_reads_each_file_once(spark, tmp_path):
    customer = lambda day, i, name: (f"c{day}.csv", i, f"k{i}", "a@b.example", name, "", "NL", "", "", "", "1")
    customers = [customer(1, i, f"name {i % 7}") for i in range(30)] + [customer(2, i, f"name {i % 9}") for i in range(20)]
    lines = [("e1.jsonl", 1, '{"event_id": "a"}'), ("e1.jsonl", 2, "[]"), ("e2.jsonl", 1, '{"event_id": "a", "note": null}'), ("e2.jsonl", 2, '{"event_id": "b", "source": " "}')]
    frames = lambda day: (
        spark.createDataFrame([c for c in customers if c[0][1] <= day], CUSTOMER_SCHEMA), spark.createDataFrame([e for e in lines if e[0][1] <= day], EVENT_LINE_SCHEMA)
    )
    read = lambda df: {(r.source_file, r.column_name): tuple(r)[3:] for r in df.collect()}
    first = read(update_profile(*frames("1"), f"{tmp_path}/daily"))
    both = read(update_profile(*frames("2"), f"{tmp_path}/daily"))
    assert both == read(update_profile(*frames("2"), f"{tmp_path}/daily")) == read(update_profile(*frames("2"), f"{tmp_path}/once"))
    assert first.items() <= both.items()
    assert both["c1.csv", "first_name"] == (30, 0, 7) and both["c2.csv", "first_name"] == (50, 0, 9) and both["c2.csv", "last_name"] == (50, 50, 0)
    assert both["e1.jsonl", "event_id"] == (1, 0, 1) and both["e2.jsonl", "event_id"] == (3, 0, 2)
    assert ("e1.jsonl", "note") not in both and both["e2.jsonl", "note"] == (3, 3, 0) and both["e1.jsonl", "source"] == (1, 1, 0)
