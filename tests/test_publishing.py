"""Deliveries published one after another, events that wait for their customer, and users' own reports."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from helpers import CUSTOMER_SCHEMA, EVENT_LINE_SCHEMA, sample_feed

from tollgate.plans import feed, sql_reports
from tollgate.plans.publishing import publish_customers, release_events


def _customer(day, line, key, name="Mira", country="NL", value="1"):
    return (f"c_2026010{day}.csv", line, key, f"{key}@post.example", name, "Voss", country, "2026-01-01", "active", "true", value)


# Made-up deliveries: a change and back, a repeat within a file, a rejected record, a file with rejected records only.
DAYS = {
    1: [_customer(1, 2, "a"), _customer(1, 3, "b"), _customer(1, 4, "b", "Other"), _customer(1, 5, "c", country="XX")],
    2: [_customer(2, 2, "a", "Mia"), _customer(2, 3, "b", value="1.00"), _customer(2, 4, "c")],
    3: [_customer(3, 2, "a", country="??")],
    4: [_customer(4, 2, "a"), _customer(4, 3, "d")],
}
#: Per day: records, rejected, inserted, updated, unchanged, size of the table.
COUNTS = {1: (4, 2, 2, 0, 0, 2), 2: (3, 0, 1, 1, 1, 3), 3: (1, 1, 0, 0, 0, 3), 4: (2, 0, 1, 1, 0, 4)}


def test_publishing_in_one_run_or_day_by_day(spark, tmp_path):
    records = lambda days: spark.createDataFrame([r for d in days for r in DAYS[d]], CUSTOMER_SCHEMA)
    by_day = lambda df: {int(r.source_file[-5]): tuple(r)[1:] for r in df.collect()}
    assert by_day(publish_customers(records([1, 2, 3, 4]), f"{tmp_path}/once")) == COUNTS
    assert by_day(publish_customers(records([1, 2]), f"{tmp_path}/daily")) == {d: COUNTS[d] for d in (1, 2)}
    assert by_day(publish_customers(records([1, 2, 3, 4]), f"{tmp_path}/daily")) == {d: COUNTS[d] for d in (3, 4)}
    assert by_day(publish_customers(records([1, 2, 3, 4]), f"{tmp_path}/daily")) == {}
    tables = []
    for kind in ("once", "daily"):
        from tollgate.operators.publishing import CURATED_CUSTOMER_SCHEMA
        from tollgate.sources.state import JobState

        table = JobState(spark, f"{tmp_path}/{kind}").read("customers", CURATED_CUSTOMER_SCHEMA)
        tables.append({r.customer_id: (r.first_name, r.source_file) for r in table.collect()})
    expected = {"a": ("Mira", "c_20260104.csv"), "b": ("Mira", "c_20260101.csv"), "c": ("Mira", "c_20260102.csv"), "d": ("Mira", "c_20260104.csv")}
    assert tables == [expected, expected]


def _event(key, customer, **more):
    return json.dumps({"event_id": key, "customer_id": customer, "event_type": "purchase", "event_timestamp": "2026-01-01", "source": "web", "amount": 2} | more)


# Made-up events of three days: in time, early, for an unknown customer, and one with a fault of its own.
EVENTS = [
    ("e_20260101.jsonl", 1, _event("in-time", "a")),
    ("e_20260101.jsonl", 2, _event("early", "c")),
    ("e_20260101.jsonl", 3, _event("never", "nobody")),
    ("e_20260101.jsonl", 4, _event("faulty", "c", source="fax")),
    ("e_20260103.jsonl", 1, _event("late", "c")),
    ("events.jsonl", 1, _event("undated", "a")),
]


def test_events_wait_for_their_customer(spark, tmp_path):
    run = lambda days, events: feed.FeedRun(
        spark,
        customers=spark.createDataFrame([r for d in days for r in DAYS[d][:3]], CUSTOMER_SCHEMA),
        lines=spark.createDataFrame(events, EVENT_LINE_SCHEMA),
    )
    found = lambda df: {r.event_id: (r.arrived_on, r.released_on) for r in df.collect()}
    waits = {"early": ("20260101", "20260102"), "never": ("20260101", None), "undated": ("", "20260101")}
    assert found(release_events(run([1, 2], EVENTS), f"{tmp_path}/once")) == waits
    first = found(release_events(run([1], EVENTS[:4]), f"{tmp_path}/daily"))
    assert first == {"early": ("20260101", None), "never": ("20260101", None)}
    assert found(release_events(run([2], EVENTS[4:]), f"{tmp_path}/daily")) == waits
    curated = spark.read.parquet(f"{tmp_path}/daily/states/*/curated_events")
    assert sorted(r.event_id for r in curated.collect()) == ["early", "in-time", "late", "undated"]


def test_own_reports_over_typed_results(spark, tmp_path):
    data = sample_feed(spark, str(tmp_path / "feed"))
    feed.evaluate_feeds(feed.FeedRun(spark, data), f"{tmp_path}/run")
    sql = """
    SELECT 'text before the first report is ignored';
-- report: signups
SELECT country_code, min(year(signup_timestamp)) AS first_year, sum(lifetime_value) AS value, collect_set(marketing_consent) AS consents
FROM accepted_customers GROUP BY country_code;
--report:totals
SELECT s.dataset, s.input_count, (SELECT count(*) FROM signups) AS countries FROM source_counts s
"""
    found = sql_reports.run_sql_reports(spark, sql, f"{tmp_path}/run", f"{tmp_path}/out")
    signups = {r.country_code: (r.first_year, r.value, r.consents) for r in found["signups"].collect()}
    assert signups["NL"] == (2026, Decimal(100), [True]) and len(signups) == 4
    assert {tuple(r) for r in found["totals"].collect()} == {("customers", 9, 4), ("events", 10, 4)}
    header = next(iter((tmp_path / "out/csv/signups").glob("part-*"))).read_text().splitlines()[0]
    assert header == "country_code,first_year,value,consents"
    with pytest.raises(ValueError, match="report"):
        sql_reports.named_reports("SELECT 1")


def test_three_reports_of_the_feed(spark, tmp_path):
    rows = {tuple(r) for r in sql_reports.feed_sql_reports(spark, sample_feed(spark, str(tmp_path))).collect()}
    assert rows == {
        ("purchases_by_source", "store", 1, Decimal("12.50")), ("purchases_by_source", "web", 1, Decimal("7.00")),
        ("value_by_status", "active", 2, Decimal("103.00")), ("value_by_status", "inactive", 2, Decimal("7.75")),
        ("defects_per_event", "1", 3, None), ("defects_per_event", "2", 1, None), ("defects_per_event", "3", 1, None), ("defects_per_event", "4", 1, None),
    }
