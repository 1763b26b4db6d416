"""The partner feed jobs on a small hand-built feed with several defects in one record."""

from __future__ import annotations

from decimal import Decimal

import pytest
from helpers import CUSTOMER_CODES, CUSTOMER_ROWS, CUSTOMER_SCHEMA, EVENT_CODES, EVENT_LINE_SCHEMA, sample_feed, write_tables

from tollgate.operators import profiling
from tollgate.plans import feed, publishing


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    return sample_feed(spark, str(tmp_path_factory.mktemp("feed")))


def test_customer_codes(spark, feed_dir):
    got = {r.line_number: r.error_codes for r in feed.validate_feed_customers(spark, feed_dir).collect()}
    assert got == CUSTOMER_CODES


def test_event_codes(spark, feed_dir):
    got = {r.line_number: r.error_codes for r in feed.validate_feed_events(spark, feed_dir).collect()}
    assert got == EVENT_CODES


def test_reconciliation(spark, feed_dir):
    rows = {r.dataset: r for r in feed.feed_reconciliation(spark, feed_dir).collect()}
    assert (rows["customers"].input_count, rows["customers"].accepted_count, rows["customers"].rejected_count) == (9, 4, 5)
    assert (rows["events"].input_count, rows["events"].accepted_count, rows["events"].rejected_count) == (10, 4, 6)
    assert all(r.reconciles for r in rows.values())


def test_coverage(spark, feed_dir):
    r = feed.feed_coverage(spark, feed_dir).collect()[0]
    assert (r.valid_customers, r.customers_with_activity) == (4, 2)
    assert r.customer_activity_rate_percent == 50.0
    assert r.event_customer_match_rate_percent == 83.33


def test_evaluation_recommends_conditions(spark, feed_dir):
    r = feed.partner_feed_evaluation(spark, feed_dir).collect()[0]
    assert r.recommendation == "proceed_with_conditions"
    assert (r.event_lines, r.event_parsed, r.event_accepted, r.event_rejected) == (10, 7, 4, 6)
    assert r.customers_balance and r.events_balance


def test_activity_summary(spark, feed_dir):
    got = {r.customer_id: (r.event_count, r.purchase_count, r.purchase_amount)
           for r in feed.customer_activity_summary(spark, feed_dir).collect()}
    assert got == {
        "k-100": (0, 0, Decimal("0.00")),
        "k-102": (2, 0, Decimal("0.00")),
        "k-103": (0, 0, Decimal("0.00")),
        "k-105": (2, 2, Decimal("19.50")),
    }


def test_country_summary(spark, feed_dir):
    got = {r.country_code: (r.customer_count, r.total_lifetime_value)
           for r in feed.customer_country_summary(spark, feed_dir).collect()}
    assert got == {"FR": (1, Decimal("3.00")), "GB": (1, Decimal("7.25")), "IT": (1, Decimal("0.50")),
                   "NL": (1, Decimal("100.00"))}


def test_event_type_summary(spark, feed_dir):
    got = {r.event_type: (r.event_count, r.distinct_customers, r.purchase_amount)
           for r in feed.event_type_summary(spark, feed_dir).collect()}
    assert got == {
        "purchase": (2, 1, Decimal("19.50")),
        "page_view": (1, 1, Decimal("0.00")),
        "email_open": (1, 1, Decimal("0.00")),
    }


def test_reason_summary_has_all_reasons(spark, feed_dir):
    rows = feed.rejection_reason_summary(spark, feed_dir).collect()
    assert len(rows) == 20
    assert sum(r.rejection_count for r in rows if r.dataset == "events") == 12


def test_profile_missing_counts(spark, feed_dir):
    got = {(r.dataset, r.column_name): r.missing_count for r in feed.feed_column_profile(spark, feed_dir).collect()}
    assert got[("customers", "customer_id")] == 1
    assert got[("customers", "email")] == 0
    assert got[("events", "event_id")] == 0
    assert got[("events", "customer_id")] == 1
    assert got[("events", "amount")] == 3
    assert got[("customers", "country_code")] == 0


def test_quality_gate_fails_on_this_feed(spark, feed_dir):
    got = {r.check_name: (r.observed, r.passed) for r in feed.feed_quality_gate(spark, feed_dir).collect()}
    assert got["malformed_event_lines"] == (3.0, False)
    assert got["duplicate_customer_ids"] == (2.0, False)
    assert got["reconciliation_gap"] == (0.0, True)
    assert got["match_rate"] == (83.33, False)


def test_curated_and_control_totals(spark, feed_dir):
    cur = {r.customer_id: r for r in feed.curated_customers(spark, feed_dir).collect()}
    assert cur["k-102"].email_address == "owen@post.example" and cur["k-102"].marketing_consent is False
    assert str(cur["k-100"].signup_timestamp_utc) == "2026-03-02 07:15:30.500000"
    assert len({r.ingestion_run_id for r in cur.values()}) == 1
    events = {r.event_id: r for r in feed.curated_events(spark, feed_dir).collect()}
    assert str(events["v1"].event_timestamp_utc) == "2026-03-31 22:30:00"
    totals = {r.dataset: r for r in feed.control_totals(spark, feed_dir).collect()}
    assert totals["customers"].balanced and totals["events"].balanced
    assert totals["customers"].source_amount == Decimal("110.75")


def test_quality_reports_and_exports(spark, feed_dir):
    counts = {r.report_name: r.row_count for r in feed.feed_quality_reports(spark, feed_dir).collect()}
    assert counts == {"customer_country_summary": 4, "event_type_summary": 3, "customer_activity_summary": 4,
                      "rejection_reason_summary": 20, "pipeline_reconciliation": 2}
    written = {(r.dataset, r.outcome): r.record_count for r in feed.feed_jsonl_export(spark, feed_dir).collect()}
    assert written == {("customers", "accepted"): 4, ("customers", "rejected"): 5,
                       ("events", "accepted"): 4, ("events", "rejected"): 6}


def test_top_customers(spark, feed_dir):
    rows = feed.top_active_customers(spark, feed_dir).collect()
    assert {r.customer_id for r in rows if r.event_count} == {"k-102", "k-105"}
    assert rows[0].rank == 1 and rows[0].share_percent == 50.0


def test_amount_text_is_kept(spark):
    from tollgate.operators import events

    # Made-up amounts; another amount further inside the line comes first.
    given = ["49.950", "1e3", '"7.0"', "null", "true", "12345678901234567890.1234567890123", "-0.0", "5"]
    lines = [("f", i, '{"n": {"amount": 6}, "amount" : %s}' % a) for i, a in enumerate(given)]
    parsed = events.parse_event_lines(spark.createDataFrame(lines, "source_file string, line_number long, line string"))
    got = {r.line_number: r.amount_json for r in events.extract_event_fields(parsed).collect()}
    assert [got[i] for i in range(len(given))] == given


def test_country_totals_that_do_not_fit_are_null(spark):
    from tollgate.operators import reports

    values = {"DK": ["1e17", "2"], "SE": ["1e30", "2"], "NO": ["10.005", "0.01", "0.01"], "FR": ["1e15", "1"]}
    rows = [(country, value, []) for country, own in values.items() for value in own]
    found = reports.customer_country_summary(spark.createDataFrame(rows, "country_code string, lifetime_value string, codes array<string>"))
    assert {r.country_code: tuple(r)[1:] for r in found.collect()} == {
        "DK": (2, None, None), "SE": (2, None, None), "NO": (3, Decimal("3.34"), Decimal("10.03")),
        "FR": (2, Decimal("500000000000000.50"), Decimal("1000000000000001.00")),
    }


def test_control_totals_add_rounded_amounts_of_every_type(spark, tmp_path):
    # made-up events: a priced page view and two purchases whose amounts round up
    line = '{"event_id": "%s", "customer_id": "k-100", "event_type": "%s", "event_timestamp": "2026-04-01", "source": "web", "amount": %s}'
    events = [("e.jsonl", i + 1, line % e) for i, e in enumerate([("a", "page_view", "3"), ("b", "purchase", "1.005"), ("c", "purchase", "1.005")])]
    folder = write_tables(spark, str(tmp_path), {"feed_customers": (CUSTOMER_ROWS[:1], CUSTOMER_SCHEMA), "feed_event_lines": (events, EVENT_LINE_SCHEMA)})
    totals = {r.dataset: r for r in feed.control_totals(spark, folder).collect()}
    assert totals["events"].source_amount == totals["events"].curated_amount == Decimal("5.02") and totals["events"].balanced


def test_first_occurrences_are_never_broadcast(spark, feed_dir, capsys):
    feed.event_duplicate_flags(spark, feed_dir).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_the_quality_gate_judges_each_feed_once(spark, feed_dir):
    read = feed.feed_quality_gate(spark, feed_dir).inputFiles()
    assert read and not [f for f in read if "_staged/" in f]


def test_top_customers_come_from_one_count(spark, feed_dir):
    read = feed.top_active_customers(spark, feed_dir).inputFiles()
    assert read and all("/activity/" in f for f in read)


def test_profile_takes_the_values_once(spark, feed_dir):
    run = feed.FeedRun(spark, feed_dir)
    for profile in (profiling.profile_extended, profiling.column_profile):
        plan = profile(run.customers_staged, run.events_staged)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Generate explode(") == 2  # one for each feed


def test_events_are_matched_with_the_written_customers(spark, feed_dir, tmp_path):
    run = feed.FeedRun(spark, feed_dir)
    feed.evaluate_feeds(run, str(tmp_path / "evaluated"))
    assert all("/customers_evaluated/" in f for f in run.accepted_ids.inputFiles())
    run = feed.FeedRun(spark, feed_dir)
    publishing.release_events(run, str(tmp_path / "released"))
    assert all("/customers_validated/" in f for f in run.accepted_ids.inputFiles())


def test_export_takes_the_members_of_an_event_once(spark):
    text = str(feed.normalized_object_json())
    assert "_entries" in text and "(_v" not in text
