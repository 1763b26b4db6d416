"""Reading partner files: record and line numbering, quoting, blank lines."""

from __future__ import annotations

import json

from helpers import CUSTOMER_CODES, CUSTOMER_ROWS, EVENT_CODES, EVENT_LINES

from tollgate.operators.customers import CUSTOMER_FIELDS
from tollgate.plans import feed
from tollgate.sources.files import read_customer_csv, read_event_lines


def _csv_field(v: str) -> str:
    if any(ch in v for ch in ',"\n') or v != v.strip():
        return '"' + v.replace('"', '""') + '"'
    return v


def test_jsonl_numbering_keeps_blank_lines(spark, tmp_path):
    path = tmp_path / "events.jsonl"
    # made-up lines: blank lines and an array stay as rows
    path.write_text('{"a": 1}\n\n[1, 2]\n   \n{"b": 2}\n')
    rows = read_event_lines(spark, str(path), str(tmp_path / "scratch")).orderBy("line_number").collect()
    assert [(r.line_number, r.line) for r in rows] == [(1, '{"a": 1}'), (2, ""), (3, "[1, 2]"), (4, "   "), (5, '{"b": 2}')]
    assert rows[0].source_file == "events.jsonl"


def test_csv_records_numbered_from_two(spark, tmp_path):
    path = tmp_path / "customers.csv"
    header = "customer_id,email,first_name,last_name,country_code,signup_timestamp,status,marketing_consent,lifetime_value"
    lines = [header, 'c-1,"a,b@example.com",A,"multi\nline",DK,2026-01-01,active,true,1.00', "", "c-2,,B,B,SE,2026-01-01,active,true,2.00"]
    path.write_text("\n".join(lines) + "\n")
    rows = read_customer_csv(spark, str(path), str(tmp_path / "scratch")).orderBy("line_number").collect()
    assert [(r.line_number, r.customer_id, r.email) for r in rows] == [(2, "c-1", "a,b@example.com"), (3, "c-2", "")]
    assert rows[0].last_name == "multi\nline"


def test_evaluate_files_matches_tables(spark, tmp_path):
    header = ",".join(["customer_id", "email", "first_name", "last_name", "country_code", "signup_timestamp", "status",
                       "marketing_consent", "lifetime_value"])
    csv_text = header + "\n" + "\n".join(",".join(_csv_field(v) for v in r[2:]) for r in CUSTOMER_ROWS) + "\n"
    (tmp_path / "c.csv").write_text(csv_text)
    (tmp_path / "e.jsonl").write_text("\n".join(EVENT_LINES) + "\n")
    run = feed.FeedRun.from_files(spark, str(tmp_path / "c.csv"), str(tmp_path / "e.jsonl"))
    got_c = {r.line_number: r.error_codes for r in run.customers.collect()}
    got_e = {r.line_number: r.error_codes for r in run.events.collect()}
    assert got_c == CUSTOMER_CODES
    assert got_e == EVENT_CODES
    report = feed.evaluate_feeds(run, str(tmp_path / "out")).collect()[0]
    assert report.recommendation == "proceed_with_conditions"
    assert json.loads(json.dumps(report.asDict(), default=str))["event_lines"] == 10


def test_jsonl_export_round_trip(spark, tmp_path):
    from helpers import sample_feed

    from tollgate.sources.files import load_accepted_jsonl, load_rejections_jsonl

    data = sample_feed(spark, str(tmp_path / "feed"))
    run = feed.FeedRun(spark, data)
    sets = feed.jsonl_sets(run)
    for name, df in sets.items():
        df.write.mode("overwrite").text(str(tmp_path / name))
    accepted = load_accepted_jsonl(spark, str(tmp_path / "events_accepted"))
    assert sorted(accepted.columns) == accepted.columns
    assert sorted(str(r.event_id) for r in accepted.collect()) == ["123456789012345678901", "123456789012345678902", "v1", "v9"]
    rejected = {r.line_number: ",".join(r.error_codes) for r in load_rejections_jsonl(spark, str(tmp_path / "events_rejected")).collect()}
    assert rejected == {k: v for k, v in EVENT_CODES.items() if v}
    raw = [json.loads(line) for p in (tmp_path / "customers_rejected").glob("part-*") for line in p.read_text().splitlines()]
    assert all(list(r) == sorted(r) and list(r["record"]) == sorted(r["record"]) for r in raw)
    assert any(r["record"]["customer_id"] == "" for r in raw)


def test_columns_are_found_by_each_files_own_header(spark, tmp_path):
    names = list(reversed(CUSTOMER_FIELDS))
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a b+c.csv").write_text("\ufeff" + ",".join(["extra", *names]) + "\n" + ",".join(["x", *(f"v-{n}" for n in names)]) + "\n")
    (tmp_path / "in/short.csv").write_text('email,customer_id\n" padded ",k-1\nonly\n')
    rows = {(r.source_file, r.line_number): r for r in read_customer_csv(spark, f"{tmp_path}/in", f"{tmp_path}/scratch").collect()}
    assert [rows["a b+c.csv", 2][f] for f in CUSTOMER_FIELDS] == [f"v-{f}" for f in CUSTOMER_FIELDS]
    assert [(rows["short.csv", n].email, rows["short.csv", n].customer_id, rows["short.csv", n].status) for n in (2, 3)] == [(" padded ", "k-1", ""), ("only", "", "")]
    assert len(rows) == 3
