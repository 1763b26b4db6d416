"""Delivery jobs over a small made-up drop zone."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from helpers import write_tables

from tollgate.plans import deliveries

HEADER = "customer_id,email,country,consent,updated_at\n"
GOOD = (
    HEADER + 'd-10,"lena@post.example",FR,false,2026-08-01T00:00:00+01:00\n'
    'd-11,"two\nlines@post.example",FR,TRUE,2026-08-02\n\n"d-""12""",max@post.example,NL,true,20260803T0405Z\n'
)
BAD_ROWS = HEADER + 'd-20,@post.example,FR,yes,2026-08-01\n" ",mia@post.example,FR,true,31.12.2026\nd-22\n'
CRLF = GOOD.replace("\n", "\r\n")
WRONG_HEADER = "customer_id;email;country;consent;updated_at\nd-30;ole@post.example;NL;true;2026-08-03\n"
OBJECT_SCHEMA = "object_key string, size bigint, modified_at timestamp_ntz, content binary"
LEDGER_SCHEMA = "file_name string, sha256 string, status string, reason string, processed_at timestamp_ntz, run_id string"
CONTRACT_SCHEMA = (
    "dataset string, version int, position int, field_name string, field_type string, required boolean, "
    "allowed_values array<string>"
)
CONTRACT = [
    ("customers", 1, i + 1, f, "string", True, None)
    for i, f in enumerate(["customer_id", "email", "country", "consent", "updated_at"])
]


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _delivery(name, text, at, digest=None, marker=True, sidecar=True):
    t = dt.datetime(2026, 8, 3, 8, 0) + dt.timedelta(hours=at)
    rows = [(f"incoming/{name}", len(text.encode()), t, bytearray(text.encode()))]
    if sidecar:
        side = "" if digest == "" else f"{digest or _digest(text)}  {name}\n"
        rows.append((f"incoming/{name}.sha256", len(side), t + dt.timedelta(seconds=5), bytearray(side.encode())))
    if marker:
        rows.append((f"incoming/{name}.complete", 0, t + dt.timedelta(seconds=9), bytearray()))
    return rows


# Made-up deliveries, one per decision path, plus a repeat and a conflicting resend.
OBJECTS = (
    _delivery("customers_20260803_batch001.csv", GOOD, 0)
    + _delivery("customers_20260803_batch002.csv", BAD_ROWS, 1)
    + _delivery("customers_20260803_batch003.csv", GOOD, 2, marker=False)
    + _delivery("customers_20260803_batch004.csv", GOOD, 3, digest="0" * 64)
    + _delivery("customers_20260803.csv", GOOD, 4)
    + _delivery("customers_20260803_batch005.csv", GOOD, 5, sidecar=False)
    + _delivery("customers_20260803_batch006.csv", GOOD, 6, digest="")
    + _delivery("customers_20260803_batch007.csv", CRLF, 7, digest=_digest(CRLF).upper())
    + _delivery("customers_20260803_batch008.csv", WRONG_HEADER, 8)
    + _delivery("customers_20260803_batch001.csv", GOOD, 9)
    + _delivery("customers_20260803_batch007.csv", CRLF + "d-40,pim@post.example,NL,true,2026-08-03\r\n", 10)
)
LEDGER = [("customers_20260101_batch001.csv", _digest("old"), "validated", "all_checks_passed", dt.datetime(2026, 1, 1), "run-0")]


@pytest.fixture(scope="module")
def zone_dir(spark, tmp_path_factory):
    return write_tables(
        spark,
        str(tmp_path_factory.mktemp("zone")),
        {
            "delivery_objects": (OBJECTS, OBJECT_SCHEMA),
            "delivery_ledger": (LEDGER, LEDGER_SCHEMA),
            "contract_fields": (CONTRACT, CONTRACT_SCHEMA),
        },
    )


def _by_version(rows):
    return {(r.file_name, r.modified_at.hour): r for r in rows}


def test_manifest(spark, zone_dir):
    rows = _by_version(deliveries.delivery_manifest(spark, zone_dir).collect())
    assert len(rows) == 11
    assert not rows[("customers_20260803.csv", 12)].name_valid
    assert not rows[("customers_20260803_batch003.csv", 10)].complete
    assert not rows[("customers_20260803_batch005.csv", 13)].has_sidecar


def test_decisions(spark, zone_dir):
    rows = {k: (r.status, r.reason, r.error_count) for k, r in _by_version(deliveries.delivery_decisions(spark, zone_dir).collect()).items()}
    assert rows[("customers_20260803_batch001.csv", 8)] == ("validated", "all_checks_passed", 0)
    assert rows[("customers_20260803_batch002.csv", 9)] == ("quarantined", "schema_validation_failed", 5)
    assert rows[("customers_20260803_batch003.csv", 10)] == ("deferred", "delivery_not_complete", 0)
    assert rows[("customers_20260803_batch004.csv", 11)] == ("quarantined", "checksum_mismatch", 0)
    assert rows[("customers_20260803.csv", 12)] == ("quarantined", "invalid_filename", 0)
    assert rows[("customers_20260803_batch005.csv", 13)] == ("quarantined", "checksum_file_missing", 0)
    assert rows[("customers_20260803_batch006.csv", 14)] == ("quarantined", "invalid_checksum_file", 0)
    assert rows[("customers_20260803_batch007.csv", 15)] == ("validated", "all_checks_passed", 0)
    assert rows[("customers_20260803_batch008.csv", 16)] == ("quarantined", "schema_validation_failed", 1)


def test_row_errors(spark, zone_dir):
    errors = sorted(
        (r.row_number, r.field, r.reason)
        for r in deliveries.delivery_row_errors(spark, zone_dir).collect()
        if r.file_name == "customers_20260803_batch002.csv"
    )
    assert errors == [
        (2, "consent", "invalid_boolean"),
        (2, "email", "invalid_email"),
        (3, "customer_id", "required_value_missing"),
        (3, "updated_at", "invalid_timestamp"),
        (4, None, "malformed_row"),
    ]


def test_classification_and_batch_run(spark, zone_dir):
    cls = {k: r.classification for k, r in _by_version(deliveries.delivery_classify(spark, zone_dir).collect()).items()}
    assert cls[("customers_20260803_batch001.csv", 8)] == "new"
    assert cls[("customers_20260803_batch001.csv", 17)] == "duplicate"
    assert cls[("customers_20260803_batch007.csv", 18)] == "conflict"
    assert cls[("customers_20260803_batch005.csv", 13)] is None
    run = {k: r.outcome for k, r in _by_version(deliveries.delivery_batch_run(spark, zone_dir).collect()).items()}
    assert run[("customers_20260803_batch001.csv", 17)] == "duplicate"
    assert run[("customers_20260803_batch003.csv", 10)] == "deferred"


def test_landing_routing_promotion(spark, zone_dir):
    landed = deliveries.delivery_landing(spark, zone_dir).collect()
    keys = {r.landing_key for r in landed}
    assert "landing/customers/2026/08/03/customers_20260803_batch001.csv.complete" in keys
    assert not any("batch003" in k for k in keys)
    routes = {r.file_name: r.stage_key for r in deliveries.delivery_routing(spark, zone_dir).collect()}
    assert routes["customers_20260803_batch002.csv"] == "quarantined/customers/2026/08/03/customers_20260803_batch002.csv"
    curated = deliveries.delivery_promotion(spark, zone_dir).collect()
    assert sorted((r.file_name, r.row_number) for r in curated if r.file_name.endswith("001.csv")) == [
        ("customers_20260803_batch001.csv", 2), ("customers_20260803_batch001.csv", 3), ("customers_20260803_batch001.csv", 4)
    ]
    by_id = {r.customer_id: r for r in curated}
    assert str(by_id["d-10"].updated_at) == "2026-07-31 23:00:00" and by_id["d-10"].consent is False
    assert by_id["d-11"].email == "two\nlines@post.example" and 'd-"12"' in by_id


def test_checksums_and_drift(spark, zone_dir):
    sums = _by_version(deliveries.delivery_checksums(spark, zone_dir).collect())
    assert sums[("customers_20260803_batch007.csv", 15)].checksum_status == "match"
    assert sums[("customers_20260803_batch006.csv", 14)].declared_sha256 is None
    drift = deliveries.delivery_schema_drift(spark, zone_dir).collect()  # one file separates its columns by semicolons
    assert len(drift) == 6 and len({r.change for r in drift}) == 2
    assert {r.field_name for r in drift} > {"customer_id", "email", "country", "consent", "updated_at"}


def _zone(spark, folder, objects):
    tables = {"delivery_objects": (objects, OBJECT_SCHEMA), "delivery_ledger": (LEDGER, LEDGER_SCHEMA), "contract_fields": (CONTRACT, CONTRACT_SCHEMA)}
    return write_tables(spark, folder, tables)


def test_a_second_run_writes_nothing(spark, zone_dir, tmp_path):
    zone = deliveries.DropZone.read(spark, zone_dir)
    now = dt.datetime(2026, 8, 4)
    first = {tuple(r[:3]) for r in deliveries.batch_run(zone, str(tmp_path / "one"), "run-1", now).collect()}
    added = spark.read.parquet(str(tmp_path / "one/ledger_append"))
    again = deliveries.DropZone(spark, zone.objects, zone.ledger.unionByName(added), zone.contracts)
    second = {tuple(r[:3]) for r in deliveries.batch_run(again, str(tmp_path / "two"), "run-2", now).collect()}
    assert spark.read.schema(added.schema).parquet(str(tmp_path / "two/ledger_append")).count() == 0
    validated = {r[:2] for r in first if r[2] == "validated"}
    assert validated and {r[2] for r in second if r[:2] in validated} == {"duplicate"}


def test_a_repaired_delivery_is_validated_the_next_day(spark, tmp_path):
    name = "customers_20260803_batch020.csv"
    objects = _delivery(name, GOOD, 15, sidecar=False) + _delivery(name, GOOD, 17)
    rows = deliveries.delivery_daily_runs(spark, _zone(spark, str(tmp_path), objects)).collect()
    assert sorted((str(r.run_date), r.outcome) for r in rows) == [("2026-08-03", "quarantined"), ("2026-08-04", "validated")]


def test_daily_runs_are_one_job_over_all_days(spark, tmp_path, monkeypatch):
    late, claimed, other = ("customers_20260803_batch02%d.csv" % i for i in (1, 2, 3))
    objects = _delivery(late, GOOD, 0, marker=False) + _delivery(claimed, GOOD, 1) + _delivery(other, GOOD, 24, sidecar=False)
    objects += [(f"incoming/{late}.complete", 0, dt.datetime(2026, 8, 5, 9), bytearray())]
    objects += _delivery(claimed, CRLF, 25, marker=False) + _delivery(other, GOOD, 72, sidecar=False) + _delivery(late, GOOD, 73)
    folders, batch_run = [], deliveries.batch_run
    monkeypatch.setattr(deliveries, "batch_run", lambda zone, folder, *run: folders.append(folder) or batch_run(zone, folder, *run))
    rows = deliveries.delivery_daily_runs(spark, _zone(spark, str(tmp_path), objects)).collect()
    assert sorted((r.run_date.day, r.file_name, r.outcome) for r in rows) == [
        (3, late, "deferred"), (3, claimed, "validated"),
        (4, late, "deferred"), (4, claimed, "conflict"), (4, other, "quarantined"),
        (5, late, "validated"),
        (6, late, "duplicate"), (6, other, "quarantined"),
    ]
    assert len(folders) == 1
    added = spark.read.parquet(f"{folders[0]}/ledger_append").collect()
    assert sorted((r.file_name, r.run_id, str(r.processed_at)) for r in added) == [
        (late, "daily-2026-08-05", "2026-08-06 00:00:00"),
        (claimed, "daily-2026-08-03", "2026-08-04 00:00:00"),
        (other, "daily-2026-08-04", "2026-08-05 00:00:00"),
    ]


def test_one_unreadable_file_does_not_stop_the_others(spark, tmp_path):
    wide = HEADER + ",".join(['"a,b"'] * 20_000) + "\n"
    objects = _delivery("customers_20260803_batch030.csv", GOOD, 0) + _delivery("customers_20260803_batch031.csv", wide, 1)
    latin = (HEADER + "d-50,zoé@post.example,FR,true,2026-08-03\n").encode("latin-1")
    for key, size, at, content in _delivery("customers_20260803_batch032.csv", "x", 2, digest=hashlib.sha256(latin).hexdigest()):
        objects.append((key, len(latin), at, bytearray(latin)) if key.endswith(".csv") else (key, size, at, content))
    rows = deliveries.delivery_decisions(spark, _zone(spark, str(tmp_path), objects)).collect()
    assert {r.file_name[-7:-4]: (r.status, r.reason) for r in rows} == {
        "030": ("validated", "all_checks_passed"),
        "031": ("quarantined", "schema_validation_failed"),
        "032": ("quarantined", "schema_validation_failed"),
    }


def test_a_quote_opens_a_field_only_at_its_start(spark):
    from pyspark.sql import functions as F

    from tollgate.operators.deliveries import csv_fields, csv_records

    text = 'a,5" pipe,b\r\n"x, ""y""\n",,"z"w\n\nlast,"open,\nend'
    df = spark.createDataFrame([(bytearray(text.encode()),)], "content binary")
    got = df.select(F.transform(csv_records(F.col("content")), csv_fields).alias("r")).first().r
    assert got == [["a", '5" pipe', "b"], ['x, "y"\n', "", "zw"], [""], ["last", "open,\nend"]]


def test_deferred_and_unreadable_ledger_rows(spark, tmp_path):
    first, second = "customers_20260803_batch040.csv", "customers_20260803_batch041.csv"
    objects = _delivery(first, GOOD, 0) + _delivery(second, GOOD, 1)
    ledger = [
        (first, _digest("other"), "deferred", "delivery_not_complete", dt.datetime(2026, 8, 1), "run-1"),
        (second, _digest(GOOD), "validated", "all_checks_passed", dt.datetime(2026, 8, 1), "run-1"),
        (second, "", "quarantined", "checksum_file_missing", dt.datetime(2026, 8, 2), "run-2"),
    ]
    folder = _zone(spark, str(tmp_path), objects)
    write_tables(spark, folder, {"delivery_ledger": (ledger, LEDGER_SCHEMA)})
    classes = {r.file_name: r.classification for r in deliveries.delivery_classify(spark, folder).collect()}
    assert classes == {first: "new", second: "duplicate"}
    assert deliveries.delivery_replay(spark, folder).collect() == []  # the newest row of the second one is not validated


def test_a_folder_is_processed_as_it_lies(spark, tmp_path):
    folder, name = tmp_path / "drop", "customers_20260803_batch05%d.csv"
    wrong = GOOD + "d-9,pim@post.example,NL,true,2026-08-03\n"
    files = {f"b/{name % 0}": GOOD, f"a/deep/{name % 0}": wrong, f"b/{name % 1}": GOOD, f"b/{name % 2}": GOOD}
    for path, text in files.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(text)
        (folder / f"{path}.sha256").write_text(_digest(text))
        (folder / f"{path}.complete").touch()
    latin = (HEADER + "d-50,zoé@post.example,FR,true,2026-08-03\n").encode("latin-1")
    (folder / f"b/{name % 1}").write_bytes(latin)
    (folder / f"b/{name % 1}.sha256").write_text(hashlib.sha256(latin).hexdigest())
    (folder / f"b/{name % 2}.sha256").write_bytes(b"\xff\xfe")
    (folder / "notes").write_text("")
    before = {p: p.read_bytes() for p in folder.rglob("*") if p.is_file()}
    ledger, contract = spark.createDataFrame(LEDGER, LEDGER_SCHEMA), spark.createDataFrame(CONTRACT, CONTRACT_SCHEMA)
    rows = deliveries.run_drop_folder(str(folder), ledger, contract, f"{tmp_path}/out").collect()
    assert {r.file_path: (r.outcome, r.reason) for r in rows} == {
        f"a/deep/{name % 0}": ("validated", "all_checks_passed"),
        f"b/{name % 0}": ("conflict", None),
        f"b/{name % 1}": ("quarantined", "schema_validation_failed"),
        f"b/{name % 2}": ("quarantined", "invalid_checksum_file"),
        "notes": ("quarantined", "invalid_filename"),
    }
    assert {p: p.read_bytes() for p in folder.rglob("*") if p.is_file()} == before
    assert spark.read.parquet(f"{tmp_path}/out/ledger_append").count() == 4


def test_columns_that_no_longer_keep_their_type(spark, tmp_path):
    text = "updated_at,customer_id,consent,country,customer_id\n2026-08-01,1,TRUE,,x\n\nsoon,2, false ,FR,y\n2026-08-02,3\n"
    objects = _delivery("customers_20260803_batch060.csv", text, 0) + _delivery("customers_20260803_batch061.csv", "consent\n", 1)
    types = {"customer_id": "string", "email": "email", "country": "string", "consent": "boolean", "updated_at": "timestamp"}
    contract = [("customers", 1, i, f, t, f != "country", None) for i, (f, t) in enumerate(types.items(), 1)]
    folder = _zone(spark, str(tmp_path), objects)
    write_tables(spark, folder, {"contract_fields": (contract, CONTRACT_SCHEMA)})
    rows = {(r.file_name[-6:-4], r.field_name): tuple(r)[3:] for r in deliveries.delivery_type_drift(spark, folder).collect()}
    assert rows == {
        ("60", "updated_at"): ("timestamp", "string", 0, 1, True),
        ("60", "customer_id"): ("string", "decimal", 0, 0, False),
        ("60", "consent"): ("boolean", "boolean", 1, 0, True),
        ("60", "country"): ("string", "string", 2, 0, False),
        ("61", "consent"): ("boolean", None, 0, 0, False),
    }
