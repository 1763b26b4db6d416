"""Column functions against plain-Python statements of the same rules."""

from __future__ import annotations
from pyspark.sql import functions as F

from tollgate.functions.numeric import rounded_percent
from tollgate.functions import iso_timestamp_utc, plain_decimal, strip_text, trim_control
from tollgate.functions.temporal import iso_sql

ODD_TEXT = [
    "  padded  ",
    "\t\ttabs\r\n",
    " nbsp　",
    "\x1cseparators\x1f",
    "inner  space",
    "",
    "   ",
    "​zero width stays​",
    "ünïcödé ",
    None,
]


def test_strip_matches_python(spark):
    df = spark.createDataFrame([(t,) for t in ODD_TEXT], "t string")
    got = [r[0] for r in df.select(strip_text(F.col("t"))).collect()]
    assert got == [None if t is None else t.strip() for t in ODD_TEXT]


def test_trim_control_keeps_other_space(spark):
    values = ["\x00\x01 msg \n", " keep ", " \t\r\n", "plain"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(trim_control(F.col("v"))).collect()]
    assert got == ["msg", " keep ", "", "plain"]


TIMESTAMPS = [
    "2026-01-01T08:00:00Z",
    "2026-01-01T08:00:00",
    "2026-01-01 08:00",
    "2026-01-01",
    "20260101",
    "20260101T0800",
    "20260101T080000",
    "2026-01-01T08:00:00.5Z",
    "2026-01-01T08:00:00.1234567+02:00",
    "2026-01-01T08:00:00-05",
    "2026-02-30T08:00:00",
    "2026-02-28T24:00:00",
    "2026-02-28T23:59:60",
    "2026-1-1",
    "2026",
    "08:00:00",
    "2026-01-01T08",
    "2026-01-01Z",
    "2026-01-01T08:00:00,5",
    "2026-W01-1",
    "not a date",
    "",
    None,
]


NUMBERS = ["12", "-5.00", "+1.5", ".5", "1.", "1e3", "-2.5E-2", "1,200.50", "nan", "inf", "1_000", "0x10", "1d", "", " 1", None]


def test_decimal_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([("2.675",), ("-2.675",), ("0.005",), ("1e3",)], "n string")
    got = [str(r[0]) for r in df.select(plain_decimal(F.col("n"), 18, 2)).collect()]
    assert got == ["2.68", "-2.68", "0.01", "1000.00"]


LINES = [
    '{"a": 1}',
    '  {"a": 1}\t',
    '{"a": 1} trailing',
    '{"a": 1}}',
    '1 2',
    '{"a": NaN}',
    '{"a": 1, "a": 2}',
    "",
    "   ",
    '{"a": 1',
    "[1, 2]",
    '"text"',
    "null",
    "true",
    "3.5",
    '{"nested": {"x": [1, {"y": null}]}}',
    "{'a': 1}",
]


def test_percentages_round_by_their_exact_value(spark):
    pairs = [(23, 160), (1, 8), (1, 3), (2, 3), (0, 5), (7, 7), *((k, n) for n in (160, 800, 20000, 32000) for k in range(1, n, 97))]
    df = spark.createDataFrame([(i, a / b * 100) for i, (a, b) in enumerate(pairs)], "i int, v double")
    got = {r.i: r.p for r in df.select("i", rounded_percent(F.col("v")).alias("p")).collect()}
    assert got == {i: round(a / b * 100, 2) for i, (a, b) in enumerate(pairs)} and got[0] == 14.37


def test_plain_times_are_utc_in_any_session_zone(spark):
    texts = ["2026-01-02T03:04:05", "2026-01-02 03:04:05Z", "2026-01-02T03:04:05+00:00", "2026-02-30T03:04:05", "2026-01-02T03:04:60Z"]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_seconds(iso_timestamp_utc("t")).alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.s for r in rows] == [1767323045] * 3 + [None] * 2


def test_an_iso_time_is_split_once():
    assert iso_sql("t").count("regexp_replace") == 1
