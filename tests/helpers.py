"""Writing small hand-built tables the way the onboarding tables are stored."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tollgate.operators.customers import CUSTOMER_SCHEMA


def write_tables(spark: SparkSession, folder: str, tables: dict) -> str:
    """Write each (rows, schema) pair as ``<folder>/<name>.parquet``; return the folder."""
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


EVENT_LINE_SCHEMA = "source_file string, line_number bigint, line string"

# Made-up partner records: rows that pass in unusual spellings, and rows that break several rules at once.
CUSTOMER_ROWS = [
    ("c.csv", 2, "k-100", "Mira@Post.example", "Mira", "Voss", "NL", "2026-03-02T08:15:30.5+01:00", "ACTIVE", "True", "1e2"),
    ("c.csv", 3, "k-101", "two@@post.example", "Noor", "Bakker", "nl", "2026-03-02", "active", "true", "-0.01"),
    ("c.csv", 4, "  k-100 ", "mira@post.example", "Mira", "Voss", "NL", "2026-02-30", "", "true", "100"),
    ("c.csv", 5, "k-102", " OWEN@post.example", "Owen", "Price, Jr", "GB", "2026-03-04", "inactive", "false", "7.25"),
    ("c.csv", 6, "", "pia@post.example", "Pia", "Ricci", "IT", "2026-03-04", "inactive", "1", "n/a"),
    ("c.csv", 7, "k-103", "q@r.example", "Quirin", "Sala", "IT", "2026-03-04T23:59", "inactive", "TRUE", "+.5"),
    ("c.csv", 8, "k-104", "ro\u00a0sa@post.example", "Rosa", "Tell", "FR", "2026-03-05", "active", "true", "0"),
    ("c.csv", 9, "k-105", "sam@post.example", "Sam", "Ü", "FR", "20260305T101112Z", "active", "true", "3"),
    ("c.csv", 10, "k-101", "noor@post.example", "Noor", "Bakker", "NL", "2026-03-02", "active", "true", "1"),
]
CUSTOMER_CODES = {
    2: "",
    3: "INVALID_EMAIL,INVALID_COUNTRY_CODE,NEGATIVE_LIFETIME_VALUE",
    4: "DUPLICATE_CUSTOMER_ID,INVALID_STATUS,INVALID_SIGNUP_TIMESTAMP",
    5: "",
    6: "MISSING_CUSTOMER_ID,INVALID_MARKETING_CONSENT,INVALID_LIFETIME_VALUE",
    7: "",
    8: "INVALID_EMAIL",
    9: "",
    10: "DUPLICATE_CUSTOMER_ID",
}

EVENT_LINES = [
    '{"source": "store", "amount": 12.5, "event_timestamp": "2026-04-01T00:30:00+02:00", "event_type": "purchase", "customer_id": "k-105", "event_id": "v1"}',
    "[1, 2]",
    '{"event_id": 123456789012345678901, "customer_id": "k-102", "event_type": "EMAIL_OPEN", "event_timestamp": "2026-04-01", "source": "email"}',
    '{"event_id": 123456789012345678902, "customer_id": "k-102", "event_type": "page_view", "event_timestamp": "2026-04-01", "source": "web"}',
    '{"event_id": "v1", "customer_id": "k-105", "event_type": "error", "event_timestamp": "2026-04-01", "source": null}',
    '{"event_id": 0, "customer_id": "k-101", "event_type": "purchase", "event_timestamp": "2026-13-01", "source": "web", "amount": -1}',
    "",
    '{"event_id": "v8", "customer_id": null, "event_type": "purchase", "event_timestamp": "2026-04-02", "source": "web", "amount": true}',
    '{"event_id": "v9", "customer_id": "k-105", "event_type": " Purchase", "event_timestamp": "2026-04-02T10:00Z", "source": "Web", "amount": 7}',
    '{"event_id": "v10", "event_id": "v11"}',
]
EVENT_CODES = {
    1: "",
    2: "EVENT_NOT_AN_OBJECT",
    3: "",
    4: "",
    5: "DUPLICATE_EVENT_ID,INVALID_EVENT_TYPE,INVALID_EVENT_SOURCE",
    6: "MISSING_EVENT_ID,ORPHAN_CUSTOMER_ID,INVALID_EVENT_TIMESTAMP,NEGATIVE_PURCHASE_AMOUNT",
    7: "MALFORMED_JSON",
    8: "MISSING_EVENT_CUSTOMER_ID,INVALID_PURCHASE_AMOUNT",
    9: "",
    10: "MALFORMED_JSON",
}


def sample_feed(spark: SparkSession, folder: str) -> str:
    events = [("e.jsonl", i + 1, line) for i, line in enumerate(EVENT_LINES)]
    return write_tables(
        spark,
        folder,
        {"feed_customers": (CUSTOMER_ROWS, CUSTOMER_SCHEMA), "feed_event_lines": (events, EVENT_LINE_SCHEMA)},
    )
