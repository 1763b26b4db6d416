"""Feed validation on the stored tables against the plain-Python rules."""

from __future__ import annotations

import collections
import os
import duckdb
import pytest

from tollgate.plans import feed


def _rows(path: str, sql: str):
    con = duckdb.connect()
    cur = con.execute(sql.format(path=path))
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    d = os.path.join(data_root, request.param)
    customers = _rows(f"{d}/feed_customers.parquet", "select * from '{path}'")
    lines = _rows(f"{d}/feed_event_lines.parquet", "select source_file, line_number, line from '{path}'")
    return d, customers, lines


def test_laws(spark, tables):
    d, customers, lines = tables
    for r in feed.feed_reconciliation(spark, d).collect():
        assert r.reconciles
    flags = feed.customer_duplicate_flags(spark, d).collect()
    kept = [r.customer_id for r in flags if r.flag is None]
    assert len(kept) == len(set(kept)) and all(kept)
    scan = feed.customer_feed_scan(spark, d).collect()
    per_file = {r.source_file: r.record_count for r in scan}
    assert sum(per_file.values()) == len(customers)
    split = feed.event_quarantine_split(spark, d).collect()
    assert len(split) == len(lines)
    accepted_ids = [r.event_id for r in split if r.outcome == "accepted"]
    assert len(accepted_ids) == len(set(accepted_ids))
