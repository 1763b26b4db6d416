"""Curated targets, control totals and the quality gate.

Curated tables rename and type accepted rows and add lineage: source file,
source line, and a run id and timestamp given to the job. Control totals prove
that nothing changed between the accepted source rows and the curated table.
The quality gate compares feed metrics with fixed thresholds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.functions import iso_timestamp_utc, plain_decimal
from tollgate.functions.numeric import decimal_sql
from tollgate.functions.sqltext import ident
from tollgate.functions.text import strip_sql


def curated_customers(customers: DataFrame, run_id: str, run_ts: dt.datetime) -> DataFrame:
    """Accepted customers in the curated customer shape."""
    accepted = customers.where(F.size("codes") == 0)
    return accepted.select(
        "customer_id",
        F.lower("email").alias("email_address"),
        "first_name",
        "last_name",
        F.upper("country_code").alias("country_code"),
        iso_timestamp_utc("signup_timestamp").alias("signup_timestamp_utc"),
        F.col("status").alias("customer_status"),
        (F.col("marketing_consent") == "true").alias("marketing_consent"),
        plain_decimal("lifetime_value", 12, 2).alias("lifetime_value"),
        "source_file",
        F.col("line_number").alias("source_line_number"),
        F.lit(run_id).alias("ingestion_run_id"),
        F.lit(run_ts).cast("timestamp").alias("ingestion_timestamp_utc"),
    )


def curated_events(events: DataFrame, run_id: str, run_ts: dt.datetime) -> DataFrame:
    """Accepted events in the curated event shape."""
    accepted = events.where(F.size("codes") == 0)
    return accepted.select(
        "event_id",
        "customer_id",
        "event_type",
        iso_timestamp_utc("event_timestamp").alias("event_timestamp_utc"),
        F.col("_amount_text").try_cast("decimal(12,2)").alias("amount"),
        F.col("source").alias("event_source"),
        "source_file",
        F.col("line_number").alias("source_line_number"),
        F.lit(run_id).alias("ingestion_run_id"),
        F.lit(run_ts).cast("timestamp").alias("ingestion_timestamp_utc"),
    )


def control_totals(
    customer_input: DataFrame,
    event_input: DataFrame,
    customers: DataFrame,
    events: DataFrame,
    curated_c: DataFrame,
    curated_e: DataFrame,
) -> DataFrame:
    """Per dataset: source rows = excluded + curated, equal keys and equal money.

    Money counts for every accepted row, and each value is rounded to 2
    decimals before it is added, as in the curated tables.
    """

    def side(dataset, raw, validated, curated, key, src_amount, cur_amount):
        src = raw.agg(F.count(F.lit(1)).alias("source_rows"))
        kept = validated.agg(
            F.count_if(F.size("codes") > 0).alias("excluded_rows"),
            F.count_distinct(F.when(F.size("codes") == 0, F.col(key))).alias("source_keys"),
            F.sum(F.when(F.size("codes") == 0, src_amount)).alias("source_amount"),
        )
        cur = curated.agg(
            F.count(F.lit(1)).alias("curated_rows"),
            F.count_distinct(key).alias("curated_keys"),
            F.sum(cur_amount).alias("curated_amount"),
        )
        return src.crossJoin(kept).crossJoin(cur).select(F.lit(dataset).alias("dataset"), "*")

    c = side(
        "customers", customer_input, customers, curated_c, "customer_id",
        F.expr(decimal_sql(strip_sql(ident("lifetime_value")), 28, 2)), F.col("lifetime_value"),
    )
    e = side(
        "events", event_input, events, curated_e, "event_id",
        F.col("_amount_text").try_cast("decimal(28,2)"), F.col("amount"),
    )
    both = c.unionByName(e)
    src_amt = F.coalesce(F.col("source_amount"), F.lit(0)).try_cast("decimal(28,2)")
    cur_amt = F.coalesce(F.col("curated_amount"), F.lit(0)).try_cast("decimal(28,2)")
    return both.select(
        "dataset",
        F.col("source_rows").cast("bigint"),
        F.col("excluded_rows").cast("bigint"),
        F.col("curated_rows").cast("bigint"),
        F.col("source_keys").cast("bigint"),
        F.col("curated_keys").cast("bigint"),
        src_amt.alias("source_amount"),
        cur_amt.alias("curated_amount"),
        (
            (F.col("source_rows") == F.col("excluded_rows") + F.col("curated_rows"))
            & (F.col("source_keys") == F.col("curated_keys"))
            & (F.coalesce(F.col("source_amount"), F.lit(0)) == F.coalesce(F.col("curated_amount"), F.lit(0)))
        ).alias("balanced"),
    )


# Documented thresholds: every count check allows 0, the match rate needs 99.9%.
COUNT_CHECKS = {
    "missing_customer_ids": ["MISSING_CUSTOMER_ID"],
    "duplicate_customer_ids": ["DUPLICATE_CUSTOMER_ID"],
    "missing_event_ids": ["MISSING_EVENT_ID"],
    "duplicate_event_ids": ["DUPLICATE_EVENT_ID"],
    "malformed_event_lines": ["MALFORMED_JSON", "EVENT_NOT_AN_OBJECT"],
    "invalid_timestamps": ["INVALID_SIGNUP_TIMESTAMP", "INVALID_EVENT_TIMESTAMP"],
    "negative_money": ["NEGATIVE_LIFETIME_VALUE", "NEGATIVE_PURCHASE_AMOUNT"],
}
MATCH_RATE_THRESHOLD = 99.9


def quality_gate(customers: DataFrame, events: DataFrame, coverage: DataFrame, recon: DataFrame) -> DataFrame:
    """One row per check: observed value, threshold and whether it passed."""

    def code_counts(df: DataFrame) -> DataFrame:
        return df.agg(
            *[
                F.count_if(F.arrays_overlap(F.col("codes"), F.array(*[F.lit(c) for c in codes]))).alias(name)
                for name, codes in COUNT_CHECKS.items()
            ]
        )

    cc, ec = code_counts(customers), code_counts(events)
    counts = cc.crossJoin(ec.toDF(*[f"e_{c}" for c in ec.columns]))
    gap = recon.agg(F.sum(F.abs(F.col("input_count") - F.col("processed_count"))).alias("gap"))
    wide = counts.crossJoin(coverage.select("event_customer_match_rate_percent")).crossJoin(gap)
    entries = [
        F.struct(
            F.lit(name).alias("check_name"),
            (F.col(name) + F.col(f"e_{name}")).cast("double").alias("observed"),
            F.lit(0.0).alias("threshold"),
        )
        for name in COUNT_CHECKS
    ]
    entries.append(
        F.struct(
            F.lit("match_rate").alias("check_name"),
            F.col("event_customer_match_rate_percent").cast("double").alias("observed"),
            F.lit(MATCH_RATE_THRESHOLD).alias("threshold"),
        )
    )
    entries.append(
        F.struct(F.lit("reconciliation_gap").alias("check_name"), F.col("gap").cast("double").alias("observed"), F.lit(0.0).alias("threshold"))
    )
    long = wide.select(F.inline(F.array(*entries)))
    passed = F.when(F.col("check_name") == "match_rate", F.col("observed") >= F.col("threshold")).otherwise(
        F.col("observed") <= F.col("threshold")
    )
    return long.select("check_name", "observed", "threshold", passed.alias("passed"))
