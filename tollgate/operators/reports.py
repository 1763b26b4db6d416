"""Reports over validated customer and event feeds.

Inputs are the frames of ``customers.validate_customers`` and
``events.validate_events`` (one row per input record or line, with ``codes``).
Every report is an aggregate; joins pre-aggregate the event side per key so a
hot customer collapses on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tollgate.functions import plain_decimal
from tollgate.functions.numeric import rounded_percent


def _accepted(df: DataFrame) -> DataFrame:
    return df.where(F.size("codes") == 0)


def _rate(numerator, denominator):
    """numerator / denominator * 100 in doubles, rounded to 2 decimals; 0 on empty."""
    ratio = F.try_divide(numerator.cast("double"), denominator.cast("double")) * F.lit(100.0)
    return F.coalesce(rounded_percent(ratio), F.lit(0.0))


def event_orphans(events: DataFrame) -> DataFrame:
    """Object lines whose customer id is present but not an accepted customer."""
    return events.where(F.col("has_customer_ref") & ~F.col("customer_known")).select(
        "source_file", "line_number", "customer_id"
    )


def coverage_counts(customers: DataFrame, events: DataFrame) -> DataFrame:
    """One row: valid_customers, customers_with_activity, references, matched_references."""
    valid = _accepted(customers).agg(F.count(F.lit(1)).alias("valid_customers"))
    refs = events.where(F.col("has_customer_ref"))
    per_ref = refs.agg(
        F.count(F.lit(1)).alias("references"),
        F.count_if(F.col("customer_known")).alias("matched_references"),
        F.count_distinct(F.when(F.col("customer_known"), F.col("customer_id"))).alias("customers_with_activity"),
    )
    return valid.crossJoin(per_ref)


def feed_coverage(customers: DataFrame, events: DataFrame) -> DataFrame:
    c = coverage_counts(customers, events)
    return c.select(
        "valid_customers",
        "customers_with_activity",
        _rate(F.col("customers_with_activity"), F.col("valid_customers")).alias("customer_activity_rate_percent"),
        _rate(F.col("matched_references"), F.col("references")).alias("event_customer_match_rate_percent"),
    )


def customer_activity_summary(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Per accepted customer: accepted events, purchases and purchase total."""
    per_customer = (
        _accepted(events)
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_if(F.col("event_type") == "purchase").alias("purchase_count"),
            F.sum(F.when(F.col("event_type") == "purchase", F.col("amount"))).alias("purchase_amount"),
        )
    )
    accepted = _accepted(customers).select("customer_id", "country_code")
    joined = accepted.join(per_customer, "customer_id", "left")
    return joined.select(
        "customer_id",
        "country_code",
        F.coalesce(F.col("event_count"), F.lit(0)).cast("bigint").alias("event_count"),
        F.coalesce(F.col("purchase_count"), F.lit(0)).cast("bigint").alias("purchase_count"),
        F.coalesce(F.round(F.col("purchase_amount"), 2), F.lit(0)).cast("decimal(18,2)").alias("purchase_amount"),
    )


def top_active_customers(activity: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with most accepted events; ties by customer id.

    ``orderBy().limit()`` plans as a per-partition top-k merged on one task,
    so only n rows per partition move.
    """
    total = activity.agg(F.sum("event_count").alias("_total"))
    top = activity.orderBy(F.col("event_count").desc(), F.col("customer_id").asc()).limit(n)
    ranked = top.crossJoin(total).withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("event_count").desc(), F.col("customer_id").asc())).cast("int"),
    )
    share = F.coalesce(F.try_divide(F.col("event_count") * F.lit(100.0), F.col("_total").cast("double")), F.lit(0.0))
    return ranked.select(
        "rank", "customer_id", "country_code", "event_count", "purchase_count", "purchase_amount",
        share.alias("share_percent"),
    )


def reconciliation(customer_input: DataFrame, event_input: DataFrame, customers: DataFrame, events: DataFrame) -> DataFrame:
    """Per dataset: input from the raw scan against accepted plus rejected."""

    def one(dataset: str, raw: DataFrame, validated: DataFrame) -> DataFrame:
        inp = raw.agg(F.count(F.lit(1)).alias("input_count"))
        split = validated.agg(
            F.count_if(F.size("codes") == 0).alias("accepted_count"),
            F.count_if(F.size("codes") > 0).alias("rejected_count"),
        )
        return inp.crossJoin(split).select(F.lit(dataset).alias("dataset"), "*")

    both = one("customers", customer_input, customers).unionByName(one("events", event_input, events))
    return both.select(
        "dataset",
        "input_count",
        "accepted_count",
        "rejected_count",
        (F.col("accepted_count") + F.col("rejected_count")).alias("processed_count"),
        (F.col("input_count") == F.col("accepted_count") + F.col("rejected_count")).alias("reconciles"),
    )


def rejected_codes(customers: DataFrame, events: DataFrame, *keep: str) -> DataFrame:
    """One row per (rejected row, code): dataset, the columns ``keep``, error_code."""

    def one(dataset: str, df: DataFrame) -> DataFrame:
        return df.where(F.size("codes") > 0).select(F.lit(dataset).alias("dataset"), *keep, F.explode("codes").alias("error_code"))

    return one("customers", customers).unionByName(one("events", events))


def rejections_by_file(customers: DataFrame, events: DataFrame) -> DataFrame:
    return (
        rejected_codes(customers, events, "source_file")
        .groupBy("dataset", "source_file", "error_code")
        .agg(F.count(F.lit(1)).alias("rejection_count"))
    )


def rejection_reason_summary(customers: DataFrame, events: DataFrame) -> DataFrame:
    return (
        rejected_codes(customers, events)
        .groupBy("dataset", F.col("error_code").alias("rejection_reason"))
        .agg(F.count(F.lit(1)).alias("rejection_count"))
    )


def customer_country_summary(customers: DataFrame) -> DataFrame:
    """Per country of accepted customers: count, average and total lifetime value.

    ``lifetime_value`` is text or a decimal. An average or total that doesn't
    fit its column, or that a value too large to be added belongs to, is null.
    """
    value = plain_decimal(F.col("lifetime_value").cast("string"), 38, 10)
    grouped = (
        _accepted(customers)
        .select("country_code", value.alias("_value"))
        .groupBy("country_code")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            F.when(F.count("_value") == F.count(F.lit(1)), F.try_sum("_value")).alias("_total"),
        )
    )
    # Typed so that the quotient keeps 16 decimals, far more than the rounding needs.
    average = F.col("_total").try_cast("decimal(32,10)") / F.col("customer_count").cast("decimal(20,0)")
    return grouped.select(
        "country_code",
        "customer_count",
        F.round(average, 2).try_cast("decimal(18,2)").alias("average_lifetime_value"),
        F.round("_total", 2).try_cast("decimal(18,2)").alias("total_lifetime_value"),
    )


def event_type_summary(events: DataFrame) -> DataFrame:
    """Per accepted event type: events, distinct customers and purchase total."""
    return (
        _accepted(events)
        .groupBy("event_type")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.count_distinct("customer_id").alias("distinct_customers"),
            F.round(
                F.coalesce(F.sum(F.when(F.col("event_type") == "purchase", F.col("amount"))), F.lit(0)), 2
            ).cast("decimal(18,2)").alias("purchase_amount"),
        )
    )


def approx_event_type_customers(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As ``event_type_summary`` but with a HyperLogLog++ distinct estimate."""
    return (
        _accepted(events)
        .groupBy("event_type")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.approx_count_distinct("customer_id", rsd).alias("approx_distinct_customers"),
        )
    )
