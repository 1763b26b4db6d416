"""Publishing customer deliveries one after another, and events that wait for their customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tollgate.operators import customers as cust

CURATED_CUSTOMER_SCHEMA = (
    "customer_id string, email_address string, first_name string, last_name string, country_code string, "
    "signup_timestamp_utc timestamp, customer_status string, marketing_consent boolean, lifetime_value decimal(12,2), "
    "source_file string, source_line_number bigint, ingestion_run_id string, ingestion_timestamp_utc timestamp"
)
#: The fields whose values make a customer's new record a change; the others tell where it came from.
MAPPED_FIELDS = [
    "customer_id",
    "email_address",
    "first_name",
    "last_name",
    "country_code",
    "signup_timestamp_utc",
    "customer_status",
    "marketing_consent",
    "lifetime_value",
]


def validate_deliveries(records: DataFrame) -> DataFrame:
    """Customer records with ``codes``, each source file judged on its own."""
    norm = cust.normalize_customers(cust.customer_records(records))
    return cust.customer_rule_codes(cust.flag_customer_duplicates(norm, within=["source_file"]))


def track_changes(table: DataFrame, accepted: DataFrame) -> DataFrame:
    """Rows of both frames with ``change``: what each accepted record does to the table.

    ``table`` holds one row per customer (``change`` is null for it), ``accepted``
    at most one per customer and source file. A customer's records are compared in
    file order, each with the one before it, so any number of deliveries takes one
    pass. A customer has no more rows than there are deliveries.
    """
    rows = table.withColumn("_new", F.lit(False)).unionByName(accepted.withColumn("_new", F.lit(True)))
    in_order = Window.partitionBy("customer_id").orderBy("_new", "source_file")
    values = F.struct(*MAPPED_FIELDS)
    before = F.lag(values).over(in_order)
    change = F.when(before.isNull(), F.lit("inserted")).when(before.eqNullSafe(values), F.lit("unchanged")).otherwise(F.lit("updated"))
    return rows.withColumn("_change", change).withColumn("change", F.when(F.col("_new"), F.col("_change"))).drop("_change", "_new")


def newest_customers(changes: DataFrame) -> DataFrame:
    """The table after ``changes``: each customer's last row that brought something new."""
    columns = [c for c in changes.columns if c != "change"]
    kept = changes.where("change IS NULL OR change != 'unchanged'")
    order = F.struct(F.col("change").isNotNull(), F.col("source_file"))
    return kept.groupBy("customer_id").agg(F.max_by(F.struct(*columns), order).alias("row")).select("row.*")


def delivery_counts(validated: DataFrame, changes: DataFrame, size_before: int) -> DataFrame:
    """One row per delivery: its records by what became of them, and the size of the table after it."""
    records = validated.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("input_records"), F.count_if(F.size("codes") > 0).alias("rejected_records")
    )
    kinds = ["inserted", "updated", "unchanged"]
    changed = changes.where("change IS NOT NULL").groupBy("source_file").agg(*[F.count_if(F.col("change") == k).alias(k) for k in kinds])
    counts = records.join(changed, "source_file", "left").fillna(0, kinds)
    # One row per file, so a single ordered pass over them is small.
    so_far = Window.orderBy("source_file").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("table_rows", F.sum("inserted").over(so_far) + F.lit(size_before))


def file_date(source_file: Column) -> Column:
    """The first eight consecutive digits of a file name, as text; empty without any."""
    return F.regexp_extract(source_file, "[0-9]{8}", 0)


def match_to_deliveries(events: DataFrame, delivered: DataFrame) -> DataFrame:
    """Events that lack nothing but perhaps their customer, with the date their customer was delivered.

    ``delivered`` has one row per customer (``customer_id, delivered_on``).
    Adds ``arrived_on``, ``delivered_on`` (null if the customer is unknown)
    and ``waits``: whether the event came before its customer.
    """
    only_orphan = F.array(F.lit("ORPHAN_CUSTOMER_ID"))
    usable = events.where((F.size("codes") == 0) | (F.col("codes") == only_orphan))
    known = delivered.select(F.col("customer_id").alias("_known_id"), "delivered_on")
    text_id = F.when(F.col("customer_id_k") == "string", F.col("customer_id"))
    joined = usable.join(known, text_id == F.col("_known_id"), "left").drop("_known_id")
    joined = joined.withColumn("arrived_on", file_date(F.col("source_file")))
    return joined.withColumn("waits", F.col("delivered_on").isNull() | (F.col("delivered_on") > F.col("arrived_on")))
