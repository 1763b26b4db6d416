"""Real-time messages: trim, validate, window and lateness.

Messages are JSON text ``{event_id, event_time, category, amount}`` with
possible padding and control characters around them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tollgate.functions import iso_timestamp_utc, json_field, json_kind, trim_control
from tollgate.operators.ordering import computed_once, parsed_once

# A date-time needs a time part; the date rules are those of iso_timestamp_utc.
DATE_TIME_FORM = r"\A[0-9]{4}-?[0-9]{2}-?[0-9]{2}[T ][0-9]{2}"


def trimmed(messages: DataFrame) -> DataFrame:
    return messages.select("msg_offset", "partition_id", trim_control(F.col("value")).alias("trimmed"))


def valid_messages(messages: DataFrame) -> DataFrame:
    """Messages whose trimmed value is an object with string category,
    ISO date-time event_time and numeric amount; adds event_id, event_time,
    category and amount."""
    parsed = parsed_once(messages, trim_control(F.col("value")), "_m")
    fields = computed_once(
        parsed,
        json_kind(F.col("_m")).alias("_kind"),
        json_field(F.col("_m"), "category").alias("_cat"),
        json_field(F.col("_m"), "event_time").alias("_time"),
        json_field(F.col("_m"), "amount").alias("_amount"),
        json_field(F.col("_m"), "event_id").alias("_id"),
    )
    time_text = F.when(json_kind(F.col("_time")) == "string", F.try_variant_get(F.col("_time"), "$", "string"))
    event_time = F.when(time_text.rlike(DATE_TIME_FORM), iso_timestamp_utc(time_text))
    event_id = F.when(json_kind(F.col("_id")) == "string", F.try_variant_get(F.col("_id"), "$", "string")).when(
        json_kind(F.col("_id")) != "null", F.to_json(F.col("_id"))
    )
    out = fields.select(
        *[c for c in messages.columns],
        event_id.alias("event_id"),
        event_time.alias("event_time"),
        F.when(json_kind(F.col("_cat")) == "string", F.try_variant_get(F.col("_cat"), "$", "string")).alias("category"),
        F.when(json_kind(F.col("_amount")) == "number", F.try_variant_get(F.col("_amount"), "$", "double")).alias("amount"),
        (F.col("_kind") == "object").alias("_is_obj"),
    )
    return out.where(
        F.col("_is_obj") & F.col("category").isNotNull() & F.col("event_time").isNotNull() & F.col("amount").isNotNull()
    ).drop("_is_obj")


def category_windows(valid: DataFrame) -> DataFrame:
    """Per category and one-minute event-time window: event count and amount total."""
    return valid.groupBy("category", F.window("event_time", "1 minute").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("event_count"), F.sum("amount").alias("total_amount")
    )


def late_messages(valid: DataFrame, lag_minutes: int = 10, partitions: int | None = None) -> DataFrame:
    """Messages whose event time is below the watermark at their arrival.

    The watermark at a message is the largest event time of the messages
    strictly earlier in arrival order ``(received_at, msg_offset)``, minus
    ``lag_minutes``; messages of two partitions may arrive at the same place
    and are not earlier than each other. A running maximum over a global
    order is a prefix scan: the frame is range-partitioned in arrival order
    (balanced by sampling, so no single hot hour or key lands in one task),
    each range computes its own running maximum, and the maxima of earlier
    ranges (one row per range) are combined and joined back.
    """
    order = ["received_at", "msg_offset"]
    if partitions is None:
        partitions = int(valid.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = valid.repartitionByRange(partitions, *order).withColumn("_range", F.spark_partition_id())
    ranged = ranged.checkpoint(eager=True)
    within = Window.partitionBy("_range").orderBy(*order, "partition_id").rowsBetween(Window.unboundedPreceding, -1)
    same_place = Window.partitionBy("_range", *order).orderBy("partition_id")
    local = ranged.withColumn("_rows_max", F.max("event_time").over(within))
    local = local.withColumn("_local_max", F.first("_rows_max").over(same_place))
    range_max = ranged.groupBy("_range").agg(F.max("event_time").alias("_range_max"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    prefix = range_max.withColumn("_before", F.max("_range_max").over(earlier)).select("_range", "_before")
    joined = local.join(prefix, "_range", "left")
    seen = F.greatest(F.col("_local_max"), F.col("_before"))
    watermark = seen - F.expr(f"INTERVAL {lag_minutes} MINUTES")
    out = joined.withColumn("watermark", watermark)
    late = out.where(F.col("event_time") < F.col("watermark"))
    return late.select(
        "msg_offset",
        "partition_id",
        "event_id",
        "event_time",
        "watermark",
        F.floor(
            (F.unix_micros(F.col("watermark")) + lag_minutes * 60_000_000 - F.unix_micros(F.col("event_time"))) / 1_000_000
        ).cast("bigint").alias("lateness_seconds"),
    )
