"""Column profiles of the customer records and parsed event objects.

Values are brought to one long frame ``(dataset, source_file, column_name,
text, kind)`` - an unpivot for customers, an explode of the object's map for
events - and every profile is a grouped aggregate over it. Missing means
absent, null or empty text; text forms are strings as normalised and other
JSON values as compact JSON text. Profiles need normalised records and parsed
lines, not the result of their validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.functions import iso_timestamp_utc, lower_text, strip_text
from tollgate.functions.jsonl import type_kind_sql
from tollgate.operators.customers import CUSTOMER_FIELDS
from tollgate.operators.events import with_parsed
from tollgate.operators.ordering import computed_once

ALWAYS_EVENT_FIELDS = ["event_type", "source"]
TIMESTAMP_FIELDS = {"signup_timestamp", "event_timestamp"}


def customer_values(customers: DataFrame) -> DataFrame:
    """Long form of normalised customer records, one row per record and field."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(f).alias("column_name"), F.col(f).alias("text")) for f in CUSTOMER_FIELDS])
    )
    return customers.select(
        F.lit("customers").alias("dataset"), "source_file", pairs.alias("p")
    ).select(
        "dataset", "source_file", "p.column_name", "p.text", F.lit("string").alias("kind")
    )


def event_values(events: DataFrame) -> DataFrame:
    """Long form of parsed event objects: one row per object line and top-level key.

    Strings are stripped (event type and source also lower-cased); numbers
    keep their token text from the line; JSON null is a missing value.
    """
    objects = with_parsed(events.where(F.col("parse_status") == "object"))
    entries = F.explode(F.try_variant_get(F.col("_v"), "$", "map<string,variant>"))
    long = objects.select(
        F.lit("events").alias("dataset"), "source_file", "line",
        entries.alias("column_name", "value"),
    )
    long = computed_once(long, F.schema_of_variant("value").alias("_type"))
    long = computed_once(long, F.expr(type_kind_sql("_type")).alias("_kind"))
    kind = F.col("_kind")
    string = strip_text(F.try_variant_get(F.col("value"), "$", "string"))
    string = F.when(F.col("column_name").isin(ALWAYS_EVENT_FIELDS), lower_text(string)).otherwise(string)
    raw = F.expr("get_json_object(line, concat('$.', column_name))")
    text = (
        F.when(kind == "string", string)
        .when(kind == "null", F.lit(None).cast("string"))
        .when(kind == "number", F.coalesce(raw, F.to_json(F.col("value"))))
        .otherwise(F.to_json(F.col("value")))
    )
    return long.select("dataset", "source_file", "column_name", text.alias("text"), kind.alias("kind"))


def profiled_rows(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Rows profiled per dataset and source file: all customers, object lines."""
    c = customers.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))
    e = events.where(F.col("parse_status") == "object").groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))
    return c.select(F.lit("customers").alias("dataset"), "*").unionByName(e.select(F.lit("events").alias("dataset"), "*"))


def _present(values: DataFrame) -> DataFrame:
    return values.where(F.col("text").isNotNull() & (F.col("text") != ""))


def fixed_fields(values: DataFrame) -> DataFrame:
    """(dataset, column_name) of the fields that are profiled even if no row has them."""
    return values.sparkSession.createDataFrame(
        [("customers", f) for f in CUSTOMER_FIELDS] + [("events", f) for f in ALWAYS_EVENT_FIELDS],
        "dataset string, column_name string",
    )


def field_universe(values: DataFrame) -> DataFrame:
    """(dataset, column_name) of every profiled field, including the fixed ones."""
    return values.select("dataset", "column_name").distinct().unionByName(fixed_fields(values)).distinct()


#: The types that a value which is not missing can have, in the order of their names.
KINDS = ["array", "boolean", "number", "object", "string"]


def field_statistics(customers: DataFrame, events: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """Per dataset and field, from one pass over the values: rows profiled, missing and distinct values.

    Without ``approx_rsd`` also ``kinds`` (one bit for each of ``KINDS``) and the
    range of the timestamps. Equal texts are brought together first, so each
    distinct one is counted, and its time read, once.
    """
    values = customer_values(customers).unionByName(event_values(events))
    # A field without any value is listed too, so each fixed one gets a missing value; rows are counted apart.
    values = values.unionByName(fixed_fields(values), allowMissingColumns=True)
    rows = profiled_rows(customers, events).groupBy("dataset").agg(F.sum("row_count").alias("row_count"))
    present = F.col("text") != ""
    if approx_rsd is None:
        bit = F.coalesce(*[F.when(F.col("kind") == k, F.lit(1 << i)) for i, k in enumerate(KINDS)], F.lit(0))
        texts = values.groupBy("dataset", "column_name", "text").agg(F.count(F.lit(1)).alias("_rows"), F.bit_or(bit).alias("_kinds"))
        is_time = F.col("column_name").isin(*TIMESTAMP_FIELDS) & (F.col("_kinds").bitwiseAND(1 << KINDS.index("string")) != 0)
        texts = texts.withColumn("_time", F.when(is_time & present, iso_timestamp_utc("text")))
        stats = texts.groupBy("dataset", "column_name").agg(
            F.sum(F.when(present, F.col("_rows"))).alias("_present"),
            F.count_if(present).alias("distinct_count"),
            F.bit_or(F.when(present, F.col("_kinds"))).alias("kinds"),
            F.min("_time").alias("min_timestamp"),
            F.max("_time").alias("max_timestamp"),
        )
    else:
        stats = values.groupBy("dataset", "column_name").agg(
            F.count_if(present).alias("_present"),
            F.approx_count_distinct(F.when(present, F.col("text")), approx_rsd).alias("approx_distinct_count"),
        )
    missing = F.col("row_count") - F.coalesce("_present", F.lit(0))
    return stats.join(rows, "dataset").withColumn("missing_count", missing).drop("_present")


def column_profile(customers: DataFrame, events: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """Per dataset and field: rows profiled, missing values and distinct values.

    With ``approx_rsd`` the distinct count is a HyperLogLog++ estimate with that
    relative standard error; row and missing counts stay exact.
    """
    counts = ["row_count", "missing_count", "distinct_count" if approx_rsd is None else "approx_distinct_count"]
    return field_statistics(customers, events, approx_rsd).select("dataset", "column_name", *[F.col(c).cast("bigint").alias(c) for c in counts])


def missing_by_file(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Per dataset, source file and field: rows of that file and missing values.

    Every field of a dataset is listed for every file of that dataset.
    """
    values = customer_values(customers).unionByName(event_values(events))
    files = profiled_rows(customers, events)
    fields = field_universe(values).groupBy("dataset").agg(F.collect_set("column_name").alias("_fields"))
    grid = files.join(fields, "dataset").select(
        "dataset", "source_file", "row_count", F.explode("_fields").alias("column_name")
    )
    present = (
        _present(values).groupBy("dataset", "source_file", "column_name").agg(F.count(F.lit(1)).alias("_present"))
    )
    out = grid.join(present, ["dataset", "source_file", "column_name"], "left")
    return out.select(
        "dataset",
        "source_file",
        "column_name",
        F.col("row_count").cast("bigint").alias("row_count"),
        (F.col("row_count") - F.coalesce(F.col("_present"), F.lit(0))).cast("bigint").alias("missing_count"),
    )


def profile_extended(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Observed JSON types, missing percentage and timestamp range per field."""
    types = F.concat_ws(",", *[F.when(F.col("kinds").bitwiseAND(1 << i) != 0, F.lit(k)) for i, k in enumerate(KINDS)])
    pct = F.try_divide(F.col("missing_count").cast("decimal(38,0)") * F.lit(100), F.col("row_count").cast("decimal(38,0)"))
    return field_statistics(customers, events).select(
        "dataset",
        "column_name",
        types.alias("observed_types"),
        F.coalesce(F.bround(pct, 2), F.lit(0)).cast("double").alias("missing_percent"),
        "min_timestamp",
        "max_timestamp",
    )
