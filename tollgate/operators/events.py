"""Partner event feed (JSON Lines): classify lines, normalise, validate, split.

Input frames carry ``source_file``, ``line_number`` (from 1 per file) and
``line``, the raw text of one physical line. Blank lines stay as rows.

A line that is not exactly one strict JSON value gets MALFORMED_JSON; a value
that is not an object gets EVENT_NOT_AN_OBJECT. Objects are normalised (top
level strings stripped; event type and source lower-cased) and checked, in
order, for: MISSING_EVENT_ID / DUPLICATE_EVENT_ID, MISSING_EVENT_CUSTOMER_ID,
ORPHAN_CUSTOMER_ID, INVALID_EVENT_TYPE, INVALID_EVENT_TIMESTAMP,
INVALID_EVENT_SOURCE and, for purchases, INVALID_PURCHASE_AMOUNT or
NEGATIVE_PURCHASE_AMOUNT.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.functions import object_keys
from tollgate.functions.jsonl import type_kind_sql
from tollgate.functions.sqltext import ident, in_list
from tollgate.functions.temporal import iso_sql
from tollgate.functions.text import strip_sql
from tollgate.operators.ordering import computed_once, flag_first, parsed_once

EVENT_FIELDS = ["event_id", "customer_id", "event_type", "event_timestamp", "source", "amount"]
TEXT_FIELDS = ["event_id", "customer_id", "event_type", "event_timestamp", "source"]
LOWERED_FIELDS = ["event_type", "source"]

# Event types and sources a partner event may carry.
ALLOWED_EVENT_TYPES = ["page_view", "purchase", "email_open", "email_click"]
ALLOWED_SOURCES = ["web", "email", "store"]

ORDER = ["source_file", "line_number"]


def parse_event_lines(lines: DataFrame) -> DataFrame:
    """Add ``_v`` (variant), ``parse_status`` and ``field_names`` to each line.

    Each step is its own projection that refers to the previous one's columns,
    so the parse runs once per line rather than once per derived column.
    """
    parsed = parsed_once(lines, F.col("line"), "_v")
    # The first character tells an object from other values, without a look at all its fields.
    is_object = F.ltrim("line", F.lit(" \t\r\n")).startswith("{")
    status = (
        F.when(F.col("_v").isNull(), F.lit("MALFORMED_JSON"))
        .when(~is_object, F.lit("EVENT_NOT_AN_OBJECT"))
        .otherwise(F.lit("object"))
    )
    return parsed.withColumn("parse_status", status).withColumn(
        "field_names", F.when(F.col("parse_status") == "object", F.array_join(object_keys("_v"), ","))
    )


def event_field_texts(parsed: DataFrame) -> DataFrame:
    """For object lines, pull each known field as variant, kind and normalised text.

    Adds ``<f>_v``, ``<f>_k`` and ``<f>`` (normalised text) for the event fields.
    """
    fields = ", ".join(f"{f}: variant" for f in EVENT_FIELDS)
    # One pass over the object takes all fields.
    picked = F.when(F.col("parse_status") == "object", F.try_variant_get("_v", "$", f"struct<{fields}>"))
    df = computed_once(parsed, picked.alias("_fields"))
    df = df.select("*", *[F.col(f"_fields.{f}").alias(f"{f}_v") for f in EVENT_FIELDS]).drop("_fields")
    df = computed_once(df, *[F.schema_of_variant(f"{f}_v").alias(f"{f}_t") for f in EVENT_FIELDS])
    df = computed_once(
        df,
        *[F.expr(type_kind_sql(f"{f}_t")).alias(f"{f}_k") for f in EVENT_FIELDS],
        *[F.try_variant_get(F.col(f"{f}_v"), "$", "string").alias(f"{f}_s") for f in EVENT_FIELDS],
    ).drop(*[f"{f}_t" for f in EVENT_FIELDS])
    amount_text = F.expr(
        "CASE WHEN amount_k = 'number' THEN coalesce(get_json_object(line, '$.amount'), to_json(amount_v)) END"
    )
    # In two steps: the JVM compiles only methods of moderate size.
    df = computed_once(df, *[F.expr(field_text_sql(f)).alias(f) for f in TEXT_FIELDS[:3]])
    return computed_once(df, *[F.expr(field_text_sql(f)).alias(f) for f in TEXT_FIELDS[3:]], amount_text.alias("_amount_text"))


def extract_event_fields(parsed: DataFrame) -> DataFrame:
    """``event_field_texts`` with ``amount_json``, the JSON text of the amount as given."""
    amount_json = F.expr(
        "CASE WHEN amount_k = 'null' THEN 'null' WHEN amount_k = 'string' THEN to_json(amount_v) "
        # JSON functions rewrite numbers (49.950 as 49.95), so the token comes from the line: the one with the parsed value.
        "WHEN amount_k = 'number' THEN coalesce(get(filter(regexp_extract_all(line, '\"amount\"\\\\s*:\\\\s*(-?[0-9][0-9.eE+-]*)', 1), "
        "t -> try_cast(t AS double) = try_variant_get(amount_v, '$', 'double')), 0), to_json(amount_v)) "
        "WHEN amount_k IS NOT NULL THEN coalesce(get_json_object(line, '$.amount'), to_json(amount_v)) END"
    )
    return event_field_texts(parsed).withColumn("amount_json", amount_json)


def field_text_sql(f: str) -> str:
    """SQL text of the normalised text of field ``f``: stripped string (lower-cased
    for type and source), JSON text for other values, null when absent or null."""
    s = strip_sql(ident(f"{f}_s"))
    if f in LOWERED_FIELDS:
        s = f"lower({s})"
    return (
        f"CASE WHEN {f}_k = 'string' THEN {s} WHEN {f}_k = 'null' THEN CAST(NULL AS STRING) "
        f"WHEN {f}_k = 'number' THEN coalesce(get_json_object(line, '$.{f}'), to_json({f}_v)) "
        f"WHEN {f}_k IS NOT NULL THEN to_json({f}_v) END"
    )


def falsy_sql(f: str) -> str:
    """SQL text: field ``f`` is absent, null, empty text, zero, false or an empty container."""
    return (
        f"({f} IS NULL OR CASE {f}_k WHEN 'string' THEN {f} = '' "
        f"WHEN 'number' THEN coalesce(try_variant_get({f}_v, '$', 'double') = 0, false) "
        f"ELSE {f} IN ('false', '[]', '{{}}') END)"
    )


def _event_id_key() -> Column:
    """Comparison key of an event id: strings as text, numbers by value."""
    k = F.col("event_id_k")
    v = F.col("event_id_v")
    number = F.coalesce(
        F.try_variant_get(v, "$", "decimal(38,18)").cast("string"),
        F.try_variant_get(v, "$", "decimal(38,0)").cast("string"),  # long whole numbers stay exact
        F.try_variant_get(v, "$", "double").cast("string"),
    )
    return (
        F.when(F.col("_event_id_missing"), F.lit(None))
        .when(k == "string", F.concat(F.lit("s:"), F.col("event_id")))
        .when(k == "number", F.concat(F.lit("n:"), number))
        .when(k == "boolean", F.concat(F.lit("b:"), F.to_json(v)))
    )


def flag_event_duplicates(fields: DataFrame) -> DataFrame:
    """Add ``flag``: MISSING_EVENT_ID, DUPLICATE_EVENT_ID or null, on object lines."""
    is_obj = F.col("parse_status") == "object"
    df = fields if "_event_id_key" in fields.columns else line_facts(fields)
    df = flag_first(df, F.col("_event_id_key"), ORDER, out="_first")
    return df.withColumn(
        "flag",
        F.when(~is_obj, F.lit(None))
        .when(F.col("_event_id_missing"), F.lit("MISSING_EVENT_ID"))
        .when(~F.col("_first"), F.lit("DUPLICATE_EVENT_ID")),
    ).drop("_first")


def customer_reference(fields: DataFrame) -> DataFrame:
    """Ensure ``has_customer_ref``: the object's customer id is present and not falsy."""
    if "has_customer_ref" in fields.columns:
        return fields
    return fields.withColumn("has_customer_ref", F.expr(f"parse_status = 'object' AND NOT {falsy_sql('customer_id')}"))


def match_customers(fields: DataFrame, accepted_ids: DataFrame) -> DataFrame:
    """Add ``customer_known``: a string customer id equal to an accepted customer id.

    ``accepted_ids`` has one column ``customer_id`` with distinct values. The
    join is left outer on the id; adaptive execution broadcasts the id side
    when it is small and splits hot event keys when it is not.
    """
    ids = accepted_ids.select(F.col("customer_id").alias("_known_id"), F.lit(True).alias("_known"))
    probe = F.when(F.col("customer_id_k") == "string", F.col("customer_id"))
    joined = fields.join(ids, probe == F.col("_known_id"), "left")
    return joined.withColumn("customer_known", F.coalesce(F.col("_known"), F.lit(False))).drop("_known_id", "_known")


def event_rules_sql() -> str:
    """SQL text of the ordered array of failing codes of an event line."""
    rules = [
        "flag",
        "CASE WHEN NOT has_customer_ref THEN 'MISSING_EVENT_CUSTOMER_ID' END",
        "CASE WHEN has_customer_ref AND NOT customer_known THEN 'ORPHAN_CUSTOMER_ID' END",
        f"CASE WHEN NOT coalesce(event_type_k = 'string' AND event_type IN {in_list(ALLOWED_EVENT_TYPES)}, false) "
        "THEN 'INVALID_EVENT_TYPE' END",
        f"CASE WHEN NOT coalesce(event_timestamp_k = 'string' AND {iso_sql(ident('event_timestamp'))} IS NOT NULL, false) "
        "THEN 'INVALID_EVENT_TIMESTAMP' END",
        f"CASE WHEN NOT coalesce(source_k = 'string' AND source IN {in_list(ALLOWED_SOURCES)}, false) "
        "THEN 'INVALID_EVENT_SOURCE' END",
        "CASE WHEN coalesce(event_type = 'purchase', false) AND NOT coalesce(amount_k = 'number', false) "
        "THEN 'INVALID_PURCHASE_AMOUNT' END",
        "CASE WHEN coalesce(event_type = 'purchase' AND amount_k = 'number' "
        "AND _amount_double < 0, false) THEN 'NEGATIVE_PURCHASE_AMOUNT' END",
    ]
    return (
        "CASE WHEN parse_status = 'object' THEN array_compact(array(" + ", ".join(rules) + ")) "
        "ELSE array(parse_status) END"
    )


def event_rule_codes(df: DataFrame) -> DataFrame:
    """Add ``codes`` (array, rule order) and ``error_codes`` (comma-joined)."""
    return df.withColumn("codes", F.expr(event_rules_sql())).withColumn("error_codes", F.array_join("codes", ","))


VARIANT_COLUMNS = ["_v", *[f"{f}_v" for f in EVENT_FIELDS]]
# Steps on the way to the kind and normalised text of a value.
INTERIM_COLUMNS = [f"{f}_s" for f in EVENT_FIELDS]


def line_facts(fields: DataFrame) -> DataFrame:
    """Per-line facts the later checks need, so they do not need the variants:
    the id comparison key, missing-id and customer-reference flags, and the
    amount as a double."""
    missing = F.expr(f"parse_status = 'object' AND ({falsy_sql('event_id')} OR event_id_k IN ('array', 'object'))")
    df = fields.withColumn("_event_id_missing", missing)
    df = df.withColumn("_event_id_key", F.when(F.col("parse_status") == "object", _event_id_key()))
    df = df.withColumn("has_customer_ref", F.expr(f"parse_status = 'object' AND NOT {falsy_sql('customer_id')}"))
    return df.withColumn("_amount_double", F.expr("try_variant_get(amount_v, '$', 'double')"))


def stage_events(lines: DataFrame) -> DataFrame:
    """Parse and normalise every line: the per-line work, done once.

    The result holds text, flags and the raw line, not variants, so it can be
    written cheaply; ``with_parsed`` restores the parsed object from the line.
    """
    parsed = parse_event_lines(lines).drop("field_names")
    return line_facts(event_field_texts(parsed)).drop(*VARIANT_COLUMNS, *INTERIM_COLUMNS)


def with_parsed(df: DataFrame) -> DataFrame:
    """Ensure the parsed object ``_v`` is present (parsed again from ``line`` if needed)."""
    if "_v" in df.columns:
        return df
    return parsed_once(df, F.col("line"), "_v")


def validate_events(lines: DataFrame, accepted_ids: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Parse, normalise, flag duplicates, match customers and apply every rule.

    One row per input line with the normalised fields, ``codes``,
    ``error_codes`` and ``amount`` (purchase amount as decimal(12,2) for
    accepted purchases). ``staged`` is the output of ``stage_events`` when the
    caller has already written it, so the lines are not parsed again.
    """
    fields = staged if staged is not None else stage_events(lines)
    flagged = customer_reference(flag_event_duplicates(fields))
    coded = event_rule_codes(match_customers(flagged, accepted_ids))
    accepted_purchase = (F.size("codes") == 0) & (F.col("event_type") == "purchase")
    return coded.withColumn(
        "amount", F.when(accepted_purchase, F.col("_amount_text").try_cast("decimal(12,2)"))
    )


def with_outcome(validated: DataFrame) -> DataFrame:
    return validated.withColumn(
        "outcome", F.when(F.size("codes") == 0, F.lit("accepted")).otherwise(F.lit("rejected"))
    )


SPLIT_COLUMNS = [
    "outcome",
    "source_file",
    "line_number",
    "event_id",
    "customer_id",
    "event_type",
    "event_timestamp",
    "source",
    "amount",
    "error_codes",
]
