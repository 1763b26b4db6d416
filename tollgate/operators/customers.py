"""Partner customer feed: normalise, flag duplicates, validate, split.

Input frames carry ``source_file``, ``line_number`` and the nine text fields
of a customer record. Feed order is ``(source_file, line_number)``.

Rules, in the order their codes are emitted:

1. MISSING_CUSTOMER_ID - id empty after stripping
2. DUPLICATE_CUSTOMER_ID - a non-empty equal id occurs on an earlier record
3. INVALID_EMAIL - no full match of ``[^@\\s]+@[^@\\s]+\\.[^@\\s]+``
4. INVALID_COUNTRY_CODE - not one of the allowed codes (case-sensitive)
5. INVALID_STATUS - not ``active`` or ``inactive``
6. INVALID_MARKETING_CONSENT - not ``true`` or ``false``
7. INVALID_SIGNUP_TIMESTAMP - empty or not ISO 8601
8. INVALID_LIFETIME_VALUE - not a plain decimal number
9. NEGATIVE_LIFETIME_VALUE - a number below zero
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.functions.numeric import number_sql
from tollgate.functions.sqltext import ident, in_list, string_literal
from tollgate.functions.temporal import iso_sql
from tollgate.functions.text import WHITE_SPACE_CLASS, strip_lower, strip_text
from tollgate.operators.ordering import flag_first

CUSTOMER_FIELDS = [
    "customer_id",
    "email",
    "first_name",
    "last_name",
    "country_code",
    "signup_timestamp",
    "status",
    "marketing_consent",
    "lifetime_value",
]
CUSTOMER_SCHEMA = "source_file string, line_number bigint, " + ", ".join(f"{f} string" for f in CUSTOMER_FIELDS)

# Country codes a partner customer may carry.
ALLOWED_COUNTRIES = ["DK", "SE", "NO", "DE", "GB", "FR", "NL", "IT"]
ALLOWED_STATUSES = ["active", "inactive"]
ALLOWED_CONSENT = ["true", "false"]
# Java's \s knows ASCII white space only; this excludes the Unicode kinds too.
_EMAIL_CHARS = "[^@" + WHITE_SPACE_CLASS[1:] + "+"
EMAIL_PATTERN = rf"\A{_EMAIL_CHARS}@{_EMAIL_CHARS}\.{_EMAIL_CHARS}\z"
LOWERED_FIELDS = ["email", "status", "marketing_consent"]

ORDER = ["source_file", "line_number"]
EXTRA = ["_row_id"]


def customer_records(df: DataFrame) -> DataFrame:
    """The record columns under the all-text schema, plus any row identity."""
    cols = [F.col("source_file").cast("string"), F.col("line_number").cast("bigint")]
    cols += [F.col(f).cast("string").alias(f) for f in CUSTOMER_FIELDS]
    cols += [F.col(c) for c in EXTRA if c in df.columns]
    return df.select(*cols)


def count_per_file(df: DataFrame) -> DataFrame:
    """Add ``record_count``, the number of rows of the same ``source_file``."""
    counts = df.groupBy("source_file").agg(F.count(F.lit(1)).alias("record_count"))
    return df.join(counts, on="source_file", how="left")


def normalize_customers(df: DataFrame) -> DataFrame:
    """Strip every field; lower-case email, status and consent."""
    out = []
    for c in df.columns:
        if c in CUSTOMER_FIELDS:
            v = strip_lower(c) if c in LOWERED_FIELDS else strip_text(c)
            out.append(v.alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & (F.col(c) != "")


def flag_customer_duplicates(norm: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``flag``: MISSING_CUSTOMER_ID, DUPLICATE_CUSTOMER_ID or null.

    Expects normalised records. The first record of an id claims it even when
    it is rejected for other reasons. An id counts as repeated only where the
    columns ``within`` are equal too.
    """
    key = F.when(_present("customer_id"), F.struct(*within, "customer_id") if within else F.col("customer_id"))
    flagged = flag_first(norm, key, ORDER, out="_first")
    return flagged.withColumn(
        "flag",
        F.when(~_present("customer_id"), F.lit("MISSING_CUSTOMER_ID"))
        .when(~F.col("_first"), F.lit("DUPLICATE_CUSTOMER_ID")),
    ).drop("_first")


def customer_rules_sql() -> str:
    """SQL text of the ordered array of failing codes of a normalised record."""
    lv = ident("lifetime_value")
    rules = [
        "flag",
        f"CASE WHEN NOT coalesce(email RLIKE {string_literal(EMAIL_PATTERN)}, false) THEN 'INVALID_EMAIL' END",
        f"CASE WHEN NOT coalesce(country_code IN {in_list(ALLOWED_COUNTRIES)}, false) THEN 'INVALID_COUNTRY_CODE' END",
        f"CASE WHEN NOT coalesce(status IN {in_list(ALLOWED_STATUSES)}, false) THEN 'INVALID_STATUS' END",
        f"CASE WHEN NOT coalesce(marketing_consent IN {in_list(ALLOWED_CONSENT)}, false) THEN 'INVALID_MARKETING_CONSENT' END",
        f"CASE WHEN {iso_sql(ident('signup_timestamp'))} IS NULL THEN 'INVALID_SIGNUP_TIMESTAMP' END",
        f"CASE WHEN NOT {number_sql(lv)} THEN 'INVALID_LIFETIME_VALUE' END",
        f"CASE WHEN {number_sql(lv)} AND coalesce(try_cast({lv} AS DOUBLE) < 0, false) THEN 'NEGATIVE_LIFETIME_VALUE' END",
    ]
    return "array_compact(array(" + ", ".join(rules) + "))"


def customer_rule_codes(flagged: DataFrame) -> DataFrame:
    """Add ``codes`` (array, rule order) to normalised, duplicate-flagged records."""
    return flagged.withColumn("codes", F.expr(customer_rules_sql()))


def validate_customers(records: DataFrame, staged: DataFrame | None = None) -> DataFrame:
    """Normalise, flag duplicates and apply all nine rules.

    Returns the normalised record with ``codes`` (array) and ``error_codes``
    (comma-joined, empty when accepted). ``staged`` is an already written
    ``normalize_customers`` output of the same records.
    """
    norm = staged if staged is not None else normalize_customers(customer_records(records))
    coded = customer_rule_codes(flag_customer_duplicates(norm))
    return coded.withColumn("error_codes", F.array_join("codes", ","))


def accepted_customers(validated: DataFrame) -> DataFrame:
    return validated.where(F.size("codes") == 0)


def rejected_customers(validated: DataFrame) -> DataFrame:
    return validated.where(F.size("codes") > 0)


SPLIT_COLUMNS = [
    "outcome",
    "source_file",
    "line_number",
    "customer_id",
    "email",
    "country_code",
    "status",
    "marketing_consent",
    "signup_timestamp",
    "lifetime_value",
    "error_codes",
]


def with_outcome(validated: DataFrame) -> DataFrame:
    """Add ``outcome``: 'accepted' when no code, else 'rejected'."""
    return validated.withColumn(
        "outcome", F.when(F.size("codes") == 0, F.lit("accepted")).otherwise(F.lit("rejected"))
    )
