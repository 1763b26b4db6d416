"""Column expressions shared by the operators. All run inside the JVM."""

from tollgate.functions.text import lower_text, strip_text, trim_control, is_blank
from tollgate.functions.temporal import iso_timestamp_utc, is_iso_timestamp, iso_date
from tollgate.functions.numeric import is_plain_number, plain_decimal, plain_double
from tollgate.functions.jsonl import (
    strict_json,
    json_kind,
    json_field,
    json_text,
    json_string,
    is_falsy_json,
    object_keys,
)

__all__ = [
    "lower_text",
    "strip_text",
    "trim_control",
    "is_blank",
    "iso_timestamp_utc",
    "is_iso_timestamp",
    "iso_date",
    "is_plain_number",
    "plain_decimal",
    "plain_double",
    "strict_json",
    "json_kind",
    "json_field",
    "json_text",
    "json_string",
    "is_falsy_json",
    "object_keys",
]
