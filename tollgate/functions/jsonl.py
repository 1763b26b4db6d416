"""Strict JSON over text columns, built on Spark's variant type.

``try_parse_json`` rejects NaN and repeated keys but accepts trailing text
(``{"a":1} x``). To require exactly one JSON value per line, the line is
wrapped as ``[<line>,"\\u0000"]``: the wrapper parses only when the line is
one complete value, and then has exactly two elements, the last being the
sentinel. Leading and trailing JSON white space stays allowed.

Text forms follow compact JSON: strings as they are, other values as their
JSON text. Number text is taken from the raw line so that ``10.0`` keeps its
fraction (the variant type normalises it to ``10``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollgate.functions.sqltext import ident


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def wrapped_json(line: Column | str) -> Column:
    """The variant of a list of the line's value and the sentinel; null if that isn't JSON."""
    return F.try_parse_json(F.concat(F.lit("["), _c(line), F.lit(',"\\u0000"]')))


def strict_json(line: Column | str) -> Column:
    """The variant of a line holding exactly one strict JSON value, else null."""
    return unwrapped_json(wrapped_json(line))


def unwrapped_json(wrapped: Column) -> Column:
    """The value in a result of ``wrapped_json``, null unless it stood alone in its line."""
    second = F.try_variant_get(wrapped, "$[1]", "string")
    third = F.try_variant_get(wrapped, "$[2]", "variant")
    ok = (second == F.lit("\u0000")) & third.isNull()
    return F.when(F.coalesce(ok, F.lit(False)), F.try_variant_get(wrapped, "$[0]", "variant"))


def type_kind_sql(s: str) -> str:
    """SQL text of the JSON kind for ``s``, the ``schema_of_variant`` of a value."""
    return (
        f"(CASE WHEN {s} = 'STRING' THEN 'string' WHEN {s} = 'BOOLEAN' THEN 'boolean' WHEN {s} = 'VOID' THEN 'null' "
        f"WHEN startswith({s}, 'OBJECT') THEN 'object' WHEN startswith({s}, 'ARRAY') THEN 'array' "
        f"WHEN {s} IS NOT NULL THEN 'number' END)"
    )


def kind_sql(x: str) -> str:
    """SQL text of the JSON kind of variant expression ``x``."""
    return type_kind_sql(f"schema_of_variant({x})")


def json_kind(v: Column | str) -> Column:
    """'object', 'array', 'string', 'number', 'boolean' or 'null'; SQL null stays null."""
    if isinstance(v, str):
        return F.expr(kind_sql(ident(v)))
    schema = F.schema_of_variant(v)
    return (
        F.when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema.isNotNull(), F.lit("number"))
    )


def json_field(v: Column | str, key: str) -> Column:
    """The variant value of a top-level key; SQL null when the key is absent."""
    return F.try_variant_get(_c(v), f"$['{key}']", "variant")


def json_string(v: Column | str) -> Column:
    """The string value of a variant, or null when it is not a JSON string."""
    c = _c(v)
    return F.when(F.schema_of_variant(c) == "STRING", F.try_variant_get(c, "$", "string"))


def json_text(value: Column, kind: Column, raw: Column | None = None) -> Column:
    """Compact JSON text of a value: strings as they are, JSON null as null.

    ``raw`` is the same value read from the original line with
    ``get_json_object``; when given it supplies the text of numbers, arrays and
    objects so that float tokens keep a fraction.
    """
    other = F.to_json(value) if raw is None else F.coalesce(raw, F.to_json(value))
    return (
        F.when(kind == "string", F.try_variant_get(value, "$", "string"))
        .when(kind == "null", F.lit(None).cast("string"))
        .when(kind.isNotNull(), other)
    )


def is_falsy_json(value: Column, kind: Column, stripped_string: Column) -> Column:
    """Absent, null, empty text, zero, false, or an empty array or object."""
    number_zero = F.try_variant_get(value, "$", "double") == F.lit(0.0)
    bool_false = F.try_variant_get(value, "$", "boolean") == F.lit(False)
    empty_container = F.to_json(value).isin("[]", "{}")
    return (
        value.isNull()
        | (kind == "null")
        | ((kind == "string") & (stripped_string == ""))
        | ((kind == "number") & F.coalesce(number_zero, F.lit(False)))
        | ((kind == "boolean") & F.coalesce(bool_false, F.lit(False)))
        | (kind.isin("array", "object") & F.coalesce(empty_container, F.lit(False)))
    )


def object_keys(v: Column | str) -> Column:
    """Sorted top-level keys of a JSON object, null for other values."""
    as_map = F.try_variant_get(_c(v), "$", "map<string,variant>")
    return F.array_sort(F.map_keys(as_map))
