"""ISO 8601 validation and conversion to UTC instants.

A plain cast accepts ``2026``, ``2026-8-1`` and bare times, and rejects the
basic form ``20260801``. Feeds need the ISO calendar forms only:

* date ``YYYY-MM-DD`` or ``YYYYMMDD``;
* optionally ``T`` or a space and a time ``hh:mm[:ss[.fraction]]`` or ``hhmm[ss]``;
* optionally, after a time, ``Z`` or ``+hh[:mm]`` / ``-hh[:mm]``.

The date and time must exist (no 30 February, hour 24 or second 60). Text
without an offset is UTC; a date alone is midnight. Fractions beyond
microseconds are truncated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollgate.functions.sqltext import ident, string_literal

_DATE = r"(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{8})"
_TIME = r"(?:[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?|[0-9]{4}(?:[0-9]{2})?)"
_OFFSET = r"(?:Z|[+-][0-9]{2}(?::[0-9]{2})?)"
ISO_FORM = rf"\A{_DATE}(?:[T ]{_TIME}{_OFFSET}?)?\z"

# Once a value matches ISO_FORM, this looser pattern splits it into parts.
_PARTS = (
    r"\A([0-9]{4})-?([0-9]{2})-?([0-9]{2})"
    r"(?:[T ]([0-9]{2}):?([0-9]{2})(?::?([0-9]{2})(?:\.([0-9]+))?)?"
    r"(Z|([+-])([0-9]{2}):?([0-9]{2})?)?)?\z"
)


# The most common forms need no splitting: a whole time, in UTC.
_PLAIN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def iso_sql(x: str) -> str:
    """SQL text of the UTC instant of SQL expression ``x`` (null unless ISO 8601)."""

    def part(i: int) -> str:
        return f"get(iso_parts, {i - 1})"

    def num(i: int) -> str:
        return f"(CASE WHEN {part(i)} = '' THEN 0 ELSE try_cast({part(i)} AS INT) END)"

    fraction = f"rpad(substring({part(7)}, 1, 6), 6, '0')"
    seconds = f"try_cast(concat(CASE WHEN {part(6)} = '' THEN '00' ELSE {part(6)} END, '.', {fraction}) AS DECIMAL(8,6))"
    local = f"try_make_timestamp({num(1)}, {num(2)}, {num(3)}, {num(4)}, {num(5)}, {seconds}, 'UTC')"
    sign = f"(CASE WHEN {part(9)} = '-' THEN -1 ELSE 1 END)"
    offset = f"CAST({sign} * ({num(10)} * 3600 + {num(11)} * 60) AS BIGINT)"
    instant = f"timestamp_micros(unix_micros({local}) - {offset} * 1000000)"
    valid = f"coalesce({num(6)} < 60 AND {num(10)} < 24 AND {num(11)} < 60, false)"
    plain = f"{x} RLIKE {string_literal(_PLAIN)} THEN try_cast(concat(substring({x}, 1, 19), 'Z') AS TIMESTAMP)"
    # The text is split once and its parts are named, since each of them is used several times.
    groups = f"split(regexp_replace({x}, {string_literal(_PARTS)}, '$1|$2|$3|$4|$5|$6|$7|$8|$9|$10|$11'), '\\\\|')"
    other = f"get(transform(array({groups}), iso_parts -> CASE WHEN {valid} THEN {instant} END), 0)"
    return f"(CASE WHEN {plain} WHEN {x} RLIKE {string_literal(ISO_FORM)} THEN {other} END)"


def _instant(parts: Column) -> Column:
    """The UTC instant of a split ISO text; null when it does not exist."""

    def part(i: int) -> Column:
        return F.get(parts, i - 1)

    def num(i: int) -> Column:
        p = part(i)
        return F.when(p == "", F.lit(0)).otherwise(p.try_cast("int"))

    fraction = F.rpad(F.substring(part(7), 1, 6), 6, "0")
    seconds = F.concat(F.when(part(6) == "", F.lit("00")).otherwise(part(6)), F.lit("."), fraction)
    local = F.try_make_timestamp(
        num(1), num(2), num(3), num(4), num(5), seconds.try_cast("decimal(8,6)"), F.lit("UTC")
    )
    sign = F.when(part(9) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_seconds = sign * (num(10) * 3600 + num(11) * 60)
    valid = (num(6) < 60) & (num(10) < 24) & (num(11) < 60)
    return F.when(valid, F.timestamp_micros(F.unix_micros(local) - offset_seconds.cast("long") * 1_000_000))


def iso_timestamp_utc(col: Column | str) -> Column:
    """The UTC instant of an ISO 8601 text, or null when the text is not one.

    Given a column name, the expression is built from SQL text in one call.
    """
    if isinstance(col, str):
        return F.expr(iso_sql(ident(col)))
    groups = F.split(F.regexp_replace(col, _PARTS, "$1|$2|$3|$4|$5|$6|$7|$8|$9|$10|$11"), r"\|")
    plain = F.concat(F.substring(col, 1, 19), F.lit("Z")).try_cast("timestamp")
    return F.when(col.rlike(_PLAIN), plain).when(col.rlike(ISO_FORM), F.get(F.transform(F.array(groups), _instant), 0))


def is_iso_timestamp(col: Column | str) -> Column:
    """True when the text is an existing ISO 8601 date or date-time."""
    return iso_timestamp_utc(col).isNotNull()


def iso_date(col: Column | str) -> Column:
    """The date of an exact ``YYYY-MM-DD`` text that exists, else null."""
    c = _c(col)
    return F.when(
        F.coalesce(c.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.lit(False)),
        F.try_to_date(c, "yyyy-MM-dd"),
    )
