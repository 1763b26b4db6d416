"""Number checks for text fields.

A cast to double accepts forms such as ``1d``, ``0x1p3``, ``NaN`` and
``Infinity``. Feeds need the plain decimal form only, so a regular expression
gates every parse.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollgate.functions.sqltext import ident, string_literal

# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
PLAIN_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def number_sql(x: str) -> str:
    """SQL text: whether SQL expression ``x`` is a plain decimal number."""
    return f"coalesce({x} RLIKE {string_literal(PLAIN_NUMBER)}, false)"


def is_plain_number(col: Column | str) -> Column:
    """True when the text is a plain decimal number; null text gives false."""
    if isinstance(col, str):
        return F.expr(number_sql(ident(col)))
    return F.coalesce(col.rlike(PLAIN_NUMBER), F.lit(False))


def decimal_sql(x: str, precision: int = 18, scale: int = 2) -> str:
    return f"(CASE WHEN {number_sql(x)} THEN try_cast({x} AS DECIMAL({precision},{scale})) END)"


def plain_decimal(col: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """The text as ``decimal(precision, scale)``, rounded half away from zero.

    Null when the text is not a plain number or does not fit.
    """
    if isinstance(col, str):
        return F.expr(decimal_sql(ident(col), precision, scale))
    c = col
    return F.when(is_plain_number(c), c.try_cast(f"decimal({precision},{scale})"))


def rounded_percent(value: Column) -> Column:
    """A double from 0 to 100, rounded to 2 decimals by its exact binary value.

    ``round`` works on the shortest decimal text of a double, so a value just
    below a midpoint, such as 14.374999999999998, can go the wrong way. Here the
    fraction is a whole number of 2^-60 steps. Only a value that lies exactly
    midway goes to the even digit.
    """
    steps = F.lit(1 << 60).cast("decimal(20,0)")
    whole = F.floor(value)
    hundredfold = ((value - whole) * F.lit(float(1 << 60))).cast("bigint").cast("decimal(20,0)") * F.lit(100)
    rest = hundredfold % steps
    cents = ((hundredfold - rest) / steps).cast("bigint")
    up = (rest * 2 > steps) | ((rest * 2 == steps) & (cents % 2 == 1))
    return (whole * 100 + cents + up.cast("bigint")) / F.lit(100.0)


def plain_double(col: Column | str) -> Column:
    """The text as a double when it is a plain number, else null."""
    if isinstance(col, str):
        x = ident(col)
        return F.expr(f"(CASE WHEN {number_sql(x)} THEN try_cast({x} AS DOUBLE) END)")
    c = col
    return F.when(is_plain_number(c), c.try_cast("double"))
