"""Text clean-up that matches common scripting-language semantics.

Spark's ``trim`` removes spaces only. Partner files carry tabs, non-breaking
spaces, ideographic spaces and file/group/record separators, so stripping uses
an explicit class of every code point that counts as white space for
``str.strip`` in Python 3.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollgate.functions.sqltext import ident, in_list, string_literal

# Code points treated as white space when stripping: \t \n \v \f \r, the
# separators U+001C..U+001F, space, NEL, NBSP, OGHAM SPACE MARK, U+2000..U+200A,
# LINE and PARAGRAPH SEPARATOR, NNBSP, MMSP and IDEOGRAPHIC SPACE.
WHITE_SPACE_CLASS = (
    r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# Code points 0..32: control characters and space, as removed by Java's String.trim.
CONTROL_CLASS = r"[\x{0}-\x{20}]"


# The same white space, as characters, for a cheap test of the first and last character.
WHITE_SPACE_CHARS = [chr(c) for c in [*range(0x9, 0xE), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680,
                                       *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]]
CONTROL_CHARS = [chr(c) for c in range(0, 0x21)]


def _strip_class(col: Column, char_class: str, chars: list[str]) -> Column:
    """Strip only when the first or last character needs it; most values are clean.

    The edge test is a one-character match, which also keeps the expression small
    to build (``chars`` is used by the SQL-text form).
    """
    edge = col.rlike(rf"\A{char_class}|{char_class}\z")
    return F.when(edge, F.regexp_replace(col, rf"\A{char_class}+|{char_class}+\z", "")).otherwise(col)


def strip_sql(x: str, char_class: str = WHITE_SPACE_CLASS, chars: list[str] | None = None) -> str:
    """SQL text of the strip of SQL expression ``x``."""
    chars = WHITE_SPACE_CHARS if chars is None else chars
    members = in_list(chars)
    pattern = string_literal(rf"\A{char_class}+|{char_class}+\z")
    return (
        f"CASE WHEN substring({x}, 1, 1) IN {members} OR substring({x}, -1, 1) IN {members} "
        f"THEN regexp_replace({x}, {pattern}, '') ELSE {x} END"
    )


def strip_text(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    Given a column name, the expression is built from SQL text in one call.
    """
    if isinstance(col, str):
        return F.expr(strip_sql(ident(col)))
    return _strip_class(col, WHITE_SPACE_CLASS, WHITE_SPACE_CHARS)


def trim_control(col: Column | str) -> Column:
    """Remove leading and trailing characters with code point 0 to 32."""
    if isinstance(col, str):
        return F.expr(strip_sql(ident(col), CONTROL_CLASS, CONTROL_CHARS))
    return _strip_class(col, CONTROL_CLASS, CONTROL_CHARS)


def lower_text(col: Column | str) -> Column:
    """Full Unicode lower case."""
    return F.lower(F.col(col) if isinstance(col, str) else col)


def strip_lower(name: str) -> Column:
    """Strip then lower-case a named column, in one expression."""
    return F.expr(f"lower({strip_sql(ident(name))})")


def is_blank(col: Column | str) -> Column:
    """True when null or empty after stripping (the feed's notion of missing)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (strip_text(c) == F.lit(""))
