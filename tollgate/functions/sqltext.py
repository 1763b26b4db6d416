"""SQL-text builders for the heavier column expressions.

Building a large expression from Python ``Column`` calls costs one gateway
round trip per node; the same expression written as SQL text is parsed in
one call. The column functions use these builders when given a column name.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """A column name as a quoted SQL identifier (nested names split on dots)."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def string_literal(text: str) -> str:
    """A SQL string literal for any text (every character outside printable ASCII escaped)."""
    out = []
    for ch in text:
        code = ord(ch)
        if ch in "'\\":
            out.append("\\" + ch)
        elif 0x20 <= code < 0x7F:
            out.append(ch)
        elif code <= 0xFFFF:
            out.append(f"\\u{code:04x}")
        else:
            out.append(f"\\U{code:08x}")
    return "'" + "".join(out) + "'"


def in_list(values: list[str]) -> str:
    return "(" + ", ".join(string_literal(v) for v in values) + ")"
