"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points that count as white space when stripping text: the characters for
# which Python's str.isspace() is true, as (first, last) ranges.
WHITESPACE_RANGES = [
    (0x09, 0x0D), (0x1C, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680),
    (0x2000, 0x200A), (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F),
    (0x3000, 0x3000),
]


def _java_class() -> str:
    parts = []
    for lo, hi in WHITESPACE_RANGES:
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "[" + "".join(parts) + "]"


WS_CLASS = _java_class()
_EDGE_WS = f"^{WS_CLASS}+|{WS_CLASS}+$"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode, as Python's strip)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c.cast("string"), _EDGE_WS, "")


def none_if_null(col: Column | str) -> Column:
    """Write a missing category as the text 'None', so it becomes a level."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit("None"))


def clean_category(col: Column | str) -> Column:
    """Strip a category and turn null into the level 'None'."""
    return none_if_null(strip_ws(col))
