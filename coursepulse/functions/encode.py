"""Lookup and ordinal encodings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from coursepulse.schemas import OUTCOME_ORDER, PASSING_OUTCOMES


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ordinal_position(col: Column | str, levels: Sequence[str]) -> Column:
    """Zero-based position of the value in ``levels``; -1 when absent or null."""
    arr = F.array(*[F.lit(v) for v in levels])
    return (F.coalesce(F.array_position(arr, _col(col)), F.lit(0)) - 1).cast("int")


def lookup(col: Column | str, mapping: dict) -> Column:
    """Map a value through a small constant dictionary; null when unmapped."""
    c = _col(col)
    expr = None
    for key, value in mapping.items():
        expr = (F.when(c == key, F.lit(value)) if expr is None
                else expr.when(c == key, F.lit(value)))
    return expr


def outcome_ordinal(col: Column | str) -> Column:
    """Withdrawn 0, Fail 1, Pass 2, Distinction 3; anything else null."""
    return lookup(col, {v: i for i, v in enumerate(OUTCOME_ORDER)}).cast("int")


def outcome_binary(col: Column | str) -> Column:
    """1 for Pass and Distinction, 0 for Withdrawn and Fail, else null."""
    return lookup(col, {v: int(v in PASSING_OUTCOMES) for v in OUTCOME_ORDER}).cast("int")


DAYS_PER_BLOCK = 64


def day_block(day: str) -> Column:
    """The number of the block of 64 days that ``day`` lies in."""
    return F.floor(F.col(day) / DAYS_PER_BLOCK).cast("int")


def day_flag(day: str) -> Column:
    """The bit of ``day`` within its block. Joined by ``bit_or``, flags hold a block's distinct days in one number."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), F.pmod(F.col(day), F.lit(DAYS_PER_BLOCK)).cast("int"))


def flagged_days(block: Column, flags: Column) -> Column:
    """The days of a block whose bits are set, as an array."""
    within = F.filter(F.sequence(F.lit(0), F.lit(DAYS_PER_BLOCK - 1)), lambda i: F.getbit(flags, i) == 1)
    return F.transform(within, lambda i: block * DAYS_PER_BLOCK + i)
