"""Sums of hits that no single message can break."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LARGEST = 2**63 - 1


def split_hits(hits: Column) -> tuple[Column, Column]:
    """The upper and lower 32 bits of a BIGINT column: sums of either do not overflow."""
    return F.shiftright(hits, 32), hits.bitwiseAND(F.lit(0xFFFFFFFF))


def capped(high: Column, low: Column) -> Column:
    """The BIGINT that sums of upper and lower bits stand for, held at the limits of BIGINT."""
    high = high + F.shiftright(low, 32)
    total = F.shiftleft(high, 32).bitwiseOR(low.bitwiseAND(F.lit(0xFFFFFFFF)))
    return F.when(high >= 2**31, F.lit(LARGEST)).when(high < -(2**31), F.lit(-LARGEST - 1)).otherwise(total)


def capped_sum(hits: Column) -> Column:
    """The sum of a BIGINT column, held at the limits of BIGINT.

    The upper and lower 32 bits are summed on their own, so neither sum overflows, the
    order of the rows does not matter, and the aggregation stays one of plain numbers.
    """
    high, low = split_hits(hits)
    return capped(F.sum(high), F.sum(low))
