"""Money parsing and exact, half-up rounding of aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(12,2)"


def amount(c: str | Column) -> Column:
    """Amount text as DECIMAL(12,2); NULL, empty or non-numeric text gives NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast(AMOUNT_TYPE)


def money_total(c: str | Column) -> Column:
    """Exact decimal sum, rounded half-up to cents and returned as a double.

    Summing decimals (not doubles) makes the total independent of row order;
    NULLs are skipped and an all-NULL group gives NULL.
    """
    col = F.col(c) if isinstance(c, str) else c
    return F.round(F.sum(col), 2).cast("double")


def round_half_up_mean(total: Column, n: Column, places: int = 1) -> Column:
    """``total / n`` rounded half-up (ties away from zero) to ``places`` decimals,
    as a double, computed in exact integer arithmetic.

    ``total`` is an integral sum and ``n`` a positive count; NULL when ``n`` is 0.
    Going through integers avoids the ties that floating-point means get wrong.
    """
    scale = 10 ** places
    t = total.cast("long")
    mag = F.floor((F.abs(t) * (2 * scale) + n) / (n * 2))
    return F.when(n > 0, F.signum(t) * mag / F.lit(scale)).cast("double")
