"""Aggregate expressions whose results do not depend on summation order.

Ratings are summed as decimals with 18 places, which holds every digit that a
rating from 0 to 10 is written with.  An exact sum makes the mean the same on
every partitioning, and lets half-up rounding be decided exactly (8.075 ->
8.08), which a floating-point mean cannot promise.  Only the result is rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places of the exact sums.
SCALE_DIGITS = 18
_SCALE = 10 ** SCALE_DIGITS


def _scaled_sum(c: str) -> str:
    """SQL text: the sum of the ratings times 10^18 as an exact integer."""
    return f"sum(cast(cast(`{c}` as decimal(28,{SCALE_DIGITS})) * {_SCALE} as decimal(38,0)))"


def exact_mean(c: str) -> Column:
    """Unrounded mean of a column of ratings; NULL when empty.

    The final division is one double division of an exact sum, so the result
    is identical however the rows are partitioned.
    """
    return F.expr(f"case when count(`{c}`) > 0 then cast({_scaled_sum(c)} as double) / (count(`{c}`) * {float(_SCALE)}D) end")


def half_up_mean(c: str, digits: int = 2) -> Column:
    """Exact mean of ratings rounded half up to ``digits`` places, as a double.

    floor(mean * 10^d + 1/2) written as one integral division of exact
    integers, with S the scaled sum: (2 * 10^d * S + n * 10^18) div (2 * n *
    10^18).
    """
    unit = 10 ** digits
    n = f"cast(count(`{c}`) as decimal(18,0))"
    return F.expr(
        f"case when count(`{c}`) > 0 then cast(({_scaled_sum(c)} * {2 * unit} + {n} * {_SCALE})"
        f" div ({n} * {2 * _SCALE}) as double) / {float(unit)}D end"
    )
