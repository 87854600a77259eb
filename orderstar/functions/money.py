"""Exact addition of money amounts.

Amounts are stored as doubles. Summing doubles drifts (3183256271.62998 for
3183256271.63), so totals are added as decimals and only the final total is
turned back into the nearest double. NaN cannot be a decimal: it is skipped
like NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Doubles of money size carry at most this many decimals, so none is rounded away before adding.
MONEY_SCALE = 18
MONEY_PRECISION = 38


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: Column | str) -> Column:
    """The value, or NULL when it is NaN."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def as_money_decimal(c: Column | str, scale: int = MONEY_SCALE) -> Column:
    """The amount as decimal(38, scale); NULL for NULL and NaN."""
    return finite_or_null(c).cast(f"decimal({MONEY_PRECISION},{scale})")


def exact_sum(c: Column | str, scale: int = MONEY_SCALE) -> Column:
    """Exact decimal sum of an amount column (an aggregate expression).

    Use :func:`to_double` on the result, or on a sum of such partial sums,
    to return the nearest double. Partial sums can be added again exactly,
    which lets jobs pre-aggregate before a shuffle without drift.
    """
    return F.sum(as_money_decimal(c, scale))


def to_double(c: Column | str) -> Column:
    return _col(c).cast("double")
