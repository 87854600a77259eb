"""Display labels for dashboard totals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_label(amount: Column | str) -> Column:
    """``$`` followed by the amount with thousands separators and two decimals.

    ``format_number`` rounds the double's exact binary value half to even,
    so 0.125 gives ``$0.12`` and 2.675 gives ``$2.67``; a negative amount
    prints as ``$-1,234.50``.
    """
    amount = F.col(amount) if isinstance(amount, str) else amount
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def count_label(n: Column | str) -> Column:
    """An integer count with comma thousands separators, e.g. ``1,234``."""
    n = F.col(n) if isinstance(n, str) else n
    return F.format_number(n, 0)
