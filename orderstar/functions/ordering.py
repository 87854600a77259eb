"""NULL-aware orderings.

Text compares by code point (Spark's binary UTF-8 order). Results follow the
convention of a relational warehouse: NULLs last when ascending and first
when descending, unless a job states otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_key(columns: Sequence[str]) -> Column:
    """A struct whose natural ascending order sorts by ``columns`` ascending, NULLs last.

    Each column is preceded by its NULL flag, so a non-NULL value (flag
    false) sorts before NULL. ``min`` of this struct is therefore the row
    that sorts first, and it can be computed with partial aggregation
    before a shuffle.
    """
    fields = []
    for i, name in enumerate(columns):
        fields.append(F.col(name).isNull().alias(f"n{i}"))
        fields.append(F.col(name).alias(name))
    return F.struct(*fields)


def sort_spec(spec: Sequence[tuple[str, str]]) -> list[Column]:
    """Sort columns from (name, direction) pairs.

    ``asc`` puts NULLs last, ``desc`` puts NULLs first (the warehouse
    convention); ``asc_nulls_first`` and ``desc_nulls_last`` are explicit.
    """
    out = []
    for name, direction in spec:
        c = F.col(name)
        out.append({
            "asc": c.asc_nulls_last(),
            "desc": c.desc_nulls_first(),
            "asc_nulls_first": c.asc_nulls_first(),
            "desc_nulls_last": c.desc_nulls_last(),
        }[direction])
    return out
