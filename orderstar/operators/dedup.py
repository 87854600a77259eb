"""Repeatable choice of one row per key.

Picking "any" row per key (``dropDuplicates``, ``first``) depends on the
partitioning and is not repeatable. These operators pick the row that sorts
first by an explicit order. They use ``min``/``max`` over a struct, which
Spark aggregates partially in every map task: each task sends at most one
row per key to the shuffle, so a key that holds a third of all rows costs
no more shuffle traffic than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.ordering import nulls_last_key


def first_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] = (),
) -> DataFrame:
    """One row per distinct ``keys`` (NULL is a key value).

    The surviving row is the one whose ``order`` columns sort first,
    compared left to right, ascending, NULLs last, text by code point.
    ``payload`` columns travel with the row and break remaining ties.
    Output columns: keys, order, payload.
    """
    columns = list(dict.fromkeys([*keys, *order, *payload]))
    # Lines of one key mostly agree. Counting equal ones first leaves few rows for the minimum, whose
    # aggregation sorts; the count has to take part in it, or the optimizer would drop this step.
    distinct = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    picked = nulls_last_key([*order, *payload, "_copies"])
    agg = distinct.groupBy(*keys).agg(F.min(picked).alias("_first"))
    return agg.select(*keys, *[F.col("_first")[c].alias(c) for c in list(order) + list(payload)])


def latest_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    recency: Sequence[str],
    payload: Sequence[str],
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``recency`` columns.

    ``recency`` compares left to right, greatest first (NULL counts as the
    least value). Rows equal in every recency column must be identical in
    ``payload``, or the pick among them is by the payload's greatest value.
    Output columns: keys, recency, payload.
    """
    cols = list(recency) + [c for c in payload if c not in recency]
    agg = df.groupBy(*keys).agg(F.max(F.struct(*[F.col(c) for c in cols])).alias("_latest"))
    return agg.select(*keys, *[F.col("_latest")[c].alias(c) for c in cols])
