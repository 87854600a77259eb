"""Lookups of dimension values for fact rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in bytes, that lookups ship to every task.
BROADCAST_LIMIT = 256 << 20
# Bytes assumed for a text and for any other value.
TEXT_BYTES, VALUE_BYTES = 64, 8


def broadcast_if_small(dim: DataFrame, max_bytes: int = BROADCAST_LIMIT) -> DataFrame:
    """Mark ``dim`` for broadcast when its rows take about ``max_bytes`` at most.

    The count is an action; call this on stored or checkpointed dimensions,
    where it reads metadata or a small materialised result. Larger
    dimensions are returned unmarked and joined by shuffle, where adaptive
    execution can still split skewed keys.
    """
    row = sum(TEXT_BYTES if kind == "string" else VALUE_BYTES for _, kind in dim.dtypes)
    return F.broadcast(dim) if dim.count() * row <= max_bytes else dim


def lookup_left(
    fact: DataFrame,
    dim: DataFrame,
    keys: Sequence[tuple[str, str]],
    values: Sequence[str],
    max_bytes: int = BROADCAST_LIMIT,
) -> DataFrame:
    """Left-join ``values`` of ``dim`` onto ``fact`` by equal keys.

    ``keys`` pairs a fact column with a dim column. A NULL key matches
    nothing, so its values are NULL. ``dim`` must be unique on its keys, or
    fact rows multiply.
    """
    renamed = [(f, d, f"_k{i}") for i, (f, d) in enumerate(keys)]
    side = dim.select(*[F.col(d).alias(alias) for _, d, alias in renamed], *values)
    side = broadcast_if_small(side, max_bytes)
    cond = None
    for f, _, alias in renamed:
        term = fact[f] == side[alias]
        cond = term if cond is None else cond & term
    joined = fact.join(side, cond, "left")
    return joined.drop(*[alias for _, _, alias in renamed])
