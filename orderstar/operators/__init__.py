"""Reusable DataFrame operators: repeatable deduplication, dense surrogate
keys and size-checked lookups. Each is a composition of built-in Spark
operations that partitions by key and combines map-side before shuffling."""

from orderstar.operators.dedup import first_row_per_key, latest_row_per_key
from orderstar.operators.lookup import broadcast_if_small, lookup_left
from orderstar.operators.surrogate import dense_ids

__all__ = [
    "broadcast_if_small",
    "dense_ids",
    "first_row_per_key",
    "latest_row_per_key",
    "lookup_left",
]
