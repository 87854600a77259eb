"""Duplicate and conflict audits on made-up rows with NULL ids and NaN values."""

from __future__ import annotations

from orderstar.plans.extract_audit import exact_duplicates, order_item_conflicts
from orderstar.schema import STAGING_COLUMNS, STAGING_SCHEMA

DEFAULTS = {"string": "x", "int": 1, "bigint": 1, "double": 1.0}


def rows(spark, changes):
    """Made-up staging rows for the test: defaults with the given columns changed."""
    out = []
    for change in changes:
        values = {name: DEFAULTS[t] for name, t in STAGING_COLUMNS}
        values.update(change)
        out.append(tuple(values[name] for name, _ in STAGING_COLUMNS))
    return spark.createDataFrame(out, STAGING_SCHEMA).repartition(3)


def test_duplicates_and_conflicts_with_null_ids_and_nan(spark):
    nan = float("nan")
    df = rows(spark, [
        {"order_item_id": None}, {"order_item_id": None},
        {"order_item_id": 5, "sales": nan}, {"order_item_id": 5, "sales": nan},
        {"order_item_id": 6, "sales": 1.0}, {"order_item_id": 6, "sales": 2.0},
        {"order_item_id": 7},
        {"order_item_id": 8, "product_description": None}, {"order_item_id": 8, "product_description": None},
        {"order_item_id": 8, "product_description": "long"},
    ])
    dups = sorted((r.order_item_id or 0, r.copies) for r in exact_duplicates(df).collect())
    assert dups == [(0, 2), (5, 2), (8, 2)]
    conflicts = sorted(tuple(r) for r in order_item_conflicts(df).collect())
    assert conflicts == [(6, 2, 2), (8, 3, 2)]
