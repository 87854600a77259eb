"""Delta merges are idempotent and independent of batch split and order."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderstar.plans.incremental import merge_deltas, merge_into_staging, upsert_customers
from orderstar.plans.warehouse import build_dim_customer
from orderstar.sources.extract import read_deltas, read_extract
from orderstar.sources.tables import TableStore
from tests.compare import assert_same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_merge_twice_equals_merge_once(spark, odd_dir):
    staging, deltas = read_extract(spark, odd_dir), read_deltas(spark, odd_dir)
    once = merge_deltas(staging, deltas)
    assert_same_rows(_rows(merge_deltas(once, deltas)), _rows(once))


def test_merge_in_batches_in_any_order_equals_one_merge(spark, odd_dir, scratch_dir):
    staging, deltas = read_extract(spark, odd_dir), read_deltas(spark, odd_dir)
    whole = _rows(merge_deltas(staging, deltas))
    late = deltas.where(F.col("extract_date") >= "2025-05-15")
    early = deltas.where(F.col("extract_date") < "2025-05-15")
    store = TableStore(spark, database="merge_test", root=scratch_dir)
    store.replace("stg", staging)
    merge_into_staging(store, late, "stg")
    merge_into_staging(store, early, "stg")
    assert_same_rows(_rows(store.read("stg")), whole)


def test_upsert_replaces_only_delta_customers(spark, small_dir):
    staging, deltas = read_extract(spark, small_dir), read_deltas(spark, small_dir)
    dim = build_dim_customer(staging)
    updated = {r.customer_id: r for r in upsert_customers(dim, deltas).collect()}
    delta_ids = {r.customer_id for r in deltas.select("customer_id").distinct().collect()} - {None}
    for r in dim.collect():
        if r.customer_id not in delta_ids:
            assert updated[r.customer_id] == r
    assert delta_ids <= set(updated)
    assert len(updated) == len({*delta_ids, *(r.customer_id for r in dim.collect())})


class Stop(Exception):
    pass
