"""Plan shapes that matter at scale: pruned scans, broadcast lookups, map-side
aggregation before shuffles, and no row-at-a-time Python in the jobs."""

from __future__ import annotations

import pytest

from orderstar.plans import analytics, extract_audit, warehouse
from orderstar.sources.extract import read_extract


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_region_report_reads_only_its_columns(spark, small_dir):
    plan = plan_text(analytics.run_region_performance(spark, small_dir))
    assert "product_description" not in plan
    assert "ReadSchema" in plan or "FileScan" in plan


def test_fact_build_broadcasts_small_dimensions(spark, small_dir):
    staging = read_extract(spark, small_dir)
    fact = warehouse.build_fact_orders(staging, warehouse.build_dim_shipping(staging),
                                       warehouse.build_dim_region(staging))
    plan = plan_text(fact)
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


def test_dimension_dedup_aggregates_before_the_shuffle(spark, small_dir):
    dim = warehouse.build_dim_customer(read_extract(spark, small_dir))
    plan = plan_text(dim)
    assert "partial_min" in plan


@pytest.mark.parametrize("job", [
    analytics.run_sales_summary, analytics.run_customer_analysis, analytics.run_top_products_per_category,
    analytics.run_market_segment_revenue, extract_audit.run_staging_exact_duplicates,
    extract_audit.run_customer_attribute_drift,
])
def test_no_python_evaluation_in_reports(spark, small_dir, job):
    plan = plan_text(job(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_top_products_per_category_limits_groups_before_the_shuffle(spark, small_dir):
    plan = plan_text(analytics.run_top_products_per_category(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_merge_does_not_shuffle_staging(spark, small_dir):
    from orderstar.plans.incremental import merge_deltas
    from orderstar.sources.extract import read_deltas

    plan = plan_text(merge_deltas(read_extract(spark, small_dir), read_deltas(spark, small_dir)))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_dimension_rows_are_picked_without_sorting_every_line(spark, small_dir):
    from orderstar.plans.warehouse import build_dim_customer

    lines = plan_text(build_dim_customer(read_extract(spark, small_dir))).splitlines()
    above_scan = [line for line in lines[: next(i for i, line in enumerate(lines) if "FileScan" in line)] if "Aggregate" in line]
    assert "HashAggregate" in above_scan[-1]
