"""Hand-written staging rows, made up for the test, that exercise NULL keys, ties, bad dates and the rules."""

from __future__ import annotations

import datetime as dt

import pytest

from orderstar.plans import analytics as A
from orderstar.plans import quality as Q
from orderstar.plans import warehouse as W
from orderstar.schema import STAGING_COLUMNS, STAGING_SCHEMA

DEFAULTS = {"string": "x", "int": 1, "bigint": 1, "double": 1.0}

FIELDS = ["order_id", "customer_id", "customer_segment", "market", "order_region", "order_date", "sales",
          "order_item_quantity", "order_item_profit_ratio"]
ROWS = [
    (1, 10, "A", "M1", "R1", "1/31/2018 22:56", 100.0, 1, 0.1),
    (1, 10, "B", "M1", "R1", "2/1/2018 0:05", 50.0, 2, 5.0),
    (2, 11, "B", "M2", "R1", "02/01/2018 09:00", 0.0, 0, -5.0),
    (3, 12, None, None, "R2", "junk", -20.0, -1, 5.01),
    (4, None, "A", "M1", "R1", None, None, 1, None),
]


def staging_rows(spark, rows=ROWS):
    full = []
    for r in rows:
        values = {name: DEFAULTS[t] for name, t in STAGING_COLUMNS}
        values.update(dict(zip(FIELDS, r)))
        full.append(tuple(values[name] for name, _ in STAGING_COLUMNS))
    return spark.createDataFrame(full, STAGING_SCHEMA)


@pytest.fixture(scope="module")
def star(spark):
    return W.build_star(staging_rows(spark))


def test_customer_dimension_keeps_one_line_and_the_null_key(star):
    got = {(r.customer_id, r.segment) for r in star.dim_customer.collect()}
    assert got == {(10, "A"), (11, "B"), (12, None), (None, "A")}


def test_region_ids_follow_the_natural_key_with_nulls_last(star):
    got = sorted((r.region_id, r.market, r.region) for r in star.dim_region.collect())
    assert got == [(1, "M1", "R1"), (2, "M2", "R1"), (3, None, "R2")]


def test_date_dimension_holds_parsed_order_dates(star):
    assert sorted(r.full_date for r in star.dim_date.collect()) == [dt.date(2018, 1, 31), dt.date(2018, 2, 1)]


def test_fact_keeps_every_line_and_null_region_for_a_null_market(star):
    rows = star.fact_orders.collect()
    assert len(rows) == 5
    assert [r.region_id for r in rows if r.order_id == 3] == [None]


def test_views(spark, star):
    lines = W.fact_lines(star.staging)
    summary = A.sales_summary(lines)
    assert [(r.month, r.total_sales, r.total_orders) for r in summary.collect()] == [
        (dt.date(2018, 1, 1), 100.0, 1), (dt.date(2018, 2, 1), 50.0, 2), (None, -20.0, 2)]
    analysis = A.customer_analysis(lines, star.dim_customer)
    assert [(r.segment, r.customers, r.revenue) for r in analysis.collect()] == [
        ("A", 1, 150.0), ("B", 1, 0.0), (None, 1, -20.0)]
    regions = A.region_performance(lines)
    assert [(r.market, r.region, r.revenue, r.orders) for r in regions.collect()] == [
        ("M1", "R1", 150.0, 2), ("M2", "R1", 0.0, 1)]
    kpi = A.kpi_totals(summary).first()
    assert (kpi.total_sales, kpi.total_orders) == (130.0, 5)


def test_business_rules(star):
    got = {r.rule_name: r.violations for r in Q.business_rule_violations(star.fact_orders).collect()}
    assert got == {"negative_sales": 1, "negative_quantity": 1, "profit_ratio_out_of_range": 1,
                   "invalid_order_date": 2}


def test_quality_report_has_29_rows_and_flags(star):
    report = Q.quality_report(star.tables()).collect()
    assert len(report) == 29
    by_key = {(r.check_group, r.table_name, r.subject): (r.observed, r.passed) for r in report}
    assert by_key[("row_counts", "fact_orders", "rows")] == (5, True)
    assert by_key[("nulls", "fact_orders", "region_id")] == (1, False)
    assert by_key[("nulls", "dim_customer", "customer_id")] == (1, False)
    assert by_key[("duplicates", "dim_region", "region_id")] == (0, True)


def test_empty_staging_gives_empty_tables_and_zero_kpis(spark):
    empty = spark.createDataFrame([], STAGING_SCHEMA)
    star = W.build_star(empty)
    assert all(df.count() == 0 for df in star.tables().values())
    kpi = A.kpi_totals(A.sales_summary(W.fact_lines(empty))).first()
    assert (kpi.total_sales, kpi.total_profit, kpi.total_orders) == (0.0, 0.0, 0)


def test_kpi_labels_round_half_even_on_the_binary_value(spark):
    totals = spark.createDataFrame(
        [(0.125, 2.675, 1234), (-1234.5, 0.0, 0), (1234567.891, 1.005, 1234567)],
        "total_sales double, total_profit double, total_orders long")
    got = [tuple(r) for r in A.kpi_labels(totals).collect()]
    assert got == [("$0.12", "$2.67", "1,234"), ("$-1,234.50", "$0.00", "0"), ("$1,234,567.89", "$1.00", "1,234,567")]


def test_caller_dimension_with_missing_product_gives_null_product_id(spark, star):
    products = spark.createDataFrame([(2,)], "product_id long")
    fact = W.build_fact_orders(star.staging, star.dim_shipping, star.dim_region, products)
    assert {r.product_id for r in fact.collect()} == {None}


def test_failing_checks_raise_only_on_request(star):
    report = Q.quality_report(star.tables())
    assert report.count() == 29
    with pytest.raises(Q.QualityCheckError, match="negative_sales"):
        Q.raise_on_failures(report)
