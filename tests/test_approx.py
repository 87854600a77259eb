"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderstar.functions.dates import month_start
from orderstar.plans.approx import (
    approx_delay_quantiles,
    approx_distinct_customers_by_market,
    approx_monthly_distinct_orders,
)
from orderstar.plans.warehouse import fact_lines
from orderstar.sources.extract import read_extract


def test_distinct_estimates_within_five_percent(spark, data_root):
    extract = read_extract(spark, f"{data_root}/sf0.01")
    lines = fact_lines(extract)
    est = {r.month: r.est_orders for r in approx_monthly_distinct_orders(lines).collect()}
    exact = {r.month: r.n for r in lines.groupBy(month_start("order_date").alias("month"))
             .agg(F.count_distinct("order_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    est_c = {r.market: r.est_customers for r in approx_distinct_customers_by_market(extract).collect()}
    exact_c = {r.market: r.n for r in extract.groupBy("market").agg(F.count_distinct("customer_id").alias("n")).collect()}
    assert est_c.keys() == exact_c.keys()
    assert all(abs(est_c[m] - exact_c[m]) <= 0.05 * exact_c[m] for m in exact_c)


def test_quantiles_within_rank_error(spark, odd_dir):
    extract = read_extract(spark, odd_dir)
    got = {r.shipping_mode: r for r in approx_delay_quantiles(extract).collect()}
    known = extract.where("shipping_mode IS NOT NULL AND days_for_shipping_real IS NOT NULL "
                          "AND days_for_shipment_scheduled IS NOT NULL")
    delays = {}
    for r in known.select("shipping_mode", (F.col("days_for_shipping_real") - F.col("days_for_shipment_scheduled"))
                          .alias("d")).collect():
        delays.setdefault(r.shipping_mode, []).append(r.d)
    assert got.keys() == delays.keys()
    for mode, values in delays.items():
        n = len(values)
        assert got[mode].lines == n
        for p, v in [(0.5, got[mode].median_delay), (0.9, got[mode].p90_delay)]:
            assert v in values
            assert sum(x < v for x in values) <= (p + 0.01) * n
            assert sum(x <= v for x in values) >= (p - 0.01) * n


def test_group_without_ids_estimates_zero(spark):
    import datetime as dt

    lines = spark.createDataFrame([(None, dt.date(2024, 1, 5)), (1, None), (None, None)],
                                  "order_id long, order_date date")
    extract = spark.createDataFrame([("A", None), ("A", None), ("B", 7)], "market string, customer_id long")
    months = {r.month: r.est_orders for r in approx_monthly_distinct_orders(lines).collect()}
    markets = {r.market: r.est_customers for r in approx_distinct_customers_by_market(extract).collect()}
    assert months == {dt.date(2024, 1, 1): 0.0, None: 1.0} and markets == {"A": 0.0, "B": 1.0}
