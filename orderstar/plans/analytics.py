"""Sales, customer, regional, product and shipping reports over the star.

Reports are defined over the fact table joined to its dimensions. Money is
added exactly as decimals and returned as the nearest double (see
:mod:`orderstar.functions.money`). Where a report joins the fact to a large
dimension, it first aggregates the fact to one row per dimension key, so
the join sees one row per key instead of one per line, and both sides
arrive partitioned by that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.functions.dates import month_start, order_calendar_date
from orderstar.functions.formatting import count_label, money_label
from orderstar.functions.money import MONEY_PRECISION, MONEY_SCALE, exact_sum, to_double
from orderstar.functions.ordering import sort_spec
from orderstar.operators.lookup import broadcast_if_small
from orderstar.plans.warehouse import build_dim_category, build_dim_customer, build_dim_product, fact_lines
from orderstar.session import ensure_checkpoint_dir
from orderstar.sources.extract import read_extract

_DEC = f"decimal({MONEY_PRECISION},{MONEY_SCALE})"


def _dsum(c: str) -> F.Column:
    """Sum of already exact decimal partial sums."""
    return F.sum(F.col(c)).cast(_DEC)


def _with_region(lines: DataFrame) -> DataFrame:
    """Lines that match a region dimension row: both key parts non-NULL."""
    return lines.where(F.col("market").isNotNull() & F.col("region").isNotNull())


def _with_shipping(lines: DataFrame) -> DataFrame:
    """Lines that match a shipping dimension row: both key parts non-NULL."""
    return lines.where(F.col("shipping_mode").isNotNull() & F.col("delivery_status").isNotNull())


# Dashboard views ---------------------------------------------------------------------


def sales_summary(lines: DataFrame) -> DataFrame:
    """Per order month: sales, profit, quantity and distinct orders; NULL month last."""
    return (
        lines.groupBy(month_start("order_date").alias("month"))
        .agg(
            to_double(exact_sum("sales")).alias("total_sales"),
            to_double(exact_sum("profit")).alias("total_profit"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.count_distinct("order_id").alias("total_orders"),
        )
        .orderBy(*sort_spec([("month", "asc")]))
    )


def customer_analysis(lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per customer segment: buying customers, revenue and profit; highest revenue first."""
    per_customer = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(exact_sum("sales").alias("_rev"), exact_sum("profit").alias("_prof"))
    )
    return (
        per_customer.join(dim_customer.select("customer_id", "segment"), "customer_id")
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            to_double(_dsum("_rev")).alias("revenue"),
            to_double(_dsum("_prof")).alias("profit"),
        )
        .orderBy(*sort_spec([("revenue", "desc"), ("segment", "asc")]))
    )


def region_performance(lines: DataFrame) -> DataFrame:
    """Per (market, region): revenue, profit, distinct orders; highest revenue first."""
    return (
        _with_region(lines)
        .groupBy("market", "region")
        .agg(
            to_double(exact_sum("sales")).alias("revenue"),
            to_double(exact_sum("profit")).alias("profit"),
            F.count_distinct("order_id").alias("orders"),
        )
        .orderBy(*sort_spec([("revenue", "desc"), ("market", "asc"), ("region", "asc")]))
    )


def shipping_performance(lines: DataFrame) -> DataFrame:
    """Per shipping mode: distinct orders, lines, late lines, late rate, revenue."""
    return (
        _with_shipping(lines)
        .groupBy("shipping_mode")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("order_lines"),
            F.sum("late_delivery_risk").cast("bigint").alias("late_lines"),
            to_double(exact_sum("sales")).alias("revenue"),
        )
        .select(
            "shipping_mode", "orders", "order_lines", "late_lines",
            (F.col("late_lines") / F.col("order_lines")).alias("late_rate"), "revenue",
        )
        .orderBy(*sort_spec([("revenue", "desc"), ("shipping_mode", "asc")]))
    )


def kpi_totals(summary: DataFrame) -> DataFrame:
    """Headline totals added up from the monthly summary; 0 when it is empty.

    Monthly totals are added as decimals, so the result does not depend on
    the order in which months are added. An order whose lines fall in two
    months counts in both.
    """
    return summary.agg(
        to_double(F.coalesce(F.sum(F.col("total_sales").cast(_DEC)), F.lit(0).cast(_DEC))).alias("total_sales"),
        to_double(F.coalesce(F.sum(F.col("total_profit").cast(_DEC)), F.lit(0).cast(_DEC))).alias("total_profit"),
        F.coalesce(F.sum("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
    )


def monthly_revenue_trend(summary: DataFrame) -> DataFrame:
    return summary.select("month", "total_sales").orderBy(*sort_spec([("month", "asc")]))


def segment_revenue(analysis: DataFrame) -> DataFrame:
    return analysis.select("segment", "revenue").orderBy(*sort_spec([("revenue", "desc"), ("segment", "asc")]))


def top_regions(performance: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue (market, region) rows, shown by region name."""
    return (
        performance.orderBy(*sort_spec([("revenue", "desc"), ("market", "asc"), ("region", "asc")]))
        .limit(k)
        .select("region", "revenue")
    )


def kpi_labels(totals: DataFrame) -> DataFrame:
    return totals.select(
        money_label("total_sales").alias("sales_label"),
        money_label("total_profit").alias("profit_label"),
        count_label("total_orders").alias("orders_label"),
    )


# Further reports -----------------------------------------------------------------------


def monthly_region_revenue(lines: DataFrame) -> DataFrame:
    """Per (month, market, region): revenue, profit and distinct orders."""
    return (
        _with_region(lines)
        .groupBy(month_start("order_date").alias("month"), "market", "region")
        .agg(
            to_double(exact_sum("sales")).alias("revenue"),
            to_double(exact_sum("profit")).alias("profit"),
            F.count_distinct("order_id").alias("orders"),
        )
        .orderBy(*sort_spec([("month", "asc"), ("market", "asc"), ("region", "asc")]))
    )


# Reports within the report of subtotals, and what each groups by.
SUBTOTALS = {
    "total": [],
    "market": ["market"],
    "region": ["market", "region"],
    "month": ["month"],
    "market_month": ["market", "month"],
    "region_month": ["market", "region", "month"],
}


def sales_with_subtotals(lines: DataFrame) -> DataFrame:
    """Revenue, profit and distinct orders at each level of SUBTOTALS, in one pass.

    Columns that a level does not group by are NULL. At the levels with months,
    a NULL month stands for lines without a readable date.
    """
    # An order has few lines, but adding them up first leaves one row per order and group to repeat for each level.
    per_order = _with_region(lines).groupBy("market", "region", month_start("order_date").alias("month"), "order_id").agg(
        exact_sum("sales").alias("sales"), exact_sum("profit").alias("profit"))
    keys = ["market", "region", "month"]
    grouped = per_order.groupingSets([[F.col(c) for c in level] for level in SUBTOTALS.values()], *keys).agg(
        F.grouping_id().alias("left_out"), to_double(F.sum("sales")).alias("revenue"), to_double(F.sum("profit")).alias("profit"),
        F.count_distinct("order_id").alias("orders"))
    level = F.coalesce(*(
        F.when(F.col("left_out") == sum(4 >> k for k, c in enumerate(keys) if c not in columns), name) for name, columns in SUBTOTALS.items()))
    return grouped.select(level.alias("level"), *keys, "revenue", "profit", "orders")


def monthly_shipping_late_rate(lines: DataFrame) -> DataFrame:
    """Per (month, shipping mode): lines, late lines and late rate."""
    return (
        _with_shipping(lines)
        .groupBy(month_start("order_date").alias("month"), "shipping_mode")
        .agg(F.count(F.lit(1)).alias("order_lines"), F.sum("late_delivery_risk").cast("bigint").alias("late_lines"))
        .withColumn("late_rate", F.col("late_lines") / F.col("order_lines"))
        .orderBy(*sort_spec([("month", "asc"), ("shipping_mode", "asc")]))
    )


def quarterly_sales(lines: DataFrame) -> DataFrame:
    """Per calendar (year, quarter) of the order date: sales, profit, quantity, orders."""
    dated = lines.where(F.col("order_date").isNotNull())
    return (
        dated.groupBy(F.year("order_date").alias("year"), F.quarter("order_date").alias("quarter"))
        .agg(
            to_double(exact_sum("sales")).alias("total_sales"),
            to_double(exact_sum("profit")).alias("total_profit"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.count_distinct("order_id").alias("orders"),
        )
        .orderBy("year", "quarter")
    )


def category_performance(lines: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Per line category: name, department, revenue, profit, quantity, lines."""
    per_category = (
        lines.where(F.col("category_id").isNotNull())
        .groupBy("category_id")
        .agg(
            exact_sum("sales").alias("_rev"),
            exact_sum("profit").alias("_prof"),
            F.sum("quantity").cast("bigint").alias("quantity"),
            F.count(F.lit(1)).alias("order_lines"),
        )
    )
    return (
        per_category.join(dim_category.select("category_id", "category_name", "department_name"), "category_id")
        .select(
            "category_id", "category_name", "department_name",
            to_double("_rev").alias("revenue"), to_double("_prof").alias("profit"),
            "quantity", "order_lines",
        )
        .orderBy(*sort_spec([("revenue", "desc"), ("category_id", "asc")]))
    )


def department_performance(lines: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Per (department_id, department_name) of the matched categories."""
    ensure_checkpoint_dir(lines.sparkSession)
    departments = dim_category.select("category_id", "department_id", "department_name")
    per_order = (
        lines.where(F.col("category_id").isNotNull())
        .groupBy("category_id", "order_id")
        .agg(exact_sum("sales").alias("_rev"), exact_sum("profit").alias("_prof"), F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_order.join(broadcast_if_small(departments.checkpoint(eager=True)), "category_id")
        .groupBy("department_id", "department_name")
        .agg(
            to_double(_dsum("_rev")).alias("revenue"),
            to_double(_dsum("_prof")).alias("profit"),
            F.count_distinct("order_id").alias("orders"),
            F.sum("_n").cast("bigint").alias("order_lines"),
        )
        .orderBy(*sort_spec([("revenue", "desc"), ("department_id", "asc"), ("department_name", "asc")]))
    )


def _per_product(lines: DataFrame) -> DataFrame:
    return (
        lines.where(F.col("product_card_id").isNotNull())
        .groupBy(F.col("product_card_id").alias("product_id"))
        .agg(
            exact_sum("sales").alias("_rev"),
            exact_sum("profit").alias("_prof"),
            F.sum("quantity").cast("bigint").alias("quantity"),
            F.count_distinct("order_id").alias("orders"),
        )
    )


def product_performance(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per product: name, category, revenue, profit, quantity, distinct orders."""
    return (
        _per_product(lines)
        .join(dim_product.select("product_id", "product_name", "category_id"), "product_id")
        .select(
            "product_id", "product_name", "category_id",
            to_double("_rev").alias("revenue"), to_double("_prof").alias("profit"),
            "quantity", "orders",
        )
        .orderBy(*sort_spec([("revenue", "desc"), ("product_id", "asc")]))
    )


def _ranked(df: DataFrame, order: list[tuple[str, str]], k: int) -> DataFrame:
    """First ``k`` rows by ``order`` with their position as ``rank``.

    The sort and limit run as one top-k operator; numbering the at most
    ``k`` survivors in a single task is bounded by ``k``.
    """
    top = df.orderBy(*sort_spec(order)).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*sort_spec(order))))


def top_products_by_revenue(performance: DataFrame, k: int = 10) -> DataFrame:
    ranked = _ranked(performance, [("revenue", "desc_nulls_last"), ("product_id", "asc")], k)
    return ranked.select("rank", "product_id", "product_name", "revenue").orderBy("rank")


def top_customers_by_revenue(lines: DataFrame, dim_customer: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue, with names and order counts."""
    per_customer = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(to_double(exact_sum("sales")).alias("revenue"), F.count_distinct("order_id").alias("orders"))
    )
    ranked = _ranked(per_customer, [("revenue", "desc_nulls_last"), ("customer_id", "asc")], k)
    names = dim_customer.select("customer_id", "first_name", "last_name")
    return (
        F.broadcast(ranked).join(names, "customer_id", "left")
        .select("rank", "customer_id", "first_name", "last_name", "revenue", "orders")
        .orderBy("rank")
    )


def top_products_per_category(lines: DataFrame, dim_product: DataFrame, k: int = 3) -> DataFrame:
    """Within each product category (of the product dimension), the ``k`` top products."""
    per_product = (
        _per_product(lines)
        .join(dim_product.select("product_id", "category_id"), "product_id")
        .select("category_id", "product_id", to_double("_rev").alias("revenue"))
    )
    w = Window.partitionBy("category_id").orderBy(*sort_spec([("revenue", "desc_nulls_last"), ("product_id", "asc")]))
    return (
        per_product.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category_id", "rank", "product_id", "revenue")
        .orderBy(*sort_spec([("category_id", "asc"), ("rank", "asc")]))
    )


def market_segment_revenue(lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per (market, segment): revenue, profit and buying customers."""
    per_customer_market = (
        _with_region(lines)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "market")
        .agg(exact_sum("sales").alias("_rev"), exact_sum("profit").alias("_prof"))
    )
    return (
        per_customer_market.join(dim_customer.select("customer_id", "segment"), "customer_id")
        .groupBy("market", "segment")
        .agg(
            to_double(_dsum("_rev")).alias("revenue"),
            to_double(_dsum("_prof")).alias("profit"),
            F.count(F.lit(1)).alias("customers"),
        )
        .orderBy(*sort_spec([("market", "asc"), ("segment", "asc")]))
    )


def delivery_status_breakdown(lines: DataFrame) -> DataFrame:
    """Per shipping mode, its lines per delivery status and their share of the mode."""
    counts = _with_shipping(lines).groupBy("shipping_mode", "delivery_status").agg(F.count(F.lit(1)).alias("order_lines"))
    per_mode = Window.partitionBy("shipping_mode")
    return (
        counts.withColumn("share", F.col("order_lines") / F.sum("order_lines").over(per_mode))
        .orderBy(*sort_spec([("shipping_mode", "asc"), ("delivery_status", "asc")]))
    )


def shipping_delay_by_mode(staging: DataFrame) -> DataFrame:
    """Per shipping mode: mean scheduled, actual and excess days, and the late share."""
    real, sched = F.col("days_for_shipping_real"), F.col("days_for_shipment_scheduled")
    known = staging.where(F.col("shipping_mode").isNotNull() & real.isNotNull() & sched.isNotNull())
    return (
        known.groupBy("shipping_mode")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg(sched).alias("avg_scheduled_days"),
            F.avg(real).alias("avg_actual_days"),
            F.avg(real.cast("bigint") - sched.cast("bigint")).alias("avg_delay_days"),
            F.avg(F.when(real > sched, 1.0).otherwise(0.0)).alias("late_share"),
        )
        .orderBy(*sort_spec([("shipping_mode", "asc")]))
    )


def late_delivery_by_region(lines: DataFrame) -> DataFrame:
    """Per (market, region): lines, late lines and late rate."""
    return (
        _with_region(lines)
        .groupBy("market", "region")
        .agg(F.count(F.lit(1)).alias("order_lines"), F.sum("late_delivery_risk").cast("bigint").alias("late_lines"))
        .withColumn("late_rate", F.col("late_lines") / F.col("order_lines"))
        .orderBy(*sort_spec([("late_rate", "desc"), ("market", "asc"), ("region", "asc")]))
    )


def order_totals(lines: DataFrame) -> DataFrame:
    """One row per order: lines, quantity, sales, profit and earliest order date."""
    return (
        lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("quantity").cast("bigint").alias("quantity"),
            to_double(exact_sum("sales")).alias("sales"),
            to_double(exact_sum("profit")).alias("profit"),
            F.min("order_date").alias("order_date"),
        )
    )


def customer_order_history(lines: DataFrame) -> DataFrame:
    """Per customer: distinct orders, lines, revenue, first and last order dates."""
    return (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            to_double(exact_sum("sales")).alias("revenue"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def shipping_mode_monthly_delay(staging: DataFrame) -> DataFrame:
    """Per (order month, shipping mode): lines, mean excess shipping days and late share.

    Lines need a shipping mode and both day counts; an unparseable order
    date puts the line in the NULL month. Shows whether delivery delays of a
    mode grow or shrink over time.
    """
    real, sched = F.col("days_for_shipping_real"), F.col("days_for_shipment_scheduled")
    known = staging.where(F.col("shipping_mode").isNotNull() & real.isNotNull() & sched.isNotNull())
    return (
        known.groupBy(month_start(order_calendar_date("order_date")).alias("month"), "shipping_mode")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.avg(real.cast("bigint") - sched.cast("bigint")).alias("avg_delay_days"),
            F.avg(F.when(real > sched, 1.0).otherwise(0.0)).alias("late_share"),
        )
        .orderBy(*sort_spec([("month", "asc"), ("shipping_mode", "asc")]))
    )


def customer_repeat_rate(lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Per customer segment: buying customers, those ordering in two or more months, and their share.

    Each customer is first reduced to its number of distinct order months,
    so the join to the customer dimension sees one row per customer.
    """
    per_customer = (
        lines.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count_distinct(month_start("order_date")).alias("_months"))
    )
    return (
        per_customer.join(dim_customer.select("customer_id", "segment"), "customer_id")
        .groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.count(F.when(F.col("_months") >= 2, F.lit(1))).alias("repeat_customers"),
        )
        .withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))
        .orderBy(*sort_spec([("segment", "asc")]))
    )


# Jobs over a folder of source tables ---------------------------------------------------


def _lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_lines(read_extract(spark, source_dir))


def run_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_summary(_lines(spark, source_dir))


def run_customer_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    staging = read_extract(spark, source_dir)
    return customer_analysis(fact_lines(staging), build_dim_customer(staging))


def run_region_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return region_performance(_lines(spark, source_dir))


def run_shipping_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipping_performance(_lines(spark, source_dir))


def run_kpi_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpi_totals(run_sales_summary(spark, source_dir))


def run_monthly_revenue_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_revenue_trend(run_sales_summary(spark, source_dir))


def run_segment_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return segment_revenue(run_customer_analysis(spark, source_dir))


def run_top_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_regions(run_region_performance(spark, source_dir))


def run_kpi_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    return kpi_labels(run_kpi_totals(spark, source_dir))


def run_monthly_region_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_region_revenue(_lines(spark, source_dir))


def run_sales_with_subtotals(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_with_subtotals(_lines(spark, source_dir))


def run_monthly_shipping_late_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_shipping_late_rate(_lines(spark, source_dir))


def run_quarterly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return quarterly_sales(_lines(spark, source_dir))


def run_category_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    staging = read_extract(spark, source_dir)
    return category_performance(fact_lines(staging), build_dim_category(staging))


def run_department_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    staging = read_extract(spark, source_dir)
    return department_performance(fact_lines(staging), build_dim_category(staging))


def run_product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    staging = read_extract(spark, source_dir)
    return product_performance(fact_lines(staging), build_dim_product(staging))


def run_top_products_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_products_by_revenue(run_product_performance(spark, source_dir))


def run_top_customers_by_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    staging = read_extract(spark, source_dir)
    return top_customers_by_revenue(fact_lines(staging), build_dim_customer(staging))


def run_top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    staging = read_extract(spark, source_dir)
    return top_products_per_category(fact_lines(staging), build_dim_product(staging))


def run_market_segment_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    staging = read_extract(spark, source_dir)
    return market_segment_revenue(fact_lines(staging), build_dim_customer(staging))


def run_delivery_status_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_status_breakdown(_lines(spark, source_dir))


def run_shipping_delay_by_mode(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipping_delay_by_mode(read_extract(spark, source_dir))


def run_late_delivery_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_delivery_by_region(_lines(spark, source_dir))


def run_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_totals(_lines(spark, source_dir))


def run_customer_order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_order_history(_lines(spark, source_dir))


def run_shipping_mode_monthly_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipping_mode_monthly_delay(read_extract(spark, source_dir))


def run_customer_repeat_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    staging = read_extract(spark, source_dir)
    return customer_repeat_rate(fact_lines(staging), build_dim_customer(staging))
