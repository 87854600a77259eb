"""Approximate reports: cheap distinct counts and quantiles at scale.

Exact distinct counts shuffle every distinct value; these reports keep a
fixed-size sketch per group instead (Apache DataSketches HLL sketches for
distinct counts, Greenwald-Khanna summaries for quantiles), merged map-side
before the shuffle, so their cost does not grow with the number of distinct
values. The HLL sketches are compact binaries that can also be stored and
merged later (``hll_union_agg``), e.g. to roll daily sketches up to months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.dates import month_start
from orderstar.functions.ordering import sort_spec
from orderstar.plans.warehouse import fact_lines
from orderstar.sources.extract import read_extract

# Log2 of the number of HLL buckets. 2^14 buckets give a relative standard
# error of about 0.8%, so a 5% bound is more than six standard errors.
HLL_LG_K = 14
# Accuracy of the quantile summaries: rank error at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _estimate(c: str, lg_k: int) -> F.Column:
    """Estimated number of distinct non-NULL values of ``c``; 0 when there are none."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_monthly_distinct_orders(lines: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct orders per order month (NULL month included)."""
    return (
        lines.groupBy(month_start("order_date").alias("month"))
        .agg(_estimate("order_id", lg_k).alias("est_orders"))
        .orderBy(*sort_spec([("month", "asc")]))
    )


def approx_distinct_customers_by_market(extract: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct buying customers per market (NULL market a group)."""
    return (
        extract.groupBy("market")
        .agg(_estimate("customer_id", lg_k).alias("est_customers"))
        .orderBy(*sort_spec([("market", "asc")]))
    )


def approx_delay_quantiles(extract: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per shipping mode: exact line count and approximate median and 90th percentile delay.

    The quantiles are delay values that occur in the data.
    """
    real, sched = F.col("days_for_shipping_real"), F.col("days_for_shipment_scheduled")
    known = extract.where(F.col("shipping_mode").isNotNull() & real.isNotNull() & sched.isNotNull())
    delay = (real - sched).alias("delay")
    q = F.percentile_approx("delay", [0.5, 0.9], accuracy)
    return (
        known.select("shipping_mode", delay)
        .groupBy("shipping_mode")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
        .select("shipping_mode", "lines", F.col("_q")[0].cast("int").alias("median_delay"),
                F.col("_q")[1].cast("int").alias("p90_delay"))
        .orderBy(*sort_spec([("shipping_mode", "asc")]))
    )


def run_approx_monthly_distinct_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_monthly_distinct_orders(fact_lines(read_extract(spark, source_dir)))


def run_approx_distinct_customers_by_market(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_customers_by_market(read_extract(spark, source_dir))


def run_approx_delay_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_delay_quantiles(read_extract(spark, source_dir))
