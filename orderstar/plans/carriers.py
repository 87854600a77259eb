"""How often carriers break the delivery day promised to the customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.functions.dates import order_calendar_date
from orderstar.sources.extract import read_extract, read_source


def arrivals(extract: DataFrame) -> DataFrame:
    """(order_id, arrived): the day on which the last line of each order arrives. Cancelled lines never do."""
    arrived = F.date_add(order_calendar_date("order_date"), F.col("days_for_shipping_real"))
    lines = extract.where("order_id IS NOT NULL AND NOT delivery_status <=> 'Cancelled'").select("order_id", arrived.alias("arrived"))
    return lines.where("arrived IS NOT NULL").groupBy("order_id").agg(F.max("arrived").alias("arrived"))


def carrier_promise_scorecard(extract: DataFrame, dispatch: DataFrame) -> DataFrame:
    """Per carrier its orders and broken promises, and how many would be broken at the rate of the warehouses it serves.

    A ratio above 1 means that the carrier is late more often than others from the same warehouses.
    """
    planned = dispatch.where("promised_date IS NOT NULL").select(
        "order_id", F.upper(F.trim("carrier")).alias("carrier"), "warehouse", "promised_date")
    broken = F.count_if(F.col("arrived") > F.col("promised_date"))
    served = planned.join(arrivals(extract), "order_id").groupBy("carrier", "warehouse").agg(
        F.count("*").alias("orders"), broken.alias("broken"))
    # One row per carrier and warehouse is left, so neither window grows with the orders.
    warehouse = Window.partitionBy("warehouse")
    share = F.sum("broken").over(warehouse) / F.sum("orders").over(warehouse)
    scores = served.withColumn("expected", F.col("orders") * share).groupBy("carrier").agg(
        F.sum("orders").alias("orders"), F.sum("broken").alias("broken_promises"), F.sum("expected").alias("expected_broken"))
    return scores.withColumn("ratio", F.try_divide("broken_promises", "expected_broken"))


def run_carrier_promise_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return carrier_promise_scorecard(read_extract(spark, source_dir), read_source(spark, source_dir, "order_dispatch"))
