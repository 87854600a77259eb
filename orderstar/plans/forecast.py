"""Monthly demand of each product, forecast for three months, with a backtest on the last three known ones.

A forecast is the product's current level times the factor of its calendar
month. The level is a mean of the known months in which recent ones weigh more,
each freed of its season. The factor of a calendar month leans on what all
products do in that month, as long as the product itself has few years to tell.
All products are computed together, by grouped sums over products and months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.functions.dates import month_start, order_calendar_date
from orderstar.sources.extract import read_extract

#: Months to forecast, and known months to test the forecast on.
HORIZON = 3
#: After this many months, a month counts half as much for the level.
HALF_LIFE = 12.0
#: Months without an order before a product's first one that count too. Otherwise one early order would pass for steady demand.
QUIET_MONTHS = 12
#: The season of all products counts as much as this many years of the product's own.
COMMON_YEARS = 2.0


def monthly_demand(extract: DataFrame) -> DataFrame:
    """(product_id, at, quantity): the ordered quantity per product and month; ``at`` numbers the months since year 0."""
    ordered = month_start(order_calendar_date("order_date"))
    lines = extract.select(F.col("product_card_id").alias("product_id"), ordered.alias("month"), "order_item_quantity")
    lines = lines.where("product_id IS NOT NULL AND month IS NOT NULL")
    at = F.year("month") * 12 + F.month("month") - 1
    return lines.groupBy("product_id", at.alias("at")).agg(F.coalesce(F.sum("order_item_quantity"), F.lit(0)).alias("quantity"))


def seasonal_forecast(demand: DataFrame, last: int) -> DataFrame:
    """(product_id, at, forecast) for the HORIZON months after month ``last``, learned from the months up to it.

    A product's months count from its first order on. Products without an
    order up to ``last`` are left out.
    """
    known = demand.where(F.col("at") <= last)
    start = known.agg(F.min("at")).first()[0] or 0
    months = known.groupBy("product_id").agg(F.min("at").alias("first")).select(
        "product_id", F.explode(F.sequence(F.greatest(F.col("first") - QUIET_MONTHS, F.lit(start)), F.lit(last))).alias("at"))
    product = Window.partitionBy("product_id")
    history = (
        months.join(known, ["product_id", "at"], "left").fillna(0, ["quantity"])
        .withColumn("season", F.col("at") % 12)
        .withColumn("mean", F.greatest(F.avg("quantity").over(product), F.lit(0.0)))
    )
    # What products sell in a calendar month, as a multiple of their mean months.
    common = history.groupBy("season").agg(
        F.greatest(F.coalesce(F.try_divide(F.sum("quantity"), F.sum("mean")), F.lit(1.0)), F.lit(0.0)).alias("common"))
    own = history.groupBy("product_id", "season").agg(F.sum("quantity").alias("sold"), F.count("*").alias("years"))
    wanted = known.select("product_id").distinct().select("product_id", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("season"))
    means = history.groupBy("product_id").agg(F.first("mean").alias("mean"))
    factor = F.try_divide(F.col("sold") + COMMON_YEARS * F.col("common") * F.col("mean"), (F.col("years") + COMMON_YEARS) * F.col("mean"))
    factors = (
        wanted.join(means, "product_id").join(F.broadcast(common), "season", "left").join(own, ["product_id", "season"], "left")
        .fillna({"common": 1.0, "sold": 0, "years": 0})
        .select("product_id", "season", F.greatest(F.coalesce(factor, "common"), F.lit(0.0)).alias("factor"))
    )
    weight = F.pow(F.lit(0.5), (last - F.col("at")) / HALF_LIFE)
    levels = history.join(factors, ["product_id", "season"]).groupBy("product_id").agg(
        F.try_divide(F.sum(weight * F.col("quantity")), F.sum(weight * F.col("factor"))).alias("level"))
    coming = levels.select("product_id", "level", F.explode(F.sequence(F.lit(last + 1), F.lit(last + HORIZON))).alias("at"))
    forecast = F.greatest(F.coalesce(F.col("level") * F.col("factor"), F.lit(0.0)), F.lit(0.0))
    return coming.withColumn("season", F.col("at") % 12).join(factors, ["product_id", "season"]).select("product_id", "at", forecast.alias("forecast"))


def product_demand_forecast(extract: DataFrame) -> DataFrame:
    """Per product six months: the last three with an order, and the three after them.

    ``actual_quantity`` is the demand, NULL for months to come. The forecast of
    known months is learned only from the months before all three of them.
    """
    demand = monthly_demand(extract)
    last = demand.agg(F.max("at")).first()[0]
    if last is None:
        last = 0
    ahead = seasonal_forecast(demand, last - HORIZON).union(seasonal_forecast(demand, last))
    months = demand.select("product_id").distinct().select(
        "product_id", F.explode(F.sequence(F.lit(last - HORIZON + 1), F.lit(last + HORIZON))).alias("at"))
    rows = months.join(demand, ["product_id", "at"], "left").join(ahead, ["product_id", "at"], "left")
    return rows.select(
        "product_id",
        F.make_date(F.floor(F.col("at") / 12).cast("int"), (F.col("at") % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        F.when(F.col("at") <= last, F.coalesce("quantity", F.lit(0))).alias("actual_quantity"),
        F.coalesce("forecast", F.lit(0.0)).alias("forecast_quantity"),
    )


def run_product_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_demand_forecast(read_extract(spark, source_dir))
