"""How far users get from a view to a click to a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.functions.dates import wall_clock_micros
from orderstar.sources.extract import read_source


def purchase_funnel(events: DataFrame, within_hours: int = 24) -> DataFrame:
    """Per user the furthest step passed (0 to 3), and the shortest time from a view to a purchase in seconds.

    A click must follow a view, and a purchase such a click, both within
    ``within_hours`` of the view. Events at the same time do not follow each
    other. Events of a user are ordered in slices of that length, each with the
    slice before it, so even a user with most of all events is spread over
    many tasks.
    """
    limit = within_hours * 3_600_000_000
    rows = events.where("user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL")
    rows = rows.select("user_id", "event_type", wall_clock_micros("ts").alias("at")).withColumn("slice", F.floor(F.col("at") / limit))
    steps = rows.where(F.col("event_type").isin("view", "click", "purchase")).distinct()
    sliced = steps.select("user_id", "event_type", "at", F.col("slice").alias("own"), F.explode(F.array("slice", F.col("slice") + 1)).alias("slice"))
    earlier = Window.partitionBy("user_id", "slice").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    # The latest view before a click, and the latest such view of all clicks before a purchase, leave the shortest times.
    viewed = sliced.withColumn("viewed", F.max(F.when(F.col("event_type") == "view", F.col("at"))).over(earlier))
    led = viewed.withColumn("led", F.max(F.when(F.col("event_type") == "click", F.col("viewed"))).over(earlier))
    start = F.when(F.col("event_type") == "click", F.col("viewed")).when(F.col("event_type") == "purchase", F.col("led"))
    passed = F.col("at") - start
    step = (
        F.when((F.col("event_type") == "purchase") & (passed <= limit), 3)
        .when((F.col("event_type") == "click") & (passed <= limit), 2)
        .when(F.col("event_type") == "view", 1)
    )
    reached = led.where("slice = own").withColumn("step", step).groupBy("user_id").agg(
        F.max("step").alias("step"), F.min(F.when(F.col("step") == 3, passed)).alias("micros"))
    users = rows.select("user_id").distinct().join(reached, "user_id", "left")
    return users.select("user_id", F.coalesce("step", F.lit(0)).alias("furthest_step"), (F.col("micros") / 1_000_000).alias("fastest_seconds"))


def run_purchase_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchase_funnel(read_source(spark, source_dir, "events"))
