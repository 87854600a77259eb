"""Streams over user events: visits, and clicks that lead to purchases.

Both queries keep their state and progress in a checkpoint folder and append
to a Parquet table exactly once, so they can stop at any time and go on later.
Rows may arrive in any order within ``late_days`` of the latest time seen.
State that no such row can change any more is dropped from memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderstar.functions.dates import wall_clock, wall_clock_micros

LATE_DAYS = 31


def read_event_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Events that land under ``source``, with ``at``, their time as if the clock showed UTC."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    events = reader.parquet(source).where("user_id IS NOT NULL AND ts IS NOT NULL")
    return events.withColumn("at", F.timestamp_micros(wall_clock_micros("ts")))


def _append(rows: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Appends what is available to ``sink``, then stops; returns all rows appended so far."""
    query = (
        rows.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
        .outputMode("append").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return rows.sparkSession.read.schema(rows.schema).parquet(sink)


def user_sessions_stream(
    spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
    gap_minutes: int = 30, late_days: int = LATE_DAYS, files_per_batch: int | None = None,
) -> DataFrame:
    """(user_id, session_start, session_end, events) of every visit: events less than ``gap_minutes`` apart.

    Finished visits come from the sink, those that may still grow from the
    state of the stream.
    """
    events = read_event_stream(spark, source, schema, files_per_batch).withWatermark("at", f"{late_days} days")
    # Session windows also join events that lie exactly one gap apart.
    visit = F.session_window("at", f"{gap_minutes * 60_000_000 - 1} microseconds")
    finished = _append(
        events.groupBy("user_id", visit).agg(F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("events"))
        .select("user_id", "first", "last", "events"),
        sink, checkpoint,
    )
    still_open = spark.read.format("statestore").load(checkpoint).select(
        "value.user_id", F.col("value.min").alias("first"), F.col("value.max").alias("last"), F.col("value.count").alias("events"))
    ends = [wall_clock(F.unix_micros(c)).alias(name) for c, name in (("first", "session_start"), ("last", "session_end"))]
    return finished.union(still_open).select("user_id", *ends, "events")


def click_purchases_stream(
    spark: SparkSession, source: str, schema: StructType, sink: str, checkpoint: str,
    within_minutes: int = 60, late_days: int = LATE_DAYS, files_per_batch: int | None = None,
) -> DataFrame:
    """Every click with every later purchase of the same user within ``within_minutes``."""
    span = within_minutes * 60_000_000

    def side(kind: str, columns: dict[str, str]) -> DataFrame:
        events = read_event_stream(spark, source, schema, files_per_batch).where(F.col("event_type") == kind)
        slice_ = F.floor(F.unix_micros("at") / span)
        # Purchases look for clicks in their own slice of time, so clicks go to the next slice too. This spreads busy users.
        slices = F.explode(F.array(slice_, slice_ + 1) if kind == "click" else F.array(slice_)).alias("slice")
        named = [F.col(c).alias(name) for c, name in columns.items()]
        return events.select(F.col("user_id").alias(f"{kind}_user"), F.col("at").alias(f"{kind}_at"), *named, slices).withWatermark(f"{kind}_at", f"{late_days} days")

    clicks = side("click", {"event_id": "click_id", "ts": "click_ts"}).withColumnRenamed("slice", "click_slice")
    purchases = side("purchase", {"event_id": "purchase_id", "ts": "purchase_ts", "value": "purchase_value"})
    matches = F.expr(f"""
        click_user = purchase_user AND click_slice = slice
        AND purchase_at > click_at AND purchase_at <= click_at + INTERVAL {within_minutes} MINUTES""")
    pairs = clicks.join(purchases, matches).select(
        F.col("click_user").alias("user_id"), "click_id", "click_ts", "purchase_id", "purchase_ts", "purchase_value")
    return _append(pairs, sink, checkpoint)
