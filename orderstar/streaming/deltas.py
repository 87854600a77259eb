"""Streaming ingestion and rollups of landed delta rows.

Delta files land in a folder; each query reads it as a stream. Repeated
landings of one line (equal file_name and line_no) are identical, so each
query drops them with streaming deduplication on that key. The dedup and
aggregation state lives in the query's checkpoint folder together with the
progress log, so a query stopped at any point and restarted from the same
checkpoint neither loses nor repeats rows.

No watermark is used: a line may land again long after its
first landing, in any order, and must still be recognised; the dedup state
therefore keeps every key seen. For very large streams, configure the
RocksDB state store (``spark.sql.streaming.stateStore.providerClass``) so
that state lives on local disk rather than in executor memory.

Rollups run in update mode: each batch appends the groups it changed,
tagged with the batch id, and the current totals are the latest row of each
group. A batch rewritten after a failure appends the same rows under the
same batch id, so reading the latest row per group stays exactly-once, and
no output file is ever overwritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.dates import month_start, order_calendar_date
from orderstar.functions.money import exact_sum, to_double
from orderstar.operators.dedup import latest_row_per_key
from orderstar.schema import DELTA_SCHEMA

DEDUP_KEY = ["file_name", "line_no"]


def read_delta_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Delta rows landing under ``source`` (a Parquet file, folder or glob) as a stream."""
    reader = spark.readStream.schema(DELTA_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def ingest_deltas_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None,
) -> DataFrame:
    """Append each landed row to the Parquet table at ``sink`` once per (file_name, line_no).

    Processes everything available, then stops; call again with the same
    checkpoint to pick up newly landed files. Returns the sink table.
    """
    stream = read_delta_stream(spark, source, files_per_batch).dropDuplicates(DEDUP_KEY)
    query = (
        stream.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return spark.read.schema(DELTA_SCHEMA).parquet(sink)


def _batch_appender(sink: str):
    def write(batch: DataFrame, epoch: int) -> None:
        batch.withColumn("_batch", F.lit(epoch).cast("bigint")).write.mode("append").parquet(sink)
    return write


def current_totals(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The latest row of every group appended by a rollup stream."""
    rows = spark.read.parquet(sink)
    payload = [c for c in rows.columns if c not in keys and c != "_batch"]
    return latest_row_per_key(rows, keys, ["_batch"], payload).select(*keys, *payload)


def _rollup_stream(spark: SparkSession, rolled: DataFrame, keys: list[str], sink: str, checkpoint: str) -> DataFrame:
    query = (
        rolled.writeStream.outputMode("update")
        .foreachBatch(_batch_appender(sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return current_totals(spark, sink, keys)


def monthly_sales_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None,
) -> DataFrame:
    """Running landed lines and exact sales per order month, late rows included.

    Lines whose order date is missing or does not parse count in the NULL
    month. A restated line counts again; a repeated landing does not.
    """
    stream = read_delta_stream(spark, source, files_per_batch).dropDuplicates(DEDUP_KEY)
    rolled = (
        stream.groupBy(month_start(order_calendar_date("order_date")).alias("month"))
        .agg(F.count(F.lit(1)).alias("landed_lines"), exact_sum("sales").alias("_sales"))
        .select("month", "landed_lines", to_double("_sales").alias("sales"))
    )
    return _rollup_stream(spark, rolled, ["month"], sink, checkpoint)


def delivery_status_by_day_stream(
    spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None,
) -> DataFrame:
    """Running landed and late lines per (extract_date, delivery_status)."""
    stream = read_delta_stream(spark, source, files_per_batch).dropDuplicates(DEDUP_KEY)
    rolled = stream.groupBy("extract_date", "delivery_status").agg(
        F.count(F.lit(1)).alias("landed_lines"),
        F.sum("late_delivery_risk").cast("bigint").alias("late_lines"),
    )
    return _rollup_stream(spark, rolled, ["extract_date", "delivery_status"], sink, checkpoint)
