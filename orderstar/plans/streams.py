"""Streaming jobs over the delta files and event files of a source folder.

Each job keeps its output and its progress in folders of its own per source,
under the session's warehouse. Running it again picks up the files landed
since, and neither repeats nor loses rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderstar.session import warehouse_root
from orderstar.sources.extract import read_source
from orderstar.sources.tables import TableStore
from orderstar.streaming.deltas import delivery_status_by_day_stream, ingest_deltas_stream, monthly_sales_stream
from orderstar.streaming.events import click_purchases_stream, user_sessions_stream


def _folders(spark: SparkSession, name: str, source_dir: str) -> tuple[str, str]:
    source = hashlib.sha256(source_dir.rstrip("/").encode()).hexdigest()[:16]
    base = f"{warehouse_root(spark)}/streams/{name}-{source}"
    return f"{base}/data", f"{base}/checkpoint"


def _source(source_dir: str) -> str:
    """Landed delta files of the folder: the delta table and any file landed beside it."""
    return f"{source_dir.rstrip('/')}/extract_deltas*.parquet"


def run_stream_deltas_to_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append newly landed rows to the table stg_deltas."""
    sink, checkpoint = _folders(spark, "delta_staging", source_dir)
    ingest_deltas_stream(spark, _source(source_dir), sink, checkpoint)
    return TableStore(spark).register("stg_deltas", sink)


def run_stream_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    sink, checkpoint = _folders(spark, "monthly_sales", source_dir)
    return monthly_sales_stream(spark, _source(source_dir), sink, checkpoint)


def run_stream_delivery_status_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    sink, checkpoint = _folders(spark, "delivery_status_by_day", source_dir)
    return delivery_status_by_day_stream(spark, _source(source_dir), sink, checkpoint)


def _events(spark: SparkSession, source_dir: str) -> tuple[str, StructType]:
    """Landed event files of the folder, and their columns."""
    return f"{source_dir.rstrip('/')}/events*.parquet", read_source(spark, source_dir, "events").schema


def run_stream_user_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    return user_sessions_stream(spark, *_events(spark, source_dir), *_folders(spark, "user_sessions", source_dir))


def run_stream_click_purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return click_purchases_stream(spark, *_events(spark, source_dir), *_folders(spark, "click_purchases", source_dir))
