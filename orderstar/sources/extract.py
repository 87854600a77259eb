"""Readers for the Parquet tables the warehouse receives.

Each reader takes the folder that holds ``<table>.parquet`` and selects
columns by name, so Spark prunes the scan to what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderstar.schema import DELTA_FILE_COLUMNS, STAGING_NAMES


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def read_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wide order-line extract, with the 53 staging columns in order."""
    return read_source(spark, source_dir, "supply_extract").select(*STAGING_NAMES)


def read_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily delta rows: file columns followed by the 53 staging columns."""
    names = [n for n, _ in DELTA_FILE_COLUMNS] + STAGING_NAMES
    return read_source(spark, source_dir, "extract_deltas").select(*names)


def read_csv_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines of the CSV extract files: file_name, line_no, line bytes."""
    return read_source(spark, source_dir, "extract_csv_lines").select("file_name", "line_no", "line")


def read_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product master, one row per product version."""
    return read_source(spark, source_dir, "product_catalog")
