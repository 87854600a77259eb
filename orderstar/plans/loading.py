"""Loading the CSV extract files into staging, and reporting on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderstar.sources.csv_lines import header_audit, inferred_types, load_report, load_staging
from orderstar.sources.extract import read_csv_lines
from orderstar.sources.tables import TableStore


def run_load_staging(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse every extract file and store the records as stg_supply_chain."""
    return load_staging(read_csv_lines(spark, source_dir), TableStore(spark))


def run_schema_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column types supported by all records of all extract files."""
    return inferred_types(read_csv_lines(spark, source_dir))


def run_csv_header_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract file: encoding, record count and header mapping."""
    return header_audit(read_csv_lines(spark, source_dir))


def run_csv_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per extract file: values that reached staging and values lost because they do not fit their column."""
    return load_report(read_csv_lines(spark, source_dir), TableStore(spark))
