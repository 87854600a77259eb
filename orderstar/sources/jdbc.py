"""Relational database tables over JDBC.

``write_replace`` drops, recreates and fills a table; ``truncate_reload``
empties and refills it keeping its definition, after checking that the new
rows fit; ``read_ranges`` reads a table as parallel ranges of a numeric
column, one task per range, instead of one task for the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderstar.sources.tables import SchemaMismatchError, _shape


def write_replace(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    df.write.jdbc(url, table, mode="overwrite", properties=properties)


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties)


def truncate_reload(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Empty and refill an existing table, keeping its column definitions.

    The table's schema is read first; when the new rows do not have the
    same column names and types the call fails before anything is emptied.
    """
    current = read_table(df.sparkSession, url, table, properties).schema
    names = {f.name.lower() for f in df.schema.fields}
    if names != {f.name.lower() for f in current.fields}:
        raise SchemaMismatchError(f"columns of {table} differ from the new rows")
    by_name = {f.name.lower(): f.name for f in df.schema.fields}
    ordered = df.select(*[by_name[f.name.lower()] for f in current.fields])
    if _shape(ordered.schema) != _shape(current):
        raise SchemaMismatchError(f"column types of {table} differ from the new rows")
    ordered.write.option("truncate", "true").jdbc(url, table, mode="overwrite", properties=properties)


def read_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    properties: dict[str, str],
    num_partitions: int,
) -> DataFrame:
    """Read ``table`` as ``num_partitions`` parallel ranges of ``column``.

    Bounds come from the table's own minimum and maximum, so the ranges
    cover every row exactly once; rows whose ``column`` is NULL fall into
    the first range.
    """
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b", properties=properties
    ).first()
    lo, hi = bounds["lo"] if bounds else None, bounds["hi"] if bounds else None
    if lo is None or hi is None:
        return read_table(spark, url, table, properties)
    return spark.read.jdbc(
        url, table, column=column, lowerBound=int(lo), upperBound=int(hi) + 1,
        numPartitions=max(1, num_partitions), properties=properties,
    )
