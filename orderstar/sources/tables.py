"""Warehouse tables in the session catalog.

Tables are external Parquet tables registered in a catalog database, so
Spark SQL views can be published over them and every job of the session
finds them by name. Every write goes to a fresh version folder under the
store's root; only then does the catalog entry change:

* ``replace`` takes any rows. If they have the table's columns, the table is
  pointed at them; only other columns make it define the table anew, for which
  the catalog has no entry for a moment;
* ``reload`` keeps the table's definition: it checks that the new rows fit
  it *before* writing anything, then points the existing table at them.

Readers therefore see either the old rows or the new ones, never a half
written table; a job stopped before the switch leaves the table as it was;
and the new rows may be computed from the table itself. Nothing is deleted:
earlier versions stay on storage for readers that still hold them, and
expiring them is left to the storage's retention policy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from orderstar.session import warehouse_root


def ledger_of(table: str) -> str:
    """The table that records which deltas were merged into ``table``."""
    return f"{table}__applied"


class SchemaMismatchError(ValueError):
    """New rows do not fit the definition of the table they should reload."""


def _shape(schema) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def _column_ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class TableStore:
    def __init__(self, spark: SparkSession, database: str | None = None, root: str | None = None):
        self.spark = spark
        self.database = database
        self.root = (root or warehouse_root(spark)).rstrip("/")
        if database:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`" if self.database else f"`{table}`"

    def _plain_name(self, table: str) -> str:
        return f"{self.database}.{table}" if self.database else table

    def path(self, table: str) -> str:
        """Folder holding the versions of ``table``."""
        return f"{self.root}/{self.database or 'default'}/{table}"

    def _new_version(self, table: str) -> str:
        return f"{self.path(table)}/v-{uuid.uuid4().hex}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._plain_name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def location(self, table: str) -> str:
        """The folder of the version that ``table`` holds now. It stays readable after the table is switched."""
        details = self.spark.sql(f"DESCRIBE FORMATTED {self.name(table)}")
        return details.where("col_name = 'Location'").first().data_type

    def replace(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Define ``table`` anew, holding the rows of ``df``; returns the stored table.

        Its ledger of applied deltas, if any, goes first: the new rows hold none of them.
        """
        existed = self.exists(table)
        if existed:
            kind = self.spark.catalog.getTable(self._plain_name(table)).tableType
            if kind != "EXTERNAL":
                raise ValueError(f"{table} is a {kind.lower()} table; the store only replaces its own external tables")
        location = self._new_version(table)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(location)
        parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(ledger_of(table))}")
        if existed and not partition_by and self._has_columns(table, df):
            return self.switch(table, location)
        if existed:
            # Dropping an external table removes its catalog entry only; its files stay.
            self.spark.sql(f"DROP TABLE {self.name(table)}")
        self.spark.sql(
            f"CREATE TABLE {self.name(table)} ({_column_ddl(df.schema)}) USING parquet{parts} LOCATION '{location}'"
        )
        if partition_by:
            self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")
        return self.read(table)

    def _has_columns(self, table: str, df: DataFrame) -> bool:
        """Whether ``table`` has exactly the columns of ``df``, and no partitions."""
        columns = self.spark.catalog.listColumns(self._plain_name(table))
        return [(c.name, c.dataType, c.isPartition) for c in columns] == [(name, kind, False) for name, kind in df.dtypes]

    def register(self, table: str, location: str) -> DataFrame:
        """Give the Parquet rows that a stream appends to ``location`` the name ``table``."""
        if self.exists(table):
            self.spark.sql(f"DROP TABLE {self.name(table)}")
        self.spark.sql(f"CREATE TABLE {self.name(table)} USING parquet LOCATION '{location}'")
        return self.read(table)

    def _fitted(self, table: str, df: DataFrame) -> DataFrame:
        """``df`` in the table's column order; raises when names or types differ."""
        current = self.read(table).schema
        by_name = {f.name.lower(): f.name for f in df.schema.fields}
        if set(by_name) != {f.name.lower() for f in current.fields}:
            raise SchemaMismatchError(f"columns {sorted(by_name)} do not fit table {table} {_shape(current)}")
        ordered = df.select(*[by_name[f.name.lower()] for f in current.fields])
        if _shape(ordered.schema) != _shape(current):
            raise SchemaMismatchError(f"rows {_shape(ordered.schema)} do not fit table {table} {_shape(current)}")
        return ordered

    def write_version(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as a version of the existing ``table`` that nobody reads yet; returns its folder.

        The rows must have the table's column names and types, in any order;
        otherwise :class:`SchemaMismatchError` is raised before anything is
        written.
        """
        fitted = self._fitted(table, df)
        location = self._new_version(table)
        fitted.write.mode("errorifexists").parquet(location)
        return location

    def switch(self, table: str, location: str) -> DataFrame:
        """Point ``table`` at a version made by :meth:`write_version`."""
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(self._plain_name(table))
        return self.read(table)

    def reload(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the rows of ``table``, keeping its definition; creates the table when it does not exist.

        Rows that do not fit the table raise :class:`SchemaMismatchError`,
        and the table keeps its rows.
        """
        if not self.exists(table):
            return self.replace(table, df)
        return self.switch(table, self.write_version(table, df))
