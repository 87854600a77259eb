"""Data-quality checks over the warehouse tables.

Checks only report: a failing check does not stop the job, while an error
while computing one does. Each table is scanned once per check group: all
NULL counts of a table come from one aggregate, and the four business rules
from one aggregate over the fact.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.plans.warehouse import Star, build_star
from orderstar.sources.extract import read_extract
from orderstar.sources.tables import TableStore

# Columns whose NULLs each table is checked for.
NULL_CHECKS: dict[str, list[str]] = {
    "fact_orders": ["order_id", "customer_id", "product_id", "category_id", "shipping_id", "region_id", "order_date"],
    "dim_customer": ["customer_id"],
    "dim_product": ["product_id"],
    "dim_category": ["category_id"],
    "dim_shipping": ["shipping_id"],
    "dim_region": ["region_id"],
}

# Key column of each keyed dimension.
KEY_CHECKS: dict[str, str] = {
    "dim_customer": "customer_id",
    "dim_product": "product_id",
    "dim_category": "category_id",
    "dim_shipping": "shipping_id",
    "dim_region": "region_id",
}


def business_rules() -> list[tuple[str, Column]]:
    """Rules as (name, predicate of a violating fact row).

    NaN ranks above every number, so a NaN profit ratio is out of range
    while NaN sales is not negative; NULL breaks nothing.
    """
    ratio = F.col("profit_ratio")
    return [
        ("negative_sales", F.col("sales") < 0),
        ("negative_quantity", F.col("quantity") < 0),
        ("profit_ratio_out_of_range", (ratio < -5) | (ratio > 5) | F.isnan(ratio)),
        ("invalid_order_date", F.col("order_date").isNull()),
    ]


def _count_when(pred: Column) -> Column:
    return F.count(F.when(pred, F.lit(1)))


def _table_checks(df: DataFrame, table: str, null_columns: Sequence[str], rules: Sequence[tuple[str, Column]] = ()):
    """Row count, NULL counts and rule violations of one table from a single aggregate.

    Returns rows (check_group, table_name, subject, observed).
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [_count_when(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(null_columns)]
    aggs += [_count_when(pred).alias(f"_rule_{i}") for i, (_, pred) in enumerate(rules)]
    entries = [("row_counts", "rows", "_rows")]
    entries += [("nulls", c, f"_null_{i}") for i, c in enumerate(null_columns)]
    entries += [("business_rules", name, f"_rule_{i}") for i, (name, _) in enumerate(rules)]
    rows = [F.struct(F.lit(group).alias("check_group"), F.lit(table).alias("table_name"),
                     F.lit(subject).alias("subject"), F.col(col).cast("bigint").alias("observed"))
            for group, subject, col in entries]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def _duplicate_key_checks(tables: Mapping[str, DataFrame], checks: Mapping[str, str]) -> DataFrame:
    parts = []
    for table, key in checks.items():
        per_key = tables[table].groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_key.agg(_count_when(F.col("_n") > 1).cast("bigint").alias("observed")).select(
            F.lit("duplicates").alias("check_group"), F.lit(table).alias("table_name"),
            F.lit(key).alias("subject"), "observed"))
    return reduce(DataFrame.unionByName, parts)


def _keyed_table_checks(df: DataFrame, table: str, key: str) -> DataFrame:
    """Row count, key NULLs and duplicate keys of a dimension from one grouping by its key."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    totals = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).alias("_nulls"),
        _count_when(F.col("_n") > 1).alias("_dups"),
    )
    rows = [F.struct(F.lit(group).alias("check_group"), F.lit(table).alias("table_name"),
                     F.lit(subject).alias("subject"), F.col(col).cast("bigint").alias("observed"))
            for group, subject, col in [("row_counts", "rows", "_rows"), ("nulls", key, "_nulls"),
                                        ("duplicates", key, "_dups")]]
    return totals.select(F.inline(F.array(*rows)))


def _checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Counts, NULLs, rules and duplicate keys of every table.

    A dimension whose only NULL check is its key gets all three checks from
    one grouping by the key; every other table from one aggregate.
    """
    parts = []
    for name, df in tables.items():
        key = KEY_CHECKS.get(name)
        if key is not None and NULL_CHECKS.get(name) == [key]:
            parts.append(_keyed_table_checks(df, name, key))
            continue
        rules = business_rules() if name == "fact_orders" else ()
        parts.append(_table_checks(df, name, NULL_CHECKS.get(name, []), rules))
        if key is not None:
            parts.append(_duplicate_key_checks(tables, {name: key}))
    return reduce(DataFrame.unionByName, parts)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: table_name, row_count."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def null_counts(tables: Mapping[str, DataFrame], checks: Mapping[str, Sequence[str]] = NULL_CHECKS) -> DataFrame:
    """One row per (table_name, column_name) with its null_count; NaN is not NULL."""
    parts = [_table_checks(tables[t], t, cols).where(F.col("check_group") == "nulls") for t, cols in checks.items()]
    return reduce(DataFrame.unionByName, parts).select(
        "table_name", F.col("subject").alias("column_name"), F.col("observed").alias("null_count"))


def duplicate_keys(tables: Mapping[str, DataFrame], checks: Mapping[str, str] = KEY_CHECKS) -> DataFrame:
    """One row per (table_name, key_column): key values held by more than one row.

    Counts distinct values, not surplus rows; several NULL keys count once.
    """
    return _duplicate_key_checks(tables, checks).select(
        "table_name", F.col("subject").alias("key_column"), F.col("observed").alias("duplicate_keys"))


def business_rule_violations(fact: DataFrame) -> DataFrame:
    """One row per rule: rule_name, violations (repeated rows count each time)."""
    checks = _table_checks(fact, "fact_orders", [], business_rules())
    return checks.where(F.col("check_group") == "business_rules").select(
        F.col("subject").alias("rule_name"), F.col("observed").alias("violations"))


_GROUP_ORDER = {"row_counts": 0, "nulls": 1, "duplicates": 2, "business_rules": 3}


def quality_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row counts, NULL checks, duplicate keys and business rules as one report.

    Columns: check_group, table_name, subject, observed, passed. Row counts
    always pass; every other check passes when it observes 0. Each table is
    scanned once: the fact for its count, NULLs and rules, each dimension
    for its count, key NULLs and duplicate keys.
    """
    checks = _checks(tables)
    passed = (F.col("check_group") == "row_counts") | (F.col("observed") == 0)
    group_rank = F.create_map(*[F.lit(x) for kv in _GROUP_ORDER.items() for x in kv])[F.col("check_group")]
    table_rank = F.create_map(*[F.lit(x) for i, t in enumerate(tables) for x in (t, i)])[F.col("table_name")]
    return checks.orderBy(group_rank, table_rank).select(
        "check_group", "table_name", "subject", "observed", passed.alias("passed"))


class QualityCheckError(RuntimeError):
    """Raised on request when a quality report holds failed checks."""


def raise_on_failures(report: DataFrame) -> DataFrame:
    """Raise :class:`QualityCheckError` listing the failed checks; return the report otherwise.

    Reports only report by default; callers opt in to failing the job. The
    report has one row per check, so collecting its failed rows is bounded.
    """
    failed = report.where(~F.col("passed")).collect()
    if failed:
        lines = [f"{r.check_group} {r.table_name}.{r.subject} = {r.observed}" for r in failed]
        raise QualityCheckError("failed checks: " + "; ".join(lines))
    return report


# Jobs over a folder of source tables ---------------------------------------------------


def _star(spark: SparkSession, source_dir: str) -> Star:
    return build_star(read_extract(spark, source_dir))


def run_check_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return row_counts(_star(spark, source_dir).tables())


def run_check_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    return null_counts(_star(spark, source_dir).tables())


def run_check_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return duplicate_keys(_star(spark, source_dir).tables())


def run_check_business_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    return business_rule_violations(_star(spark, source_dir).fact_orders)


def run_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the report over the star built from the extract and store it."""
    report = quality_report(_star(spark, source_dir).tables())
    return TableStore(spark).replace("quality_report", report)
