"""Audits of the raw extract: load quality, duplicates, conflicts and drift.

These jobs explain what the star build has to cope with: repeated rows,
order item ids shared by different lines, customers and products whose
attributes vary between lines, unparseable dates, and lines whose product
is missing from the product master. Each is one or two aggregations; rows
are reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.dates import parse_order_timestamp
from orderstar.functions.money import exact_sum, to_double
from orderstar.functions.ordering import sort_spec
from orderstar.operators.lookup import broadcast_if_small
from orderstar.schema import STAGING_COLUMNS, STAGING_NAMES
from orderstar.session import ensure_checkpoint_dir
from orderstar.sources.extract import read_catalog, read_extract
from orderstar.sources.tables import TableStore


def null_profile(extract: DataFrame) -> DataFrame:
    """One row per column, in order: position, column_name, null_count, nan_count, total_rows.

    All counts come from a single aggregate over the extract.
    """
    aggs = [F.count(F.lit(1)).alias("_total")]
    for i, (name, dtype) in enumerate(STAGING_COLUMNS):
        aggs.append(F.count(F.when(F.col(name).isNull(), F.lit(1))).alias(f"_n{i}"))
        if dtype == "double":
            aggs.append(F.count(F.when(F.isnan(name), F.lit(1))).alias(f"_f{i}"))
    totals = extract.agg(*aggs)
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(name).alias("column_name"),
            F.col(f"_n{i}").alias("null_count"),
            (F.col(f"_f{i}") if dtype == "double" else F.lit(0).cast("bigint")).alias("nan_count"),
            F.col("_total").alias("total_rows"),
        )
        for i, (name, dtype) in enumerate(STAGING_COLUMNS)
    ]
    return totals.select(F.inline(F.array(*rows))).orderBy("position")


def row_versions(extract: DataFrame) -> DataFrame:
    """Distinct extract rows with their number of copies (NULL equals NULL, NaN equals NaN)."""
    return extract.groupBy(*STAGING_NAMES).agg(F.count(F.lit(1)).alias("copies"))


def rows_of_repeated_items(extract: DataFrame) -> DataFrame:
    """Extract rows whose order_item_id (NULL included) is carried by two or more rows.

    Only such rows can be copies of each other or conflicting versions of
    one item. Finding their ids shuffles one id and one count per row
    instead of whole rows; the ids are materialised, broadcast when their
    number allows, and joined back NULL-safely, so the exact comparison of
    all columns runs on these rows only.
    """
    ensure_checkpoint_dir(extract.sparkSession)
    ids = (
        extract.groupBy("order_item_id").agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .select(F.col("order_item_id").alias("_id"))
        .checkpoint(eager=True)
    )
    ids = broadcast_if_small(ids)
    return extract.join(ids, extract["order_item_id"].eqNullSafe(ids["_id"]), "left_semi")


def exact_duplicates(extract: DataFrame) -> DataFrame:
    """Rows that occur two or more times: their order_item_id and copies."""
    return row_versions(rows_of_repeated_items(extract)).where(F.col("copies") >= 2).select("order_item_id", "copies")


def order_item_conflicts(extract: DataFrame) -> DataFrame:
    """Order item ids whose rows are not all equal: lines and distinct versions."""
    return (
        row_versions(rows_of_repeated_items(extract))
        .groupBy("order_item_id")
        .agg(F.sum("copies").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("versions") >= 2)
    )


def customer_attribute_drift(extract: DataFrame) -> DataFrame:
    """Customers whose lines carry more than one (segment, city) pair.

    NULL is a value, and text compares exactly.
    """
    pairs = (
        extract.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "customer_segment", "customer_city")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        pairs.groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("_pairs"),
            F.count_distinct(F.struct("customer_segment")).alias("segments"),
            F.count_distinct(F.struct("customer_city")).alias("cities"),
            F.sum("_n").cast("bigint").alias("lines"),
        )
        .where(F.col("_pairs") > 1)
        .select("customer_id", "segments", "cities", "lines")
    )


def product_price_drift(extract: DataFrame) -> DataFrame:
    """Products sold at two or more distinct non-NULL listed prices."""
    prices = (
        extract.where(F.col("product_card_id").isNotNull())
        .groupBy("product_card_id", "product_price")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        prices.groupBy("product_card_id")
        .agg(
            F.count("product_price").alias("prices"),
            F.min("product_price").alias("min_price"),
            F.max("product_price").alias("max_price"),
            F.sum("_n").cast("bigint").alias("lines"),
        )
        .where(F.col("prices") >= 2)
    )


def category_mismatch_lines(extract: DataFrame) -> DataFrame:
    """Lines whose line category differs from the product's category, per pair."""
    line_cat, prod_cat = F.col("category_id"), F.col("product_category_id")
    return (
        extract.where(line_cat.isNotNull() & prod_cat.isNotNull() & (line_cat != prod_cat))
        .groupBy("category_id", "product_category_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def orphan_product_lines(extract: DataFrame, catalog: DataFrame) -> DataFrame:
    """Products of the extract missing from the product master, with lines and sales.

    The extract is first reduced to one row per product, so the anti join
    compares two product-sized sets.
    """
    per_product = (
        extract.where(F.col("product_card_id").isNotNull())
        .groupBy("product_card_id")
        .agg(F.count(F.lit(1)).alias("lines"), exact_sum("sales").alias("_sales"))
    )
    known = catalog.select(F.col("product_id").alias("product_card_id")).distinct()
    return (
        per_product.join(known, "product_card_id", "left_anti")
        .select("product_card_id", "lines", to_double("_sales").alias("sales"))
    )


def unparsed_order_dates(extract: DataFrame) -> DataFrame:
    """Each distinct order-date text that does not parse (NULL included), with its lines."""
    return (
        extract.where(parse_order_timestamp("order_date").isNull())
        .groupBy(F.col("order_date").alias("raw_order_date"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .orderBy(*sort_spec([("lines", "desc"), ("raw_order_date", "asc")]))
    )


def raw_date_preview(extract: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` lines by (order_item_id, order_date, shipping_date), dates as stored."""
    order = [("order_item_id", "asc"), ("order_date", "asc"), ("shipping_date", "asc")]
    return extract.orderBy(*sort_spec(order)).limit(n).select("order_item_id", "order_date", "shipping_date")


def validation_rules() -> list[tuple[str, F.Column]]:
    """Rules a line must pass to enter the star, as (name, predicate of a breaking line)."""
    ratio = F.col("order_item_profit_ratio")
    return [
        ("invalid_order_date", parse_order_timestamp("order_date").isNull()),
        ("missing_customer_id", F.col("customer_id").isNull()),
        ("missing_order_id", F.col("order_id").isNull()),
        ("missing_product_id", F.col("product_card_id").isNull()),
        ("missing_region_key", F.col("market").isNull() | F.col("order_region").isNull()),
        ("missing_shipping_key", F.col("shipping_mode").isNull() | F.col("delivery_status").isNull()),
        ("negative_quantity", F.col("order_item_quantity") < 0),
        ("negative_sales", F.col("sales") < 0),
        ("profit_ratio_out_of_range", (ratio < -5) | (ratio > 5) | F.isnan(ratio)),
    ]


def with_reasons(extract: DataFrame) -> DataFrame:
    """The extract with ``reasons``: broken rule names, ascending, no repeats."""
    flags = [F.when(pred, F.lit(name)) for name, pred in validation_rules()]
    return extract.withColumn("reasons", F.array_sort(F.array_distinct(F.array_compact(F.array(*flags)))))


def split_valid_lines(
    extract: DataFrame,
    store: TableStore,
    valid_table: str = "stg_supply_chain",
    quarantine_table: str = "stg_supply_chain_quarantine",
) -> DataFrame:
    """Store passing lines as staging and failing lines, with reasons, as quarantine.

    Returns the quarantine table's order_item_id and reasons.
    """
    flagged = with_reasons(extract)
    store.replace(valid_table, flagged.where(F.size("reasons") == 0).drop("reasons"))
    quarantined = store.replace(quarantine_table, flagged.where(F.size("reasons") > 0))
    return quarantined.select("order_item_id", "reasons")


# Jobs over a folder of source tables ---------------------------------------------------


def run_staging_null_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return null_profile(read_extract(spark, source_dir))


def run_staging_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return exact_duplicates(read_extract(spark, source_dir))


def run_order_item_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_item_conflicts(read_extract(spark, source_dir))


def run_customer_attribute_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_attribute_drift(read_extract(spark, source_dir))


def run_product_price_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_price_drift(read_extract(spark, source_dir))


def run_category_mismatch_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_mismatch_lines(read_extract(spark, source_dir))


def run_orphan_product_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_product_lines(read_extract(spark, source_dir), read_catalog(spark, source_dir))


def run_unparsed_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return unparsed_order_dates(read_extract(spark, source_dir))


def run_raw_date_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_date_preview(read_extract(spark, source_dir))


def run_extract_validation_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    return split_valid_lines(read_extract(spark, source_dir), TableStore(spark))
