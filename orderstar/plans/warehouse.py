"""The star: six dimensions and the order-line fact table.

Staging is the order-line extract as delivered. Dimensions pick one
repeatable row per key (see :mod:`orderstar.operators.dedup`); the shipping
and region dimensions number their natural keys densely by sort order (see
:mod:`orderstar.operators.surrogate`). The fact keeps one row per staging
line, repeats included, and looks up surrogate ids by natural key through
size-checked broadcast joins, so the large side never shuffles.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.dates import order_calendar_date
from orderstar.operators.dedup import first_row_per_key
from orderstar.operators.lookup import lookup_left
from orderstar.operators.surrogate import dense_ids
from orderstar.sources.extract import read_catalog, read_extract
from orderstar.sources.tables import TableStore


def build_dim_customer(staging: DataFrame) -> DataFrame:
    """One row per customer_id (NULL included) with one whole line's attributes.

    When a customer's lines disagree, the line whose attributes sort first
    (first_name, last_name, segment, city, state, country, zipcode; NULLs
    last) wins. Values are untouched: no trimming or case folding.
    """
    attrs = ["first_name", "last_name", "segment", "city", "state", "country", "zipcode"]
    projected = staging.select(
        "customer_id",
        F.col("customer_fname").alias("first_name"),
        F.col("customer_lname").alias("last_name"),
        F.col("customer_segment").alias("segment"),
        F.col("customer_city").alias("city"),
        F.col("customer_state").alias("state"),
        F.col("customer_country").alias("country"),
        F.col("customer_zipcode").alias("zipcode"),
    )
    return first_row_per_key(projected, ["customer_id"], attrs)


def build_dim_category(staging: DataFrame) -> DataFrame:
    """One row per line category_id (NULL included) with its name and department."""
    projected = staging.select("category_id", "category_name", "department_id", "department_name")
    return first_row_per_key(projected, ["category_id"], ["category_name", "department_id", "department_name"])


def build_dim_product(staging: DataFrame) -> DataFrame:
    """One row per product_card_id (as product_id), category from product_category_id."""
    projected = staging.select(
        F.col("product_card_id").alias("product_id"),
        "product_name",
        F.col("product_category_id").alias("category_id"),
        "product_price",
        "product_status",
    )
    return first_row_per_key(
        projected, ["product_id"], ["product_name", "category_id", "product_price", "product_status"]
    )


def build_dim_product_from_catalog(catalog: DataFrame) -> DataFrame:
    """One row per product of the product master: its latest version.

    Versions sharing the latest ``updated_at`` are resolved by (product_name,
    category_id, product_price, product_status) ascending, NULLs last.
    """
    versions = catalog.select(
        "product_id",
        (-F.unix_micros("updated_at")).alias("_age"),
        "product_name", "category_id", "product_price", "product_status",
    )
    picked = first_row_per_key(
        versions, ["product_id"],
        ["_age", "product_name", "category_id", "product_price", "product_status"],
    )
    return picked.drop("_age")


def build_dim_shipping(staging: DataFrame) -> DataFrame:
    """One row per (shipping_mode, delivery_status), NULL parts included.

    Scheduled and actual days are one sample line of the pair (the one
    whose days sort first, NULLs last), not averages. ``shipping_id``
    numbers the pairs 1..N by (mode, status) ascending, NULLs last.
    """
    return number_shipping_pairs(shipping_pairs(staging))


def shipping_pairs(staging: DataFrame) -> DataFrame:
    """(shipping_mode, delivery_status) pairs with their sample days, without ids."""
    projected = staging.select(
        "shipping_mode", "delivery_status",
        F.col("days_for_shipment_scheduled").alias("scheduled_days"),
        F.col("days_for_shipping_real").alias("actual_days"),
    )
    return first_row_per_key(projected, ["shipping_mode", "delivery_status"], ["scheduled_days", "actual_days"])


def number_shipping_pairs(pairs: DataFrame) -> DataFrame:
    return dense_ids(pairs, ["shipping_mode", "delivery_status"], "shipping_id")


def build_dim_region(staging: DataFrame) -> DataFrame:
    """One row per (market, region) pair, NULL parts included; ``region_id`` 1..N by the pair."""
    return number_region_pairs(region_pairs(staging))


def region_pairs(staging: DataFrame) -> DataFrame:
    return staging.select("market", F.col("order_region").alias("region")).distinct()


def number_region_pairs(pairs: DataFrame) -> DataFrame:
    return dense_ids(pairs, ["market", "region"], "region_id")


def build_dim_date(staging: DataFrame) -> DataFrame:
    """Distinct calendar dates of parseable order dates, with calendar parts."""
    dates = staging.select(order_calendar_date("order_date").alias("full_date")).where("full_date IS NOT NULL").distinct()
    return dates.select(
        "full_date",
        F.year("full_date").alias("year"),
        F.quarter("full_date").alias("quarter"),
        F.month("full_date").alias("month"),
        F.dayofmonth("full_date").alias("day"),
    )


def build_fact_orders(
    staging: DataFrame,
    dim_shipping: DataFrame,
    dim_region: DataFrame,
    dim_product: DataFrame | None = None,
) -> DataFrame:
    """One fact row per staging row, repeats included.

    Customer and category ids are the line's own values, so ids missing
    from a dimension survive. ``product_id`` is the line's product_card_id
    when ``dim_product`` holds it, else NULL; without ``dim_product`` the
    product dimension is the one built from this same staging, which holds
    every product_card_id, so no lookup is needed. Shipping and region ids
    come from their dimensions by natural key; a NULL key part gives NULL.
    """
    lines = staging
    if dim_product is not None:
        known = dim_product.select(F.col("product_id").alias("_pid"), F.col("product_id").alias("_found"))
        lines = lookup_left(lines, known, [("product_card_id", "_pid")], ["_found"])
        product = F.col("_found")
    else:
        product = F.col("product_card_id")
    lines = lookup_left(lines, dim_shipping, [("shipping_mode", "shipping_mode"), ("delivery_status", "delivery_status")],
                        ["shipping_id"])
    lines = lookup_left(lines, dim_region, [("market", "market"), ("order_region", "region")], ["region_id"])
    return lines.select(
        "order_id",
        "customer_id",
        product.cast("bigint").alias("product_id"),
        "category_id",
        "shipping_id",
        "region_id",
        order_calendar_date("order_date").alias("order_date"),
        F.col("order_item_quantity").alias("quantity"),
        "sales",
        F.col("order_item_discount").alias("discount"),
        F.col("order_profit_per_order").alias("profit"),
        F.col("order_item_profit_ratio").alias("profit_ratio"),
        "delivery_status",
        "late_delivery_risk",
    )


@dataclass
class Star:
    staging: DataFrame
    dim_customer: DataFrame
    dim_product: DataFrame
    dim_category: DataFrame
    dim_shipping: DataFrame
    dim_region: DataFrame
    dim_date: DataFrame
    fact_orders: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "stg_supply_chain": self.staging,
            "dim_customer": self.dim_customer,
            "dim_product": self.dim_product,
            "dim_category": self.dim_category,
            "dim_shipping": self.dim_shipping,
            "dim_region": self.dim_region,
            "dim_date": self.dim_date,
            "fact_orders": self.fact_orders,
        }


def build_star(staging: DataFrame) -> Star:
    """All dimensions and the fact over one staging DataFrame (not stored)."""
    dim_shipping = build_dim_shipping(staging)
    dim_region = build_dim_region(staging)
    return Star(
        staging=staging,
        dim_customer=build_dim_customer(staging),
        dim_product=build_dim_product(staging),
        dim_category=build_dim_category(staging),
        dim_shipping=dim_shipping,
        dim_region=dim_region,
        dim_date=build_dim_date(staging),
        fact_orders=build_fact_orders(staging, dim_shipping, dim_region),
    )


def fact_lines(staging: DataFrame) -> DataFrame:
    """Fact measures of each staging line, with the natural keys kept.

    Joining the fact to the shipping or region dimension on its surrogate id
    matches exactly the lines whose natural key parts are all non-NULL (the
    dimensions are built from the same staging and unique on their keys).
    Reports therefore group these lines by natural key directly and skip
    both the id generation and the join.
    """
    return staging.select(
        "order_id", "customer_id", "category_id", "product_card_id",
        order_calendar_date("order_date").alias("order_date"),
        F.col("order_item_quantity").alias("quantity"),
        "sales",
        F.col("order_profit_per_order").alias("profit"),
        F.col("order_item_profit_ratio").alias("profit_ratio"),
        "shipping_mode", "delivery_status", "late_delivery_risk",
        "market", F.col("order_region").alias("region"),
    )


# Jobs over a folder of source tables -------------------------------------------------


def _store(spark: SparkSession) -> TableStore:
    return TableStore(spark)


def run_build_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark).reload("dim_customer", build_dim_customer(read_extract(spark, source_dir)))


def run_build_dim_category(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark).replace("dim_category", build_dim_category(read_extract(spark, source_dir)))


def run_build_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark).replace("dim_product", build_dim_product(read_extract(spark, source_dir)))


def run_build_dim_product_from_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark).replace("dim_product", build_dim_product_from_catalog(read_catalog(spark, source_dir)))


def run_build_dim_shipping(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark).reload("dim_shipping", build_dim_shipping(read_extract(spark, source_dir)))


def run_build_dim_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark).reload("dim_region", build_dim_region(read_extract(spark, source_dir)))


def run_build_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _store(spark).replace("dim_date", build_dim_date(read_extract(spark, source_dir)))


def store_star_dimensions(store: TableStore, staging: DataFrame, parallel: bool = True) -> dict[str, DataFrame]:
    """Build and store the six dimensions from staging; returns the stored tables.

    The dimensions read only staging, never each other, so their jobs are
    submitted together from separate threads and Spark's scheduler runs
    their stages side by side instead of one after the other.
    """
    steps = {
        "dim_customer": lambda: store.reload("dim_customer", build_dim_customer(staging)),
        "dim_product": lambda: store.replace("dim_product", build_dim_product(staging)),
        "dim_category": lambda: store.replace("dim_category", build_dim_category(staging)),
        "dim_shipping": lambda: store.reload("dim_shipping", build_dim_shipping(staging)),
        "dim_region": lambda: store.reload("dim_region", build_dim_region(staging)),
        "dim_date": lambda: store.replace("dim_date", build_dim_date(staging)),
    }
    return run_concurrently(steps, parallel)


def run_concurrently(steps, parallel: bool = True) -> dict[str, DataFrame]:
    """Run independent table-writing steps, submitting their Spark jobs together."""
    if not parallel:
        return {name: step() for name, step in steps.items()}
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = {name: pool.submit(step) for name, step in steps.items()}
        return {name: future.result() for name, future in futures.items()}


def run_build_fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the dimensions, then the fact over them (the fact last)."""
    store = _store(spark)
    staging = read_extract(spark, source_dir)
    dims = store_star_dimensions(store, staging)
    fact = build_fact_orders(staging, dims["dim_shipping"], dims["dim_region"])
    return store.reload("fact_orders", fact)


def run_fact_orders_with_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact with product ids checked against the product master's dimension."""
    store = _store(spark)
    staging = read_extract(spark, source_dir)
    catalog_products = build_dim_product_from_catalog(read_catalog(spark, source_dir))
    fact = build_fact_orders(staging, build_dim_shipping(staging), build_dim_region(staging), catalog_products)
    return store.reload("fact_orders", fact)


__all__ = [
    "Star",
    "build_dim_category",
    "build_dim_customer",
    "build_dim_date",
    "build_dim_product",
    "build_dim_product_from_catalog",
    "build_dim_region",
    "build_dim_shipping",
    "build_fact_orders",
    "build_star",
    "fact_lines",
]
