"""Reports on products: what sells together, and what selling off the list price gains or loses."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.functions.dates import parse_order_instant
from orderstar.functions.money import finite_or_null, to_double
from orderstar.operators.dedup import first_row_per_key
from orderstar.operators.lookup import broadcast_if_small
from orderstar.session import ensure_checkpoint_dir
from orderstar.sources.extract import read_catalog, read_extract

# Prices keep this shape through the product with a quantity, so nothing is rounded.
PRICE = "decimal(22,10)"


def ordered_products(extract: DataFrame) -> DataFrame:
    """(order_id, product): what each order holds, once."""
    lines = extract.where("order_id is not null and product_card_id is not null")
    return lines.select("order_id", F.col("product_card_id").alias("product")).distinct()


def products_bought_together(extract: DataFrame) -> DataFrame:
    """Per pair of products that some order holds: orders with both, with each, and the lift.

    A lift of 1 means that the two meet as often as chance would have it.
    """
    ensure_checkpoint_dir(extract.sparkSession)
    baskets = ordered_products(extract).checkpoint()
    orders = baskets.agg(F.count_distinct("order_id")).first()[0]
    per_product = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    pairs = (
        baskets.withColumnRenamed("product", "product_a")
        .join(baskets.withColumnRenamed("product", "product_b"), "order_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    )
    for side in ("a", "b"):
        counts = per_product.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}"))
        pairs = pairs.join(broadcast_if_small(counts), f"product_{side}")
    lift = F.col("orders_together") * F.lit(float(orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def frequent_product_sets(extract: DataFrame, one_in: int = 20_000) -> DataFrame:
    """(products, orders): every set of three or more products that at least one order ``one_in`` so many holds.

    A frequent-pattern tree grows larger sets from smaller ones, so no order is joined with itself.
    """
    ensure_checkpoint_dir(extract.sparkSession)
    baskets = ordered_products(extract).groupBy("order_id").agg(F.collect_list("product").alias("items")).select("items").checkpoint()
    orders = baskets.count()
    if not orders:
        return baskets.select(F.col("items").alias("products"), F.lit(0).cast("bigint").alias("orders"))
    least = -(-orders // one_in)
    # Half an order below the limit, so that rounding cannot move it.
    sets = FPGrowth(minSupport=(least - 0.5) / orders).fit(baskets).freqItemsets
    return sets.where(F.size("items") >= 3).select(F.sort_array("items").alias("products"), F.col("freq").alias("orders"))


def list_prices(catalog: DataFrame) -> DataFrame:
    """Per product and version: list_price, and from when (inclusive) until when (exclusive) it holds."""
    versions = first_row_per_key(
        catalog, ["product_id", "updated_at"], ["product_name", "category_id", "product_price", "product_status"])
    later = F.lead("updated_at").over(Window.partitionBy("product_id").orderBy("updated_at"))
    return versions.select("product_id", F.col("product_price").alias("list_price"), F.col("updated_at").alias("valid_from"),
                           later.alias("valid_until"))


def off_list_price_sales(extract: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per product: compared lines, those sold off the list price of their time, and the money gained or lost.

    Lines without a readable date, a quantity, a price or a list price of
    their time are not compared.
    """
    lines = extract.select(
        F.col("product_card_id").alias("product_id"),
        parse_order_instant("order_date").alias("ordered"),
        finite_or_null("order_item_product_price").cast(PRICE).alias("price"),
        F.col("order_item_quantity").cast("decimal(10,0)").alias("quantity"),
    )
    prices = list_prices(catalog).withColumn("list_price", finite_or_null("list_price").cast(PRICE))
    in_force = (F.col("ordered") >= F.col("valid_from")) & (F.col("valid_until").isNull() | (F.col("ordered") < F.col("valid_until")))
    gap = F.col("price") - F.col("list_price")
    compared = lines.join(broadcast_if_small(prices), "product_id").where(in_force & gap.isNotNull() & F.col("quantity").isNotNull())
    return compared.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(gap != 0, 1)).alias("off_list_lines"),
        to_double(F.sum(gap * F.col("quantity"))).alias("price_gap"),
    )


def run_products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    return products_bought_together(read_extract(spark, source_dir))


def run_frequent_product_sets(spark: SparkSession, source_dir: str) -> DataFrame:
    return frequent_product_sets(read_extract(spark, source_dir))


def run_off_list_price_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return off_list_price_sales(read_extract(spark, source_dir), read_catalog(spark, source_dir))
