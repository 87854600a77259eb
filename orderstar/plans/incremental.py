"""Daily delta files: merging them into staging and auditing what landed.

Delta rows restate lines of the extract (same ``order_item_id``) or bring
new lines. For each order item the latest landed version wins: greatest
``extract_date``, then ``loaded_at``, then ``file_name``, then ``line_no``.
Rows equal in (file_name, line_no) are repeated landings of one line.
Merging is idempotent: applying the same deltas again, in another order or
split into batches, gives the same table. ``apply_delta_batch`` carries a
batch through the whole stored star, updating dimensions only for the keys
the batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderstar.functions.dates import order_calendar_date
from orderstar.functions.money import exact_sum, to_double
from orderstar.operators.dedup import latest_row_per_key
from orderstar.operators.lookup import broadcast_if_small
from orderstar.plans.warehouse import (
    build_dim_category,
    build_dim_customer,
    build_dim_date,
    build_dim_product,
    build_fact_orders,
    number_region_pairs,
    number_shipping_pairs,
    region_pairs,
    run_concurrently,
    shipping_pairs,
    store_star_dimensions,
)
from orderstar.session import ensure_checkpoint_dir
from orderstar.schema import STAGING_NAMES
from orderstar.sources.extract import read_deltas, read_extract
from orderstar.sources.tables import TableStore, ledger_of

# Order of recency among delta rows, most significant first.
RECENCY = ["extract_date", "loaded_at", "file_name", "line_no"]


def latest_delta_rows(deltas: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The latest landed delta row per non-NULL ``key``, with ``columns``."""
    payload = [c for c in columns if c != key]
    return latest_row_per_key(deltas.where(F.col(key).isNotNull()), [key], RECENCY, payload)


def merge_deltas(staging: DataFrame, deltas: DataFrame) -> DataFrame:
    """Staging with every delta order item replaced by its latest delta row.

    Staging rows of items absent from the deltas stay unchanged, repeats
    kept; each delta item contributes exactly one row.
    """
    merged, _ = merge_delta_batch(staging, None, deltas)
    return merged


def merge_delta_batch(
    staging: DataFrame, applied: DataFrame | None, deltas: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge one batch of deltas, remembering which delta version each item holds.

    ``applied`` has one row per order item already replaced by a delta:
    order_item_id and the recency columns of that delta row. A batch row
    replaces an item only when it is more recent than the applied version,
    so batches may arrive in any order, or again, with the same result.
    Returns the merged staging rows and the updated ``applied``.
    """
    newer, applied_new = newer_delta_rows(applied, deltas)
    return _replace_items(staging, newer), applied_new


def newer_delta_rows(applied: DataFrame | None, deltas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The latest delta row of each item that is newer than its applied version, and the new ledger."""
    latest = latest_delta_rows(deltas, "order_item_id", RECENCY + STAGING_NAMES)
    if applied is None:
        newer = latest
        applied_rest = None
    else:
        previous = applied.select("order_item_id", F.struct(*RECENCY).alias("_prev"))
        candidates = latest.join(previous, "order_item_id", "left")
        newer = candidates.where(F.col("_prev").isNull() | (F.struct(*RECENCY) > F.col("_prev"))).drop("_prev")
    ensure_checkpoint_dir(deltas.sparkSession)
    newer = newer.checkpoint(eager=True)
    if applied is not None:
        applied_rest = applied.join(newer.select("order_item_id"), "order_item_id", "left_anti")
    versions = newer.select("order_item_id", *RECENCY)
    applied_new = versions if applied_rest is None else applied_rest.select(*versions.columns).unionByName(versions)
    return newer, applied_new


def _replace_items(staging: DataFrame, newer: DataFrame) -> DataFrame:
    # A batch is small beside staging, so its ids travel and staging stays where it is.
    kept = staging.join(broadcast_if_small(newer.select("order_item_id")), "order_item_id", "left_anti").select(*STAGING_NAMES)
    return kept.unionByName(newer.select(*STAGING_NAMES))


def merge_into_staging(store: TableStore, deltas: DataFrame, table: str = "stg_supply_chain") -> DataFrame:
    """Merge ``deltas`` into the stored staging table in place.

    The merged rows are written once, as a new version of the table, and
    the table is then switched to it; ``<table>__applied`` records the
    delta version each order item holds. A run stopped before the switch
    leaves staging as it was; one stopped after it finds the new rows
    already there and recomputes the same ones, so a restart, a repeated
    batch or batches in another order all give the same table.
    """
    ledger = ledger_of(table)
    applied = store.read(ledger) if store.exists(ledger) else None
    merged, applied_new = merge_delta_batch(store.read(table), applied, deltas)
    result = store.reload(table, merged)
    store.reload(ledger, applied_new)
    return result


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[tuple[str, str]], how: str) -> DataFrame:
    """Join where NULL key values match each other, as dimension keys do."""
    renamed = right.select(*[F.col(r).alias(f"_k{i}") for i, (_, r) in enumerate(keys)]).distinct()
    cond = None
    for i, (lcol, _) in enumerate(keys):
        term = left[lcol].eqNullSafe(renamed[f"_k{i}"])
        cond = term if cond is None else cond & term
    return left.join(renamed, cond, how)


def update_star_dimensions(store: TableStore, merged: DataFrame, changed: DataFrame) -> dict[str, DataFrame]:
    """Bring the stored dimensions up to date with ``merged`` staging, touching only changed keys.

    ``changed`` holds the staging rows a batch removed and added. A key's
    dimension row depends only on that key's lines, so rows of keys absent
    from ``changed`` are kept and only the others are rebuilt from their
    merged lines (a key whose lines are all gone loses its row). The small
    shipping and region pair sets are renumbered after the update, so ids
    equal those of a full rebuild. Dimensions not yet stored are built whole.
    """
    def natural(name, build, dim_key, line_key):
        def step():
            if not store.exists(name):
                return store.reload(name, build(merged))
            keys = changed.select(line_key.alias("_key"))
            kept = _null_safe_join(store.read(name), keys, [(dim_key, "_key")], "left_anti")
            lines = _null_safe_join(merged.withColumn("_key", line_key), keys, [("_key", "_key")], "left_semi")
            fresh = build(lines.drop("_key"))
            return store.reload(name, kept.unionByName(fresh.select(*kept.columns)))
        return step

    def numbered(name, pairs_of, number, id_col, dim_keys, line_keys):
        def step():
            if not store.exists(name):
                return store.reload(name, number(pairs_of(merged)))
            keys = changed.select(*[c.alias(f"_p{i}") for i, c in enumerate(line_keys)])
            pair_keys = [(d, f"_p{i}") for i, d in enumerate(dim_keys)]
            kept = _null_safe_join(store.read(name).drop(id_col), keys, pair_keys, "left_anti")
            with_keys = merged.select("*", *[c.alias(f"_p{i}") for i, c in enumerate(line_keys)])
            lines = _null_safe_join(with_keys, keys, [(f"_p{i}", f"_p{i}") for i in range(len(line_keys))], "left_semi")
            fresh = pairs_of(lines.drop(*[f"_p{i}" for i in range(len(line_keys))]))
            return store.reload(name, number(kept.unionByName(fresh.select(*kept.columns))))
        return step

    def dates():
        if not store.exists("dim_date"):
            return store.reload("dim_date", build_dim_date(merged))
        day = order_calendar_date("order_date")
        keys = changed.select(day.alias("_key")).where(F.col("_key").isNotNull())
        kept = store.read("dim_date").join(keys.distinct(), F.col("full_date") == F.col("_key"), "left_anti")
        lines = merged.withColumn("_key", day).join(keys.distinct(), "_key", "left_semi").drop("_key")
        return store.reload("dim_date", kept.unionByName(build_dim_date(lines)))

    steps = {
        "dim_customer": natural("dim_customer", build_dim_customer, "customer_id", F.col("customer_id")),
        "dim_product": natural("dim_product", build_dim_product, "product_id", F.col("product_card_id")),
        "dim_category": natural("dim_category", build_dim_category, "category_id", F.col("category_id")),
        "dim_shipping": numbered("dim_shipping", shipping_pairs, number_shipping_pairs, "shipping_id",
                                 ["shipping_mode", "delivery_status"],
                                 [F.col("shipping_mode"), F.col("delivery_status")]),
        "dim_region": numbered("dim_region", region_pairs, number_region_pairs, "region_id",
                               ["market", "region"], [F.col("market"), F.col("order_region")]),
        "dim_date": dates,
    }
    return run_concurrently(steps)


def apply_delta_batch(store: TableStore, deltas: DataFrame, table: str = "stg_supply_chain") -> DataFrame:
    """Apply one batch of delta files to the stored star; returns the new fact table.

    The batch's newer rows, the staging rows they replace and the merged
    staging rows are written first, the latter as a version that nobody reads yet. Dimensions are updated for the touched keys only and
    the fact is rebuilt map-only from the merged rows; staging and its
    applied-version ledger are switched last. A stop at any point leaves the
    ledger unchanged, so a rerun recomputes the same batch and ends with the
    same tables; a batch already applied changes nothing.
    """
    ledger = ledger_of(table)
    applied = store.read(ledger) if store.exists(ledger) else None
    staging = store.read(table)
    newer, applied_new = newer_delta_rows(applied, deltas)
    removed = staging.join(broadcast_if_small(newer.select("order_item_id")), "order_item_id", "left_semi").select(*STAGING_NAMES)
    changed = removed.unionByName(newer.select(*STAGING_NAMES)).checkpoint(eager=True)
    version = store.write_version(table, _replace_items(staging, newer))
    merged = store.spark.read.schema(staging.schema).parquet(version)
    dims = update_star_dimensions(store, merged, changed)
    fact = store.reload("fact_orders", build_fact_orders(merged, dims["dim_shipping"], dims["dim_region"]))
    store.switch(table, version)
    store.reload(ledger, applied_new)
    return fact


DAY_COUNTS = ["dim_customer", "dim_product", "dim_category", "dim_shipping", "dim_region", "dim_date", "fact_orders"]
DAY_SCHEMA = ", ".join(
    ["extract_date date", "staging_rows bigint", *(f"{name}_rows bigint" for name in DAY_COUNTS),
     "customers_changed bigint", "late_lines bigint", "sales double"])


def apply_daily_deltas(store: TableStore, deltas: DataFrame, table: str = "stg_supply_chain") -> DataFrame:
    """Apply the delta rows of each ``extract_date`` that is not finished yet to the stored star, in day order.

    After each day the star equals a full rebuild, and ``<table>__days`` gets a
    row that describes it; returns that table. A run stopped at any point goes
    on with the day it was at: ``<table>__day_begun`` names the customer
    dimension that this day began with, so its changes are counted in full. Rows
    that land for a finished day only later go through :func:`apply_delta_batch`.
    """
    spark, log, begun = store.spark, f"{table}__days", f"{table}__day_begun"
    finished = {row.extract_date for row in store.read(log).select("extract_date").collect()} if store.exists(log) else set()
    days = {row.extract_date for row in deltas.select("extract_date").distinct().collect()}
    for day in sorted(days - finished):
        start = store.read(begun).first() if store.exists(begun) else None
        if start is None or start.extract_date != day:
            start = store.reload(begun, spark.createDataFrame(
                [(day, store.location("dim_customer"))], "extract_date date, customers string")).first()
        before = spark.read.schema(store.read("dim_customer").schema).parquet(start.customers)
        apply_delta_batch(store, deltas.where(F.col("extract_date") == F.lit(day)), table)
        row = spark.createDataFrame([(day, *_describe_day(store, before, table))], DAY_SCHEMA)
        store.reload(log, store.read(log).union(row) if store.exists(log) else row)
    return store.read(log)


def _describe_day(store: TableStore, customers_before: DataFrame, table: str) -> tuple:
    """The values of DAY_SCHEMA after the date."""
    customers, fact = store.read("dim_customer"), store.read("fact_orders")
    # Set operations take NULLs as equal, and so does the count of structs.
    changed = customers.exceptAll(customers_before).union(customers_before.exceptAll(customers))
    changes = changed.agg(F.count_distinct(F.struct("customer_id"))).first()[0]
    late, sales = fact.agg(F.coalesce(F.sum("late_delivery_risk"), F.lit(0)), to_double(exact_sum("sales"))).first()
    return (*(store.read(name).count() for name in (table, *DAY_COUNTS)), changes, late, sales)


# Attributes of the customer dimension, by the staging column that delivers them.
CUSTOMER_ATTRIBUTES = {
    "customer_fname": "first_name", "customer_lname": "last_name", "customer_segment": "segment",
    "customer_city": "city", "customer_state": "state", "customer_country": "country",
    "customer_zipcode": "zipcode",
}


def upsert_customers(dim_customer: DataFrame, deltas: DataFrame) -> DataFrame:
    """Customers seen in the deltas take the attributes of their latest delta row.

    Other customers, and the NULL-key row, keep theirs; delta rows with a
    NULL customer_id change nothing.
    """
    latest = latest_delta_rows(deltas, "customer_id", ["customer_id", *CUSTOMER_ATTRIBUTES])
    updates = latest.select("customer_id", *[F.col(src).alias(dst) for src, dst in CUSTOMER_ATTRIBUTES.items()])
    kept = dim_customer.join(updates.select("customer_id"), "customer_id", "left_anti")
    return kept.select(*updates.columns).unionByName(updates)


def customer_history(dim_customer: DataFrame, deltas: DataFrame) -> DataFrame:
    """Every version of each customer's attributes, with the days on which it held.

    The dimension's row comes first, valid since ever. A day's last delta row
    starts a new version if any attribute differs from the version before.
    Each customer has one row per day at most, so the window stays small
    even for a customer with a large share of all lines.
    """
    names = list(CUSTOMER_ATTRIBUTES.values())
    days = latest_row_per_key(
        deltas.where("customer_id is not null"), ["customer_id", "extract_date"], RECENCY[1:], list(CUSTOMER_ATTRIBUTES))
    later = days.select("customer_id", *[F.col(src).alias(dst) for src, dst in CUSTOMER_ATTRIBUTES.items()],
                        F.col("extract_date").alias("valid_from"))
    rows = dim_customer.select("customer_id", *names, F.lit(None).cast("date").alias("valid_from")).unionByName(later)
    in_time = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first())
    before = F.lag(F.struct(*names)).over(in_time)
    versions = rows.withColumn("_before", before).where(F.col("_before").isNull() | ~F.col("_before").eqNullSafe(F.struct(*names)))
    ends = F.lead("valid_from").over(in_time)
    return versions.select("customer_id", F.row_number().over(in_time).alias("version"), *names, "valid_from",
                           ends.alias("valid_to"), ends.isNull().alias("is_current"))


def _distinct_landings(deltas: DataFrame, columns: list[str]) -> DataFrame:
    """One row per landed (file_name, line_no) with ``columns`` and its copy count.

    Copies are identical, so grouping by the line and its columns keeps
    exactly one of them, with a hash aggregate.
    """
    keys = ["file_name", "line_no"] + [c for c in columns if c not in ("file_name", "line_no")]
    return deltas.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))


def late_arrival_report(deltas: DataFrame, lag_days: int = 14) -> DataFrame:
    """Per extract day: landed, parsed and late lines, and the longest lag in days."""
    lines = _distinct_landings(deltas, ["extract_date", "order_date"])
    lag = F.date_diff(F.col("extract_date"), F.col("_ordered"))
    return (
        lines.withColumn("_ordered", order_calendar_date("order_date"))
        .groupBy("extract_date")
        .agg(
            F.count(F.lit(1)).alias("landed_lines"),
            F.count("_ordered").alias("parsed_lines"),
            F.count(F.when(lag > lag_days, F.lit(1))).alias("late_lines"),
            F.max(lag).cast("int").alias("max_lag_days"),
        )
        .orderBy("extract_date")
    )


def delta_file_audit(deltas: DataFrame, extract: DataFrame) -> DataFrame:
    """Per delta file: rows, repeated landings, restated versus new lines, first arrival."""
    lines = _distinct_landings(deltas, ["order_item_id", "extract_date", "loaded_at"])
    known = extract.select("order_item_id").where(F.col("order_item_id").isNotNull()).distinct() \
        .withColumn("_restated", F.lit(True))
    flagged = lines.join(known, "order_item_id", "left")
    return (
        flagged.groupBy("file_name")
        .agg(
            F.min("extract_date").alias("extract_date"),
            F.sum("copies").cast("bigint").alias("rows"),
            F.count_distinct("line_no").alias("distinct_lines"),
            F.count_distinct(F.when(F.col("_restated"), F.col("line_no"))).alias("restated_lines"),
            F.min("loaded_at").alias("first_loaded_at"),
        )
        .select(
            "file_name", "extract_date", "rows", "distinct_lines",
            (F.col("rows") - F.col("distinct_lines")).alias("repeated_rows"),
            "restated_lines",
            (F.col("distinct_lines") - F.col("restated_lines")).alias("new_lines"),
            "first_loaded_at",
        )
        .orderBy("file_name")
    )


def repeated_landings(deltas: DataFrame) -> DataFrame:
    """(file_name, line_no) landed more than once, with the number of copies."""
    return (
        deltas.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def shipping_outcome_changes(extract: DataFrame, deltas: DataFrame) -> DataFrame:
    """Order items restated by the deltas, counted per (old status, new status)."""
    latest = latest_delta_rows(deltas, "order_item_id", ["order_item_id", "delivery_status"]) \
        .select("order_item_id", F.col("delivery_status").alias("new_status"))
    old = extract.select("order_item_id", F.col("delivery_status").alias("old_status")) \
        .where(F.col("order_item_id").isNotNull()).distinct()
    return (
        old.join(latest, "order_item_id")
        .groupBy("old_status", "new_status")
        .agg(F.count(F.lit(1)).alias("items"))
        .orderBy(F.col("old_status").asc_nulls_last(), F.col("new_status").asc_nulls_last())
    )


# Jobs over a folder of source tables ---------------------------------------------------


def run_incremental_staging_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging starts as the extract; merge all delta files into it.

    The merge is computed from the extract directly and written once as the
    new version of the staging table, with a fresh applied-version ledger;
    later batches go through :func:`merge_into_staging`.
    """
    store = TableStore(spark)
    merged, applied = merge_delta_batch(read_extract(spark, source_dir), None, read_deltas(spark, source_dir))
    result = store.replace("stg_supply_chain", merged)
    store.replace(ledger_of("stg_supply_chain"), applied)
    return result


def run_incremental_fact_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the star from the extract, then apply all delta files as one batch.

    The dimensions are updated only for keys the deltas touch; the fact
    equals a full rebuild over merged staging, ids included.
    """
    store = TableStore(spark)
    staging = store.replace("stg_supply_chain", read_extract(spark, source_dir))
    store_star_dimensions(store, staging)
    return apply_delta_batch(store, read_deltas(spark, source_dir))


def run_daily_delta_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all days that are not finished yet. The first run builds the star from the extract."""
    store = TableStore(spark)
    if not store.exists("stg_supply_chain__day_begun"):
        staging = store.replace("stg_supply_chain", read_extract(spark, source_dir))
        dims = store_star_dimensions(store, staging)
        store.reload("fact_orders", build_fact_orders(staging, dims["dim_shipping"], dims["dim_region"]))
    return apply_daily_deltas(store, read_deltas(spark, source_dir))


def run_customer_dimension_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build dim_customer from the extract, then upsert the delta customers in place."""
    store = TableStore(spark)
    current = store.reload("dim_customer", build_dim_customer(read_extract(spark, source_dir)))
    return store.reload("dim_customer", upsert_customers(current, read_deltas(spark, source_dir)))


def run_customer_dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every version of each customer as dim_customer_history."""
    history = customer_history(build_dim_customer(read_extract(spark, source_dir)), read_deltas(spark, source_dir))
    return TableStore(spark).replace("dim_customer_history", history)


def run_late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_arrival_report(read_deltas(spark, source_dir))


def run_delta_file_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit the delta files and quarantine their repeated landings."""
    deltas = read_deltas(spark, source_dir)
    TableStore(spark).replace("delta_repeated_landings", repeated_landings(deltas))
    return delta_file_audit(deltas, read_extract(spark, source_dir))


def run_shipping_outcome_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return shipping_outcome_changes(read_extract(spark, source_dir), read_deltas(spark, source_dir))
