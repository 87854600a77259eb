"""Small made-up inputs with the rows that the jobs must give for them, written by hand."""

from __future__ import annotations

import datetime as dt

from orderstar.functions.money import exact_sum, to_double
from orderstar.plans import analytics, incremental, products, warehouse
from orderstar.plans.model import model_input, score_lines, train_late_delivery_model
from orderstar.schema import DELTA_SCHEMA, STAGING_COLUMNS
from orderstar.sources.csv_lines import inferred_types, load_report, parse_extract_lines
from orderstar.sources.tables import TableStore

DAY = dt.date(2025, 4, 1)


def extract(spark, *lines: dict):
    schema = ", ".join(f"{name} {kind}" for name, kind in STAGING_COLUMNS)
    return spark.createDataFrame([tuple(line.get(name) for name, _ in STAGING_COLUMNS) for line in lines], schema)


def deltas(spark, *lines: dict):
    rows = []
    for k, line in enumerate(lines):
        day = line.get("extract_date", DAY)
        full = {"file_name": f"{day}.csv", "line_no": k + 2, "extract_date": day, "loaded_at": dt.datetime(2025, 7, 1), **line}
        rows.append(tuple(full.get(name) for name in DELTA_SCHEMA.names))
    return spark.createDataFrame(rows, DELTA_SCHEMA)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def csv_lines(spark, *lines: str):
    return spark.createDataFrame([("f.csv", k + 1, bytearray(x.encode())) for k, x in enumerate(lines)],
                                 "file_name string, line_no int, line binary")


def test_tiny_amounts_add_up(spark):
    assert spark.range(10_000).selectExpr("0.00004D AS x").agg(to_double(exact_sum("x"))).first()[0] == 0.4


def test_long_quoted_fields_are_read_whole(spark):
    text = 'a, "b" ' * 1500
    quoted = text.replace('"', '""')
    lines = csv_lines(spark, "Product Description,Sales", f'"{quoted}",5')
    assert rows(parse_extract_lines(lines).select("product_description", "sales")) == [(text, 5.0)]
    assert inferred_types(lines).where("column_name = 'product_description'").first().data_type == "string"


def test_load_report_counts_and_stores_what_does_not_fit(spark, scratch_dir):
    lines = csv_lines(spark, "Order Id,Sales,Market", "1,2.5,EU", " 2,1e3,", "x,NaN,US", "5.0,,", "1,2", "9,1.5,a,b")
    store = TableStore(spark, database="load_report", root=scratch_dir)
    assert rows(load_report(lines, store)) == [("f.csv", 6, 2, 6, 3)]
    assert rows(store.read("stg_rejected_values")) == [
        ("f.csv", 3, "order_id", " 2"), ("f.csv", 4, "order_id", "x"), ("f.csv", 5, "order_id", "5.0"),
        ("f.csv", 6, None, "1,2"), ("f.csv", 7, None, "9,1.5,a,b"),
    ]


def test_sales_summary_skips_nan_and_keeps_undated_lines(spark):
    staging = extract(
        spark,
        {"order_id": 1, "order_date": "1/5/2024 9:00", "sales": 10.1, "order_profit_per_order": 1.0, "order_item_quantity": 1},
        {"order_id": 1, "order_date": "01/31/2024 23:59", "sales": float("nan"), "order_item_quantity": 2},
        {"order_id": 2, "order_date": "2/30/2024 1:00", "sales": 5.0, "order_item_quantity": 4},
    )
    found = [tuple(r) for r in analytics.sales_summary(warehouse.fact_lines(staging)).collect()]
    assert found == [(dt.date(2024, 1, 1), 10.1, 1.0, 3, 1), (None, 5.0, None, 4, 1)]


def test_latest_landed_version_of_an_item_wins(spark):
    staging = extract(spark, {"order_item_id": 1, "order_status": "old"}, {"order_item_id": 2, "order_status": "kept"})
    batch = deltas(
        spark,
        {"order_item_id": 1, "order_status": "newest", "extract_date": DAY + dt.timedelta(1)},
        {"order_item_id": 1, "order_status": "newer"},
        {"order_item_id": 3, "order_status": "added"},
    )
    merged = incremental.merge_deltas(staging, batch).select("order_item_id", "order_status")
    assert rows(merged) == [(1, "newest"), (2, "kept"), (3, "added")]


def test_customer_history_starts_a_version_only_where_attributes_change(spark):
    dim = warehouse.build_dim_customer(extract(spark, {"customer_id": 1, "customer_city": "Lyon"}))
    days = [DAY + dt.timedelta(k) for k in range(3)]
    batch = deltas(spark, *[{"customer_id": 1, "customer_city": c, "extract_date": d} for c, d in zip(["Lyon", "Nice", "Nice"], days, strict=True)],
                   {"customer_id": 2, "extract_date": DAY})
    found = incremental.customer_history(dim, batch).select("customer_id", "version", "city", "valid_from", "valid_to", "is_current")
    assert rows(found) == [
        (1, 1, "Lyon", None, days[1], False), (1, 2, "Nice", days[1], None, True), (2, 1, None, DAY, None, True),
    ]


def test_pairs_of_products_and_their_lift(spark):
    lines = [(1, 7), (1, 8), (1, 8), (2, 7), (2, 8), (3, 7), (4, 9), (None, 7)]
    found = products.products_bought_together(extract(spark, *[{"order_id": o, "product_card_id": p} for o, p in lines]))
    assert rows(found) == [(7, 8, 2, 3, 2, 2 * 4 / 6)]


def test_model_learns_a_planted_signal_and_scores_unlabelled_lines(spark):
    # Late exactly when sent by "slow"; every tenth line has no flag.
    lines = [{"order_item_id": k, "order_id": k, "shipping_mode": ["slow", "fast"][k % 2],
              "late_delivery_risk": None if k % 10 == 0 else 1 - k % 2} for k in range(400)]
    plans = spark.createDataFrame([], "order_id long, carrier string, warehouse string, distance_km double, promised_date date")
    data = model_input(extract(spark, *lines), plans)
    scored = score_lines(train_late_delivery_model(data), data).collect()
    assert len(scored) == 400 and all(r.predicted_late == 1 - r.order_item_id % 2 for r in scored)


def test_numbers_with_exponents_are_numbers(spark):
    lines = csv_lines(spark, "Sales,Market", "1.0E-4,1e", "2,EU")
    assert rows(parse_extract_lines(lines).select("sales"))[0] == (0.0001,)
    assert [r.data_type for r in inferred_types(lines).where("column_name IN ('sales', 'market')").orderBy("column_name").collect()] == ["string", "double"]
