"""Customer reports against brute force and worked examples."""

from __future__ import annotations

import random

import duckdb
from pyspark.sql import functions as F

from orderstar.operators.components import connected_components
from orderstar.plans.customers import (
    customer_identity_map,
    customer_texts,
    daily_customer_sketches,
    reorder_waiting_time,
    shared_customers,
    similar_texts,
)
from orderstar.schema import STAGING_SCHEMA
from orderstar.sources.extract import read_extract


def extract_of(spark, rows: list[dict]):
    return spark.createDataFrame([tuple(row.get(f.name) for f in STAGING_SCHEMA) for row in rows], STAGING_SCHEMA)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[j - 1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def persons_by_all_pairs(texts: list[tuple[int, str]], ids: set[int]) -> dict[int, int]:
    person = {i: i for i in ids}
    links = [(i, j) for i, a in texts for j, b in texts if i < j and abs(len(a) - len(b)) <= 2 and edits(a, b) <= 2]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            least = min(person[i], person[j])
            changed |= person[i] != least or person[j] != least
            person[i] = person[j] = least
    return person


def test_misspelled_customers_are_one_person(spark):
    # Made-up names with typing errors of every kind, at every place, near and far apart.
    rng = random.Random(7)
    rows = []
    for i in range(160):
        if i % 4 and rows:
            row = dict(rng.choice(rows))
            for _ in range(rng.randint(0, 3)):
                field = rng.choice(["customer_fname", "customer_lname", "customer_street"])
                text, k = row[field], rng.randrange(len(row[field]) + 1)
                row[field] = text[:k] + rng.choice(["", "x", "é "]) + text[k + rng.randint(0, 1):] or "x"
        else:
            name = ["".join(rng.choices("abcdé", k=rng.randint(1, 9))) for _ in range(3)]
            row = {"customer_fname": name[0], "customer_lname": name[1], "customer_street": f"{i} {name[2]} street"}
        rows.append({**row, "customer_id": 1000 - i})
    rows += [{"customer_id": 3000}, {"customer_id": None, "customer_fname": "a", "customer_lname": "b", "customer_street": "c"}]
    rows += [{**rows[0], "customer_id": 3001, "customer_fname": f"  {rows[0]['customer_fname'].upper()} "}] * 2
    extract = extract_of(spark, rows)
    texts = [(r.customer_id, r.text) for r in customer_texts(extract).collect()]
    expected = persons_by_all_pairs(texts, {r["customer_id"] for r in rows} - {None})
    found = customer_identity_map(extract).collect()
    assert {r.customer_id: r.person_id for r in found} == expected and len(found) == len(expected)
    people = list(expected.values())
    assert all(r.id_count == people.count(r.person_id) for r in found)
    assert len(set(people)) < 120


def test_similar_texts_equal_all_pairs(spark):
    rng = random.Random(8)
    texts = list(dict.fromkeys("".join(rng.choices("ab", k=rng.randint(0, 12))) for _ in range(250)))
    table = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    for most in range(3):
        found = [tuple(sorted(r)) for r in similar_texts(table, most).collect()]
        expected = {(i, j) for j, b in enumerate(texts) for i, a in enumerate(texts[:j]) if edits(a, b) <= most}
        assert set(found) == expected and len(found) == len(expected)


def test_links_are_computed_once(spark):
    rows = spark.sparkContext.accumulator(0)

    def link(batches):
        for batch in batches:
            rows.add(batch.num_rows)
            yield batch

    links = spark.range(40).selectExpr("id AS a", "id + 1 AS b").mapInArrow(link, "a long, b long")
    assert connected_components(links).where("component = 0").count() == 41
    assert rows.value == 40


def test_components_of_a_long_chain(spark):
    order = random.Random(1).sample(range(300), 300)
    links = spark.createDataFrame([*zip(order, order[1:]), (500, 501), (501, 500), (700, 700)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(300), 0), 500: 500, 501: 500, 700: 700}


def test_waits_without_return_count_as_waiting(spark):
    days = {1: [1, 3, 10], 2: [1, 3], 3: [5], 4: [10]}
    rows = [{"customer_id": c, "order_date": f"1/{d}/2024 1:00"} for c, known in days.items() for d in known + known[:1]]
    found = [tuple(r) for r in reorder_waiting_time(extract_of(spark, rows)).orderBy("days").collect()]
    # Waits: 2, 7 and 0+ of customer 1; 2 and 7+ of customer 2; 5+ and 0+ of customers 3 and 4.
    assert [r[:3] for r in found] == [(2, 5, 2), (7, 2, 1)]
    assert abs(found[0][3] - 3 / 5) < 1e-12 and abs(found[1][3] - 3 / 10) < 1e-12
    assert reorder_waiting_time(extract_of(spark, [])).count() == 0


def test_daily_sketches_estimate_shared_customers(spark, data_root):
    source = f"{data_root}/sf0.1"
    sketches = daily_customer_sketches(read_extract(spark, source))
    found = {(r.market_a, r.market_b): r.est_shared_customers for r in shared_customers(sketches).collect()}
    exact = duckdb.sql(f"""
        WITH m AS (SELECT DISTINCT market, customer_id FROM read_parquet('{source}/supply_extract.parquet')
                   WHERE market IS NOT NULL AND customer_id IS NOT NULL)
        SELECT a, b, (SELECT COUNT(*) FROM m x JOIN m y USING (customer_id) WHERE x.market = a AND y.market = b),
               (SELECT COUNT(DISTINCT customer_id) FROM m WHERE market IN (a, b))
        FROM (SELECT DISTINCT market AS a FROM m), (SELECT DISTINCT market AS b FROM m) WHERE a < b""").fetchall()
    assert len(found) == len(exact)
    assert all(abs(found[a, b] - shared) <= 0.05 * either for a, b, shared, either in exact)


def test_shared_customers_of_large_markets(spark):
    # More customers than a sketch keeps, so the estimate is one.
    lines = spark.range(150_000).select(F.explode(F.when(F.col("id") % 3 == 0, F.array(F.lit("a"), F.lit("b"))).otherwise(
        F.array(F.when(F.col("id") % 3 == 1, "a").otherwise("b")))).alias("market"), F.col("id").alias("customer_id"), F.lit(None).cast("string").alias("order_date"))
    (row,) = shared_customers(daily_customer_sketches(lines)).collect()
    assert abs(row.est_shared_customers - 50_000) < 0.05 * 150_000
