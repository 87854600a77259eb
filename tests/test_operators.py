"""Operators: repeatable dedup, dense ids, lookups and exact sums."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderstar.functions.money import exact_sum, to_double
from orderstar.operators.dedup import first_row_per_key, latest_row_per_key
from orderstar.operators.lookup import lookup_left
from orderstar.operators.surrogate import dense_ids


def test_first_row_sorts_nulls_last_and_keeps_null_key(spark):
    rows = [(1, "b", 2), (1, "a", None), (1, "a", 1), (2, None, 5), (2, "z", None), (None, "q", 1), (None, "p", 9)]
    df = spark.createDataFrame(rows, "k int, a string, b int").repartition(3)
    got = {r.k: (r.a, r.b) for r in first_row_per_key(df, ["k"], ["a", "b"]).collect()}
    assert got == {1: ("a", 1), 2: ("z", None), None: ("p", 9)}


def test_first_row_compares_text_by_code_point(spark):
    df = spark.createDataFrame([(1, "consumer"), (1, "Consumer "), (1, "Zulu"), (1, "Émile")], "k int, s string")
    assert first_row_per_key(df, ["k"], ["s"]).first().s == "Consumer "


def test_latest_row_wins_by_recency_columns(spark):
    rows = [(7, 1, 5, "old"), (7, 2, 1, "new"), (7, 2, 0, "older"), (8, 1, 1, "only")]
    df = spark.createDataFrame(rows, "k int, day int, seq int, v string")
    got = {r.k: r.v for r in latest_row_per_key(df, ["k"], ["day", "seq"], ["v"]).collect()}
    assert got == {7: "new", 8: "only"}


def test_dense_ids_number_by_sort_order_across_partitions(spark):
    keys = [(f"m{i % 7}", None if i % 11 == 0 else f"r{i}") for i in range(300)]
    df = spark.createDataFrame(keys, "market string, region string").distinct().repartition(9)
    got = dense_ids(df, ["market", "region"], "id").collect()
    expected = sorted({k for k in keys}, key=lambda t: (t[0], t[1] is None, t[1] or ""))
    by_id = sorted(got, key=lambda r: r.id)
    assert [r.id for r in by_id] == list(range(1, len(expected) + 1))
    assert [(r.market, r.region) for r in by_id] == expected


def test_dense_ids_repeat_under_other_partitionings(spark):
    df = spark.createDataFrame([(f"k{i:03d}",) for i in range(50)], "k string")
    a = {r.k: r.id for r in dense_ids(df.repartition(2), ["k"], "id").collect()}
    b = {r.k: r.id for r in dense_ids(df.repartition(13), ["k"], "id").collect()}
    assert a == b


def test_lookup_left_keeps_unmatched_and_null_keys(spark):
    fact = spark.createDataFrame([("A", "x"), ("A", None), ("B", "y"), (None, "x")], "m string, s string")
    dim = spark.createDataFrame([(1, "A", "x"), (2, "B", "z"), (3, None, "x")], "id long, m string, s string")
    got = lookup_left(fact, dim, [("m", "m"), ("s", "s")], ["id"]).collect()
    assert sorted((r.m or "", r.s or "", r.id) for r in got) == [
        ("", "x", None), ("A", "", None), ("A", "x", 1), ("B", "y", None)]


def test_exact_sum_does_not_drift_and_skips_nan(spark):
    values = [0.1] * 10 + [float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    row = df.agg(to_double(exact_sum("x")).alias("exact"), F.sum("x").alias("plain")).first()
    assert row.exact == 1.0
    empty = spark.createDataFrame([(None,), (float("nan"),)], "x double").agg(to_double(exact_sum("x"))).first()[0]
    assert empty is None


def test_lookup_beyond_the_broadcast_limit_joins_by_shuffle(spark):
    fact = spark.createDataFrame([("A", "x"), ("B", "y"), (None, "x")], "m string, s string")
    dim = spark.createDataFrame([(1, "A", "x"), (2, "B", "y")], "id long, m string, s string")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = lookup_left(fact, dim, [("m", "m"), ("s", "s")], ["id"], max_bytes=1)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        rows = sorted((r.m or "", r.id or 0) for r in joined.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "BroadcastHashJoin" not in plan
    assert rows == [("", 0), ("A", 1), ("B", 2)]
