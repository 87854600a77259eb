"""Operators against brute force on random inputs, and invariants across reports."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderstar.operators.dedup import first_row_per_key, latest_row_per_key
from orderstar.operators.surrogate import dense_ids
from orderstar.plans import analytics as A
from orderstar.plans.warehouse import build_dim_customer, fact_lines
from orderstar.sources.extract import read_extract

texts = st.one_of(st.none(), st.sampled_from(["", "a", "A", "a ", "b", "É", "z"]))
ints = st.one_of(st.none(), st.integers(-3, 3))
rows_strategy = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), texts, ints), min_size=0, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _key(t):
    """Ascending order with NULLs last, text by code point."""
    return tuple((v is None, "" if v is None else v) for v in t)


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_first_row_per_key_matches_brute_force(spark, rows, parts):
    df = spark.createDataFrame(rows, "k int, a string, b int").repartition(parts)
    got = {r.k: (r.a, r.b) for r in first_row_per_key(df, ["k"], ["a", "b"]).collect()}
    expected = {}
    for k, a, b in rows:
        if k not in expected or _key((a, b)) < _key(expected[k]):
            expected[k] = (a, b)
    assert got == expected


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(1, 5))
def test_latest_row_per_key_matches_brute_force(spark, rows, parts):
    data = [(k, b if b is not None else 0, i, a) for i, (k, a, b) in enumerate(rows)]
    df = spark.createDataFrame(data, "k int, day int, seq int, a string").repartition(parts)
    got = {r.k: r.seq for r in latest_row_per_key(df, ["k"], ["day", "seq"], ["a"]).collect()}
    expected = {}
    for k, day, seq, _ in data:
        if k not in expected or (day, seq) > expected[k]:
            expected[k] = (day, seq)
    assert got == {k: v[1] for k, v in expected.items()}


@SETTINGS
@given(rows=rows_strategy, parts=st.integers(1, 6))
def test_dense_ids_match_sorted_enumeration(spark, rows, parts):
    pairs = sorted({(a, b) for _, a, b in rows}, key=_key)
    df = spark.createDataFrame(pairs, "a string, b int").repartition(parts)
    got = sorted((r.id, r.a, r.b) for r in dense_ids(df, ["a", "b"], "id").collect())
    assert [(i, a, b) for i, (a, b) in enumerate(pairs, start=1)] == got


def test_revenue_agrees_across_reports(spark, odd_dir):
    staging = read_extract(spark, odd_dir)
    lines = fact_lines(staging)
    summary = A.sales_summary(lines)
    total = sum(r.total_sales or 0.0 for r in summary.collect())
    kpi = A.kpi_totals(summary).first().total_sales
    customers = sum(r.revenue or 0.0 for r in A.customer_analysis(lines, build_dim_customer(staging)).collect())
    history = sum(r.revenue or 0.0 for r in A.customer_order_history(lines).collect())
    orders = sum(r.sales or 0.0 for r in A.order_totals(lines).collect())
    no_customer = sum(r.sales for r in lines.where("customer_id IS NULL AND NOT isnan(sales)").collect()
                      if r.sales is not None)
    no_order = sum(r.sales for r in lines.where("order_id IS NULL AND NOT isnan(sales)").collect()
                   if r.sales is not None)
    assert math.isclose(total, kpi, rel_tol=1e-12)
    assert math.isclose(customers + no_customer, total, rel_tol=1e-9)
    assert math.isclose(history, customers, rel_tol=1e-9)
    assert math.isclose(orders + no_order, total, rel_tol=1e-9)


fields = st.lists(st.text(alphabet=['a', 'b', ' ', ',', '"', 'é', '1'], max_size=6), min_size=1, max_size=6)


@SETTINGS
@given(records=st.lists(fields, min_size=1, max_size=12))
def test_csv_field_splitting_matches_csv_module(spark, records):
    import csv
    import io

    from pyspark.sql import functions as F

    from orderstar.sources.csv_lines import split_record

    texts = []
    for rec in records:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(rec)
        texts.append(buf.getvalue())
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: list(r.f) for r in df.select("i", split_record(F.col("t")).alias("f")).collect()}
    for i, t in enumerate(texts):
        expected = [v if v != "" else None for v in next(csv.reader([t]))] if t else [None]
        assert got[i] == expected, t


def test_file_without_final_line_break(spark, scratch_dir):
    from orderstar.sources.csv_files import read_file_lines

    with open(f"{scratch_dir}/x.csv", "wb") as fh:
        fh.write(b"Type,Sales\r\nDEBIT,1.5\r\nCASH,2")
    got = sorted((r.line_no, bytes(r.line)) for r in read_file_lines(spark, scratch_dir).collect())
    assert got == [(1, b"Type,Sales"), (2, b"DEBIT,1.5"), (3, b"CASH,2")]
