"""CSV extract files given as raw lines, checked against Python's csv module."""

from __future__ import annotations

import csv
import math
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from orderstar.schema import HEADER_MAP, STAGING_COLUMNS, STAGING_NAMES
from orderstar.sources.csv_lines import header_audit, inferred_types, parse_extract_lines
from tests.compare import assert_same_rows

DISPLAY = list(HEADER_MAP)


def _files_from_rows(rows):
    files = defaultdict(list)
    for name, no, line in rows:
        files[name].append((no, bytes(line)))
    out = {}
    for name, lines in files.items():
        lines.sort()
        raw = [b for _, b in lines]
        try:
            text = [b.decode("utf-8") for b in raw]
            utf8 = True
        except UnicodeDecodeError:
            text = [b.decode("latin-1") for b in raw]
            utf8 = False
        out[name] = (utf8, [next(csv.reader([t])) if t else [""] for t in text])
    return out


def _typed(value, dtype):
    if value is None or value == "":
        return None
    if dtype == "string":
        return value
    try:
        return float(value) if dtype == "double" else int(value)
    except ValueError:
        return None


def brute_force_staging(rows):
    result = []
    for _, (_, records) in sorted(_files_from_rows(rows).items()):
        header = [HEADER_MAP.get(h) for h in records[0]]
        pos = {}
        for i, name in enumerate(header):
            if name and name not in pos:
                pos[name] = i
        for rec in records[1:]:
            result.append(tuple(
                _typed(rec[pos[n]] if n in pos and pos[n] < len(rec) else None, t) for n, t in STAGING_COLUMNS))
    return result


def brute_force_audit(rows):
    out = []
    for name, (utf8, records) in sorted(_files_from_rows(rows).items()):
        header = records[0]
        mapped = {HEADER_MAP[h] for h in header if h in HEADER_MAP}
        out.append((name, utf8, len(records) - 1, len(header),
                    tuple(h for h in header if h not in HEADER_MAP),
                    tuple(n for n in STAGING_NAMES if n not in mapped)))
    return out


def _line(values):
    buf = []
    for v in values:
        s = "" if v is None else str(v)
        buf.append('"' + s.replace('"', '""') + '"' if any(c in s for c in ',"') else s)
    return ",".join(buf)


def made_up_lines():
    """Made-up extract files for the test: quoting, encodings and header layouts vary."""
    base = {n: f"v_{n}" for n in STAGING_NAMES}
    base.update({"days_for_shipping_real": 3, "order_id": 12, "sales": 10.5, "customer_zipcode": 2147483647,
                 "order_item_id": 99, "late_delivery_risk": 1})
    rows = []
    # UTF-8, standard header; quoted commas, doubled quotes, empty and NaN values, a long text.
    rows.append(("a.csv", 1, _line(DISPLAY).encode()))
    r1 = dict(base, product_name='Tent 894, 12" edition', customer_fname="Ça", sales="NaN", product_description=None)
    r2 = dict(base, product_name='Glove "Pro"', order_date="2/30/2024 1:00", customer_lname="", order_id=13)
    r3 = dict(base, product_description="x" * 5000, order_city='a,"b",c')
    for i, r in enumerate([r1, r2, r3], start=2):
        rows.append(("a.csv", i, _line([r[HEADER_MAP[h]] for h in DISPLAY]).encode()))
    # Latin-1, columns reordered, an extra column and one column missing.
    header_b = list(reversed(DISPLAY))
    header_b.remove("Product Description")
    header_b.append("Export Batch")
    rows.append(("b.csv", 1, _line(header_b).encode("latin-1")))
    r4 = dict(base, customer_city="Bégu", order_id=None)
    rows.append(("b.csv", 2, _line([r4.get(HEADER_MAP.get(h), "batch-7") for h in header_b]).encode("latin-1")))
    # A header alone.
    rows.append(("c.csv", 1, _line(DISPLAY[:5]).encode()))
    return rows


@pytest.fixture(scope="module")
def made_up(spark):
    rows = made_up_lines()
    return rows, spark.createDataFrame(rows, "file_name string, line_no int, line binary")


def test_records_match_csv_module(made_up):
    rows, df = made_up
    actual = [tuple(r) for r in parse_extract_lines(df).collect()]
    assert_same_rows(actual, brute_force_staging(rows))


def test_header_audit_matches_csv_module(made_up):
    rows, df = made_up
    actual = [tuple(r) for r in header_audit(df).collect()]
    assert_same_rows(actual, brute_force_audit(rows), ordered=True)


def test_latin1_file_is_decoded(made_up):
    _, df = made_up
    cities = {r.customer_city for r in parse_extract_lines(df).collect()}
    assert "Bégu" in cities


def _classify(values):
    present = [v for v in values if v not in (None, "")]
    if not present:
        return "string"
    if all(re.fullmatch(r"[+-]?[0-9]+", v) for v in present):
        return "int" if all(-2**31 <= int(v) < 2**31 for v in present) else "bigint"
    if all(v == "NaN" or re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v) for v in present):
        return "double"
    return "string"


def brute_force_types(rows):
    columns = defaultdict(list)
    for _, (_, records) in _files_from_rows(rows).items():
        header = [HEADER_MAP.get(h) for h in records[0]]
        for rec in records[1:]:
            for i, name in enumerate(header):
                if name and i < len(rec):
                    columns[name].append(rec[i])
    return [(i + 1, n, _classify(columns[n]), True) for i, n in enumerate(STAGING_NAMES)]


def test_inferred_types_match_csv_module(made_up):
    rows, df = made_up
    actual = [tuple(r) for r in inferred_types(df).collect()]
    assert_same_rows(actual, brute_force_types(rows), ordered=True)
    types = {r[1]: r[2] for r in actual}
    assert types["sales"] == "double" and types["customer_zipcode"] == "int" and types["order_date"] == "string"


@pytest.mark.parametrize("source", ["sf0.001", "odd"])
def test_delivered_files_match_csv_module(spark, data_root, source):
    path = f"{data_root}/{source}/extract_csv_lines.parquet"
    rows = [(r["file_name"], r["line_no"], r["line"]) for r in pq.read_table(path).to_pylist()]
    df = spark.read.parquet(path)
    assert_same_rows([tuple(r) for r in parse_extract_lines(df).collect()], brute_force_staging(rows))
    assert_same_rows([tuple(r) for r in header_audit(df).collect()], brute_force_audit(rows), ordered=True)
    assert_same_rows([tuple(r) for r in inferred_types(df).collect()], brute_force_types(rows), ordered=True)


def test_nan_is_kept(made_up):
    _, df = made_up
    sales = [r.sales for r in parse_extract_lines(df).collect() if r.sales is not None]
    assert any(math.isnan(s) for s in sales)


def test_files_on_storage_read_like_their_lines(spark, made_up, scratch_dir):
    from orderstar.sources.csv_files import read_extract_files, read_file_lines

    rows, _ = made_up
    files = defaultdict(list)
    for name, no, line in rows:
        files[name].append((no, line))
    for i, (name, lines) in enumerate(sorted(files.items())):
        ending = b"\r\n" if i % 2 else b"\n"
        with open(f"{scratch_dir}/{name}", "wb") as fh:
            fh.write(ending.join(line for _, line in sorted(lines)) + ending)
    back = [(r.file_name, r.line_no, bytes(r.line)) for r in read_file_lines(spark, scratch_dir).collect()]
    assert sorted(back) == sorted((n, no, bytes(line)) for n, no, line in rows)
    actual = [tuple(r) for r in read_extract_files(spark, scratch_dir).collect()]
    assert_same_rows(actual, brute_force_staging(rows))


def test_large_files_are_read_by_several_tasks(spark, scratch_dir):
    from orderstar.sources.csv_files import read_file_lines

    # Made-up lines, some of them Latin-1.
    files = {f"{name}.csv": [b"%d caf\xe9 " % k + b"x" * (k % 50) for k in range(n)] for name, n in (("a b+c", 300), ("d%20e", 70))}
    for name, lines in files.items():
        with open(f"{scratch_dir}/{name}", "wb") as fh:
            fh.write(b"\r\n".join(lines))
    setting = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, "1000")
    try:
        read = read_file_lines(spark, scratch_dir)
        tasks = read.rdd.getNumPartitions()
        found = sorted((r.file_name, r.line_no, bytes(r.line)) for r in read.collect())
    finally:
        spark.conf.set(setting, usual)
    assert tasks > len(files)
    assert found == sorted((name, k, line) for name, lines in files.items() for k, line in enumerate(lines, 1))


def test_ingest_shape_counts_rows_and_columns(made_up):
    from orderstar.sources.csv_lines import ingest_shape

    _, df = made_up
    row = ingest_shape(parse_extract_lines(df)).first()
    assert (row.rows, row.columns) == (4, 53)
