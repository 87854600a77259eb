"""Streams over landed delta files survive a stop and restart without loss or repeats."""

from __future__ import annotations

import duckdb
import pyarrow.parquet as pq

from orderstar.plans import sql_checks
from orderstar.streaming.deltas import delivery_status_by_day_stream, ingest_deltas_stream, monthly_sales_stream
from tests.compare import assert_same_rows


def _land(rows_table, folder, parts, start):
    """Write slices of the delta table as separate landed files."""
    size = (rows_table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(rows_table.slice(i * size, size), f"{folder}/landed_{start + i:03d}.parquet")


def _expected(data_dir, name):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["supply_extract", "extract_deltas", "product_catalog"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql_checks.STATEMENTS[name]).fetchall()


def test_streams_restart_from_checkpoint(spark, odd_dir, scratch_dir):
    table = pq.read_table(f"{odd_dir}/extract_deltas.parquet")
    landing = f"{scratch_dir}/landing"
    import os
    os.makedirs(landing)
    half = table.num_rows // 2
    _land(table.slice(0, half), landing, 3, 0)
    runs = {
        "stream_deltas_to_staging": ingest_deltas_stream,
        "stream_monthly_sales": monthly_sales_stream,
        "stream_delivery_status_by_day": delivery_status_by_day_stream,
    }
    for name, fn in runs.items():
        fn(spark, landing, f"{scratch_dir}/{name}/out", f"{scratch_dir}/{name}/ck", files_per_batch=1)
    # More files land after the stop, including repeated landings of lines seen before.
    _land(table.slice(half), landing, 3, 3)
    _land(table.slice(0, 50), landing, 1, 6)
    for name, fn in runs.items():
        result = fn(spark, landing, f"{scratch_dir}/{name}/out", f"{scratch_dir}/{name}/ck", files_per_batch=2)
        assert_same_rows([tuple(r) for r in result.collect()], _expected(odd_dir, name))
