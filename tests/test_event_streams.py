"""Event streams that stop, restart and get late rows end with the result of one batch."""

from __future__ import annotations

import datetime as dt
import os
import random

import duckdb

from orderstar.plans.sql_checks import STATEMENTS
from orderstar.streaming.events import click_purchases_stream, user_sessions_stream
from tests.compare import assert_same_rows

EVENTS = "event_id long, ts timestamp_ntz, user_id long, event_type string, value double"


def event_rows() -> list[tuple]:
    """Made-up events over 100 days: one busy user, exact gaps of 30 and 60 minutes, repeated and incomplete rows."""
    rng, start = random.Random(3), dt.datetime(2024, 2, 1)
    rows = []
    for k in range(1500):
        at = start + dt.timedelta(minutes=rng.choice([10, 15, 30]) * rng.randrange(4800))
        rows.append((k, at, rng.choice([1, 1, 1, 2, 3, 4]), rng.choice(["click", "purchase", "view"]), k / 2))
    rows += rng.sample(rows, 40) + [(9000, None, 1, "click", 1.0), (9001, start, None, "click", 1.0), (9002, start, None, "purchase", 1.0)]
    # In order of time, but for shuffled stretches: rows arrive up to a month late.
    rows.sort(key=lambda r: (r[1] or start) + dt.timedelta(days=rng.random() * 30))
    return rows


def test_streams_equal_one_batch(spark, scratch_dir):
    rows, landing = event_rows(), f"{scratch_dir}/events"
    os.makedirs(landing)
    schema = spark.createDataFrame([], EVENTS).schema
    spark.createDataFrame(rows, EVENTS).coalesce(1).write.parquet(f"{scratch_dir}/whole")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW events AS SELECT * FROM read_parquet('{scratch_dir}/whole/*.parquet')")
    streams = {"stream_user_sessions": user_sessions_stream, "stream_click_purchases": click_purchases_stream}
    size = len(rows) // 6 + 1
    for part in range(6):
        spark.createDataFrame(rows[part * size : (part + 1) * size], EVENTS).coalesce(1).write.parquet(f"{landing}/part-{part}")
        if part % 2:
            # Each run goes on where the one before stopped.
            found = {name: run(spark, f"{landing}/*", schema, f"{scratch_dir}/{name}/out", f"{scratch_dir}/{name}/state", files_per_batch=1)
                     for name, run in streams.items()}
    for name, result in found.items():
        assert_same_rows([tuple(r) for r in result.collect()], con.execute(STATEMENTS[name]).fetchall())
    state = spark.read.format("statestore").load(f"{scratch_dir}/stream_user_sessions/state")
    oldest = min(r.value["min"] for r in state.collect())
    assert oldest > dt.datetime(2024, 3, 15), "finished visits stay in memory"
