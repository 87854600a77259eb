"""Order-date parsing: the exact M/d/yyyy H:mm form, everything else NULL."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderstar.functions.dates import month_start, order_calendar_date, parse_order_timestamp

CASES = [
    ("1/31/2018 22:56", dt.date(2018, 1, 31)),
    ("2/1/2018 0:05", dt.date(2018, 2, 1)),
    ("02/01/2018 09:00", dt.date(2018, 2, 1)),
    ("12/31/2024 23:59", dt.date(2024, 12, 31)),
    ("2/29/2024 0:00", dt.date(2024, 2, 29)),
    ("2/29/2023 0:00", None),
    ("2/30/2018 1:00", None),
    ("1/2/2018 24:00", None),
    ("1/2/2018 3:60", None),
    ("1/2/2018 3:04:05", None),
    ("1/2/18 3:04", None),
    ("2018-01-02 03:04", None),
    (" 1/2/2018 3:04", None),
    ("1/2/2018 3:04 ", None),
    ("1/2/2018  3:04", None),
    ("13/1/2018 1:00", None),
    ("junk", None),
    ("", None),
    (None, None),
]


def test_order_dates_parse_only_in_the_exact_form(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "t string")
    got = [r[0] for r in df.select(order_calendar_date("t")).collect()]
    assert got == [d for _, d in CASES]


def test_month_start_is_a_date(spark):
    row = spark.createDataFrame([("7/30/2022 21:39",)], "t string") \
        .select(month_start(order_calendar_date("t")).alias("m")).first()
    assert row.m == dt.date(2022, 7, 1)


def test_strict_parsing_raises_on_malformed_text(spark):
    df = spark.createDataFrame([("junk",)], "t string")
    with pytest.raises(Exception):
        df.select(parse_order_timestamp(F.col("t"), strict=True)).collect()


def test_order_instant_does_not_depend_on_the_zone(spark):
    from orderstar.functions.dates import parse_order_instant, wall_clock, wall_clock_micros

    # The clocks of New York skip from 2:00 to 3:00 on that day.
    texts = ["3/10/2024 2:30", "03/10/2024 02:30", "2/30/2024 1:00", "3/10/2024 24:00", "3/10/24 2:30", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    clock = "timestamp_ntz'2024-03-10 02:30:00.000007'"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            found = [r[0] for r in df.select(F.unix_micros(parse_order_instant("t"))).collect()]
            assert found == [1710037800000000] * 2 + [None] * 5
            micros = wall_clock_micros(F.expr(clock))
            assert spark.range(1).select(micros, wall_clock(micros) == F.expr(clock)).first()[:] == (1710037800000007, True)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
