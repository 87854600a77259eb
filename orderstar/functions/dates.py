"""Parsing of the extract's order-date text.

Order dates arrive as text of the form ``M/d/yyyy H:mm`` (month first, one
or two digits for month, day and hour, zero padding allowed). Anything else
-- surrounding blanks, seconds, two-digit years, ISO text, ``24:00``, an
impossible calendar date -- does not parse and yields NULL instead of
failing the job, so the quality checks can count it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of a parseable order date: whole text, one blank between date and time.
ORDER_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"
# Spark datetime pattern of the order date.
ORDER_DATE_FORMAT = "M/d/yyyy H:mm"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_instant(text: Column | str) -> Column:
    """Order-date text as a timestamp in UTC, whatever the session's zone; NULL when it does not parse."""
    text = _col(text)
    zoned = F.concat(text, F.lit(" +00:00"))
    return F.when(text.rlike(ORDER_DATE_PATTERN), F.try_to_timestamp(zoned, F.lit(f"{ORDER_DATE_FORMAT} XXX")))


def parse_order_timestamp(text: Column | str, strict: bool = False) -> Column:
    """Order-date text to a timestamp, NULL when it does not parse.

    The regular expression fixes the textual shape; the datetime parser then
    rejects impossible dates (``2/30``), hours above 23 and minutes above 59.
    With ``strict=True`` a malformed value raises instead of becoming NULL.
    """
    text = _col(text)
    if strict:
        return F.when(text.isNotNull(), F.to_timestamp(text, ORDER_DATE_FORMAT))
    return F.when(text.rlike(ORDER_DATE_PATTERN), F.try_to_timestamp(text, F.lit(ORDER_DATE_FORMAT)))


def order_calendar_date(text: Column | str, strict: bool = False) -> Column:
    """Calendar date of a parsed order date (time of day dropped)."""
    return F.to_date(parse_order_timestamp(text, strict))


def month_start(date: Column | str) -> Column:
    """First day of the date's calendar month, as a date."""
    return F.trunc(_col(date), "month")


def wall_clock_micros(time: Column | str) -> Column:
    """Microseconds from 1970 to a time without zone, whatever the session's zone."""
    time = _col(time)
    minutes = (F.unix_date(time.cast("date")) * 24 + F.hour(time)) * F.lit(60).cast("bigint") + F.minute(time)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), time) * 1_000_000).cast("bigint")


def wall_clock(micros: Column | str) -> Column:
    """The time without zone that lies so many microseconds after 1970."""
    seconds = _col(micros).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
