"""Column expressions shared by the jobs: date parsing, exact money sums,
display formatting and NULL-aware orderings. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from orderstar.functions.dates import (
    ORDER_DATE_FORMAT,
    ORDER_DATE_PATTERN,
    month_start,
    order_calendar_date,
    parse_order_timestamp,
)
from orderstar.functions.formatting import count_label, money_label
from orderstar.functions.money import exact_sum, finite_or_null, to_double
from orderstar.functions.ordering import nulls_last_key, sort_spec

__all__ = [
    "ORDER_DATE_FORMAT",
    "ORDER_DATE_PATTERN",
    "count_label",
    "exact_sum",
    "finite_or_null",
    "money_label",
    "month_start",
    "nulls_last_key",
    "order_calendar_date",
    "parse_order_timestamp",
    "sort_spec",
    "to_double",
]
