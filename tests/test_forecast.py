"""The demand forecast finds a planted season and beats repeating the last month."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from orderstar.plans.forecast import product_demand_forecast, run_product_demand_forecast
from tests.test_customers import extract_of


def lines(product, months, quantity):
    return [{"product_card_id": product, "order_date": f"{m % 12 + 1}/15/{2021 + m // 12} 9:30", "order_item_quantity": quantity(m)} for m in months]


def test_planted_season_is_forecast(spark):
    # Sells only in December, among products that sell evenly.
    season = lines(1, range(47), lambda m: 120 if m % 12 == 11 else 0)
    even = [row for product in range(2, 42) for row in lines(product, range(47), lambda m: 10 + m % 2)]
    odd = [{"product_card_id": 50, "order_date": "1/1/2021 0:00"}, {"product_card_id": 51, "order_date": "11/2/2024 0:00", "order_item_quantity": -4},
           {"product_card_id": 52, "order_date": "2/30/2024 1:00", "order_item_quantity": 9}, {"order_date": "1/1/2030 1:00"}]
    found = {(r.product_id, r.month): r for r in product_demand_forecast(extract_of(spark, season + even + odd)).collect()}
    # The last month is November 2024, so December is one of those to come.
    december, january = found[1, dt.date(2024, 12, 1)].forecast_quantity, found[1, dt.date(2025, 1, 1)].forecast_quantity
    assert december > 50 and january < 10 and found[1, dt.date(2024, 12, 1)].actual_quantity is None
    assert all(9 < found[5, dt.date(2024, m, 1)].forecast_quantity < 14 for m in (9, 10, 11, 12))
    assert found[51, dt.date(2024, 11, 1)].actual_quantity == -4 and found[50, dt.date(2024, 11, 1)].actual_quantity == 0
    assert len(found) == 43 * 6 and all(r.forecast_quantity >= 0 and math.isfinite(r.forecast_quantity) for r in found.values())
    assert product_demand_forecast(extract_of(spark, [])).count() == 0


@pytest.mark.parametrize("source", ["sf0.001", "odd", "sf0.1"])
def test_backtest_beats_the_repeated_month(spark, data_root, source):
    from orderstar.plans.forecast import monthly_demand
    from orderstar.sources.extract import read_extract

    found = [r for r in run_product_demand_forecast(spark, f"{data_root}/{source}").collect() if r.actual_quantity is not None]
    demand = monthly_demand(read_extract(spark, f"{data_root}/{source}")).collect()
    before = max(r["at"] for r in demand) - 3
    repeated = {r.product_id: r.quantity for r in demand if r["at"] == before}
    error = sum((r.forecast_quantity - r.actual_quantity) ** 2 for r in found)
    assert error < sum((repeated.get(r.product_id, 0) - r.actual_quantity) ** 2 for r in found)
