"""Baskets, costs, supplies, seasons and backtests on small tables with one very frequent key; all rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest

from shoplens.functions.ordering import last_known
from shoplens.operators import baskets, seasons, stock_planning

DAY = dt.datetime(2024, 1, 1)


def test_pairs_equal_brute_force_with_a_huge_basket_and_a_hot_product(spark):
    rng = random.Random(1)
    orders = {i: set(rng.sample(range(2, 60), rng.randrange(1, 6))) | ({1} if i % 3 == 0 else set()) for i in range(600)}
    orders[1000] = set(range(5000))
    rows = [(i, p, Decimal(1)) for i, items in orders.items() for p in items] * 2 + [(1, 99, Decimal(-1)), (2, 99, None)]
    lines = spark.createDataFrame(rows, "order_id long, product_id long, qty decimal(18,4)")
    found = {(x.product_a, x.product_b): x for x in baskets.products_bought_together(lines).collect()}

    held = Counter(p for items in orders.values() for p in items)
    frequent = {p for p, n in held.items() if n >= 5}
    together = Counter(pair for items in orders.values() for pair in combinations(sorted(items & frequent), 2))
    assert {k: x.together for k, x in found.items()} == {k: n for k, n in together.items() if n >= 5}
    for (a, b), x in found.items():
        assert x.support == pytest.approx(x.together / len(orders)) and x.confidence_b == pytest.approx(x.together / held[b])
        assert x.lift == pytest.approx(x.together * len(orders) / held[a] / held[b])


def test_parts_of_a_basket_make_each_pair_once(spark):
    one = spark.createDataFrame([(1, list(range(23)))], "order_id long, items array<long>")
    for part in (1, 5, 23, 100):
        pairs = [tuple(x) for x in baskets.basket_pairs(one, part).collect()]
        assert sorted(pairs) == list(combinations(range(23), 2))


def test_last_known_value_of_a_key_over_many_ranges(spark):
    rng = random.Random(2)
    rows = [("hot" if i % 3 else f"k{i % 40}", rng.randrange(500), i, i if rng.random() < 0.02 else None) for i in range(4000)]
    df = spark.createDataFrame(rows, "key string, at int, id int, value int")
    found = {x.id: x.value for x in last_known(df, "key", ["at", "id"], "value").collect()}
    last, expected = {}, {}
    for key, _, i, value in sorted(rows, key=lambda x: x[:3]):
        last[key] = value if value is not None else last.get(key)
        expected[i] = last[key]
    assert found == expected


def test_cost_is_that_of_the_latest_layer_by_then(spark):
    rng = random.Random(3)
    hour = [DAY + dt.timedelta(hours=i) for i in range(200)]
    layers = [(i, 1 if i % 3 else i % 11, rng.choice(hour), Decimal(rng.choice([0, 2, 5])), rng.choice([None, Decimal(10), Decimal(7)])) for i in range(300)]
    lines = [(i, 1 if i % 3 else i % 11, rng.choice(hour), Decimal(rng.choice([-1, 1, 3])), rng.choice([None, Decimal(9)])) for i in range(900)]
    fact = spark.createDataFrame(lines, "line_id long, product_id long, date_order timestamp_ntz, qty decimal(18,4), price_subtotal decimal(18,4)")
    stock = spark.createDataFrame(layers, "id long, product_id long, create_date timestamp_ntz, remaining_qty decimal(18,4), remaining_value decimal(18,4)")
    found = {x.line_id: x for x in stock_planning.cost_at_sale(fact, stock).collect()}
    assert len(found) == len(lines)
    for i, product, at, qty, price in lines:
        usable = [(when, j, float(value / n)) for j, p, when, n, value in layers if p == product and when <= at and n and value is not None]
        _, layer, unit = max(usable, default=(None, None, None))
        assert found[i].layer_id == layer and found[i].unit_cost == (None if unit is None else round(unit, 6))
        assert found[i].profit == (None if unit is None or price is None else pytest.approx(float(price) - float(qty) * unit))


def month(i: int) -> dt.date:
    return dt.date(2018 + i // 12, i % 12 + 1, 1)


def test_season_is_recovered(spark):
    season = [5, -3, 0, 8, -6, 2, -1, 4, -9, 3, -2, -1]  # sums to nothing
    rows = [(1, month(i), Decimal(100 + 2 * i + season[i % 12])) for i in range(48)]
    rows += [(2, month(0), Decimal(12)), (2, month(23), Decimal(12)), (3, month(0), Decimal(1)), (3, month(22), Decimal(1))]
    series = spark.createDataFrame(rows, "product_id long, month date, actual decimal(28,4)")
    found = seasons.seasonal_decomposition(series, "product_id").orderBy("product_id", "month").collect()
    assert Counter(x.product_id for x in found) == {1: 48, 2: 24}
    for i, x in enumerate(found[:48]):
        assert x.seasonal == pytest.approx(season[i % 12])
        assert x.trend == (pytest.approx(100 + 2 * i) if 6 <= i < 42 else None)
        assert x.remainder == (pytest.approx(0, abs=1e-5) if 6 <= i < 42 else None)
    for x in found[48:]:
        assert x.trend is None or x.trend + x.seasonal + x.remainder == pytest.approx(float(x.actual), abs=1e-5)


def backtest(spark, rows):
    series = spark.createDataFrame(rows, "product_id long, month date, actual decimal(28,4)")
    return {x.product_id: x for x in seasons.forecast_backtest(series, ["product_id"]).collect()}


def test_held_out_months_change_errors_but_no_forecast(spark):
    rng = random.Random(4)
    level = {p: [Decimal(rng.randrange(50, 90)) for _ in range(20)] for p in range(5)}
    # A month is skipped, so the months held out aren't the next ones of the calendar.
    rows = [(p, month(i + (i > 16)), v) for p, values in level.items() for i, v in enumerate(values)]
    short = [(10, month(i), Decimal(i)) for i in range(3)] + [(11, month(2 * i), Decimal(7)) for i in range(4)]
    base = backtest(spark, rows + short)
    # Far above any forecast, each error is the shift plus the mean distance between values and forecasts.
    moved = [backtest(spark, [(p, m, v + shift * (m > month(17))) for p, m, v in rows]) for shift in (1000, 3000)]
    for p in level:
        assert moved[1][p].linear_error - moved[0][p].linear_error == pytest.approx(2000)
        assert moved[1][p].arima_error - moved[0][p].arima_error == pytest.approx(2000)
        assert base[p].months == 20 and base[p].best_method == ("arima" if base[p].arima_error <= base[p].linear_error else "linear")
    assert 10 not in base and tuple(base[11]) == (11, 4, 0.0, None, "linear")
