"""Incremental daily sales: any sequence of loads gives the table of one load; all rows are made up."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal
from types import SimpleNamespace

import pytest

from shoplens.operators import daily
from tests.compare import  rows_of

LINE = ("id long, order_id long, product_id long, qty decimal(18,4), price_unit decimal(18,4), price_subtotal decimal(18,4), "
        "total_cost decimal(18,4), write_date timestamp_ntz")
NOON = dt.datetime(2024, 3, 30, 12)


def line(i, order, write, qty=1, price=5, product=1):
    price = None if price is None else Decimal(price)
    return (i, order, product, Decimal(qty), price, price, None, NOON + dt.timedelta(days=write))


@pytest.fixture(scope="module")
def tables(spark):
    make = spark.createDataFrame
    return SimpleNamespace(
        pos_order=make([(i, NOON + dt.timedelta(days=i // 3), 1 + i % 2) for i in range(30)], "id long, date_order timestamp_ntz, location_id long"),
        product_product=make([(1, 1), (2, 1)], "id long, product_tmpl_id long"),
        product_template=make([(1, "x", 1, None)], "id long, name string, categ_id long, vendor_id long"),
        product_category=make([(1, "c")], "id long, name string"),
        stock_warehouse=make([(1, "a"), (2, "b")], "id long, name string"))


def load(spark, tables, target, *exports):
    for rows in exports:
        daily.load_daily_sales(spark.createDataFrame(rows, LINE), tables, target)
    return rows_of(daily.read_daily_sales(spark, target))


def test_loads_add_up_to_one_load(spark, tables, scratch_dir):
    rng = random.Random(1)
    first = [line(i, rng.randrange(30), 0, rng.randrange(-2, 5), product=1 + i % 2) for i in range(200)]
    second = [line(i, rng.randrange(30), 1, 9) for i in range(150, 260)] + first[:40]  # edited, moved, new and replayed lines
    third = [line(i, 99, 2) for i in range(5)] + [line(i, 3, 0, 8) for i in range(200, 210)]  # without an order; late old versions
    expected = load(spark, tables, f"{scratch_dir}/once", first + second + third[5:])
    for name, exports in {"a": (first, second, third), "b": (third, second, first), "c": (second, first, third, second)}.items():
        assert load(spark, tables, f"{scratch_dir}/{name}", *exports) == expected


def test_only_days_with_changes_are_written(spark, tables, scratch_dir):
    def files():
        return {d: sorted(f for f in os.listdir(f"{scratch_dir}/days/{d}") if f.endswith(".parquet")) for d in os.listdir(f"{scratch_dir}/days") if "=" in d}

    rows = [line(i, i, 0) for i in range(30)]
    load(spark, tables, scratch_dir, rows)
    before = files()
    found = load(spark, tables, scratch_dir, [line(0, 0, 1, 7), line(1, 29, 1), *rows[10:20]])
    after = files()
    assert {d for d in before if before[d] != after[d]} == {"day=2024-03-30", "day=2024-04-08"}
    assert sum(x[5] for x in found) == 30
    load(spark, tables, scratch_dir, rows, [line(0, 0, 1, 7)])
    assert files() == after


def test_day_that_loses_all_its_lines_is_empty(spark, tables, scratch_dir):
    found = load(spark, tables, scratch_dir, [line(1, 0, 0), line(2, 9, 0, price=None)], [line(1, 9, 1)])
    assert found == [("2024-04-02", 2, 1, "2", "5", 2)]
    assert load(spark, tables, f"{scratch_dir}/none", []) == []
