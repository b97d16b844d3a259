"""Rows that the shop's tables rarely hold; all of them are made up for these tests."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

from shoplens.operators import facts, operations, profile


def test_histogram_puts_edges_in_the_upper_bin(spark):
    df = spark.createDataFrame([(Decimal(x),) for x in ("0", "0.3", "2")], "v decimal(18,4)")
    assert {r["bin"] for r in profile.histogram(df, "v").collect() if r["count"]} == {1, 4, 20}


def test_left_joined_sales_have_no_ids_without_rows(spark):
    orders = spark.createDataFrame([(1, datetime(2024, 1, 1), 9)], "id long, date_order timestamp_ntz, location_id long")
    warehouses = spark.createDataFrame([], "id long, name string")
    assert [r["warehouse_id"] for r in facts.orders_with_warehouse(orders, warehouses, "left").collect()] == [None]
    products = facts.product_dim(
        spark.createDataFrame([(5, 6)], "id long, product_tmpl_id long"),
        spark.createDataFrame([(6, "Pan", 7, None)], "id long, name string, categ_id long, vendor_id long"),
        spark.createDataFrame([], "id long, name string"), "left")
    assert [(r["categ_id"], r["category"]) for r in products.collect()] == [(None, None)]


def test_payments_less_change_are_compared(spark):
    orders = spark.createDataFrame([(1, Decimal(10), Decimal(0)), (2, Decimal(10), Decimal(5)), (3, Decimal(4), Decimal(0))],
                                   "id long, amount_total decimal(18,4), amount_return decimal(18,4)")
    payments = spark.createDataFrame([(1, 1, Decimal(8), "done"), (2, 2, Decimal(15), "done"), (2, 2, Decimal(15), "done"), (3, 3, Decimal(4), "failed")],
                                     "id long, pos_order_id long, amount decimal(18,4), payment_status string")
    got = {r["order_id"]: (r["payments"], r["difference"]) for r in operations.payment_reconciliation(orders, payments).collect()}
    assert got == {1: (1, Decimal(-2)), 3: (0, Decimal(-4))}
