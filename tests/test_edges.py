"""Edge cases of filters, shaping and profiling on small tables built here."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shoplens.functions.expressions import period_bounds
from shoplens.operators import profile, reports


def test_top_n_with_others(spark):
    df = spark.createDataFrame([(f"l{v:02d}", Decimal(v)) for v in range(1, 13)], "label string, v decimal(18,4)")
    got = [(r["label"], float(r["value"])) for r in profile.top_n_with_others(df, "label", "v").collect()]
    assert sorted(got) == sorted([(f"l{v:02d}", float(v)) for v in range(12, 2, -1)] + [("Others", 3.0)])
    shares = [r["share"] for r in profile.top_n_with_others(df, "label", "v").collect()]
    assert sum(shares) == pytest.approx(100.0)
    neg = spark.createDataFrame([(f"m{v:02d}", Decimal(v)) for v in range(-1, 11)], "label string, v decimal(18,4)")
    labels = {r["label"] for r in profile.top_n_with_others(neg, "label", "v").collect()}
    assert labels == {f"m{v:02d}" for v in range(1, 11)}


def test_top_n_with_others_keeps_a_real_others_label(spark):
    rows = [("Others", Decimal(100))] + [(f"c{i:02d}", Decimal(50 - i)) for i in range(12)]
    df = spark.createDataFrame(rows, "label string, v decimal(18,4)")
    got = profile.top_n_with_others(df, "label", "v").collect()
    assert len(got) == 11 and sorted(r["label"] for r in got).count("Others") == 2


def test_histogram_single_value_and_max_bin(spark):
    same = spark.createDataFrame([(Decimal(5),)] * 4, "v decimal(18,4)")
    rows = {r["bin"]: r["count"] for r in profile.histogram(same, "v").collect()}
    assert rows[1] == 4 and sum(rows.values()) == 4 and len(rows) == 20
    spread = spark.createDataFrame([(Decimal(v),) for v in (0, 1, 19, 20)], "v decimal(18,4)")
    rows = {r["bin"]: r["count"] for r in profile.histogram(spread, "v").collect()}
    assert rows[1] == 1 and rows[2] == 1 and rows[20] == 2


def test_describe_empty_and_interpolated(spark):
    df = spark.createDataFrame([(Decimal(v), None) for v in (1, 2, 3, 4)], "a decimal(18,4), b decimal(18,4)")
    got = {r["column"]: r for r in profile.describe_numeric(df, ["a", "b"]).collect()}
    assert (got["a"]["q25"], got["a"]["q50"], got["a"]["q75"]) == (1.75, 2.5, 3.25)
    assert got["b"]["count"] == 0 and got["b"]["q50"] is None and got["b"]["mean"] is None


def test_density_needs_two_distinct_points(spark):
    one = spark.createDataFrame([(Decimal(3),)], "v decimal(18,4)")
    assert all(r["density"] is None for r in profile.density_curve(one, "v").collect())


def test_correlation_constant_and_sparse(spark):
    rows = [(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 6.5, 5.0), (None, 1.0, 5.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in profile.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "a")] == pytest.approx(1.0) and got[("a", "c")] is None and got[("c", "c")] is None
    assert got[("a", "b")] == pytest.approx(got[("b", "a")])


def test_periods_are_years_months_or_days():
    assert period_bounds(2023) == (date(2023, 1, 1), date(2024, 1, 1))
    assert period_bounds("2023-12") == (date(2023, 12, 1), date(2024, 1, 1))
    assert period_bounds("2024-02-29") == (date(2024, 2, 29), date(2024, 3, 1))


def test_gross_sales_and_free_segments(spark):
    # Made-up sales: the second line has a discount of 1.
    fact = spark.sql("""
        SELECT * FROM VALUES ('North', 'Fans', TIMESTAMP_NTZ'2023-05-31 23:59:59', 2, 3, 6),
                             ('North', 'Fans', TIMESTAMP_NTZ'2023-05-01 00:00:00', 1, 5, 4),
                             ('South', 'Fans', TIMESTAMP_NTZ'2023-06-01 00:00:00', 1, 9, 9)
        AS t(warehouse, category, date_order, qty, price_unit, price_subtotal)""")
    assert tuple(reports.total_sales(fact, "north", "fans", "2023-05").first()) == (10, 2)
    assert tuple(reports.total_sales(fact, "north", "fans", "2023-05", "gross").first()) == (11, 2)
    got = reports.compare_segments(fact, F.col("warehouse") == "North", F.col("warehouse") == "South", ["category"])
    assert tuple(got.first()) == ("Fans", 10, 9, -1, 0.9)
    shown = profile.result_preview(fact.select("warehouse", "price_subtotal"), ["price_subtotal"], 2).collect()
    assert [(r.row_number, r.record, r.total_rows) for r in shown] == [
        (1, '{"warehouse":"North","price_subtotal":4}', 3), (2, '{"warehouse":"North","price_subtotal":6}', 3)]
