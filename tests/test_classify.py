"""ABC, XYZ and ABC-XYZ on small worked tables, and the bucketed running total."""

from __future__ import annotations

from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.operators import classify as c

D = Decimal


def abc_rows(spark, values):
    rows = [(item, None if v is None else D(v)) for item, v in values]
    return spark.createDataFrame(rows, "item string, value decimal(18,4)")


def classes(df, key="item"):
    return {r[key]: r["abc_class"] for r in df.collect()}


def test_abc_boundaries_ties_and_nulls(spark):
    df = abc_rows(spark, [("a", 50), ("b", 30), ("c", 10), ("e", 5), ("d", 5), ("f", None)])
    out = c.abc_classify(df, "value", ["item"])
    assert classes(out) == {"a": "A", "b": "A", "c": "B", "d": "B", "e": "C", "f": "C"}
    pct = {r["item"]: r["cumulative_percentage"] for r in out.collect()}
    assert pct["b"] == 80.0 and pct["d"] == 95.0 and pct["f"] is None
    summary = {r["class"]: tuple(r)[1:] for r in c.abc_summary(out).collect()}
    assert summary == {"A": (2, 33.3, D("80.0000"), 80.0), "B": (2, 33.3, D("15.0000"), 15.0),
                       "C": (2, 33.3, D("5.0000"), 5.0)}


@pytest.mark.parametrize("values,want", [
    ([7], ["C"]), ([0, 0], ["C", "C"]), ([60, 50, -10], ["A", "C", "C"])])
def test_abc_degenerate_totals(spark, values, want):
    df = abc_rows(spark, [(f"i{k}", v) for k, v in enumerate(values)])
    got = classes(c.abc_classify(df, "value", ["item"]))
    assert [got[f"i{k}"] for k in range(len(values))] == want


def xyz_rows(spark):
    series = {"steady": [10, 10, 10], "edge_x": [1, 2, 3], "edge_y": [0, 1, 2], "spiky": [0, 0, 30],
              "once": [7], "net_zero": [5, -5], "refunds": [-1, -2, -3]}
    rows = [(item, f"2023-{m + 1:02d}-15 10:00:00", D(v)) for item, vs in series.items()
            for m, v in enumerate(vs)]
    rows += [("gappy", "2023-01-03 00:00:00", D(10)), ("gappy", "2023-06-30 23:59:59", D(10))]
    return (spark.createDataFrame(rows, "item string, ts string, value decimal(18,4)")
                 .withColumn("ts", F.col("ts").cast("timestamp_ntz")))


def test_xyz_classes_and_stand_ins(spark):
    out = {r["item"]: r for r in c.xyz_classify(xyz_rows(spark), "item", "value", "ts").collect()}
    assert {k: r["xyz_class"] for k, r in out.items()} == {
        "steady": "X", "edge_x": "X", "edge_y": "Y", "spiky": "Z", "once": "Z", "net_zero": "Z",
        "refunds": "X", "gappy": "X"}
    assert out["once"]["std"] is None and out["once"]["cv"] == 2.0
    assert out["net_zero"]["cv"] == 2.0 and out["refunds"]["cv"] == pytest.approx(-0.5)
    summary = {r["class"]: tuple(r)[1:] for r in c.xyz_summary(c.xyz_classify(
        xyz_rows(spark), "item", "value", "ts")).collect()}
    assert summary == {"X": (4, 50.0, 0.0), "Y": (1, 12.5, 1.0), "Z": (3, 37.5, 1.91)}


def test_abc_xyz_item_and_row_level(spark):
    rows = [("p", "2023-01-10 00:00:00", D(50), 1), ("p", "2023-02-10 00:00:00", D(5), 2),
            ("q", "2023-01-11 00:00:00", D(25), 3), ("q", "2023-02-11 00:00:00", D(20), 4)]
    df = (spark.createDataFrame(rows, "item string, ts string, value decimal(18,4), line long")
               .withColumn("ts", F.col("ts").cast("timestamp_ntz")))
    items = {r["item"]: r["abc_xyz_class"] for r in c.abc_xyz_classify(df, "item", "value", "ts").collect()}
    assert items == {"p": "AZ", "q": "CX"}
    lines = {r["line"]: r["abc_xyz_class"] for r in c.abc_xyz_rows(df, "item", "value", "ts", "line").collect()}
    assert lines == {1: "AZ", 3: "AX", 4: "BX", 2: "CZ"}
    matrix = {r["abc_class"]: (r["x"], r["y"], r["z"]) for r in c.abc_xyz_matrix(
        c.abc_xyz_classify(df, "item", "value", "ts")).collect()}
    assert matrix == {"A": (0, 0, 1), "B": (0, 0, 0), "C": (1, 0, 0)}


def _running(df):
    out = c.running_share(df, "value", ["k1", "k2"]).collect()
    return sorted((r["rank"], r["k1"], r["k2"], r["cumulative_value"], r["abc_class"]) for r in out)


def _one_by_one(rows):
    """The same running totals, added up in plain Python."""
    rows = sorted(rows, key=lambda r: (r[2] is None, -(r[2] or 0), r[0], r[1]))
    total = sum(v for _, _, v in rows if v is not None)
    out, cum = [], 0
    for rank, (k1, k2, v) in enumerate(rows, 1):
        cum += v or 0
        share = 100 * cum / total if total else None
        label = "C" if v is None or share is None else "A" if share <= 80 else "B" if share <= 95 else "C"
        out.append((rank, k1, k2, None if v is None else cum, label))
    return out


def test_running_total_with_a_hot_value(spark):
    # Made-up values with a hot repeated value (a third of the rows), ties in the first key and NULLs.
    rows = [(k % 5, k, D(2.5) if k % 3 == 0 else (None if k % 17 == 0 else D(k % 97) - D(20)))
            for k in range(3000)]
    df = spark.createDataFrame(rows, "k1 long, k2 long, value decimal(18,4)")
    assert _running(df) == _one_by_one(rows)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 3), st.one_of(st.none(), st.integers(-50, 200))),
                min_size=1, max_size=60))
def test_running_total_property(spark, values):
    rows = [(k1, i, None if v is None else D(v)) for i, (k1, v) in enumerate(values)]
    df = spark.createDataFrame(rows, "k1 long, k2 long, value decimal(18,4)").repartition(3)
    assert _running(df) == _one_by_one(rows)


def test_running_total_with_text_ties(spark):
    # Made-up rows: text item keys and many equal values.
    rows = [(f"item-{k % 50:03d}", k, D(7) if k % 4 == 0 else D(k % 31)) for k in range(1500)]
    df = spark.createDataFrame(rows, "k1 string, k2 long, value decimal(18,4)")
    assert _running(df) == _one_by_one(rows)
