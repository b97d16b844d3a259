"""Column-role detection by name and the analyses it drives."""

from __future__ import annotations

import pytest

from shoplens.operators import auto


def test_value_must_be_numeric_and_passes_are_ordered(spark):
    df = spark.createDataFrame([], "sales_month date, item_name string, qty double, total double, "
                                   "order_time timestamp_ntz, day date")
    item, value, date = auto.detect_classification_columns(df)
    # "sales_month" names sales but is a date; "total" is the first numeric first-pass match.
    assert (item, value, date) == ("item_name", "total", "sales_month")
    fdate, fvalue = auto.detect_forecast_columns(df)
    assert (fdate, fvalue) == ("sales_month", "total")


def test_forecast_falls_back_to_types(spark):
    df = spark.createDataFrame([], "label string, stamp timestamp_ntz, x double")
    assert auto.detect_forecast_columns(df) == ("stamp", "x")
    with pytest.raises(ValueError):
        auto.detect_classification_columns(df)
