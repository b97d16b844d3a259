"""Column-role detection by name, and the analyses it drives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from shoplens.operators import classify, forecast

# Name keywords per role: a first pass, then a wider second pass.
ITEM_KEYWORDS = (("product",), ("product", "item", "name", "sku", "description"))
CLASSIFY_VALUE_KEYWORDS = (("sales", "total", "revenue", "amount"),
                           ("sales", "total", "revenue", "amount", "qty", "quantity", "value", "sum",
                            "count"))
CLASSIFY_DATE_KEYWORDS = (("date",), ("date", "time", "period", "month", "year", "day", "week"))
FORECAST_VALUE_KEYWORDS = (("sales", "total", "revenue", "amount"),
                           ("sales", "total", "revenue", "amount", "qty", "quantity", "value", "price",
                            "income", "profit"))
FORECAST_DATE_KEYWORDS = (("date",), ("date", "time", "period", "month", "year", "day"))


def find_column(df: DataFrame, passes: Sequence[Sequence[str]], numeric: bool = False) -> str | None:
    """First column, in table order, whose lower-cased name contains a keyword of a pass."""
    for words in passes:
        for field in df.schema.fields:
            if numeric and not isinstance(field.dataType, NumericType):
                continue
            name = field.name.lower()
            if any(w in name for w in words):
                return field.name
    return None


def _first_of_type(df: DataFrame, types) -> str | None:
    return next((f.name for f in df.schema.fields if isinstance(f.dataType, types)), None)


def detect_classification_columns(df: DataFrame) -> tuple[str, str, str]:
    item = find_column(df, ITEM_KEYWORDS)
    value = find_column(df, CLASSIFY_VALUE_KEYWORDS, numeric=True)
    date = find_column(df, CLASSIFY_DATE_KEYWORDS)
    if not (item and value and date):
        raise ValueError(f"cannot find item, value and date columns among {df.columns}")
    return item, value, date


def detect_forecast_columns(df: DataFrame) -> tuple[str, str]:
    date = find_column(df, FORECAST_DATE_KEYWORDS) or _first_of_type(
        df, (DateType, TimestampType, TimestampNTZType))
    value = find_column(df, FORECAST_VALUE_KEYWORDS, numeric=True) or _first_of_type(df, NumericType)
    if not (date and value):
        raise ValueError(f"cannot find date and value columns among {df.columns}")
    return date, value


def auto_analyze(df: DataFrame) -> DataFrame:
    """Detect item, value and date columns, then run the item-level ABC-XYZ classification."""
    item, value, date = detect_classification_columns(df)
    classes = classify.abc_xyz_classify(df, item, value, date)
    return classes.select(F.lit(item).alias("item_column"), F.lit(value).alias("value_column"),
                          F.lit(date).alias("date_column"), F.col(item).cast("string").alias("item"),
                          "abc_class", "xyz_class", "abc_xyz_class")


def auto_forecast(df: DataFrame, horizon: int = 3, method: str = "arima") -> DataFrame:
    """Detect date and value columns, total them per month and forecast with history."""
    date, value = detect_forecast_columns(df)
    series = forecast.monthly_series(df, (), value=value, date=date)
    out = forecast.forecast_with_history(series, (), horizon, method)
    return out.select(F.lit(date).alias("date_column"), F.lit(value).alias("value_column"), "*")
