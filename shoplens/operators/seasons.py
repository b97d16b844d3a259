"""Trend and season of many monthly series at once, and a test of forecasts on months held out."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import col_of, money
from shoplens.operators.forecast import forecast_arima, forecast_linear

YEAR = 12


def _six_places(c: str | Column) -> Column:
    """Rounded to six places. Twelfths of prices often end in a five there, which a double holds as slightly less."""
    return F.round(col_of(c) * 1e6) / 1e6


def seasonal_decomposition(series: DataFrame, key: str) -> DataFrame:
    """Split each series of ``key``, ``month`` and ``actual`` into trend, seasonal part and remainder.

    Months between a series' first and last without a row count as zero. The trend is the centred
    average over a year, with half weight for the two months at its ends. The seasonal part of a calendar
    month is its mean distance from the trend, less the mean of all twelve. Series under two years are
    left out, since a calendar month would have no trend.
    """
    reach = series.groupBy(key).agg(F.min("month").alias("first"), F.max("month").alias("last"))
    reach = reach.where(F.months_between("last", "first") >= 2 * YEAR - 1)
    months = reach.select(key, F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    dense = months.join(series, [key, "month"], "left").withColumn("actual", money(F.coalesce("actual", F.lit(0))))

    # One window partition per series, with one row per month.
    order, half = Window.partitionBy(key).orderBy("month"), YEAR // 2
    inner = F.sum("actual").over(order.rowsBetween(1 - half, half - 1))
    ends = F.lag("actual", half).over(order) + F.lead("actual", half).over(order)
    trended = dense.withColumn("trend", ((inner + inner + ends) * Decimal("0.5")).cast("double") / YEAR)
    trended = trended.withColumn("season", F.month("month")).withColumn("distance", F.col("actual").cast("double") - F.col("trend"))
    effects = trended.groupBy(key, "season").agg(F.avg("distance").alias("effect"))
    effects = effects.withColumn("seasonal", F.col("effect") - F.avg("effect").over(Window.partitionBy(key)))
    parts = trended.join(effects, [key, "season"])
    return parts.select(key, "month", "actual", _six_places("trend").alias("trend"), _six_places("seasonal").alias("seasonal"),
                        _six_places(F.col("distance") - F.col("seasonal")).alias("remainder"))


def forecast_backtest(series: DataFrame, by: Sequence[str], held_out: int = 3) -> DataFrame:
    """Mean absolute errors of the linear trend and of ARIMA(1,1,1) on each series' last observed months.

    Both methods see the earlier months only. Series without any are left out; ``arima_error`` is null
    where no model can be fitted, and the trend is then the better method.
    """
    of = Window.partitionBy(*by)
    # Months are numbered without gaps, so that forecasts meet the months held out by position.
    place = F.row_number().over(of.orderBy("month"))
    numbered = series.withColumn("months", F.count("*").over(of)).withColumn("place", place)
    numbered = numbered.withColumn("month", F.add_months(F.lit("2000-01-01").cast("date"), F.col("place")))
    known = numbered.where(F.col("place") <= F.col("months") - held_out).select(*by, "month", "actual")
    actual = numbered.where((F.col("place") > F.col("months") - held_out) & (F.col("months") > held_out))
    linear = forecast_linear(known, by, held_out).withColumnRenamed("forecast", "linear")
    arima = forecast_arima(known, by, held_out, fallback=False).select(*by, "month", F.nanvl("forecast", F.lit(None)).alias("arima"))

    def error(method: str):
        return F.round(F.avg(F.abs(F.col(method) - F.col("actual").cast("double"))), 6).alias(f"{method}_error")

    errors = (actual.join(linear, [*by, "month"]).join(arima, [*by, "month"]).groupBy(*by)
              .agg(F.first("months").alias("months"), error("linear"), error("arima")))
    better = F.when(F.col("arima_error") <= F.col("linear_error"), "arima").otherwise("linear")
    return errors.withColumn("best_method", better)
