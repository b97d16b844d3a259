"""Column expressions used across the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and can be pushed towards the scan where Spark allows it.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(28,4)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- text matching -------------------------------------------------------

def ci_equals(c: str | Column, value: str) -> Column:
    """``c`` equals ``value`` when both are lower-cased; white space counts."""
    return F.lower(col_of(c)) == F.lower(F.lit(value))


def ci_in(c: str | Column, values: Iterable[str]) -> Column:
    """``c`` equals any of ``values`` ignoring case; an empty list matches nothing."""
    values = list(values)
    if not values:
        return F.lit(False)
    return F.lower(col_of(c)).isin(*[F.lower(F.lit(v)) for v in values])


def ci_contains(c: str | Column, text: str) -> Column:
    """``c`` contains ``text`` anywhere, ignoring case."""
    return F.lower(col_of(c)).contains(F.lower(F.lit(text)))


def squash(c: str | Column) -> Column:
    """Trim all surrounding white space and make inner runs a single space."""
    return F.regexp_replace(F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", ""), r"(?U)\s+", " ")


# --- calendar ------------------------------------------------------------

def ntz(text: str) -> Column:
    """A ``timestamp_ntz`` literal, free of any session time zone."""
    return F.lit(text).cast("timestamp_ntz")


def period_bounds(period: int | str) -> tuple[date, date]:
    """First day of a year (``2023``), month (``'2023-05'``) or day (``'2023-05-17'``), and of the next one."""
    parts = [int(part) for part in str(period).split("-")]
    start = date(*(parts + [1, 1])[:3])
    if len(parts) == 1:
        return start, date(start.year + 1, 1, 1)
    if len(parts) == 2:
        return start, date(start.year + start.month // 12, start.month % 12 + 1, 1)
    return start, start + timedelta(days=1)


def in_period(c: str | Column, first: int | str, last: int | str | None = None) -> Column:
    """``c`` lies in the periods ``first`` to ``last`` inclusive: years, months or days.

    Written as a half-open timestamp range so that Parquet scans can skip
    row groups by their statistics (``year(c) = y`` could not be pushed).
    """
    start, end = period_bounds(first)[0], period_bounds(first if last is None else last)[1]
    c = col_of(c)
    return (c >= ntz(f"{start} 00:00:00")) & (c < ntz(f"{end} 00:00:00"))


def month_start(c: str | Column) -> Column:
    """First day of the calendar month, as a date, in the timestamp's own local time."""
    return F.trunc(col_of(c).cast("date"), "month")


def quarter_start(c: str | Column) -> Column:
    """First day of the calendar quarter (January, April, July, October)."""
    return F.trunc(col_of(c).cast("date"), "quarter")


def week_start(c: str | Column) -> Column:
    """The Monday that starts the week of ``c``."""
    return F.trunc(col_of(c).cast("date"), "week")


def period_start(c: str | Column, grain: str) -> Column:
    grains = {"day": lambda x: col_of(x).cast("date"), "week": week_start,
              "month": month_start, "quarter": quarter_start,
              "year": lambda x: F.trunc(col_of(x).cast("date"), "year")}
    try:
        return grains[grain](c)
    except KeyError:
        raise ValueError(f"unknown grain {grain!r}; use one of {sorted(grains)}") from None


def seconds_between(start: str, stop: str) -> Column:
    """Seconds from one local timestamp to another, with their fractions."""
    return F.expr(f"cast(cast({stop} - {start} as interval second) as decimal(18, 6))").cast("double")


# --- arithmetic ----------------------------------------------------------

def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is zero or NULL."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def money(c: str | Column) -> Column:
    return col_of(c).cast(MONEY)


# --- sales measures ------------------------------------------------------

def sales_sums(revenue: str = "price_subtotal", quantity: str = "qty",
               cost: str = "total_cost") -> list[Column]:
    """Partial-aggregatable sums behind revenue, quantity and profit."""
    return [
        money(F.sum(revenue)).alias("revenue"),
        money(F.sum(quantity)).alias("quantity"),
        money(F.sum(cost)).alias("_cost"),
    ]


def with_profit(df):
    """Add profit (NULL sides as 0) and margin (NULL when revenue is 0 or NULL)."""
    profit = money(F.coalesce(F.col("revenue"), F.lit(0)) - F.coalesce(F.col("_cost"), F.lit(0)))
    return (df.withColumn("profit", profit)
              .withColumn("margin", ratio("profit", "revenue"))
              .drop("_cost"))
