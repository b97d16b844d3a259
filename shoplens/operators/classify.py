"""ABC, XYZ and combined ABC-XYZ inventory classification.

ABC ranks rows by value and classes them by their running share of the grand
total: A up to 80 %, B up to 95 %, C beyond, judged on exact decimal sums.
XYZ classes items by the coefficient of variation (sample deviation over
mean) of their per-period totals: X up to 0.5, Y up to 1.0, Z beyond, with
2.0 standing in where the ratio is undefined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import money, period_start
from shoplens.session import reliable_checkpoint

A_SHARE, B_SHARE = 80, 95
X_CV, Y_CV = 0.5, 1.0
CV_STAND_IN = 2.0


def _share_class(cum: Column, total: Column) -> Column:
    """A/B/C from exact decimals: ``100 * cum / total`` against 80 and 95."""
    def at_most(limit: int) -> Column:
        return (((total > 0) & (cum * 100 <= total * limit))
                | ((total < 0) & (cum * 100 >= total * limit)))
    return (F.when(cum.isNull() | (total == 0), "C")
             .when(at_most(A_SHARE), "A")
             .when(at_most(B_SHARE), "B")
             .otherwise("C"))


def _order(value: str, ties: Sequence[str]) -> list[Column]:
    return [F.col(value).desc_nulls_last(), *[F.col(t).asc_nulls_first() for t in ties]]


def running_share(df: DataFrame, value: str, ties: Sequence[str]) -> DataFrame:
    """Add ``rank``, ``cumulative_value``, ``cumulative_percentage`` and ``abc_class``.

    Rows sort by ``value`` descending with NULLs last, then by ``ties``
    ascending; the running sum includes the current row. The rows
    are dealt to ordered ranges, so equal values spread by their ties; each range is totalled,
    and a window per range adds the totals of the ranges before it.
    """
    ties = list(ties)
    order = _order(value, ties)
    v = F.col(value)
    # Checkpointing fixes which row lies in which range before the ranges are totalled.
    ranges = reliable_checkpoint(df.repartitionByRange(*order).withColumn("_b", F.spark_partition_id()))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    offsets = (ranges.groupBy("_b").agg(F.sum(v).alias("_bs"), F.count(F.lit(1)).alias("_bn"))
               .select("_b",
                       F.coalesce(F.sum("_bs").over(before), F.lit(0)).alias("_off"),
                       F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_rank_off"),
                       F.sum("_bs").over(Window.partitionBy()).alias("_total")))
    inside = Window.partitionBy("_b").orderBy(*order)
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = (ranges.join(F.broadcast(offsets), "_b")
           .withColumn("rank", (F.col("_rank_off") + F.row_number().over(inside)).cast("long"))
           .withColumn("_cum", F.col("_off") + F.sum(v).over(running))
           .drop("_b", "_off", "_rank_off"))
    cum = F.when(v.isNotNull(), money(F.col("_cum")))
    return (out.withColumn("cumulative_value", cum)
               .withColumn("cumulative_percentage",
                           F.try_divide(F.col("cumulative_value").cast("double") * 100.0,
                                        F.col("_total").cast("double")))
               .withColumn("abc_class", _share_class(F.col("cumulative_value"), F.col("_total")))
               .drop("_cum", "_total"))


def abc_classify(df: DataFrame, value: str, ties: Sequence[str]) -> DataFrame:
    """ABC class of every row of ``df`` (rows are not grouped first)."""
    return running_share(df, value, ties)


def item_values(df: DataFrame, item: str | Sequence[str], value: str) -> DataFrame:
    """Sum of non-NULL ``value`` per item (NULL when none), as ``value``."""
    items = [item] if isinstance(item, str) else list(item)
    return df.groupBy(*items).agg(money(F.sum(value)).alias("value"))


def abc_by_item(df: DataFrame, item: str, value: str) -> DataFrame:
    """Total ``value`` per ``item``, then its ABC class; ties broken by the item."""
    per = item_values(df, item, value)
    return running_share(per, "value", [item]).select(
        item, "value", "cumulative_value", "cumulative_percentage", "abc_class", "rank")


def _stack(rows: Sequence[tuple[str, Sequence[Column]]], names: Sequence[str]):
    """Turn one aggregate row into several, one per label, with a fixed schema."""
    args = []
    for label, cols in rows:
        args.append(F.lit(label))
        args.extend(cols)
    return F.inline(F.array(*[F.struct(*[a.alias(nm) for a, nm in zip(args[i:i + len(names)], names)])
                              for i in range(0, len(args), len(names))]))


def abc_summary(abc: DataFrame) -> DataFrame:
    """Count, count share, value and value share of classes A, B and C (zero-filled)."""
    classes = ("A", "B", "C")
    aggs = []
    for c in classes:
        hit = F.col("abc_class") == c
        aggs.append(F.count(F.when(hit, 1)).alias(f"n_{c}"))
        aggs.append(money(F.coalesce(F.sum(F.when(hit, F.col("value"))), F.lit(0))).alias(f"v_{c}"))
    one = abc.agg(*aggs)
    n_all = sum((F.col(f"n_{c}") for c in classes), F.lit(0))
    v_all = sum((F.col(f"v_{c}") for c in classes), F.lit(0))

    def share(x, total):
        return F.coalesce(F.bround(F.try_divide(x.cast("double") * 100.0, total.cast("double")), 1),
                          F.lit(0.0))
    rows = [(c, [F.col(f"n_{c}"), share(F.col(f"n_{c}"), n_all), F.col(f"v_{c}"),
                 share(F.col(f"v_{c}"), v_all)]) for c in classes]
    names = ["class", "count", "count_percentage", "value", "value_percentage"]
    return one.select(_stack(rows, names))


def period_totals(df: DataFrame, item: str | Sequence[str], value: str, date: str,
                  grain: str = "month") -> DataFrame:
    """Sum of ``value`` per item and observed period (0 when all values are NULL)."""
    items = [item] if isinstance(item, str) else list(item)
    keep = F.col(date).isNotNull()
    for i in items:
        keep = keep & F.col(i).isNotNull()
    return (df.where(keep)
              .groupBy(*items, period_start(date, grain).alias("period"))
              .agg(F.coalesce(F.sum(value), F.lit(0)).alias("total")))


def xyz_class(cv: Column) -> Column:
    r = F.round(cv, 9)
    return F.when(r <= X_CV, "X").when(r <= Y_CV, "Y").otherwise("Z")


def xyz_classify(df: DataFrame, item: str | Sequence[str], value: str, date: str,
                 grain: str = "month") -> DataFrame:
    """Mean, sample deviation, CV and X/Y/Z class of each item's period totals."""
    items = [item] if isinstance(item, str) else list(item)
    per = period_totals(df, items, value, date, grain)
    stats = per.groupBy(*items).agg(F.avg("total").cast("double").alias("mean"),
                                    F.stddev_samp("total").cast("double").alias("std"))
    raw = F.try_divide(F.col("std"), F.col("mean"))
    finite = raw.isNotNull() & ~F.isnan(raw) & (F.abs(raw) != F.lit(float("inf")))
    cv = F.when(finite, raw).otherwise(F.lit(CV_STAND_IN))
    return (stats.withColumn("cv", cv)
                 .withColumn("xyz_class", xyz_class(F.col("cv")))
                 .select(*items, "mean", "std", "cv", "xyz_class"))


def xyz_summary(xyz: DataFrame) -> DataFrame:
    """Count, count share and mean CV of classes X, Y and Z (zero-filled)."""
    classes = ("X", "Y", "Z")
    aggs = []
    for c in classes:
        hit = F.col("xyz_class") == c
        aggs.append(F.count(F.when(hit, 1)).alias(f"n_{c}"))
        aggs.append(F.avg(F.when(hit, F.col("cv"))).alias(f"cv_{c}"))
    one = xyz.agg(*aggs)
    n_all = sum((F.col(f"n_{c}") for c in classes), F.lit(0))
    rows = [(c, [F.col(f"n_{c}"),
                 F.coalesce(F.bround(F.try_divide(F.col(f"n_{c}") * 100.0, n_all.cast("double")), 1),
                            F.lit(0.0)),
                 F.coalesce(F.bround(F.col(f"cv_{c}"), 2), F.lit(0.0))]) for c in classes]
    return one.select(_stack(rows, ["class", "count", "count_percentage", "avg_cv"]))


def combine_classes(abc: DataFrame, xyz: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join of ABC and XYZ classes on ``keys``, with the two letters joined."""
    both = abc.select(*keys, "abc_class").join(xyz.select(*keys, "xyz_class"), list(keys), "inner")
    return both.withColumn("abc_xyz_class", F.concat("abc_class", "xyz_class"))


def item_months(df: DataFrame, item: str, value: str, date: str) -> DataFrame:
    """Sum of ``value`` per item and calendar month, checkpointed: both analyses start here.

    An item's ABC value is the sum of its monthly sums and its XYZ series are
    the monthly sums (0 where all values were NULL), so one pass over the
    input serves both.
    """
    per = df.groupBy(item, period_start(date, "month").alias("_month")).agg(F.sum(value).alias("_sales"))
    return reliable_checkpoint(per)


def abc_xyz_classify(df: DataFrame, item: str, value: str, date: str) -> DataFrame:
    """Item-level ABC-XYZ: one class pair per item present in both analyses."""
    monthly = item_months(df, item, value, date)
    abc = abc_by_item(monthly, item, "_sales")
    xyz = xyz_classify(monthly, item, "_sales", "_month")
    return combine_classes(abc, xyz, [item])


def abc_xyz_rows(df: DataFrame, item: str, value: str, date: str, row_key: str) -> DataFrame:
    """Row-level ABC-XYZ: each row's own ABC class with its item's XYZ class.

    The rows are checkpointed once and feed both the row-level running share
    and the item-level XYZ statistics.
    """
    rows = reliable_checkpoint(df.select(row_key, item, value, date))
    abc = running_share(rows.select(row_key, item, value), value, [item, row_key])
    xyz = xyz_classify(rows, item, value, date).select(item, "xyz_class")
    return (abc.join(xyz, item, "inner")
               .select(row_key, item, "abc_class", "xyz_class",
                       F.concat("abc_class", "xyz_class").alias("abc_xyz_class")))


def abc_xyz_matrix(classes: DataFrame) -> DataFrame:
    """Counts per ABC class (rows A, B, C) and XYZ class (columns x, y, z), zero-filled."""
    aggs = [F.count(F.when((F.col("abc_class") == a) & (F.col("xyz_class") == x), 1)).alias(f"{a}{x}")
            for a in "ABC" for x in "XYZ"]
    one = classes.agg(*aggs)
    rows = [(a, [F.col(f"{a}{x}") for x in "XYZ"]) for a in "ABC"]
    return one.select(_stack(rows, ["abc_class", "x", "y", "z"]))


def abc_xyz_within(df: DataFrame, group: str, item: str, value: str, date: str) -> DataFrame:
    """ABC-XYZ classes computed separately inside each ``group`` (for example a warehouse).

    Shares are within the group: the running total is a window partitioned by
    the group, over item-level rows of that group only.
    """
    per = item_values(df, [group, item], value)
    order = _order("value", [item])
    w = Window.partitionBy(group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    abc = (per.withColumn("_cum", F.when(F.col("value").isNotNull(), money(F.sum("value").over(w))))
              .withColumn("_total", F.sum("value").over(Window.partitionBy(group)))
              .withColumn("abc_class", _share_class(F.col("_cum"), F.col("_total"))))
    xyz = xyz_classify(df, [group, item], value, date)
    return combine_classes(abc, xyz, [group, item])


def pareto_curve(abc: DataFrame, item: str) -> DataFrame:
    """Rank, value, running share and 80/95 zone, in ABC order."""
    return abc.select("rank", item, "value", "cumulative_percentage", F.col("abc_class").alias("zone"))
