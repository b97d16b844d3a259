"""A table of daily sales that follows successive exports.

Two tables lie below the target. ``lines`` keeps every version of each order line in the month and
day of its order; ``days`` has the daily sums, one folder per day. A load finds the lines that are new or
later than the stored ones, computes only their days again, and replaces only those days' folders.

The sums are written before the lines are stored. A load that stops half-way therefore still finds its
lines new when it is repeated, and a load that was completed finds nothing to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import money, month_start
from shoplens.operators.facts import LINE_MEASURES, sales_lines
from shoplens.session import reliable_checkpoint
from shoplens.sources.tables import stored_table

COLUMNS = ["id", "order_id", "product_id", *LINE_MEASURES, "write_date"]
DAYS = "warehouse_id bigint, product_id bigint, quantity decimal(28,4), revenue decimal(28,4), lines bigint, day date"


def _latest(lines: DataFrame, *keys: str) -> DataFrame:
    """The latest version for each of ``keys``; a line that moved to another day is gone from its old one."""
    newest = Window.partitionBy(*keys).orderBy(F.desc("write_date"), "gone")
    return lines.withColumn("_r", F.row_number().over(newest)).where("_r = 1").drop("_r")


def changed_lines(export: DataFrame, pos_order: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Lines of ``export`` that ``stored`` lacks or has in an earlier version, with the ``day`` of their order.

    A line whose order now lies on another day also leaves a row marked ``gone`` on the old day. Lines
    without an order wait: they count in the first load that has them and their order.
    """
    orders = pos_order.select(F.col("id").alias("order_id"), F.to_date("date_order").alias("day"))
    # Copies collapse within each task before the versions of an id meet.
    versions = export.select(*COLUMNS).distinct().withColumn("gone", F.lit(False))
    incoming = _latest(versions, "id").join(orders, "order_id")
    if stored is None:
        return incoming
    lo, hi = export.agg(F.min("id"), F.max("id")).first()
    # Ids rise over time, so Parquet statistics skip most of the stored files.
    known = stored.where(F.col("id").between(lo, hi)).join(incoming.select("id"), "id", "left_semi")
    known = _latest(known, "id").select("id", F.col("day").alias("old_day"), F.col("write_date").alias("held"))
    fresh = incoming.join(known, "id", "left").where("held is null or write_date > held")
    moved = fresh.where("old_day != day").withColumn("day", F.col("old_day")).withColumn("gone", F.lit(True))
    return fresh.union(moved).drop("old_day", "held")


def load_daily_sales(export: DataFrame, t, target: str) -> None:
    """Bring the daily sales below ``target`` up to date with the order lines of ``export``.

    ``t`` has the other retail tables, complete. Any split of the lines into loads, in any order, gives
    the same table.
    """
    stored = stored_table(export.sparkSession, f"{target}/lines")
    changed = reliable_checkpoint(changed_lines(export, t.pos_order, stored).withColumn("month", month_start("day")))
    # As many rows as the calendar has days, at most.
    days = [row.day for row in changed.select("day").distinct().collect()]
    if not days:
        return
    lines = changed
    if stored is not None:
        months = sorted({day.replace(day=1) for day in days})
        lines = changed.unionByName(stored.where(F.col("month").isin(months) & F.col("day").isin(days)))
    current = _latest(lines, "day", "id").where("not gone")
    fact = sales_lines(current, t.pos_order, t.product_product, t.product_template, t.product_category, t.stock_warehouse)
    sums = fact.groupBy(F.to_date("date_order").alias("day"), "warehouse_id", "product_id").agg(
        money(F.sum("qty")).alias("quantity"), money(F.sum("price_subtotal")).alias("revenue"), F.count("*").alias("lines"))
    # A day that lost its last line gets a row of no lines, which replaces its folder too.
    emptied = changed.select("day").distinct().join(sums.select("day"), "day", "left_anti").withColumn("lines", F.lit(0))
    # A set number of tasks: Spark would give small tables to one, which then writes every day's file.
    tasks = min(len(days), int(export.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    replaced = sums.unionByName(emptied, allowMissingColumns=True).repartition(tasks, "day")
    replaced.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{target}/days")
    changed.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(f"{target}/lines")


def read_daily_sales(spark: SparkSession, target: str) -> DataFrame:
    """The table as it stands: one row per day, warehouse and variant with sales."""
    table = stored_table(spark, f"{target}/days", DAYS)
    table = spark.createDataFrame([], DAYS) if table is None else table
    return table.where("lines > 0").select("day", "warehouse_id", "product_id", "quantity", "revenue", "lines")
