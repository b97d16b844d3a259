"""Monthly revenue per warehouse maintained over a stream of order lines.

Every line counts once however often it is replayed. Which lines were counted is
kept in a table of ids beside the totals, not in streaming state, so state doesn't grow
with the data. A micro-batch drops the ids that earlier batches wrote there (only its own
range of ids is read, since ids rise as lines arrive). What stays is joined to the orders
it needs only: the orders table is read with a filter on the batch's range of order ids,
which Parquet row-group statistics turn into skipped reads. The batch's ids and its
contribution per (month, warehouse) are written under its batch id, replacing those
folders if the batch is replayed, and the current totals are the sum of all
contributions. No watermark is set: a late line counts in its order's month however
late it arrives.

Lines can also arrive before their orders. Those are kept as pending and tried again in every
batch, with the orders read anew; the totals include pending lines whose order has come since.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.expressions import money, month_start
from shoplens.sources.tables import stored_table

CONTRIBUTION = "month date, warehouse_id bigint, revenue decimal(28,4), lines bigint"


PENDING = "id bigint, order_id bigint, warehouse_id bigint, price_subtotal decimal(18,4)"


def pending_lines(spark: SparkSession, pending: str, before: int | None = None) -> DataFrame:
    """The lines that still wait for their order after the last batch, or after the last one ``before`` a batch."""
    table = stored_table(spark, pending, f"{PENDING}, batch_id int")
    last = None if table is None else table.where(F.lit(True) if before is None else F.col("batch_id") < before).agg(F.max("batch_id")).first()[0]
    return spark.createDataFrame([], PENDING) if last is None else table.where((F.col("batch_id") == last) & F.col("id").isNotNull()).drop("batch_id")


def uncounted_lines(batch: DataFrame, batch_id: int, counted: str) -> DataFrame:
    """The lines of ``batch``, each id once, that no earlier batch has in the table ``counted``."""
    lines = batch.select("id", "order_id", "warehouse_id", "price_subtotal").dropDuplicates(["id"])
    earlier = stored_table(batch.sparkSession, counted)
    if earlier is None:
        return lines
    lo, hi = lines.agg(F.min("id"), F.max("id")).first()
    earlier = earlier.where((F.col("batch_id") < batch_id) & F.col("id").between(lo, hi))
    return lines.join(earlier.select("id"), "id", "left_anti")


def batch_contribution(batch: DataFrame, pos_order: DataFrame) -> DataFrame:
    """Revenue and line count per order month and line warehouse for one batch of unique lines."""
    lo, hi = batch.agg(F.min("order_id"), F.max("order_id")).first()
    if lo is None:
        return batch.sparkSession.createDataFrame(
            [], CONTRIBUTION)
    orders = (pos_order.where(F.col("id").between(lo, hi))
              .select(F.col("id").alias("order_id"), "date_order"))
    return (batch.join(orders, "order_id", "inner")
                 .groupBy(month_start("date_order").alias("month"), "warehouse_id")
                 .agg(money(F.sum("price_subtotal")).alias("revenue"), F.count(F.lit(1)).alias("lines")))


def maintain_monthly_sales(lines: DataFrame, read_orders: Callable[[], DataFrame], target: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Stream ``lines``; record each micro-batch below ``target``.

    ``updates`` has its groups, ``counted`` the ids in them, and ``pending`` all lines that wait for their order.
    """
    def record(batch: DataFrame, batch_id: int) -> None:
        orders = read_orders()
        waiting = pending_lines(batch.sparkSession, f"{target}/pending", batch_id)
        both = batch.select(waiting.columns).union(waiting)
        fresh = uncounted_lines(both, batch_id, f"{target}/counted").persist()
        try:
            known = orders.select(F.col("id").alias("order_id"))
            # A row without id stands for "none pending", so that this batch replaces the list before it.
            none = batch.sparkSession.createDataFrame([(None,) * 4], PENDING)
            parts = {"counted": fresh.join(known, "order_id", "left_semi").select("id"), "updates": batch_contribution(fresh, orders),
                     "pending": fresh.join(known, "order_id", "left_anti").select(waiting.columns).union(none)}
            for name, part in parts.items():
                (part.withColumn("batch_id", F.lit(batch_id))
                     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                     .partitionBy("batch_id").parquet(f"{target}/{name}"))
        finally:
            fresh.unpersist()

    writer = lines.writeStream.foreachBatch(record).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_monthly_sales(spark: SparkSession, target: str, pos_order: DataFrame) -> DataFrame:
    """Totals per (month, warehouse): every recorded contribution, and pending lines whose order has come since."""
    recorded = spark.read.schema(f"{CONTRIBUTION}, batch_id int").parquet(f"{target}/updates").drop("batch_id")
    late = batch_contribution(pending_lines(spark, f"{target}/pending"), pos_order)
    return (recorded.unionByName(late).groupBy("month", "warehouse_id")
            .agg(money(F.sum("revenue")).alias("revenue"), F.sum("lines").cast("long").alias("lines")))
