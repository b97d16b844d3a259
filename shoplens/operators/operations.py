"""Checks on how the shop runs: refunds, payments that do not add up, late orders, stock cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import money, month_start, ratio
from shoplens.operators.facts import orders_with_warehouse, product_dim, unique_rows

COVER_DAYS = 90


def refund_rate(t) -> DataFrame:
    """Share of units and revenue refunded per category and month of the refunded sale.

    A refund counts where and when the line it names was sold, however late it came.
    """
    lines = unique_rows(t.pos_order_line, ["id", "order_id", "product_id", "qty", "price_subtotal", "refunded_orderline_id"])
    refunds = (lines.where("refunded_orderline_id is not null").groupBy(F.col("refunded_orderline_id").alias("id"))
               .agg((-F.sum("qty")).alias("back"), (-F.sum("price_subtotal")).alias("money_back")))
    sold = (lines.where("qty > 0 and refunded_orderline_id is null")
            .join(orders_with_warehouse(t.pos_order, t.stock_warehouse), "order_id")
            .join(product_dim(t.product_product, t.product_template, t.product_category), "product_id")
            .join(refunds, "id", "left"))

    def total(column: str):
        return money(F.coalesce(F.sum(column), F.lit(0))).alias(column)

    sums = {"qty": "units_sold", "back": "units_refunded", "price_subtotal": "revenue_sold", "money_back": "revenue_refunded"}
    return (sold.groupBy("categ_id", "category", month_start("date_order").alias("month")).agg(*map(total, sums))
            .withColumnsRenamed(sums)
            .withColumn("unit_rate", ratio("units_refunded", "units_sold"))
            .withColumn("revenue_rate", ratio("revenue_refunded", "revenue_sold")))


def payment_reconciliation(pos_order: DataFrame, pos_payment: DataFrame) -> DataFrame:
    """Orders whose done payments, less the change given back, differ from the order total."""
    done = unique_rows(pos_payment.where("payment_status = 'done'"), ["id", "pos_order_id", "amount"])
    paid = done.groupBy(F.col("pos_order_id").alias("order_id")).agg(F.sum("amount").alias("paid"), F.count("*").alias("payments"))
    orders = pos_order.select(F.col("id").alias("order_id"), "amount_total", "amount_return")
    return (orders.join(paid, "order_id", "left")
            .withColumn("paid", money(F.coalesce("paid", F.lit(0))))
            .withColumn("payments", F.coalesce("payments", F.lit(0)))
            .withColumn("difference", money(F.col("paid") - F.col("amount_return") - F.col("amount_total")))
            .where("difference != 0")
            .select("order_id", "amount_total", "amount_return", "paid", "payments", "difference"))


def stock_cover(t) -> DataFrame:
    """How many days the stock of each variant lasts per warehouse, at the pace of the last 90 days."""
    warehouses = t.stock_warehouse.select(F.col("id").alias("warehouse_id"), "view_location_id")
    places = (t.stock_location.select(F.col("id").alias("location_id"), F.explode(F.array_distinct(F.split("parent_path", "/"))).alias("up"))
              .join(warehouses, F.col("up") == F.col("view_location_id").cast("string"))
              .select("location_id", "warehouse_id"))
    stock = t.stock_quant.join(places, "location_id").select("warehouse_id", "product_id", F.col("quantity").alias("on_hand"), F.lit(None).alias("sold"))
    last = t.pos_order.agg(F.max(F.to_date("date_order")).alias("last"))  # one row
    recent = (t.pos_order.join(F.broadcast(last), F.to_date("date_order") > F.date_sub("last", COVER_DAYS))
              .select(F.col("id").alias("order_id"), F.col("location_id").alias("warehouse_id"))
              .join(warehouses, "warehouse_id", "left_semi"))
    lines = unique_rows(t.pos_order_line.where("product_type is null or product_type != 'service'"), ["id", "order_id", "product_id", "qty"])
    sales = lines.join(recent, "order_id").select("warehouse_id", "product_id", F.lit(None).alias("on_hand"), F.col("qty").alias("sold"))
    return (stock.union(sales).groupBy("warehouse_id", "product_id")
            .agg(money(F.coalesce(F.sum("on_hand"), F.lit(0))).alias("on_hand"),
                 (F.coalesce(F.sum("sold"), F.lit(0)).cast("double") / COVER_DAYS).alias("daily_units"))
            .withColumn("days_of_cover", F.when(F.col("daily_units") > 0, F.col("on_hand").cast("double") / F.col("daily_units"))))


def late_sync_orders(pos_order: DataFrame, stock_warehouse: DataFrame) -> DataFrame:
    """Per till and warehouse, how many orders reached the database a day late or more, and how late."""
    seconds = F.expr("cast(cast(create_date - date_order as interval second) as decimal(18, 6))").cast("double")
    late = F.when(seconds >= 86_400, seconds / 86_400)
    orders = pos_order.select(F.split("name", "/")[0].alias("till"), F.col("location_id").alias("warehouse_id"), late.alias("days"))
    quartiles = F.percentile("days", [0.25, 0.5, 0.75])
    found = orders.groupBy("till", "warehouse_id").agg(
        F.count("*").alias("orders"), F.count("days").alias("late_orders"), F.avg("days").alias("mean_delay"),
        F.min("days").alias("min_delay"), quartiles.alias("q"), F.max("days").alias("max_delay"))
    names = stock_warehouse.select(F.col("id").alias("warehouse_id"), F.col("name").alias("warehouse"))
    return found.join(names, "warehouse_id", "left").select(
        "till", "warehouse_id", "warehouse", "orders", "late_orders", ratio("late_orders", "orders").alias("late_share"), "mean_delay",
        "min_delay", F.get("q", F.lit(0)).alias("q1_delay"), F.get("q", F.lit(1)).alias("median_delay"), F.get("q", F.lit(2)).alias("q3_delay"), "max_delay")
