"""What sold goods cost, and what to order again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import money, month_start
from shoplens.functions.ordering import last_known


def cost_at_sale(fact: DataFrame, stock_valuation_layer: DataFrame) -> DataFrame:
    """Every sales line with the unit cost in force when it was sold.

    That is the cost of the product's latest valuation layer created by then; of layers created
    at the same time the highest id counts. Layers and lines are put in one order of time, and
    each line takes the last layer before it, so later layers never change a cost.
    """
    records = stock_valuation_layer.where("remaining_qty != 0 and remaining_value is not null").select(
        "product_id", F.col("create_date").alias("at"), F.lit(False).alias("sold"), "id",
        F.struct(F.col("id").alias("layer_id"), (F.col("remaining_value").cast("double") / F.col("remaining_qty").cast("double")).alias("unit_cost")).alias("record"))
    lines = fact.select("product_id", F.col("date_order").alias("at"), F.lit(True).alias("sold"), F.col("line_id").alias("id"), "qty", "price_subtotal")
    costed = last_known(records.unionByName(lines, allowMissingColumns=True), "product_id", ["at", "sold", "id"], "record").where("sold")
    cost = F.col("qty").cast("double") * F.col("record.unit_cost")
    return costed.select(F.col("id").alias("line_id"), "product_id", F.col("at").alias("date_order"), "record.layer_id",
                         F.round("record.unit_cost", 6).alias("unit_cost"), F.round(cost, 6).alias("cost"),
                         F.round(F.col("price_subtotal").cast("double") - cost, 6).alias("profit"))


def trend_ahead(total: str, weighted: str, months: int, horizon: int):
    """Sum of a least-squares line over the ``horizon`` positions after ``months`` values.

    ``total`` is the sum of the values and ``weighted`` that of each value times its position from
    0. Months without a value add nothing to either, which is how they count as zero.
    """
    middle = (months - 1) / 2
    slope = (F.col(weighted) - middle * F.col(total)) / (months * (months**2 - 1) / 12)
    distance = sum(p - middle for p in range(months, months + horizon))
    return horizon * F.col(total) / months + slope * distance


def replenishment_plan(fact: DataFrame, classes: DataFrame, t, months: int = 12, horizon: int = 3) -> DataFrame:
    """Units to order of every variant, so that its available stock covers the next months' demand.

    ``fact`` holds the sales lines of goods. Demand follows the linear trend of the last ``months``
    calendar months, up to the month of the latest order; months without sales count as zero.
    ``classes`` are the variants' ABC-XYZ classes.
    """
    last = t.pos_order.agg(month_start(F.max("date_order")).alias("last"))  # one row
    position = months - 1 - F.months_between("last", month_start("date_order"))
    sales = fact.join(F.broadcast(last)).withColumn("x", position.cast("int")).where(F.col("x") >= 0)
    # Exact sums of decimals; a position is a small integer.
    sums = sales.groupBy("product_id", "vendor_id").agg(F.sum("qty").cast("double").alias("y"), F.sum(F.col("qty") * F.col("x")).cast("double").alias("xy"))
    vendors = t.res_partner.where("supplier_rank > 0").select(F.col("id").alias("vendor_id"), F.lit(True).alias("known"))
    stock = t.stock_quant.groupBy("product_id").agg(F.sum(F.col("quantity") - F.col("reserved_quantity")).alias("available"))
    plan = (sums.withColumn("demand", trend_ahead("y", "xy", months, horizon))
            .join(vendors, "vendor_id", "left").join(stock, "product_id", "left").join(classes, "product_id", "left")
            .withColumn("available", money(F.coalesce("available", F.lit(0)))))
    short = F.greatest(F.col("demand") - F.col("available").cast("double"), F.lit(0.0))
    return plan.select("product_id", F.when(F.col("known"), F.col("vendor_id")).alias("vendor_id"), "abc_xyz_class",
                       F.round("demand", 6).alias("demand"), "available", F.round(short, 6).alias("order_quantity"))
