"""Sales, payment, vendor and stock reports.

Every report is one aggregation whose partial step runs before the shuffle,
so a group holding a third of all rows (the busiest warehouse, the most
frequent customer) shuffles one partial row per task, not its rows.
Groups are keyed by id and carry the name, because names repeat.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.expressions import (
    ci_equals, ci_in, in_period, money, month_start, period_start, ratio, sales_sums,
    squash, with_profit,
)
from shoplens.operators.facts import orders_with_warehouse, product_dim, unique_rows

REPORT_COLUMNS = ("revenue", "quantity", "profit", "margin")


def total_sales(fact: DataFrame, warehouse: str, category: str, period: int | str,
                basis: str = "net") -> DataFrame:
    """One row: sales and line count for a warehouse, a category and a year, month or day.

    ``basis='gross'`` sums quantity times unit price; ``'net'`` the subtotals after discount.
    """
    amount = {"net": F.col("price_subtotal"), "gross": F.col("qty") * F.col("price_unit")}[basis]
    kept = fact.where(ci_equals("warehouse", warehouse) & ci_equals("category", category)
                      & in_period("date_order", period))
    return kept.agg(money(F.sum(amount)).alias("total_sales"),
                    F.count(F.lit(1)).alias("lines"))


def measures_by(fact: DataFrame, keys: Sequence[str], orders: bool = True,
                lines: bool = False) -> DataFrame:
    """Revenue, quantity, profit and margin (and order/line counts) per ``keys``."""
    aggs = sales_sums()
    if orders:
        aggs.append(F.count_distinct("order_id").alias("orders"))
    if lines:
        aggs.append(F.count(F.lit(1)).alias("lines"))
    out = with_profit(fact.groupBy(*keys).agg(*aggs))
    tail = [c for c in ("orders", "lines") if c in out.columns]
    return out.select(*keys, *REPORT_COLUMNS, *tail)


def sales_report(fact: DataFrame) -> DataFrame:
    """Revenue, quantity, profit, margin and orders by category and calendar month."""
    fact = fact.withColumn("month", month_start("date_order"))
    return measures_by(fact, ["categ_id", "category", "month"])


def sales_by_warehouse(fact: DataFrame) -> DataFrame:
    """The report measures, order count and line count per warehouse."""
    return measures_by(fact, ["warehouse_id", "warehouse"], orders=True, lines=True)


def vendor_sales(vendor_lines: DataFrame, category: str | None = None) -> DataFrame:
    """The report measures per vendor id, optionally within one category (ignoring case)."""
    if category is not None:
        vendor_lines = vendor_lines.where(ci_equals("category", category))
    return measures_by(vendor_lines, ["vendor_id", "vendor"], orders=False)


def sales_by_payment_method(payments: DataFrame) -> DataFrame:
    """Amount and number of payments per normalised payment method (NULL is a group)."""
    return payments.groupBy("payment_method").agg(
        money(F.sum("amount")).alias("total_amount"),
        F.count(F.lit(1)).alias("transactions"))


def inventory_position(stock: DataFrame) -> DataFrame:
    """On-hand, reserved and available quantity per variant and stock location."""
    out = stock.groupBy("product_id", "product_name", "location_id", "location").agg(
        money(F.sum("quantity")).alias("on_hand"),
        money(F.sum("reserved_quantity")).alias("reserved"))
    return out.withColumn("available", money(F.col("on_hand") - F.col("reserved")))


def inventory_valuation(stock_valuation_layer: DataFrame, product_product: DataFrame,
                        product_template: DataFrame) -> DataFrame:
    """Remaining quantity and value per variant, summed over layers before the join."""
    per_product = stock_valuation_layer.groupBy("product_id").agg(
        money(F.sum("remaining_qty")).alias("remaining_qty"),
        money(F.sum("remaining_value")).alias("remaining_value"))
    names = (product_product.select(F.col("id").alias("product_id"), "product_tmpl_id")
             .join(product_template.select(
                 F.col("id").alias("product_tmpl_id"), F.col("name").alias("product_name")),
                 "product_tmpl_id", "inner")
             .drop("product_tmpl_id"))
    return (per_product.join(names, "product_id", "left")
                       .select("product_id", "product_name", "remaining_qty", "remaining_value"))


def sales_time_series(fact: DataFrame, grain: str = "week") -> DataFrame:
    """Revenue, quantity and orders per observed period (``day``/``week``/``month``/``quarter``)."""
    return (fact.groupBy(period_start("date_order", grain).alias("period_start"))
                .agg(money(F.sum("price_subtotal")).alias("revenue"),
                     money(F.sum("qty")).alias("quantity"),
                     F.count_distinct("order_id").alias("orders")))


def product_performance(fact: DataFrame, names: Sequence[str]) -> DataFrame:
    """The report measures and orders per template whose name is one of ``names``."""
    kept = fact.where(ci_in("product_name", names))
    return measures_by(kept, ["product_tmpl_id", "product_name"], orders=True)


def customer_key(c: str = "customer_name"):
    """Customer identity: white space squashed, lower-cased; blank names become NULL."""
    key = F.lower(squash(c))
    return F.when(key != "", key)


def customer_insights(payments: DataFrame) -> DataFrame:
    """Orders, spend, mean order value and first and last payment per customer name."""
    named = payments.withColumn("customer", customer_key()).where(F.col("customer").isNotNull())
    out = named.groupBy("customer").agg(
        F.count_distinct("pos_order_id").alias("orders"),
        money(F.sum("amount")).alias("spend"),
        F.min("payment_date").alias("first_purchase"),
        F.max("payment_date").alias("last_purchase"))
    return out.select("customer", "orders", "spend",
                      ratio("spend", "orders").alias("avg_order_value"),
                      "first_purchase", "last_purchase")


def compare_segments(fact: DataFrame, in_a: Column, in_b: Column,
                     keys: Sequence[str] = ("warehouse_id", "warehouse")) -> DataFrame:
    """Revenue of two segments side by side per ``keys``, with difference and ratio.

    A segment is any condition on the fact, such as a period, a warehouse or a category;
    a line that meets both counts in both.
    """
    kept = fact.where(in_a | in_b)
    out = kept.groupBy(*keys).agg(
        money(F.coalesce(F.sum(F.when(in_a, F.col("price_subtotal"))), F.lit(0))).alias("revenue_a"),
        money(F.coalesce(F.sum(F.when(in_b, F.col("price_subtotal"))), F.lit(0))).alias("revenue_b"))
    return (out.withColumn("difference", money(F.col("revenue_b") - F.col("revenue_a")))
               .withColumn("ratio", ratio("revenue_b", "revenue_a")))


def discount_report(t) -> DataFrame:
    """List price, discount given and net sales per category and the discount written on the line.

    Lines without a net amount are left out; those without a discount form a group apart from 0.
    Net sales are as recorded, so the discount given may differ from the percentage.
    """
    columns = ["id", "order_id", "product_id", "discount", "qty", "price_unit", "price_subtotal"]
    lines = unique_rows(t.pos_order_line.where("price_subtotal is not null"), columns)
    sold = (lines.join(orders_with_warehouse(t.pos_order, t.stock_warehouse), "order_id")
            .join(product_dim(t.product_product, t.product_template, t.product_category), "product_id"))
    sums = sold.groupBy("categ_id", "category", "discount").agg(
        F.count("*").alias("lines"), money(F.sum("qty")).alias("quantity"),
        F.sum(F.col("qty") * F.col("price_unit")).cast("decimal(38,8)").alias("gross_sales"),
        money(F.sum("price_subtotal")).alias("net_sales"))
    # At 38 digits the difference would lose its last decimal places.
    given = F.col("gross_sales").cast("decimal(36,8)") - F.col("net_sales")
    return sums.withColumn("discount_given", given.cast("decimal(38,8)"))


def _ranked(per_item: DataFrame, measure: str, ascending: bool, n: int, key: str) -> DataFrame:
    order = F.col(measure).asc() if ascending else F.col(measure).desc()
    top = per_item.orderBy(order, F.col(key).asc()).limit(n)
    # The window runs over at most n rows, after the limit.
    w = Window.orderBy(order, F.col(key).asc())
    return top.select(F.row_number().over(w).alias("rank"), key, measure)


def rank_top_n(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` variants with the highest revenue; ties by smaller product id."""
    per = (fact.groupBy("product_id").agg(money(F.sum("price_subtotal")).alias("revenue"))
               .where(F.col("revenue").isNotNull()))
    return _ranked(per, "revenue", False, n, "product_id")


def rank_bottom_n(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` variants with the fewest units sold; ties by smaller product id."""
    per = fact.groupBy("product_id").agg(money(F.sum("qty")).alias("units"))
    return _ranked(per, "units", True, n, "product_id")


def top_n_per_category(fact: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` variants with the highest revenue within each category."""
    per = (fact.groupBy("categ_id", "category", "product_id")
               .agg(money(F.sum("price_subtotal")).alias("revenue"))
               .where(F.col("revenue").isNotNull()))
    w = Window.partitionBy("categ_id").orderBy(F.col("revenue").desc(), F.col("product_id").asc())
    # A rank filter over a window lets Spark cut each group to n rows before the shuffle.
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
               .select("categ_id", "category", "rank", "product_id", "revenue"))


def monthly_sales_by_warehouse(fact: DataFrame) -> DataFrame:
    """Revenue and orders per warehouse and month, with the warehouse's share of the month."""
    per = (fact.withColumn("month", month_start("date_order"))
               .groupBy("warehouse_id", "warehouse", "month")
               .agg(money(F.sum("price_subtotal")).alias("revenue"),
                    F.count_distinct("order_id").alias("orders")))
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return per.withColumn("month_share", ratio(F.col("revenue") * 100, month_total))

