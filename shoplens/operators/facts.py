"""Fact tables: order lines, payments, stock and vendors joined to their dimensions.

Join strategy. Copied rows agree in every column, so they are removed by an
aggregation whose partial step collapses copies inside each map task before
anything is shuffled; even a group of copies holding a
third of all rows then sends one row per task. Order lines and orders are
both large, so they meet in a shuffle on ``order_id``, where adaptive
execution splits an oversized order. Products, categories, warehouses and
partners are dimensions: Spark broadcasts them while their size in bytes is
below its threshold, and splits a very frequent product (a shopping bag is on
about a tenth of all lines) when it has to shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


SALES_FACT_COLUMNS = (
    "line_id", "order_id", "date_order", "warehouse_id", "warehouse", "product_id",
    "product_tmpl_id", "product_name", "categ_id", "category", "qty", "price_unit",
    "price_subtotal", "total_cost",
)

LINE_MEASURES = ("qty", "price_unit", "price_subtotal", "total_cost")


PAYMENT_COLUMNS = ("payment_date", "amount", "payment_status", "customer_name", "card_type")


def unique_rows(df: DataFrame, columns) -> DataFrame:
    """Rows of ``df`` reduced to ``columns``, each distinct row once.

    Rows that share an id are exact copies, so this keeps each id once. It works for text
    columns too, where a ``first()`` per key would need a sort.
    """
    return df.select(*columns).distinct()


def unique_lines(pos_order_line: DataFrame) -> DataFrame:
    """Order lines with their join keys and measures, each id once.

    Rows that share an id are exact copies, so any of them gives the measures. Spark
    drops the measures that a query doesn't use before it shuffles; it couldn't if
    they were grouping columns. Numbers keep this a hash aggregation.
    """
    return (pos_order_line.groupBy(F.col("id").alias("line_id"), "order_id", "product_id")
            .agg(*[F.first(c).alias(c) for c in LINE_MEASURES]))


def product_dim(product_product: DataFrame, product_template: DataFrame,
                product_category: DataFrame, how: str = "inner") -> DataFrame:
    """Variants with their template and category: one row per variant."""
    variants = product_product.select(F.col("id").alias("product_id"), "product_tmpl_id")
    templates = product_template.select(
        F.col("id").alias("product_tmpl_id"), F.col("name").alias("product_name"),
        "categ_id", "vendor_id")
    categories = product_category.select(F.col("id").alias("_categ"), F.col("name").alias("category"))
    known = F.col("categ_id") == F.col("_categ")
    return (variants
            .join(templates, "product_tmpl_id", how)
            .join(categories, known, how)
            .drop("categ_id").withColumnRenamed("_categ", "categ_id"))


def orders_with_warehouse(pos_order: DataFrame, stock_warehouse: DataFrame,
                          how: str = "inner") -> DataFrame:
    orders = pos_order.select(F.col("id").alias("order_id"), "date_order",
                              "location_id")
    warehouses = stock_warehouse.select(F.col("id").alias("warehouse_id"), F.col("name").alias("warehouse"))
    return orders.join(warehouses, F.col("location_id") == F.col("warehouse_id"), how).drop("location_id")


def sales_lines(pos_order_line: DataFrame, pos_order: DataFrame, product_product: DataFrame,
                product_template: DataFrame, product_category: DataFrame,
                stock_warehouse: DataFrame, how: str = "inner",
                of_products: Column | None = None) -> DataFrame:
    """The wide sales fact: every order line once, with its order, product and warehouse.

    ``how='inner'`` drops lines that miss any match; ``how='left'`` keeps every
    line and leaves the missing side NULL. The result carries ``vendor_id`` on
    top of :data:`SALES_FACT_COLUMNS`; unused columns are pruned by Spark.

    ``of_products``, a condition on ``product_name``, ``category`` and the product ids,
    keeps the lines of those products only, and does so before lines are shuffled.
    """
    orders = orders_with_warehouse(pos_order, stock_warehouse, how)
    products = product_dim(product_product, product_template, product_category, how)
    if of_products is not None:
        products = products.where(of_products)
        pos_order_line = pos_order_line.join(products.select("product_id"), "product_id", "left_semi")
    fact = (unique_lines(pos_order_line).join(orders, "order_id", how)
                 .join(products, "product_id", how))
    return fact.select(*SALES_FACT_COLUMNS, "vendor_id")


def sales_fact(t, how: str = "inner", of_products: Column | None = None) -> DataFrame:
    """:func:`sales_lines` over a :class:`~shoplens.sources.tables.RetailTables`."""
    return sales_lines(t.pos_order_line, t.pos_order, t.product_product, t.product_template,
                       t.product_category, t.stock_warehouse, how, of_products)


def relax_joins(t) -> DataFrame:
    """The sales fact with left joins, so unmatched lines survive; marked ``relaxation='joins'``."""
    fact = sales_fact(t, how="left").select(*SALES_FACT_COLUMNS)
    return fact.withColumn("relaxation", F.lit("joins"))


def vendor_fact(fact: DataFrame, res_partner: DataFrame) -> DataFrame:
    """Attach the vendor (a partner with ``supplier_rank > 0``) of each line's template."""
    vendors = (res_partner.where(F.col("supplier_rank") > 0)
               .select(F.col("id").alias("vendor_id"), F.col("display_name").alias("vendor")))
    return (fact.join(vendors, "vendor_id", "inner")
                .select("line_id", "vendor_id", "vendor", "categ_id", "category", "date_order",
                        "qty", "price_subtotal", "total_cost"))


def payment_method(card_type: str = "card_type"):
    """Normalised payment method: surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(F.col(card_type), r"(?U)^\s+|\s+$", ""))


def payment_fact(pos_payment: DataFrame, pos_order: DataFrame, columns=PAYMENT_COLUMNS) -> DataFrame:
    """Payments, each id once, joined to their orders, with a normalised method for ``card_type``.

    Payments sharing an id are exact copies; they collapse map-side in a
    ``distinct`` before the join shuffles on ``pos_order_id``. It compares all its
    columns, text among them, so name the few ``columns`` that a query needs.
    """
    payments = unique_rows(pos_payment.withColumnRenamed("id", "payment_id"), ["payment_id", "pos_order_id", *columns])
    orders = pos_order.select(F.col("id").alias("pos_order_id"), "date_order")
    shown = [payment_method().alias("payment_method") if c == "card_type" else c for c in columns]
    return payments.join(orders, "pos_order_id", "inner").select("payment_id", "pos_order_id", "date_order", *shown)


def stock_fact(stock_quant: DataFrame, stock_location: DataFrame, product_product: DataFrame,
               product_template: DataFrame) -> DataFrame:
    """Stock quants with their location and product name; quants missing a match drop."""
    quants = stock_quant.select(F.col("id").alias("quant_id"), "product_id", "location_id",
                                "quantity", "reserved_quantity")
    locations = stock_location.select(F.col("id").alias("location_id"), F.col("name").alias("location"),
                                      "usage")
    variants = product_product.select(F.col("id").alias("product_id"), "product_tmpl_id")
    templates = product_template.select(F.col("id").alias("product_tmpl_id"),
                                        F.col("name").alias("product_name"))
    products = variants.join(templates, "product_tmpl_id").drop("product_tmpl_id")
    return (quants.join(locations, "location_id")
                  .join(products, "product_id")
                  .select("quant_id", "product_id", "product_name", "location_id", "location", "usage",
                          "quantity", "reserved_quantity"))
