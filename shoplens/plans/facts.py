"""Jobs that return the joined fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import facts
from shoplens.sources.tables import RetailTables


def sales_fact(spark: SparkSession, root: str) -> DataFrame:
    """Every order line once with its order, variant, template, category and warehouse."""
    return facts.sales_fact(RetailTables(spark, root)).select(*facts.SALES_FACT_COLUMNS)


def relax_joins(spark: SparkSession, root: str) -> DataFrame:
    """The sales fact built with left joins; every distinct line survives."""
    return facts.relax_joins(RetailTables(spark, root))


def vendor_fact(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines with the vendor of their product template."""
    t = RetailTables(spark, root)
    return facts.vendor_fact(facts.sales_fact(t), t.res_partner)


def payment_fact(spark: SparkSession, root: str) -> DataFrame:
    """Payments joined to their orders, with a normalised payment method."""
    t = RetailTables(spark, root)
    return facts.payment_fact(t.pos_payment, t.pos_order)


def stock_fact(spark: SparkSession, root: str) -> DataFrame:
    """Stock quants joined to their locations and product names."""
    t = RetailTables(spark, root)
    return facts.stock_fact(t.stock_quant, t.stock_location, t.product_product, t.product_template)


# --- reference SQL (DuckDB dialect) over the tables registered under their names ---

#: The sales fact: distinct order lines inner-joined to order, warehouse, variant,
#: template and category. Other SQL constants build on these two views.
SALES_FACT_CTE = """
lines AS (SELECT DISTINCT * FROM pos_order_line),
fact AS (
  SELECT l.id AS line_id, l.order_id, o.date_order, w.id AS warehouse_id, w.name AS warehouse,
         l.product_id, p.product_tmpl_id, t.name AS product_name, t.categ_id, c.name AS category,
         l.qty, l.price_unit, l.price_subtotal, l.total_cost, t.vendor_id
  FROM lines l
  JOIN pos_order o ON o.id = l.order_id
  JOIN stock_warehouse w ON w.id = o.location_id
  JOIN product_product p ON p.id = l.product_id
  JOIN product_template t ON t.id = p.product_tmpl_id
  JOIN product_category c ON c.id = t.categ_id
)"""

FACT_COLUMNS_SQL = ("line_id, order_id, date_order, warehouse_id, warehouse, product_id, product_tmpl_id, "
                    "product_name, categ_id, category, qty, price_unit, price_subtotal, total_cost")

SALES_FACT_SQL = f"WITH {SALES_FACT_CTE} SELECT {FACT_COLUMNS_SQL} FROM fact"

RELAX_JOINS_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM pos_order_line)
SELECT l.id AS line_id, l.order_id, o.date_order, w.id AS warehouse_id, w.name AS warehouse,
       l.product_id, p.product_tmpl_id, t.name AS product_name, c.id AS categ_id, c.name AS category,
       l.qty, l.price_unit, l.price_subtotal, l.total_cost, 'joins' AS relaxation
FROM lines l
LEFT JOIN pos_order o ON o.id = l.order_id
LEFT JOIN stock_warehouse w ON w.id = o.location_id
LEFT JOIN product_product p ON p.id = l.product_id
LEFT JOIN product_template t ON t.id = p.product_tmpl_id
LEFT JOIN product_category c ON c.id = t.categ_id"""

VENDOR_LINES_CTE = f"""{SALES_FACT_CTE},
vlines AS (
  SELECT f.line_id, r.id AS vendor_id, r.display_name AS vendor, f.categ_id, f.category, f.date_order,
         f.qty, f.price_subtotal, f.total_cost
  FROM fact f JOIN res_partner r ON r.id = f.vendor_id AND r.supplier_rank > 0
)"""

VENDOR_FACT_SQL = f"WITH {VENDOR_LINES_CTE} SELECT * FROM vlines"

PAYMENTS_CTE = r"""
pay AS (
  SELECT p.id AS payment_id, p.pos_order_id, o.date_order, p.payment_date, p.amount, p.payment_status,
         p.customer_name, lower(regexp_replace(p.card_type, '^\s+|\s+$', '', 'g')) AS payment_method
  FROM (SELECT DISTINCT * FROM pos_payment) p JOIN pos_order o ON o.id = p.pos_order_id
)"""

PAYMENT_FACT_SQL = f"WITH {PAYMENTS_CTE} SELECT * FROM pay"

STOCK_CTE = """
stock AS (
  SELECT q.id AS quant_id, q.product_id, t.name AS product_name, q.location_id, l.name AS location,
         l.usage, q.quantity, q.reserved_quantity
  FROM stock_quant q
  JOIN stock_location l ON l.id = q.location_id
  JOIN product_product p ON p.id = q.product_id
  JOIN product_template t ON t.id = p.product_tmpl_id
)"""

STOCK_FACT_SQL = f"WITH {STOCK_CTE} SELECT * FROM stock"
