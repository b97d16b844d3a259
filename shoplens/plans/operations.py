"""Jobs on baskets, refunds, payments, late orders, stock cover, costs and new supplies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import baskets, classify, facts, operations, stock_planning
from shoplens.plans.classify import ITEM_CLASSES_CTE
from shoplens.plans.facts import SALES_FACT_CTE
from shoplens.sources.tables import RetailTables


def refund_rate(spark: SparkSession, root: str) -> DataFrame:
    """Share of units and revenue refunded per product category and month of sale."""
    return operations.refund_rate(RetailTables(spark, root))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose done payments do not add up to the order total."""
    t = RetailTables(spark, root)
    return operations.payment_reconciliation(t.pos_order, t.pos_payment)


def stock_cover(spark: SparkSession, root: str) -> DataFrame:
    """Days of stock cover per product variant and warehouse."""
    return operations.stock_cover(RetailTables(spark, root))


def late_sync_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders that reached the database late, per till and warehouse."""
    t = RetailTables(spark, root)
    return operations.late_sync_orders(t.pos_order, t.stock_warehouse)


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of product variants that customers buy on the same order."""
    return baskets.products_bought_together(RetailTables(spark, root).pos_order_line)


def cost_at_sale(spark: SparkSession, root: str) -> DataFrame:
    """Cost and profit of every sales line at the stock cost in force when it was sold."""
    t = RetailTables(spark, root)
    return stock_planning.cost_at_sale(facts.sales_fact(t), t.stock_valuation_layer)


def replenishment_plan(spark: SparkSession, root: str) -> DataFrame:
    """Units of every variant to order for the next three months, with its vendor and class."""
    t = RetailTables(spark, root)
    classes = classify.abc_xyz_classify(facts.sales_fact(t), "product_id", "price_subtotal", "date_order").select("product_id", "abc_xyz_class")
    goods = t.pos_order_line.where("product_type is null or product_type != 'service'")
    fact = facts.sales_lines(goods, t.pos_order, t.product_product, t.product_template, t.product_category, t.stock_warehouse)
    return stock_planning.replenishment_plan(fact, classes, t)


# --- reference SQL (DuckDB dialect) ---

REFUND_RATE_SQL = f"""
WITH {SALES_FACT_CTE},
refunds AS (SELECT refunded_orderline_id AS id, -SUM(qty) AS q, -SUM(price_subtotal) AS p
            FROM lines WHERE refunded_orderline_id IS NOT NULL GROUP BY 1),
sold AS (SELECT f.* FROM fact f JOIN lines l ON l.id = f.line_id WHERE f.qty > 0 AND l.refunded_orderline_id IS NULL)
SELECT categ_id, category, CAST(date_trunc('month', date_order) AS DATE) AS month,
       SUM(qty) AS units_sold, COALESCE(SUM(q), 0) AS units_refunded,
       COALESCE(SUM(price_subtotal), 0) AS revenue_sold, COALESCE(SUM(p), 0) AS revenue_refunded,
       CAST(COALESCE(SUM(q), 0) AS DOUBLE) / CAST(SUM(qty) AS DOUBLE) AS unit_rate,
       CAST(COALESCE(SUM(p), 0) AS DOUBLE) / NULLIF(CAST(SUM(price_subtotal) AS DOUBLE), 0) AS revenue_rate
FROM sold LEFT JOIN refunds r ON r.id = sold.line_id GROUP BY ALL"""

PAYMENT_RECONCILIATION_SQL = """
WITH done AS (SELECT pos_order_id, SUM(amount) AS paid, COUNT(*) AS payments
              FROM (SELECT DISTINCT * FROM pos_payment) WHERE payment_status = 'done' GROUP BY 1)
SELECT id AS order_id, amount_total, amount_return, COALESCE(paid, 0) AS paid, COALESCE(payments, 0) AS payments,
       COALESCE(paid, 0) - amount_return - amount_total AS difference
FROM pos_order LEFT JOIN done ON pos_order_id = id WHERE difference <> 0"""

STOCK_COVER_SQL = """
WITH stock AS (SELECT w.id AS w, q.product_id AS p, SUM(q.quantity) AS on_hand
               FROM stock_quant q JOIN stock_location l ON l.id = q.location_id
               JOIN stock_warehouse w ON list_contains(string_split(l.parent_path, '/'), CAST(w.view_location_id AS VARCHAR))
               GROUP BY ALL),
sales AS (SELECT w.id AS w, l.product_id AS p, SUM(l.qty) AS sold
          FROM (SELECT DISTINCT * FROM pos_order_line) l JOIN pos_order o ON o.id = l.order_id
          JOIN stock_warehouse w ON w.id = o.location_id
          WHERE l.product_type IS DISTINCT FROM 'service'
            AND CAST(o.date_order AS DATE) > (SELECT CAST(MAX(date_order) AS DATE) - 90 FROM pos_order)
          GROUP BY ALL)
SELECT w AS warehouse_id, p AS product_id, COALESCE(on_hand, 0) AS on_hand,
       CAST(COALESCE(sold, 0) AS DOUBLE) / 90 AS daily_units,
       CASE WHEN sold > 0 THEN CAST(COALESCE(on_hand, 0) AS DOUBLE) / (CAST(sold AS DOUBLE) / 90) END AS days_of_cover
FROM stock FULL JOIN sales USING (w, p)"""

LATE_SYNC_ORDERS_SQL = """
WITH o AS (SELECT string_split(name, '/')[1] AS till, location_id,
                  (epoch_us(create_date) - epoch_us(date_order)) / 86400e6 AS delay FROM pos_order),
d AS (SELECT till, location_id, CASE WHEN delay >= 1 THEN delay END AS days FROM o)
SELECT till, location_id AS warehouse_id, w.name AS warehouse, COUNT(*) AS orders, COUNT(days) AS late_orders,
       COUNT(days) / COUNT(*) AS late_share, AVG(days) AS mean_delay, MIN(days) AS min_delay,
       quantile_cont(days, 0.25) AS q1_delay, quantile_cont(days, 0.5) AS median_delay,
       quantile_cont(days, 0.75) AS q3_delay, MAX(days) AS max_delay
FROM d LEFT JOIN stock_warehouse w ON w.id = location_id GROUP BY ALL"""


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id FROM pos_order_line WHERE qty > 0),
held AS (SELECT product_id, COUNT(*) AS n FROM items GROUP BY 1),
total AS (SELECT COUNT(DISTINCT order_id) AS n FROM items),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS together
          FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2 HAVING COUNT(*) >= 5)
SELECT product_a, product_b, together, together / total.n AS support, together / a.n AS confidence_a, together / b.n AS confidence_b,
       together / a.n / (b.n / total.n) AS lift
FROM pairs JOIN held a ON a.product_id = product_a JOIN held b ON b.product_id = product_b, total"""

COST_AT_SALE_SQL = f"""
WITH {SALES_FACT_CTE},
records AS (SELECT product_id, create_date, MAX(id) AS layer_id FROM stock_valuation_layer
            WHERE remaining_qty <> 0 AND remaining_value IS NOT NULL GROUP BY 1, 2),
costs AS (SELECT r.*, CAST(l.remaining_value AS DOUBLE) / CAST(l.remaining_qty AS DOUBLE) AS c FROM records r JOIN stock_valuation_layer l ON l.id = layer_id)
SELECT line_id, f.product_id, date_order, layer_id, round(c, 6) AS unit_cost, round(CAST(qty AS DOUBLE) * c, 6) AS cost,
       round(CAST(price_subtotal AS DOUBLE) - CAST(qty AS DOUBLE) * c, 6) AS profit
FROM fact f ASOF LEFT JOIN costs r ON f.product_id = r.product_id AND f.date_order >= r.create_date"""

REPLENISHMENT_PLAN_SQL = f"""
WITH {ITEM_CLASSES_CTE},
months AS (SELECT 11 - i AS x, date_trunc('month', (SELECT MAX(date_order) FROM pos_order)) - to_months(CAST(i AS INTEGER)) AS month FROM range(12) r(i)),
sold AS (SELECT f.product_id, ANY_VALUE(f.vendor_id) AS vendor_id, x, CAST(SUM(f.qty) AS DOUBLE) AS y
         FROM fact f JOIN lines l ON l.id = f.line_id JOIN months ON month = date_trunc('month', f.date_order)
         WHERE l.product_type IS DISTINCT FROM 'service' GROUP BY 1, 3),
dense AS (SELECT p.product_id, p.vendor_id, m.x, COALESCE(s.y, 0) AS y
          FROM (SELECT product_id, ANY_VALUE(vendor_id) AS vendor_id FROM sold GROUP BY 1) p CROSS JOIN months m LEFT JOIN sold s ON s.product_id = p.product_id AND s.x = m.x),
line AS (SELECT product_id, ANY_VALUE(vendor_id) AS vendor_id, 3 * regr_intercept(y, x) + 39 * regr_slope(y, x) AS demand FROM dense GROUP BY 1),
stock AS (SELECT product_id, SUM(quantity - reserved_quantity) AS free FROM stock_quant GROUP BY 1)
SELECT line.product_id, r.id AS vendor_id, abc_xyz_class, round(demand, 6) AS demand, CAST(COALESCE(free, 0) AS DECIMAL(28,4)) AS available,
       round(greatest(demand - CAST(COALESCE(free, 0) AS DOUBLE), 0), 6) AS order_quantity
FROM line LEFT JOIN res_partner r ON r.id = vendor_id AND r.supplier_rank > 0
LEFT JOIN stock USING (product_id) LEFT JOIN both_classes USING (product_id)"""
