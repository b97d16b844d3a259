"""Report jobs over the sales, payment, vendor and stock facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.expressions import ci_equals, ci_in, in_period
from shoplens.operators import customers, facts
from shoplens.operators import reports as r
from shoplens.plans.facts import PAYMENTS_CTE, SALES_FACT_CTE, STOCK_CTE, VENDOR_LINES_CTE
from shoplens.session import output_path
from shoplens.sources.tables import RetailTables


def _fact(spark, root, of_products=None):
    return facts.sales_fact(RetailTables(spark, root), of_products=of_products)


def _vendor_lines(spark, root, of_products=None):
    t = RetailTables(spark, root)
    return facts.vendor_fact(facts.sales_fact(t, of_products=of_products), t.res_partner)


def _payments(spark, root, columns):
    t = RetailTables(spark, root)
    return facts.payment_fact(t.pos_payment, t.pos_order, columns)


def total_sales(spark: SparkSession, root: str, warehouse: str = "North Depot",
                category: str = "Lighting", period: int | str = 2023, basis: str = "net") -> DataFrame:
    """Net or gross sales and line count for one warehouse, one category and one period."""
    return r.total_sales(_fact(spark, root, ci_equals("category", category)), warehouse, category, period, basis)


def sales_report(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, quantity, profit, margin and orders by category and month."""
    return r.sales_report(_fact(spark, root))


def sales_by_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, quantity, profit, margin, orders and lines per warehouse."""
    return r.sales_by_warehouse(_fact(spark, root))


def vendor_sales(spark: SparkSession, root: str) -> DataFrame:
    """Revenue, quantity, profit and margin per vendor."""
    return r.vendor_sales(_vendor_lines(spark, root))


def vendor_sales_in_category(spark: SparkSession, root: str, category: str = "lighting") -> DataFrame:
    """Vendor measures restricted to one category, matched ignoring case."""
    return r.vendor_sales(_vendor_lines(spark, root, ci_equals("category", category)), category=category)


def sales_by_payment_method(spark: SparkSession, root: str) -> DataFrame:
    """Amount and number of payments per normalised payment method."""
    return r.sales_by_payment_method(_payments(spark, root, ["amount", "card_type"]))


def inventory_position(spark: SparkSession, root: str) -> DataFrame:
    """On-hand, reserved and available stock per variant and location."""
    t = RetailTables(spark, root)
    stock = facts.stock_fact(t.stock_quant, t.stock_location, t.product_product, t.product_template)
    return r.inventory_position(stock)


def inventory_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Remaining stock quantity and value per variant."""
    t = RetailTables(spark, root)
    return r.inventory_valuation(t.stock_valuation_layer, t.product_product, t.product_template)


def sales_time_series(spark: SparkSession, root: str, grain: str = "week") -> DataFrame:
    """Revenue, quantity and orders per observed week (Monday start)."""
    return r.sales_time_series(_fact(spark, root), grain)


def product_performance(spark: SparkSession, root: str,
                        names: Sequence[str] = ("reusable shopping bag", "Eco Kettle")) -> DataFrame:
    """Report measures and orders for the named products."""
    return r.product_performance(_fact(spark, root, ci_in("product_name", names)), names)


def customer_insights(spark: SparkSession, root: str) -> DataFrame:
    """Orders, spend and purchase dates per normalised customer name."""
    return r.customer_insights(_payments(spark, root, ["payment_date", "amount", "customer_name"]))


def active_customers(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Estimated distinct customers of the last 7, 30 and 365 days, for every day, from stored daily summaries."""
    target = target or output_path(spark, "customer_days", root)
    customers.summarize_days(RetailTables(spark, root).pos_payment, target)
    return customers.active_customers(spark, target)


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first month come back in every later month."""
    return customers.customer_retention(_payments(spark, root, ["payment_date", "amount", "customer_name"]))


def compare_segments(spark: SparkSession, root: str, year_a: int = 2023, year_b: int = 2024) -> DataFrame:
    """Revenue of two years per warehouse, with difference and ratio."""
    return r.compare_segments(_fact(spark, root), in_period("date_order", year_a), in_period("date_order", year_b))


def compare_warehouses(spark: SparkSession, root: str, a: str = "North Depot", b: str = "Harbor Store",
                       first: int | str = "2023-10-15", last: int | str = "2024-03-14") -> DataFrame:
    """Revenue of two warehouses per category between two days, both included, with difference and ratio."""
    sold = _fact(spark, root).where(in_period("date_order", first, last))
    return r.compare_segments(sold, ci_equals("warehouse", a), ci_equals("warehouse", b), ["categ_id", "category"])


def discount_report(spark: SparkSession, root: str) -> DataFrame:
    """Gross sales, discount given and net sales per category and discount rate."""
    return r.discount_report(RetailTables(spark, root))


def rank_top_n(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The best-selling variants by revenue."""
    return r.rank_top_n(_fact(spark, root), n)


def rank_bottom_n(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The worst-selling variants by units."""
    return r.rank_bottom_n(_fact(spark, root), n)


def top_n_per_category(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The best-selling variants within each category."""
    return r.top_n_per_category(_fact(spark, root), n)


def monthly_sales_by_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue, orders and share of the month per warehouse."""
    return r.monthly_sales_by_warehouse(_fact(spark, root))


# --- reference SQL (DuckDB dialect) ---

MEASURES_SQL = """
  CAST(SUM(price_subtotal) AS DECIMAL(28,4)) AS revenue,
  CAST(SUM(qty) AS DECIMAL(28,4)) AS quantity,
  CAST(COALESCE(SUM(price_subtotal), 0) - COALESCE(SUM(total_cost), 0) AS DECIMAL(28,4)) AS profit,
  CASE WHEN SUM(price_subtotal) = 0 THEN NULL
       ELSE CAST(CAST(COALESCE(SUM(price_subtotal), 0) - COALESCE(SUM(total_cost), 0) AS DECIMAL(28,4)) AS DOUBLE)
            / CAST(SUM(price_subtotal) AS DOUBLE) END AS margin"""

TOTAL_SALES_SQL = f"""
WITH {SALES_FACT_CTE}
SELECT CAST(SUM(price_subtotal) AS DECIMAL(28,4)) AS total_sales, COUNT(*) AS lines FROM fact
WHERE lower(warehouse) = lower('North Depot') AND lower(category) = lower('Lighting')
  AND date_order >= TIMESTAMP '2023-01-01 00:00:00' AND date_order < TIMESTAMP '2024-01-01 00:00:00'"""

SALES_REPORT_SQL = f"""
WITH {SALES_FACT_CTE}
SELECT categ_id, category, CAST(date_trunc('month', date_order) AS DATE) AS month, {MEASURES_SQL},
       COUNT(DISTINCT order_id) AS orders
FROM fact GROUP BY categ_id, category, CAST(date_trunc('month', date_order) AS DATE)"""

SALES_BY_WAREHOUSE_SQL = f"""
WITH {SALES_FACT_CTE}
SELECT warehouse_id, warehouse, {MEASURES_SQL}, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS lines
FROM fact GROUP BY warehouse_id, warehouse"""

VENDOR_SALES_SQL = f"""
WITH {VENDOR_LINES_CTE}
SELECT vendor_id, vendor, {MEASURES_SQL} FROM vlines GROUP BY vendor_id, vendor"""

VENDOR_SALES_IN_CATEGORY_SQL = f"""
WITH {VENDOR_LINES_CTE}
SELECT vendor_id, vendor, {MEASURES_SQL} FROM vlines WHERE lower(category) = lower('lighting')
GROUP BY vendor_id, vendor"""

SALES_BY_PAYMENT_METHOD_SQL = f"""
WITH {PAYMENTS_CTE}
SELECT payment_method, CAST(SUM(amount) AS DECIMAL(28,4)) AS total_amount,
       COUNT(DISTINCT payment_id) AS transactions
FROM pay GROUP BY payment_method"""

INVENTORY_POSITION_SQL = f"""
WITH {STOCK_CTE}
SELECT product_id, product_name, location_id, location,
       CAST(SUM(quantity) AS DECIMAL(28,4)) AS on_hand,
       CAST(SUM(reserved_quantity) AS DECIMAL(28,4)) AS reserved,
       CAST(SUM(quantity) - SUM(reserved_quantity) AS DECIMAL(28,4)) AS available
FROM stock GROUP BY product_id, product_name, location_id, location"""

INVENTORY_VALUATION_SQL = """
WITH per AS (
  SELECT product_id, CAST(SUM(remaining_qty) AS DECIMAL(28,4)) AS remaining_qty,
         CAST(SUM(remaining_value) AS DECIMAL(28,4)) AS remaining_value
  FROM stock_valuation_layer GROUP BY product_id)
SELECT per.product_id, t.name AS product_name, per.remaining_qty, per.remaining_value
FROM per LEFT JOIN product_product p ON p.id = per.product_id
LEFT JOIN product_template t ON t.id = p.product_tmpl_id"""

SALES_TIME_SERIES_SQL = f"""
WITH {SALES_FACT_CTE}
SELECT CAST(date_trunc('week', date_order) AS DATE) AS period_start,
       CAST(SUM(price_subtotal) AS DECIMAL(28,4)) AS revenue, CAST(SUM(qty) AS DECIMAL(28,4)) AS quantity,
       COUNT(DISTINCT order_id) AS orders
FROM fact GROUP BY 1"""

PRODUCT_PERFORMANCE_SQL = f"""
WITH {SALES_FACT_CTE}
SELECT product_tmpl_id, product_name, {MEASURES_SQL}, COUNT(DISTINCT order_id) AS orders
FROM fact WHERE lower(product_name) IN (lower('reusable shopping bag'), lower('Eco Kettle'))
GROUP BY product_tmpl_id, product_name"""

CUSTOMER_INSIGHTS_SQL = rf"""
WITH {PAYMENTS_CTE},
named AS (
  SELECT *, lower(regexp_replace(regexp_replace(customer_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'))
         AS customer
  FROM pay)
SELECT customer, COUNT(DISTINCT pos_order_id) AS orders, CAST(SUM(amount) AS DECIMAL(28,4)) AS spend,
       CAST(SUM(amount) AS DOUBLE) / COUNT(DISTINCT pos_order_id) AS avg_order_value,
       MIN(payment_date) AS first_purchase, MAX(payment_date) AS last_purchase
FROM named WHERE customer IS NOT NULL AND customer <> '' GROUP BY customer"""

COMPARE_SEGMENTS_SQL = f"""
WITH {SALES_FACT_CTE},
seg AS (
  SELECT warehouse_id, warehouse,
    CAST(COALESCE(SUM(price_subtotal) FILTER (WHERE year(date_order) = 2023), 0) AS DECIMAL(28,4)) AS revenue_a,
    CAST(COALESCE(SUM(price_subtotal) FILTER (WHERE year(date_order) = 2024), 0) AS DECIMAL(28,4)) AS revenue_b
  FROM fact WHERE year(date_order) IN (2023, 2024) GROUP BY warehouse_id, warehouse)
SELECT *, CAST(revenue_b - revenue_a AS DECIMAL(28,4)) AS difference,
       CASE WHEN revenue_a = 0 THEN NULL ELSE CAST(revenue_b AS DOUBLE) / CAST(revenue_a AS DOUBLE) END AS ratio
FROM seg"""

COMPARE_WAREHOUSES_SQL = f"""
WITH {SALES_FACT_CTE},
per AS (
  SELECT categ_id, category,
    CAST(COALESCE(SUM(price_subtotal) FILTER (WHERE lower(warehouse) = 'north depot'), 0) AS DECIMAL(28,4)) AS revenue_a,
    CAST(COALESCE(SUM(price_subtotal) FILTER (WHERE lower(warehouse) = 'harbor store'), 0) AS DECIMAL(28,4)) AS revenue_b
  FROM fact WHERE CAST(date_order AS DATE) BETWEEN '2023-10-15' AND '2024-03-14' AND lower(warehouse) IN ('north depot', 'harbor store')
  GROUP BY 1, 2)
SELECT *, CAST(revenue_b - revenue_a AS DECIMAL(28,4)) AS difference,
       CASE WHEN revenue_a <> 0 THEN CAST(revenue_b AS DOUBLE) / CAST(revenue_a AS DOUBLE) END AS ratio
FROM per"""

DISCOUNT_REPORT_SQL = f"""
WITH {SALES_FACT_CTE}
SELECT f.categ_id, f.category, l.discount, COUNT(*) AS lines, CAST(SUM(f.qty) AS DECIMAL(28,4)) AS quantity,
       CAST(SUM(f.qty * f.price_unit) AS DECIMAL(38,8)) AS gross_sales, CAST(SUM(f.price_subtotal) AS DECIMAL(28,4)) AS net_sales,
       CAST(SUM(f.qty * f.price_unit) - SUM(f.price_subtotal) AS DECIMAL(38,8)) AS discount_given
FROM fact f JOIN lines l ON l.id = f.line_id WHERE f.price_subtotal IS NOT NULL GROUP BY 1, 2, 3"""

RANK_TOP_N_SQL = f"""
WITH {SALES_FACT_CTE},
per AS (SELECT product_id, CAST(SUM(price_subtotal) AS DECIMAL(28,4)) AS revenue FROM fact GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, product_id, revenue
FROM per WHERE revenue IS NOT NULL QUALIFY rank <= 10"""

RANK_BOTTOM_N_SQL = f"""
WITH {SALES_FACT_CTE},
per AS (SELECT product_id, CAST(SUM(qty) AS DECIMAL(28,4)) AS units FROM fact GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY units ASC, product_id) AS INTEGER) AS rank, product_id, units
FROM per QUALIFY rank <= 10"""

TOP_N_PER_CATEGORY_SQL = f"""
WITH {SALES_FACT_CTE},
per AS (SELECT categ_id, category, product_id, CAST(SUM(price_subtotal) AS DECIMAL(28,4)) AS revenue
        FROM fact GROUP BY 1, 2, 3)
SELECT categ_id, category,
       CAST(ROW_NUMBER() OVER (PARTITION BY categ_id ORDER BY revenue DESC, product_id) AS INTEGER) AS rank,
       product_id, revenue
FROM per WHERE revenue IS NOT NULL QUALIFY rank <= 3"""

MONTHLY_SALES_BY_WAREHOUSE_SQL = f"""
WITH {SALES_FACT_CTE},
per AS (SELECT warehouse_id, warehouse, CAST(date_trunc('month', date_order) AS DATE) AS month,
               CAST(SUM(price_subtotal) AS DECIMAL(28,4)) AS revenue, COUNT(DISTINCT order_id) AS orders
        FROM fact GROUP BY 1, 2, 3)
SELECT *, CASE WHEN SUM(revenue) OVER (PARTITION BY month) = 0 THEN NULL
               ELSE 100.0 * CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY month) AS DOUBLE)
          END AS month_share
FROM per"""

CUSTOMER_RETENTION_SQL = rf"""
WITH {PAYMENTS_CTE},
named AS (
  SELECT lower(regexp_replace(regexp_replace(customer_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS customer,
         date_trunc('month', payment_date) AS month, amount FROM pay),
monthly AS (SELECT customer, month, SUM(amount) AS spend FROM named WHERE customer <> '' GROUP BY 1, 2),
placed AS (SELECT *, MIN(month) OVER (PARTITION BY customer) AS cohort FROM monthly),
cohorts AS (SELECT cohort, COUNT(*) AS cohort_size FROM placed WHERE month = cohort GROUP BY 1),
months AS (SELECT *, unnest(generate_series(cohort, (SELECT MAX(month) FROM monthly), INTERVAL 1 MONTH)) AS month FROM cohorts)
SELECT CAST(m.cohort AS DATE) AS cohort, CAST(datediff('month', m.cohort, m.month) AS INTEGER) AS months_since, cohort_size,
       COUNT(customer) AS active, COUNT(customer) / cohort_size AS retention, CAST(COALESCE(SUM(spend), 0) AS DECIMAL(28,4)) AS spend
FROM months m LEFT JOIN placed p ON p.cohort = m.cohort AND p.month = m.month GROUP BY m.cohort, m.month, cohort_size"""
