"""Filter and column-shaping jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shoplens.functions.expressions import ci_equals, ci_in, in_period
from shoplens.operators import facts
from shoplens.operators import filters as f
from shoplens.plans.facts import FACT_COLUMNS_SQL, SALES_FACT_CTE
from shoplens.sources.tables import RetailTables


def filter_ci_equals(spark: SparkSession, root: str, value: str = "visa") -> DataFrame:
    """Payments whose card type equals ``value`` ignoring case."""
    return f.filter_ci_equals(RetailTables(spark, root).pos_payment, "card_type", value)


def filter_ci_like(spark: SparkSession, root: str, text: str = "lamp") -> DataFrame:
    """Order lines whose product description contains ``text`` ignoring case."""
    return f.filter_ci_like(RetailTables(spark, root).pos_order_line, "full_product_name", text)


def filter_period(spark: SparkSession, root: str, first: int | str = 2022, last: int | str | None = None) -> DataFrame:
    """Orders placed in the years, months or days from ``first`` to ``last``."""
    return f.filter_period(RetailTables(spark, root).pos_order, "date_order", first, last)


def filter_entities(spark: SparkSession, root: str,
                    warehouses: Sequence[str] = ("north depot", "RIVERSIDE"),
                    categories: Sequence[str] = ("lighting", "Fans"), year: int = 2023) -> DataFrame:
    """Sales lines in any listed warehouse and any listed category within ``year``."""
    fact = facts.sales_fact(RetailTables(spark, root), of_products=ci_in("category", categories) if categories else None)
    return f.filter_entities(fact, warehouses=warehouses, categories=categories,
                             period=(year, year)).select(*facts.SALES_FACT_COLUMNS)


def relax_filters(spark: SparkSession, root: str, category: str = "lighting",
                  warehouse: str = "Nowhere Mall", year: int = 2023) -> DataFrame:
    """Lines meeting category, warehouse and year; else only the category, marked relaxed."""
    # The category holds in the strict and in the weaker filter.
    fact = facts.sales_fact(RetailTables(spark, root), of_products=ci_equals("category", category))
    conditions = [f.Condition(ci_equals("category", category), "name"),
                  f.Condition(ci_equals("warehouse", warehouse), "name"),
                  f.Condition(in_period("date_order", year), "date")]
    return f.relax_filters(fact, conditions).select("line_id", "relaxation")


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Templates whose barcode parses as a finite number, with that number."""
    templates = RetailTables(spark, root).product_template
    return f.coerce_numeric(templates.select("id", "barcode"), "barcode", "barcode_value") \
        .select("id", "barcode_value")


def month_bucket(spark: SparkSession, root: str) -> DataFrame:
    """Each order with the first day of its calendar month."""
    orders = RetailTables(spark, root).pos_order.select("id", "date_order")
    return f.month_bucket(orders, "date_order")


def dedupe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Orders joined to their payments, repeated column names made distinct."""
    t = RetailTables(spark, root)
    joined = t.pos_order.join(t.pos_payment, t.pos_order["id"] == t.pos_payment["pos_order_id"], "inner")
    return f.dedupe_columns(joined.select(*[t.pos_order[c] for c in t.pos_order.columns],
                                          *[t.pos_payment[c] for c in t.pos_payment.columns]))



# --- reference SQL (DuckDB dialect) ---

FILTER_CI_EQUALS_SQL = "SELECT * FROM pos_payment WHERE lower(card_type) = lower('visa')"

FILTER_CI_LIKE_SQL = "SELECT * FROM pos_order_line WHERE contains(lower(full_product_name), lower('lamp'))"

FILTER_PERIOD_SQL = """
SELECT * FROM pos_order
WHERE date_order >= TIMESTAMP '2022-01-01 00:00:00' AND date_order < TIMESTAMP '2023-01-01 00:00:00'"""

FILTER_ENTITIES_SQL = f"""
WITH {SALES_FACT_CTE}
SELECT {FACT_COLUMNS_SQL} FROM fact
WHERE lower(warehouse) IN (lower('north depot'), lower('RIVERSIDE'))
  AND lower(category) IN (lower('lighting'), lower('Fans'))
  AND date_order >= TIMESTAMP '2023-01-01 00:00:00' AND date_order < TIMESTAMP '2024-01-01 00:00:00'"""

RELAX_FILTERS_SQL = f"""
WITH {SALES_FACT_CTE},
strict AS (
  SELECT line_id FROM fact
  WHERE lower(category) = lower('lighting') AND lower(warehouse) = lower('Nowhere Mall')
    AND date_order >= TIMESTAMP '2023-01-01 00:00:00' AND date_order < TIMESTAMP '2024-01-01 00:00:00')
SELECT line_id, 'none' AS relaxation FROM strict
UNION ALL
SELECT line_id, 'filters' AS relaxation FROM fact
WHERE lower(category) = lower('lighting') AND NOT EXISTS (SELECT 1 FROM strict)"""

COERCE_NUMERIC_SQL = r"""
WITH t AS (SELECT id, regexp_replace(barcode, '^\s+|\s+$', '', 'g') AS b FROM product_template),
v AS (SELECT id, CASE WHEN regexp_full_match(b, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      THEN TRY_CAST(b AS DOUBLE) END AS barcode_value FROM t)
SELECT id, barcode_value FROM v WHERE barcode_value IS NOT NULL AND isfinite(barcode_value)"""

MONTH_BUCKET_SQL = """
SELECT id, date_order, CAST(date_trunc('month', date_order) AS DATE) AS month FROM pos_order"""

DEDUPE_COLUMNS_SQL = """
SELECT o.id, o.name, o.date_order, o.user_id, o.amount_tax, o.amount_total, o.amount_paid, o.amount_return,
       o.create_date, o.location_id, p.id AS id_1, p.name AS name_1, p.pos_order_id, p.amount,
       p.payment_date, p.card_type, p.payment_status, p.create_date AS create_date_1,
       p.location_id AS location_id_1, p.customer_name
FROM pos_order o JOIN pos_payment p ON p.pos_order_id = o.id"""
