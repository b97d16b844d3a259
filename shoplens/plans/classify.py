"""Classification jobs: ABC, XYZ, ABC-XYZ and the Pareto curve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.expressions import month_start
from shoplens.operators import classify as c
from shoplens.operators import facts
from shoplens.plans.facts import SALES_FACT_CTE, VENDOR_LINES_CTE
from shoplens.session import output_path, reliable_checkpoint
from shoplens.sources.tables import RetailTables


def _fact(spark, root):
    return facts.sales_fact(RetailTables(spark, root))


def abc_classify(spark: SparkSession, root: str) -> DataFrame:
    """ABC class of every order by its total (rows, not items)."""
    orders = RetailTables(spark, root).pos_order.select("id", "amount_total")
    return c.abc_classify(orders, "amount_total", ["id"]).select(
        "id", "amount_total", "cumulative_value", "cumulative_percentage", "abc_class")


def abc_by_item(spark: SparkSession, root: str) -> DataFrame:
    """ABC class of every product variant by net sales."""
    return c.abc_by_item(_fact(spark, root), "product_id", "price_subtotal").drop("rank")


def abc_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count and value shares of the A, B and C variant classes."""
    return c.abc_summary(c.abc_by_item(_fact(spark, root), "product_id", "price_subtotal"))


def xyz_classify(spark: SparkSession, root: str) -> DataFrame:
    """X/Y/Z class of every variant by the variability of its monthly sales."""
    return c.xyz_classify(_fact(spark, root), "product_id", "price_subtotal", "date_order")


def xyz_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """X/Y/Z class of every variant by the variability of its quarterly sales."""
    return c.xyz_classify(_fact(spark, root), "product_id", "price_subtotal", "date_order",
                          grain="quarter")


def xyz_summary(spark: SparkSession, root: str) -> DataFrame:
    """Count share and mean CV of the X, Y and Z variant classes."""
    return c.xyz_summary(c.xyz_classify(_fact(spark, root), "product_id", "price_subtotal",
                                        "date_order"))


def abc_xyz_classify(spark: SparkSession, root: str) -> DataFrame:
    """The nine-way ABC-XYZ class of every variant."""
    return c.abc_xyz_classify(_fact(spark, root), "product_id", "price_subtotal", "date_order")


def abc_xyz_classify_rows(spark: SparkSession, root: str) -> DataFrame:
    """ABC class of each order line by its own share, with its variant's XYZ class."""
    fact = _fact(spark, root).select("line_id", "product_id", "price_subtotal", "date_order")
    return c.abc_xyz_rows(fact, "product_id", "price_subtotal", "date_order", "line_id")


def abc_xyz_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Variants per ABC and XYZ class pair, as a 3 by 3 table."""
    return c.abc_xyz_matrix(c.abc_xyz_classify(_fact(spark, root), "product_id", "price_subtotal",
                                               "date_order"))


def pareto_curve(spark: SparkSession, root: str) -> DataFrame:
    """Rank, revenue, running share and zone of every variant."""
    return c.pareto_curve(c.abc_by_item(_fact(spark, root), "product_id", "price_subtotal"),
                          "product_id")


def abc_xyz_by_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """ABC-XYZ class of every variant within each warehouse."""
    return c.abc_xyz_within(_fact(spark, root), "warehouse_id", "product_id", "price_subtotal",
                            "date_order").select("warehouse_id", "product_id", "abc_class",
                                                 "xyz_class", "abc_xyz_class")


def vendor_abc(spark: SparkSession, root: str) -> DataFrame:
    """ABC class of every vendor by revenue share."""
    t = RetailTables(spark, root)
    lines = facts.vendor_fact(facts.sales_fact(t), t.res_partner)
    per = lines.groupBy("vendor_id", "vendor").agg(F.sum("price_subtotal").cast("decimal(28,4)")
                                                   .alias("value"))
    return c.running_share(per, "value", ["vendor_id"]).select(
        "vendor_id", "vendor", "value", "cumulative_percentage", "abc_class")


def inventory_abc(spark: SparkSession, root: str) -> DataFrame:
    """ABC class of every variant by remaining stock value."""
    layers = RetailTables(spark, root).stock_valuation_layer
    per = c.item_values(layers, "product_id", "remaining_value")
    return c.running_share(per, "value", ["product_id"]).select(
        "product_id", "value", "cumulative_percentage", "abc_class")



# --- reference SQL (DuckDB dialect) ---


def _abc_ctes(name: str, source: str, value: str, order: str, partition: str = "") -> str:
    """CTEs defining ``name``: ``source`` rows with running share and ABC class."""
    over = f"PARTITION BY {partition}" if partition else ""
    return f"""
{name}_r AS (
  SELECT *, SUM({value}) OVER ({over} ORDER BY {value} DESC NULLS LAST, {order}
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS _cum,
         SUM({value}) OVER ({over}) AS _total,
         ROW_NUMBER() OVER ({over} ORDER BY {value} DESC NULLS LAST, {order}) AS _rank
  FROM {source}),
{name} AS (
  SELECT *, CASE WHEN {value} IS NULL THEN NULL ELSE CAST(_cum AS DECIMAL(28,4)) END AS cumulative_value,
    CASE WHEN {value} IS NULL OR _total = 0 THEN NULL
         ELSE CAST(_cum AS DOUBLE) * 100.0 / CAST(_total AS DOUBLE) END AS cumulative_percentage,
    CASE WHEN {value} IS NULL OR _total = 0 THEN 'C'
         WHEN (_total > 0 AND _cum * 100 <= _total * 80) OR (_total < 0 AND _cum * 100 >= _total * 80) THEN 'A'
         WHEN (_total > 0 AND _cum * 100 <= _total * 95) OR (_total < 0 AND _cum * 100 >= _total * 95) THEN 'B'
         ELSE 'C' END AS abc_class
  FROM {name}_r)"""


def _xyz_ctes(grain: str, keys: str = "product_id") -> str:
    """CTE ``xyz`` over ``fact``: per-period totals, mean, deviation, CV and class."""
    return f"""
periods AS (SELECT {keys}, date_trunc('{grain}', date_order) AS period,
                   COALESCE(SUM(price_subtotal), 0) AS total FROM fact GROUP BY ALL),
stats AS (SELECT {keys}, AVG(CAST(total AS DOUBLE)) AS mean, STDDEV_SAMP(CAST(total AS DOUBLE)) AS std
          FROM periods GROUP BY ALL),
xyz_cv AS (
  SELECT *, CASE WHEN std IS NULL OR mean = 0 OR NOT isfinite(std / mean) THEN 2.0 ELSE std / mean END AS cv
  FROM stats),
xyz AS (
  SELECT *, CASE WHEN round(cv, 9) <= 0.5 THEN 'X' WHEN round(cv, 9) <= 1.0 THEN 'Y' ELSE 'Z' END AS xyz_class
  FROM xyz_cv)"""


ITEMS_CTE = f"""{SALES_FACT_CTE},
items AS (SELECT product_id, CAST(SUM(price_subtotal) AS DECIMAL(28,4)) AS value FROM fact GROUP BY 1),
{_abc_ctes("abc", "items", "value", "product_id")}"""

ABC_CLASSIFY_SQL = f"""WITH {_abc_ctes("abc", "pos_order", "amount_total", "id")}
SELECT id, amount_total, cumulative_value, cumulative_percentage, abc_class FROM abc"""

ABC_BY_ITEM_SQL = f"""WITH {ITEMS_CTE}
SELECT product_id, value, cumulative_value, cumulative_percentage, abc_class FROM abc"""

ABC_SUMMARY_SQL = f"""WITH {ITEMS_CTE},
k AS (SELECT * FROM (VALUES ('A'), ('B'), ('C')) v(class)),
g AS (SELECT k.class, COUNT(abc.product_id) AS n, CAST(COALESCE(SUM(abc.value), 0) AS DECIMAL(28,4)) AS v
      FROM k LEFT JOIN abc ON abc.abc_class = k.class GROUP BY k.class)
SELECT class, n AS count,
       COALESCE(round_even(100.0 * n / NULLIF(SUM(n) OVER (), 0), 1), 0.0) AS count_percentage,
       v AS value,
       COALESCE(round_even(100.0 * CAST(v AS DOUBLE) / NULLIF(CAST(SUM(v) OVER () AS DOUBLE), 0), 1), 0.0)
         AS value_percentage
FROM g"""

XYZ_CLASSIFY_SQL = f"""WITH {SALES_FACT_CTE},{_xyz_ctes("month")}
SELECT product_id, mean, std, cv, xyz_class FROM xyz"""

XYZ_BY_QUARTER_SQL = f"""WITH {SALES_FACT_CTE},{_xyz_ctes("quarter")}
SELECT product_id, mean, std, cv, xyz_class FROM xyz"""

XYZ_SUMMARY_SQL = f"""WITH {SALES_FACT_CTE},{_xyz_ctes("month")},
k AS (SELECT * FROM (VALUES ('X'), ('Y'), ('Z')) v(class)),
g AS (SELECT k.class, COUNT(xyz.product_id) AS n, AVG(xyz.cv) AS avg_cv
      FROM k LEFT JOIN xyz ON xyz.xyz_class = k.class GROUP BY k.class)
SELECT class, n AS count,
       COALESCE(round_even(100.0 * n / NULLIF(SUM(n) OVER (), 0), 1), 0.0) AS count_percentage,
       COALESCE(round_even(avg_cv, 2), 0.0) AS avg_cv
FROM g"""

ITEM_CLASSES_CTE = f"""{ITEMS_CTE},{_xyz_ctes("month")},
both_classes AS (
  SELECT abc.product_id, abc.abc_class, xyz.xyz_class, abc.abc_class || xyz.xyz_class AS abc_xyz_class
  FROM abc JOIN xyz ON xyz.product_id = abc.product_id)"""

ABC_XYZ_CLASSIFY_SQL = f"WITH {ITEM_CLASSES_CTE} SELECT * FROM both_classes"

ABC_XYZ_MATRIX_SQL = f"""WITH {ITEM_CLASSES_CTE},
k AS (SELECT * FROM (VALUES ('A'), ('B'), ('C')) v(abc_class))
SELECT k.abc_class,
       COUNT(*) FILTER (WHERE b.xyz_class = 'X') AS x,
       COUNT(*) FILTER (WHERE b.xyz_class = 'Y') AS y,
       COUNT(*) FILTER (WHERE b.xyz_class = 'Z') AS z
FROM k LEFT JOIN both_classes b ON b.abc_class = k.abc_class GROUP BY k.abc_class"""

ABC_XYZ_CLASSIFY_ROWS_SQL = f"""WITH {SALES_FACT_CTE},
{_abc_ctes("abc_rows", "fact", "price_subtotal", "product_id, line_id")},
{_xyz_ctes("month")}
SELECT r.line_id, r.product_id, r.abc_class, xyz.xyz_class, r.abc_class || xyz.xyz_class AS abc_xyz_class
FROM abc_rows r JOIN xyz ON xyz.product_id = r.product_id"""

PARETO_CURVE_SQL = f"""WITH {ITEMS_CTE}
SELECT CAST(_rank AS BIGINT) AS rank, product_id, value, cumulative_percentage, abc_class AS zone FROM abc"""

ABC_XYZ_BY_WAREHOUSE_SQL = f"""WITH {SALES_FACT_CTE},
wh_items AS (SELECT warehouse_id, product_id, CAST(SUM(price_subtotal) AS DECIMAL(28,4)) AS value
             FROM fact GROUP BY 1, 2),
{_abc_ctes("abc", "wh_items", "value", "product_id", partition="warehouse_id")},
{_xyz_ctes("month", keys="warehouse_id, product_id")}
SELECT abc.warehouse_id, abc.product_id, abc.abc_class, xyz.xyz_class, abc.abc_class || xyz.xyz_class AS abc_xyz_class
FROM abc JOIN xyz ON xyz.warehouse_id = abc.warehouse_id AND xyz.product_id = abc.product_id"""

VENDOR_ABC_SQL = f"""WITH {VENDOR_LINES_CTE},
per AS (SELECT vendor_id, vendor, CAST(SUM(price_subtotal) AS DECIMAL(28,4)) AS value FROM vlines GROUP BY 1, 2),
{_abc_ctes("abc", "per", "value", "vendor_id")}
SELECT vendor_id, vendor, value, cumulative_percentage, abc_class FROM abc"""

INVENTORY_ABC_SQL = f"""WITH per AS (
  SELECT product_id, CAST(SUM(remaining_value) AS DECIMAL(28,4)) AS value
  FROM stock_valuation_layer GROUP BY 1),
{_abc_ctes("abc", "per", "value", "product_id")}
SELECT product_id, value, cumulative_percentage, abc_class FROM abc"""


def abc_xyz_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Classify every variant and write ABC and XYZ detail and summary tables and the matrix.

    Sales are reduced once to one row per variant and month, checkpointed, and
    every output is computed from that; each table is replaced on rerun. The
    returned classes are read back from the written detail tables.
    """
    base = target or output_path(spark, "abc_xyz_job", root)
    fact = _fact(spark, root)
    monthly = reliable_checkpoint(
        fact.groupBy("product_id", month_start("date_order").alias("month"))
            .agg(F.sum("price_subtotal").alias("sales")))
    abc = c.abc_by_item(monthly, "product_id", "sales").drop("rank")
    abc.write.mode("overwrite").parquet(f"{base}/abc_detail")
    abc = spark.read.parquet(f"{base}/abc_detail")
    c.abc_summary(abc).write.mode("overwrite").parquet(f"{base}/abc_summary")
    xyz = c.xyz_classify(monthly, "product_id", "sales", "month")
    xyz.write.mode("overwrite").parquet(f"{base}/xyz_detail")
    xyz = spark.read.parquet(f"{base}/xyz_detail")
    c.xyz_summary(xyz).write.mode("overwrite").parquet(f"{base}/xyz_summary")
    classes = c.combine_classes(abc, xyz, ["product_id"])
    c.abc_xyz_matrix(classes).write.mode("overwrite").parquet(f"{base}/abc_xyz_matrix")
    return classes.select("product_id", "abc_class", "xyz_class", "abc_xyz_class")
