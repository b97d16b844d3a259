"""Answering logged questions with the rule-based reading of their text.

A question's filters (warehouses, categories, vendors, a year range) select
sales lines; each list is an OR and the lists are ANDed, an empty list
setting no filter. Joining every question to every line would be a cross
product, so the lines are first totalled into a cube over
``(warehouse, category, vendor, year)``; its grouping sets hold the
"no filter" totals. Each question is then expanded into its own filter terms
(one row per chosen warehouse x category x vendor x year, bounded by the
question's text) and equi-joined to the matching grouping set of the cube.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import money
from shoplens.operators import text

DIMENSIONS = ("w", "c", "v", "y")


def name_key(c):
    """Name identity for matching: surrounding white space removed, lower-cased."""
    return F.lower(text.strip_ws(c))


def sales_cube(fact: DataFrame, res_partner: DataFrame) -> DataFrame:
    """Net sales per warehouse, category, vendor and year name keys, with all roll-ups.

    Lines are first summed per warehouse, category, vendor id and year, a table
    bounded by the dimensions; names are normalised and the 16 grouping sets
    expanded on that small table only. ``gid`` tells the grouping set apart
    (bit set = rolled up, warehouse as the highest bit), so a real NULL key (a
    line without a vendor) never stands in for "any".
    """
    grain = (fact.groupBy("warehouse", "category", "vendor_id", F.year("date_order").alias("y"))
                 .agg(F.sum("price_subtotal").alias("total")))
    vendors = (res_partner.where(F.col("supplier_rank") > 0)
               .select(F.col("id").alias("vendor_id"), F.col("display_name").alias("vendor")))
    keyed = (grain.join(vendors, "vendor_id", "left")
                  .select(name_key(F.col("warehouse")).alias("w"), name_key(F.col("category")).alias("c"),
                          name_key(F.col("vendor")).alias("v"), "y", "total"))
    return keyed.cube(*DIMENSIONS).agg(F.grouping_id().alias("gid"), F.sum("total").alias("total"))


def question_filters(chat: DataFrame) -> DataFrame:
    """Per user question: report type, the normalised filter lists and the year range."""
    qt, _ = text.intent_columns()
    period = text.period_column()
    parts = F.split(period, "-")
    first = F.get(parts, 0).try_cast("int")
    last = F.coalesce(F.get(parts, 1).try_cast("int"), first)
    years = F.when(period.isNull(), F.lit(None)).otherwise(
        F.when(first.isNotNull() & (first <= last), F.sequence(first, last))
         .otherwise(F.array().cast("array<int>")))
    keys = {k: F.array_distinct(F.transform(text.entity_list(k), name_key)) for k in text.ENTITY_WORDS}
    return text.user_questions(chat).select(
        "id", qt.alias("query_type"), keys["locations"].alias("w"), keys["categories"].alias("c"),
        keys["vendors"].alias("v"), years.alias("y"))


def _terms(col: str) -> F.Column:
    """A list filter as join terms: its values, or one NULL meaning "any"."""
    lst = F.col(col)
    if col == "y":
        return F.when(lst.isNull(), F.array(F.lit(None).cast("int"))).otherwise(lst)
    return F.when(F.size(lst) == 0, F.array(F.lit(None).cast("string"))).otherwise(lst)


def answer_questions(chat: DataFrame, fact: DataFrame, res_partner: DataFrame) -> DataFrame:
    """Report type and total net sales selected by each user question's filters."""
    q = question_filters(chat)
    bit = {"w": 8, "c": 4, "v": 2, "y": 1}
    gid = sum((F.when(F.col(d).isNull() | (F.size(F.col(d)) == 0) if d != "y" else F.col(d).isNull(),
                      bit[d]).otherwise(0) for d in DIMENSIONS), F.lit(0))
    terms = q.select("id", "query_type", gid.alias("gid"), *[_terms(d).alias(d) for d in DIMENSIONS])
    for d in DIMENSIONS:
        # An empty year range stays as one row with a NULL year; it matches no sales.
        terms = terms.withColumn(d, F.explode_outer(d))
    cube = sales_cube(fact, res_partner)
    cond = [terms["gid"] == cube["gid"]] + [terms[d].eqNullSafe(cube[d]) for d in DIMENSIONS]
    return (terms.join(cube, cond, "left")
                 .groupBy(terms["id"], terms["query_type"])
                 .agg(money(F.sum(cube["total"])).alias("total_sales")))
