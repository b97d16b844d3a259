"""Which products customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.expressions import ratio
from shoplens.session import reliable_checkpoint

# Products of a basket that are paired at a time.
PART = 200


def basket_pairs(baskets: DataFrame, part: int = PART) -> DataFrame:
    """Each pair (``product_a`` < ``product_b``) of each basket; ``items`` are a basket's sorted products.

    A basket is cut into parts, and each two of them make their pairs on their own. The parts of
    large baskets are dealt over the tasks, so one basket with thousands of products holds up none.
    """
    last = F.ceil(F.size("items") / part).cast("int") - 1
    cut = baskets.select("order_id", "items", last.alias("last")).where("size(items) > 1")
    cut = cut.select("*", F.explode(F.sequence(F.lit(0), "last")).alias("i")).select("*", F.explode(F.sequence("i", "last")).alias("j"))
    some, others = (F.slice("items", F.col(k) * part + 1, F.lit(part)) for k in "ij")
    cut = cut.select("order_id", "last", "i", "j", some.alias("some"), others.alias("others"))
    dealt = cut.where("last = 0").union(cut.where("last > 0").repartition("order_id", "i", "j"))
    one = dealt.select("others", F.explode("some").alias("product_a"))
    return one.select("product_a", F.explode("others").alias("product_b")).where("product_a < product_b")


def products_bought_together(pos_order_line: DataFrame, least: int = 5) -> DataFrame:
    """Pairs of variants in at least ``least`` common baskets, with support, confidence and lift.

    A basket is the set of variants sold on an order. Variants in fewer baskets can't be part of
    such a pair and go first; pairs are counted within each task before they are shuffled.
    """
    items = reliable_checkpoint(pos_order_line.where("qty > 0").select("order_id", "product_id").distinct())
    n_baskets = items.agg(F.count_distinct("order_id")).first()[0]
    held = items.groupBy("product_id").agg(F.count("*").alias("baskets")).where(F.col("baskets") >= least)
    # A basket holds each variant once, so its array is bounded by the number of variants.
    baskets = items.join(held, "product_id", "left_semi").groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("items"))
    pairs = basket_pairs(baskets).groupBy("product_a", "product_b").agg(F.count("*").alias("together")).where(F.col("together") >= least)
    for side in "ab":
        pairs = pairs.join(held.select(F.col("product_id").alias(f"product_{side}"), F.col("baskets").alias(f"n_{side}")), f"product_{side}")
    total = F.lit(n_baskets)
    return pairs.select("product_a", "product_b", "together", ratio("together", total).alias("support"),
                        ratio("together", "n_a").alias("confidence_a"), ratio("together", "n_b").alias("confidence_b"),
                        (ratio("together", "n_a") / ratio("n_b", total)).alias("lift"))
