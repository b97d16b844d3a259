"""Validation of order lines against their orders and products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.facts import unique_rows
from shoplens.session import reliable_checkpoint

REASONS = ("missing_order", "missing_product", "null_amount")


def check_order_lines(pos_order_line: DataFrame, pos_order: DataFrame,
                      product_product: DataFrame) -> DataFrame:
    """Every distinct line with ``reason``: the first failed rule, NULL when it passes."""
    lines = unique_rows(pos_order_line, pos_order_line.columns)
    orders = pos_order.select(F.col("id").alias("order_id"), F.lit(True).alias("_has_order"))
    products = product_product.select(F.col("id").alias("product_id"), F.lit(True).alias("_has_product"))
    checked = (lines.join(orders, "order_id", "left")
                    .join(products, "product_id", "left"))
    reason = (F.when(F.col("_has_order").isNull(), REASONS[0])
               .when(F.col("_has_product").isNull(), REASONS[1])
               .when(F.col("price_subtotal").isNull(), REASONS[2]))
    return checked.withColumn("reason", reason).select(*pos_order_line.columns, "reason")


def split_order_lines(checked: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write passing lines to ``clean_path`` and failing lines, with reason, to ``quarantine_path``.

    The checked lines are checkpointed once so both tables come from the same
    evaluation; each write replaces its target.
    """
    once = reliable_checkpoint(checked)
    once.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(clean_path)
    once.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_path)
