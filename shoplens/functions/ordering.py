"""Values carried forward along an order, however many rows a key has."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import reliable_checkpoint


def last_known(df: DataFrame, key: str, order: Sequence[str], value: str) -> DataFrame:
    """``df`` where a null ``value`` is that of the latest earlier row of the same ``key`` that has one.

    Rows are dealt to ranges of (``key``, ``order``), so a very frequent key is spread over many
    tasks. Each range fills its own gaps; the gaps at its start take the last value of the ranges
    before it. Only keys that reach over a border need that, one for each border at most. ``key``
    must not be null, and ``order`` must tell a key's rows apart.
    """
    # Checkpointing fixes which row lies in which range.
    ranges = reliable_checkpoint(df.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id()))
    until_here = Window.partitionBy("_range", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spread = ranges.groupBy(key).agg(F.min("_range").alias("a"), F.max("_range").alias("b")).where("a < b").select(key)
    known = F.when(F.col(value).isNotNull(), F.struct(*order))
    ends = ranges.join(spread, key, "left_semi").groupBy(key, "_range").agg(F.max_by(value, known).alias("_end"))
    ranges_before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select(key, "_range", F.last("_end", ignorenulls=True).over(ranges_before).alias("_start"))
    filled = F.coalesce(F.last(value, ignorenulls=True).over(until_here), "_start")
    return ranges.join(starts, [key, "_range"], "left").withColumn(value, filled).select(df.columns)
