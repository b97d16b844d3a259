"""Keyed merge of order-line exports into a target table.

The target is a Parquet table that only grows: a merge appends the rows that are new
or later than what the table holds, and readers take the latest version of each key.
Nothing stored is ever deleted or moved, so a merge that stops half-way loses no row,
and running it again appends the rest. A repeated export appends nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shoplens.sources.tables import stored_table


def latest_per_key(df: DataFrame, key: str, version: str) -> DataFrame:
    """One row per ``key``: the one with the latest ``version``."""
    w = Window.partitionBy(key).orderBy(F.col(version).desc_nulls_last())
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def upsert(incoming: DataFrame, target: str, key: str = "id", version: str = "write_date") -> None:
    """Merge ``incoming`` into the Parquet table at ``target``.

    New keys are inserted; an existing key is replaced only by a strictly
    later ``version``; exact copies collapse. Reruns and any batch order give
    the same table.

    Only keys and versions are compared with the target, and only in the range of keys
    that arrived: keys rise over time, so Parquet statistics skip most of its files.
    """
    spark = incoming.sparkSession
    stored = stored_table(spark, target)
    if stored is not None:
        lo, hi = incoming.agg(F.min(key), F.max(key)).first()
        held = stored.where(F.col(key).between(lo, hi)).select(F.col(key).alias("_key"), F.col(version).alias("_held"))
        known = (F.col(key) == F.col("_key")) & (F.col(version).isNull() | (F.col(version) <= F.col("_held")))
        incoming = incoming.join(held, known, "left_anti")
        if incoming.isEmpty():
            return
    # Exact copies collapse map-side first, so a large group of copies never meets in one task.
    latest_per_key(incoming.distinct(), key, version).write.mode("append").parquet(target)


def read_target(spark: SparkSession, target: str, schema: StructType, key: str = "id",
                version: str = "write_date") -> DataFrame:
    """The merged table: the latest version of each key; no rows if only empty exports were merged."""
    return latest_per_key(spark.read.schema(schema).parquet(target), key, version)
