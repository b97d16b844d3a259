"""Loading, registering and profiling the raw retail tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.sources.schema import RETAIL_TABLES
from shoplens.sources.tables import RetailTables, check_part_files


def table_counts(name: str, df: DataFrame) -> DataFrame:
    """One row: rows, distinct ids and rows repeating an earlier identical row.

    One aggregation by whole row gives all three: its counts sum to the rows,
    its groups are the distinct rows, and ids are counted over the groups.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    total = F.coalesce(F.sum("_n"), F.lit(0)).cast("long")
    return groups.agg(F.lit(name).alias("table_name"), total.alias("row_count"),
                      F.count_distinct("id").alias("distinct_ids"),
                      (total - F.count(F.lit(1))).alias("repeated_rows"))


def retail_scan(spark: SparkSession, root: str, tables=RETAIL_TABLES) -> DataFrame:
    """Read every table with its declared schema, register it by name and report its counts.

    A table with a part file whose columns differ from the declaration raises
    :class:`~shoplens.sources.tables.SchemaMismatch`.
    """
    t = RetailTables(spark, root)
    frames = {name: getattr(t, name) for name in tables}
    for name, df in frames.items():
        check_part_files(spark, root, name)
        df.createOrReplaceTempView(name)
    return reduce(DataFrame.unionByName, [table_counts(n, df) for n, df in frames.items()])
