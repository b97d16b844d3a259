"""Ad-hoc SQL over the registered retail tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators.filters import dedupe_columns
from shoplens.sources.tables import RetailTables


def sql_query(spark: SparkSession, root: str, text: str, args: Mapping | None = None) -> DataFrame:
    """Register the retail tables under their names and run ``text`` with bound ``args``.

    Values are bound as named parameters (``:name``), never pasted into the
    text. Repeated output column names are made distinct.
    """
    RetailTables(spark, root).register()
    return dedupe_columns(spark.sql(text, args=dict(args or {})))
