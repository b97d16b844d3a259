"""Parallel reads from a relational database over JDBC."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

#: libpq-style connection settings and their defaults.
CONNECTION_SETTINGS = {"PGHOST": "localhost", "PGPORT": "5432", "PGDATABASE": "postgres",
                       "PGUSER": "postgres", "PGPASSWORD": ""}


def postgres_connection(settings: Mapping[str, str] | None = None) -> tuple[str, dict[str, str]]:
    """JDBC URL and properties from ``PGHOST``, ``PGPORT``, ``PGDATABASE``, ``PGUSER``, ``PGPASSWORD``."""
    values = {k: (settings or os.environ).get(k, d) for k, d in CONNECTION_SETTINGS.items()}
    url = f"jdbc:postgresql://{values['PGHOST']}:{values['PGPORT']}/{values['PGDATABASE']}"
    props = {"user": values["PGUSER"], "password": values["PGPASSWORD"], "driver": "org.postgresql.Driver"}
    return url, props


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: Mapping[str, str],
              column: str = "id", partitions: int = 8) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of ``column``.

    The range bounds come from one ``min``/``max`` query run by the database.
    Bounds only spread the ranges; rows outside them still land in the first
    or last range, so nothing is lost.
    """
    props = dict(properties)
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                             properties=props).first()
    lo, hi = bounds[0], bounds[1]
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(url, table, column=column, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=max(1, partitions), properties=props)
