"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import shared_dir

FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Tables stored since the innermost settle() began, with their folders; outside of one nothing is noted.
_written: ContextVar[list[tuple[DataFrame, str]] | None] = ContextVar("written", default=None)


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let queries that run inside delete their shuffle files as soon as they end.

    Otherwise the files stay until the driver happens to collect its garbage, so a job of many
    queries holds those of all. Spark shuffles again if the same query is run once more.
    """
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(FREE_SHUFFLES, before)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    This cuts lineage, so a lost executor costs no recomputation, and the planner knows
    the table's size in bytes: it broadcasts a small table and shuffles a large one.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/shoplens/llm/{uuid.uuid4().hex}"
    with freed_shuffles(spark):
        df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    if (noted := _written.get()) is not None:
        noted.append((table, path))
    return table


def settle(make: Callable[..., DataFrame], *args) -> DataFrame:
    """Store the result of ``make(*args)`` and delete the tables that it stored on the way."""
    outer = _written.set([])
    try:
        result = make(*args)
        own = _written.get()
    finally:
        _written.reset(outer)
    around = _written.get() or []
    if kept := [x for x in own if x[0] is result]:
        around += kept
    elif not any(table is result for table, _ in around):
        result = stored(result)
    spark = result.sparkSession
    for path in (path for table, path in own if table is not result):
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return result
