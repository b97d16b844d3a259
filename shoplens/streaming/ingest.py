"""Exactly-once ingestion of order lines into an append-only table.

The target table itself records which ids are written, so no per-id
streaming state grows with the data. Each micro-batch collapses exact copies
with a whole-row ``distinct`` (partial aggregation inside each map task, so a
large group of copies never meets in one task), keeps one row per id, drops
the ids the target already holds (reading only the batch's id range, which
Parquet statistics turn into skipped files and row groups, since ids rise as
lines arrive), and appends the rest. The checkpoint records which source
files are done; a batch replayed after a failure finds its rows already
written and appends nothing, so a stop and restart at any point gives the
same table as an uninterrupted run. There is no watermark: no line is
dropped for arriving late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.sources.tables import stored_table


def _written_ids(spark: SparkSession, target: str, lo, hi) -> DataFrame | None:
    table = stored_table(spark, target)
    return None if table is None else table.where(F.col("id").between(lo, hi)).select("id")


def append_new_lines(batch: DataFrame, target: str) -> None:
    """Append the lines of ``batch`` whose id ``target`` does not hold yet, each id once."""
    unique = batch.distinct()
    one_per_id = Window.partitionBy("id").orderBy(F.col("write_date").desc_nulls_last())
    rows = unique.withColumn("_r", F.row_number().over(one_per_id)).where(F.col("_r") == 1).drop("_r")
    rows.persist()
    try:
        lo, hi = rows.agg(F.min("id"), F.max("id")).first()
        written = _written_ids(batch.sparkSession, target, lo, hi)
        fresh = rows if written is None else rows.join(written, "id", "left_anti")
        fresh.write.mode("append").parquet(target)
    finally:
        rows.unpersist()


def ingest_unique_lines(lines: DataFrame, target: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Stream ``lines`` into the Parquet table ``target``, every id exactly once."""
    writer = (lines.writeStream.foreachBatch(lambda batch, _: append_new_lines(batch, target))
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
