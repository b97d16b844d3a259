"""Questions that the assistant left waiting, kept up to date over a stream of its log.

Rows may arrive in any order, so no watermark could close a session. Each micro-batch stores the few
columns it needs of its rows, looks again at the sessions that it touches, and writes their questions
with the time of their answer, under its batch id. The latest such state of a question counts, which
is how a late answer, or a row that was missing before it, corrects an earlier report. Batches that are
replayed after a stop replace what they wrote.

The log itself tells the time: a question is reported once any row is more than ``patience`` seconds
younger, whether or not its own session goes on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoplens.functions.expressions import seconds_between
from shoplens.operators.text import exchange_times, number_exchanges

LOG = "session_id bigint, turn int, id bigint, role string, created_at timestamp_ntz, batch_id int"
STATES = "id bigint, session_id bigint, asked_at timestamp_ntz, answered_at timestamp_ntz, batch_id int"


def _write(part: DataFrame, batch_id: int, path: str) -> None:
    (part.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def record_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Store the rows of ``batch`` and the state of every question in the sessions that it touches."""
    spark = batch.sparkSession
    _write(batch.select("session_id", "turn", "id", "role", "created_at").distinct(), batch_id, f"{target}/log")
    log = spark.read.schema(LOG).parquet(f"{target}/log").where(F.col("batch_id") <= batch_id)
    touched = log.where(F.col("batch_id") == batch_id).select("session_id").distinct()
    lo, hi = touched.agg(F.min("session_id"), F.max("session_id")).first()
    if lo is None:
        return
    # Session ids rise over time, so Parquet statistics skip most of the stored files.
    rows = log.drop("batch_id").where(F.col("session_id").between(lo, hi)).join(touched, "session_id", "left_semi").distinct()
    states = number_exchanges(rows).groupBy(F.col("question_id"), "session_id").agg(*exchange_times())
    _write(states.withColumnRenamed("question_id", "id"), batch_id, f"{target}/questions")


def watch_questions(chat: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Stream the log ``chat`` into the tables below ``target``."""
    writer = chat.writeStream.foreachBatch(lambda batch, batch_id: record_batch(batch, batch_id, target)).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def unanswered_questions(spark: SparkSession, target: str, patience: int = 25) -> DataFrame:
    """Questions without an answer for more than ``patience`` seconds, with the time of a late answer."""
    states = spark.read.schema(STATES).parquet(f"{target}/questions")
    latest = states.groupBy("id").agg(F.max(F.struct("batch_id", "session_id", "asked_at", "answered_at")).alias("s")).select("id", "s.*")
    now = spark.read.schema(LOG).parquet(f"{target}/log").agg(F.max("created_at").alias("now"))  # one row
    overdue = seconds_between("asked_at", "coalesce(answered_at, now)") > patience
    passed = seconds_between("asked_at", "now") > patience
    return latest.join(F.broadcast(now)).where(overdue & passed).select("id", "session_id", "asked_at", "answered_at")
