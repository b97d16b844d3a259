"""Streaming jobs over the order lines and the assistant's log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.session import output_path
from shoplens.sources.schema import schema_of
from shoplens.sources.tables import table_path
from shoplens.streaming import ingest, monthly, source, unanswered


def order_line_stream_ingest(spark: SparkSession, root: str, target: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream order lines into an append-only table, each id once; return the table."""
    base = target or output_path(spark, "order_line_ingest", root)
    lines = source.stream_table(spark, root, "pos_order_line", max_files_per_trigger)
    ingest.ingest_unique_lines(lines, f"{base}/table", f"{base}/_checkpoint").awaitTermination()
    return spark.read.parquet(f"{base}/table").select(*lines.columns)


def streaming_monthly_sales(spark: SparkSession, root: str, target: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain monthly revenue and line counts per warehouse over the order-line stream."""
    base = target or output_path(spark, "monthly_sales", root)
    lines = source.stream_table(spark, root, "pos_order_line", max_files_per_trigger)

    def orders() -> DataFrame:
        return spark.read.schema(schema_of("pos_order")).parquet(table_path(root, "pos_order"))

    monthly.maintain_monthly_sales(lines, orders, base, f"{base}/_checkpoint").awaitTermination()
    return monthly.current_monthly_sales(spark, base, orders())


def unanswered_questions(spark: SparkSession, root: str, target: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch the assistant's log as a stream; return the questions left waiting for over 25 seconds."""
    base = target or output_path(spark, "unanswered_questions", root)
    chat = source.stream_table(spark, root, "chat_log", max_files_per_trigger)
    unanswered.watch_questions(chat, base, f"{base}/_checkpoint").awaitTermination()
    return unanswered.unanswered_questions(spark, base)


# --- reference SQL (DuckDB dialect) ---

#: Every line id once, its latest version (copies are identical).
ORDER_LINE_STREAM_INGEST_SQL = """
SELECT * EXCLUDE (r) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY write_date DESC) AS r FROM pos_order_line)
WHERE r = 1"""

STREAMING_MONTHLY_SALES_SQL = """
WITH l AS (SELECT DISTINCT * FROM pos_order_line)
SELECT CAST(date_trunc('month', o.date_order) AS DATE) AS month, l.warehouse_id,
       CAST(SUM(l.price_subtotal) AS DECIMAL(28,4)) AS revenue, COUNT(*) AS lines
FROM l JOIN pos_order o ON o.id = l.order_id GROUP BY 1, 2"""

UNANSWERED_QUESTIONS_SQL = """
WITH numbered AS (
  SELECT *, COUNT(*) FILTER (WHERE role = 'user') OVER (
    PARTITION BY session_id ORDER BY turn, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS exchange
  FROM (SELECT DISTINCT * FROM chat_log)),
exchanges AS (
  SELECT MIN(id) FILTER (WHERE role = 'user') AS id, session_id, MIN(created_at) FILTER (WHERE role = 'user') AS asked_at,
         arg_min(created_at, (turn, id)) FILTER (WHERE role = 'assistant') AS answered_at
  FROM numbered WHERE exchange > 0 GROUP BY session_id, exchange)
SELECT * FROM exchanges WHERE COALESCE(answered_at > asked_at + INTERVAL 25 SECOND, TRUE)
  AND asked_at + INTERVAL 25 SECOND < (SELECT MAX(created_at) FROM chat_log)"""
