"""Jobs over the assistant's chat log: intents, entities, answers and errors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import facts, names, questions
from shoplens.operators import text as tx
from shoplens.sources.tables import RetailTables


def _chat(spark, root):
    return RetailTables(spark, root).chat_log


def classify_intent(spark: SparkSession, root: str) -> DataFrame:
    """Report type and analysis type of every logged question."""
    return tx.classify_intent(_chat(spark, root))


def extract_entities(spark: SparkSession, root: str) -> DataFrame:
    """Warehouses, categories and vendors named by every logged question."""
    return tx.extract_entities(_chat(spark, root))


def extract_time_period(spark: SparkSession, root: str) -> DataFrame:
    """Year or year range named by every logged question."""
    return tx.extract_time_period(_chat(spark, root))


def extract_sql_block(spark: SparkSession, root: str) -> DataFrame:
    """First fenced SQL block of every logged answer."""
    return tx.extract_sql_block(_chat(spark, root))


def extract_intent_json(spark: SparkSession, root: str) -> DataFrame:
    """Intent fields parsed from the JSON in every logged answer."""
    return tx.extract_intent_json(_chat(spark, root))


def clean_response(spark: SparkSession, root: str) -> DataFrame:
    """Every logged answer without follow-up boilerplate."""
    return tx.clean_response(_chat(spark, root))


def classify_errors(spark: SparkSession, root: str) -> DataFrame:
    """Kind of every logged database error."""
    return tx.classify_errors(_chat(spark, root))


def error_kind_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of logged errors of each kind."""
    return tx.error_kind_counts(tx.classify_errors(_chat(spark, root)))


def question_intent_counts(spark: SparkSession, root: str) -> DataFrame:
    """Logged questions per month and report type."""
    return tx.question_intent_counts(_chat(spark, root))


def resolve_question_names(spark: SparkSession, root: str) -> DataFrame:
    """Ids of the warehouses, categories and vendors that each logged question names."""
    t = RetailTables(spark, root)
    vendors = t.res_partner.where("supplier_rank > 0").select("id", F.col("display_name").alias("name"))
    index = names.name_index(warehouse=t.stock_warehouse, category=t.product_category, vendor=vendors)
    return names.resolve_names(tx.user_questions(t.chat_log), index)


def question_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How well the logged questions of each report type were answered, and how fast."""
    return tx.question_outcomes(_chat(spark, root))


def conversation_context(spark: SparkSession, root: str) -> DataFrame:
    """Each session's last eight messages as one labelled text."""
    return tx.conversation_context(_chat(spark, root))


def answer_logged_questions(spark: SparkSession, root: str) -> DataFrame:
    """Report type and total of the sales each logged question's filters select."""
    t = RetailTables(spark, root)
    return questions.answer_questions(t.chat_log, facts.sales_fact(t), t.res_partner)


# --- reference SQL (DuckDB dialect) ---

CLASSIFY_INTENT_SQL = """
WITH q AS (SELECT id, lower(COALESCE(content, '')) AS t FROM chat_log WHERE role = 'user'),
r AS (SELECT id,
  CASE WHEN contains(t, 'abc') AND contains(t, 'xyz') THEN 1
       WHEN contains(t, 'abc') AND (contains(t, 'analysis') OR contains(t, 'classification')
                                    OR contains(t, 'categorize')) THEN 2
       WHEN contains(t, 'xyz') AND (contains(t, 'analysis') OR contains(t, 'classification')
                                    OR contains(t, 'categorize')) THEN 3
       WHEN contains(t, 'forecast') OR contains(t, 'predict') OR contains(t, 'future')
            OR contains(t, 'next month') OR contains(t, 'next quarter') OR contains(t, 'next year')
            OR contains(t, 'upcoming') OR contains(t, 'projected') THEN 4
       WHEN contains(t, 'warehouse') OR contains(t, 'store') OR contains(t, 'location')
            OR contains(t, 'branch') OR contains(t, 'site') THEN 5
       WHEN contains(t, 'vendor') OR contains(t, 'supplier') OR contains(t, 'manufacturer')
            OR contains(t, 'distributor') THEN 6
       WHEN contains(t, 'sales') THEN 7
       WHEN contains(t, 'inventory') OR contains(t, 'stock') OR contains(t, 'on hand') THEN 8
       ELSE 9 END AS rule
  FROM q)
SELECT id,
  ['abc_xyz_analysis', 'abc_analysis', 'xyz_analysis', 'forecasting', 'sales_by_warehouse',
   'vendor_sales', 'sales_report', 'inventory_analysis', 'sales_report'][rule] AS query_type,
  CASE rule WHEN 1 THEN 'abc_xyz' WHEN 2 THEN 'abc' WHEN 3 THEN 'xyz' WHEN 4 THEN 'predictive'
            ELSE 'summary' END AS analysis_type
FROM r"""

CLASSIFY_ERRORS_SQL = """
WITH e AS (SELECT id, lower(COALESCE(content, 'none')) AS t FROM chat_log WHERE role = 'error')
SELECT id,
  CASE WHEN contains(t, 'relation') OR contains(t, 'table') OR contains(t, 'doesn''t exist')
            OR contains(t, 'does not exist') THEN 'missing_table'
       WHEN contains(t, 'syntax error') OR contains(t, 'parse error') THEN 'syntax_error'
       WHEN contains(t, 'permission') OR contains(t, 'privilege') OR contains(t, 'not allowed')
            THEN 'permission_error'
       WHEN contains(t, 'timeout') OR contains(t, 'timed out') THEN 'timeout_error'
       ELSE 'unknown_error' END AS error_kind
FROM e"""

ERROR_KIND_COUNTS_SQL = f"""
WITH k AS (SELECT * FROM (VALUES ('missing_table'), ('syntax_error'), ('permission_error'),
                                 ('timeout_error'), ('unknown_error')) v(error_kind)),
c AS ({CLASSIFY_ERRORS_SQL})
SELECT k.error_kind, COUNT(c.id) AS messages FROM k LEFT JOIN c ON c.error_kind = k.error_kind
GROUP BY k.error_kind"""

QUESTION_INTENT_COUNTS_SQL = f"""
WITH i AS ({CLASSIFY_INTENT_SQL})
SELECT CAST(date_trunc('month', c.created_at) AS DATE) AS month, i.query_type, COUNT(*) AS questions
FROM i JOIN chat_log c ON c.id = i.id GROUP BY 1, 2"""

CONVERSATION_CONTEXT_SQL = """
WITH r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY session_id ORDER BY turn DESC, id DESC) AS rn
           FROM chat_log),
k AS (SELECT * FROM r WHERE rn <= 8)
SELECT session_id, CAST(COUNT(*) AS INTEGER) AS messages,
       string_agg(CASE WHEN role = 'user' THEN 'User: ' ELSE 'Assistant: ' END || COALESCE(content, '')
                  || chr(10) || chr(10), '' ORDER BY turn, id) AS context
FROM k GROUP BY session_id"""

EXTRACT_SQL_BLOCK_SQL = r"""
SELECT id,
  CASE WHEN regexp_matches(content, '(?s)```sql\s*(.*?)\s*```')
       THEN trim(regexp_extract(content, '(?s)```sql\s*(.*?)\s*```', 1), ' ' || chr(9) || chr(10) || chr(13))
  END AS sql
FROM chat_log WHERE role = 'assistant'"""

QUESTION_OUTCOMES_SQL = f"""
WITH types AS ({CLASSIFY_INTENT_SQL}), blocks AS ({EXTRACT_SQL_BLOCK_SQL}),
numbered AS (
  SELECT *, COUNT(*) FILTER (WHERE role = 'user') OVER (
    PARTITION BY session_id ORDER BY turn, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS exchange
  FROM chat_log),
exchanges AS (
  SELECT MIN(id) FILTER (WHERE role = 'user') AS id, MIN(created_at) FILTER (WHERE role = 'user') AS asked,
         arg_min(created_at, (turn, id)) FILTER (WHERE role = 'assistant') AS answered,
         BOOL_OR(role = 'assistant' AND id IN (SELECT id FROM blocks WHERE sql IS NOT NULL)) AS has_sql,
         BOOL_OR(role = 'error') AS has_error
  FROM numbered WHERE exchange > 0 GROUP BY session_id, exchange)
SELECT query_type, COUNT(*) AS questions, COUNT(answered) AS answered, COUNT(*) FILTER (WHERE has_sql) AS with_sql,
       COUNT(*) FILTER (WHERE has_error) AS with_error, AVG((epoch_us(answered) - epoch_us(asked)) / 1e6) AS answer_seconds,
       COUNT(*) FILTER (WHERE epoch_us(answered) - epoch_us(asked) > 25e6) AS late
FROM exchanges JOIN types USING (id) GROUP BY query_type"""
