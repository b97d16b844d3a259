"""Rule-based reading of the assistant's question, answer and error logs.

Each operator works on a whole column with built-in Spark expressions
(substring tests, Java regular expressions, higher-order array functions).
The one exception is deciding whether a text is a valid JSON object, which
needs a strict JSON parser and runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.expressions import seconds_between
from shoplens.functions.ordering import last_known

# Regular-expression flags: ignore case, Unicode case folding and Unicode
# character classes, so \s and \d behave as in Python's re module.
FLAGS = "(?iU)"

# --- report type rules, first match wins: (label, analysis type, all-of, any-of) ---
INTENT_RULES = (
    ("abc_xyz_analysis", "abc_xyz", ("abc", "xyz"), ()),
    ("abc_analysis", "abc", ("abc",), ("analysis", "classification", "categorize")),
    ("xyz_analysis", "xyz", ("xyz",), ("analysis", "classification", "categorize")),
    ("forecasting", "predictive", (),
     ("forecast", "predict", "future", "next month", "next quarter", "next year", "upcoming", "projected")),
    ("sales_by_warehouse", "summary", (), ("warehouse", "store", "location", "branch", "site")),
    ("vendor_sales", "summary", (), ("vendor", "supplier", "manufacturer", "distributor")),
    ("sales_report", "summary", (), ("sales",)),
    ("inventory_analysis", "summary", (), ("inventory", "stock", "on hand")),
)
DEFAULT_INTENT = ("sales_report", "summary")

# --- entity patterns: prepositions and trigger words per list ---
ENTITY_WORDS = {
    "locations": (("in", "at", "for", "from"), ("warehouse", "store", "location")),
    "categories": (("in", "for", "from"), ("category", "categories")),
    "vendors": (("by", "from", "for"), ("vendor", "supplier", "manufacturer")),
}
NAME = r"""['"]?([A-Za-z\s-]+)"""

# --- year forms, tried in order; the last match of the last matching form wins ---
PERIOD_PREPOSITIONS = ("in", "for", "during", "from")
RANGE_WORDS = ("to", "through", "until", "-")

# --- error kinds, first match wins ---
ERROR_RULES = (
    ("missing_table", ("relation", "table", "doesn't exist", "does not exist")),
    ("syntax_error", ("syntax error", "parse error")),
    ("permission_error", ("permission", "privilege", "not allowed")),
    ("timeout_error", ("timeout", "timed out")),
)
UNKNOWN_ERROR = "unknown_error"
ERROR_KINDS = tuple(k for k, _ in ERROR_RULES) + (UNKNOWN_ERROR,)

# --- boilerplate removed from answers ---
BOILERPLATE_HEADINGS = ("Follow-up Questions", "Additional Queries", "Further Analysis", "Next Steps",
                        "Additional Considerations")
BOILERPLATE_LINE = r"(?isu)follow.?up|additional.?quer|further.?analy"

HISTORY_MESSAGES = 8


def _alt(words) -> str:
    return "|".join(w.replace("-", r"\-") for w in words)


def strip_ws(c: Column) -> Column:
    """Remove white space (Unicode) from both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def text_of(c: str = "content") -> Column:
    """Lower-cased text; NULL reads as empty."""
    return F.lower(F.coalesce(F.col(c), F.lit("")))


def _has_any(text: Column, words) -> Column:
    cond = F.lit(False)
    for w in words:
        cond = cond | text.contains(w)
    return cond


def _has_all(text: Column, words) -> Column:
    cond = F.lit(True)
    for w in words:
        cond = cond & text.contains(w)
    return cond


def intent_columns(c: str = "content") -> tuple[Column, Column]:
    """``query_type`` and ``analysis_type`` by the ordered keyword rules."""
    text = text_of(c)
    qt = at = None
    for label, analysis, all_of, any_of in INTENT_RULES:
        cond = _has_all(text, all_of) & (_has_any(text, any_of) if any_of else F.lit(True))
        qt = F.when(cond, label) if qt is None else qt.when(cond, label)
        at = F.when(cond, analysis) if at is None else at.when(cond, analysis)
    return qt.otherwise(DEFAULT_INTENT[0]), at.otherwise(DEFAULT_INTENT[1])


def user_questions(chat: DataFrame) -> DataFrame:
    return chat.where(F.col("role") == "user")


def classify_intent(chat: DataFrame) -> DataFrame:
    """Report type and analysis type of every user question."""
    qt, at = intent_columns()
    return user_questions(chat).select("id", qt.alias("query_type"), at.alias("analysis_type"))


def _entity_patterns(kind: str) -> tuple[str, str]:
    preps, triggers = ENTITY_WORDS[kind]
    # Locations alone may be introduced as "store named ..."; they need a second space then.
    called = r"(?:named|called)?\s+" if kind == "locations" else ""
    first = rf"{FLAGS}(?:{_alt(preps)})\s+(?:the\s+)?(?:{_alt(triggers)})\s+{called}" + NAME
    second = rf"{FLAGS}(?:{_alt(triggers)})\s+" + NAME
    return first, second


def entity_list(kind: str, c: str = "content") -> Column:
    """Names found by both forms, trimmed, without empties or repeats, in order."""
    text = F.coalesce(F.col(c), F.lit(""))
    first, second = _entity_patterns(kind)
    found = F.concat(F.regexp_extract_all(text, F.lit(first), 1),
                     F.regexp_extract_all(text, F.lit(second), 1))
    names = F.transform(found, strip_ws)
    return F.array_distinct(F.filter(names, lambda x: x != ""))


def extract_entities(chat: DataFrame) -> DataFrame:
    """Locations, categories and vendors each user question names."""
    return user_questions(chat).select("id", *[entity_list(k).alias(k) for k in ENTITY_WORDS])


def period_column(c: str = "content") -> Column:
    """The question's year or ``Y1-Y2`` range, NULL when none is named."""
    text = F.coalesce(F.col(c), F.lit(""))
    preps = _alt(PERIOD_PREPOSITIONS)
    year_word = rf"{FLAGS}(?:{preps})\s+(?:the\s+)?(?:year|month)\s+(\d{{4}})"
    bare = rf"{FLAGS}(?:{preps})\s+(\d{{4}})"
    span = rf"{FLAGS}(\d{{4}})\s+(?:{_alt(RANGE_WORDS)})\s+(\d{{4}})"

    def last(pattern, group):
        return F.try_element_at(F.regexp_extract_all(text, F.lit(pattern), group), F.lit(-1))

    ranged = F.when(last(span, 1).isNotNull(), F.concat_ws("-", last(span, 1), last(span, 2)))
    return F.coalesce(ranged, last(bare, 1), last(year_word, 1))


def extract_time_period(chat: DataFrame) -> DataFrame:
    """The year or year range each user question names."""
    return user_questions(chat).select("id", period_column().alias("period"))


def answers(chat: DataFrame) -> DataFrame:
    return chat.where(F.col("role") == "assistant")


def sql_block(c: str = "content") -> Column:
    """Body of the first lower-case ```sql fence, stripped; NULL when there is none."""
    bodies = F.regexp_extract_all(F.col(c), F.lit(r"(?sU)```sql\s*(.*?)\s*```"), 1)
    return strip_ws(F.try_element_at(bodies, F.lit(1)))


def extract_sql_block(chat: DataFrame) -> DataFrame:
    """The first fenced SQL block of every answer."""
    return answers(chat).select("id", sql_block().alias("sql"))


INTENT_SCHEMA = T.StructType([
    T.StructField("parsed", T.BooleanType()),
    T.StructField("query_type", T.StringType()),
    T.StructField("locations", T.ArrayType(T.StringType())),
    T.StructField("categories", T.ArrayType(T.StringType())),
    T.StructField("vendors", T.ArrayType(T.StringType())),
    T.StructField("time_period", T.StringType()),
])


def _as_text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def _no_constant(name: str):
    """NaN and Infinity are no JSON, though Python reads them."""
    raise ValueError(name)


def read_intent(text: str | None) -> dict:
    """Strict JSON reading of one intent text (the per-row helper behind the UDF)."""
    empty = {"parsed": False, "query_type": None, "locations": None, "categories": None,
             "vendors": None, "time_period": None}
    if text is None:
        return empty
    try:
        obj = json.loads(text, parse_constant=_no_constant)
        json.dumps(obj, ensure_ascii=False).encode()  # a lone surrogate is no text
    except (ValueError, RecursionError):
        return empty
    if not isinstance(obj, dict):
        return empty
    src = obj["entities"] if isinstance(obj.get("entities"), dict) else obj

    def as_list(v):
        return [_as_text(x) for x in v] if isinstance(v, list) else None

    return {"parsed": True, "query_type": _as_text(obj.get("query_type")),
            "locations": as_list(src.get("locations")), "categories": as_list(src.get("categories")),
            "vendors": as_list(src.get("vendors")), "time_period": _as_text(src.get("time_period"))}


@F.pandas_udf(INTENT_SCHEMA)
def parse_intent(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([read_intent(None if pd.isna(t) else t) for t in texts],
                        columns=[f.name for f in INTENT_SCHEMA.fields])


def intent_text(c: str = "content") -> Column:
    """Body of the first ```json fence, else the text from the first ``{`` to the last ``}``."""
    fenced = F.try_element_at(F.regexp_extract_all(F.col(c), F.lit(r"(?sU)```json\s*(.*?)\s*```"), 1),
                              F.lit(1))
    braces = F.nullif(F.regexp_extract(F.col(c), r"(?s)\{.*\}", 0), F.lit(""))
    return F.coalesce(fenced, braces)


def extract_intent_json(chat: DataFrame) -> DataFrame:
    """Report type, entity lists and period from the intent JSON of every answer."""
    parsed = answers(chat).select("id", parse_intent(intent_text()).alias("j"))
    return parsed.select("id", "j.*")


def clean_text(c: str = "content") -> Column:
    """Answer text without follow-up boilerplate sections and lines."""
    text = F.col(c)
    for heading in BOILERPLATE_HEADINGS:
        text = F.regexp_replace(text, rf"(?isu){heading}.*?(?=\n\n|\z)", "")
    lines = F.filter(F.split(text, "\n"), lambda line: ~line.rlike(BOILERPLATE_LINE))
    text = F.array_join(lines, "\n")
    text = F.regexp_replace(text, r"(?U)\n\s*\n\s*\n", "\n\n")
    return strip_ws(text)


def clean_response(chat: DataFrame) -> DataFrame:
    """Every answer with its boilerplate removed."""
    return answers(chat).select("id", clean_text().alias("cleaned"))


def error_kind(c: str = "content") -> Column:
    text = F.lower(F.coalesce(F.col(c), F.lit("none")))
    kind = None
    for label, words in ERROR_RULES:
        cond = _has_any(text, words)
        kind = F.when(cond, label) if kind is None else kind.when(cond, label)
    return kind.otherwise(UNKNOWN_ERROR)


def classify_errors(chat: DataFrame) -> DataFrame:
    """The kind of every logged database error."""
    return chat.where(F.col("role") == "error").select("id", error_kind().alias("error_kind"))


def error_kind_counts(errors: DataFrame) -> DataFrame:
    """Error count per kind, all five kinds present."""
    one = errors.agg(*[F.count(F.when(F.col("error_kind") == k, 1)).alias(k) for k in ERROR_KINDS])
    pairs = F.array(*[F.struct(F.lit(k).alias("error_kind"), F.col(k).alias("messages"))
                      for k in ERROR_KINDS])
    return one.select(F.inline(pairs))


def question_intent_counts(chat: DataFrame) -> DataFrame:
    """Questions per calendar month of ``created_at`` and report type."""
    qt, _ = intent_columns()
    return (user_questions(chat)
            .groupBy(F.trunc(F.col("created_at").cast("date"), "month").alias("month"),
                     qt.alias("query_type"))
            .agg(F.count(F.lit(1)).alias("questions")))


def conversation_context(chat: DataFrame, messages: int = HISTORY_MESSAGES) -> DataFrame:
    """Each session's last ``messages`` rows as one ``User:``/``Assistant:`` labelled text."""
    latest = Window.partitionBy("session_id").orderBy(F.col("turn").desc(), F.col("id").desc())
    # The rank filter lets Spark keep at most ``messages`` rows per session before collecting.
    recent = chat.withColumn("_r", F.row_number().over(latest)).where(F.col("_r") <= messages)
    label = F.when(F.col("role") == "user", "User: ").otherwise("Assistant: ")
    piece = F.concat(label, F.coalesce(F.col("content"), F.lit("")), F.lit("\n\n"))
    grouped = recent.groupBy("session_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "id", piece.alias("piece")))).alias("ms"))
    return grouped.select("session_id", F.size("ms").alias("messages"),
                          F.array_join(F.col("ms.piece"), "").alias("context"))


def number_exchanges(chat: DataFrame) -> DataFrame:
    """``chat`` with ``question_id``, the question that each row belongs to.

    An exchange is a question and what follows in its session, by ``turn`` and ``id``, before the next
    one. Rows before a session's first question belong to none and are left out.
    """
    asked = chat.withColumn("question_id", F.when(F.col("role") == "user", F.col("id")))
    return last_known(asked, "session_id", ["turn", "id"], "question_id").where("question_id is not null")


def exchange_times() -> list[Column]:
    """Per exchange, when its question and its first answer were created; blank answers count."""
    answer = F.struct("turn", "id", "created_at")
    return [F.min(F.when(F.col("id") == F.col("question_id"), F.col("created_at"))).alias("asked_at"),
            F.min(F.when(F.col("role") == "assistant", answer))["created_at"].alias("answered_at")]


def question_outcomes(chat: DataFrame, patience: int = 25) -> DataFrame:
    """Per report type, how many questions got an answer, SQL or an error, and how many waited over ``patience`` seconds."""
    rows = chat.select("session_id", "turn", "id", "role", "created_at",
                       F.when(F.col("role") == "user", intent_columns()[0]).alias("query_type"),
                       ((F.col("role") == "assistant") & sql_block().isNotNull()).alias("has_sql"))
    exchanges = number_exchanges(rows).groupBy("session_id", "question_id").agg(
        *exchange_times(), F.max("query_type").alias("query_type"), F.max("has_sql").alias("has_sql"),
        F.max(F.col("role") == "error").alias("has_error"))
    return exchanges.withColumn("waited", seconds_between("asked_at", "answered_at")).groupBy("query_type").agg(
        F.count("*").alias("questions"), F.count("answered_at").alias("answered"), F.count_if("has_sql").alias("with_sql"),
        F.count_if("has_error").alias("with_error"), F.avg("waited").alias("answer_seconds"),
        F.count_if(F.col("waited") > patience).alias("late"))
