"""Quality rules whose thresholds follow each language and source."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.storage import stored

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 5
MIN_GROUP = 200
SPREADS = 24.0

# Ratio that each adaptive rule bounds, and the least distance of the bound from the median:
# groups without any spread must not reject the first text that differs. It decides where most
# texts have a ratio of zero, as with symbols, repeats and dup_lines in ordinary prose.
RULES = {
    "symbols": ("n_symbols / word_chars", 0.05),
    "capitals": ("n_capitals / word_chars", 0.02),
    "repeats": ("n_repeat_words / n_words", 0.18),
    "dup_lines": ("n_dup_lines / n_lines", 0.5),
    "word_length": ("word_chars / n_words", 0.5),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


def repeated_words(words: list[bytes]) -> int:
    """Words inside five-word windows that occur twice or more in the text."""
    windows = list(zip(*(words[i:] for i in range(WINDOW)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    total, end = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + WINDOW - max(i, end)
            end = i + WINDOW
    return total


def text_measures(text: str | None) -> tuple[int, ...]:
    """The values of ``MEASURES``; all zero without text."""
    if not text:
        return (0,) * len(MEASURES)
    raw = text.encode()
    words = raw.split()  # on ASCII white space only
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    letters = np.frombuffer(raw, np.uint8)
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        int(np.count_nonzero((letters >= ord("A")) & (letters <= ord("Z")))),
    )


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def measure(text: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_measures(x) for x in text], columns=list(MEASURES), dtype="int64")


# Else Spark runs it once more for each filter on its results, in Python workers of their own.
measure = measure.asNondeterministic()


def _base_failed() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def adaptive_thresholds(measured: DataFrame) -> DataFrame:
    """Upper bounds of every rule per (lang, source), from mergeable quantile sketches.

    The bound is the median plus ``SPREADS`` times its distance from the lower quartile, which
    junk moves only once it is half of the texts. No source's bound is above that of its
    language, so a source of mostly junk doesn't pass. Copies within a source (rows with the
    same ``page``) count once. Groups with fewer than ``MIN_GROUP`` texts use their language's
    sketch, merged from those of its sources, or that of the whole corpus if the language is
    as rare.
    """
    usable = measured.where(~_base_failed()).distinct()
    sketches = stored(
        usable.groupBy("lang", "source").agg(
            F.count("*").alias("n"), *(F.kll_sketch_agg_double(F.expr(ratio)).alias(rule) for rule, (ratio, _) in RULES.items())
        )
    )
    merged = [F.kll_merge_agg_double(rule).alias(rule) for rule in RULES]
    by_lang = sketches.groupBy("lang").agg(F.sum("n").alias("n"), *merged)
    overall = sketches.agg(F.sum("n").alias("n"), *merged)
    s, g, o = sketches.alias("s"), by_lang.alias("g"), F.broadcast(overall).alias("o")  # one row
    joined = s.join(g, F.col("s.lang").eqNullSafe(F.col("g.lang"))).join(o)

    def bound(rule: str, least: float) -> Column:
        def limit(sketch: Column) -> Column:
            low, mid = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5))
            return mid + F.greatest(SPREADS * (mid - low), F.lit(least))

        wide = limit(F.when(F.col("g.n") >= MIN_GROUP, F.col(f"g.{rule}")).otherwise(F.col(f"o.{rule}")))
        own = F.when(F.col("s.n") >= MIN_GROUP, limit(F.col(f"s.{rule}")))
        return F.least(own, wide).alias(f"max_{rule}")

    return joined.select("s.lang", "s.source", *(bound(rule, least) for rule, (_, least) in RULES.items()))


def judge_quality(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than ten words or more than a fifth of them in
    repeated windows; the others are kept if every ratio is within the bounds of their
    language and source. Null and empty texts have no words and fail. Null languages and
    sources are groups of their own; repeated rows get equal verdicts. Existing columns with
    the names of results are replaced.
    """
    docs = docs.drop(*MEASURES, "base_failed", "kept")
    measured = docs.select("lang", "source", F.xxhash64("text").alias("page"), measure("text").alias("m"))
    measured = measured.select("lang", "source", "page", "m.*")
    bounds = stored(adaptive_thresholds(measured)).alias("b")
    within = F.lit(True)
    for rule, (ratio, _) in RULES.items():
        within = within & (F.expr(ratio) <= F.col(f"max_{rule}"))
    judged = docs.withColumn("_m", measure("text")).alias("d").join(
        bounds,
        F.col("d.lang").eqNullSafe(F.col("b.lang")) & F.col("d.source").eqNullSafe(F.col("b.source")),
        "left",
    )
    return (
        judged.select("d.*", "d._m.*", *(f"max_{rule}" for rule in RULES))
        .drop("_m")
        .withColumn("base_failed", _base_failed())
        .withColumn("kept", F.when(F.col("base_failed"), False).otherwise(F.coalesce(within, F.lit(True))))
        .drop(*(f"max_{rule}" for rule in RULES))
    )
