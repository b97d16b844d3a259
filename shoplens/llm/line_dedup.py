"""Removal of lines that a large share of a site's pages carry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

MAX_RATIO = 0.08
MIN_PAGES = 5
# Pages are compared by this many hashes of runs of five words, and are near copies if they
# have this share of them in common.
SHINGLE = 5
SAMPLE = 16
ALIKE = 0.75


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_key(line: Column) -> Column:
    """128 bits of the trimmed line; null for a blank one."""
    line = F.trim(line)
    return F.when(line != "", F.struct(F.xxhash64(line).alias("a"), F.xxhash64(line, F.lit(1)).alias("b")))


def _sample(words: Column) -> Column:
    """The least hashes of the text's runs of ``SHINGLE`` words; similar texts have most of them in common."""
    runs = F.transform(words, lambda word, i: F.xxhash64(word, *(F.get(words, i + j) for j in range(1, SHINGLE))))
    return F.slice(F.sort_array(F.array_distinct(runs)), 1, SAMPLE)


def page_weights(pages: DataFrame) -> DataFrame:
    """(host, page, weight) of the ``pages`` (host, page, sample) that others of their host resemble.

    The weight is one divided by the number of pages, itself included, that have three
    quarters of the page's sample in common with it, so a group of near copies weighs about
    as much as one page.
    """
    runs = pages.select("host", "page", F.explode("sample").alias("run"))
    holders = runs.groupBy("host", "run").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = runs.join(holders, ["host", "run"]).groupBy("host", "page").agg(F.sort_array(F.collect_list("holders"), asc=False).alias("holders"))
    sizes = pages.select("host", "page", F.ceil(F.size("sample") * ALIKE).cast("int").alias("needed"))
    alike = shared.join(sizes, ["host", "page"]).where(F.size("holders") >= F.col("needed"))
    return alike.select("host", "page", (1 / F.element_at("holders", F.col("needed"))).alias("weight"))


def site_boilerplate(docs: DataFrame, host: str, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per host the keys of its boilerplate lines: (host, lines).

    A line is boilerplate if at least ``min_pages`` pages and more than ``max_ratio`` of the
    host's pages contain it. Pages with equal text count as one and so do near copies, so a
    page that was copied often does not turn into boilerplate. Pages that have less than a
    quarter of their text to themselves are near copies too, even if the rest is a menu. A
    host has at most (mean lines of a page / max_ratio) such lines.
    """
    texts = docs.where(F.col(host).isNotNull() & F.col("text").isNotNull()).select(
        F.col(host).alias("host"), F.xxhash64("text").alias("page"), "text", F.split(F.trim("text"), r"\s+").alias("words")
    )
    lines = F.array_distinct(F.transform(_lines(F.col("text")), _line_key))
    pages = texts.select("host", "page", lines.alias("lines"), _sample(F.col("words")).alias("sample"))
    pages = stored(pages.groupBy("host", "page").agg(F.first("lines").alias("lines"), F.first("sample").alias("sample")))
    weights = stored(page_weights(pages))
    pages = pages.drop("sample").join(weights, ["host", "page"], "left").withColumn("weight", F.coalesce("weight", F.lit(1.0)))
    # Rounded, as the order of a sum changes its last digits.
    weight = F.round(F.sum("weight"), 6)
    totals = pages.groupBy("host").agg(weight.alias("pages"))
    frequent = (
        pages.select("host", "weight", F.explode("lines").alias("line"))
        .where("line is not null")
        .groupBy("host", "line")
        .agg(weight.alias("n"))
        .where(F.col("n") >= min_pages)
    )
    return (
        frequent.join(totals, "host")
        .where(F.col("n") > max_ratio * F.col("pages"))
        .groupBy("host")
        .agg(F.collect_list("line").alias("lines"))
    )


def drop_boilerplate(
    docs: DataFrame, host: str = "source", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, plus ``n_lines`` and ``n_dropped``.

    Lines are compared without surrounding spaces; blank lines always stay. Pages
    without a host keep all lines; null text stays null with no lines. Existing columns named
    n_lines or n_dropped are replaced.
    """
    found = stored(site_boilerplate(docs, host, max_ratio, min_pages))
    found = found.select(F.col("host").alias("_host"), F.col("lines").alias("_boilerplate"))
    lines = _lines(F.col("text"))
    kept = F.filter(lines, lambda x: ~F.coalesce(F.array_contains("_boilerplate", _line_key(x)), F.lit(False)))
    joined = docs.join(found, docs[host] == found["_host"], "left")
    return (
        joined.withColumn("_kept", F.when(F.col("_boilerplate").isNull(), lines).otherwise(kept))
        .withColumn("n_lines", F.coalesce(F.size(lines), F.lit(0)).cast("long"))
        .withColumn("n_dropped", F.col("n_lines") - F.coalesce(F.size("_kept"), F.lit(0)))
        .withColumn("text", F.when(F.col("n_dropped") == 0, F.col("text")).otherwise(F.array_join("_kept", "\n")))
        .drop("_host", "_boilerplate", "_kept")
    )
