"""Benchmark passages in training documents, found by a prefix-filtered set join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

WINDOW = 10
SHINGLE = 5
ROW = ["doc_id", "version"]


def words(text: Column) -> Column:
    """Runs of digits, letters and other characters beyond ASCII, with A-Z in lower case."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    ascii_only = F.length(text) == F.octet_length(text)  # lower() is faster, but changes É too
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _shingle(at: Column, width: int) -> Column:
    return F.xxhash64(*(F.get("words", at + i) for i in range(width)))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, window): each run of ``WINDOW`` words, or the whole of a shorter item."""
    items = benchmark.where("item_id is not null").select("item_id", words(F.col("text")).alias("words")).where("size(words) > 0")
    size = F.least(F.size("words"), F.lit(WINDOW))
    starts = F.sequence(F.lit(1), F.size("words") - size + 1)
    return items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, size))).alias("window")).distinct()


def _texts(docs: DataFrame) -> DataFrame:
    return docs.where("text is not null").select("doc_id", F.xxhash64("text").alias("version"), "text")


def _document_shingles(docs: DataFrame, width: int) -> DataFrame:
    positions = _texts(docs).withColumn("words", words(F.col("text"))).select(*ROW, "words", F.posexplode("words").alias("at", "word"))
    fitting = positions.where(F.col("at") <= F.size("words") - width)
    return fitting.select(*ROW, "at", F.size("words").alias("n_words"), _shingle(F.col("at"), width).alias("shingle"))


def _candidates(docs: DataFrame, windows: DataFrame, width: int) -> DataFrame | None:
    """Places (doc_id, version, id, start) where a document has the rarest shingle of a window; None without windows.

    Only hashes meet the documents' words: eight bytes for each word of the benchmark. Spark broadcasts
    them while they are small and shuffles both sides beyond that, so documents are read twice at any size.
    """
    fits = F.size("window") >= width if width == SHINGLE else F.size("window") == width
    shingles = stored(
        windows.where(fits)
        .select("id", F.size("window").alias("size"), F.col("window").alias("words"), F.posexplode("window").alias("offset", "_word"))
        .where(F.col("offset") <= F.col("size") - width)
        .select("id", "size", "offset", _shingle(F.col("offset"), width).alias("shingle"))
    )
    if shingles.isEmpty():
        return None
    in_documents = _document_shingles(docs, width)
    counts = in_documents.join(stored(shingles.select("shingle").distinct()), "shingle").groupBy("shingle").count()
    rarest = F.min(F.struct("count", "shingle", "offset"))
    # A window with a shingle that no document has occurs nowhere.
    prefix = stored(
        shingles.join(counts, "shingle", "left")
        .withColumn("count", F.coalesce("count", F.lit(0)))
        .groupBy("id", "size").agg(rarest.alias("rarest")).where("rarest.count > 0")
        .select("id", "size", "rarest.shingle", "rarest.offset")
    )
    start = F.col("at") - F.col("offset")
    places = in_documents.join(prefix, "shingle").where((start >= 0) & (start + F.col("size") <= F.col("n_words")))
    return places.select(*ROW, "id", "size", start.alias("start"))


def find_windows(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Every place of a window in a document: doc_id, version, start, stop and window.

    A document that holds a window holds all of its shingles, so joining on one is enough:
    the one that is rarest in the documents. The window's place then follows from the
    shingle's, must lie within the text, and is compared word by word.
    """
    windows = stored(windows.select("window").distinct().withColumn("id", F.monotonically_increasing_id()))
    found = [places for width in range(1, SHINGLE + 1) if (places := _candidates(docs, windows, width)) is not None]
    if not found:
        empty = docs.select("doc_id", F.lit(0).cast("long").alias("version"), F.lit(0).alias("start"), F.lit(0).alias("stop"), F.array(F.lit("")).alias("window"))
        return empty.where(F.lit(False))
    places = stored(reduce(DataFrame.unionByName, found).distinct())
    held = places.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), "id", "size", "start")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("version") == F.col("_version"))
    # Only texts with a candidate are cut into words again.
    texts = _texts(docs).join(stored(held.select("_id", "_version").distinct()), same, "left_semi").select(*ROW, words(F.col("text")).alias("words"))
    passages = texts.join(held, same).select(*ROW, "id", "start", (F.col("start") + F.col("size")).alias("stop"),
                                             F.slice("words", F.col("start") + 1, F.col("size")).alias("passage"))
    return passages.join(windows, "id").where("passage = window").select(*ROW, "start", "stop", "window")


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit`` (words inside a benchmark window) and ``items``.

    ``items`` are the sorted ids, as strings, of the items with a window in the text. Null
    and empty texts have no words; items without an id or words are ignored. Rows that repeat
    an id and its text get equal results. Existing columns of these names are replaced.
    """
    windows = stored(benchmark_windows(benchmark))
    hits = stored(find_windows(docs, windows).distinct())
    before = F.max("stop").over(Window.partitionBy(*ROW).orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1))
    new = F.greatest(F.col("stop") - F.greatest("start", F.coalesce(before, F.lit(0))), F.lit(0))
    covered = hits.select(*ROW, new.alias("new")).groupBy(*ROW).agg(F.sum("new").alias("n_hit"))
    named = hits.select(*ROW, "window").distinct().join(windows, "window")
    items = named.groupBy(*ROW).agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    same = covered["doc_id"].eqNullSafe(items["doc_id"]) & (covered["version"] == items["version"])
    per_text = stored(covered.join(items, same).select(covered["doc_id"].alias("_id"), covered["version"].alias("_version"), "n_hit", "items"))
    docs = docs.drop("n_words", "n_hit", "items")
    same = docs["doc_id"].eqNullSafe(per_text["_id"]) & (F.xxhash64("text") == per_text["_version"])
    return (
        docs.withColumn("n_words", F.coalesce(F.size(words(F.col("text"))), F.lit(0)).cast("long"))
        .join(per_text, same, "left")
        .withColumn("n_hit", F.coalesce("n_hit", F.lit(0)).cast("long"))
        .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
        .drop("_id", "_version")
    )
