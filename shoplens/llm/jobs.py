"""Jobs of (spark, root) over the text tables, each with one operator of this package."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import (
    alignment,
    chunk_dedup,
    decontamination,
    hard_negatives,
    line_dedup,
    near_duplicates,
    packing,
    pages,
    quality,
    sentencepieces,
    sharding,
    substring_dedup,
    token_counts,
)

SHARDS = [f"shard-{i:04d}" for i in range(256)]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    """Content of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document."""
    return sharding.assign_shards(_table(spark, root, "documents").select("doc_id"), SHARDS).select("doc_id", "slot", "shard")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of how many items."""
    found = decontamination.find_contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        _digest(F.array_join("items", ",")).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    found = pages.extract_text(_table(spark, root, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Piece counts of every document, with digests of its ids and of their text."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = sentencepieces.encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"))
    return found.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _digest(F.array_join("ids", ",")).alias("ids_sha256"),
        _digest(F.col("decoded")).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality.judge_quality(_table(spark, root, "documents")).select("doc_id", *quality.MEASURES, "base_failed", "kept")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    found = chunk_dedup.drop_repeated_chunks(docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "text")


def site_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without its source's boilerplate lines."""
    return line_dedup.drop_boilerplate(_table(spark, root, "documents")).select("doc_id", "source", "n_lines", "n_dropped", "text")


def recounted_tokens(revised: DataFrame) -> DataFrame:
    """Token counts of documents before and after their ``edits``."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    counted = token_counts.count_tokens(revised.select("doc_id", "text", "edits"), ranks)
    updated = token_counts.recount_tokens(counted.withColumnRenamed("n_tokens", "n_tokens_before"), ranks)
    return updated.select("doc_id", "n_tokens_before", "n_tokens", "n_encoded", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.group_near_duplicates(_table(spark, root, "documents"))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without the 50-byte strings of earlier ones."""
    found = substring_dedup.drop_repeated_strings(_table(spark, root, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        _digest(F.col("kept")).alias("kept_sha256"),
    )


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how common their pairs are."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    model = tokenizer_file("piece_bpe_32k.model")
    found = alignment.align_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken"), model).drop("text")
    digest = F.when(F.col("n_groups") > 0, _digest(F.col("groups"))).otherwise("").alias("groups_sha256")
    scored = alignment.score_links(found.select("*", digest).drop("groups"), alignment.vocabulary_size(model))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of every document in training windows beside their neighbours."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    pieces = packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), {"<|endoftext|>": 50256})
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def hard_negative_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth vector; a seventh of the labels is changed first, as if they were wrong."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(_table(spark, root, "embeddings").withColumn("label", moved))
