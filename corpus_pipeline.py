"""Turns raw documents into a tokenized training corpus, one stored stage after another."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm import decontamination, jobs, line_dedup, near_duplicates, quality, sentencepieces
from shoplens.llm.batches import BATCH_ROWS, limit_batches
from shoplens.llm.storage import stored
from shoplens.session import shared_dir


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` from ``changed``, with the length of the new texts."""
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    limit_batches(spark)
    return quality.judge_quality(docs).where("kept").select(docs.columns)


def site_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without their source's boilerplate; those with nothing else go."""
    return _with_text(docs, line_dedup.drop_boilerplate(docs).where("n_dropped = 0 or trim(text) != ''"))


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Of rows that repeat an id one stays, and of rows without an id one for each text.
    """
    limit_batches(spark)
    groups = near_duplicates.group_near_duplicates(docs)
    others = groups.where("doc_id != component_id").select("doc_id")
    docs = docs.join(stored(others), "doc_id", "left_anti").select(docs.columns)
    repeated = stored(groups.groupBy(F.col("doc_id").alias("_id")).count().where("count > 1").select("_id"))
    again = F.col("doc_id").eqNullSafe(F.col("_id"))
    copies = docs.join(repeated, again, "left_semi").withColumn("_text", F.when(F.col("doc_id").isNull(), F.col("text")))
    return docs.join(repeated, again, "left_anti").union(copies.dropDuplicates(["doc_id", "_text"]).drop("_text"))


def benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    return decontamination.find_contamination(docs, benchmark).where("n_hit = 0").select(docs.columns)


def pieces(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their token ids and the text that these decode to."""
    limit_batches(spark)
    found = sentencepieces.encode_pieces(docs, jobs.tokenizer_file("piece_bpe_32k.model"))
    return found.select(*docs.columns, "ids", F.size("ids").cast("long").alias("n_tokens"), "decoded")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", site_lines),
    ("ngram_jaccard", near_duplicate_groups),
    ("decontamination", benchmark_passages),
    ("sentencepiece", pieces),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage to the documents below ``root``; each result is written and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = f"{shared_dir(spark)}/shoplens/corpus/{uuid.uuid4().hex}"
    batch_rows = spark.conf.get(BATCH_ROWS)
    try:
        for name, stage in STAGES:
            stage(spark, docs, root).write.parquet(f"{folder}/{name}")
            docs = spark.read.parquet(f"{folder}/{name}")
    finally:
        spark.conf.set(BATCH_ROWS, batch_rows)
    return docs
