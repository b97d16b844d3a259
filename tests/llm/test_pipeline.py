"""The corpus pipeline on made-up documents, with rows that repeat an id or have none."""

from __future__ import annotations

import random

import corpus_pipeline
import pyarrow as pa
from pyspark.sql import functions as F

from shoplens.llm import sentencepieces
from shoplens.llm.batches import BATCH_ROWS, ROWS

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int = 150) -> str:
    words = [a + b for a in ("ra", "so", "tin", "mel", "och", "pu", "vi") for b in ("do", "lam", "ne", "sso", "kir", "pa", "tu", "gel")]
    return " ".join(random.Random(seed).choices(words, k=n))


def run(spark, folder, rows):
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("b1", prose(99, 30))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return corpus_pipeline.run(spark, folder)


def test_keeps_one_of_each_clean_text(spark, scratch_dir):
    texts = [prose(i) for i in range(8)]
    rows = [(i, text, "en", "site", len(text)) for i, text in enumerate(texts)]
    rows += [(20, texts[0] + " end", "en", "site", 1), (3, texts[3], "en", "site", 1), (3, texts[3], "en", "site", 1)]
    rows += [(None, prose(50), "en", None, 1)] * 2 + [(None, prose(51), None, "site", None), (30, None, "en", "site", 0), (31, "", "en", "site", 0)]
    rows += [(40, f"{prose(60)} {prose(99, 30)} {prose(61)}", "en", "site", 1)]
    found = run(spark, scratch_dir, rows).collect()
    assert sorted((x.doc_id is None, x.doc_id or 0) for x in found) == [*((False, i) for i in range(8)), (True, 0), (True, 0)]
    assert {x.text for x in found} == {*texts, prose(50), prose(51)} and all(x.n_tokens == len(x.ids) > 0 for x in found)
    assert all(x.decoded == x.text for x in found)


def test_no_documents(spark, scratch_dir):
    assert run(spark, scratch_dir, []).count() == 0


def test_hands_python_few_texts_at_once(spark, scratch_dir, monkeypatch):
    def batch_sizes(docs, model):
        def run(batches):
            for batch in batches:
                sizes = pa.array([[batch.num_rows]] * batch.num_rows, pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch["doc_id"], sizes], ["doc_id", "ids"])

        sizes = docs.select("doc_id").mapInArrow(run, "doc_id long, ids array<int>")
        return docs.join(sizes, "doc_id").withColumn("decoded", F.col("text"))

    monkeypatch.setattr(sentencepieces, "encode_pieces", batch_sizes)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("pieces", corpus_pipeline.pieces)])
    before = spark.conf.get(BATCH_ROWS)
    rows = [(i, "text", "en", "site", 4) for i in range(12 * ROWS)]
    found = run(spark, scratch_dir, rows)
    assert found.count() == len(rows) and found.agg(F.max(F.col("ids")[0])).first()[0] <= ROWS
    assert spark.conf.get(BATCH_ROWS) == before
