"""Packing as an exact round trip, without gaps or padding; all texts are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from shoplens.llm import packing, token_counts
from shoplens.llm.jobs import tokenizer_file

SPECIAL = {"<|endoftext|>": 50256}
SUBJECTS = [["anchor", "harbour", "vessel", "rudder"], ["enzyme", "protein", "neuron", "plasma"], ["verdict", "tribunal", "appeal", "statute"]]


def pack(spark, texts):
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(texts)], "doc_id long, text string, length int, lang string")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), SPECIAL)


def check_round_trip(rows, texts):
    encoding = token_counts.rank_encoding(tokenizer_file("byte_bpe_50k.tiktoken"), SPECIAL)
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for row in rows:
        by_doc[row.doc_id].append(row)
        by_sequence[row.sequence_id].append(row)
    for i, text in enumerate(texts):
        ids = [*encoding.encode(text or "", allowed_special="all"), 0]
        pieces = sorted(by_doc[i], key=lambda x: x.start)
        assert [x for p in pieces for x in np.frombuffer(p.tokens, "<u4").tolist()] == ids
        assert [p.start for p in pieces] == [0, *np.cumsum([p.length for p in pieces])[:-1].tolist()]
        assert {p.doc_tokens for p in pieces} == {len(ids)}
    for pieces in by_sequence.values():
        pieces.sort(key=lambda x: x.offset)
        sizes = [p.length for p in pieces]
        assert [p.offset for p in pieces] == [0, *np.cumsum(sizes)[:-1].tolist()]
        assert sum(sizes) <= packing.WINDOW and sum(sizes).bit_count() == 1  # a power of two needs no padding
    return by_sequence


def test_every_token_lies_in_one_piece(spark):
    rng = random.Random(4)
    texts = [None, "", "<|endoftext|>", "word " * 1023, "word " * 5000, *(" ".join(rng.choices(sum(SUBJECTS, []), k=rng.randrange(1, 900))) for _ in range(60))]
    texts += ["copy of a text"] * 30
    sequences = check_round_trip(pack(spark, texts).collect(), texts)
    short = sum(sum(p.length for p in x) < packing.WINDOW for x in sequences.values())
    assert short <= 10 * 8  # at most the binary digits of one rest in each of 8 shards


def test_many_shards_in_one_task(spark):
    texts = [f"{w} " * 700 for w in sum(SUBJECTS, [])] * 80
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    try:
        rows = pack(spark, texts).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(x.length for x in rows) > packing.SHARD_TOKENS
    check_round_trip(rows, texts)


def test_window_is_filled_with_the_same_subject():
    rng = np.random.default_rng(5)
    # Three subjects of 40 tokens each and 20 common tokens, in mixed order.
    subject = rng.integers(0, 3, 300)
    docs = [np.concatenate([rng.choice(np.arange(20 + 40 * s, 60 + 40 * s), 60), rng.choice(20, 40)]) for s in subject]
    rarity = np.append(np.zeros(20), np.ones(120))
    order = packing.packing_order(packing.Index(np.concatenate(docs), np.full(300, 100), rarity), np.full(300, 100))
    assert sorted(order) == list(range(300))
    same = np.mean(subject[order][1:] == subject[order][:-1])
    assert same > 0.95


def test_scores_equal_the_formula():
    docs = [[1, 1, 2], [2, 3], [1, 2, 2, 2, 4]]
    rarity = np.array([0, 0.7, 0.2, 1.5, 0.9])
    lengths = np.array([*map(len, docs)])
    index = packing.Index(np.concatenate(docs), lengths, rarity)
    for query in range(3):
        expected = [sum(rarity[t] * d.count(t) * (packing.K1 + 1) / (d.count(t) + packing.K1 * (1 - packing.B + packing.B * len(d) / lengths.mean()))
                        for t in set(docs[query]) if t in d) for d in docs]
        assert np.allclose(index.scores(query), expected)


def test_no_documents(spark):
    assert pack(spark, []).count() == 0
