"""Token alignment against a token-by-token version; all texts are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np

from shoplens.llm import alignment, token_counts
from shoplens.llm.jobs import tokenizer_file

TEXTS = [
    None, "", " ", "a", "  two  spaces ", "naïve café 🙂🙂 mañana\n\n\tx", "ﬁne ½ width", "<|endoftext|> <0x41> ▁x", "the same text", "the same text",
    "x" * 5000, "antidisestablishmentarianism unbelievably 12345678 !!!???", "日本語 текст", "a\u0000b",
]


def slow_alignment(text, a_encoding, b_model):
    """Groups as text and linked id pairs, by comparing the byte range of every token with every other."""
    if not text:
        return "", []
    a = a_encoding.encode_ordinary(" " + text)
    b = b_model.encode(text)
    a_bytes = [a_encoding.decode_single_token_bytes(i) for i in a]
    pieces = [b_model.id_to_piece(i) for i in b]
    b_bytes = [bytes([int(p[3:5], 16)]) if b_model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return "", []
    spans = []
    for ids, parts in ((a, a_bytes), (b, b_bytes)):
        at = 0
        spans.append([])
        for i, part in zip(ids, parts):
            spans[-1].append((at, at + len(part), i))
            at += len(part)
    links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if max(x[0], y[0]) < min(x[1], y[1])]
    groups, start = [], 0
    for stop in sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]}):
        groups.append("|".join(",".join(str(i) for s, e, i in side if start <= s and e <= stop) for side in spans))
        start = stop
    return ";".join(groups), links


def test_equals_slow_alignment_on_whole_corpus(spark):
    from sentencepiece import SentencePieceProcessor

    ranks, model = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    a_encoding, b_model = token_counts.rank_encoding(ranks), SentencePieceProcessor(model_proto=model)
    words = random.Random(1).choices(["unhappiness", "the", "of", "Grüße", "42", "tokenizer's", "--", "🙂"], k=400)
    texts = [*TEXTS, *(" ".join(words[i : i + 40]) for i in range(0, 400, 20))]
    docs = spark.createDataFrame([(i // 2 if i % 7 else None, t, "old", 5) for i, t in enumerate(texts)], "doc_id long, text string, groups string, n_best long")
    size = alignment.vocabulary_size(model)
    found = alignment.score_links(alignment.align_tokens(docs, ranks, model), size).collect()

    slow = [slow_alignment(t, a_encoding, b_model) for t in texts]
    holders = Counter(pair for _, links in slow for pair in set(links))
    top = defaultdict(int)
    for (a, _), n in holders.items():
        top[a] = max(top[a], n)
    expected = [(groups, len(links), sum(holders[x] == top[x[0]] for x in links), sum(holders[x] for x in links)) for groups, links in slow]
    assert Counter((x.groups, x.n_links, x.n_best, x.count_sum) for x in found) == Counter(expected)
    assert sum(x.n_groups == 0 for x in found) == sum(not groups for groups, _ in slow) < len(texts) / 2


def test_pieces_of_any_size_merge_alike():
    rng = np.random.default_rng(2)
    for n in (1, 2, 50, 3000):
        a, b = (np.append(np.sort(rng.choice(np.arange(1, 4 * n + 1), n, replace=False)), 4 * n + 1) for _ in range(2))
        whole = alignment.merge_ends(a, b, 10**9)
        for steps in (1, 2, 7, 1000):
            parts = alignment.merge_ends(a, b, steps)
            assert sorted(zip(*parts[:2])) == sorted(zip(*whole[:2])) and np.array_equal(parts[2], whole[2]) and np.array_equal(parts[3], whole[3])


def test_no_documents(spark):
    ranks, model = tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.score_links(alignment.align_tokens(none, ranks, model), 32_000).count() == 0
