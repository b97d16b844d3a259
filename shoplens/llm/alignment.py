"""Alignment of two tokenizers' tokens over the same bytes, by merge paths.

Both tokenizers cut a text at byte offsets. Merging the two sorted lists of token ends visits
every overlap of a token of A with one of B once, and finds the offsets where both cut. A merge
path divides that merge into pieces of equal work, whatever the texts look like: a binary search
along each diagonal finds how many ends of either list lie before it, and each piece is merged
on its own. Groups that reach over a border are put together from the ends that all pieces share.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.batches import text_slices
from shoplens.llm.storage import stored
from shoplens.llm.token_counts import rank_encoding

STEPS = 1 << 16
# Pairs of ids that are broadcast at most, about 50 bytes each; a larger table is shuffled.
BROADCAST_PAIRS = 1_000_000
BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")
RESULTS = {"n_a": T.LongType(), "n_b": T.LongType(), "n_groups": T.LongType(), "n_links": T.LongType(),
           "groups": T.StringType(), "pairs": T.ArrayType(T.LongType()), "times": T.ArrayType(T.IntegerType())}


def crossing(a: np.ndarray, b: np.ndarray, diagonal: int) -> int:
    """How many of the first ``diagonal`` merged ends come from ``a``, which goes first among equals."""
    low, high = max(0, diagonal - len(b)), min(diagonal, len(a))
    while low < high:
        i = (low + high) // 2
        if a[i] <= b[diagonal - i - 1]:
            low = i + 1
        else:
            high = i
    return low


def merge_piece(a: np.ndarray, b: np.ndarray, i: slice, j: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Overlaps that end in one piece of the merge, and the last tokens of the groups that end there.

    Returns the indexes of the overlapping tokens in ``a`` and in ``b``, then those of the groups' last tokens.
    """
    of_a, of_b = np.arange(i.start, i.stop), np.arange(j.start, j.stop)
    around_a = j.start + np.searchsorted(b[j], a[i], "left")
    around_b = i.start + np.searchsorted(a[i], b[j], "right")
    shared = a[around_b - 1] == b[j]
    links_a = np.concatenate([of_a, around_b[~shared]])
    return links_a, np.concatenate([around_a, of_b[~shared]]), around_b[shared] - 1, of_b[shared]


def merge_ends(a: np.ndarray, b: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, ...]:
    """:func:`merge_piece` over the whole merge, in pieces of ``steps`` ends; both lists end at the same offset."""
    diagonals = [*range(0, len(a) + len(b), steps), len(a) + len(b)]
    at = [(i, d - i) for d in diagonals for i in [crossing(a, b, d)]]
    pieces = [merge_piece(a, b, slice(i, k), slice(j, m)) for (i, j), (k, m) in zip(at, at[1:])]
    return tuple(map(np.concatenate, zip(*pieces))) if pieces else (np.empty(0, np.int64),) * 4


def vocabulary_size(model: bytes) -> int:
    """The number of ids of a SentencePiece model."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model).get_piece_size()


class Aligner:
    """Both tokenizers, the bytes of their tokens, and the alignment of many texts at once."""

    def __init__(self, ranks: bytes, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        self.a, self.b = rank_encoding(ranks), SentencePieceProcessor(model_proto=model)
        self.size_a, self.size_b = self.a.n_vocab, self.b.get_piece_size()
        known = dict(zip(self.a._mergeable_ranks.values(), self.a._mergeable_ranks))
        self.bytes_a = [known.get(i, b"") for i in range(self.size_a)]
        pieces = map(self.b.id_to_piece, range(self.size_b))
        self.bytes_b = [bytes([int(x[1], 16)]) if (x := BYTE_PIECE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]
        self.lengths_a, self.lengths_b = (np.array([*map(len, x)]) for x in (self.bytes_a, self.bytes_b))
        # Each id as text, by what follows it: another token of its side, or the other side.
        self.texts = [f"{i}{end}" for size, ends in ((self.size_a, ",|"), (self.size_b, ",;")) for end in ends for i in range(size)]

    def tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of each text by either tokenizer; none where its tokens don't spell a space and the text."""
        none = np.empty(0, np.int64)
        all_a, all_b = [], []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1), strict=True):
            data = f" {text}".encode()
            a = self.a.encode_ordinary(f" {text}") if text and b"".join(map(self.bytes_b.__getitem__, b)) == data else []
            same = a and b"".join(map(self.bytes_a.__getitem__, a)) == data
            all_a.append(np.array(a, np.int64) if same else none)
            all_b.append(np.array(b, np.int64) if same else none)
        return all_a, all_b

    def align(self, texts: list[str]) -> dict[str, list | np.ndarray]:
        """The columns of :func:`align_tokens` for each text."""
        split_a, split_b = self.tokens(texts)
        n_a, n_b = (np.array([*map(len, x)]) for x in (split_a, split_b))
        a, b = np.concatenate(split_a), np.concatenate(split_b)
        link_a, link_b, last_a, last_b = merge_ends(np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b]))

        text_of = np.repeat(np.arange(len(texts)), n_a)
        n_links, n_groups = (np.bincount(text_of[x], minlength=len(texts)) for x in (link_a, last_a))
        found, times = np.unique((text_of[link_a] * self.size_a + a[link_a]) * self.size_b + b[link_b], return_counts=True)
        owner, pairs = np.divmod(found, self.size_a * self.size_b)
        cuts = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)

        # A token stands behind all tokens of earlier groups, and those of B behind A's of their own group.
        end_a, end_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        end_a[last_a] = end_b[last_b] = 1
        before_a, before_b = np.append(0, last_a + 1), np.append(0, last_b + 1)
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + before_b[np.cumsum(end_a) - end_a]] = a + end_a * self.size_a
        order[np.arange(len(b)) + before_a[np.cumsum(end_b) - end_b + 1]] = b + end_b * self.size_b + 2 * self.size_a
        words, stops = order.tolist(), np.cumsum(n_a + n_b)
        groups = ["".join(map(self.texts.__getitem__, words[stop - n : stop]))[:-1] for n, stop in zip(n_a + n_b, stops)]
        return {"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links, "groups": groups,
                "pairs": pa.ListArray.from_arrays(cuts, pairs), "times": pa.ListArray.from_arrays(cuts, times.astype(np.int32))}


def align_tokens(docs: DataFrame, ranks: bytes, model: bytes) -> DataFrame:
    """``docs`` with the alignment of the tokens of tokenizer A and tokenizer B over each whole ``text``.

    A is byte-level BPE with the tiktoken rank file ``ranks`` and reads a space before the text; B is the
    SentencePiece ``model``, which puts one there itself. New columns: the numbers of tokens ``n_a`` and
    ``n_b``; ``n_groups``, the least groups of tokens that span the same bytes; ``n_links``, the overlapping
    tokens of A and B; ``groups`` as text (``a1,a2|b1;a3|b2``); the different linked id pairs ``pairs``
    (id of A times the size of B's vocabulary, plus id of B) and how often each occurs, ``times``.

    Null and empty texts, and texts whose bytes a tokenizer changes, have no tokens: zeros and an empty
    ``groups``. A text is tokenized in one piece however long it is, then merged in pieces of bounded
    size. Existing columns with these names are replaced; repeated rows each keep their own.
    """
    docs = docs.drop(*RESULTS)
    schema = T.StructType([*docs.schema.fields, *(T.StructField(name, kind) for name, kind in RESULTS.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(ranks, model)
        for part in text_slices(batches, "text"):
            found = aligner.align([text or "" for text in part.column("text").to_pylist()])
            columns = [x if isinstance(x, pa.Array) else pa.array(x) for x in found.values()]
            yield pa.RecordBatch.from_arrays([*part.columns, *columns], [*part.schema.names, *found])

    return docs.mapInArrow(run, schema)


def count_pairs(aligned: DataFrame, size_b: int) -> DataFrame:
    """Each linked ``pair`` with the number of rows that hold it, ``n_rows``, and whether its A id has none in more, ``best``."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_rows"))
    # At most one row for each id of B, so no partition is larger than B's vocabulary.
    of_a = Window.partitionBy(F.floor(F.col("pair") / size_b))
    return counts.select("pair", "n_rows", (F.col("n_rows") == F.max("n_rows").over(of_a)).alias("best"))


def score_links(aligned: DataFrame, size_b: int) -> DataFrame:
    """``aligned`` with ``n_best``, its links to their A id's most common partners, and ``count_sum``.

    A pair is as common as the number of rows that hold it, and ``count_sum`` adds that up over all links.
    Pairs that tie are all best. ``pairs`` and ``times`` go; existing columns named like the new ones are
    replaced. The rows are stored first, as they are read three times, so drop what isn't needed.
    """
    rows = stored(aligned.drop("n_best", "count_sum").withColumn("_row", F.monotonically_increasing_id()))
    counts = stored(count_pairs(rows, size_b))
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    links = rows.select("_row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    sums = (links.join(counts, "pair").groupBy("_row")
            .agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n_rows")).alias("count_sum")))
    return (rows.drop("pairs", "times").join(sums, "_row", "left").drop("_row")
            .fillna(0, ["n_best", "count_sum"]))
