"""Packing of documents into training windows beside documents on the same subject.

Documents are tokenized once and dealt to shards by their rarest tokens, so that a shard holds texts
on like subjects. Each shard has an inverted index with BM25 weights. A seed document opens a window;
the index returns its unused neighbours, best first, and they fill the window. The last of them is cut
where the window ends, and its rest opens the next one, whose neighbours it chooses in turn.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.batches import text_slices
from shoplens.llm.storage import stored
from shoplens.llm.token_counts import rank_encoding

WINDOW = 1024
# Tokens in one inverted index; the last document may pass it.
SHARD_TOKENS = 400_000
K1, B = 1.2, 0.75
PIECE = {"start": T.LongType(), "length": T.LongType(), "doc_tokens": T.LongType(), "sequence_id": T.LongType(),
         "offset": T.LongType(), "tokens": T.BinaryType()}


def encode_documents(docs: DataFrame, ranks: bytes, special: dict[str, int], end: int) -> DataFrame:
    """``docs`` with ``ids``, the tokens of the whole text and ``end``, and ``subject``, its three rarest tokens.

    Ids of a rank file rise as tokens get rarer, so a text's highest ids tell what it is about.
    """
    schema = T.StructType([*docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("subject", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = rank_encoding(ranks, special)
        for part in text_slices(batches, "text"):
            found = [np.append(encoding.encode_to_numpy(text or "", allowed_special="all"), end).astype(np.int32) for text in part.column("text").to_pylist()]
            rarest = [np.append([0, 0], np.unique(ids)).astype(np.int64)[-3:] for ids in found]
            ids = pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32), np.concatenate(found))
            subject = np.array(rarest) @ np.array([1, 1 << 20, 1 << 40])
            yield pa.RecordBatch.from_arrays([*part.columns, ids, pa.array(subject)], [*part.schema.names, "ids", "subject"])

    return docs.mapInArrow(run, schema)


class Index:
    """Inverted index of one shard: for each token, its documents and their BM25 weights.

    ``rarity`` is each token's weight in the whole corpus.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, rarity: np.ndarray) -> None:
        self.n = len(lengths)
        found, times = np.unique(ids.astype(np.int64) * self.n + np.repeat(np.arange(self.n), lengths), return_counts=True)
        token, self.docs = np.divmod(found, self.n)
        damp = K1 * (1 - B + B * lengths / lengths.mean())
        self.weights = rarity[token] * times * (K1 + 1) / (times + damp[self.docs])
        useful = self.weights > 0
        token, self.docs, self.weights = token[useful], self.docs[useful], self.weights[useful]
        self.ends = np.searchsorted(token, np.arange(len(rarity) + 1))
        by_doc = np.argsort(self.docs, kind="stable")
        self.tokens, self.doc_ends = token[by_doc], np.searchsorted(self.docs[by_doc], np.arange(self.n + 1))

    def scores(self, doc: int) -> np.ndarray:
        """BM25 score of every document of the shard for the tokens of ``doc``."""
        tokens = self.tokens[self.doc_ends[doc] : self.doc_ends[doc + 1]]
        starts, sizes = self.ends[tokens], self.ends[tokens + 1] - self.ends[tokens]
        at = np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return np.bincount(self.docs[at], self.weights[at], minlength=self.n)


def packing_order(index: Index, rests: np.ndarray) -> list[int]:
    """The documents of a shard in the order in which they fill windows; ``rests`` are their lengths there."""
    unused, order, filled, seed = np.ones(len(rests), bool), [], 0, 0
    while True:
        if filled % WINDOW == 0 or not order:  # nothing was cut: the next unused document opens a window
            seed += int(np.argmax(unused[seed:])) if seed < len(unused) else 0
            if seed >= len(unused) or not unused[seed]:
                return order
            order.append(seed)
            unused[seed] = False
            filled += rests[seed]
        if filled % WINDOW == 0:
            continue
        free = np.flatnonzero(unused)
        if not len(free):
            return order
        score = index.scores(order[-1])[free]
        best = free[np.argsort(-score, kind="stable")]
        room = WINDOW - filled % WINDOW
        taken = best[: int(np.searchsorted(np.cumsum(rests[best]), room)) + 1]
        order.extend(taken.tolist())
        unused[taken] = False
        filled += rests[taken].sum()


def pack_shard(lengths: np.ndarray, ids: np.ndarray, rarity: np.ndarray) -> dict[str, np.ndarray]:
    """Cut the documents of one shard into pieces and lay them into windows.

    Returns for each piece its document's position, where it starts there, its length, window and offset. Long documents fill
    windows of their own first, and their rests are packed with the others. What is left for the shard's last
    window is cut into powers of two, which need no padding.
    """
    whole = lengths // WINDOW * WINDOW
    order = np.array(packing_order(Index(ids, lengths, rarity), lengths - whole), np.int64)
    order = order[lengths[order] > whole[order]]
    stops = np.cumsum((lengths - whole)[order])
    total = int(stops[-1]) if len(stops) else 0
    tail = [1 << k for k in reversed(range(WINDOW.bit_length())) if total % WINDOW >> k & 1]
    windows = np.cumsum([0, *[WINDOW] * (total // WINDOW), *tail])
    cuts = np.union1d(stops, windows)[:-1]  # where pieces start
    doc = np.searchsorted(stops, cuts, "right")
    window = np.searchsorted(windows, cuts, "right") - 1
    own = np.repeat(np.arange(len(lengths)), whole // WINDOW)
    own_start = (np.arange(len(own)) - np.repeat(np.cumsum(whole // WINDOW) - whole // WINDOW, whole // WINDOW)) * WINDOW
    rest_starts = whole[order] - stops + (lengths - whole)[order]
    return {
        "doc": np.concatenate([own, order[doc]]),
        "start": np.concatenate([own_start, cuts + rest_starts[doc]]),
        "length": np.concatenate([np.full(len(own), WINDOW), np.diff(np.append(cuts, total))]),
        "window": np.concatenate([np.arange(len(own)) + len(windows), window]),
        "offset": np.concatenate([np.zeros(len(own), np.int64), cuts - windows[window]]),
    }


def pack_documents(docs: DataFrame, ranks: bytes, special: dict[str, int], end: int = 0) -> DataFrame:
    """Pack the whole texts of ``docs`` into sequences of at most ``WINDOW`` tokens, on like subjects and without padding.

    ``ranks`` is a tiktoken rank file, ``special`` its special tokens; the token ``end`` closes each document, so
    a null or empty text has that one alone. Returns one row per piece of a document, with all columns of ``docs``
    but ``text``: ``start``, the document's tokens before the piece; ``length``; ``doc_tokens``; ``sequence_id`` and
    the ``offset`` in that sequence; and ``tokens``, the piece as little-endian 32-bit integers. Existing columns with
    these names are replaced. Repeated rows are packed each on their own. A text of any length is cut as needed;
    a document longer than a shard has one for itself.
    """
    docs = docs.drop(*PIECE, "ids", "subject")
    encoded = stored(encode_documents(docs, ranks, special, end).drop("text").withColumn("_row", F.monotonically_increasing_id()))
    holders = encoded.select(F.explode(F.array_distinct("ids")).alias("token")).groupBy("token").count()
    n_docs, size = encoded.count(), rank_encoding(ranks, special).n_vocab
    rarity = np.zeros(max(size, end + 1))
    for token, count in holders.collect():  # one row for each id of the vocabulary at most
        rarity[token] = max(0.0, np.log((n_docs - count + 0.5) / (count + 0.5)))
    kept = [field for field in docs.schema.fields if field.name != "text"]
    names = [field.name for field in kept]

    def flush(rows: pa.Table, first: int) -> tuple[pa.RecordBatch, int]:
        column = rows.column("ids").combine_chunks()
        lists = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
        ids, lengths = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy()).astype(np.int64)
        pieces = pack_shard(lengths, ids, rarity)
        starts = (np.cumsum(lengths) - lengths)[pieces["doc"]] + pieces["start"]
        data, edges = ids.astype("<u4").tobytes(), 4 * np.stack([starts, starts + pieces["length"]], 1)
        sequence = pieces["window"] + first
        columns = [pieces["start"], pieces["length"], lengths[pieces["doc"]], sequence, pieces["offset"], [data[a:b] for a, b in edges.tolist()]]
        own = rows.select(names).take(pa.array(pieces["doc"])).combine_chunks()
        out = [own.column(name).combine_chunks() for name in names]
        out = [x.chunk(0) if isinstance(x, pa.ChunkedArray) else x for x in out]
        return pa.RecordBatch.from_arrays([*out, *map(pa.array, columns)], [*names, *PIECE]), int(sequence.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, tokens, first = [], 0, TaskContext.get().partitionId() << 36
        for batch in batches:
            ends = np.cumsum(np.diff(batch.column("ids").offsets.to_numpy()), dtype=np.int64)
            start = 0
            while start < batch.num_rows:
                before = ends[start - 1] if start else 0
                stop = min(int(np.searchsorted(ends, before + SHARD_TOKENS - tokens)) + 1, batch.num_rows)
                waiting.append(batch.slice(start, stop - start))
                tokens += ends[stop - 1] - before
                start = stop
                if tokens >= SHARD_TOKENS:
                    packed, first = flush(pa.Table.from_batches(waiting), first)
                    yield packed
                    waiting, tokens = [], 0
        if waiting:
            yield flush(pa.Table.from_batches(waiting), first)[0]

    schema = T.StructType([*kept, *(T.StructField(name, kind) for name, kind in PIECE.items())])
    return encoded.repartitionByRange("subject", "_row").sortWithinPartitions("subject", "_row").mapInArrow(run, schema)
