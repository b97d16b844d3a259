"""Removal of repeated passages by content-defined chunks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.hashing import prefix_sums, span_hashes
from shoplens.llm.storage import stored

# A chunk ends where the rolling hash is below this, unless it was so within the last few bytes:
# once in 42 bytes. Runs of one character, which cut everywhere or nowhere, are cut at full length.
CUT_BELOW = np.uint32(2**32 // 33)
SHORTEST, LONGEST = 8, 1024
# Shorter runs of repeated chunks stay: a few common words in a row repeat by chance.
LEAST_RUN = 48
# The rolling hash adds one table value for each of the last 16 bytes, shifted by its age.
GEAR = np.random.default_rng(20_240).integers(0, 2**32, 256, dtype=np.uint32)


def boundaries(data: np.ndarray) -> np.ndarray:
    """Start of the first chunk and ends of all chunks of a text's bytes.

    A boundary depends on the few bytes before it only, so text inserted elsewhere moves
    chunks but does not change them. Only chunks of ``LONGEST`` bytes are cut by their length.
    No boundary splits a character.
    """
    gear = GEAR[data]
    for age in (1, 2, 4, 8):
        gear[age:] += gear[:-age] << np.uint32(age)
    # Multiplying spreads the oldest bytes, which have only reached the high bits.
    cut = gear * np.uint32(0x9E3779B1) < CUT_BELOW
    found = np.flatnonzero(cut[:-1]) + 1
    found = found[np.diff(found, prepend=-SHORTEST) >= SHORTEST]
    ends = np.concatenate([[0], found, [len(data)]]) if len(data) else np.zeros(1, np.int64)
    pieces = np.maximum(np.diff(ends) - 1, 0) // LONGEST
    if pieces.any():
        steps = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces) + 1
        ends = np.union1d(ends, np.repeat(ends[:-1], pieces) + steps * LONGEST)
    for _ in range(3):  # back to where the character starts
        ends[1:-1] -= data[ends[1:-1]] & 0xC0 == 0x80
    return np.unique(ends)


def chunk_table(docs: DataFrame) -> DataFrame:
    """One row per chunk: doc_id, version (of the text), start, size and digest."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, sizes, digests, counts = [], [], [], []
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                data = np.frombuffer(text, np.uint8)
                ends = boundaries(data)
                starts.append(ends[:-1].astype(np.int32))
                sizes.append(np.diff(ends).astype(np.int32))
                digests.append(span_hashes(prefix_sums(data), ends[:-1], ends[1:]).view(np.int64))
                counts.append(len(ends) - 1)
            row = np.repeat(np.arange(batch.num_rows), counts)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(pa.array(row)) for c in ("doc_id", "version")), *map(pa.array, map(np.concatenate, (starts, sizes, digests)))],
                ["doc_id", "version", "start", "size", "digest"],
            )

    rows = docs.where("text is not null").select("doc_id", F.crc32("text").alias("version"), "text")
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, version long, start int, size int, digest long")


@F.pandas_udf(T.StructType([T.StructField("text", T.StringType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())]))
def _without(text: pd.Series, chunks: pd.Series) -> pd.DataFrame:
    rows = []
    for whole, repeated in zip(text, chunks, strict=True):
        data = (whole or "").encode()
        kept, at, removed, spans = [], 0, 0, 0
        for start, stop in runs([] if repeated is None else repeated):
            kept.append(data[at:start])
            at, removed, spans = stop, removed + stop - start, spans + 1
        rows.append((whole if whole is None else b"".join([*kept, data[at:]]).decode(), removed, spans))
    return pd.DataFrame(rows, columns=["text", "n_removed", "n_spans"])


def runs(chunks: list[dict[str, int]]) -> list[tuple[int, int]]:
    """Runs of adjoining chunks that are long enough to remove; chunks come by start."""
    found: list[tuple[int, int]] = []
    for chunk in chunks:
        start, stop = chunk["start"], chunk["start"] + chunk["size"]
        if found and found[-1][1] == start:
            start = found.pop()[0]
        found.append((start, stop))
    return [(start, stop) for start, stop in found if stop - start >= LEAST_RUN]


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """``docs`` with passages that an earlier text has taken out of ``text``.

    Texts are cut into chunks by their content. Of equal chunks (same 64-bit digest and size)
    the first by doc_id and position stays; runs of at least ``LEAST_RUN`` bytes of others go.
    Adds ``n_removed`` bytes and ``n_spans`` runs. Null text stays null, an empty one empty.
    Rows that repeat an id and its text count as one document and get equal results; rows
    with the same id and other text are documents of their own. Existing columns named
    n_removed or n_spans are replaced.
    """
    chunks = chunk_table(docs)
    first = F.min(F.struct("doc_id", "start", "version")).alias("first")
    # Partial counts and minima keep a chunk that half of all documents share small.
    owners = chunks.groupBy("digest", "size").agg(first, F.max(F.struct("doc_id", "start", "version")).alias("last"))
    owners = stored(owners.where(F.col("first") != F.col("last")).drop("last"))
    later = chunks.join(owners, ["digest", "size"]).where(F.struct("doc_id", "start", "version") != F.col("first"))
    spans = stored(
        later.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set(F.struct("start", "size"))).alias("_chunks"))
    ).withColumnsRenamed({"doc_id": "_id", "version": "_version"})
    docs = docs.drop("n_removed", "n_spans")
    joined = docs.join(spans, docs["doc_id"].eqNullSafe(spans["_id"]) & (F.crc32("text") == spans["_version"]), "left")
    return (
        joined.withColumn("_kept", _without("text", "_chunks"))
        .select(*(c for c in docs.columns if c != "text"), "_kept.*")
        .select(*docs.columns, "n_removed", "n_spans")
    )
