"""Removal of every 50-byte string that an earlier document has, found by suffix arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.hashing import mix, prefix_sums, span_hashes
from shoplens.llm.storage import stored
from shoplens.llm.suffix_array import suffix_array

LENGTH = 50
# Each string belongs to the least hash of its substrings of this many bytes, its anchor.
ANCHOR = 24
# Substrings of that size within a string.
INSIDE = LENGTH - ANCHOR + 1
# A string has at least this many bytes on one side of its anchor.
SIDE = (LENGTH - ANCHOR) // 2
# Bits of the hash of each side, which a segment's key holds below the hash of its anchor.
SIDE_BITS = 12
# Bytes that are compared at once, at most twice as many. The segments of an anchor that has
# more are compared string by string, in as many tasks as needed.
BLOCK = 1_000_000
# Anchors share a suffix array until it has this many bytes: small ones stay in the processor's cache.
SORTED = 20_000


def _least_inside(values: np.ndarray) -> np.ndarray:
    """The least of each ``INSIDE`` consecutive values."""
    width = 1
    while 2 * width <= INSIDE:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - (INSIDE - width)], values[INSIDE - width :])


def segments(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Key, start, stop and hash of each run of 50-byte strings with the same anchor.

    Equal strings have equal anchors wherever they stand, so only segments with the same
    anchor can share one. They also share the ``SIDE`` bytes before or behind the anchor. The
    key holds hashes of the anchor and of both sides; a side that the segment doesn't have is 0,
    and both are 0 if the anchor stands in the segment more than once.
    """
    if len(data) < LENGTH:
        none = np.empty(0, np.int64)
        return none, none, none, none
    sums = prefix_sums(data)
    at = np.arange(len(data) - ANCHOR + 1)
    # The last six bits tell where an anchor stands; turned round, they find the other end of a tie.
    hashes = span_hashes(sums, at, at + ANCHOR) & ~np.uint64(63)
    place = (at & 63).astype(np.uint64)
    least = _least_inside(hashes | place)
    tied = (least ^ np.uint64(63)) != _least_inside(hashes | (place ^ np.uint64(63)))
    anchor = least >> np.uint64(6)
    starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    ends = np.concatenate([starts[1:], [len(least)]])
    stops = ends + LENGTH - 1
    once = (ends - starts <= INSIDE) & (least[starts] == least[ends - 1]) & ~np.logical_or.reduceat(tied, starts)
    found = starts + (((least[starts] & np.uint64(63)).astype(np.int64) - starts) & 63)
    key = mix(anchor[starts]) >> np.uint64(2 * SIDE_BITS)
    for first, last in ((found - SIDE, found), (found + ANCHOR, found + ANCHOR + SIDE)):
        inside = np.flatnonzero(once & (first >= starts) & (last <= stops))
        side = np.zeros(len(starts), np.uint64)
        side[inside] = span_hashes(sums, first[inside], last[inside]) % np.uint64(2**SIDE_BITS - 1) + np.uint64(1)
        key = key << np.uint64(SIDE_BITS) | side
    return key.view(np.int64), starts, stops, span_hashes(sums, starts, stops).view(np.int64)


def segment_table(docs: DataFrame) -> DataFrame:
    """The segments of every document: key, digest, doc_id, start and size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                found = [segments(np.frombuffer(x, np.uint8)) for x in part.column("text").cast(pa.binary()).to_pylist()]
                key, start, stop, digest = (np.concatenate(x) for x in zip(*found, strict=True))
                row = pa.array(np.repeat(np.arange(part.num_rows), [len(x[0]) for x in found]))
                columns = [key, digest, part.column("doc_id").take(row), start.astype(np.int32), (stop - start).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["key", "digest", "doc_id", "start", "size"])

    rows = docs.where("text is not null and doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "key long, digest long, doc_id long, start int, size int")


def _in_several(groups: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """For each row, whether its group has rows of several documents."""
    order = np.argsort(groups)
    groups, docs = groups[order], docs[order]
    new = np.concatenate([[True], groups[1:] != groups[:-1]])
    at = np.flatnonzero(new)
    found = np.empty(len(order), bool)
    found[order] = (np.minimum.reduceat(docs, at) != np.maximum.reduceat(docs, at))[np.cumsum(new) - 1]
    return found


def may_share(key: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which segments may share a string with a different document's, by anchor and sides."""
    if not len(key):
        return np.empty(0, bool)
    side = 2**SIDE_BITS - 1
    before, behind, anchor = key >> SIDE_BITS & side, key & side, key >> 2 * SIDE_BITS
    found = (before > 0) & _in_several(key >> SIDE_BITS, docs)
    found |= (behind > 0) & _in_several(anchor << SIDE_BITS | behind, docs)
    # Where an anchor repeats within a segment, its sides say nothing about the others.
    repeated = anchor[(before == 0) & (behind == 0)]
    return found | np.isin(anchor, repeated) if len(repeated) else found


def shared_segments(table: DataFrame) -> DataFrame:
    """Segments that may have a string of another document; ``first`` is whether no earlier
    document has the same segment."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, schema)
        if not rows.num_rows:
            return
        key, digest, doc = (rows.column(c).to_numpy() for c in ("key", "digest", "doc_id"))
        anchor = key >> 2 * SIDE_BITS
        # Segments whose anchor no other document has are most of them.
        several = np.flatnonzero(_in_several(anchor, doc))
        order = several[np.lexsort((doc[several], digest[several], anchor[several]))]
        if not len(order):
            return
        key, anchor, digest, doc = key[order], anchor[order], digest[order], doc[order]
        new = np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (digest[1:] != digest[:-1])])
        first = doc == doc[np.flatnonzero(new)][np.cumsum(new) - 1]
        useful = ~first
        useful[first] = may_share(key[first], doc[first])
        kept = rows.take(pa.array(order[useful])).select(["digest", "doc_id", "start", "size"])
        kept = kept.add_column(0, "anchor", pa.array(anchor[useful])).append_column("first", pa.array(first[useful]))
        yield from kept.to_batches(max_chunksize=100_000)

    schema = pa.schema([("key", pa.int64()), ("digest", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()), ("size", pa.int32())])
    dealt = table.repartition(F.shiftright("key", 2 * SIDE_BITS))
    return dealt.mapInArrow(run, "anchor long, digest long, doc_id long, start int, size int, first boolean")


def string_hashes(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every string of ``length`` bytes within a text: the text's index, the start there and the hash."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(x) for x in texts])
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)
    at = np.flatnonzero(np.arange(len(data)) + length <= ends[owner])
    return owner[at], at - (ends - sizes)[owner[at]], span_hashes(prefix_sums(data), at, at + length)


def shared_runs(texts: list[bytes], docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of 50-byte strings that a text of another document has, by hash: text's index, start and stop."""
    owner, at, hashes = string_hashes(texts, LENGTH)
    found = np.flatnonzero(_in_several(hashes, docs[owner]))
    owner, at = owner[found], at[found]
    breaks = np.flatnonzero((owner[1:] != owner[:-1]) | (at[1:] != at[:-1] + 1)) + 1
    first = np.concatenate([[0], breaks])[: len(found)]
    last = np.concatenate([breaks - 1, [len(found) - 1]])[: len(found)]
    return owner[first], at[first], at[last] + LENGTH


def covered_starts(texts: list[bytes], docs: np.ndarray) -> list[np.ndarray]:
    """For each text, the starts of its 50-byte strings that a text of a smaller document has.

    Sorting all suffixes puts equal strings next to each other; the least document of each
    such group has the first.
    """
    joined = b"\0".join(texts)
    data = np.frombuffer(joined, np.uint8)
    sizes = np.array([len(x) for x in texts])
    begins = np.concatenate([[0], np.cumsum(sizes[:-1] + 1)])
    owner = np.repeat(np.arange(len(texts)), sizes + 1)[: len(data)]
    whole = np.arange(len(data)) + LENGTH <= (begins + sizes)[owner]
    order = np.array(suffix_array(joined), np.int64)
    order = order[whole[order]]
    if not len(order):
        return [np.empty(0, np.int64)] * len(texts)
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
    new = np.ones(len(order), bool)
    for i in range(1, len(order), 100_000):
        some = order[i - 1 : i + 100_000]
        new[i : i + 100_000] = (strings[some[1:]] != strings[some[:-1]]).any(axis=1)
    doc = docs[owner[order]]
    least = np.minimum.reduceat(doc, np.flatnonzero(new))[np.cumsum(new) - 1]
    found = np.sort(order[doc > least])
    return [x - begin for x, begin in zip(np.split(found, np.searchsorted(found, begins[1:])), begins, strict=True)]


def covered_spans(groups: Iterable[dict[bytes, int]]) -> dict[bytes, list[tuple[int, int]]]:
    """Start and size of the parts of each text that another text of its group, with a smaller document, has."""
    spans: dict[bytes, list[tuple[int, int]]] = {}
    some: dict[bytes, int] = {}
    size = 0

    def sort() -> None:
        for text, found in zip(some, covered_starts(list(some), np.array(list(some.values()))), strict=True):
            runs = np.split(found, np.flatnonzero(np.diff(found) != 1) + 1) if len(found) else []
            spans[text] = [(int(run[0]), len(run) + LENGTH - 1) for run in runs]

    for group in groups:
        some |= group
        size += sum(map(len, group))
        if size > SORTED:
            sort()
            some, size = {}, 0
    if some:
        sort()
    return spans


def compare_segments(variants: DataFrame) -> DataFrame:
    """Spans (doc_id, start, size) of ``variants`` (anchor, doc_id, start, part) that earlier ones have."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        rows: list[tuple] = []
        size = 0
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if size > BLOCK and row[0] != rows[-1][0]:
                    yield rows
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        if rows:
            yield rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches):
            anchors, docs, starts, texts = zip(*rows, strict=True)
            runs = zip(*(x.tolist() for x in shared_runs(texts, np.array(docs))), strict=True)
            found = [(anchors[i], docs[i], starts[i] + first, texts[i][first:last]) for i, first, last in runs]
            # Equal runs are sorted once, for the first document that has them; those of later ones are covered.
            least: dict[int, dict[bytes, int]] = {}
            for anchor, doc, _, text in found:
                group = least.setdefault(anchor, {})
                group[text] = min(doc, group.get(text, doc))
            covered = covered_spans(least.values())
            spans = []
            for anchor, doc, start, text in found:
                for at, size in [(0, len(text))] if doc > least[anchor][text] else covered[text]:
                    spans.append((doc, start + at, size))
            if spans:
                columns = (pa.array(x, kind) for x, kind in zip(zip(*spans, strict=True), (pa.int64(), pa.int32(), pa.int32()), strict=True))
                yield pa.RecordBatch.from_arrays(list(columns), ["doc_id", "start", "size"])

    dealt = variants.repartition("anchor").sortWithinPartitions("anchor")
    return dealt.select("anchor", "doc_id", "start", "part").mapInArrow(run, "doc_id long, start int, size int")


def compare_strings(variants: DataFrame) -> DataFrame:
    """The same as ``compare_segments``, for anchors with too many segments for one task.

    Every 50-byte string is a row of its own, and equal ones are aggregated before they are
    shuffled, so no task needs all segments of an anchor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 5000) for i in range(0, batch.num_rows, 5000)):
                owner, at, hashes = string_hashes(part.column("part").to_pylist(), LENGTH)
                rows = part.select(["anchor", "doc_id", "start"]).take(pa.array(owner))
                start = (rows.column("start").to_numpy() + at).astype(np.int32)
                columns = [rows.column("anchor"), pa.array(hashes.view(np.int64)), rows.column("doc_id"), pa.array(start)]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "digest", "doc_id", "start"])

    strings = variants.select("anchor", "doc_id", "start", "part").mapInArrow(run, "anchor long, digest long, doc_id long, start int")
    strings = stored(strings)
    least = strings.groupBy("anchor", "digest").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least != most")
    # Written before the join: Spark can't split a common string's rows in the stage that aggregates them.
    found = strings.join(stored(least), ["anchor", "digest"]).where("doc_id > least")
    return found.select("doc_id", "start", F.lit(LENGTH).alias("size"))


@F.pandas_udf(T.StructType([T.StructField("kept", T.BinaryType()), T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType())]))
def _without(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
    rows = []
    for whole, found in zip(text, spans, strict=True):
        data = (whole or "").encode()
        kept, at, removed, n = [], 0, 0, 0
        for span in [] if found is None else found:
            start, stop = span["start"], span["start"] + span["size"]
            if start > at or not n:
                kept.append(data[at:start])
                at, n = start, n + 1
            removed += max(0, stop - at)
            at = max(at, stop)
        rows.append((b"".join([*kept, data[at:]]), removed, n))
    return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])


def drop_repeated_strings(docs: DataFrame) -> DataFrame:
    """``docs`` with ``kept``, the UTF-8 bytes of ``text`` without strings of earlier documents.

    A byte goes if it lies in a 50-byte string that also starts in a document with a smaller
    doc_id. Adds ``n_removed`` bytes and ``n_spans``, the removed runs. Null and empty texts
    keep no bytes, rows without an id all of theirs. Ids are integers; rows that repeat an id
    must repeat its text and get equal results. Existing columns of these names are replaced.
    """
    # Equal segments need no sorting: all but the first are covered, however many there are.
    shared = stored(shared_segments(segment_table(docs)))
    copies = shared.where("not first").select("doc_id", "start", "size")
    asked = shared.where("first")
    several = asked.groupBy("anchor").agg(F.min("digest").alias("x"), F.max("digest").alias("y"), F.sum("size").alias("bytes")).where("x != y")
    asked = asked.join(several.select("anchor", (F.col("bytes") > BLOCK).alias("large")), "anchor")
    texts = docs.where("text is not null").select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("data"))

    def parts(asked: DataFrame) -> DataFrame:
        found = texts.join(asked.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "size")).alias("s")), "doc_id")
        return found.select("doc_id", "data", F.explode("s").alias("s")).select(
            "s.anchor", "doc_id", "s.start", F.expr("substring(data, s.start + 1, s.size)").alias("part")
        )

    spans = copies.union(compare_segments(parts(asked.where("not large")))).union(compare_strings(parts(asked.where("large"))))
    spans = stored(spans.groupBy(F.col("doc_id").alias("_id")).agg(F.sort_array(F.collect_set(F.struct("start", "size"))).alias("_spans")))
    docs = docs.drop("kept", "n_removed", "n_spans")
    joined = docs.join(spans, docs["doc_id"] == spans["_id"], "left")
    return joined.withColumn("_kept", _without("text", "_spans")).select(*(docs[c] for c in docs.columns), "_kept.*")
