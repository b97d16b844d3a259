"""Groups of near-duplicate documents by the Jaccard similarity of their five-word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.hashing import BYTE_VALUES, mix, prefix_sums, span_hashes
from shoplens.llm.storage import settle, stored

SHINGLE = 5
# Two documents link if the shared shingles are this many percent of all of theirs.
PERCENT = 75
# Candidates agree on all hash minima of a band. At 75 % similarity, two documents share none
# of the bands with a chance of 3 in 10**10; at more, with less.
BANDS, MINIMA = 40, 3
# Coordinates of the points that bound the overlap of two documents.
GROUPS = 128
# Documents of a band outside its main component that are compared with all others at once.
PROBES = 50
# Turns in which those documents first meet one random member of each main component only.
MEETINGS = 1
# Bits of the bitmap of ids that have candidates: 8 MB at most, whatever the number of documents.
ID_BITS = 2**26

SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[ord("A") : ord("Z") + 1] = BYTE_VALUES[ord("a") : ord("z") + 1]


def shingle_set(text: bytes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles; one for the whole of a shorter text."""
    data = np.frombuffer(text, np.uint8)
    edges = np.diff(np.concatenate([[True], SPACE[data], [True]]).astype(np.int8))
    starts, stops = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    size = min(SHINGLE, len(starts))
    if not size:
        return np.empty(0, np.uint64)
    words = span_hashes(prefix_sums(data, LOWER_VALUES), starts, stops)
    found = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        found = mix(found + words[i : i + len(found)])
    return np.unique(found)


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key for each band of hash minima; none for an empty set."""
    if not len(shingles):
        return np.empty(0, np.int64)
    random = np.random.default_rng(MINIMA).integers(0, 2**63, (2, BANDS * MINIMA), dtype=np.uint64)
    factors, shifts = random[0] * np.uint64(2) + np.uint64(1), random[1]
    least = np.full(BANDS * MINIMA, 2**64 - 1, np.uint64)
    for i in range(0, len(shingles), 2048):
        np.minimum(least, (shingles[i : i + 2048, None] * factors + shifts).min(axis=0), out=least)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, MINIMA).T:
        keys = mix(keys + column)
    return keys.view(np.int64)


def _lists(values: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(values), kind))


def _each_text(docs: DataFrame, extra: str, make) -> DataFrame:
    """``make`` gets the shingle sets of some hundred texts and returns the ``extra`` columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                sets = [shingle_set(text or b"") for text in part.column("text").cast(pa.binary()).to_pylist()]
                columns = {"doc_id": part.column("doc_id"), "n": pa.array([len(x) for x in sets], pa.int64()), **make(sets)}
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n long, {extra}")


def _signatures(sets: list[np.ndarray]) -> dict[str, pa.Array]:
    totals = [x.sum(dtype=np.uint64) for x in sets], [np.bitwise_xor.reduce(x) if len(x) else np.uint64(0) for x in sets]
    a, b = (pa.array(np.array(x, np.uint64).view(np.int64)) for x in totals)
    keys = _lists([band_keys(x) for x in sets], pa.int64())
    return {"a": a, "b": b, "keys": keys}


def _points(sets: list[np.ndarray]) -> dict[str, pa.Array]:
    counts = [np.bincount((x % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS).astype(np.int32) for x in sets]
    return {"counts": _lists(counts, pa.int32()), "shingles": _lists([x.view(np.int64) for x in sets], pa.int64())}


def _enough(shared: Column) -> Column:
    return 100 * shared >= PERCENT * (F.col("n") + F.col("other_n") - shared)


def _overlap_bound(counts: Column, other: Column) -> Column:
    """Two sets have at most the smaller count of each group in common."""
    return F.aggregate(F.zip_with(counts, other, lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)


def linked_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough.

    Only pairs that the bound of their counts leaves are compared shingle by shingle.
    """

    def both(pairs: DataFrame, column: str) -> DataFrame:
        one = sets.select(F.col("doc_id").alias("a"), "n", column)
        other = sets.select(F.col("doc_id").alias("b"), F.col("n").alias("other_n"), F.col(column).alias("other"))
        return pairs.join(one, "a").join(other, "b")

    likely = both(pairs, "counts").where(_enough(_overlap_bound(F.col("counts"), F.col("other")))).select("a", "b").distinct()
    return both(likely, "shingles").where(_enough(F.size(F.array_intersect("shingles", "other")))).select("a", "b").distinct()


def join_components(labels: DataFrame, links: DataFrame) -> DataFrame:
    """``labels`` (doc_id, component) after merging the components that ``links`` (a, b) join.

    In each turn every component moves to its smallest neighbour, and on to that one's.
    """
    while True:
        a = labels.select(F.col("doc_id").alias("a"), F.col("component").alias("x"))
        b = labels.select(F.col("doc_id").alias("b"), F.col("component").alias("y"))
        across = stored(links.join(a, "a").join(b, "b").where("x != y").select("x", "y").distinct())
        if across.isEmpty():
            return labels
        both = across.union(across.select("y", "x"))
        moves = stored(both.groupBy("x").agg(F.min("y").alias("to")).where(F.col("to") < F.col("x")))
        onward = moves.select(F.col("x").alias("to"), F.col("to").alias("onward"))
        moves = moves.join(onward, "to", "left").select(F.col("x").alias("component"), F.coalesce("onward", "to").alias("to"))
        moved = labels.join(moves, "component", "left")
        labels = stored(moved.select("doc_id", F.coalesce("to", "component").alias("component")))


def overlap_limits(members: DataFrame, sets: DataFrame) -> DataFrame:
    """For each of the ``members``, ``least_n`` and the most shingles it can share with others of them.

    Shingles that no other member has can't be shared. Ids with several texts have the size of
    the smallest one, and all shingles of the largest count as shared.
    """
    inside = sets.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    holders = inside.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
    alone = holders.where("holders = 1").groupBy("doc_id").agg(F.count("*").alias("alone"))
    sizes = inside.groupBy("doc_id").agg(F.min("n").alias("least_n"), F.max("n").alias("most_n"), F.count("*").alias("texts"))
    own = F.when(F.col("texts") == 1, F.coalesce("alone", F.lit(0))).otherwise(0)
    return stored(sizes.join(alone, "doc_id", "left").select("doc_id", "least_n", (F.col("most_n") - own).alias("sharable")))


def can_link(sharable: Column, n: Column, other_n: Column) -> Column:
    """Whether ``sharable`` common shingles would do for two documents of these sizes."""
    return (100 + PERCENT) * sharable >= PERCENT * (n + other_n)


def mixed_bands(bands: DataFrame, labels: DataFrame, turn: int) -> DataFrame:
    """The rows of bands over several components, with their component and the band's ``main``
    one, a random member of that (``lead``) and the number of documents outside it (``rest``)."""
    placed = bands.join(labels, "doc_id")
    lead = F.max_by("doc_id", F.xxhash64("doc_id", F.lit(turn))).alias("lead")
    parts = placed.groupBy("key", "component").agg(F.count("*").alias("size"), lead)
    main = F.max_by(F.struct("component", "lead"), "size").alias("main")
    mains = parts.groupBy("key").agg(main, (F.sum("size") - F.max("size")).alias("rest")).where("rest > 0")
    mains = mains.select("key", F.col("main.component").alias("main"), "main.lead", "rest")
    return stored(placed.join(mains, "key"))


def link_bands(bands: DataFrame, sets: DataFrame) -> DataFrame:
    """Components (doc_id, component) of the documents in ``bands`` (key, doc_id).

    First every document is compared with the smallest one that shares a band, which joins
    most copies, and then a few times with a random member of each band's main component.
    After that only bands over several components matter: there, the documents outside the
    main component are compared with all that are not in their own. So a large group of
    copies never yields all of its pairs. Documents leave a band before that if too few of
    their shingles occur in any other document there: those that share a passage only, or
    that were edited too much. Bands with many documents left are compared in growing turns.
    """

    def merge(labels: DataFrame, a: Column, b: Column, met: DataFrame) -> DataFrame:
        pairs = met.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
        return settle(lambda: join_components(labels, stored(linked_pairs(pairs, sets))))

    leaders = bands.groupBy("key").agg(F.min("doc_id").alias("lead"))
    first = bands.join(leaders, "key").groupBy("doc_id").agg(F.min("lead").alias("lead")).where("doc_id != lead")
    labels = sets.select("doc_id", F.col("doc_id").alias("component")).distinct()
    labels = merge(labels, F.col("doc_id"), F.col("lead"), first)
    bands = mixed_bands(bands, labels, 0).select("key", "doc_id")
    bands = bands.join(overlap_limits(bands, sets), "doc_id")
    smallest = bands.groupBy("key").agg(F.min("least_n").alias("smallest"))
    likely = can_link(F.col("sharable"), F.col("least_n"), F.col("smallest"))
    bands = stored(bands.join(smallest, "key").where(likely).drop("smallest"))
    for turn in range(MEETINGS):
        outside = mixed_bands(bands, labels, turn).where("component != main")
        labels = merge(labels, F.col("doc_id"), F.col("lead"), outside)
    probes = PROBES
    while True:
        mixed = mixed_bands(bands, labels, probes)
        if mixed.isEmpty():
            return labels
        chosen = F.pmod(F.xxhash64("doc_id", F.lit(probes)), "rest") < probes
        probed = (F.col("component") != F.col("main")) & ((F.col("rest") <= probes) | chosen)
        keys = mixed.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))
        points = sets.select("doc_id", "n", "counts").join(keys, "doc_id")
        one = mixed.where(probed).join(points, "doc_id").alias("l")
        other = mixed.join(points.withColumnRenamed("n", "other_n"), "doc_id").alias("r")
        # Each pair meets in its first common band only, and the cheapest condition comes first.
        likely = can_link(F.least("l.sharable", "r.sharable"), F.col("l.least_n"), F.col("r.least_n"))
        likely = likely & (F.col("l.key") == F.array_min(F.array_intersect("l.keys", "r.keys")))
        likely = likely & _enough(_overlap_bound(F.col("l.counts"), F.col("r.counts")))
        met = one.join(other, (F.col("l.key") == F.col("r.key")) & (F.col("l.component") != F.col("r.component")) & likely)
        labels = merge(labels, F.col("l.doc_id"), F.col("r.doc_id"), met)
        bands = mixed.where((F.col("rest") > probes) & ~probed).select(bands.columns)
        probes *= 4


def with_ids(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is among the ``members``.

    Most documents have no candidate. A bitmap of hashed ids drops nearly all of them where they
    are read, so the exact join behind it shuffles few other texts. With far more members than
    ``ID_BITS`` the bitmap drops less, and the result is the same.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(ID_BITS))
    position = F.bitmap_bit_position(bit)
    held = members.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(position).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (position / 8).cast("int") + 1, 1)), 16, 10).cast("long")
    likely = (F.bitmap_bucket_number(bit) == F.col("bucket")) & (F.getbit(byte, (position % 8).cast("int")) == 1)
    return docs.join(F.broadcast(stored(held)), likely, "left_semi").join(members, "doc_id", "left_semi")


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Words are runs without ASCII white space, with A-Z in lower case. ``component_id`` is the
    smallest doc_id that links reach. Texts without words have no shingles and no links. Rows
    with the same id are one document, which links by any of its texts; a row without an id
    has no component. Very long texts are read whole. Other columns of ``docs`` are ignored.
    """
    return settle(_group, docs)


def _group(docs: DataFrame) -> DataFrame:
    texts = stored(_each_text(docs, "a long, b long, keys array<long>", _signatures))
    # Equal sets are one document from here on, under the smallest id.
    usable = texts.where("n > 0 and doc_id is not null")
    groups = stored(usable.groupBy("n", "a", "b").agg(F.min("doc_id").alias("least"), F.first("keys").alias("keys")))
    bands = groups.select(F.col("least").alias("doc_id"), F.explode("keys").alias("key"))
    shared = bands.groupBy("key").agg(F.min("doc_id").alias("x"), F.max("doc_id").alias("y")).where("x != y").select("key")
    bands = stored(bands.join(shared, "key").select("key", "doc_id").distinct())
    members = bands.select("doc_id").distinct()
    sets = stored(_each_text(with_ids(docs.select("doc_id", "text"), members), "counts array<int>, shingles array<long>", _points))
    labels = link_bands(bands, sets)
    # Ids that hold several texts join the groups of all of them.
    copies = usable.join(groups.drop("keys"), ["n", "a", "b"]).select(F.col("doc_id").alias("b"), F.col("least").alias("a"))
    ids = usable.select("doc_id").distinct().join(labels, "doc_id", "left").select("doc_id", F.coalesce("component", "doc_id").alias("component"))
    labels = join_components(stored(ids), stored(copies.where("a != b").distinct()))
    found = texts.select("doc_id", F.col("n").alias("n_shingles")).join(labels, "doc_id", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
