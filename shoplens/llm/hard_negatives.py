"""Hard negatives for contrastive training: vectors of another label that score almost like a positive.

Vectors are sorted along a Hilbert curve within their label and cut into blocks, each stored as one Parquet
row with its zone map: the least and greatest value of every dimension. Interval arithmetic over a zone map
bounds the scores that an anchor can reach in a block, so each anchor reads only the blocks that can hold one
of its best positives, and then only those that can hold a score in one of its windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

BLOCK = 2048
# Zone maps, and anchors, that one row carries when they are held against each other.
SHELF = 256
GROUP = 512
# Bits of the curve for each dimension.
BITS = 2
BLOCKS = ("block string, first_label long, last_label long, low array<double>, high array<double>, "
          "vec_ids array<long>, labels array<long>, vectors binary")
ANCHORS = "anchor_id long, label long, vector array<double>, least array<double>, most array<double>"
GROUPS = "anchor_ids array<long>, anchor_labels array<long>, anchors binary, least binary, most binary"
FOUND = "anchor_id long, window int, found_id long, score long"


def hilbert_keys(levels: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of points with ``bits``-bit coordinates, as rows of bits.

    The curve visits every cell once and each step goes to a neighbouring one. Bits are read from the highest of
    every dimension to the lowest: each level's corner is undone by exchanging or inverting the lower bits, and
    a Gray code orders the corners.
    """
    x = levels.astype(np.int64).T.copy()
    for bit in (1 << k for k in range(bits - 1, 0, -1)):
        below = bit - 1
        for axis in x:
            here = (axis & bit) > 0
            swap = np.where(here, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(here, below, swap)
            axis ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for bit in (1 << k for k in range(bits - 1, 0, -1)):
        flip ^= np.where(x[-1] & bit, bit - 1, 0)
    x ^= flip
    return np.stack([(x >> k) & 1 for k in range(bits - 1, -1, -1)]).reshape(-1, x.shape[1]).T.astype(np.uint8)


def bounds(vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of each vector with any point of each box."""
    up, down = np.maximum(vectors, 0), np.minimum(vectors, 0)
    return up @ low.T + down @ high.T, up @ high.T + down @ low.T


def prepare(embeddings: DataFrame) -> DataFrame:
    """Rows that take part: ``vec_id``, ``label`` and ``vector``, the floor of 256 times each component.

    Rows without id or label, and vectors that are null, empty or not finite throughout, take no part. Of rows that
    repeat an id the least one counts. Shorter vectors count as filled up with zeros.
    """
    value = F.transform(F.col("embedding"), lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = embeddings.where("vec_id is not null and label is not null and size(embedding) > 0").where(finite)
    rows = rows.select("vec_id", F.struct(F.col("label").cast("long").alias("label"), value.alias("vector")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def build_blocks(rows: DataFrame, dims: int) -> DataFrame:
    """``rows`` in blocks along the curve, with their zone maps."""

    @F.pandas_udf("binary")
    def key(vectors: pd.Series) -> pd.Series:
        # Unit vectors of many dimensions have most components within this reach of zero.
        reach = 256 / np.sqrt(dims)
        points = np.zeros((len(vectors), dims))
        for i, vector in enumerate(vectors):
            points[i, : len(vector)] = vector
        levels = np.clip((points / reach + 1) * 2 ** (BITS - 1), 0, 2**BITS - 1)
        return pd.Series([x.tobytes() for x in np.packbits(hilbert_keys(levels), axis=1)])

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        task, n, waiting = TaskContext.get().partitionId(), 0, []

        def block(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("vec_id")
            points = np.zeros((len(rows), dims))
            for i, vector in enumerate(rows["vector"]):
                points[i, : len(vector)] = vector
            labels = rows["label"].to_numpy()
            return pd.DataFrame([[f"{task}-{n}", labels.min(), labels.max(), points.min(0), points.max(0), rows["vec_id"].to_numpy(), labels, points.tobytes()]])

        for frame in frames:
            while len(frame):
                room = BLOCK - sum(map(len, waiting))
                waiting.append(frame[:room])
                frame = frame[room:]
                if sum(map(len, waiting)) == BLOCK:
                    yield block(pd.concat(waiting))
                    n, waiting = n + 1, []
        if waiting:
            yield block(pd.concat(waiting))

    ordered = rows.withColumn("curve", key("vector")).repartitionByRange("label", "curve", "vec_id").sortWithinPartitions("label", "curve", "vec_id")
    return ordered.select("vec_id", "label", "vector").mapInPandas(cut, BLOCKS)


def _table(data: bytes, rows: int) -> np.ndarray:
    return np.frombuffer(data).reshape(rows, -1)


def anchors_of(blocks: DataFrame, every: int, n: int) -> DataFrame:
    """The anchors, rows whose id is divisible by ``every``, each with one window: from the score of its ``n``-th
    best positive within its own block, which any better one must reach, upwards."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                points, ids, labels = _table(row.vectors, len(row.vec_ids)), row.vec_ids, row.labels
                at = np.flatnonzero(ids % every == 0)
                if not len(at):
                    continue
                other = (labels[at, None] == labels) & (at[:, None] != np.arange(len(ids)))
                scores = np.sort(np.where(other, points[at] @ points.T, -np.inf), axis=1)
                least = scores[:, -n] if len(ids) >= n else np.full(len(at), -np.inf)
                yield pd.DataFrame({"anchor_id": ids[at], "label": labels[at], "vector": list(points[at]),
                                    "least": list(least[:, None]), "most": [[np.inf]] * len(at)})

    return blocks.select("vec_ids", "labels", "vectors").mapInPandas(find, ANCHORS)


def best_in_windows(scores: np.ndarray, ids: np.ndarray, least: np.ndarray, most: np.ndarray, n: int) -> tuple[np.ndarray, ...]:
    """Row, column and window of the ``n`` best scores of each row that lie in each of its windows.

    Higher scores come first, then smaller ids; scores of minus infinity never count.
    """
    rows, columns = np.nonzero((scores >= least.min(1, keepdims=True)) & (scores > -np.inf))
    found = scores[rows, columns]
    order = np.lexsort((ids[columns], -found, rows))
    rows, columns, found = rows[order], columns[order], found[order]
    picked = []
    for window in range(least.shape[1]):
        inside = np.flatnonzero((found >= least[rows, window]) & (found <= most[rows, window]))
        rank = np.arange(len(inside)) - np.searchsorted(rows[inside], rows[inside])
        inside = inside[rank < n]
        picked.append((rows[inside], columns[inside], np.full(len(inside), window)))
    return tuple(map(np.concatenate, zip(*picked)))


def search(anchors: DataFrame, blocks: DataFrame, same_label: bool, n: int) -> DataFrame:
    """The ``n`` best rows in each window of each anchor, among those of its label or of all others.

    Anchors travel in groups and zone maps in shelves. Each group is held against each shelf; blocks are then
    joined to the anchors that need them, and give their ``n`` best rows for each window.
    """

    def group(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in (frame[i : i + GROUP] for i in range(0, len(frame), GROUP)):
                tables = [np.stack(part[name]).tobytes() for name in ("vector", "least", "most")]
                yield pd.DataFrame([[part["anchor_id"].to_numpy(), part["label"].to_numpy(), *tables]])

    def shelve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in (frame[i : i + SHELF] for i in range(0, len(frame), SHELF)):
                labels = [part[name].to_numpy() for name in ("first_label", "last_label")]
                yield pd.DataFrame([[part["block"].to_numpy(), *labels, *(np.stack(part[name]).tobytes() for name in ("low", "high"))]])

    def reach(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                size, labels = len(row.anchor_ids), row.anchor_labels[:, None]
                points, least, most = (_table(x, size) for x in (row.anchors, row.least, row.most))
                lowest, highest = bounds(points, _table(row.low, len(row.blocks)), _table(row.high, len(row.blocks)))
                inside = (row.first_labels <= labels) & (labels <= row.last_labels)
                alone = inside & (row.first_labels == row.last_labels)
                meets = (highest[:, :, None] >= least[:, None]) & (lowest[:, :, None] <= most[:, None])
                needed = meets.any(2) & (inside if same_label else ~alone)
                wanted = [[row.blocks[i], row.anchor_ids[at], row.anchor_labels[at], *(x[at].tobytes() for x in (points, least, most))]
                          for i, at in enumerate(needed.T) if at.any()]
                if wanted:
                    yield pd.DataFrame(wanted)

    def pick(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                points, least, most = (_table(x, len(row.anchor_ids)) for x in (row.anchors, row.least, row.most))
                fits = (row.anchor_labels[:, None] == row.labels) == same_label
                fits &= row.anchor_ids[:, None] != row.vec_ids
                scores = np.where(fits, points @ _table(row.vectors, len(row.vec_ids)).T, -np.inf)
                rows, columns, window = best_in_windows(scores, row.vec_ids, least, most, n)
                yield pd.DataFrame({"anchor_id": row.anchor_ids[rows], "window": window, "found_id": row.vec_ids[columns],
                                    "score": scores[rows, columns].astype(np.int64)})

    groups = anchors.mapInPandas(group, GROUPS)
    shelves = blocks.select("block", "first_label", "last_label", "low", "high").mapInPandas(
        shelve, "blocks array<string>, first_labels array<long>, last_labels array<long>, low binary, high binary")
    needed = groups.crossJoin(shelves).mapInPandas(reach, f"block string, {GROUPS}")
    found = needed.join(blocks.select("block", "vec_ids", "labels", "vectors"), "block").mapInPandas(pick, FOUND)
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_hard_negatives(embeddings: DataFrame, every: int = 100, n: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its ``n`` best positives, the ``n`` best rows of other labels in the positive's window.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``; other columns are ignored. A score is the inner product of
    the floors of 256 times the components, exact below 2**53. Anchors are the rows whose id is divisible by ``every``,
    positives the best other rows of the same label, and a window reaches from ``least_percent`` of the positive's score
    up to that score. Equal scores are ranked by the smaller id. Anchors without a positive, and positives with an empty
    window or a negative score, have no rows. See :func:`prepare` for rows that take no part.
    """
    rows = prepare(embeddings)
    dims = embeddings.agg(F.max(F.size("embedding"))).first()[0] or 1
    blocks = stored(build_blocks(rows, max(1, dims)))
    anchors = stored(anchors_of(blocks, every, n))
    positives = stored(search(anchors, blocks, True, n))

    lowest = F.ceil(F.col("score") * least_percent / 100).cast("double")
    window = F.struct("rank", lowest.alias("least"), F.col("score").cast("double").alias("most"))
    windows = positives.groupBy("anchor_id").agg(F.array_sort(F.collect_list(window)).alias("windows"))  # n each
    least, most = (F.array(*[F.coalesce(F.get("windows", F.lit(i))[name], F.lit(none)) for i in range(n)])
                   for name, none in (("least", float("inf")), ("most", float("-inf"))))
    seekers = anchors.join(windows, "anchor_id").select("anchor_id", "label", "vector", least.alias("least"), most.alias("most"))
    negatives = search(stored(seekers), blocks, False, n)

    of = positives.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return negatives.join(of, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
