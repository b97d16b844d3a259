"""Hard negatives against brute force over made-up vectors."""

from __future__ import annotations

import numpy as np

from shoplens.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def brute_force(rows):
    """The expected result, straight from the definition."""
    points = {}
    for vec_id, vector, label, _ in sorted(rows, key=lambda x: (x[0] is None, x[0] or 0)):
        if vec_id is not None and label is not None and vector and all(x is not None and np.isfinite(x) for x in vector):
            points[vec_id] = (label, np.floor(np.float32(vector).astype(float) * 256).astype(int))
    found = set()
    for anchor, (label, vector) in points.items():
        if anchor % 100:
            continue
        scores = sorted((-int(vector @ v), i, other) for i, (other, v) in points.items() if i != anchor)
        for positive_score, positive, _ in [x for x in scores if x[2] == label][:5]:
            hard = [x for x in scores if x[2] != label and 80 * -positive_score <= 100 * -x[0] <= 100 * -positive_score][:5]
            found |= {(anchor, positive, k, i, -positive_score, -s) for k, (s, i, _) in enumerate(hard, 1)}
    return found


def rows_of(n, dims, seed, labels=4):
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(n, dims))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return [(i, vectors[i].astype(np.float32).tolist(), int(rng.integers(labels)), "x") for i in range(n)]


def test_equals_brute_force_with_copies_and_odd_rows(spark):
    rows = rows_of(5000, 6, 1)
    # A third of all vectors are copies of one, under every label.
    rows = [(i, rows[9][1], label, x) if i % 3 == 0 else (i, v, label, x) for i, v, label, x in rows]
    rows += [(None, [1.0] * 6, 1, "x"), (10_000, None, 1, "x"), (10_100, [1.0] * 6, None, "x"), (10_200, [float("nan")] * 6, 1, "x"),
             (10_300, [float("inf"), *[0.0] * 5], 2, "x"), (10_400, [], 2, "x"), (10_500, [None, *[0.5] * 5], 2, "x"), (10_600, [0.5] * 6, 77, "x"), rows[400]]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA))
    got = [tuple(x) for x in found.collect()]
    expected = brute_force(rows)
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 500


def test_no_vectors(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([(100, [1.0], 1, "x")], SCHEMA)).count() == 0
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([(101, [1.0], 1, "x"), (102, [1.0], 2, "x")], SCHEMA)).count() == 0


def test_blocks_without_anchors(spark):
    rows = [(i if i % 100 else i + 1, vector, label, x) for i, vector, label, x in rows_of(300, 3, 5)] + rows_of(1, 3, 6)
    assert {tuple(x) for x in hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA)).collect()} == brute_force(rows)


def test_curve_visits_each_cell_once_in_steps_of_one():
    for dims, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * dims), -1).reshape(-1, dims)
        keys = hard_negatives.hilbert_keys(cells, bits)
        order = np.lexsort(keys.T[::-1])
        assert len(np.unique(keys, axis=0)) == len(cells)
        assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()


def test_bounds_hold_for_every_point():
    rng = np.random.default_rng(3)
    points, anchors = rng.integers(-9, 9, (50, 5)), rng.integers(-9, 9, (20, 5))
    least, most = hard_negatives.bounds(anchors, points.min(0)[None], points.max(0)[None])
    scores = anchors @ points.T
    assert (least[:, 0] <= scores.min(1)).all() and (most[:, 0] >= scores.max(1)).all()
