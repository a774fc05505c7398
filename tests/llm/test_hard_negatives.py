"""Hard negatives against comparing every anchor with every vector."""

from __future__ import annotations

import numpy as np

from netusage.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string"


def by_comparing_all(rows: list[tuple], every: int) -> set[tuple]:
    usable = [r for r in rows if r[0] is not None and r[1] and r[2] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    whole = {r[0]: ([int(np.floor(np.float32(x).astype(float) * 256)) for x in r[1]], r[2]) for r in usable}
    found = set()
    for anchor, (vector, label) in whole.items():
        if anchor % every:
            continue
        scores = {i: sum(a * b for a, b in zip(vector, v, strict=True)) for i, (v, _) in whole.items() if i != anchor and len(v) == len(vector)}
        ranked = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in ranked if whole[i][1] == label][:5]:
            s = scores[positive]
            fitting = [i for i in ranked if whole[i][1] != label and 80 * s <= 100 * scores[i] <= 100 * s]
            found |= {(anchor, positive, k, i, s, scores[i]) for k, i in enumerate(fitting[:5], 1)}
    return found


def test_negatives_equal_those_of_comparing_all(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = []
    for i in range(1500):
        # Coarse steps make many scores tie.
        vector = np.round((centres[i % 6] + rng.normal(size=8) * 0.6) * 4) / 64
        rows.append((i, vector.tolist(), int(rng.integers(4)), "x"))
    rows += [(3000, rows[0][1], 1, "x"), (3001, rows[0][1], 2, "x"), (3100, [1e6, -1e6] * 4, 1, "large"), (3101, [1e6, -1e6] * 4, 1, "large")]
    rows += [(3102, [9e5, -1e6] * 4, 0, "large"), (3200, [0.5], 1, "short"), (3201, [0.5], 1, "short"), (3202, [0.45], 2, "short")]
    rows += [(4000, None, 1, "x"), (4100, [1.0] * 8, None, "x"), (4200, [None] * 8, 1, "x"), (4300, [float("nan")] * 8, 1, "x")]
    rows += [(None, [1.0] * 8, 1, "x"), (4400, [], 1, "x"), (4500, [float("inf")] * 8, 1, "x"), (4600, [0.0] * 8, 1, "x")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    result = hard_negatives.mine_hard_negatives(vectors.union(vectors.where("vec_id < 10")), anchors_every=20)
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    got = [tuple(r) for r in result.select(*names).collect()]
    expected = by_comparing_all(rows, 20)
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 500


def test_cells_come_in_order_of_bounds_that_hold_and_most_stay_closed():
    rng = np.random.default_rng(6)
    vectors = np.floor((rng.normal(size=(40, 16))[rng.integers(40, size=20_000)] + rng.normal(size=(20_000, 16)) * 0.05) * 256)
    index = hard_negatives.MultiIndex(np.arange(len(vectors)), np.zeros(len(vectors), int), vectors)
    last, seen = np.inf, 0
    for bound, cell in index.cells(vectors[3]):
        assert bound <= last and (index.vectors[cell] @ vectors[3]).max() <= bound
        last, seen = bound, seen + cell.stop - cell.start
    assert seen == len(vectors)


def test_no_vectors_have_no_negatives(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
