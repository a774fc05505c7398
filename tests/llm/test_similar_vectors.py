"""Near-duplicate embeddings against the cosines of all pairs."""

from __future__ import annotations

import numpy as np

from netusage.llm import similar_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def by_all_pairs(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    """Number of links and least reachable id for each id."""
    ids = [r[0] for r in rows]
    links = {i: set() for i in ids}
    usable = [r for r in rows if r[2] is not None and r[1] and all(x is not None and np.isfinite(x) for x in r[1]) and any(r[1])]
    for label, size in {(r[2], len(r[1])) for r in usable}:
        these = [r for r in usable if (r[2], len(r[1])) == (label, size)]
        x = np.array([r[1] for r in these], np.float32).astype(float)
        x /= np.linalg.norm(x, axis=1)[:, None]
        for i, j in zip(*np.nonzero(x @ x.T >= 0.98), strict=True):
            if i != j:
                links[these[i][0]].add(these[j][0])
    least = {}
    for start in sorted(ids):
        todo = [start]
        while todo:
            here = todo.pop()
            if here not in least:
                least[here] = start
                todo += links[here]
    return {i: (len(links[i]), least[i]) for i in ids}


def made_up_rows() -> list[tuple]:
    rng = np.random.default_rng(11)
    rows = []

    def add(vectors, label):
        for vector in vectors:
            rows.append((len(rows), vector if vector is None else list(map(float, vector)), label, "x"))

    for size, noise in ((400, 0.04), (300, 0.07), (40, 0.1), (5, 0.12), (2, 0.14)):
        centre = rng.normal(size=64)
        add(centre + rng.normal(size=(size, 64)) * noise * np.linalg.norm(centre) / 8, 1)
    add(rng.normal(size=(300, 64)), 1)
    add(np.repeat(rng.normal(size=(1, 64)), 30, axis=0), 2)
    add(np.array([r[1] for r in rows[:20]]), 2)
    add(rng.normal(size=(6, 3)), 2)
    add(np.ones((3, 1)) * [[1], [5], [-1]], 2)
    add([None, [], [0.0] * 64, [float("nan")] * 64, [float("inf")] * 64] * 2, 1)
    add([rows[0][1]] * 3, None)
    return [*rows, (len(rows), [None] * 64, 1, "x"), (len(rows) + 1, [None] * 64, 1, "x")]


def test_links_and_classes_equal_those_of_all_pairs(spark):
    rows = made_up_rows()
    vectors = spark.createDataFrame(rows, SCHEMA)
    expected = by_all_pairs(rows)
    # Small blocks make most buckets of the clusters crowded.
    for block in (2000, 50):
        result = similar_vectors.similar_vector_classes(vectors, block=block).collect()
        assert len(result) == len(rows)
        assert {r.vec_id: (r.n_links, r.component_id) for r in result} == expected
        assert all(r.kept == (r.vec_id == r.component_id) for r in result)


def test_rows_without_ids_and_repeated_rows(spark):
    rows = [(4, [1.0, 0.0], 1, "x"), (4, [1.0, 0.0], 1, "x"), (None, [2.0, 0.0], 1, "x"), (None, [0.0, 1.0], 1, "x")]
    result = similar_vectors.similar_vector_classes(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(str, map(tuple, result))) == ["(4, 2, 4, True)", "(4, 2, 4, True)", "(None, 0, None, True)", "(None, 2, 4, False)"]


def test_no_vectors_have_no_classes(spark):
    assert similar_vectors.similar_vector_classes(spark.createDataFrame([], SCHEMA)).count() == 0
