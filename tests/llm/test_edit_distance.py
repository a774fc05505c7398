"""Banded edit distances against the plain dynamic programme."""

import random

import numpy as np

from netusage.llm.edit_distance import edit_distance, edit_distances


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_random_pairs_match_the_plain_distance():
    rng = random.Random(5)
    for _ in range(3000):
        a = [rng.randrange(rng.choice([2, 4, 30])) for _ in range(rng.randrange(40))]
        b = list(a)
        for _ in range(rng.randrange(12)):
            at = rng.randrange(len(b) + 1)
            b[at : at + rng.randrange(2)] = [rng.randrange(30)] * rng.randrange(2)
        if rng.random() < 0.2:
            b = [rng.randrange(4) for _ in range(rng.randrange(40))]
        want, most = plain_distance(a, b), rng.randrange(14)
        got = edit_distance(np.array(a, np.uint64), np.array(b, np.uint64), most)
        assert got == (want if want <= most else None), (a, b, most)


def test_long_sequences_widen_the_band():
    a = np.arange(3000, dtype=np.uint64)
    b = np.concatenate([a[:100], a[150:2000], a[:70], a[2000:]])
    assert edit_distance(a, b, 600) == 120
    assert edit_distance(a, b, 119) is None
    assert edit_distance(a, a[::-1].copy(), 600) is None


def test_many_distances_at_once_match_single_ones():
    rng = random.Random(8)
    for _ in range(200):
        a = [rng.randrange(6) for _ in range(rng.randrange(1, 40))]
        others = [np.array([rng.choice([x, x, x, 7]) for x in a if rng.random() < 0.9] + [1] * rng.randrange(4), np.uint64) for _ in range(9)]
        most = rng.randrange(14)
        got = edit_distances(np.array(a, np.uint64), others, most)
        assert got.tolist() == [min(plain_distance(a, x.tolist()), most + 1) for x in others]
