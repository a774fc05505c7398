"""Links between lines that have much in common, against the distances of all pairs."""

import random

import numpy as np
import pytest

from netusage.llm.edit_distance import edit_distance
from netusage.llm.line_duplicates import link_group


def classes(n, links):
    home = list(range(n))
    for i, j in links:
        low, high = sorted((home[i], home[j]))
        home = [low if x == high else x for x in home]
    return home


def edited(rng, line):
    line = list(line)
    for _ in range(rng.randrange(4)):
        at = rng.randrange(len(line) + 1)
        line[at : at + rng.randrange(2)] = rng.choices("abcdefgh", k=rng.randrange(2))
    return "".join(line)


def text(rng, n):
    return "".join(rng.choices("abcdefgh", k=n))


@pytest.mark.parametrize("common", ["beginning", "middle", "all but a number", "nothing"])
def test_links_connect_what_comparing_all_pairs_connects(common):
    rng = random.Random(common)
    shared = text(rng, 60)
    forms = {
        "beginning": lambda: shared + text(rng, rng.choice([1, 3, 8, 40])),
        "middle": lambda: text(rng, 20) + shared + text(rng, rng.choice([2, 30])),
        "all but a number": lambda: f"{shared} {rng.randrange(10**6)} {shared}",
        "nothing": lambda: text(rng, rng.choice([5, 40, 90])),
    }
    lines = [forms[common]() for _ in range(150)]
    lines = list(dict.fromkeys(lines + [edited(rng, x) for x in lines]))
    codes = [np.array([ord(c) for c in x], np.uint32) for x in lines]
    pairs = [(i, j) for i, a in enumerate(codes) for j in range(i) if edit_distance(a, codes[j], 2) is not None]
    links = link_group(codes)
    assert all(edit_distance(codes[i], codes[j], 2) is not None for i, j in links)
    assert classes(len(lines), links) == classes(len(lines), pairs)
