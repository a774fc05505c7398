"""Bounded edit distance of two sequences, bit-parallel within a band."""

from __future__ import annotations

import numpy as np


def _differing_middle(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both sequences without what they have in common at their start and end."""
    for _ in range(2):
        n = min(len(a), len(b))
        differs = a[:n] != b[:n]
        same = int(differs.argmax()) if differs.any() else n
        a, b = a[same:][::-1], b[same:][::-1]
    return a, b


def _distance_in_band(a: list, b: list, band: int) -> int | None:
    """The distance if it is at most ``band``, else None.

    Bit t of a column's vectors stands for the cell ``t - band`` rows below the
    diagonal; they hold where the distance rises or falls from one row to the
    next.  One column takes a few operations on integers of 2 * band + 1 bits.
    """
    off = len(a) - len(b)
    if abs(off) > band:
        return None
    width = 2 * band + 1
    full, top, middle = (1 << width) - 1, 1 << (width - 1), 1 << band
    falls, rises = (1 << (band + 1)) - 1, full ^ ((1 << (band + 1)) - 1)
    places: dict = {}  # symbol: its rows in the band, and the column for which they are given
    for row, symbol in enumerate(a[:band]):
        mask, _ = places.get(symbol, (0, 0))
        places[symbol] = mask | 1 << (row + band + 1), 0
    distance = 0
    for column, symbol in enumerate(b, 1):
        entering = column + band - 1
        if entering < len(a):
            mask, at = places.get(a[entering], (0, column))
            places[a[entering]] = mask >> (column - at) | top, column
        mask, at = places.get(symbol, (0, column))
        equal = mask >> (column - at)
        rises, falls = rises >> 1 | top, falls >> 1
        diagonal = (((equal & rises) + rises) ^ rises | equal | falls) & full
        right_up = falls | full ^ (diagonal | rises)
        right_down = diagonal & rises
        distance += not diagonal & middle
        if distance - abs(off) > band:
            return None
        right_up = (right_up << 1 | 1) & full
        rises = (right_down << 1 | full ^ (diagonal | right_up)) & full
        falls = diagonal & right_up
    between = ((1 << abs(off)) - 1) << (band + 1 + min(off, 0))
    step = (rises & between).bit_count() - (falls & between).bit_count()
    distance += step if off > 0 else -step
    return distance if distance <= band else None


def edit_distance(a: np.ndarray, b: np.ndarray, most: int) -> int | None:
    """Insertions, deletions and replacements from ``a`` to ``b``; None if over ``most``.

    The band starts narrow and widens only for pairs that need it, so that
    close pairs, and pairs that differ widely in length, cost little.
    """
    if abs(len(a) - len(b)) > most:
        return None
    a, b = _differing_middle(a, b)
    if not len(a) or not len(b):
        return max(len(a), len(b))
    a, b, band = a.tolist(), b.tolist(), min(most, 8)
    while (found := _distance_in_band(a, b, band)) is None and band < most:
        band = min(most, 4 * band)
    return found


def edit_distances(a: np.ndarray, others: list[np.ndarray], most: int) -> np.ndarray:
    """The distances from ``a`` to many short sequences at once; those over ``most`` are only known to be over it.

    The plain programme within a band, a column of all pairs at a time.  Each cell
    holds its distance less its row in the band, so that a step down costs nothing.
    """
    off = np.array([len(x) for x in others]) - len(a)
    width, far = 2 * most + 1, most + 1
    symbols, codes = np.unique(np.concatenate([a, *others]), return_inverse=True)
    kind = np.int16 if max(len(symbols), 4 * (len(a) + width)) < 1 << 14 else np.int32
    codes = codes.astype(kind)
    rows = np.full((max(len(a) + int(off.max()), len(a)) + width + 1, len(others)), -1, kind)
    at = len(a)
    for i, x in enumerate(others):
        rows[most + 1 : most + 1 + len(x), i] = codes[at : at + len(x)]
        at += len(x)
    unknown = 2 * (len(a) + width)
    cells = np.full((width + 1, len(others)), unknown, kind)
    cells[most:width] = -most
    for column, symbol in enumerate(codes[: len(a)], 1):
        diagonal = cells[:-1] + (rows[column : column + width] != symbol)
        np.minimum(diagonal, cells[1:] + kind(2), out=diagonal)
        np.minimum.accumulate(diagonal, axis=0, out=cells[:-1])
    row = np.clip(off + most, 0, width - 1)
    found = cells[row, np.arange(len(others))].astype(np.int64) + row
    return np.where(np.abs(off) > most, far, np.minimum(found, far))
