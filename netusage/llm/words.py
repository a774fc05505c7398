"""Words of texts as arrays of 64-bit hashes, computed for whole Arrow batches.

A word is a run of ASCII digits, ASCII letters (lower-cased) and characters
beyond ASCII.  In UTF-8 all bytes of the latter are 0x80 or higher, so words
can be cut and hashed as bytes, without a Python object for each word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; keeps the temporary arrays within the processor's cache.
PIECE = 1 << 16

_SEPARATOR = 0
_FOLD = np.zeros(256, np.uint8)
for _code in [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]:
    _FOLD[_code] = _code
_FOLD[0x41:0x5B] = np.arange(0x61, 0x7B)

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20240101).integers(1, 1 << 63, 256, np.uint64)
_BYTE_VALUES[_SEPARATOR] = 0


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWER = _powers(_BASE, PIECE + 1)
_INVERSE = _powers(pow(_BASE, -1, 1 << 64), PIECE + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (an invertible mixing of all bits)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the n+1 offsets of its texts; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def pieces(raw: np.ndarray, bounds: np.ndarray):
    """Ranges of at most PIECE bytes that end where a text or a word ends."""
    at, end = 0, int(bounds[-1])
    while at < end:
        to = min(at + PIECE, end)
        if to < end:
            whole = int(bounds[np.searchsorted(bounds, to, "right") - 1])
            if whole > at:
                to = whole
            else:
                gaps = np.flatnonzero(_FOLD[raw[at:to]] == _SEPARATOR)
                to = at + int(gaps[-1]) + 1 if len(gaps) else to
        yield at, to
        at = to


def word_hashes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the n+1 bounds of each text's words.

    A word that is longer than a piece has its parts' sums added up as if it had been read at once.
    """
    raw, bounds = text_bytes(texts)
    sums_of_words, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for lo, hi in pieces(raw, bounds):
        folded = _FOLD[raw[lo:hi]]
        word = np.zeros(hi - lo + 2, bool)
        word[1:-1] = folded != _SEPARATOR
        before, here = word[:-1], word[1:]
        cut = np.zeros(hi - lo + 1, bool)
        cut[bounds[np.searchsorted(bounds, lo) : np.searchsorted(bounds, hi, "right")] - lo] = True
        first = np.flatnonzero(here & (~before | cut))
        last = np.flatnonzero(before & (~here | cut))
        sums = np.zeros(hi - lo + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[folded] * _POWER[: hi - lo], out=sums[1:])
        whole = (sums[last] - sums[first]) * _INVERSE[first]
        if lo and word[1] and not cut[0] and _FOLD[raw[lo - 1]] != _SEPARATOR:
            n_before = lo - int(starts[-1][-1])
            sums_of_words[-1][-1:] += whole[:1] * np.uint64(pow(_BASE, n_before, 1 << 64))
            whole, first = whole[1:], first[1:]
        if len(first):
            sums_of_words.append(whole)
            starts.append(first + lo)
    return mix(np.concatenate(sums_of_words)), np.searchsorted(np.concatenate(starts), bounds)


def bounded_batches(batch: pa.RecordBatch, column: str, most: int = 8 << 20):
    """Slices of a batch with about `most` bytes of text each, one row at least."""
    _, bounds = text_bytes(batch.column(column))
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to
