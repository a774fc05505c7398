"""Fingerprints of documents from their telling words (I-Match).

Words that are in very few or very many documents say little about what a text
is.  The lexicon keeps the words whose inverse document frequency lies between.
A single hash of a document's lexicon words changes with any of them, so the
lexicon is dealt at random into parts, and each part's words of the document
(distinct and sorted) are hashed by themselves.  The parts together hold every word of
the lexicon.  Those of a long document have many words each and rarely survive an
edit, so smaller parts, drawn from these at several levels, are hashed as well.  The
share of equal parts tells how alike two documents are.

Word frequencies are counted in a table of fixed size indexed by the word's
hash.  Words that share an entry count as one, in the lexicon as well as in
fingerprints.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netusage.llm.words import bounded_batches, mix, text_bytes, word_hashes
from netusage.sources.tables import read_table

#: Entries of the frequency table, as a power of two.
TABLE_BITS = 20
#: Least and greatest share of documents that have a word of the lexicon.
LEAST_SHARE, MOST_SHARE = 0.0002, 0.1
#: Parts of the lexicon at each level, as a power of two, and the levels; each has half of the words of the one before.
PART_BITS, LEVELS = 5, 16
PARTS = 1 << PART_BITS
#: About so many bytes of text make a range of documents, which one task sorts and compares.
RANGE_BYTES = 16 << 20

_BLOCK = 4096


def _distinct_entries(texts: pa.Array, lexicon: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct table entries in order, and the text of each.

    With a lexicon only its entries count.  A text that has none is told by all
    its words instead, and one without words by its bytes.
    """
    words, bounds = word_hashes(texts)
    entry = (words >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    if lexicon is not None:
        known = lexicon[entry]
        some = np.bincount(text[known], minlength=len(texts)) > 0
        use = known | ~some[text]
        entry, text = entry[use], text[use]
        raw, ends = text_bytes(texts)
        silent = np.flatnonzero(np.diff(bounds) == 0)
        marks = [int.from_bytes(hashlib.sha256(raw[ends[i] : ends[i + 1]].tobytes()).digest()[:5], "big") + (1 << TABLE_BITS) for i in silent]
        entry, text = np.concatenate([entry, np.array(marks, np.int64)]), np.concatenate([text, silent])
    both = np.unique(text << 42 | entry)
    return both & ((1 << 42) - 1), both >> 42


def learn_lexicon(docs: DataFrame, least: float = LEAST_SHARE, most: float = MOST_SHARE) -> np.ndarray:
    """Which table entries lie in the chosen band of document frequencies, counted over all of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << TABLE_BITS, np.int64)
        for batch in (part for whole in batches for part in bounded_batches(whole, "text", 2 << 20)):
            counts += np.bincount(_distinct_entries(batch.column("text"))[0], minlength=len(counts))
        rows = [x.astype(np.int32).tobytes() for x in counts.reshape(-1, _BLOCK)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows))), pa.array(rows, pa.binary())], names=["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.int32).astype(np.int64)
        rows = [x.tobytes() for x in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int64()), pa.array(rows, pa.binary())], names=["block", "counts"])

    schema = "block long, counts binary"
    n = docs.count()
    counted = docs.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema)
    lexicon = np.zeros((1 << TABLE_BITS) // _BLOCK * _BLOCK, bool)
    for block, counts in counted.toLocalIterator():
        share = np.frombuffer(counts, np.int64) / max(n, 1)
        lexicon[block * _BLOCK : (block + 1) * _BLOCK] = (share >= least) & (share <= most) & (share > 0)
    return lexicon


def fingerprints(texts: pa.Array, lexicon: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each text its own level, and hashes of 16 bits by level and part; 0 marks a part without any word.

    The own level grows with the number of telling words, so that a part holds about one of
    them there.  Level 0, which has the whole lexicon, and the levels from the own one on are filled.
    """
    entry, text = _distinct_entries(texts, lexicon)
    counts = np.bincount(text, minlength=len(texts))
    level = np.minimum(np.ceil(np.log2(np.maximum(counts / PARTS, 1))).astype(np.int64), LEVELS - 1)
    found = np.zeros((len(texts), LEVELS, PARTS), np.uint16)
    term = mix(entry.astype(np.uint64) + np.uint64(1))
    drawn = mix(term)
    at = text * PARTS + (drawn & np.uint64(PARTS - 1)).astype(np.int64)
    order = np.argsort(at, kind="stable")
    at, term, drawn = at[order], mix(term[order]), drawn[order] >> np.uint64(PART_BITS)
    for k in range(LEVELS):
        each, starts = np.unique(at, return_index=True)
        if not len(each):
            break
        sums = mix(np.add.reduceat(term, starts)) % np.uint64(65535) + np.uint64(1)
        shown = (k == 0) | (level[each // PARTS] <= k)
        found[each[shown] // PARTS, k, each[shown] % PARTS] = sums[shown]
        left = drawn & np.uint64(1 << k) == 0
        at, term, drawn = at[left], term[left], drawn[left]
    return level, found


def _equal_parts(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row by row, the number of equal parts and of those in which either has a word."""
    some = (x > 0) | (y > 0)
    return ((x == y) & some).sum(1), some.sum(1)


def likeness(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Row by row, the share of equal parts at the higher of both levels, where level 0 counts as one more part.

    It is above 0 as soon as a part of either level agrees, and 1 only if all do.
    """
    (level_a, parts_a), (level_b, parts_b) = a, b
    rows, level = np.arange(len(level_a)), np.maximum(level_a, level_b)
    equal, some = _equal_parts(parts_a[rows, level], parts_b[rows, level])
    equal_whole, some_whole = _equal_parts(parts_a[:, 0], parts_b[:, 0])
    return (equal + equal_whole / np.maximum(some_whole, 1)) / (some + 1)


def _as_text(found: tuple[np.ndarray, np.ndarray]) -> pa.Array:
    """The own level, then place and hash of each part that has a word, in hexadecimal digits."""
    level, parts = found
    row, place = np.nonzero(parts.reshape(len(parts), LEVELS * PARTS))
    filled = np.stack([place.astype(">u2"), parts.reshape(len(parts), -1)[row, place].astype(">u2")], 1)
    digits, ends = filled.tobytes().hex(), np.searchsorted(row, np.arange(len(parts) + 1)) * 8
    return pa.array([f"{x:x}-{digits[i:j]}" for x, i, j in zip(level, ends[:-1], ends[1:], strict=True)], pa.string())


_COMPARED = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def compare_with_next(ids: pa.Array, texts: list[str], following: list[str], lexicon: np.ndarray) -> list[pa.Array]:
    """The columns of ``_COMPARED``: each text against its edited form and against the next one."""
    edited = [x[: len(x) - len(x) // 2] + y[: len(x) // 2] for x, y in zip(texts, following, strict=True)]
    own, changed, after = (fingerprints(pa.array(x, pa.string()), lexicon) for x in (texts, edited, following))
    return [
        ids,
        pa.array([len(x) for x in texts], pa.int64()),
        pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
        _as_text(own),
        _as_text(changed),
        pa.array(likeness(own, changed)),
        pa.array(likeness(own, after)),
    ]


def _with_next_range(rows: DataFrame) -> tuple[DataFrame, int]:
    """Deal ``rows`` into ranges by ``doc_id`` and ``_order``; each range also borrows the first row of the next one.

    Adds ``range`` and ``borrowed`` (1 for such a row, else 0), and tells the number of
    ranges.  The last range borrows from the first.
    """
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    keys = rows.select("doc_id", "_order").repartitionByRange(size // RANGE_BYTES + 1, "doc_id", "_order")
    least = keys.groupBy(F.spark_partition_id().alias("range")).agg(F.min(F.struct("doc_id", "_order")).alias("key"))

    def comparable(doc_id: int | None, order: int) -> tuple[bool, int, int]:
        return doc_id is not None, doc_id or 0, order

    firsts = sorted(comparable(*r.key) for r in least.collect())

    @F.arrow_udf("array<int>")
    def ranges(ids: pa.Array, orders: pa.Array) -> pa.Array:
        found = []
        for key in map(comparable, ids.to_pylist(), orders.to_pylist()):
            own = bisect_right(firsts, key) - 1
            found.append([own, (own - 1) % len(firsts)] if key == firsts[own] else [own])
        return pa.array(found, pa.list_(pa.int32()))

    return rows.select("*", F.posexplode(ranges("doc_id", "_order")).alias("borrowed", "range")), max(len(firsts), 1)


def fingerprint_stability(docs: DataFrame) -> DataFrame:
    """How each document's fingerprint answers to an edit, one row for every row of ``docs``.

    The edited text has its last half (rounded down) replaced by as many of the first
    characters of the next document in order of ``doc_id``, or by all if that has fewer;
    the first document follows the last.  ``near_edited`` and ``near_next`` are the
    likeness, from 0 to 1, of the document's fingerprint to those of the edited text and
    of the next document.

    Null texts are empty.  Documents without an id come first; those with the same id
    stand in the order of their texts' hashes.

    The texts are shuffled once, into ranges that also hold the document after their
    last one, so each range is compared by itself and no result has to be stored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(learn_lexicon(docs))
    names = [x.split()[0] for x in _COMPARED.split(", ")]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list] = [[], [], []]
        for batch in (part for whole in batches for part in bounded_batches(whole, "text", 4 << 20)):
            held = [x[-1:] + batch.column(name).to_pylist() for x, name in zip(held, ("doc_id", "text", "borrowed"), strict=True)]
            ids, texts, borrowed = held
            own = [i for i, other in enumerate(borrowed[:-1]) if not other]
            if own:
                columns = compare_with_next(pa.array([ids[i] for i in own], pa.int64()), [texts[i] for i in own], [texts[i + 1] for i in own], sent.value)
                yield pa.RecordBatch.from_arrays(columns, names=names)

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("_order", F.xxhash64("text"))
    dealt, n_ranges = _with_next_range(rows)
    dealt = dealt.repartitionById(n_ranges, "range").sortWithinPartitions("range", "borrowed", "doc_id", "_order")
    return dealt.select("doc_id", "text", "borrowed").mapInArrow(compare, _COMPARED)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they answer to edits."""
    return fingerprint_stability(read_table(spark, data_dir, "documents"))
