"""Find the passages of a test set that occur in a training corpus.

Method: a positional inverted index.  The corpus is cut into segments of
neighbouring documents.  For each segment and word, the index stores the
sorted positions at which the word stands.  A phrase is then found without
reading any text again: starting with its rarest word, the position lists of
its words are shifted by the words' places in the phrase and intersected.
Allowing each word to stand a few places away gives proximity matches.

Only words of the test set are indexed, as no other word can match.  The
index is written to the shared folder, so a lost executor costs a reread of
its segments, not a second pass over the corpus.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netusage.llm.words import bounded_batches, word_hashes
from netusage.session import new_work_dir
from netusage.sources.tables import read_table

#: Words of a test item that must stand together in a document.
WINDOW = 10
#: Places by which each word may be off in a proximity match.
SLOP = 2
#: Words of the test set that are held in memory at a time.
BLOCK_WORDS = 1_000_000

#: A place that no word has.
BEYOND = np.int32(2**31 - 1)

INDEX_SCHEMA = "segment long, word long, positions array<int>, ids array<long>"
MATCH_SCHEMA = (
    "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, n_near_items long"
)


def test_set_blocks(tests: DataFrame, block_words: int = BLOCK_WORDS) -> list[Broadcast]:
    """Items as (id as text, word hashes), broadcast in blocks of bounded size.

    The driver holds one block at a time, however large the test set is.
    """
    sc = tests.sparkSession.sparkContext
    blocks, items, size = [], [], 0
    for row in tests.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        words = word_hashes(pa.array([row[1]], pa.string()))[0]
        if row[0] is None or not len(words):
            continue
        items.append((row[0], words))
        size += len(words)
        if size >= block_words:
            blocks.append(sc.broadcast(items))
            items, size = [], 0
    return [*blocks, sc.broadcast(items)] if items else blocks


def _read_blocks(blocks: list[Broadcast]) -> Iterator[list[tuple[str, np.ndarray]]]:
    """The blocks in turn; each leaves memory before the next one if there are several."""
    for block in blocks:
        yield block.value
        if len(blocks) > 1 and hasattr(block, "_value"):
            del block._value


def phrase_gap(window: int, slop: int) -> int:
    """Free places that keep a phrase from running into the next document."""
    return window + 2 * slop


def build_index(docs: DataFrame, blocks: list[Broadcast], gap: int = phrase_gap(WINDOW, SLOP)) -> DataFrame:
    """Postings of the test set's words, and one row per segment with its documents.

    ``docs`` has a long ``doc_id`` and a ``text``.  Positions count the words of
    a segment, with ``gap`` free places after each document, so that no phrase
    runs from one document into the next.  The row whose word is null lists the
    documents' ids, and as positions their first places and the end.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segment = TaskContext.get().partitionId() << 32
        vocabulary = np.empty(0, np.uint64)
        for block in _read_blocks(blocks):
            vocabulary = np.union1d(vocabulary, np.concatenate([words for _, words in block]))
        likely = np.zeros(1 << 20, bool)
        likely[vocabulary >> np.uint64(44)] = True
        for batch in (part for whole in batches for part in bounded_batches(whole, "text", 64 << 20)):
            words, bounds = word_hashes(batch.column("text"))
            shift = gap * np.arange(len(bounds))
            at = np.flatnonzero(likely[words >> np.uint64(44)])
            found = words[at]
            known = np.searchsorted(vocabulary, found)
            known[known == len(vocabulary)] = 0
            right = vocabulary[known] == found
            at, known = at[right], known[right]
            places = at + shift[np.searchsorted(bounds, at, "right") - 1]
            order = np.argsort(known, kind="stable")
            used, first = np.unique(known[order], return_index=True)
            offsets = np.concatenate([first, [len(order)]])
            ids = batch.column("doc_id").cast(pa.int64())
            n = len(used)
            positions = pa.ListArray.from_arrays(
                pa.array(np.concatenate([offsets, [len(order) + len(bounds)]]), pa.int32()),
                pa.array(np.concatenate([places[order], bounds + shift]), pa.int32()),
            )
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(n + 1, segment)),
                    pa.concat_arrays([pa.array(vocabulary[used].view(np.int64)), pa.nulls(1, pa.int64())]),
                    positions,
                    pa.ListArray.from_arrays(pa.array([0] * (n + 1) + [len(ids)], pa.int32()), ids),
                ],
                names=["segment", "word", "positions", "ids"],
            )
            segment += 1

    return docs.select("doc_id", "text").mapInArrow(index, INDEX_SCHEMA)


def _near(postings: np.ndarray, wanted: np.ndarray, slop: int) -> np.ndarray:
    """Which of the wanted places have a posting at most ``slop`` places away."""
    return postings[np.searchsorted(postings, wanted - slop)] <= wanted + slop


def phrase_starts(postings: dict[int, np.ndarray], phrase: np.ndarray, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where the phrase starts: exactly, and with each word up to ``slop`` places off.

    Each list of postings ends with a place beyond all others.
    """
    none = np.empty(0, np.int64)
    lists = [postings.get(word) for word in phrase.view(np.int64).tolist()]
    if any(x is None for x in lists):
        return none, none
    rarest, *rest = sorted(range(len(lists)), key=lambda i: len(lists[i]))
    near = lists[rarest][:-1] - rarest
    for i in rest:
        if not len(near):
            return none, none
        near = near[_near(lists[i], near + i, slop)]
    exact = near
    for i in rest if slop else []:
        exact = exact[_near(lists[i], exact + i, 0)]
    return exact, near


def search_index(index: DataFrame, blocks: list[Broadcast], window: int = WINDOW, slop: int = SLOP) -> DataFrame:
    """Intersect the position lists of every window of the test items, segment by segment."""

    def search(table: pa.Table) -> pa.Table:
        lists = table["positions"].combine_chunks()
        offsets, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
        postings, starts, ids = {}, None, None
        for row, word in enumerate(table["word"].to_pylist()):
            places = flat[offsets[row] : offsets[row + 1]]
            if word is None:
                starts, ids = places.astype(np.int64), table["ids"][row].values
            else:
                postings[word] = np.append(places, BEYOND)
        hit = np.zeros(int(starts[-1]) + window + 1, np.int32)
        items: list[set[str]] = [set() for _ in ids]
        near_items: list[set[str]] = [set() for _ in ids]
        for name, words in (item for block in _read_blocks(blocks) for item in block):
            width = min(window, len(words))
            for first in range(len(words) - width + 1):
                exact, near = phrase_starts(postings, words[first : first + width], slop)
                np.add.at(hit, exact, 1)
                np.add.at(hit, exact + width, -1)
                for places, into in ((exact, items), (near, near_items)):
                    for doc in np.unique(np.searchsorted(starts, places + slop, "right") - 1).tolist():
                        into[doc].add(name)
        covered = np.concatenate([[0], np.cumsum(np.cumsum(hit) > 0)])
        n_hit = covered[starts[1:]] - covered[starts[:-1]]
        names = [",".join(sorted(x)) for x in items]
        return pa.table(
            {
                "doc_id": ids,
                "n_words": np.diff(starts) - phrase_gap(window, slop),
                "n_hit": n_hit,
                "n_items": pa.array([len(x) for x in items], pa.int64()),
                "items_sha256": [hashlib.sha256(x.encode()).hexdigest() for x in names],
                "contaminated": n_hit > 0,
                "n_near_items": pa.array([len(x) for x in near_items], pa.int64()),
            }
        )

    return index.groupBy("segment").applyInArrow(search, MATCH_SCHEMA)


def find_test_passages(
    docs: DataFrame, tests: DataFrame, window: int = WINDOW, slop: int = SLOP, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """How much of each document stands in the test set, one row for every row of ``docs``.

    ``docs`` has a long ``doc_id`` and ``text``, ``tests`` has ``item_id`` and
    ``text``; other columns are ignored.  A window is ``window`` consecutive
    words of an item; a shorter item is one window.  ``n_hit`` counts the words
    within any exact occurrence, ``n_items`` the items with occurring windows,
    ``items_sha256`` is the hash of their ids (sorted as text, comma-joined), and
    ``n_near_items`` counts the items of which a window occurs with each word at
    most ``slop`` places off.

    Null and empty texts have no words.  Items without words or id never match.
    Repeated rows of ``docs`` each get a row, repeated items count once.
    """
    spark = docs.sparkSession
    blocks = test_set_blocks(tests, block_words)
    at = new_work_dir(spark, "postings")
    build_index(docs, blocks, phrase_gap(window, slop)).write.parquet(at)
    return search_index(spark.read.schema(INDEX_SCHEMA).parquet(at), blocks, window, slop)


def drop_contaminated(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any passage of the test set; all columns stay.

    The verdict depends on the text alone, so texts are matched by their hash
    and repeated or missing document ids do no harm.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = find_test_passages(texts, tests).where("contaminated").select(F.col("doc_id").alias("_text_hash")).distinct()
    return docs.join(found, F.xxhash64(docs["text"]) == found["_text_hash"], "left_anti")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of every document with the benchmark items."""
    return find_test_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
