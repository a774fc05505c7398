"""Near-duplicate documents by order-sensitive min-hashing.

Plain MinHash compares texts as sets, so moved passages go unnoticed.  Here each
run of words carries the number of its occurrence in the text.  A sketch takes the
two least runs under one random order, keeps them in the order of the text and hashes
the result.  Two texts share a sketch with a probability that falls with their
edit distance.  Texts that share one are candidates; a word-level alignment within
a band then decides.

Only classes of similar texts are sought, so texts already known to be in one
class aren't compared.  A first pass over a few sketches brings most copies
together, and a second one looks at what else shares any sketch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netusage.llm.blocks import join_groups, pairs_of_blocks
from netusage.llm.components import connected_components
from netusage.llm.edit_distance import edit_distance, edit_distances
from netusage.llm.words import bounded_batches, mix, word_hashes
from netusage.session import new_work_dir, shared_dir
from netusage.sources.tables import read_table

#: Words in a run, and sketches of a text.  With a fifth of the words replaced at random places,
#: two texts of 300 words share a third of their runs, and one of 32 sketches in 98 % of cases.
RUN = 3
SKETCHES = 32
#: Texts of up to so many words have few runs that a change leaves whole, and get sketches of single words too.
SHORT, SHORT_SKETCHES = 60, 8
#: The sketches of either kind that the first pass looks at.
FIRST = 4
#: Least share of words that an alignment leaves unchanged.
SIMILARITY = 0.8
#: Larger groups of texts are dealt out in pairs of blocks of so many.
BLOCK = 250

_ORDERS = np.random.default_rng(7).integers(1, 1 << 31, SKETCHES, np.uint32) * np.uint32(2) + np.uint32(1)
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: The bits of a sketch that hold its place among a text's sketches; those of single words start halfway.
_PLACE = 127


def most_edits(words: np.ndarray) -> np.ndarray:
    """The edits allowed between two texts of which the longer has so many words."""
    return ((1 - SIMILARITY) * words + 1e-9).astype(np.int64)


def numbered_runs(words: np.ndarray, bounds: np.ndarray, run: int = RUN) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of words with their occurrence numbers, and the n+1 bounds of the texts' runs.

    A text of fewer words is one run; a text without words has none.
    """
    lengths = np.diff(bounds)
    counts = np.where(lengths >= run, lengths - run + 1, np.minimum(lengths, 1))
    ends = np.concatenate([[0], np.cumsum(counts)])
    text = np.repeat(np.arange(len(counts)), counts)
    first = bounds[text] + np.arange(ends[-1]) - ends[text]
    padded = np.concatenate([words, np.zeros(run, np.uint64)])
    runs = np.zeros(len(first), np.uint64)
    for i in range(run):
        inside = first + i < bounds[text + 1]
        runs = mix(runs * _ODD + np.where(inside, padded[first + i], np.uint64(i)))
    runs ^= mix(text.astype(np.uint64))
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])[: len(ranked)]
    number = np.empty(len(runs), np.uint64)
    places = np.arange(len(runs))
    number[order] = places - np.maximum.accumulate(np.where(new, places, 0))
    return mix((runs ^ mix(text.astype(np.uint64))) + number * _ODD), ends


def sketches(runs: np.ndarray, bounds: np.ndarray, n: int = SKETCHES, place: int = 0) -> np.ndarray:
    """A row of ``n`` hashes for each text, numbered from ``place``; texts need one run at least."""
    starts, counts = bounds[:-1], np.diff(bounds)
    short = (runs >> np.uint64(32)).astype(np.uint32)
    found = np.empty((len(starts), n), np.uint64)
    for k in range(n):
        order, ends = short * _ORDERS[k], []
        for _ in range(2):
            here = np.flatnonzero(order == np.repeat(np.minimum.reduceat(order, starts), counts))
            if len(here) > len(starts):
                here = here[np.searchsorted(here, starts)]
            ends.append(here)
            # A text of one run has only this to offer again.
            order[here] = np.uint32(2**32 - 1)
        value = mix(mix(runs[np.minimum(*ends)] + np.uint64(k)) * _ODD + runs[np.maximum(*ends)])
        found[:, k] = value & np.uint64(~_PLACE & (2**64 - 1)) | np.uint64(place + k)
    return found


def text_sketches(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All sketches of all texts, and the text of each."""
    found, texts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    lengths = np.diff(bounds)
    for run, n, place, wanted in ((RUN, SKETCHES, 0, lengths > 0), (1, SHORT_SKETCHES, (_PLACE + 1) // 2, (lengths > 0) & (lengths <= SHORT))):
        some = np.flatnonzero(wanted)
        if len(some):
            inside = np.repeat(wanted, lengths)
            keys = sketches(*numbered_runs(words[inside], np.append(0, np.cumsum(lengths[some])), run), n, place)
            found.append(keys.ravel())
            texts.append(np.repeat(some, n))
    return np.concatenate(found), np.concatenate(texts)


def _bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's sketches as rows (bucket, words, text_id), with its number of words; copies within a batch count once."""
    for whole in batches:
        first = np.unique(whole.column("text_id").to_numpy(), return_index=True)[1]
        for batch in bounded_batches(whole.take(pa.array(np.sort(first))), "text", 1 << 20):
            words, bounds = word_hashes(batch.column("text"))
            keys, text = text_sketches(words, bounds)
            columns = keys.view(np.int64), np.diff(bounds)[text], batch.column("text_id").to_numpy()[text]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["bucket", "words", "text_id"])


def texts_that_meet(texts: DataFrame) -> DataFrame:
    """Rows (run, text_id) of different texts that share a sketch and are close in length.

    A bucket is cut where the number of words rises by more than the edits allowed: no
    text before is similar to one after.  A run has its sketch's place in its lowest bits.
    """
    keys = texts.mapInArrow(_bucket_keys, "bucket long, words long, text_id long")
    by_length = Window.partitionBy("bucket").orderBy("words", "text_id")
    most = F.floor(F.col("words") * (1 - SIMILARITY) + 1e-9)
    cut = F.coalesce(F.col("words") - F.lag("words").over(by_length) > most, F.lit(True))
    again = F.coalesce(F.lag("text_id").over(by_length) == F.col("text_id"), F.lit(False))
    rows = keys.withColumns({"cut": cut, "again": again})
    number = F.sum(F.col("cut").cast("int")).over(by_length.rowsBetween(Window.unboundedPreceding, 0))
    alone = F.col("cut") & F.coalesce(F.lead("cut").over(by_length), F.lit(True))
    rows = rows.withColumns({"number": number, "alone": alone}).where("not again and not alone")
    return rows.select(F.expr(f"xxhash64(bucket, number) & ~{_PLACE}L | bucket & {_PLACE}L").alias("run"), "text_id")


class _SharedWords:
    """Tells which texts of a group can have enough words in common to be similar.

    Among the rarest words of each text, one more than may be missing, two similar
    texts have at least one in common.  So texts that only share a frequent passage don't meet.
    """

    def __init__(self, words: list[np.ndarray], lengths: np.ndarray):
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        numbered, _ = numbered_runs(np.concatenate(words).astype(np.uint64), np.append(0, self.ends), 1)
        _, self.ids, counts = np.unique(numbered, return_inverse=True, return_counts=True)
        text = np.repeat(np.arange(len(lengths)), lengths)
        order = np.lexsort((self.ids, counts[self.ids], text))
        rare = np.arange(len(order)) - self.starts[text] <= most_edits(lengths)[text]
        rare &= counts[self.ids[order]] > 1
        self.rare_ids, rare_text = self.ids[order][rare], text[rare]
        self.rare_ends = np.searchsorted(rare_text, np.arange(len(lengths) + 1))
        by_id = np.argsort(self.rare_ids, kind="stable")
        self.texts = rare_text[by_id]
        self.places = np.searchsorted(self.rare_ids[by_id], np.arange(len(counts) + 1))
        self.present = np.zeros(len(counts), bool)

    def partners(self, centre: int, wanted: np.ndarray, least: np.ndarray) -> np.ndarray:
        """The ``wanted`` texts that share at least so many words with one of them."""
        met = np.zeros(len(wanted), bool)
        for i in self.rare_ids[self.rare_ends[centre] : self.rare_ends[centre + 1]].tolist():
            met[self.texts[self.places[i] : self.places[i + 1]]] = True
        found = np.flatnonzero(met & wanted)
        own = self.ids[self.starts[centre] : self.ends[centre]]
        self.present[own] = True
        shared = [np.count_nonzero(self.present[self.ids[self.starts[i] : self.ends[i]]]) for i in found.tolist()]
        self.present[own] = False
        return found[np.array(shared, np.int64) >= least[found]]


def tie_similar(words: list[np.ndarray], home: np.ndarray, side: np.ndarray, runs: np.ndarray, here: np.ndarray) -> np.ndarray:
    """The classes (numbers) of texts, after all classes that hold similar texts are joined; ``home`` has those known before.

    One text after another is compared with those of other classes, starting
    from the smallest class.  When only texts of the largest class are left, every pair across
    classes has been decided.  Where there are two sides, texts only meet those of the other.
    Only texts with a common run meet, the first of which has to be one that is compared ``here``;
    both have a row for each text and a column for each sketch.
    """
    n, home = len(words), home.copy()
    lengths = np.array([len(x) for x in words])
    shared = _SharedWords(words, lengths)
    # Texts without a rare word in common with any other have no similar one.
    waiting = np.diff(shared.rare_ends) > 0
    two_sides = side.any()
    sizes = np.bincount(home, minlength=n)
    while True:
        left = np.flatnonzero(waiting & (home != sizes.argmax()))
        if not len(left):
            return home
        centre = left[sizes[home[left]].argmin()]
        waiting[centre] = False
        longest = np.maximum(lengths, lengths[centre])
        most = most_edits(longest)
        wanted = home != home[centre]
        if two_sides:
            wanted &= side != side[centre]
        common = runs == runs[centre]
        wanted &= common.any(1) & here[centre][common.argmax(1)]
        others, step = shared.partners(centre, wanted, longest - most), 16
        while len(others):
            part, others = others[:step], others[step:]
            if len(part) >= 8 and lengths[centre] <= 1000:
                near = part[edit_distances(words[centre], [words[i] for i in part], int(most[part].max())) <= most[part]]
            else:
                near = part[[edit_distance(words[centre], words[i], int(most[i])) is not None for i in part]]
            if len(near):
                tied = np.unique(home[np.append(near, centre)])
                home[np.isin(home, tied)] = tied[0]
                sizes = np.bincount(home, minlength=n)
                others = others[home[others] != home[centre]]
            step = 128


def by_place(runs: list[np.ndarray], here: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The runs of each text and what is known of them, in the column of their sketch.

    Where a text meets no other, it has a number of its own.
    """
    found = np.tile(-np.arange(1, len(runs) + 1)[:, None], _PLACE + 1)
    known = np.zeros(found.shape, bool)
    text, run = np.repeat(np.arange(len(runs)), [len(x) for x in runs]), np.concatenate(runs)
    found[text, run & _PLACE] = run
    known[text, run & _PLACE] = np.concatenate(here)
    used = np.unique(run & _PLACE)
    return found[:, used], known[:, used]


_COMPARED = ["group", "side", "circle", "class", "text_id", "words", "runs", "circles"]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by group, links (a, b) that tie the texts of classes with similar texts."""

    def links(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        words, runs, circles = ([x for part in parts for x in _lists(part.column(c))] for c in ("words", "runs", "circles"))
        circle = parts[0].column("circle")[0].as_py()
        side, known, text = (np.concatenate([part.column(c).to_numpy() for part in parts]) for c in ("side", "class", "text_id"))
        _, first, home = np.unique(known, return_index=True, return_inverse=True)
        joined = tie_similar(words, home, side, *by_place(runs, [x == circle for x in circles]))
        moved = np.flatnonzero(joined[first] != np.arange(len(first)))
        ends = text[first[moved]], text[first[joined[first[moved]]]]
        return pa.RecordBatch.from_arrays([pa.array(x) for x in ends], names=["a", "b"])

    group, parts = None, []
    for batch in batches:
        keys = batch.column("group").to_numpy()
        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else []
        for at, end in zip(starts, [*starts[1:], len(keys)], strict=True):
            if keys[at] != group and parts:
                yield links(parts)
                parts = []
            group = keys[at]
            parts.append(batch.slice(at, end - at))
    if parts:
        yield links(parts)


def _lists(column: pa.ListArray) -> list[np.ndarray]:
    """The lists of a column as arrays."""
    ends = column.offsets.to_numpy() - column.offsets[0].as_py()
    return np.split(column.flatten().to_numpy(), ends[1:-1]) if len(column) else []


def _short_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as lists of 32-bit hashes of their words, enough to tell the words of a few texts apart."""
    for batch in (part for whole in batches for part in bounded_batches(whole, "text")):
        words, bounds = word_hashes(batch.column("text"))
        short = pa.array((words >> np.uint64(32)).astype(np.uint32).view(np.int32))
        lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), short)
        yield pa.RecordBatch.from_arrays([batch.column("text_id"), lists], names=["text_id", "words"])


def in_circles(meetings: DataFrame) -> DataFrame:
    """The ``meetings`` (run, text_id) with each run's ``circle`` and the number of ``blocks`` of texts in it.

    Near copies meet in many runs of almost the same texts.  Runs with the same first text in a
    random order mostly overlap, so they form a circle, to which each text is sent once.
    Where they don't, and the circle would be more than twice as large as any
    of its runs, only runs of the very same texts are joined.
    """
    order = F.xxhash64("text_id")
    runs = meetings.groupBy("run").agg(F.count("*").alias("n"), F.bit_xor(order).alias("same"), F.min(order).alias("first"))
    widths = meetings.join(runs.select("run", "n", "first"), "run").groupBy("first")
    widths = widths.agg(F.countDistinct("text_id").alias("width"), F.max("n").alias("largest"))
    overlap = F.col("width") <= F.greatest(F.lit(BLOCK), 2 * F.col("largest"))
    circle, size = F.when(overlap, F.col("first")).otherwise(F.col("same")), F.when(overlap, F.col("width")).otherwise(F.col("n"))
    runs = runs.join(widths, "first").select("run", circle.alias("circle"), F.ceil(size / BLOCK).alias("blocks"))
    return meetings.join(runs, "run")


def _links_within(meetings: DataFrame, texts: DataFrame, classes: DataFrame | None) -> DataFrame:
    """Links of similar texts among those that meet.

    Without ``classes`` (text_id, class), the runs of crowded circles are only cut into blocks, each in its
    own way.  With them, circles of a single class are left out, and the blocks of crowded ones meet in pairs.
    """
    run = F.when((F.col("blocks") > 1) & F.lit(classes is None), F.col("run")).alias("run")
    members = meetings.select("circle", "blocks", run, "text_id").distinct()
    if classes is None:
        members = members.withColumn("class", F.col("text_id"))
    else:
        members = members.join(classes, "text_id", "left").withColumn("class", F.coalesce("class", "text_id"))
        open_circles = members.groupBy("circle").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low != high")
        members = join_groups(members, open_circles.select("circle"), "circle", "text_id")
    block = F.expr("pmod(xxhash64(text_id, run), blocks)")
    group = F.when(F.col("blocks") == 1, F.col("circle")).otherwise(F.xxhash64("run", block))
    usual = members if classes is None else members.where("blocks = 1")
    groups = usual.select(group.alias("group"), F.lit(0).cast("long").alias("side"), "circle", "class", "text_id")
    if classes is not None:
        crowded = members.where("blocks > 1").select(F.col("circle").alias("bucket"), F.col("text_id").alias("node")).checkpoint()
        pairs = pairs_of_blocks(crowded, classes.withColumnRenamed("text_id", "node"), BLOCK).withColumnsRenamed({"node": "text_id", "bucket": "circle"})
        pairs = pairs.join(classes, "text_id", "left").withColumn("class", F.coalesce("class", "text_id"))
        groups = groups.unionByName(pairs.select(*groups.columns))
    rows = groups.join(texts, "text_id").select(*_COMPARED)
    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(_compared, "a long, b long")


def similar_texts(docs: DataFrame) -> DataFrame:
    """The class (text_id, class) of every text that is similar to another.

    Classes are those of comparing all pairs of texts that share a sketch.  ``docs`` has ``text_id``
    (a hash of the text), ``row_id`` (a hash of the text and the document's id, so
    that copies of one text are spread out) and ``text``.
    """
    spark = docs.sparkSession
    at = new_work_dir(spark, "meetings")
    texts_that_meet(docs.select("text_id", "text")).write.parquet(at)
    met = spark.read.schema("run long, text_id long").parquet(at)
    at = new_work_dir(spark, "circles")
    in_circles(met).write.parquet(at)
    meetings = spark.read.schema("run long, text_id long, circle long, blocks long").parquet(at)
    rows = docs.groupBy("text_id").agg(F.min("row_id").alias("row_id"))
    wanted = rows.join(meetings.select("text_id").distinct(), "text_id")
    texts = docs.select("row_id", "text").join(wanted, "row_id").select("text_id", "text")
    at = new_work_dir(spark, "words")
    texts.mapInArrow(_short_words, "text_id long, words array<int>").write.parquet(at)
    # Rows that are alike in text and id are there several times.
    texts = spark.read.schema("text_id long, words array<int>").parquet(at).dropDuplicates(["text_id"])
    own = meetings.groupBy("text_id").agg(F.collect_list(F.struct("run", "circle")).alias("own"))
    texts = texts.join(own.select("text_id", F.col("own.run").alias("runs"), F.col("own.circle").alias("circles")), "text_id")

    def classes(links: DataFrame) -> DataFrame:
        return connected_components(links).select(F.col("node").alias("text_id"), F.col("component").alias("class"))

    place = F.col("run").bitwiseAND(F.lit((_PLACE + 1) // 2 - 1))
    known = classes(_links_within(meetings.where(place < FIRST), texts, None)).checkpoint()
    rest = _links_within(meetings, texts, known)
    return classes(known.select(F.col("text_id").alias("a"), F.col("class").alias("b")).unionByName(rest))


def _identified(docs: DataFrame) -> DataFrame:
    return docs.withColumns({"text_id": F.xxhash64("text"), "row_id": F.xxhash64("text", "doc_id")})


def _members(docs: DataFrame) -> DataFrame:
    """The ids of all rows with what is known of their class."""
    shared_dir(docs.sparkSession)
    ids = _identified(docs.select("doc_id", "text"))
    texts = ids.groupBy("text_id").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    texts = texts.join(similar_texts(ids), "text_id", "left").withColumn("class", F.coalesce("class", "text_id"))
    whole = texts.groupBy("class").agg(F.min("first").alias("class_id"), F.sum("n").alias("n_class"))
    return ids.select("doc_id", "text_id", "row_id").join(texts.join(whole, "class").drop("first", "n"), "text_id")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row for every row of ``docs``: its class of near copies.

    Columns: ``doc_id``; ``class_id``, the least document id of the class; ``n_class``,
    the rows in the class; ``kept``, whether ``doc_id`` is the class's least id,
    which repeated rows share.

    Equal texts are always one class, so are all null and all empty texts.
    Case and punctuation don't count as differences between texts that have
    words.  Documents without an id stay only if their whole class has none.
    """
    return _members(docs).select("doc_id", "class_id", "n_class", F.col("doc_id").eqNullSafe(F.col("class_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each class of near copies, the one with the least id; all columns stay."""
    kept = _members(docs).where(F.col("doc_id").eqNullSafe(F.col("class_id"))).groupBy("class").agg(F.min("row_id").alias("kept"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.xxhash64("text", "doc_id").alias("row_id"))
    rows = rows.join(kept, F.col("row_id") == F.col("kept"), "left_semi").dropDuplicates(["row_id"])
    return rows.select("row.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near copies among all documents."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))
