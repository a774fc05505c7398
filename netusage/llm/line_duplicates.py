"""Remove lines that repeat elsewhere in the corpus, exactly or with a few edits.

Method: a segment-partition join.  If at most ``EDITS`` characters differ between
two lines, then of ``EDITS + 1`` segments of the one at least one stands unchanged
in the other, moved by ``EDITS`` places at most.  Each line files the segments of
its own length, and looks up its substrings as segments of lines up to ``EDITS``
characters shorter.  Lines that meet are compared by a banded bit-parallel edit
distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netusage.llm.components import connected_components
from netusage.llm.edit_distance import edit_distance
from netusage.llm.words import bounded_batches, mix
from netusage.session import new_work_dir, shared_dir
from netusage.sources.tables import read_table

#: Characters in which two copies of a line may differ.
EDITS = 2
#: Shorter lines are only compared for equality: two edits often change what they say.
LEAST_CHARS = 40
#: Of these, lines of fewer words (headings, list items, single words) always stay.
LEAST_WORDS = 4
#: Lines compared in one piece of work; larger groups are dealt out in pairs of blocks.
BLOCK = 20_000
#: Bits of the filter that tells which lines need their text compared (8 MB).
FILTER_BITS = 1 << 26

#: A word; in scripts without spaces, about as many characters as a word has there.
_EAST, _SOUTH = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}", r"\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
_WORD = rf"[{_EAST}]{{1,2}}|[{_SOUTH}]{{1,4}}|[\p{{L}}\p{{M}}\p{{N}}&&[^{_EAST}{_SOUTH}]]+"

#: Lines of so few characters are found by what is left of them after deletions.
_VERY_SHORT = 16

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


def _code_points(lines: list[str]) -> np.ndarray:
    return np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)


class _Substrings:
    """Hashes of any parts of a sequence of code points."""

    def __init__(self, codes: np.ndarray):
        steps = np.full((2, len(codes) + 1), _ODD, np.uint64)
        steps[1] = _INVERSE
        steps[:, 0] = 1
        power, self.inverse = np.cumprod(steps, axis=1, dtype=np.uint64)
        self.sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum((codes + np.uint64(1)) * power[:-1], out=self.sums[1:])

    def hashes(self, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        return mix((self.sums[first + size] - self.sums[first]) * self.inverse[first])


def segment_keys(lines: list[str], edits: int = EDITS) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the segments that each line files or looks up, and the line of each key.

    Two lines within ``edits`` edits have a key in common.
    """
    sizes = np.array([len(x) for x in lines], np.int64)
    starts = np.cumsum(sizes) - sizes
    parts = _Substrings(_code_points(lines))
    keys, owners, everyone = [], [], np.arange(len(lines))
    for shorter in range(edits + 1):
        length = sizes - shorter
        base, longer = np.divmod(length, edits + 1)
        for i in range(edits + 1):
            extra = np.maximum(0, i - (edits + 1 - longer))
            size = base + (i >= edits + 1 - longer)
            for moved in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                at = i * base + extra + moved
                fits = (at >= 0) & (at + size <= sizes) & (base > 0)
                first = (starts + at)[fits]
                part = parts.hashes(first, size[fits])
                keys.append(mix(part + (length[fits] * (edits + 1) + i).astype(np.uint64)))
                owners.append(everyone[fits])
    return np.concatenate(keys), np.concatenate(owners)


def _filed_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (part for whole in batches for part in bounded_batches(whole, "line", 1 << 20)):
        ids, first = np.unique(batch.column("line_id").to_numpy(), return_index=True)
        keys, owners = segment_keys(batch.column("line").take(pa.array(first)).to_pylist())
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(ids[owners])], names=["bucket", "line_id"])


def _groups_that_meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by bucket and line, the groups of different lines in one bucket.

    A group is named by its lines, so that one that meets in several buckets
    can be told to be the same.
    """
    key, line = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in chain(batches, [None]):
        if batch is not None:
            if not batch.num_rows:
                continue
            key = np.concatenate([key, batch.column("bucket").to_numpy()])
            line = np.concatenate([line, batch.column("line_id").to_numpy()])
        if not len(key):
            continue
        whole = len(key) if batch is None else int(np.searchsorted(key, key[-1]))
        k, x = key[:whole], line[:whole]
        key, line = key[whole:], line[whole:]
        if not whole:
            continue
        new = np.concatenate([[True], (k[1:] != k[:-1]) | (x[1:] != x[:-1])])
        k, x = k[new], x[new]
        starts = np.flatnonzero(np.concatenate([[True], k[1:] != k[:-1]]))
        counts = np.diff(np.append(starts, len(k)))
        names = np.add.reduceat(mix(x.view(np.uint64)), starts)
        usual = np.repeat((counts > 1) & (counts <= BLOCK), counts)
        groups, lines = [np.repeat(names, counts)[usual]], [x[usual]]
        for at, n, name in zip(*(v[counts > BLOCK] for v in (starts, counts, names)), strict=True):
            blocks = [x[a : a + BLOCK] for a in range(at, at + n, BLOCK)]
            for i, one in enumerate(blocks):
                for j, other in enumerate(blocks[i + 1 :], i + 1):
                    both = np.concatenate([one, other])
                    groups.append(np.full(len(both), mix(np.array([name + np.uint64(i * len(blocks) + j)]))[0]))
                    lines.append(both)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(groups).view(np.int64)), pa.array(np.concatenate(lines))], names=["bucket", "line_id"]
        )


def link_lines(lines: list[np.ndarray], edits: int = EDITS, most: int | None = None) -> list[tuple[int, int]] | None:
    """Links that connect all lines within ``edits`` edits, without comparing all pairs.

    Each line within ``edits`` of an earlier centre belongs to it; other lines become
    centres.  By the triangle inequality, a line more than twice as far from a
    centre is close to none of its lines.  None if that takes over ``most`` centres.
    """
    links: list[tuple[int, int]] = []
    centres: list[tuple[int, list[tuple[int, int]]]] = []
    for y, line in enumerate(lines):
        home = None
        for centre, members in centres:
            away = edit_distance(line, lines[centre], 2 * edits)
            if away is None:
                continue
            if away <= edits:
                links.append((centre, y))
                home = home or (members, away)
                continue
            for x, reach in members:
                if away - reach <= edits and edit_distance(line, lines[x], edits) is not None:
                    links.append((x, y))
                    break
        if home:
            home[0].append((y, home[1]))
        elif len(centres) == most:
            return None
        else:
            centres.append((y, []))
    return links


def _without_common_ends(lines: list[np.ndarray]) -> list[np.ndarray]:
    """Lines without the beginning and the end that all have in common; their distances stay the same."""
    for _ in range(2):
        size = min(map(len, lines))
        same = (np.array([x[:size] for x in lines]) == lines[0][:size]).all(0)
        common = size if same.all() else int(same.argmin())
        lines = [x[common:][::-1] for x in lines]
    return lines


def _rare_buckets(lines: list[np.ndarray], edits: int) -> Iterator[np.ndarray]:
    """Groups of lines such that any two within ``edits`` edits are in one of them.

    Of any ``edits + 1`` separate parts of a line, one stands unchanged in each line that
    close.  So each line is only looked up by the rarest of its parts.  Parts of very
    short lines say little: two such lines are close only if they
    come to the same after taking up to ``edits`` characters from each.
    """
    sizes = np.array([len(x) for x in lines])
    starts = np.cumsum(sizes) - sizes
    parts, everyone = _Substrings(np.concatenate(lines)), np.arange(len(lines))
    keys, owners, own = [], [], []
    for shorter in range(edits + 1):
        length = sizes - shorter
        n_parts = np.where(length >= 24, 8, edits + 1)
        size = np.maximum(length, 0) // n_parts
        for i in range(8):
            for moved in range(-edits, edits + 1):
                at = i * size + moved
                fits = (i < n_parts) & (size > 0) & (at >= 0) & (at + size <= sizes)
                part = parts.hashes((starts + at)[fits], size[fits])
                keys.append(mix(part + (length[fits] * 8 + i).astype(np.uint64)))
                owners.append(everyone[fits])
                own.append((sizes[fits] > _VERY_SHORT) & (shorter == moved == 0))
    keys, owners, own = np.concatenate(keys), np.concatenate(owners), np.concatenate(own)
    _, keys, counts = np.unique(keys, return_inverse=True, return_counts=True)
    filed = np.flatnonzero(own)
    filed = filed[np.lexsort((counts[keys[filed]], owners[filed]))]
    first = np.searchsorted(owners[filed], owners[filed])
    chosen = np.zeros(len(counts), bool)
    chosen[keys[filed[np.arange(len(filed)) - first <= edits]]] = True
    pairs = np.unique(np.stack([keys, owners])[:, chosen[keys]], axis=1)
    ends = np.flatnonzero(np.append(pairs[0, 1:] != pairs[0, :-1], True)) + 1 if pairs.size else []
    at = 0
    for end in ends:
        if end - at > 1:
            yield pairs[1, at:end]
        at = end
    left: dict[bytes, list[int]] = {}
    for line in np.flatnonzero(sizes <= _VERY_SHORT + edits).tolist():
        text = lines[line].tobytes()
        places = range(0, len(text), 4)
        for gone in {p for n in range(edits + 1) for p in combinations(places, n)}:
            cuts = [-4, *gone, len(text)]
            left.setdefault(b"".join(text[a + 4 : b] for a, b in pairwise(cuts)), []).append(line)
    yield from (np.unique(group) for group in left.values() if len(group) > 1)


def link_group(lines: list[np.ndarray], edits: int = EDITS) -> list[tuple[int, int]]:
    """As :func:`link_lines`, but many unlike lines with a part in common are only compared where they share rare parts too."""
    # Many lines alike have few centres.
    links = link_lines(lines, edits, most=32)
    if links is not None:
        return links
    rest = _without_common_ends(lines)
    groups = list(_rare_buckets(rest, edits))
    if sum(len(group) ** 2 for group in groups) > len(lines) ** 2 / 4:
        return link_lines(lines, edits)
    return [(int(group[i]), int(group[j])) for group in groups for i, j in link_lines([rest[k] for k in group], edits)]


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each group, from rows sorted by group."""

    def links(ids: list[int], lines: list[str]) -> list[tuple[int, int]]:
        return [(ids[i], ids[j]) for i, j in link_group([_code_points([x]) for x in lines])]

    group, ids, lines = None, [], []
    for batch in batches:
        found = []
        for bucket, line_id, line in zip(*(batch.column(c).to_pylist() for c in ("bucket", "line_id", "line")), strict=True):
            if bucket != group:
                found += links(ids, lines)
                group, ids, lines = bucket, [], []
            ids.append(line_id)
            lines.append(line)
        yield _as_links(found)
    yield _as_links(links(ids, lines))


def _as_links(found: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*found, strict=True) if found else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _filter_of(ids: DataFrame) -> np.ndarray:
    """A bitmap with the bits of all ``line_id`` set; its size doesn't depend on their number."""
    bit = F.col("line_id").bitwiseAND(FILTER_BITS - 1) + 1  # Spark numbers bits and parts from 1
    parts = ids.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in parts.toLocalIterator():
        at = len(bits) * (part - 1)
        bitmap[at : at + len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def near_copies_of_lines(lines: DataFrame) -> DataFrame:
    """``line_id`` and ``class`` of all lines that others resemble but don't equal.

    ``lines`` has ``line`` and its hash ``line_id``; equal lines have one id.
    """
    spark = lines.sparkSession
    schema = "bucket long, line_id long"
    at = new_work_dir(spark, "line-groups")
    met = (
        lines.mapInArrow(_filed_segments, schema)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "line_id")
        .mapInArrow(_groups_that_meet, schema)
    )
    met.distinct().write.parquet(at)
    met = spark.read.schema(schema).parquet(at)
    wanted = spark.sparkContext.broadcast(_filter_of(met))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = wanted.value
        for batch in batches:
            ids = batch.column("line_id").to_numpy() & (FILTER_BITS - 1)
            yield batch.filter(pa.array((bitmap[ids >> 3] >> (ids & 7).astype(np.uint8) & 1).astype(bool)))

    texts = lines.select("line_id", "line").mapInArrow(likely, "line_id long, line string").dropDuplicates(["line_id"])
    links = (
        met.join(texts, "line_id").repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_linked, "a long, b long")
    )
    return connected_components(links).select(F.col("node").alias("line_id"), F.col("component").alias("class"))


def _kept_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").to_pylist()
        for i, gone in enumerate(batch.column("_gone").to_pylist()):
            if gone:
                drop = set(gone)
                texts[i] = "\n".join(x for n, x in enumerate(texts[i].split("\n")) if n not in drop)
        at = batch.schema.get_field_index("text")
        columns = batch.columns
        columns[at] = pa.array(texts, pa.string())
        yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)


def _row_id() -> Column:
    return F.xxhash64("text", "doc_id")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one; all columns stay.

    Of equal lines, and of lines that are connected by steps of up to ``EDITS``
    edits, the first stays: the one in the document with the least id, at its
    first place there.  Lines of under ``LEAST_CHARS`` characters go only if they
    equal an earlier one and have ``LEAST_WORDS`` words or more.

    Adds ``n_lines``, the lines before, and ``n_removed``.  A text of which nothing
    is left becomes empty.  Null texts stay null, with no lines.  Documents
    without an id come after all others.  Repeated rows are treated alike: what
    stays in one stays in both.  Existing columns of the added names are replaced.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    lines = docs.select(_row_id().alias("row_id"), "doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    long = F.length("line") >= LEAST_CHARS
    lines = lines.where(long | (F.regexp_count("line", F.lit(_WORD)) >= LEAST_WORDS)).withColumn("line_id", F.xxhash64("line"))
    classes = near_copies_of_lines(lines.where(long).select("line_id", "line"))
    found = lines.select("row_id", "doc_id", "place", "line_id").join(classes, "line_id", "left")
    found = found.withColumn("class", F.coalesce("class", "line_id"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_id", "place")
    firsts = found.groupBy("class").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
    gone = (
        found.join(firsts, "class")
        .where("row_id != first.row_id or place != first.place")
        .groupBy("row_id")
        .agg(F.collect_set("place").alias("_gone"))
        .withColumnRenamed("row_id", "_row")
    )
    counted = docs.withColumns({"n_lines": F.coalesce(F.size(F.split("text", "\n")), F.lit(0)), "n_removed": F.lit(0)})
    joined = counted.join(gone, _row_id() == F.col("_row"), "left").drop("_row")
    joined = joined.withColumn("n_removed", F.coalesce(F.size("_gone"), F.lit(0)))
    return joined.mapInArrow(_kept_lines, joined.schema).drop("_gone")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines that repeat earlier ones, and how many were removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)
