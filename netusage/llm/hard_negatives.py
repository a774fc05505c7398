"""Hard negatives for training retrieval models, found through an inverted multi-index.

Vectors are dealt out to shards.  A shard splits them in halves and learns a
codebook for each half; a pair of codewords is a cell.  An anchor's score with a
cell is at most the sum of two half scores: with each codeword, plus the anchor's
half length times the greatest distance of a vector from that codeword.  Cells are
visited from the highest sum on, with a heap over pairs of places in the two sorted
lists, until no unseen cell can change the answer.  So the answer is that of
comparing the anchor with every vector.

Scores are whole numbers, so that they tie, and order, alike on every machine.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netusage.session import new_work_dir

#: Vectors in a shard at most, on average; smaller tables are still spread over all cores.
SHARD = 100_000
#: Vectors in a cell on average.
CELL = 256
#: Whole steps from 0 to 1 in a vector's components.
STEPS = 256

_FOUND = "anchor_id long, positive_id long, positive_score long, other_id long, score long"


def _codebook(half: np.ndarray, rounds: int = 4) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codewords of half vectors, the codeword of each, and the greatest distance from each codeword."""
    first = np.random.default_rng(1).permutation(len(half))[: max(1, round((len(half) / CELL) ** 0.5))]
    words = half[first].copy()
    for last in [*[False] * rounds, True]:
        away = (half**2).sum(1)[:, None] - 2 * half @ words.T + (words**2).sum(1)
        code = away.argmin(1)
        if last:
            break
        sums, counts = np.zeros_like(words), np.bincount(code, minlength=len(words))
        np.add.at(sums, code, half)
        words[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    radii = np.zeros(len(words))
    np.maximum.at(radii, code, np.sqrt(((half - words[code]) ** 2).sum(1)))
    return words, code, radii


class MultiIndex:
    """The vectors of a shard by cell, with what bounds the scores of each cell."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.middle = vectors.shape[1] // 2
        self.halves = [_codebook(half) for half in (vectors[:, : self.middle], vectors[:, self.middle :])]
        (words, code, _), (others, other_code, _) = self.halves
        self.width = len(others)
        cell = code * self.width + other_code
        order = np.lexsort((ids, cell))
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.ends = np.searchsorted(cell[order], np.arange(len(words) * self.width + 1))
        self.longest = (vectors**2).sum(1).max()

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, slice]]:
        """All cells that hold vectors, from the highest bound of their scores on."""
        bounds = []
        for half, (words, _, radii) in zip((anchor[: self.middle], anchor[self.middle :]), self.halves, strict=True):
            length = np.sqrt(half @ half)
            # Room for rounding: a bound may be too high, but never too low.
            bound = words @ half + length * (radii + 1e-9 * (radii + np.sqrt((words**2).sum(1)))) + 1e-6
            order = np.argsort(-bound, kind="stable")
            bounds.append((order.tolist(), bound[order].tolist()))
        (first, high), (second, low) = bounds
        heap, seen = [(-high[0] - low[0], 0, 0)], {(0, 0)}
        while heap:
            bound, i, j = heapq.heappop(heap)
            for place in ((i + 1, j), (i, j + 1)):
                if place[0] < len(first) and place[1] < len(second) and place not in seen:
                    seen.add(place)
                    heapq.heappush(heap, (-high[place[0]] - low[place[1]], *place))
            cell = first[i] * self.width + second[j]
            if self.ends[cell] < self.ends[cell + 1]:
                yield -bound, slice(self.ends[cell], self.ends[cell + 1])

    def best(self, anchor: np.ndarray, wanted, windows: list[tuple[int, int]], most: int) -> list[list[tuple[int, int]]]:
        """For each window of scores (lowest, highest), its first ``most`` vectors as (-score, id), best first.

        ``wanted`` tells from ids and labels which vectors count.  A window is settled once it is
        full of scores above all unseen ones, or once these lie below it.
        """
        found = [[] for _ in windows]
        open_windows = list(range(len(windows)))
        # Sums of products stay within the product of both lengths; below 2^53 floating point holds them exactly.
        exact = max(self.longest, anchor @ anchor) < 1 << 53
        for bound, cell in self.cells(anchor):
            open_windows = [
                w for w in open_windows if bound >= windows[w][0] and (len(found[w]) < most or bound >= -found[w][-1][0])
            ]
            if not open_windows:
                break
            scores = self.vectors[cell] @ anchor if exact else self.vectors[cell].astype(np.int64) @ anchor.astype(np.int64)
            ok = wanted(self.ids[cell], self.labels[cell])
            for w in open_windows:
                lowest, highest = windows[w]
                if len(found[w]) == most:
                    lowest = max(lowest, -found[w][-1][0])
                here = np.flatnonzero(ok & (scores >= lowest) & (scores <= highest))
                if len(here) > most:
                    # Rows of a cell are in order of their ids, so a stable sort leaves ties in that order.
                    here = here[np.argsort(-scores[here], kind="stable")[:most]]
                more = zip((-scores[here]).astype(np.int64).tolist(), self.ids[cell][here].tolist(), strict=True)
                found[w] = sorted([*found[w], *more])[:most]
        return found


def _searched(lowest: int, highest: int, most: int):
    """A function for shards: rows sorted so that the vectors to search come before the anchors.

    Anchors without positives look for these, others for negatives of each of theirs.
    """

    def answer(index: MultiIndex, row: dict) -> list[tuple]:
        anchor, own, label = np.array(row["vector"]), row["id"], row["label"]
        if row["positives"] is None:
            least = -(1 << 62)
            (found,) = index.best(anchor, lambda ids, labels: (labels == label) & (ids != own), [(least, -least)], most)
            return [(own, None, None, other, -score) for score, other in found]
        # 100 * score lies between `lowest` and `highest` hundredths of the positive's.
        windows = [(-(-lowest * s // 100), highest * s // 100) for s in row["scores"]]
        found = index.best(anchor, lambda ids, labels: labels != label, windows, most)
        pairs = zip(row["positives"], row["scores"], found, strict=True)
        return [(own, positive, s, other, -score) for positive, s, rows in pairs for score, other in rows]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, index = None, [], None
        for batch in batches:
            found = []
            keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("shard", "dims", "is_anchor")])
            starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0))) if batch.num_rows else []
            for at, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
                here, part = tuple(keys[:2, at]), batch.slice(at, end - at)
                if here != shard:
                    shard, parts, index = here, [], None
                if not keys[2, at]:
                    vectors = part.column("vector").flatten().to_numpy().reshape(len(part), -1)
                    parts.append((part.column("id").to_numpy(), part.column("label").to_numpy(), vectors))
                elif parts or index:
                    if index is None:
                        index, parts = MultiIndex(*(np.concatenate(x) for x in zip(*parts, strict=True))), []
                    found += [x for row in part.to_pylist() for x in answer(index, row)]
            columns = zip(*found, strict=True) if found else [[]] * 5
            names = ["anchor_id", "positive_id", "positive_score", "other_id", "score"]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return run


def usable_vectors(vectors: DataFrame, steps: int = STEPS) -> DataFrame:
    """Rows (id, label, dims, vector) of ``vec_id``, ``label`` and ``embedding``, components in whole steps.

    Left out are rows with a null, also within the vector, a component that isn't finite, no
    component at all, or a length at which a score could pass 64 bits.  Of rows with
    the same id, the one with the least label and vector stays.
    """
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * steps).cast("double"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < 1e7))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("embedding") > 0) & finite)
    rows = rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))
    rows = rows.where(length < float(1 << 62))
    return rows.groupBy("id").agg(F.min(F.struct("label", "vector")).alias("x")).select(
        "id", "x.label", F.size("x.vector").alias("dims"), "x.vector"
    )


def mine_hard_negatives(
    vectors: DataFrame, anchors_every: int = 100, most: int = 5, lowest: int = 80, highest: int = 100, steps: int = STEPS
) -> DataFrame:
    """For each anchor and each of its nearest positives, the nearest vectors of other labels that aren't too near.

    Anchors are the rows whose ``vec_id`` is divisible by ``anchors_every``.  An anchor's positives
    are its ``most`` best rows of the same label.  A negative's score is at least
    ``lowest`` and at most ``highest`` per cent of the positive's, so that unlabelled
    matches, which would score higher, are left out.  Ties go to the smaller id.

    Columns: ``anchor_id``, ``positive_id``, ``rank`` of the negative from 1, ``negative_id``,
    ``positive_score``, ``negative_score``.  See :func:`usable_vectors` for rows that take no
    part; vectors of different lengths aren't compared.
    """
    spark = vectors.sparkSession
    at = new_work_dir(spark, "vectors")
    usable_vectors(vectors, steps).write.parquet(at)
    rows = spark.read.schema("id long, label long, dims int, vector array<double>").parquet(at)
    shards = max(spark.sparkContext.defaultParallelism, -(-rows.count() // SHARD))
    none = F.lit(None).cast("array<long>")
    asks = {"positives": none, "scores": none}
    dealt = rows.withColumns({"shard": F.pmod(F.xxhash64("id"), F.lit(shards)), "is_anchor": F.lit(False), **asks})
    anchors = rows.where(F.col("id") % anchors_every == 0)

    def search(asked: DataFrame) -> DataFrame:
        every = F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))
        sent = asked.withColumns({"shard": F.explode(every), "is_anchor": F.lit(True)})
        both = dealt.unionByName(sent).repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("shard", "dims", "is_anchor")
        return both.mapInArrow(_searched(lowest, highest, most), _FOUND)

    def first(found: DataFrame, *keys: str) -> DataFrame:
        best = Window.partitionBy(*keys).orderBy(F.desc("score"), "other_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)

    positives = first(search(anchors.withColumns(asks)), "anchor_id")
    positives = positives.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list("other_id").alias("positives"), F.collect_list("score").alias("scores")
    )
    negatives = first(search(anchors.join(positives, "id")), "anchor_id", "positive_id")
    return negatives.select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
