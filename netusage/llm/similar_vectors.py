"""Near-duplicate embeddings by cross-polytope hashing.

A vector is rotated at random, by sign changes and fast Hadamard transforms, and
hashed to the axis it then lies nearest to.  Two such axes make a bucket.  A vector
goes to the buckets of its nearest pairs of axes, so that one close to a border is
also found beyond it, and that for several pairs of rotations.  Vectors that meet
in a bucket are compared exactly.

Equal vectors are compared once.  In crowded buckets, most vectors of a tight
cluster lie so near its centre that all of them must be similar: these are counted,
not compared.  What else a crowded bucket holds is dealt out in pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netusage.llm.blocks import pairs_of_blocks
from netusage.llm.components import connected_components
from netusage.llm.words import mix
from netusage.session import new_work_dir
from netusage.sources.tables import read_table

SIMILARITY = 0.98
#: Tables of buckets, rotations for each, and buckets of a vector in each table.  In simulations with 64
#: components, one table missed 2 % of pairs with a cosine of just 0.98, and three tables missed none of 20,000.
TABLES, ROTATIONS, PROBES = 4, 2, 4
#: Vectors compared in one piece of work.
BLOCK = 2000

_ODD = np.uint64(0x9E3779B97F4A7C15)
_HASHED = "node long, copies long, keys array<long>, vector array<double>"


def rotated(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Vectors, filled up to a power of two, after three rounds of random signs and a Hadamard transform each."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    out = np.zeros((len(vectors), size))
    out[:, : vectors.shape[1]] = vectors
    for signs in np.random.default_rng([seed, size]).choice([-1.0, 1.0], (3, size)):
        out *= signs
        step = 1
        while step < size:
            pairs = out.reshape(len(out), -1, 2, step)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(out), size)
            step *= 2
        out /= np.sqrt(size)
    return out


def bucket_keys(vectors: np.ndarray, spaces: np.ndarray) -> np.ndarray:
    """The buckets of unit vectors, table by table, the nearest first; ``spaces`` are hashes that keep vectors apart."""
    keys = np.empty((len(vectors), TABLES * PROBES), np.uint64)
    for table in range(TABLES):
        found, loss = mix(spaces ^ mix(np.full(len(spaces), table + 1, np.uint64)))[:, None], np.zeros((len(vectors), 1))
        for turn in range(ROTATIONS):
            out = rotated(vectors, table * ROTATIONS + turn)
            size = np.abs(out)
            near = np.argsort(-size, axis=1, kind="stable")[:, :PROBES]
            height = np.take_along_axis(size, near, 1)
            axis = (2 * near + (np.take_along_axis(out, near, 1) < 0) + 1).astype(np.uint64)
            # All pairs of what was found so far with this rotation's axes; the least loss of height is nearest.
            loss = (loss[:, :, None] + (height[:, :1] - height)[:, None] ** 2).reshape(len(vectors), -1)
            found = mix(found[:, :, None] * _ODD + axis[:, None]).reshape(len(vectors), -1)
            best = np.argsort(loss, axis=1, kind="stable")[:, :PROBES]
            loss, found = np.take_along_axis(loss, best, 1), np.take_along_axis(found, best, 1)
        # With few components there are fewer buckets than probes; the first then stands again.
        fill = np.repeat(found[:, :1], PROBES - found.shape[1], axis=1)
        keys[:, table * PROBES : (table + 1) * PROBES] = np.concatenate([found, fill], axis=1)
    return keys


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (node, space, copies, embedding) with unit vectors and their buckets."""
    for whole in batches:
        lengths = whole.column("embedding").value_lengths().to_numpy()
        for length in np.unique(lengths):
            batch = whole.filter(pa.array(lengths == length))
            vectors = batch.column("embedding").flatten().to_numpy().astype(float).reshape(len(batch), -1)
            vectors = vectors / np.abs(vectors).max(1)[:, None]
            vectors /= np.sqrt((vectors**2).sum(1))[:, None]
            spaces = mix(batch.column("space").to_numpy().view(np.uint64) + np.uint64(length))
            keys = bucket_keys(vectors, spaces).view(np.int64)
            lists = [pa.array(list(x)) for x in (keys, vectors)]
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("copies"), *lists], names=["node", "copies", "keys", "vector"])


def _met_first(one: np.ndarray, other: np.ndarray, bucket: int) -> np.ndarray:
    """Of pairs that share ``bucket``, those that share no bucket of an earlier table and no smaller one of its own."""
    table = int(np.flatnonzero(one[0] == bucket)[0]) // PROBES
    first = np.ones(len(one), bool)
    for t in range(table + 1):
        x, y = (keys[:, t * PROBES : (t + 1) * PROBES] for keys in (one, other))
        for p in range(PROBES):
            shared = (x[:, p, None] == y).any(1)
            first &= ~shared if t < table else ~(shared & (x[:, p] < bucket))
    return first


def similar_in_group(vectors: np.ndarray, keys: np.ndarray, copies: np.ndarray, balls: np.ndarray, side: np.ndarray, bucket: int, least: float):
    """For each vector of a group, one that it is tied to through similar ones, and how many are similar to it.

    Counted are only pairs that no other bucket counts, and not those within one ball (0 is none).
    Where there are two sides, only vectors of different sides are compared.
    """
    n = len(vectors)
    left, right = (np.flatnonzero(side == s) for s in (0, 1)) if side.any() else (np.arange(n), np.arange(n))
    similar, home, links = np.zeros(n, np.int64), np.arange(n), []
    rows = max(1, 200_000 // max(1, len(right)))
    for at in range(0, len(left), rows):
        i, j = np.nonzero(vectors[left[at : at + rows]] @ vectors[right].T >= least)
        i, j = left[at + i], right[j]
        wanted = ((balls[i] != balls[j]) | (balls[i] == 0)) & (side.any() | (i < j))
        i, j = i[wanted], j[wanted]
        if len(i):
            first = _met_first(keys[i], keys[j], bucket)
            i, j = i[first], j[first]
            similar += np.bincount(i, copies[j], n).astype(np.int64) + np.bincount(j, copies[i], n).astype(np.int64)
            links.append((i, j))
    if links:
        i, j = (np.concatenate(x) for x in zip(*links, strict=True))
        while (home[i] != home[j]).any():
            least_home = np.minimum(home[i], home[j])
            for end in (i, j):
                np.minimum.at(home, home[end], least_home)
            home = home[home]
    return home, similar


def _compared(least: float):
    """From rows sorted by group, each vector (a) that has similar ones, one it is tied to (b), and their number (n)."""

    def result(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks()
        column = lambda name: rows.column(name).to_numpy()
        wide = lambda name: np.asarray(pa.concat_arrays(rows.column(name).chunks).flatten()).reshape(len(rows), -1)
        home, similar = similar_in_group(
            wide("vector"), wide("keys"), column("copies"), column("ball"), column("side"), column("bucket")[0], least
        )
        node, some = column("node"), np.flatnonzero(similar)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (node[some], node[home[some]], similar[some])], names=["a", "b", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, parts = None, []
        for batch in batches:
            keys = batch.column("group").to_numpy()
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else []
            for at, end in zip(starts, [*starts[1:], len(keys)], strict=True):
                if keys[at] != group and parts:
                    yield result(parts)
                    parts = []
                group = keys[at]
                parts.append(batch.slice(at, end - at))
        if parts:
            yield result(parts)

    return run


def _balls(hashed: DataFrame, crowded: DataFrame, least: float) -> DataFrame:
    """Vectors (node, ball) so near the centre of a crowded bucket that all in one ball are similar.

    Two vectors within half the allowed angle of a centre are within the whole of it of each other.
    """
    near = hashed.select("node", "vector", F.explode(F.slice("keys", 1, PROBES)).alias("bucket")).join(crowded, "bucket")
    sums = near.select("bucket", "n", F.posexplode("vector")).groupBy("bucket", "n", "pos").agg(F.sum("col").alias("x"))
    centres = sums.groupBy("bucket").agg(F.transform(F.array_sort(F.collect_list(F.struct("pos", "x"))), lambda p: p.x).alias("centre"))
    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    near = near.join(centres, "bucket")
    half_angle = ((1 + least) / 2) ** 0.5 + 1e-9
    inside = near.where(dot("vector", "centre") >= half_angle * F.sqrt(dot("centre", "centre")))
    return inside.groupBy("node").agg(F.max_by("bucket", F.struct("n", "bucket")).alias("ball"))


def similar_links(hashed: DataFrame, least: float = SIMILARITY, block: int = BLOCK) -> DataFrame:
    """Rows (a, b, n): vector a has n similar ones, repeated ones counted each time, and is tied to b through them.

    The links together connect all similar vectors, and a vector's similar ones are the sum of its n.
    """
    members = hashed.select("node", F.explode(F.array_distinct("keys")).alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    crowded = sizes.where(F.col("n") > block)
    usual = members.join(sizes.where(F.col("n") <= block), "bucket")
    groups = usual.select("bucket", F.col("bucket").alias("group"), F.lit(0).cast("long").alias("side"), "node")
    links = None
    with_balls = hashed.withColumn("ball", F.lit(0).cast("long"))
    if not crowded.isEmpty():
        balls = _balls(hashed, crowded, least).checkpoint()
        groups = groups.unionByName(pairs_of_blocks(members.join(crowded.select("bucket"), "bucket"), balls.withColumnRenamed("ball", "class"), block))
        with_balls = hashed.join(balls, "node", "left").na.fill(0, ["ball"])
        inside = balls.join(hashed.select("node", "copies"), "node")
        whole = inside.groupBy("ball").agg(F.min("node").alias("b"), F.sum("copies").alias("all"))
        links = inside.join(whole, "ball").select(F.col("node").alias("a"), "b", (F.col("all") - F.col("copies")).alias("n"))
    found = (
        groups.join(with_balls, "node")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(_compared(least), "a long, b long, n long")
    )
    return found if links is None else found.unionByName(links)


def similar_vector_classes(vectors: DataFrame, least: float = SIMILARITY, block: int = BLOCK) -> DataFrame:
    """One row for every row of ``vectors`` (``vec_id``, ``embedding``, ``label``): its class of near copies.

    Columns: ``vec_id``; ``n_links``, the other rows of the same label with a cosine of at least ``least``;
    ``component_id``, the least id that can be reached over such links; ``kept``, whether that is the row's own.

    Rows without a label or vector, with a null or infinite component, NaN, or nothing but
    zeros are linked with none.  So are vectors of different lengths.  Repeated rows count as others.
    """
    spark = vectors.sparkSession
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding").withColumn("usable", F.coalesce(usable, F.lit(False)))
    known = rows.where("usable").withColumn("node", F.xxhash64("label", "embedding"))
    spaces = F.first(F.xxhash64("label")).alias("space")
    distinct = known.groupBy("node").agg(spaces, F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    at = new_work_dir(spark, "hashed")
    distinct.mapInArrow(_hashed, _HASHED).write.parquet(at)
    hashed = spark.read.schema(_HASHED).parquet(at)
    links = similar_links(hashed, least, block).checkpoint()
    classes = connected_components(links).withColumnsRenamed({"component": "class"})
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n_links"))
    nodes = known.groupBy("node").agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    nodes = nodes.join(classes, "node", "left").join(counts, "node", "left").withColumn("class", F.coalesce("class", "node"))
    whole = nodes.groupBy("class").agg(F.min("first").alias("component_id"))
    nodes = nodes.join(whole, "class").select("node", "component_id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = known.select("vec_id", "node").join(nodes, "node").select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near copies among all embeddings."""
    return similar_vector_classes(read_table(spark, data_dir, "embeddings"))
