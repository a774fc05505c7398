"""A Merkle manifest of a corpus: one root hash, and for each document the proof that it belongs to it.

Documents are leaves in order of their ids, a tree for each language, and the
languages' roots form the tree above.  A leaf's place is found without sorting
the leaves.  Ids are gathered in bitmaps of 64 bits, of which only those with a
bit set are stored, and a directory of bit counts says how many ids come before each.
A leaf's rank is that number plus the bits below its own.  Leaves then go to arrays
of slots, keyed by language and rank, and each array is reduced to one node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netusage.session import new_work_dir

#: Levels of the tree that an array of slots is reduced by: 4096 slots in an array.
LEVELS = 12
#: What a leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

#: Bits of a number that one level of the directory resolves: at most 65,536 rows for each entry above.
_STEP = 16
_DIGEST = 32
#: A node on the way up has no partner, one on its right, or one on its left.
_ALONE, _RIGHT, _LEFT = range(3)


def digest(*inputs: bytes) -> bytes:
    """SHA-256 of digests joined as hexadecimal text."""
    return hashlib.sha256("".join(x.hex() for x in inputs).encode()).digest()


def leaf_hash(changed: dict[str, Column] = {}) -> Column:
    """SHA-256 over a document's fields, each with its length in bytes, or ``-`` for null."""
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    sized = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.unhex(F.sha2(F.concat(*sized), 256))


def _before(counts: DataFrame, keys: list[str], steps: int = 4) -> DataFrame:
    """The directory: for each ``at`` of a group, how many of its members (``n``) lie at smaller ones."""
    upper = [*keys, "above"]
    counts = counts.withColumn("above", F.shiftright("at", _STEP) if steps > 1 else F.lit(0).cast("long"))
    earlier = Window.partitionBy(*upper).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    inside = counts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    if steps == 1:
        return inside.drop("above")
    above = _before(counts.groupBy(*upper).agg(F.sum("n").alias("n")).withColumnRenamed("above", "at"), keys, steps - 1)
    above = above.select(*keys, F.col("at").alias("above"), F.col("before").alias("more"))
    return inside.join(above, upper).withColumn("before", F.col("before") + F.col("more")).drop("above", "more")


def with_ranks(rows: DataFrame, keys: list[str], orders: list[str]) -> DataFrame:
    """``rows`` with ``rank``: how many rows with the same ``keys`` come before, by the ``orders`` in turn.

    All columns named must be free of nulls, the orders whole numbers of which the
    last has no ties.  Only rows that share a bitmap with a tie look at further orders.
    """
    number, *further = orders
    placed = rows.withColumns({"at": F.shiftright(number, 6), "bit": F.expr(f"cast({number} & 63 as int)")})
    bits = F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits")
    words = placed.groupBy(*keys, "at").agg(bits, F.count("*").alias("n")).checkpoint()
    found = placed.join(_before(words, keys), [*keys, "at"])
    below = F.expr("cast(bit_count(bits & ~shiftleft(-1L, bit)) as long)")
    spare = ["at", "bit", "bits", "n", "before"]
    if not further or words.where("bit_count(bits) < n").isEmpty():
        return found.withColumn("rank", F.col("before") + below).drop(*spare)
    single = found.where("bit_count(bits) = n").withColumn("rank", F.col("before") + below).drop(*spare)
    # Of the few bitmaps with ties, count the rows of each id.
    tied = found.where("bit_count(bits) < n")
    ids = tied.groupBy(*keys, "at", number).agg(F.count("*").alias("same"))
    smaller = Window.partitionBy(*keys, "at").orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    ids = ids.select(*keys, number, F.coalesce(F.sum("same").over(smaller), F.lit(0)).alias("lower"))
    start = tied.join(ids, [*keys, number]).withColumn(f"{number}_start", F.col("before") + F.col("lower")).drop(*spare, "lower")
    inner = with_ranks(start, [*keys, number], further)
    return single.unionByName(inner.withColumn("rank", F.col("rank") + F.col(f"{number}_start")).drop(f"{number}_start"))


def reduce_slots(nodes: list[bytes], levels: int | None) -> tuple[bytes, np.ndarray]:
    """The node that an array of nodes comes to, and each one's way up: pairs of a side and the partner there.

    An array that holds all nodes of its tree has no number of ``levels`` and ends with
    a single node; others are reduced by so many levels, however few nodes they have.
    """
    at = np.arange(len(nodes))
    steps = []
    while len(nodes) > 1 if levels is None else len(steps) < levels:
        level = np.frombuffer(b"".join(nodes), np.uint8).reshape(-1, _DIGEST)
        partner = at ^ 1
        alone = partner >= len(nodes)
        side = np.where(alone, _ALONE, np.where(partner > at, _RIGHT, _LEFT)).astype(np.uint8)
        siblings = level[np.where(alone, at, partner)] * ~alone[:, None]
        steps.append(np.concatenate([side[:, None], siblings], axis=1).astype(np.uint8))
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        at = at >> 1
    return nodes[0], np.concatenate(steps, axis=1) if steps else np.empty((len(at), 0), np.uint8)


def fold(node: bytes, path: bytes) -> bytes:
    """The root that a node comes to with the partners on its way up."""
    for i in range(0, len(path), _DIGEST + 1):
        side, partner = path[i], path[i + 1 : i + 1 + _DIGEST]
        node = digest(node) if side == _ALONE else digest(node, partner) if side == _RIGHT else digest(partner, node)
    return node


def partners(path: bytes) -> list[bytes]:
    """The partners on a node's way up, from the lowest level on."""
    size = _DIGEST + 1
    return [path[i + 1 : i + size] for i in range(0, len(path), size) if path[i] != _ALONE]


def _reduced(table: pa.Table) -> pa.Table:
    """One array of slots: every node's way up within it, and the node that the array comes to with slot 0."""
    slots = table.column("slot").to_numpy()
    order = np.empty(len(slots), np.int64)
    order[slots] = np.arange(len(slots))
    nodes = table.column("node").to_pylist()
    top, paths = reduce_slots([nodes[i] for i in order], table.column("levels")[0].as_py())
    ways = pa.array([paths[slot].tobytes() for slot in slots], pa.binary())
    tops = pa.array([top if slot == 0 else None for slot in slots], pa.binary())
    kept = table.drop_columns(["node", "levels"]).append_column("leaf", table.column("node"))
    return kept.append_column("path", ways).append_column("top", tops)


def _reduce_level(nodes: DataFrame, sizes: DataFrame, levels: int) -> DataFrame:
    """Reduce the nodes (``tree``, ``rank``, ``node``) of all trees by one array of slots each; written, and read back.

    ``sizes`` has the number of nodes (``size``) of each tree.
    """
    keyed = nodes.join(sizes, "tree").select(
        *[c for c in nodes.columns if c != "rank"],
        F.shiftright("rank", levels).alias("place"),
        F.col("rank").bitwiseAND(F.lit((1 << levels) - 1)).alias("slot"),
        F.when(F.col("size") > 1 << levels, levels).alias("levels"),
    )
    kept = [f for f in keyed.schema if f.name not in ("node", "levels")]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), "leaf binary, path binary, top binary"])
    at = new_work_dir(nodes.sparkSession, "manifest")
    # Dealt out anew, because the join may have brought each tree to one task.
    keyed.repartition("tree", "place").groupBy("tree", "place").applyInArrow(_reduced, schema).write.parquet(at)
    return nodes.sparkSession.read.schema(schema).parquet(at)


def _ways_up(level: DataFrame, sizes: DataFrame, most: int, levels: int) -> tuple[DataFrame, DataFrame]:
    """For the arrays of a reduced level, the rest of the way to the tree's root, and the roots of all trees.

    ``most`` is the number of nodes in the largest tree.
    """
    tops = level.where("slot = 0").select("tree", F.col("place").alias("rank"), F.col("top").alias("node"))
    if most <= 1 << levels:
        ways = tops.select("tree", F.col("rank").alias("place"), F.lit(b"").alias("above"))
        return ways, tops.select("tree", F.col("node").alias("root"))
    fewer = sizes.withColumn("size", F.shiftright(F.col("size") + (1 << levels) - 1, levels))
    upper = _reduce_level(tops, fewer, levels)
    above, roots = _ways_up(upper, fewer, (most + (1 << levels) - 1) >> levels, levels)
    place = F.shiftleft("place", levels) + F.col("slot")
    ways = upper.join(above, ["tree", "place"]).select("tree", place.alias("place"), F.concat("path", "above").alias("above"))
    return ways, roots


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Proofs in their published form, and the roots that the received leaves come to."""
    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("doc_id", "leaf", "received", "path", "subroot", "root"))
        rows = [
            (doc_id, leaf.hex(), subroot.hex(), root.hex(), digest(*partners(path)).hex(), fold(received, path).hex())
            for doc_id, leaf, received, path, subroot, root in zip(*columns, strict=True)
        ]
        names = ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root"]
        types = [pa.int64(), *[pa.string()] * 5]
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def verified_manifest(docs: DataFrame, received: dict[str, Column] = {}, levels: int = LEVELS) -> DataFrame:
    """The manifest of ``docs``, checked against the fields that a receiver holds.

    ``received`` names fields that came otherwise than published, as columns of
    ``docs``; all others came as they are.  One row for every document: ``doc_id``;
    ``leaf``, its hash; ``subroot``, the root of its language; ``root`` of the corpus;
    ``proof_sha256`` over the partners on its way up; ``folded_root``, what the
    received fields come to with these partners; ``verified``, whether that is the root.

    Documents without an id come first in their language.  Those with the same id,
    or none, are ordered by their hashes.  Documents without a language have a
    tree of their own, the first one.  Other columns play no part.
    """
    spark = docs.sparkSession
    whole = {name: docs[name] for name in FIELDS}
    same = F.lit(True)
    for name, value in received.items():
        same &= value.cast("string").eqNullSafe(whole[name].cast("string"))
    leaves = docs.select(
        "doc_id",
        F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit("")).alias("tree"),
        leaf_hash().alias("node"),
        F.when(~same, leaf_hash(received)).alias("received"),
        F.monotonically_increasing_id().alias("_row"),
    )
    at = new_work_dir(spark, "leaves")
    leaves.write.parquet(at)
    leaves = spark.read.schema(leaves.schema).parquet(at).withColumns(
        {
            "_id": F.coalesce("doc_id", F.lit(-(1 << 63))),
            # 60 bits of the hash tell documents with the same id apart, then all equal ones get a number each.
            "_hash": F.conv(F.substring(F.hex("node"), 1, 15), 16, 10).cast("long"),
        }
    )
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("size")).checkpoint()
    most = sizes.agg(F.max("size")).first()[0] or 0
    ranked = with_ranks(leaves, ["tree"], ["_id", "_hash", "_row"]).drop("_id", "_hash", "_row")
    level = _reduce_level(ranked, sizes, levels)
    above, subroots = _ways_up(level, sizes, most, levels)
    subroots = subroots.checkpoint()
    # The languages' roots, in the order of their names, are the leaves of the last tree.
    first = Window.orderBy("tree")
    tops = subroots.select(F.lit("").alias("tree"), (F.row_number().over(first) - 1).cast("long").alias("rank"), F.col("root").alias("node"), F.col("tree").alias("of"))
    n_trees = tops.groupBy("tree").agg(F.count("*").alias("size")).checkpoint()
    last = _reduce_level(tops, n_trees, levels)
    over, root = _ways_up(last, n_trees, (n_trees.first() or {"size": 0})["size"], levels)
    ends = last.join(over, ["tree", "place"]).join(root, "tree")
    ends = ends.select(F.col("of").alias("tree"), F.col("leaf").alias("subroot"), "root", F.concat("path", "above").alias("last"))
    rows = level.join(above.join(ends, "tree"), ["tree", "place"]).select(
        "doc_id", "leaf", F.coalesce("received", "leaf").alias("received"), F.concat("path", "above", "last").alias("path"), "subroot", "root"
    )
    schema = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"
    return rows.mapInArrow(_checked, schema).withColumn("verified", F.col("folded_root") == F.col("root"))
