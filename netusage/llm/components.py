"""Connected components of a graph of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netusage.session import shared_dir


def _hang_on_least(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Tie each node's neighbours to the least node among them and itself.

    ``edges`` point from the larger node ``u`` to the smaller ``v``.  Looking both
    ways, only larger neighbours move; otherwise the node moves with its smaller
    neighbours.  Only a minimum is kept for each node, so hubs cost no memory.
    """
    around = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))) if both_ways else edges
    least = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    tied = around.join(least, "u")
    if both_ways:
        tied = tied.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    else:
        tied = tied.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v")))
    return tied.where("u > v").distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether each node hangs on a single one, which hangs on none."""
    tops = edges.select(F.col("v").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds"))
    ends = tops.unionByName(edges.select(F.col("u").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")))
    return ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds")).where("hangs > 0 and hangs + holds > 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node of the links ``a``-``b``.

    Each round writes its edges to the checkpoint folder, until all nodes of a
    component hang on its least one; the number of rounds grows with the logarithm of the
    longest chain.  Null nodes and links of a node with itself are ignored.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = edges.where("u > v").distinct().checkpoint()
    while not _settled(edges):
        edges = _hang_on_least(_hang_on_least(edges, True), False).checkpoint()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
