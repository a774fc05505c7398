"""Crowded groups dealt out in pairs of blocks, so that no task gets more than two blocks of members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: Tasks to which the members of one large group are dealt out when they learn something of it.
SPREAD = 32


def join_groups(members: DataFrame, groups: DataFrame, key: str, node: str, how: str = "inner") -> DataFrame:
    """The ``members`` with what ``groups`` has in its one row for their ``key``; a large group doesn't meet in one task."""
    groups = groups.withColumn("spread", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    return members.withColumn("spread", F.pmod(F.xxhash64(node), F.lit(SPREAD).cast("long"))).join(groups, [key, "spread"], how).drop("spread")


def pairs_of_blocks(members: DataFrame, settled: DataFrame, block: int) -> DataFrame:
    """Groups (bucket, group, side, node) in which the ``members`` (bucket, node) of each bucket meet.

    ``settled`` (node, class) names classes within which nothing is left to compare.  A bucket's
    largest class is the core.  Its blocks are paired with blocks of other members only,
    so a bucket with a single class has no groups, and work grows with the size
    of the core times what stands outside it.  In a pair of two blocks, members of
    side 0 have to meet those of side 1; where all are of side 0, each meets each.
    """
    members = members.join(settled, "node", "left")
    core = members.where("class is not null").groupBy("bucket", "class").agg(F.count("*").alias("n"))
    core = core.groupBy("bucket").agg(F.max_by("class", F.struct("n", "class")).alias("core"))
    members = join_groups(members, core, "bucket", "node", "left").withColumn("inner", F.coalesce(F.col("class") == F.col("core"), F.lit(False)))
    blocks = lambda counted: F.ceil(F.count(F.when(counted, 1)) / block)
    sizes = members.groupBy("bucket").agg(blocks(~F.col("inner")).alias("outer_blocks"), blocks(F.col("inner")).alias("inner_blocks"))
    dealt = join_groups(members, sizes, "bucket", "node").where("outer_blocks > 0")
    dealt = dealt.withColumn("own", F.expr("pmod(xxhash64(node), if(inner, inner_blocks, outer_blocks)) + if(inner, outer_blocks, 0)"))
    others = F.expr("sequence(0L, if(inner, outer_blocks, outer_blocks + inner_blocks) - 1)")
    pairs = dealt.select("bucket", "node", "own", F.explode(others).alias("other"))
    return pairs.select(
        "bucket",
        F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("group"),
        (F.col("own") > F.col("other")).cast("long").alias("side"),
        "node",
    )
