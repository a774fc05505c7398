"""Clusters of subscriber lines by the shape of their daily download.

Each line's 24 hourly volume shares form a vector; k-means with squared
Euclidean distance groups similar shapes.  Spark MLlib's distributed
k-means (k-means|| initialisation) does the bulk of the work.  A few
Lloyd rounds written as DataFrame aggregations then confirm a fixed point:
every line is assigned to its nearest center (lowest index on ties), every
center is the mean of its members, and an empty cluster is re-seeded with
the line farthest from its center.  Only the k centers, k x 24 numbers,
ever reach the driver; the profiles are checkpointed once so each round
reads them instead of re-aggregating the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netusage.operators.services import service_hourly_profile
from netusage.schema import DL
from netusage.session import shared_dir


#: Movement of a center's coordinate that counts as none.
STILL = 1e-9


def _centers_literal(centers: list[list[float]]) -> Column:
    return F.array(*[F.array(*[F.lit(float(x)) for x in center]) for center in centers])


def _squared_distance(center: Column, vector: Column) -> Column:
    diffs = F.zip_with(center, vector, lambda a, b: (a - b) * (a - b))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, x: acc + x)


def assign(points: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Nearest center (lowest index on ties) and squared distance per point."""
    distances = F.transform(_centers_literal(centers), lambda c: _squared_distance(c, F.col("v")))
    with_d = points.withColumn("d", distances)
    nearest = F.array_min("d")
    return with_d.select(
        "SERVICE_ID",
        "v",
        (F.array_position("d", nearest) - 1).cast("int").alias("cluster"),
        nearest.alias("distance"),
    )


def _means(assigned: DataFrame, dimensions: int) -> dict[int, list[float]]:
    sums = assigned.groupBy("cluster").agg(*[F.avg(F.get("v", i)).alias(f"m{i}") for i in range(dimensions)])
    return {row["cluster"]: [row[f"m{i}"] for i in range(dimensions)] for row in sums.collect()}


def lloyd_fixed_point(points: DataFrame, centers: list[list[float]]) -> DataFrame:
    """Iterate assignment and mean updates until the centers stop moving.

    Means added up in another order differ in their last bits, so a center
    stands still once no coordinate moves by more than ``STILL``.
    """
    k = len(centers)
    while True:
        assigned = assign(points, centers)
        means = _means(assigned, len(centers[0]))
        missing = [c for c in range(k) if c not in means]
        if missing:
            far = assigned.orderBy(F.col("distance").desc(), F.col("SERVICE_ID")).limit(len(missing)).collect()
            for cluster, row in zip(missing, far):
                means[cluster] = list(row["v"])
        updated = [means[c] for c in range(k)]
        if all(abs(a - b) <= STILL for old, new in zip(centers, updated) for a, b in zip(old, new)):
            return assigned.select("SERVICE_ID", "cluster", "distance")
        centers = updated


def hourly_profile_clusters(lines: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Cluster number and squared distance to its center per download line.

    Lines whose volumes include ``nan`` or an infinity have a null cluster.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    spark = lines.sparkSession
    shared_dir(spark)
    profiles = service_hourly_profile(lines).where((F.col("direction") == DL) & F.col("hour_share").isNotNull())
    every = profiles.select("SERVICE_ID", F.col("hour_share").alias("v")).checkpoint()
    finite = F.forall("v", lambda x: F.abs(x) < float("inf"))
    points, others = every.where(finite), every.where(~finite)
    unclustered = others.select("SERVICE_ID", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance"))
    distinct = points.select("v").distinct().limit(k).count()
    if distinct == 0:
        return unclustered
    model = KMeans(k=min(k, distinct), seed=seed, maxIter=50, tol=0.0, featuresCol="features").fit(
        points.select(array_to_vector("v").alias("features"))
    )
    centers = [list(map(float, c)) for c in model.clusterCenters()]
    return lloyd_fixed_point(points, centers).unionByName(unclustered)
