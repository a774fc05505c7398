"""k-means clusters: a fixed point checked by brute force."""

from support import scale_dir
from netusage import catalog as C
from netusage.operators.clusters import lloyd_fixed_point


def _check_fixed_point(assignments, vectors, k):
    members = {}
    for service, cluster, _ in assignments:
        members.setdefault(cluster, []).append(vectors[service])
    centers = {c: [sum(col) / len(vs) for col in zip(*vs)] for c, vs in members.items()}
    distinct = len({tuple(v) for v in vectors.values()})
    if distinct >= k:
        assert sorted(centers) == list(range(k))
    for service, cluster, distance in assignments:
        v = vectors[service]
        d = {c: sum((a - b) ** 2 for a, b in zip(center, v)) for c, center in centers.items()}
        assert abs(d[cluster] - distance) <= 1e-9 + 1e-9 * abs(distance)
        assert d[cluster] <= min(d.values()) + 1e-6


def test_profile_clusters_are_a_fixed_point(spark):
    data_dir = scale_dir("sf0.01")
    profiles = C.service_hourly_profile(spark, data_dir).where("direction = 'DL' AND hour_share IS NOT NULL")
    vectors = {r.SERVICE_ID: list(r.hour_share) for r in profiles.collect()}
    result = [(r.SERVICE_ID, r.cluster, r.distance) for r in C.hourly_profile_clusters(spark, data_dir).collect()]
    assert {s for s, _, _ in result} == set(vectors)
    _check_fixed_point(result, vectors, 8)


def test_empty_cluster_is_reseeded(spark):
    # Small made-up vectors: two groups, and a start where one center has no members.
    rows = [("a", [0.0, 0.0]), ("b", [0.0, 1.0]), ("c", [10.0, 10.0]), ("d", [10.0, 11.0]), ("e", [5.0, 5.0])]
    points = spark.createDataFrame(rows, "SERVICE_ID string, v array<double>")
    out = lloyd_fixed_point(points, [[0.0, 0.5], [10.0, 10.5], [100.0, 100.0]])
    result = [(r.SERVICE_ID, r.cluster, r.distance) for r in out.collect()]
    assert {c for _, c, _ in result} == {0, 1, 2}
    _check_fixed_point(result, dict(rows), 3)


def test_exact_median_with_one_hot_group(spark):
    # Made-up values: one key holds most rows, with repeats, a NaN and even and odd counts.
    import random

    from netusage.operators.trends import exact_median

    random.seed(3)
    rows = [("hot", float(random.randint(0, 500))) for _ in range(3001)]
    rows += [("even", 1.0), ("even", 4.0), ("even", 2.0), ("even", 10.0)]
    rows += [("nan", 1.0), ("nan", float("nan")), ("nan", 2.0)]
    rows += [("nan_mid", 1.0), ("nan_mid", float("nan"))]
    df = spark.createDataFrame(rows, "k string, x double")
    got = {r.k: r.median for r in exact_median(df, ["k"], "x", partitions=16).collect()}

    def median(values):
        ordered = sorted(values, key=lambda v: (v != v, v))
        n = len(ordered)
        a, b = ordered[(n - 1) // 2], ordered[n // 2]
        return a if (a == b or (a != a and b != b)) else (a + b) / 2

    for key in ("hot", "even", "nan", "nan_mid"):
        want = median([x for k, x in rows if k == key])
        assert got[key] == want or (got[key] != got[key] and want != want), (key, got[key], want)
