import hashlib
import random

import numpy as np

from ledgerstar.llm.centroids import cluster_vectors, from_planes, inertia, inner_products, to_planes

COLUMNS = "vec_id long, embedding array<double>, cluster int, planes string, square double"


def brute_force(rows, clusters, rounds):
    """The same clustering on plain whole numbers, one vector at a time."""
    kept = [(i, [int(np.floor(1024 * x)) for x in v]) for i, v in rows if v and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [vector for _, vector in start[:clusters]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        own = [(nearest(vector)[1], vector) for _, vector in kept]
        for number in {n for n, _ in own}:
            members = [vector for n, vector in own if n == number]
            centroids[number] = [sum(column) // len(members) for column in zip(*members)]
    return sorted((i, nearest(vector)[1], nearest(vector)[0]) for i, vector in kept), centroids


def sample_rows():
    rng = random.Random(4)
    rows = [(i, [rng.gauss(i % 5 - 2, 0.7) for _ in range(64)]) for i in range(150)]
    rows += [(200 + i, rows[3][1]) for i in range(12)]  # equal vectors
    odd = [None, [], [0.5] * 63, [None] * 64, [float("nan")] + [0.0] * 63, [float("inf")] + [0.0] * 63, [0.0] * 64, [-0.0001] * 64]
    return rows + [(300 + i, vector) for i, vector in enumerate(odd)]


def test_planes_keep_values_and_inner_products():
    values = np.random.default_rng(1).integers(-5000, 5000, (40, 64))
    planes = to_planes(values, 14)
    assert (from_planes(planes) == values).all()
    assert (inner_products(planes[:20], planes[20:]) == (values[:20] * values[20:]).sum(axis=1)).all()


def test_clusters_equal_brute_force(spark):
    rows = sample_rows()
    table = spark.createDataFrame([(i, v, 9, "x", 1.0) for i, v in rows], COLUMNS).repartition(5)
    assigned, centroids = cluster_vectors(table, clusters=6, rounds=4)
    expected, expected_centroids = brute_force(rows, 6, 4)
    assert sorted(map(tuple, assigned.collect())) == expected
    assert [row.centroid for row in centroids.orderBy("cluster").collect()] == expected_centroids
    sums = {row.cluster: row for row in inertia(assigned).collect()}
    assert all(row.inertia == sum(d for _, _, d in expected) for row in sums.values())
    assert all(sums[n].cluster_inertia == sum(d for _, c, d in expected if c == n) for n in sums)


def test_few_and_no_vectors(spark):
    two = spark.createDataFrame([(1, [0.25] * 64), (None, [4.0] * 64)], "vec_id long, embedding array<double>")
    assigned, centroids = cluster_vectors(two)
    assert sorted(row.distance for row in assigned.collect()) == [0, 0] and centroids.count() == 2
    assert cluster_vectors(two.where("false"))[0].count() == 0


def test_empty_centroids_stay(spark):
    same = spark.createDataFrame([(i, [1.0] * 64) for i in range(5)], "vec_id long, embedding array<double>")
    assigned, centroids = cluster_vectors(same, clusters=3, rounds=2)
    assert {row.cluster for row in assigned.collect()} == {0}
    assert [row.centroid for row in centroids.collect()] == [[1024] * 64] * 3
