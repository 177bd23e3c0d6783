import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinelytics.llm import clustering, whitening

LENGTH = 12
SCHEMA = "vec_id long, embedding array<float>, label int, ids string, block int, cluster int"


def rows_of(vectors):
    """Rows with columns whose names an operator may use itself."""
    return [(i, v, 0, "x", 1, 2) for i, v in vectors]


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(5)
    # Four well separated groups of which one holds half the rows, then equal vectors under different identifiers.
    centres = random.normal(size=(4, LENGTH))
    found = [(i, (centres[max(0, i % 8 - 4)] + random.normal(size=LENGTH) / 9).astype(np.float32).tolist()) for i in range(900)]
    return found + [(1000 + i, found[0][1]) for i in range(40)] + [(7, found[7][1])]


@pytest.fixture(scope="module")
def odd(vectors):
    unusable = [None, [], [1.0, None] + [0.0] * (LENGTH - 2), [math.nan] * LENGTH, [math.inf] + [0.0] * (LENGTH - 1), [1.0, 2.0]]
    return vectors + [(2000 + i, v) for i, v in enumerate(unusable)] + [(None, vectors[3][1])]


def usable(rows, scale=1024):
    kept = [(i, v) for i, v in rows if v and len(v) == LENGTH and all(c is not None and math.isfinite(c) for c in v)]
    return [i for i, _ in kept], np.floor(scale * np.array([v for _, v in kept], float)).astype(int)


def test_whitened_vectors_equal_those_of_a_direct_decomposition(spark, odd):
    got = whitening.whiten(spark.createDataFrame(rows_of(odd), SCHEMA).repartition(5), components=3).collect()
    ids, x = usable(odd)
    x += 100_000
    n, sums = len(x), x.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - sums / n) @ directions[:, :-4:-1] / np.sqrt(values[:-4:-1])
    assert len(got) == 3 * n and all(r.n == n and r.identity_error < 1e-10 for r in got)
    key = lambda r: (r[0] is None, r[0] or 0)
    for component in (1, 2, 3):
        mine = sorted((r.vec_id, abs(r.whitened), r.deviation) for r in got if r.component == component and r.vec_id is not None)
        theirs = sorted((i, abs(w), int(((n * v - sums) ** 2).sum())) for i, w, v in zip(ids, want[:, component - 1], x) if i is not None)
        assert [r[0] for r in mine] == [r[0] for r in theirs] and [r[2] for r in mine] == [r[2] for r in theirs]
        assert [r[1] for r in mine] == pytest.approx([r[1] for r in theirs], abs=1e-9)
        assert {r.explained for r in got if r.component == component}.pop() == pytest.approx(values[-component] / values.sum())


def test_equal_variances_and_too_few_vectors_are_whitened_too(spark):
    # Every direction has the same variance, so no subspace stands out.
    even = [(2 * d + s, [float(d == e) * (1 - 2 * s) for e in range(LENGTH)]) for d in range(LENGTH) for s in (0, 1)]
    got = whitening.whiten(spark.createDataFrame(rows_of(even), SCHEMA), components=2)
    assert got.count() == 4 * LENGTH and got.agg(F.max("identity_error")).first()[0] < 1e-10
    # Two vectors differ in one direction only, one or none in no direction.
    assert [whitening.whiten(spark.createDataFrame(rows_of(even[:k]), SCHEMA)).count() for k in (0, 1, 2)] == [0, 0, 2]


def clusters_by_brute_force(ids, x, k, rounds):
    digest = lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest()
    first = sorted((i is None, "" if i is None else digest(i), v.tobytes(), v.tolist()) for i, v in zip(ids, x))[:k]
    centroids = np.array([f[3] for f in first])
    for left in range(rounds, -1, -1):
        distances = ((x[:, None] - centroids) ** 2).sum(axis=2)
        cluster = distances.argmin(axis=1)
        if left:
            centroids = np.array([x[cluster == c].sum(axis=0) // (cluster == c).sum() if (cluster == c).any() else centroids[c] for c in range(len(centroids))])
    return cluster, distances.min(axis=1), centroids


@pytest.mark.parametrize("k", [1, 6, 2000])
def test_clusters_equal_brute_force(spark, odd, k):
    if k > len(odd):
        odd = odd[:20] + odd[-8:]
    got = clustering.cluster_vectors(spark.createDataFrame(rows_of(odd), SCHEMA).repartition(5), clusters=k, rounds=4, length=LENGTH).collect()
    ids, x = usable(odd)
    cluster, distance, centroids = clusters_by_brute_force(ids, x, k, 4)
    assert sorted((str(r.vec_id), r.cluster, r.distance) for r in got) == sorted((str(i), int(c), int(d)) for i, c, d in zip(ids, cluster, distance))
    for r in got:
        assert r.inertia == distance.sum() and r.cluster_inertia == distance[cluster == r.cluster].sum()
        assert r.centroid_sha256 == hashlib.sha256(",".join(map(str, centroids[r.cluster].tolist())).encode()).hexdigest()


def test_no_usable_vectors_give_no_clusters(spark, odd):
    none = spark.createDataFrame(rows_of([(1, None), (2, [1.0])]), SCHEMA)
    assert clustering.cluster_vectors(none, length=LENGTH).count() == 0
    assert clustering.cluster_vectors(none.limit(0), length=LENGTH).count() == 0


def test_bounds_rule_out_most_distances_but_never_the_nearest(vectors):
    _, x = usable(vectors)
    centroids = np.array([x[x[:, 0].argsort()[i]] for i in range(0, 900, 100)])
    pivots = centroids[::-1]
    pairs = clustering.pivot_pairs(pivots)
    to_pivots = np.sqrt([clustering.squared_distances(x, p) for p in pivots]).T
    exact = np.array([clustering.squared_distances(x, c) for c in centroids]).T
    assert (clustering.lower_bounds(to_pivots, centroids, pivots, pairs) <= exact).all()
    cluster, distance, compared = clustering.nearest(x, to_pivots, centroids, pivots, pairs)
    assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
    assert compared < exact.size / 2
