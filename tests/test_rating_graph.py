from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

from cinelytics import jobs


def edge_sets(data_dir):
    movies_of, users_of = defaultdict(set), defaultdict(set)
    for r in pq.read_table(f"{data_dir}/ratings.parquet", columns=["user_id", "movie_id"]).to_pylist():
        movies_of[r["user_id"]].add(r["movie_id"])
        users_of[r["movie_id"]].add(r["user_id"])
    return movies_of, users_of


def test_components_against_union_find(spark, odd_dir):
    movies_of, users_of = edge_sets(odd_dir)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, ms in movies_of.items():
        for m in ms:
            parent[find(("u", u))] = find(("m", m))
    groups = defaultdict(lambda: [set(), set()])
    for m in users_of:
        groups[find(("m", m))][0].add(m)
    for u in movies_of:
        groups[find(("u", u))][1].add(u)
    want = {}
    for ms, us in groups.values():
        for m in ms:
            want[m] = (min(ms), len(ms), len(us))
    got = {r["movie_id"]: (r["component_id"], r["component_movies"], r["component_users"]) for r in jobs.corating_components(spark, odd_dir).collect()}
    assert got == want


def test_pagerank_against_dense_iteration(spark, sf001):
    movies_of, users_of = edge_sets(sf001)
    ids = sorted(users_of)
    idx = {m: i for i, m in enumerate(ids)}
    n = len(ids)
    w = np.zeros((n, n))
    for ms in movies_of.values():
        ms = [idx[m] for m in ms]
        for a in ms:
            for b in ms:
                if a != b:
                    w[a, b] += 1
    rows = w.sum(axis=1)
    p = np.where(rows[:, None] > 0, w / np.where(rows[:, None] > 0, rows[:, None], 1), 1.0 / n)
    s = np.full(n, 1.0 / n)
    for _ in range(1000):
        s = 0.15 / n + 0.85 * s @ p
    got = {r["movie_id"]: r for r in jobs.movie_centrality(spark, sf001).collect()}
    assert set(got) == set(ids)
    assert abs(sum(r["score"] for r in got.values()) - 1.0) < 1e-9
    for m, i in idx.items():
        assert abs(got[m]["score"] - s[i]) < 1e-9
        exact = int((w[i] > 0).sum())
        assert abs(got[m]["est_neighbours"] - exact) <= max(2, 4 * 0.023 * exact)
