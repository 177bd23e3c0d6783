import math
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from cinelytics import jobs
from cinelytics.operators.materialize import materialize
from cinelytics.plans import models

VALID = {x / 2 for x in range(1, 11)}


def ratings_rows(data_dir):
    return pq.read_table(f"{data_dir}/ratings.parquet").to_pylist()


def test_bias_model_is_the_exact_minimiser(spark, odd_dir):
    rows = [r for r in ratings_rows(odd_dir) if r["rating"] in VALID]
    users = sorted({r["user_id"] for r in rows})
    movies = sorted({r["movie_id"] for r in rows})
    ui = {u: i for i, u in enumerate(users)}
    mi = {m: len(users) + i for i, m in enumerate(movies)}
    mu = sum(r["rating"] for r in rows) / len(rows)
    size = len(users) + len(movies)
    a = np.eye(size) * 10.0
    b = np.zeros(size)
    for r in rows:
        i, j = ui[r["user_id"]], mi[r["movie_id"]]
        a[i, i] += 1
        a[j, j] += 1
        a[i, j] += 1
        a[j, i] += 1
        b[i] += r["rating"] - mu
        b[j] += r["rating"] - mu
    exact = np.linalg.solve(a, b)
    got = {(r["entity"], r["id"]): r for r in jobs.rating_bias_model(spark, odd_dir).collect()}
    assert len(got) == size
    for u in users:
        assert abs(got[("user", u)]["bias"] - exact[ui[u]]) < 1e-4
    for m in movies:
        assert abs(got[("movie", m)]["bias"] - exact[mi[m]]) < 1e-4
    assert all(abs(r["mu"] - mu) < 1e-12 for r in got.values())


def test_bias_model_takes_few_passes(spark, odd_dir, monkeypatch):
    tables = []
    monkeypatch.setattr(models, "materialize", lambda df: tables.append(materialize(df)) or tables[-1])
    jobs.rating_bias_model(spark, odd_dir)
    # Each pass over the ratings stores one table at least.
    assert len(tables) <= 20


def test_kmeans_laws(spark, odd_dir):
    rows = jobs.movie_kmeans_clusters(spark, odd_dir).collect()
    feats = defaultdict(list)
    for r in ratings_rows(odd_dir):
        if r["rating"] is not None:
            feats[r["movie_id"]].append(r["rating"])
    pts = {m: (sum(v) / len(v), math.log1p(len(v))) for m, v in feats.items()}
    assert {r["movie_id"] for r in rows} == set(pts)
    members = defaultdict(list)
    for r in rows:
        members[r["cluster"]].append(pts[r["movie_id"]])
    centers = {c: (sum(p[0] for p in v) / len(v), sum(p[1] for p in v) / len(v)) for c, v in members.items()}
    assert len(centers) == min(8, len(set(pts.values())))
    for r in rows:
        p = pts[r["movie_id"]]
        own = math.dist(p, centers[r["cluster"]])
        assert abs(own - r["distance"]) < 1e-6
        assert all(own <= math.dist(p, c) + 1e-9 for c in centers.values())


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_rating_prediction_beats_mean(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    df = jobs.rating_prediction_model(spark, data_dir).collect()
    rows = ratings_rows(data_dir)
    cut = 1451606400  # 2016-01-01T00:00:00Z
    train = [r for r in rows if r["rating"] in VALID and r["rated_at"].timestamp() < cut]
    mean = sum(r["rating"] for r in train) / len(train)
    assert df and all(0.5 <= r["prediction"] <= 5.0 for r in df)
    model = math.sqrt(sum((r["rating"] - r["prediction"]) ** 2 for r in df) / len(df))
    base = math.sqrt(sum((r["rating"] - mean) ** 2 for r in df) / len(df))
    assert model <= 0.95 * base


def test_recommendations_hit_rate(spark, sf001):
    rows = ratings_rows(sf001)
    cut = 1451606400
    train = [r for r in rows if r["rated_at"].timestamp() < cut]
    later = [r for r in rows if r["rated_at"].timestamp() >= cut]
    seen = defaultdict(set)
    for r in train:
        seen[r["user_id"]].add(r["movie_id"])
    counts = defaultdict(int)
    for r in train:
        counts[r["movie_id"]] += 1
    popular = sorted(counts, key=lambda m: (-counts[m], m))
    recs = defaultdict(list)
    for r in jobs.top_n_recommendations(spark, sf001).collect():
        recs[r["user_id"]].append((r["rank"], r["movie_id"], r["score"]))
    assert set(recs) == set(seen)
    for u, lst in recs.items():
        lst.sort()
        assert [x[0] for x in lst] == list(range(1, 11))
        ids = [x[1] for x in lst]
        assert len(set(ids)) == 10 and not set(ids) & seen[u] and set(ids) <= set(counts)
        assert all(lst[i][2] >= lst[i + 1][2] for i in range(9))
    liked_later = defaultdict(set)
    for r in later:
        if r["rating"] is not None and r["rating"] >= 4.0:
            liked_later[r["user_id"]].add(r["movie_id"])
    judged = [u for u in liked_later if u in seen]
    ours = sum(bool(liked_later[u] & {x[1] for x in recs[u]}) for u in judged)
    base = sum(bool(liked_later[u] & set([m for m in popular if m not in seen[u]][:10])) for u in judged)
    assert ours >= 0.8 * base


def _auc(labels, scores):
    pos = [s for l, s in zip(labels, scores) if l == 1]
    neg = [s for l, s in zip(labels, scores) if l == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_drama_classifier_auc(spark, sf001):
    rows = jobs.genre_from_synopsis_classifier(spark, sf001).collect()
    assert rows and all(r["movie_id"] % 5 == 0 and 0.0 <= r["probability"] <= 1.0 for r in rows)
    assert _auc([r["label"] for r in rows], [r["probability"] for r in rows]) >= 0.70


def test_revenue_regressor_r2(spark, sf001):
    rows = jobs.revenue_regressor(spark, sf001).collect()
    assert rows and all(r["movie_id"] % 5 == 0 for r in rows)
    mean = sum(r["actual"] for r in rows) / len(rows)
    ss_res = sum((r["actual"] - r["predicted"]) ** 2 for r in rows)
    ss_tot = sum((r["actual"] - mean) ** 2 for r in rows)
    assert 1 - ss_res / ss_tot >= 0.4
