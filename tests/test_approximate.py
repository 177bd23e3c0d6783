import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from cinelytics import jobs
from cinelytics.plans.approximate import stratified_ratings_sample
from tests.conftest import duck
from tests.helpers import assert_same_rows

FOLDERS = ["sf0.01", "odd"]


def _naive(v):
    return v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo is not None else v


def ratings_rows(data_dir):
    return pq.read_table(f"{data_dir}/ratings.parquet").to_pylist()


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_raters_within_bounds(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    users, rows = defaultdict(set), Counter()
    for r in ratings_rows(data_dir):
        users[r["movie_id"]].add(r["user_id"])
        rows[r["movie_id"]] += 1
    got = {r["movie_id"]: r for r in jobs.approx_distinct_raters_per_movie(spark, data_dir).collect()}
    assert set(got) == set(users)
    big = [m for m in users if len(users[m]) >= 1000]
    within5 = 0
    for m, us in users.items():
        exact, est = len(us), got[m]["est_users"]
        assert got[m]["n_rows"] == rows[m]
        assert abs(est - exact) <= 0.10 * exact
        if exact < 100:
            assert abs(est - exact) <= 2
        if exact >= 1000 and abs(est - exact) <= 0.05 * exact:
            within5 += 1
    assert within5 >= 0.95 * len(big)


def _rank_ok(sorted_vals, value, q, slack):
    target = math.ceil(q * len(sorted_vals))
    lo = sorted_vals.index(value) + 1
    hi = len(sorted_vals) - sorted_vals[::-1].index(value)
    return lo - slack <= target <= hi + slack


@pytest.mark.parametrize("folder", FOLDERS)
def test_rating_quantiles_by_genre(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    members = {(r["movie_id"], r["genre"]) for r in pq.read_table(f"{data_dir}/movie_genres.parquet").to_pylist()}
    genres_of = defaultdict(set)
    for m, g in members:
        genres_of[m].add(g)
    vals = defaultdict(list)
    for r in ratings_rows(data_dir):
        if r["rating"] is not None:
            for g in genres_of[r["movie_id"]]:
                vals[g].append(r["rating"])
    got = {r["genre"]: r for r in jobs.approx_rating_quantiles_by_genre(spark, data_dir).collect()}
    assert set(got) == set(vals)
    for g, v in vals.items():
        v.sort()
        row = got[g]
        assert row["n"] == len(v)
        assert row["p25"] <= row["p50"] <= row["p75"] <= row["p90"]
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            assert _rank_ok(v, row[name], q, 0.01 * len(v))


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_exact(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    sql = """SELECT movie_id, count(*) / (SELECT count(*) FROM ratings) AS est_share FROM ratings
             GROUP BY movie_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM ratings)"""
    df = jobs.heavy_hitter_movies(spark, data_dir)
    assert_same_rows(df, duck(data_dir), sql)
    assert 296 in {r["movie_id"] for r in df.collect()}


@pytest.mark.parametrize("folder", FOLDERS)
def test_stratified_sample(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    src = ratings_rows(data_dir)
    ratings = spark.read.parquet(f"{data_dir}/ratings.parquet")
    first = stratified_ratings_sample(ratings, 0.01, seed=11).collect()
    second = stratified_ratings_sample(ratings.repartition(5), 0.01, seed=11).collect()
    assert Counter(map(tuple, first)) == Counter(map(tuple, second))
    src_counts = Counter(tuple(_naive(v) for v in r.values()) for r in src)
    got = Counter(tuple(r)[:5] for r in first)
    assert got
    assert all(got[k] <= src_counts[k] for k in got)
    per_year = Counter(r["rated_at"].year for r in src)
    sampled = Counter(r["rated_year"] for r in first)
    for year, n in per_year.items():
        assert abs(sampled[year] - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_profit_quantiles_by_year(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    vals = defaultdict(list)
    for m in pq.read_table(f"{data_dir}/movies.parquet").to_pylist():
        if m["release_date"] and (m["budget"] or 0) > 0 and (m["revenue"] or 0) > 0:
            vals[m["release_date"].year].append(float(m["revenue"] - m["budget"]) * 100.0 / float(m["budget"]))
    got = {r["year"]: r for r in jobs.approx_profit_quantiles_by_year(spark, data_dir).collect()}
    assert set(got) == set(vals)
    for y, v in vals.items():
        v.sort()
        assert got[y]["n"] == len(v)
        for q, name in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            assert _rank_ok(v, got[y][name], q, 0.01 * len(v))


@pytest.mark.parametrize("folder", FOLDERS)
def test_rating_quantiles_match_exact_sql(spark, data_root, folder):
    from cinelytics.plans.approximate import APPROX_RATING_QUANTILES_BY_GENRE_SQL

    data_dir = f"{data_root}/{folder}"
    assert_same_rows(jobs.approx_rating_quantiles_by_genre(spark, data_dir), duck(data_dir), APPROX_RATING_QUANTILES_BY_GENRE_SQL)
