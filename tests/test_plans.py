"""Physical plan checks: no Cartesian products or nested-loop joins, no
row-at-a-time Python, and answers independent of the shuffle partition count."""

import pytest

from cinelytics import jobs
from tests.helpers import same_rows

LAZY_JOBS = [
    "most_profitable_by_year", "high_rater_share", "genre_rating_summary", "synopsis_length_by_period",
    "top_rater_by_genre", "genres_ratings_join", "limited_genre_ratings_join", "broadcast_file_join",
    "repartition_file_join", "dedupe_ratings", "latest_rating_per_pair", "dedupe_movies", "unrated_movies",
    "orphan_ratings_report", "movies_without_genres", "duplicate_movie_ids_report", "column_profile",
    "movie_rating_stats", "user_rating_stats", "rating_histogram_by_genre", "genre_year_activity",
    "top_movies_per_genre", "most_rated_movies", "profit_by_genre_decade", "genre_cooccurrence",
    "user_favorite_genre", "high_rater_share_by_year", "popularity_rating_correlation", "genre_year_rollup",
    "genre_share_by_release_year", "release_to_rating_lag", "rating_zscore_per_user", "monthly_rating_trend",
    "rolling_movie_rating_30d", "user_rating_gaps", "user_rating_sessions", "user_cohort_retention",
    "late_arrival_report", "weekly_trending_movies", "approx_distinct_raters_per_movie",
    "approx_rating_quantiles_by_genre", "heavy_hitter_movies", "stratified_ratings_sample",
    "approx_profit_quantiles_by_year", "synopsis_term_frequency_by_genre", "synopsis_copy_groups",
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_pairs_explosion_or_python_rows(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]


def test_parquet_scans_read_only_needed_columns(spark, data_root):
    df = jobs.high_rater_share(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<user_id:bigint,rating:double>" in plan


def test_release_range_reaches_the_scan(spark, data_root):
    plan = jobs.most_profitable_by_year(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(release_date), IsNotNull(budget), IsNotNull(revenue), GreaterThanOrEqual(release_date," in plan
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", ["top_rater_by_genre", "genre_year_activity", "user_rating_sessions", "user_rating_gaps"])
def test_answers_do_not_depend_on_partition_count(spark, data_root, name):
    data_dir = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = getattr(jobs, name)(spark, data_dir).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "23")
        many = getattr(jobs, name)(spark, data_dir).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    same_rows(one, many)
