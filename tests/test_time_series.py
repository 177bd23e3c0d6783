import pytest

from cinelytics import jobs
from cinelytics.plans import time_series as ts
from tests.conftest import duck
from tests.helpers import assert_same_rows

CASES = [
    ("rating_zscore_per_user", ts.RATING_ZSCORE_PER_USER_SQL),
    ("monthly_rating_trend", ts.MONTHLY_RATING_TREND_SQL),
    ("rolling_movie_rating_30d", ts.ROLLING_MOVIE_RATING_30D_SQL),
    ("user_rating_gaps", ts.USER_RATING_GAPS_SQL),
    ("user_rating_sessions", ts.USER_RATING_SESSIONS_SQL),
    ("user_cohort_retention", ts.USER_COHORT_RETENTION_SQL),
    ("late_arrival_report", ts.LATE_ARRIVAL_REPORT_SQL),
    ("weekly_trending_movies", ts.WEEKLY_TRENDING_MOVIES_SQL),
    ("rating_against_prior_opinion", ts.RATING_AGAINST_PRIOR_OPINION_SQL),
    ("next_rated_movies", ts.NEXT_RATED_MOVIES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duck(data_dir), sql)


def test_sessions_chain_across_midnight(spark):
    from cinelytics.plans.time_series import user_rating_sessions

    # Invented events: a session running over midnight, an exact 30-minute gap and a longer pause.
    rows = [
        (1, 10, "2020-01-01 23:50:00"), (1, 11, "2020-01-02 00:10:00"), (1, 10, "2020-01-02 00:40:00"),
        (1, 12, "2020-01-02 01:10:01"), (2, 10, "2020-01-02 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, t string").selectExpr(
        "user_id", "movie_id", "to_timestamp(t) AS rated_at"
    )
    got = sorted((r["user_id"], str(r["session_start"]), r["n_ratings"], r["n_movies"]) for r in user_rating_sessions(df).collect())
    assert got == [(1, "2020-01-01 23:50:00", 3, 2), (1, "2020-01-02 01:10:01", 1, 1), (2, "2020-01-02 00:00:00", 1, 1)]


def test_medians_do_not_depend_on_reused_shuffles(spark, sf001):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert_same_rows(jobs.user_rating_gaps(spark, sf001), duck(sf001), ts.USER_RATING_GAPS_SQL)
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
