from collections import Counter

import pytest

from cinelytics import jobs
from cinelytics.plans import reports
from tests.conftest import duck
from tests.helpers import assert_same_rows, same_rows

TABLES = ("movies", "movie_genres", "ratings", "genre_lines", "rating_lines")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name,sql",
    [
        ("movie_scorecard", reports.MOVIE_SCORECARD_SQL),
        ("movie_peer_comparison", reports.MOVIE_PEER_COMPARISON_SQL),
        ("genre_rating_summary_from_csv", reports.GENRE_RATING_SUMMARY_FROM_LINES_SQL),
    ],
)
def test_matches_sql(spark, data_root, name, sql, folder):
    con, got = duck(f"{data_root}/{folder}", TABLES), getattr(jobs, name)(spark, f"{data_root}/{folder}")
    assert_same_rows(got, con, sql)
    assert got.columns == [c[0] for c in con.execute(sql).description]


def test_release_years_of_both_sources(spark):
    # Made-up catalogue rows and delivered records: repeats, a missing date, odd date texts and an open quote.
    movies = spark.createDataFrame([(1, "2001-05-01"), (1, "2001-05-01"), (2, None), (3, "1999-01-01")], "movie_id long, release_date string")
    lines = ["1,a,,2002-01-01", "1,a,,+200-01-01", "x,a,,2002-02-02", "9,a,,", '3,"a,,1999-01-01', "2,a"]
    got = reports.release_year_coverage(spark, movies, spark.createDataFrame([(x,) for x in lines], "line string"))
    want = [
        ("catalogue", 2001, 2, 1, 1), ("catalogue", None, 1, 1, 1), ("catalogue", 1999, 1, 1, 0),
        ("delivery", 2002, 2, 1, 1), ("delivery", None, 3, 3, 2),
    ]
    same_rows(got.collect(), want)
    assert Counter(r.source for r in got.collect()) == {"catalogue": 3, "delivery": 2}


def test_summary_with_ratings_beyond_all_numbers(spark):
    # Made-up lines: a rating of 320 digits is valid and infinite, one of 30 digits merely large.
    genres = spark.createDataFrame([("1,Drama",), ("2,War",), ("3,Drama",)], "line string")
    ratings = spark.createDataFrame([(f"7,1,{'9' * 320}",), (f"7,2,{'3' * 30}",), ("8,2,1",), ("8,3,2",)], "line string")
    got = reports.genre_rating_summary_from_lines(genres, ratings)
    same_rows(got.collect(), [("Drama", float("inf"), 2), ("War", (float("3" * 30) + 1) / 2, 1)])
