"""Hand-computed answers of the five headline analyses on a tiny invented catalogue.

All rows below are made up for the test: they hold quoted commas and quotes,
doubled and trailing spaces, a missing synopsis, zero money, revenue past
2^31, non-ASCII text, boundary years, tied profits and popularity, a user
whose mean is exactly 3, a genre row for a missing movie and a rating of a
movie without genres.
"""

import pytest

from cinelytics.plans import rating_insights as ri
from cinelytics.sources.tables import Tables
from tests.helpers import same_rows

MOVIES = """1,Alpha,one two three,2000-03-01T00:00:00.000Z,90.0,100,300,5.0
2,"Beta, The","say ""hi"", then  leave",2000-07-01T00:00:00.000Z,100.0,50,150,9.0
3,Gamma,,2004-12-31T00:00:00.000Z,80.0,0,500,1.0
4,Delta,"tail ",2005-01-01T00:00:00.000Z,95.0,200,100,9.0
5,Épsilon 千,solo,2019-06-01T00:00:00.000Z,110.0,1000000,3000000000,2.0
6,Zeta,no date here,,70.0,10,20,3.0
7,Eta,too old,1999-12-31T00:00:00.000Z,85.0,10,1000,4.0
8,Theta,too new,2020-01-01T00:00:00.000Z,88.0,10,0,6.0
"""
GENRES = "1,Drama\n2,Drama\n3,Drama\n4,Drama\n5,Drama\n6,Drama\n7,Drama\n8,Drama\n1,Comedy\n6,Comedy\n99,Comedy\n2,Crime\n4,Crime\n7,Western\n"
RATINGS = "10,1,5.0,1000\n10,2,5.0,1001\n10,3,1.0,1002\n20,1,3.0,1003\n20,2,3.0,1004\n20,4,3.0,1005\n30,1,4.0,1006\n30,6,0.5,1007\n40,99,4.5,1008\n50,77,2.0,1009\n"

BASE = {
    "q1": [(2000, "Alpha", 200.0), (2000, "Beta, The", 200.0), (2005, "Delta", -50.0), (2019, "Épsilon 千", 299900.0)],
    "q2": [(2, 5, 40.0)],
    "q3": [("Comedy", 3.0, 3), ("Crime", 3.5, 2), ("Drama", 2.5, 5)],
    "q4": [("2000-2004", 4.0), ("2005-2009", 2.0), ("2015-2019", 1.0)],
    "q5": [
        ("Comedy", 30, 2, "Alpha", 4.0, "Zeta", 0.5),
        ("Crime", 20, 2, "Beta, The", 3.0, "Beta, The", 3.0),
        ("Drama", 10, 3, "Beta, The", 5.0, "Gamma", 1.0),
    ],
}


def write_tables(folder, extra_movies="", extra_genres="", extra_ratings=""):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / "movies.csv").write_text(MOVIES + extra_movies, encoding="utf-8")
    (folder / "movie_genres.csv").write_text(GENRES + extra_genres)
    (folder / "ratings.csv").write_text(RATINGS + extra_ratings)
    return str(folder)


def answers(t):
    return {
        "q1": ri.most_profitable_by_year(t.movies),
        "q2": ri.high_rater_share(t.ratings),
        "q3": ri.genre_rating_summary(t.movie_genres, t.ratings),
        "q4": ri.synopsis_length_by_period(t.movies, t.movie_genres),
        "q5": ri.top_rater_by_genre(t.movies, t.movie_genres, t.ratings),
    }


def check(got, want):
    for key, rows in want.items():
        same_rows(got[key].collect(), rows)


def test_base_fixture_from_csv_and_parquet(spark, tmp_path):
    csv_dir = write_tables(tmp_path / "csv")
    csv = Tables(spark, csv_dir, "csv")
    check(answers(csv), BASE)
    pq_dir = tmp_path / "parquet"
    for name in ("movies", "movie_genres", "ratings"):
        csv.load(name).write.parquet(str(pq_dir / f"{name}.parquet"))
    check(answers(Tables(spark, str(pq_dir), "parquet")), BASE)


@pytest.mark.parametrize(
    "extra,changes",
    [
        (
            {"extra_movies": MOVIES.splitlines()[0] + "\n"},
            {"q1": BASE["q1"] + [(2000, "Alpha", 200.0)], "q4": [("2000-2004", 11 / 3), ("2005-2009", 2.0), ("2015-2019", 1.0)]},
        ),
        (
            {"extra_genres": "1,Drama\n"},
            {
                "q4": [("2000-2004", 11 / 3), ("2005-2009", 2.0), ("2015-2019", 1.0)],
                "q5": [BASE["q5"][0], BASE["q5"][1], ("Drama", 10, 4, "Beta, The", 5.0, "Gamma", 1.0)],
            },
        ),
        ({"extra_ratings": "60,1,,1010\n"}, {"q2": [(2, 6, 100 * 2 / 6)]}),
    ],
)
def test_dirty_variants(spark, tmp_path, extra, changes):
    t = Tables(spark, write_tables(tmp_path / "csv", **extra), "csv")
    check(answers(t), {**BASE, **changes})


def test_empty_inputs(spark, tmp_path):
    folder = tmp_path / "empty"
    folder.mkdir()
    for name in ("movies", "movie_genres", "ratings"):
        (folder / f"{name}.csv").write_text("")
    got = answers(Tables(spark, str(folder), "csv"))
    assert [tuple(r) for r in got["q2"].collect()] == [(0, 0, None)]
    for key in ("q1", "q3", "q4", "q5"):
        assert got[key].count() == 0
