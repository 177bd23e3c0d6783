"""Joins of raw delimited files and of the rating facts with their dimensions.

* :func:`broadcast_file_join` / :func:`repartition_file_join` - two delimited
  inputs joined by raw text key at given field positions.
* :func:`limited_genre_ratings_join` - ratings of the first n genre rows under
  a chosen join strategy.
* :func:`genres_ratings_join` - every genre of a movie paired with every rating of it.
* :func:`enrich_ratings_with_movies` - ratings with catalogue details, unknown movies kept.

The rating side holds one movie with about a tenth of all rows, so the
fact-to-dimension joins go through :func:`skew_join`, which spreads such a
movie over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelytics.operators.joins import find_hot_keys, join_broadcast, join_limited, join_repartition, skew_join
from cinelytics.sources.sinks import read_lines


def broadcast_file_join(spark: SparkSession, small_path: str, small_key: int, large_path: str, large_key: int) -> DataFrame:
    """``(key, large_rest, small_rest)`` for line pairs whose raw key fields are equal text.

    Lines are split on every comma with quotes ignored and nothing trimmed;
    lines too short for the key position are skipped; repeats multiply.
    """
    return join_broadcast(read_lines(spark, small_path), small_key, read_lines(spark, large_path), large_key)


def repartition_file_join(spark: SparkSession, left_path: str, left_key: int, right_path: str, right_key: int) -> DataFrame:
    """``(key, left_rest, right_rest)``: both sides shuffled on the raw key, hot keys salted."""
    return join_repartition(read_lines(spark, left_path), left_key, read_lines(spark, right_path), right_key)


def limited_genre_ratings_join(movie_genres: DataFrame, ratings: DataFrame, n: int = 100, strategy: str = "auto") -> DataFrame:
    """All ratings of the first ``n`` genre rows in (movie_id, genre) order.

    ``strategy`` is 'auto', 'broadcast' or 'shuffle' and only changes how the
    join runs.  Columns: movie_id, genre, user_id, rating, rated_at, loaded_at.
    """
    facts = ratings.select("movie_id", "user_id", "rating", "rated_at", "loaded_at")
    joined = join_limited(movie_genres.select("movie_id", "genre"), facts, "movie_id", ["movie_id", "genre"], n, strategy)
    return joined.select("movie_id", "genre", "user_id", "rating", "rated_at", "loaded_at")


LIMITED_GENRE_RATINGS_JOIN_SQL = """
WITH g AS (SELECT movie_id, genre FROM movie_genres ORDER BY movie_id, genre LIMIT 100)
SELECT g.movie_id, g.genre, r.user_id, r.rating, r.rated_at, r.loaded_at
FROM g JOIN ratings r ON r.movie_id = g.movie_id
"""


def genres_ratings_join(movie_genres: DataFrame, ratings: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """``(movie_id, genre, user_id, rating, rated_at)`` for every genre row and rating row of a movie.

    Nothing is de-duplicated or filtered.  Movies holding more ratings than a
    task should take are salted, so the movie with a tenth of the ratings is
    joined by many tasks.
    """
    facts = ratings.select("movie_id", "user_id", "rating", "rated_at")
    joined = skew_join(facts, movie_genres.select("movie_id", "genre"), "movie_id", rows_per_task=rows_per_task)
    return joined.select("movie_id", "genre", "user_id", "rating", "rated_at")


GENRES_RATINGS_JOIN_SQL = """
SELECT g.movie_id, g.genre, r.user_id, r.rating, r.rated_at
FROM movie_genres g JOIN ratings r ON g.movie_id = r.movie_id
"""


def enrich_ratings_with_movies(ratings: DataFrame, movies: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Ratings with title, release date and popularity of each distinct matching movies row.

    Ratings of unknown movies are kept with null details; exact repeats of a
    movies row do not multiply ratings, differing rows of one id do.
    """
    facts = ratings.select("user_id", "movie_id", "rating", "rated_at")
    details = movies.distinct().select("movie_id", "title", "release_date", "popularity")
    hot = find_hot_keys(facts.select("movie_id"), "movie_id", rows_per_task)
    joined = skew_join(facts, details, "movie_id", how="left", hot=hot)
    return joined.select("user_id", "movie_id", "rating", "rated_at", "title", "release_date", "popularity")


ENRICH_RATINGS_WITH_MOVIES_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, m.title, m.release_date, m.popularity
FROM ratings r LEFT JOIN (SELECT DISTINCT * FROM movies) m ON r.movie_id = m.movie_id
"""

RAW_KEY_JOIN_SQL = """
WITH l AS (SELECT string_split(line, ',') AS f FROM movie_lines),
     r AS (SELECT string_split(line, ',') AS f FROM genre_lines)
SELECT l.f[1] AS key, l.f[2:] AS left_rest, r.f[2:] AS right_rest
FROM l JOIN r ON l.f[1] = r.f[1]
"""
