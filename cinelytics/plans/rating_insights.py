"""The five headline analyses of the catalogue and its ratings.

* :func:`most_profitable_by_year` - best percentage return per release year.
* :func:`high_rater_share`        - share of users whose mean rating is above a threshold.
* :func:`genre_rating_summary`    - per genre, the mean of per-movie mean ratings.
* :func:`synopsis_length_by_period` - mean synopsis word count per five-year period.
* :func:`top_rater_by_genre`      - per genre, the most active rater with their best and worst movie.

Each ``*_SQL`` constant states the same result in plain SQL over tables named
``movies``, ``movie_genres`` and ``ratings``; the tests run it in DuckDB and
compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.columns import from_year_start, period_label, profit_pct, word_count
from cinelytics.operators.aggregates import arg_min, share_of_groups, top_with_ties
from cinelytics.operators.joins import find_hot_keys, skew_join


def most_profitable_by_year(movies: DataFrame, from_year: int = 2000) -> DataFrame:
    """``(year, title, profit_pct)``: the movies with the best percentage return of each release year.

    A row needs a release date in ``from_year`` or later and positive budget
    and revenue.  All rows tied at a year's maximum are kept (an exact repeat
    appears twice) and a loss can win a year.  The date range is written on
    the column itself so it reaches the Parquet scan, and the rank filter is
    applied per input partition before the shuffle.
    """
    qualifying = movies.where(
        (F.col("release_date") >= from_year_start(from_year)) & (F.col("budget") > 0) & (F.col("revenue") > 0)
    ).select(
        F.year("release_date").alias("year"),
        F.col("title"),
        profit_pct("revenue", "budget").alias("profit_pct"),
    )
    return top_with_ties(qualifying, "year", "profit_pct")


MOST_PROFITABLE_BY_YEAR_SQL = """
WITH q AS (
  SELECT CAST(year(release_date) AS INTEGER) AS year, title,
         CAST(revenue - budget AS DOUBLE) * 100.0 / CAST(budget AS DOUBLE) AS profit_pct
  FROM movies
  WHERE release_date IS NOT NULL AND year(release_date) >= 2000 AND budget > 0 AND revenue > 0)
SELECT year, title, profit_pct FROM q
WHERE profit_pct = (SELECT max(q2.profit_pct) FROM q q2 WHERE q2.year = q.year)
"""


def high_rater_share(ratings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """One row ``(users_above, users_total, pct)``: users whose mean rating is strictly above ``threshold``.

    Every distinct user counts in the total, also one whose ratings are all
    null (such a user is never above).  An empty input gives ``(0, 0, null)``.
    """
    per_user = ratings.groupBy("user_id").agg(F.avg("rating").alias("mean_rating"))
    return share_of_groups(
        per_user, F.col("mean_rating") > F.lit(threshold), "users_above", "users_total", "pct"
    )


HIGH_RATER_SHARE_SQL = """
WITH u AS (SELECT user_id, avg(rating) AS m FROM ratings GROUP BY user_id)
SELECT CAST(count(*) FILTER (WHERE m > 3.0) AS BIGINT) AS users_above,
       CAST(count(*) AS BIGINT) AS users_total,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE m > 3.0) AS DOUBLE) / count(*) * 100 END AS pct
FROM u
"""


def genre_rating_summary(movie_genres: DataFrame, ratings: DataFrame) -> DataFrame:
    """``(genre, avg_rating, movie_count)``: plain mean of member movies' mean ratings.

    Ratings are reduced to one mean per movie before the join, so the join
    sees one row per movie however many ratings a popular movie has.  Genre
    membership is the distinct (movie, genre) pairs; genres match exactly.
    """
    movie_means = (
        ratings.where(F.col("rating").isNotNull()).groupBy("movie_id").agg(F.avg("rating").alias("movie_mean"))
    )
    members = movie_genres.select("movie_id", "genre").distinct()
    return (
        members.join(movie_means, "movie_id")
        .groupBy("genre")
        .agg(F.avg("movie_mean").alias("avg_rating"), F.count(F.lit(1)).alias("movie_count"))
    )


GENRE_RATING_SUMMARY_SQL = """
WITH mm AS (SELECT movie_id, avg(rating) AS m FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id),
     g AS (SELECT DISTINCT movie_id, genre FROM movie_genres)
SELECT g.genre, avg(mm.m) AS avg_rating, CAST(count(*) AS BIGINT) AS movie_count
FROM g JOIN mm ON g.movie_id = mm.movie_id
GROUP BY g.genre
"""


def synopsis_length_by_period(
    movies: DataFrame,
    movie_genres: DataFrame,
    genre: str = "Drama",
    from_year: int = 2000,
    to_year: int = 2019,
    width: int = 5,
) -> DataFrame:
    """``(period, avg_words)``: mean synopsis word count per ``width``-year release period of one genre.

    Every (movies row, genre row) pair with equal id counts, repeats
    included.  Both sides are reduced per movie id first (word sums per
    period on one side, tag counts on the other), so repeated ids multiply
    counts instead of rows.
    """
    in_range = movies.where(
        (F.col("release_date") >= from_year_start(from_year))
        & (F.col("release_date") < from_year_start(to_year + 1))
        & F.col("synopsis").isNotNull()
        & (F.col("synopsis") != F.lit(""))
    )
    per_movie = (
        in_range.select(
            "movie_id",
            period_label(F.year("release_date"), from_year, to_year, width).alias("period"),
            word_count("synopsis").alias("words"),
        )
        .groupBy("movie_id", "period")
        .agg(F.sum("words").alias("words"), F.count(F.lit(1)).alias("rows"))
    )
    tags = movie_genres.where(F.col("genre") == F.lit(genre)).groupBy("movie_id").agg(F.count(F.lit(1)).alias("tags"))
    joined = per_movie.join(tags, "movie_id")
    return joined.groupBy("period").agg(
        (F.sum(F.col("words") * F.col("tags")) / F.sum(F.col("rows") * F.col("tags"))).alias("avg_words")
    )


SYNOPSIS_LENGTH_BY_PERIOD_SQL = """
WITH p AS (
  SELECT year(m.release_date) AS y,
         length(m.synopsis) - length(replace(m.synopsis, ' ', '')) + 1 AS words
  FROM movies m JOIN movie_genres g ON m.movie_id = g.movie_id
  WHERE g.genre = 'Drama' AND m.release_date IS NOT NULL
    AND year(m.release_date) BETWEEN 2000 AND 2019
    AND m.synopsis IS NOT NULL AND m.synopsis <> '')
SELECT CAST(2000 + 5 * floor((y - 2000) / 5) AS BIGINT) || '-' || CAST(2004 + 5 * floor((y - 2000) / 5) AS BIGINT) AS period,
       avg(words) AS avg_words
FROM p GROUP BY 1
"""


def top_rater_by_genre(
    movies: DataFrame,
    movie_genres: DataFrame,
    ratings: DataFrame,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Per genre, the user with most ratings in it and their best and worst rated movie there.

    Activity of (genre, user) counts every (genre row, rating row) pair of a
    movie, repeats included; null ratings are dropped first.  The winner has
    the highest activity, ties to the lowest user id.  Among the winner's
    ratings of the genre's movies, best is the highest rating and worst the
    lowest; both break ties by higher popularity (null loses), then lower
    movie id, then smaller title.

    Plan: ratings are counted per (movie, user) and tags per (movie, genre)
    before they meet, the join salts movies that hold more ratings than a task
    should take, and the winners (one per genre) filter the ratings once more,
    broadcast by Spark when it sees how few they are.
    """
    rated = ratings.where(F.col("rating").isNotNull())
    pairs = rated.groupBy("movie_id", "user_id").agg(F.count(F.lit(1)).alias("n_r"))
    tags = movie_genres.groupBy("movie_id", "genre").agg(F.count(F.lit(1)).alias("n_g"))
    hot = find_hot_keys(ratings.select("movie_id"), "movie_id", rows_per_task)
    activity = (
        skew_join(pairs, tags, "movie_id", hot=hot)
        .groupBy("genre", "user_id")
        .agg(F.sum(F.col("n_r") * F.col("n_g")).alias("rating_count"))
    )
    winners = arg_min(
        activity, "genre", ["user_id", "rating_count"], [-F.col("rating_count"), F.col("user_id")]
    )

    mine = rated.select("user_id", "movie_id", "rating").join(winners, "user_id")
    mine = mine.join(tags.select("movie_id", "genre"), ["movie_id", "genre"], "left_semi")
    per_movie = mine.groupBy("genre", "user_id", "rating_count", "movie_id").agg(
        F.max("rating").alias("hi"), F.min("rating").alias("lo")
    )
    titled = per_movie.join(movies.select("movie_id", "title", "popularity"), "movie_id")
    ties = [
        F.col("popularity").isNull(),
        -F.col("popularity"),
        F.col("movie_id"),
        F.col("title").isNull(),
        F.col("title"),
    ]
    keys = ["genre", "user_id", "rating_count"]
    best = arg_min(titled, keys, ["title", "hi"], [-F.col("hi"), *ties], prefix="best_")
    worst = arg_min(titled, keys, ["title", "lo"], [F.col("lo"), *ties], prefix="worst_")
    return best.join(worst, keys).select(
        "genre",
        "user_id",
        "rating_count",
        "best_title",
        F.col("best_hi").alias("best_rating"),
        "worst_title",
        F.col("worst_lo").alias("worst_rating"),
    )


TOP_RATER_BY_GENRE_SQL = """
WITH r AS (SELECT * FROM ratings WHERE rating IS NOT NULL),
act AS (SELECT g.genre, r.user_id, count(*) AS n
        FROM movie_genres g JOIN r ON g.movie_id = r.movie_id GROUP BY g.genre, r.user_id),
win AS (SELECT genre, user_id, n FROM (
          SELECT *, row_number() OVER (PARTITION BY genre ORDER BY n DESC, user_id ASC) AS rn FROM act)
        WHERE rn = 1),
cand AS (SELECT w.genre, w.user_id, w.n, r.rating, m.title, m.popularity, m.movie_id
         FROM win w JOIN r ON r.user_id = w.user_id
         JOIN (SELECT DISTINCT movie_id, genre FROM movie_genres) g ON g.movie_id = r.movie_id AND g.genre = w.genre
         JOIN movies m ON m.movie_id = r.movie_id),
ranked AS (SELECT *,
   row_number() OVER (PARTITION BY genre ORDER BY rating DESC, popularity DESC NULLS LAST, movie_id ASC, title ASC NULLS LAST) AS rb,
   row_number() OVER (PARTITION BY genre ORDER BY rating ASC, popularity DESC NULLS LAST, movie_id ASC, title ASC NULLS LAST) AS rw
   FROM cand)
SELECT b.genre, b.user_id, CAST(b.n AS BIGINT) AS rating_count, b.title AS best_title, b.rating AS best_rating,
       w.title AS worst_title, w.rating AS worst_rating
FROM ranked b JOIN ranked w ON b.genre = w.genre AND w.rw = 1
WHERE b.rb = 1
"""
