"""Reports that set catalogue, ratings and deliveries side by side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions.columns import profit_pct, release_year, split_field, year_prefix
from cinelytics.operators.joins import union_tagged
from cinelytics.operators.materialize import written_table
from cinelytics.plans.rating_insights import genre_rating_summary
from cinelytics.sources.movie_records import with_fields
from cinelytics.sources.tables import integer_from_text, sql_over_views

PLAIN_NUMBER = r"^ *[+-]?[0-9]+(\.[0-9]+)? *\z"


def movie_scorecard(movies: DataFrame, movie_genres: DataFrame, ratings: DataFrame, prior_votes: int = 50) -> DataFrame:
    """One row per catalogue movie: title, release, genres, ratings and percentage return.

    ``weighted_rating`` is the movie's mean with ``prior_votes`` imagined votes
    at the overall mean added, so a few high ratings don't beat many good ones.
    Repeated catalogue rows and tags change nothing.
    """
    per_movie = ratings.where("rating is not null").groupBy("movie_id").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    # Reduced once: both the overall mean and the join below read it.
    per_movie = written_table(per_movie, "ratings-per-movie")
    overall = per_movie.agg(F.try_divide(F.sum("total"), F.sum("n"))).first()[0]
    made_money = F.when((F.col("budget") > 0) & (F.col("revenue") > 0), profit_pct("revenue", "budget"))
    catalogue = movies.groupBy("movie_id").agg(
        F.min("title").alias("title"), F.min("release_date").alias("release_date"), F.max(made_money).alias("profit_pct")
    )
    tags = movie_genres.groupBy("movie_id").agg(F.array_sort(F.collect_set("genre")).alias("genres"))
    n, total = F.coalesce("n", F.lit(0)), F.coalesce("total", F.lit(0.0))
    weighted = (total + prior_votes * F.lit(overall).cast("double")) / (n + prior_votes)
    return catalogue.join(tags, "movie_id", "left").join(per_movie, "movie_id", "left").select(
        "movie_id", "title", "release_date", F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
        n.alias("n_ratings"), (F.col("total") / F.col("n")).alias("mean_rating"), weighted.alias("weighted_rating"), "profit_pct",
    )


MOVIE_SCORECARD_SQL = """
WITH r AS (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id),
     c AS (SELECT avg(rating) AS overall FROM ratings),
     g AS (SELECT movie_id, list(DISTINCT genre ORDER BY genre) AS genres FROM movie_genres GROUP BY movie_id),
     m AS (SELECT movie_id, min(title) AS title, min(release_date) AS release_date,
                  max((revenue - budget) * 100.0::DOUBLE / budget) FILTER (WHERE budget > 0 AND revenue > 0) AS profit_pct
           FROM movies GROUP BY movie_id)
SELECT m.movie_id, title, release_date, coalesce(genres, []) AS genres, coalesce(n, 0) AS n_ratings, total / n AS mean_rating,
       (coalesce(total, 0) + 50 * overall) / (coalesce(n, 0) + 50) AS weighted_rating, profit_pct
FROM m LEFT JOIN g USING (movie_id) LEFT JOIN r USING (movie_id), c
"""


def movie_peer_comparison(movies: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Each movie's revenue beside that of its peers, the movies of the same genre and release year.

    One row per distinct catalogue row with a release date and revenue, and
    genre of its movie: the number of peers, the largest revenue among them,
    whose it is, and this movie's revenue in percent of it.
    """
    earning = movies.distinct().where("release_date is not null and revenue > 0")
    earning = earning.select("movie_id", "title", release_year("release_date").alias("year"), "revenue", "popularity")
    peers = earning.join(movie_genres.select("movie_id", "genre").distinct(), "movie_id")
    # The smallest of these is the leader: most revenue, then popularity, then the lower id and title.
    rank = F.struct(
        (-F.col("revenue")).alias("revenue"), F.col("popularity").isNull(), -F.col("popularity"), "movie_id", F.col("title").isNull(), "title"
    )
    groups = peers.groupBy("genre", "year").agg(F.count("*").alias("n_peers"), F.min(rank).alias("leader"))
    top = -F.col("leader.revenue")
    return peers.join(groups, ["genre", "year"]).select(
        "movie_id", F.col("title"), "genre", "year", "revenue", "n_peers", top.alias("top_revenue"),
        F.col("leader.title").alias("leader_title"), (F.col("revenue") * F.lit(100.0) / top).alias("pct_of_top"),
    )


MOVIE_PEER_COMPARISON_SQL = """
WITH p AS (SELECT m.movie_id, title, genre, year(release_date)::INTEGER AS year, revenue, popularity
           FROM (SELECT DISTINCT * FROM movies) m JOIN (SELECT DISTINCT movie_id, genre FROM movie_genres) USING (movie_id)
           WHERE release_date IS NOT NULL AND revenue > 0)
SELECT movie_id, title, genre, year, revenue, count(*) OVER peers AS n_peers, max(revenue) OVER peers AS top_revenue,
       first_value(title) OVER (PARTITION BY genre, year
           ORDER BY revenue DESC, popularity DESC NULLS LAST, movie_id, title NULLS LAST) AS leader_title,
       revenue * 100.0::DOUBLE / max(revenue) OVER peers AS pct_of_top
FROM p WINDOW peers AS (PARTITION BY genre, year)
"""

RELEASE_YEAR_COVERAGE = """
WITH per_movie AS (SELECT source, year, movie_id, count(*) AS n FROM sourced_records GROUP BY source, year, movie_id),
     shared AS (SELECT movie_id, true AS known FROM per_movie WHERE movie_id IS NOT NULL
                GROUP BY movie_id HAVING min(source) < max(source))
SELECT source, year, sum(n) AS n_records, count(p.movie_id) AS n_movies, count(known) AS n_shared
FROM per_movie p LEFT JOIN shared s ON p.movie_id = s.movie_id
GROUP BY source, year
"""


def release_year_coverage(spark: SparkSession, movies: DataFrame, movie_lines: DataFrame) -> DataFrame:
    """``(source, year, n_records, n_movies, n_shared)``: what catalogue and deliveries hold of each release year.

    ``n_shared`` counts the movies that the other source knows too, under any
    year.  The year is null where the date's text doesn't begin with four
    digits; records that are not valid CSV are left out.
    """
    catalogue = movies.select("movie_id", F.col("release_date").cast("string").alias("released"))
    delivered = with_fields(movie_lines).where("valid_csv").select(
        integer_from_text(F.get("f", 0)).alias("movie_id"), F.get("f", 3).alias("released")
    )
    year = F.when(F.col("released").rlike("^[0-9]{4}"), year_prefix("released"))
    stacked = union_tagged(catalogue, delivered, tags=("catalogue", "delivery")).withColumn("year", year)
    return sql_over_views(spark, RELEASE_YEAR_COVERAGE, sourced_records=stacked)


def _field(position: int) -> Column:
    return split_field("line", ",", position)


def genre_rating_summary_from_lines(genre_lines: DataFrame, rating_lines: DataFrame) -> DataFrame:
    """The genre rating summary of raw CSV lines, checked against the same lines stored as typed Parquet.

    Lines are split at every comma.  Those without a valid movie id, genre or
    rating are left out.  Raises ``ValueError`` if both summaries differ.
    """
    tags = genre_lines.select(integer_from_text(_field(0)).alias("movie_id"), _field(1).alias("genre"))
    tags = tags.where("movie_id is not null and genre != ''")
    rating = F.when(_field(2).rlike(PLAIN_NUMBER), F.trim(_field(2)).try_cast("double"))
    ratings = rating_lines.select(integer_from_text(_field(1)).alias("movie_id"), rating.alias("rating"))
    ratings = ratings.where("movie_id is not null and rating is not null")

    from_csv = genre_rating_summary(tags, ratings)
    from_parquet = written_table(genre_rating_summary(written_table(tags, "genre-tags"), written_table(ratings, "ratings")), "genre-summary")
    both = from_csv.alias("c").join(from_parquet.alias("p"), "genre", "full")
    mean, again = F.col("c.avg_rating"), F.col("p.avg_rating")
    # Means too large for a number are equal, though their difference is none.
    same = (F.col("c.movie_count") == F.col("p.movie_count")) & ((mean == again) | (F.abs(mean - again) <= 1e-9 * F.greatest(F.abs(mean), F.lit(1.0))))
    if not both.where(~F.coalesce(same, F.lit(False))).isEmpty():
        raise ValueError("the summaries from CSV and from Parquet differ")
    return from_parquet


GENRE_RATING_SUMMARY_FROM_LINES_SQL = r"""
WITH g AS (SELECT DISTINCT trim(split_part(line, ',', 1), ' ') AS id, split_part(line, ',', 2) AS genre FROM genre_lines),
     r AS (SELECT trim(split_part(line, ',', 2), ' ') AS id, trim(split_part(line, ',', 3), ' ') AS rating FROM rating_lines),
     tags AS (SELECT DISTINCT try_cast(id AS BIGINT) AS movie_id, genre FROM g WHERE regexp_full_match(id, '[+-]?[0-9]+') AND genre <> ''),
     means AS (SELECT try_cast(id AS BIGINT) AS movie_id, avg(rating::DOUBLE) AS mean FROM r
               WHERE regexp_full_match(id, '[+-]?[0-9]+') AND regexp_full_match(rating, '[+-]?[0-9]+(\.[0-9]+)?') GROUP BY 1)
SELECT genre, avg(mean) AS avg_rating, count(*) AS movie_count FROM tags JOIN means USING (movie_id) GROUP BY genre
"""
