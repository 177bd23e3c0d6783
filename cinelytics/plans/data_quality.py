"""Data-quality reports and clean-up of the catalogue and ratings.

Reports: :func:`unrated_movies`, :func:`orphan_ratings_report`,
:func:`movies_without_genres`, :func:`duplicate_movie_ids_report`,
:func:`column_profile`, :func:`duplicate_titles`.
Clean-up: :func:`validate_ratings`, :func:`dedupe_ratings`,
:func:`latest_rating_per_pair`, :func:`dedupe_movies`.

Rating rows are always reduced per key before they meet the catalogue, so
the movie holding a tenth of the ratings contributes one partial row per
input partition instead of a tenth of the data to one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cinelytics.functions.text import normalised_title, tidied
from cinelytics.operators.aggregates import with_group_values
from cinelytics.operators.joins import find_hot_keys, skew_join
from cinelytics.operators.materialize import written_table
from cinelytics.operators.partitions import dealt_out
from cinelytics.sources.schemas import MOVIE_COLUMNS, RATING_COLUMNS

VALID_RATINGS = [x / 2 for x in range(1, 11)]  # 0.5, 1.0, ..., 5.0


def is_valid_rating(rating) -> F.Column:
    """A rating of 0.5 to 5.0 in half steps."""
    return F.col(rating).isin(VALID_RATINGS) if isinstance(rating, str) else rating.isin(VALID_RATINGS)


def validate_ratings(ratings: DataFrame, movies: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Every ratings row with ``problem``: 'null_rating', 'bad_rating', 'unknown_movie' or null.

    The first matching check wins.  Known movie ids are reduced to distinct
    ids before the (salted) left join, so each rating meets at most one row.
    """
    known = movies.select("movie_id").distinct().withColumn("_known", F.lit(True))
    hot = find_hot_keys(ratings.select("movie_id"), "movie_id", rows_per_task)
    joined = skew_join(ratings.select(*RATING_COLUMNS), known, "movie_id", how="left", hot=hot)
    problem = (
        F.when(F.col("rating").isNull(), F.lit("null_rating"))
        .when(~is_valid_rating("rating"), F.lit("bad_rating"))
        .when(F.col("_known").isNull(), F.lit("unknown_movie"))
    )
    return joined.select(*RATING_COLUMNS, problem.alias("problem"))


VALIDATE_RATINGS_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, r.loaded_at,
       CASE WHEN r.rating IS NULL THEN 'null_rating'
            WHEN r.rating NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) THEN 'bad_rating'
            WHEN r.movie_id NOT IN (SELECT movie_id FROM movies) THEN 'unknown_movie' END AS problem
FROM ratings r
"""


def write_validated_ratings(spark: SparkSession, checked: DataFrame, folder: str) -> DataFrame:
    """Write rows without a problem to ``<folder>/clean`` and the rest, with their problem,
    to ``<folder>/quarantine``; return both read back as one table."""
    checked = written_table(checked, "checked-ratings")
    checked.where(F.col("problem").isNull()).select(*RATING_COLUMNS).write.mode("errorifexists").parquet(f"{folder}/clean")
    checked.where(F.col("problem").isNotNull()).write.mode("errorifexists").parquet(f"{folder}/quarantine")
    clean = spark.read.parquet(f"{folder}/clean").withColumn("problem", F.lit(None).cast("string"))
    return clean.unionByName(spark.read.parquet(f"{folder}/quarantine"))


def dedupe_ratings(ratings: DataFrame) -> DataFrame:
    """Each distinct ratings row once; copies collapse in the partial aggregation before the shuffle."""
    return ratings.select(*RATING_COLUMNS).distinct()


DEDUPE_RATINGS_SQL = "SELECT DISTINCT user_id, movie_id, rating, rated_at, loaded_at FROM ratings"


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """``(user_id, movie_id, rating, rated_at, times_rated)``: the newest non-null rating of each pair.

    Rows equal in (user, movie, rated_at) are copies, so the pair's events are
    first reduced to distinct timestamps and then counted.  Hardly any rows are
    copies, so they are dealt out by pair once, before both steps.
    """
    rated = ratings.where(F.col("rating").isNotNull()).select("user_id", "movie_id", "rated_at", "rating")
    events = dealt_out(rated, "user_id", "movie_id").dropDuplicates(["user_id", "movie_id", "rated_at"])
    return events.groupBy("user_id", "movie_id").agg(
        F.max_by("rating", "rated_at").alias("rating"),
        F.max("rated_at").alias("rated_at"),
        F.count(F.lit(1)).alias("times_rated"),
    )


LATEST_RATING_PER_PAIR_SQL = """
WITH r AS (SELECT * FROM ratings WHERE rating IS NOT NULL)
SELECT user_id, movie_id, arg_max(rating, rated_at) AS rating, max(rated_at) AS rated_at,
       CAST(count(DISTINCT rated_at) AS BIGINT) AS times_rated
FROM r GROUP BY user_id, movie_id
"""


def dedupe_movies(movies: DataFrame) -> DataFrame:
    """One whole movies row per id (the largest row when an id's rows differ)."""
    best = F.max(F.struct(*MOVIE_COLUMNS[1:])).alias("_row")
    return movies.groupBy("movie_id").agg(best).select("movie_id", *[F.col(f"_row.{c}").alias(c) for c in MOVIE_COLUMNS[1:]])


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``(movie_id, title, n_catalogue_rows)`` for catalogue ids that no ratings row names."""
    rated_ids = ratings.select("movie_id").distinct()
    catalogue = movies.groupBy("movie_id").agg(
        F.min("title").alias("title"), F.count(F.lit(1)).alias("n_catalogue_rows")
    )
    return catalogue.join(rated_ids, "movie_id", "left_anti")


UNRATED_MOVIES_SQL = """
SELECT movie_id, min(title) AS title, CAST(count(*) AS BIGINT) AS n_catalogue_rows
FROM movies WHERE movie_id NOT IN (SELECT movie_id FROM ratings)
GROUP BY movie_id
"""


def orphan_ratings_report(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per movie id named by ratings but absent from the catalogue: rows, users and time span."""
    per_movie = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    return per_movie.join(movies.select("movie_id").distinct(), "movie_id", "left_anti")


ORPHAN_RATINGS_REPORT_SQL = """
SELECT movie_id, CAST(count(*) AS BIGINT) AS n_ratings, CAST(count(DISTINCT user_id) AS BIGINT) AS n_users,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies)
GROUP BY movie_id
"""


def movies_without_genres(movies: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """``(movie_id, side, n_rows)`` for ids in exactly one of the catalogue and the genre tags."""
    m = movies.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_movie_rows"))
    g = movie_genres.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_genre_rows"))
    both = m.join(g, "movie_id", "full_outer")
    return both.where(F.col("n_movie_rows").isNull() | F.col("n_genre_rows").isNull()).select(
        "movie_id",
        F.when(F.col("n_genre_rows").isNull(), F.lit("no_genre")).otherwise(F.lit("no_movie")).alias("side"),
        F.coalesce("n_movie_rows", "n_genre_rows").alias("n_rows"),
    )


MOVIES_WITHOUT_GENRES_SQL = """
SELECT movie_id, 'no_genre' AS side, CAST(count(*) AS BIGINT) AS n_rows FROM movies
WHERE movie_id NOT IN (SELECT movie_id FROM movie_genres) GROUP BY movie_id
UNION ALL
SELECT movie_id, 'no_movie' AS side, CAST(count(*) AS BIGINT) AS n_rows FROM movie_genres
WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
"""


def duplicate_movie_ids_report(movies: DataFrame) -> DataFrame:
    """Ids with two or more catalogue rows: rows, distinct rows, and the columns that disagree.

    A column disagrees when its values differ (min differs from max) or when
    some rows are null and others are not; no per-column distinct counts are
    needed, so one partial aggregation covers all columns.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    flags = []
    for c in MOVIE_COLUMNS[1:]:
        aggs += [F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}"), F.count(c).alias(f"_n_{c}")]
        differs = (F.col(f"_min_{c}") != F.col(f"_max_{c}")) | (
            (F.col(f"_n_{c}") > 0) & (F.col(f"_n_{c}") < F.col("n_rows"))
        )
        flags.append(F.when(differs, F.lit(c)))
    per_id = movies.groupBy("movie_id").agg(*aggs).where(F.col("n_rows") >= 2)
    distinct_rows = movies.distinct().groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_distinct_rows"))
    names = F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))
    return per_id.join(distinct_rows, "movie_id").select(
        "movie_id", "n_rows", "n_distinct_rows", names.alias("differing_columns")
    )


DUPLICATE_MOVIE_IDS_REPORT_SQL = """
WITH s AS (
  SELECT movie_id, count(*) AS n,
         count(DISTINCT budget) + max(CASE WHEN budget IS NULL THEN 1 ELSE 0 END) AS v_budget,
         count(DISTINCT extra) + max(CASE WHEN extra IS NULL THEN 1 ELSE 0 END) AS v_extra,
         count(DISTINCT popularity) + max(CASE WHEN popularity IS NULL THEN 1 ELSE 0 END) AS v_popularity,
         count(DISTINCT release_date) + max(CASE WHEN release_date IS NULL THEN 1 ELSE 0 END) AS v_release_date,
         count(DISTINCT revenue) + max(CASE WHEN revenue IS NULL THEN 1 ELSE 0 END) AS v_revenue,
         count(DISTINCT synopsis) + max(CASE WHEN synopsis IS NULL THEN 1 ELSE 0 END) AS v_synopsis,
         count(DISTINCT title) + max(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS v_title
  FROM movies GROUP BY movie_id HAVING count(*) >= 2),
dr AS (SELECT movie_id, count(*) AS nd FROM (SELECT DISTINCT * FROM movies) GROUP BY movie_id)
SELECT s.movie_id, CAST(s.n AS BIGINT) AS n_rows, CAST(dr.nd AS BIGINT) AS n_distinct_rows,
       list_sort(list_filter([CASE WHEN v_budget > 1 THEN 'budget' END, CASE WHEN v_extra > 1 THEN 'extra' END, CASE WHEN v_popularity > 1 THEN 'popularity' END, CASE WHEN v_release_date > 1 THEN 'release_date' END, CASE WHEN v_revenue > 1 THEN 'revenue' END, CASE WHEN v_synopsis > 1 THEN 'synopsis' END, CASE WHEN v_title > 1 THEN 'title' END], lambda x: x IS NOT NULL)) AS differing_columns
FROM s JOIN dr ON s.movie_id = dr.movie_id
"""


def column_profile(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``(table_name, column_name, n_rows, n_null, n_distinct, n_empty)`` for every column.

    Each column is profiled by its own aggregation reading only that
    column; the exact distinct count shuffles the column's distinct values,
    never whole rows.
    """
    parts = []
    for table_name, df, cols in (("movies", movies, MOVIE_COLUMNS), ("ratings", ratings, RATING_COLUMNS)):
        for c in cols:
            is_text = isinstance(df.schema[c].dataType, StringType)
            empty = F.count_if(F.col(c) == F.lit("")).cast("long") if is_text else F.lit(None).cast("long")
            parts.append(
                df.select(c).agg(
                    F.lit(table_name).alias("table_name"),
                    F.lit(c).alias("column_name"),
                    F.count(F.lit(1)).alias("n_rows"),
                    F.count_if(F.col(c).isNull()).cast("long").alias("n_null"),
                    F.count_distinct(c).alias("n_distinct"),
                    empty.alias("n_empty"),
                )
            )
    return reduce(DataFrame.unionByName, parts)


def _profile_sql() -> str:
    parts = []
    for table, cols, text in (
        ("movies", MOVIE_COLUMNS, {"title", "synopsis", "extra"}),
        ("ratings", RATING_COLUMNS, set()),
    ):
        for c in cols:
            empty = f"CAST(count(*) FILTER (WHERE {c} = '') AS BIGINT)" if c in text else "CAST(NULL AS BIGINT)"
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, "
                f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n_null, "
                f"CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct, {empty} AS n_empty FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


COLUMN_PROFILE_SQL = _profile_sql()


def duplicate_titles(movies: DataFrame) -> DataFrame:
    """``(norm_title, n_movies, movie_ids)`` for normalised titles shared by two or more ids.

    Titles are compared after NFKC normalisation, case folding and white
    space collapsing; the (title, id) pairs are made distinct first, so
    repeated rows change nothing.
    """
    pairs = (
        movies.where(F.col("title").isNotNull())
        .select("movie_id", "title")
        .distinct()
        .select("movie_id", normalised_title(F.col("title")).alias("norm_title"))
        .distinct()
    )
    groups = pairs.groupBy("norm_title").agg(
        F.count(F.lit(1)).alias("n_movies"), F.array_sort(F.collect_list("movie_id")).alias("movie_ids")
    )
    return groups.where(F.col("n_movies") >= 2)


def genre_spellings(movie_genres: DataFrame) -> DataFrame:
    """``(spelling, genre, n_rows)``: the name under which each spelling of a genre belongs, and its rows.

    Spellings are the same genre if only Unicode form, white space and case
    differ.  Its name is the tidied spelling with the most rows, the smallest
    in binary order where several have as many.
    """
    counts = movie_genres.groupBy(F.col("genre").alias("spelling")).agg(F.count("*").alias("n_rows"))
    tidy = counts.select("*", tidied(F.col("spelling")).alias("tidy"), tidied(F.col("spelling"), fold_case=True).alias("folded"))
    # One row for each spelling from here on.
    tidy = written_table(tidy, "genre-spellings")
    names = tidy.groupBy("folded", "tidy").agg((-F.sum("n_rows")).alias("rank")).groupBy("folded")
    names = names.agg(F.min(F.struct("rank", "tidy")).alias("first")).select("folded", F.col("first.tidy").alias("genre"))
    return tidy.join(names, "folded").select("spelling", "genre", "n_rows")


def harmonise_genre_tags(movie_genres: DataFrame, spellings: DataFrame) -> DataFrame:
    """``(movie_id, genre, n_rows)``: one tag per movie and genre, in whatever spellings of :func:`genre_spellings` it carries it."""
    tags = movie_genres.groupBy("movie_id", F.col("genre").alias("spelling")).agg(F.count("*").alias("n"))
    return tags.join(spellings.select("spelling", "genre"), "spelling").groupBy("movie_id", "genre").agg(F.sum("n").alias("n_rows"))


def catalogue_rows_in_context(movies: DataFrame) -> DataFrame:
    """``(movie_id, title, popularity, n_rows, max_popularity, preferred_title)`` for every catalogue row.

    The last three describe all rows of the id, so rows that disagree can be
    told apart: how many there are, their highest popularity, and the title of
    the most popular row (ties to the smallest title; nulls last).
    """
    order = F.struct(F.col("popularity").isNull(), -F.col("popularity"), F.col("title").isNull(), F.col("title"))
    return with_group_values(
        movies.select("movie_id", "title", "popularity"),
        "movie_id",
        [F.count("*").alias("n_rows"), F.max("popularity").alias("max_popularity"), F.min_by("title", order).alias("preferred_title")],
    )


CATALOGUE_ROWS_IN_CONTEXT_SQL = """
SELECT movie_id, title, popularity, count(*) OVER same_id AS n_rows, max(popularity) OVER same_id AS max_popularity,
       first_value(title) OVER (PARTITION BY movie_id ORDER BY popularity DESC NULLS LAST, title NULLS LAST) AS preferred_title
FROM movies WINDOW same_id AS (PARTITION BY movie_id)
"""
