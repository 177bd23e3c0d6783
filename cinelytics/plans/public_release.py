"""Ratings as an open dataset, from which nobody can be recognised."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions.columns import utc_year
from cinelytics.operators.aggregates import global_row_number
from cinelytics.operators.joins import skew_join
from cinelytics.operators.materialize import written_table
from cinelytics.plans.data_quality import is_valid_rating


def release_ids(users: DataFrame) -> DataFrame:
    """``(user_id, release_id)``: the distinct users numbered in the order of a keyed digest.

    The key is drawn for this call and forgotten afterwards.  It is read from a
    table, so that it stands in no query plan or event log.
    """
    key = users.sparkSession.createDataFrame([(secrets.token_hex(32),)], "key string").scalar()
    keyed = users.select("user_id").distinct().withColumn("digest", F.sha2(F.concat_ws(":", key, "user_id"), 256))
    return global_row_number(keyed, [F.col("digest").asc()], rank_col="release_id").select("user_id", F.col("release_id").cast("long").alias("release_id"))


def public_ratings_release(spark: SparkSession, ratings: DataFrame, path: str, least_users: int = 5) -> DataFrame:
    """Write ``(release_id, movie_id, rating, year)`` to the new folder ``path`` and return it read back.

    Holds each user's latest valid rating of a movie, if at least ``least_users``
    users have theirs of that movie in the same year.  ``release_id`` stands for
    the user.  Rows are dealt out by it, so that their order tells nothing either.
    """
    valid = ratings.where(is_valid_rating(F.col("rating")))
    latest = valid.groupBy("user_id", "movie_id").agg(F.max(F.struct("rated_at", "rating")).alias("r"))
    latest = latest.select("user_id", "movie_id", "r.rating", utc_year("r.rated_at").cast("int").alias("year"))
    latest = written_table(latest.withColumn("movie_year", F.struct("movie_id", "year")), "latest-ratings")
    common = latest.groupBy("movie_year").agg(F.count("*").alias("n")).where(F.col("n") >= least_users).select("movie_year")
    shared = skew_join(latest, common, "movie_year").drop("movie_year")
    released = skew_join(shared, release_ids(latest), "user_id").select("release_id", "movie_id", "rating", "year")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    released = released.repartitionByRange(partitions, "release_id", "movie_id").sortWithinPartitions("release_id", "movie_id")
    released.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# The released rows without the number that stands for the user.
RELEASED_RATINGS_SQL = """
WITH latest AS (SELECT user_id, movie_id, arg_max(rating, rated_at) AS rating, year(max(rated_at))::INTEGER AS year
                FROM ratings WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0) GROUP BY ALL)
SELECT movie_id, rating, year FROM latest QUALIFY count(*) OVER (PARTITION BY movie_id, year) >= 5
"""
