"""Deliveries loaded, linked to the catalogue, and ratings released or forecast."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cinelytics import jobs
from cinelytics.plans import delivery_load, public_release, record_linkage, returning_raters
from cinelytics.sources.storage import new_run_dir
from cinelytics.sources.tables import Tables
from tests.conftest import duck
from tests.helpers import same_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_every_delivered_line_has_an_outcome(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    per_delivery = Counter()
    for row in jobs.load_all_deliveries(spark, data_dir).collect():
        per_delivery[row.delivery] += row.n_lines
    names = ("movie_lines", "genre_lines", "rating_lines")
    assert per_delivery == {n: rows for n in names if (rows := pq.read_metadata(f"{data_dir}/{n}.parquet").num_rows)}


def test_outcomes_of_made_up_lines(spark):
    movies = spark.createDataFrame([(1,)], "movie_id long")
    records = [
        (1, 1, "2,Old,s,2001-02-03,x,1,2,3.0"), (2, 2, "2,New,s,2001-02-03,x,1,2,3.0"), (3, 2, "3,short"), (4, 1, "99999999999999999999,t,s,2001-02-03,x,1,2,3.0"),
    ]
    genres = ["1,Drama", "001,Drama", "2,Drama", "2,drama", "3,Drama", "1,", "1", ",Drama", "1,Drama,more"]
    ratings = ["7,1,4.0,100", "7,1,4,100", " 7,1,4.0,100,x", "7,1,4.0,101", "7,1,4.2,100", "7,1,,100", "7,9,4.0,100", "x,1,4.0,100", "7,1,4.0", "7,1,4.0,1.5"]
    folder = new_run_dir(spark, "test-load")
    found = delivery_load.load_all_deliveries(
        movies, spark.createDataFrame(records, "line_no long, batch_id int, line string"),
        spark.createDataFrame([(g,) for g in genres], "line string"), spark.createDataFrame([(r,) for r in ratings], "line string"), folder,
    )
    assert {tuple(r) for r in found.collect()} == {
        ("movie_lines", "loaded", 1), ("movie_lines", "superseded", 1), ("movie_lines", "malformed", 2),
        ("genre_lines", "loaded", 3), ("genre_lines", "repeated", 2), ("genre_lines", "unknown_movie", 1), ("genre_lines", "malformed", 3),
        ("rating_lines", "loaded", 2), ("rating_lines", "repeated", 2), ("rating_lines", "unknown_movie", 1), ("rating_lines", "malformed", 5),
    }
    assert [r.title for r in spark.read.parquet(f"{folder}/movies").collect()] == ["New"]
    assert {tuple(r) for r in spark.read.parquet(f"{folder}/genres").collect()} == {(1, "Drama"), (2, "Drama"), (2, "drama")}
    aside = Counter(r.line for r in spark.read.parquet(f"{folder}/set_aside").collect())
    assert aside["3,short"] == 1 and sum(aside.values()) == len(records) + len(genres) + len(ratings) - 6


def test_links_of_made_up_titles(spark):
    held = [(1, "The River", "2001-01-01"), (2, "the  river", "2001-05-05"), (3, "The Rivers", "2001-01-01"), (4, "Up", "2001-01-01"), (5, None, "2001-01-01"), (6, "Night Train", None)]
    new = [(11, "THE RIVER", "2002-01-01"), (12, "The Rover", "2000-01-01"), (13, "The Rievr", "2001-01-01"), (14, "Us", "2001-01-01"),
           (15, None, "2001-01-01"), (16, "The River", "2003-01-01"), (17, "Night Train", "2001-01-01"), (18, "The Riversé", "2001-01-01")]
    movies = spark.createDataFrame(held, "movie_id long, title string, released string").withColumn("release_date", F.to_date("released"))
    clean = spark.createDataFrame(new, "movie_id long, title string, released string").select(
        "movie_id", "title", F.lit("").alias("synopsis"), F.to_date("released").alias("release_date"), F.lit("").alias("extra"),
        F.lit(1).alias("budget"), F.lit(1).alias("revenue"), F.lit(1.0).alias("popularity"), F.lit(1).alias("batch_id"), F.col("movie_id").alias("line_no"),
    )
    found = {r.movie_id: (r.linked_id, r.edits) for r in record_linkage.link_delivered_movies(movies, clean).collect()}
    nothing = (None, None)
    assert found == {11: (1, 0), 12: (1, 1), 13: nothing, 14: nothing, 15: nothing, 16: nothing, 17: nothing, 18: (3, 1)}


@pytest.mark.parametrize("folder", FOLDERS)
def test_released_ratings_name_nobody(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    released = jobs.public_ratings_release(spark, data_dir)
    assert released.columns == ["release_id", "movie_id", "rating", "year"]
    rows = released.collect()
    same_rows([r[1:] for r in rows], duck(data_dir).execute(public_release.RELEASED_RATINGS_SQL).fetchall())
    assert len({r[:2] for r in rows}) == len(rows)


def test_release_ids_are_drawn_anew_and_differ_between_users(spark):
    users = spark.range(500).withColumnRenamed("id", "user_id")
    first, second = ({r.user_id: r.release_id for r in public_release.release_ids(users.union(users)).collect()} for _ in range(2))
    assert len(set(first.values())) == 500 and first != second
    assert list(first[i] for i in range(500)) != sorted(first.values())


def test_forecast_of_returning_raters(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    found = jobs.returning_rater_forecast(spark, data_dir).cache()
    same_rows(found.select("user_id", "returned").collect(), duck(data_dir).execute(returning_raters.RETURNED_RATERS_SQL).fetchall())
    mean = found.agg(F.avg("probability"), F.avg("returned")).first()
    assert abs(mean[0] - mean[1]) <= 0.1
    n_rows = Tables(spark, data_dir).ratings.where("rated_at < '2018-01-01' and loaded_at < '2018-01-01'").groupBy("user_id").agg(F.count("*").cast("double").alias("n"))
    both = found.join(n_rows, "user_id").withColumn("returned", F.col("returned").cast("double"))
    by_model, by_rows = (BinaryClassificationEvaluator(rawPredictionCol=c, labelCol="returned").evaluate(both) for c in ("probability", "n"))
    assert by_model >= 0.9 * by_rows


def test_forecast_without_a_past(spark, data_root):
    ratings = Tables(spark, f"{data_root}/odd").ratings
    recent = ratings.where("rated_at >= '2017-12-31'").unionByName(ratings.limit(0))
    found = returning_raters.returning_rater_forecast(spark, recent, new_run_dir(spark, "test-forecast") + "/model")
    assert all(0 <= r.probability <= 1 for r in found.collect())
    assert returning_raters.returning_rater_forecast(spark, ratings.limit(0), new_run_dir(spark, "test-forecast") + "/model").count() == 0
