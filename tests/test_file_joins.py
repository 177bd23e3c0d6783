import pytest
from pyspark.sql import functions as F

from cinelytics import jobs
from cinelytics.operators.joins import join_repartition, skew_join
from cinelytics.plans import file_joins as fj
from tests.conftest import duck
from tests.helpers import assert_same_rows, same_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_raw_key_joins_match_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duck(data_dir)
    assert_same_rows(jobs.broadcast_file_join(spark, data_dir), con, fj.RAW_KEY_JOIN_SQL)
    assert_same_rows(jobs.repartition_file_join(spark, data_dir), con, fj.RAW_KEY_JOIN_SQL)


def test_raw_keys_are_exact_text(spark):
    # Invented lines: zero-padded, space-padded, empty and repeated keys.
    left = spark.createDataFrame([("42,a",), ("0042,b",), ("42 ,c",), (",d",), (",e",), ("42,f",)], "line string")
    right = spark.createDataFrame([("42,X",), (",Y",), ("7",), ("42,Z",)], "line string")
    got = sorted((r["key"], tuple(r["left_rest"]), tuple(r["right_rest"])) for r in join_repartition(left, 0, right, 0).collect())
    assert got == sorted(
        [("42", ("a",), ("X",)), ("42", ("a",), ("Z",)), ("42", ("f",), ("X",)), ("42", ("f",), ("Z",)),
         ("", ("d",), ("Y",)), ("", ("e",), ("Y",))]
    )


def test_salted_join_equals_plain_join(spark, sf001):
    ratings = spark.read.parquet(f"{sf001}/ratings.parquet")
    genres = spark.read.parquet(f"{sf001}/movie_genres.parquet")
    plain = ratings.join(genres, "movie_id")
    salted = skew_join(ratings, genres, "movie_id", rows_per_task=50)
    same_rows(salted.select(plain.columns).collect(), plain.collect())
    left = skew_join(ratings, genres, "movie_id", how="left", rows_per_task=50)
    same_rows(left.select(plain.columns).collect(), ratings.join(genres, "movie_id", "left").select(plain.columns).collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_genre_rating_joins_match_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duck(data_dir)
    assert_same_rows(jobs.genres_ratings_join(spark, data_dir), con, fj.GENRES_RATINGS_JOIN_SQL)
    assert_same_rows(jobs.enrich_ratings_with_movies(spark, data_dir), con, fj.ENRICH_RATINGS_WITH_MOVIES_SQL)


@pytest.mark.parametrize("strategy,operator", [("auto", None), ("broadcast", "BroadcastHashJoin"), ("shuffle", "SortMergeJoin")])
def test_limited_join_strategies(spark, sf001, strategy, operator):
    df = jobs.limited_genre_ratings_join(spark, sf001, strategy)
    assert_same_rows(df, duck(sf001), fj.LIMITED_GENRE_RATINGS_JOIN_SQL)
    plan = df._jdf.queryExecution().executedPlan().toString()
    if operator:
        assert operator in plan
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan


def test_split_delimited_lines(spark, odd_dir):
    sql = "SELECT line, string_split(line, ',') AS fields, CAST(len(string_split(line, ',')) AS INTEGER) AS n_fields FROM genre_lines"
    assert_same_rows(jobs.split_delimited_lines(spark, odd_dir), duck(odd_dir), sql)


def test_small_join_helpers(spark, odd_dir):
    from pyspark.sql import functions as F

    from cinelytics.operators.joins import join_aggregated, join_composite_key, join_implicit, join_three_way
    from tests.conftest import duck

    ratings = spark.read.parquet(f"{odd_dir}/ratings.parquet")
    genres = spark.read.parquet(f"{odd_dir}/movie_genres.parquet")
    movies = spark.read.parquet(f"{odd_dir}/movies.parquet")
    three = join_three_way(genres, ratings, movies, rows_per_task=100).select("user_id", "movie_id", "genre", "title")
    sql = """SELECT r.user_id, r.movie_id, g.genre, m.title FROM ratings r
             JOIN movie_genres g ON g.movie_id = r.movie_id JOIN movies m ON m.movie_id = r.movie_id"""
    assert_same_rows(three, duck(odd_dir), sql)
    g = genres.withColumnRenamed("movie_id", "gid")
    implicit = join_implicit(ratings, g, ratings.movie_id == g.gid)
    assert implicit.count() == ratings.join(genres, "movie_id").count()
    per = ratings.groupBy("movie_id", "user_id").count()
    assert join_composite_key(per, per, ["movie_id", "user_id"]).count() == per.count()
    agg = join_aggregated(genres, ratings, "movie_id", [F.count("*").alias("n")])
    assert agg.agg(F.sum("n")).first()[0] == ratings.join(genres.distinct(), "movie_id").count()


def test_keys_hot_on_either_side_are_split(spark):
    left = spark.range(600).selectExpr("IF(id < 400, 1, id % 7) AS k", "id AS a")
    right = spark.range(300).selectExpr("IF(id < 150, 2, id % 5) AS k", "id AS b")
    plain = left.join(right, "k")
    split = skew_join(left, right, "k", rows_per_task=20, split_both=True)
    same_rows(split.select(plain.columns).collect(), plain.collect())


@pytest.fixture
def unmerged(spark):
    """Shuffle partitions as they are dealt out, however small."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_equal_lines_of_a_hot_key_are_joined_by_several_tasks(spark, unmerged):
    # One line makes up a third of the left side, another a third of the right one.
    left = ["296,Drama"] * 1_000 + ["296,War"] * 3 + [f"{i},Drama" for i in range(2_000)]
    right = ["296,x"] * 20 + [f"{i},y" for i in range(40)]
    lines = [spark.createDataFrame([(line,) for line in side], "line string").repartition(4) for side in (left, right)]
    joined = join_repartition(lines[0], 0, lines[1], 0)
    tasks = joined.where("key = '296'").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 3 and max(r["count"] for r in tasks) < 12_000
    counts = {(r["key"], *r["left_rest"], *r["right_rest"]): r["count"] for r in joined.groupBy("key", "left_rest", "right_rest").count().collect()}
    assert counts == {("296", "Drama", "x"): 1_001 * 20, ("296", "War", "x"): 3 * 20} | {(str(i), "Drama", "y"): 1 for i in range(40)}
