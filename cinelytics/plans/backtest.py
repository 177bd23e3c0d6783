"""Year-by-year test of a rating model that learns from earlier ratings only."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions.columns import utc_year
from cinelytics.operators.joins import skew_join
from cinelytics.operators.materialize import written_table
from cinelytics.operators.partitions import dealt_out, tasks_for
from cinelytics.plans.data_quality import is_valid_rating

DAMPING = 5.0


def _known_before(rated: DataFrame, key: str, name: str) -> DataFrame:
    """``(<key>_year, <name>_n, <name>_total)``: a key's ratings before each year in which it has any.

    The window runs over one row for each of the key's years.
    """
    per_year = rated.groupBy(key, "year", f"{key}_year").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    earlier = Window.partitionBy(key).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    return per_year.select(f"{key}_year", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{name}_{c}") for c in ("n", "total")])


def rating_model_backtest(ratings: DataFrame, first_year: int = 2014, damping: float = DAMPING) -> DataFrame:
    """``(test_year, n_train, n_test, rmse_mean, rmse_movie_mean, rmse_learned)`` for each year from ``first_year`` on.

    A year's training rows are all valid ratings of earlier years.  The learned
    model adds to their mean what it knows of the movie and of the user: how far
    their earlier ratings lie from the mean, drawn towards zero where they are few,
    each times a weight.  The weights are fitted for each year anew, by least
    squares on the training rows, whose own movie and user values come from the
    years before them; with few rows they stay near 1.  New movies and users are
    predicted by what is left.

    Everything a year needs is a handful of sums over the rows of each year, so
    all years are tested in one pass, and no row meets anything later than itself.
    """
    valid = ratings.where(is_valid_rating(F.col("rating"))).select("user_id", "movie_id", "rated_at", "rating")
    rated = dealt_out(valid, "user_id", "movie_id", "rated_at", "rating").distinct()
    rated = rated.select("user_id", "movie_id", "rating", utc_year("rated_at").alias("year"))
    for key in ("movie_id", "user_id"):
        rated = rated.withColumn(f"{key}_year", F.struct(key, "year"))
    known = rated = written_table(rated, "distinct-ratings")
    tasks = tasks_for(rated)
    for key, name in (("movie_id", "movie"), ("user_id", "user")):
        known = skew_join(known, _known_before(rated, key, name), f"{key}_year", tasks=tasks)
    before = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each year.
    means = rated.groupBy("year").agg(F.count("*").alias("n"), F.sum("rating").alias("total"))
    means = means.select("year", F.sum("n").over(before).alias("n_train"), (F.sum("total").over(before) / F.sum("n").over(before)).alias("mean"))
    known = known.join(F.broadcast(means.where("n_train > 0")), "year")

    def lean(name: str) -> Column:
        return (F.col(f"{name}_total") - F.col("mean") * F.col(f"{name}_n")) / (F.col(f"{name}_n") + F.lit(damping))

    movie_mean = F.coalesce(F.try_divide("movie_total", "movie_n"), F.col("mean"))
    parts = {"m": lean("movie"), "u": lean("user"), "r": F.col("rating") - F.col("mean")}
    known = known.select("year", "n_train", (F.col("rating") - movie_mean).alias("from_movie_mean"), *[v.alias(k) for k, v in parts.items()])
    products = ["mm", "mu", "uu", "mr", "ur", "rr"]
    sums = [F.sum(F.col(p[0]) * F.col(p[1])).alias(p) for p in products]
    years = known.groupBy("year", "n_train").agg(F.count("*").alias("n_test"), F.sum(F.col("from_movie_mean") ** 2).alias("movie_errors"), *sums)

    # Least squares over the rows of earlier years, with a few made-up ones that draw both weights to 1.
    mm, mu, uu, mr, ur = (F.coalesce(F.sum(p).over(before), F.lit(0.0)) + F.lit({"mu": 0.0}.get(p, damping)) for p in products[:5])
    weighed = years.select("*", ((mr * uu - ur * mu) / (mm * uu - mu * mu)).alias("wm"), ((ur * mm - mr * mu) / (mm * uu - mu * mu)).alias("wu"))
    terms = ["rr", "-2 * wm * mr", "-2 * wu * ur", "wm * wm * mm", "2 * wm * wu * mu", "wu * wu * uu"]
    errors = reduce(Column.__add__, map(F.expr, terms))
    rmse = {"rmse_mean": F.col("rr"), "rmse_movie_mean": F.col("movie_errors"), "rmse_learned": F.greatest(errors, F.lit(0.0))}
    return weighed.where(F.col("year") >= first_year).select(
        F.col("year").cast("int").alias("test_year"), "n_train", "n_test", *[F.sqrt(v / F.col("n_test")).alias(k) for k, v in rmse.items()]
    )


# The result but for the learned model's error.
SIMPLE_PREDICTIONS_SQL = """
WITH r AS (SELECT DISTINCT user_id, movie_id, rated_at, rating, year(rated_at) AS y FROM ratings
           WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)),
t AS (SELECT DISTINCT y AS test_year FROM r WHERE y >= 2014),
g AS (SELECT test_year, count(*) AS n_train, avg(rating) AS mean FROM t JOIN r ON r.y < test_year GROUP BY test_year),
m AS (SELECT test_year, movie_id, avg(rating) AS movie_mean FROM t JOIN r ON r.y < test_year GROUP BY ALL)
SELECT CAST(g.test_year AS INTEGER) AS test_year, n_train, count(*) AS n_test, sqrt(avg((rating - mean) ** 2)) AS rmse_mean,
       sqrt(avg((rating - coalesce(movie_mean, mean)) ** 2)) AS rmse_movie_mean
FROM g JOIN r ON r.y = g.test_year LEFT JOIN m ON m.test_year = g.test_year AND m.movie_id = r.movie_id GROUP BY g.test_year, n_train
"""
