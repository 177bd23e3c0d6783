"""Bounded-memory estimates and reproducible samples over the full rating history.

* :func:`approx_distinct_raters_per_movie` - HyperLogLog sketch of raters per movie.
* :func:`approx_rating_quantiles_by_genre` - genre rating quantiles from a value histogram.
* :func:`heavy_hitter_movies`              - movies drawing at least a given share of all ratings.
* :func:`stratified_ratings_sample`        - Bernoulli sample of ratings within each rating year.
* :func:`approx_profit_quantiles_by_year`  - percentage-return percentiles per release year.

Sketches are aggregation buffers, merged partial by partial, so a movie with
a third of the ratings costs one small sketch per input partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions.columns import profit_pct, utc_year
from cinelytics.sources.schemas import RATING_COLUMNS

# log2 of the HyperLogLog register count: relative standard error about 1.6 %.
HLL_LG_K = 12


def approx_distinct_raters_per_movie(ratings: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """``(movie_id, n_rows, est_users)``: exact rows and a sketch estimate of distinct raters.

    Small counts are held exactly by the sketch's coupon lists; large ones
    carry about ``1.04 / sqrt(2**lg_k)`` relative error.
    """
    return ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("est_users"),
    )


def approx_rating_quantiles_by_genre(movie_genres: DataFrame, ratings: DataFrame, quantiles=(0.25, 0.5, 0.75, 0.9)) -> DataFrame:
    """``(genre, n, p25, p50, p75, p90)`` over the non-null ratings of each genre's movies.

    Ratings are counted per (movie, value) and then per (genre, value); the
    quantile is the smallest value whose cumulative count reaches
    ``ceil(q * n)``, read off that small histogram.  Because the histogram
    has one row per distinct value, the answer is exact and its cost does not
    grow with the number of ratings.
    """
    per_movie = ratings.where(F.col("rating").isNotNull()).groupBy("movie_id", "rating").agg(F.count("*").alias("c"))
    members = movie_genres.select("movie_id", "genre").distinct()
    hist = per_movie.join(members, "movie_id").groupBy("genre", "rating").agg(F.sum("c").alias("c"))
    w = Window.partitionBy("genre").orderBy("rating")
    cum = hist.withColumn("cum", F.sum("c").over(w.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "n", F.sum("c").over(Window.partitionBy("genre"))
    )
    names = [f"p{round(q * 100):02d}" for q in quantiles]
    picks = [
        F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * F.lit(q)), F.col("rating"))).alias(name)
        for q, name in zip(quantiles, names)
    ]
    return cum.groupBy("genre").agg(F.first("n").alias("n"), *picks)


def heavy_hitter_movies(ratings: DataFrame, support: float = 0.01) -> DataFrame:
    """``(movie_id, est_share)`` for movies holding at least ``support`` of all ratings rows.

    One scan: rows are counted per movie with partial counts combined before
    the shuffle, and the total is the sum of those counts (a scalar subquery
    over the reduced table), so the reported shares are exact.
    """
    per_movie = ratings.groupBy("movie_id").agg(F.count("*").alias("n"))
    total = per_movie.select(F.sum("n")).scalar()
    return per_movie.where(F.col("n") >= total * F.lit(support)).select("movie_id", (F.col("n") / total).alias("est_share"))


def stratified_ratings_sample(ratings: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Ratings rows kept independently with probability ``fraction``, tagged with their UTC rating year.

    Every row of every year is kept at the same rate, so each year's sample
    is a ``fraction`` Bernoulli sample of that year.  A row's chance is a hash of
    the seed, its content and its number among equal rows, so the same seed
    and rows give the same sample however the input is stored or split.
    """
    counted = ratings.groupBy(*RATING_COLUMNS).agg(F.count("*").alias("_n"))
    copies = counted.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_n"))))
    chance = F.pmod(F.xxhash64(F.lit(seed), *RATING_COLUMNS, "_copy"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return copies.where(chance < fraction).select(*RATING_COLUMNS, utc_year("rated_at").alias("rated_year"))


def approx_profit_quantiles_by_year(movies: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``(year, n, p05, p50, p95)`` of percentage return per release year, rank error at most ``1/accuracy``."""
    rows = movies.where(
        F.col("release_date").isNotNull() & (F.col("budget") > 0) & (F.col("revenue") > 0)
    ).select(F.year("release_date").alias("year"), profit_pct("revenue", "budget").alias("p"))
    q = F.percentile_approx("p", [0.05, 0.5, 0.95], accuracy)
    out = rows.groupBy("year").agg(F.count("*").alias("n"), q.alias("_q"))
    return out.select(
        F.col("year").cast("int").alias("year"), "n", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95")
    )


HEAVY_HITTER_MOVIES_SQL = """
SELECT movie_id, count(*) / (SELECT count(*) FROM ratings) AS est_share
FROM ratings GROUP BY movie_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM ratings)
"""

APPROX_RATING_QUANTILES_BY_GENRE_SQL = """
WITH g AS (SELECT DISTINCT movie_id, genre FROM movie_genres),
h AS (SELECT g.genre, r.rating, count(*) AS c FROM ratings r JOIN g ON g.movie_id = r.movie_id
      WHERE r.rating IS NOT NULL GROUP BY g.genre, r.rating),
cum AS (SELECT genre, rating, sum(c) OVER (PARTITION BY genre ORDER BY rating ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
               sum(c) OVER (PARTITION BY genre) AS n FROM h)
SELECT genre, CAST(any_value(n) AS BIGINT) AS n,
       min(rating) FILTER (WHERE cum >= ceil(n * 0.25)) AS p25,
       min(rating) FILTER (WHERE cum >= ceil(n * 0.5)) AS p50,
       min(rating) FILTER (WHERE cum >= ceil(n * 0.75)) AS p75,
       min(rating) FILTER (WHERE cum >= ceil(n * 0.9)) AS p90
FROM cum GROUP BY genre
"""
