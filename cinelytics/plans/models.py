"""Models learned from ratings and the catalogue.

* :func:`rating_bias_model`   - global mean plus shrunk user and movie offsets (exact minimiser).
* :func:`movie_kmeans_clusters` - k-means of movies by mean rating and rating volume.
* :func:`rating_prediction_model` - user and movie factors (ALS) on the bias model's residuals.
* :func:`top_n_recommendations` - unseen movies ranked by how often they were liked.
* :func:`genre_from_synopsis_classifier` - Drama tag from synopsis words (logistic regression).
* :func:`revenue_regressor`   - log revenue from log budget, log popularity and release year (linear).

Iterative fits keep their working tables short-lived: each iteration's
result is checkpointed to the shared work folder, so the lineage stays one
iteration deep and a lost executor recomputes one step, not the whole fit.
"""

from __future__ import annotations

import datetime
import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, VectorAssembler
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.operators.aggregates import global_row_number, top_k
from cinelytics.operators.joins import find_hot_keys, skew_join
from cinelytics.operators.links import PartnerSums
from cinelytics.operators.materialize import materialize
from cinelytics.operators.partitions import tasks_for
from cinelytics.plans.data_quality import is_valid_rating

TRAIN_CUT = "2016-01-01 00:00:00"

# Ratings that one task of a factor model keeps in memory, at 12 bytes each.
RATINGS_IN_BLOCK = 1 << 24

# Passes without a smaller move after which a fit counts as stuck.
STALLED_AFTER = 50


def _utc_micros(cut: str) -> int:
    dt = datetime.datetime.fromisoformat(cut).replace(tzinfo=datetime.timezone.utc)
    return int(dt.timestamp()) * 1_000_000


def _before_cut(cut: str) -> F.Column:
    """Rated before ``cut`` read as a UTC time, whatever the session time zone."""
    return F.unix_micros("rated_at") < F.lit(_utc_micros(cut))


# ---------------------------------------------------------------- bias model


def fit_biases(
    ratings: DataFrame, reg: float = 10.0, tol: float = 1e-7, rows_per_task: int | None = None
) -> tuple[float, DataFrame, DataFrame]:
    """``(mu, user_bias, movie_bias)`` minimising the squared error plus ``reg`` times the squared offsets.

    With movie offsets given, the best user offsets have a closed form.  Put into
    the sum of errors, it leaves a symmetric system for the movie offsets alone,
    which conjugate gradients solve in a few passes over the links between users and
    movies.  In each of its rows the diagonal outweighs the rest by ``reg`` at least, so
    no offset is further from the minimiser than the largest residual over ``reg``.
    The fit ends when that is less than ``tol``, and fails if the residuals stop
    shrinking before.  Hot users and movies are spread over tasks, and the state of
    the movies is checkpointed in every pass.
    """
    mu = ratings.agg(F.avg("rating")).first()[0]
    rated = ratings.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    sums = PartnerSums(rated.select("user_id", "movie_id"), "user_id", "movie_id", rows_per_task)
    above = F.sum(F.col("rating") - F.lit(mu)).alias("above")
    users, movies = (materialize(rated.groupBy(key).agg(F.count("*").alias("n"), above)) for key in ("user_id", "movie_id"))
    weight = F.col("n") + F.lit(reg)

    alone = users.select("user_id", (F.col("above") / weight).alias("b_u"))
    r = F.col("above") - F.col("total")
    state = movies.join(sums.over("user_id", alone, "b_u"), "movie_id").select("movie_id", "n", F.lit(0.0).alias("b_i"), r.alias("r"), (r / weight).alias("p"))
    state = materialize(state)
    largest = []
    while True:
        left, size = state.agg(F.max(F.abs("r")), F.sum(F.col("r") ** 2 / weight)).first()
        if left is None or left <= tol * (reg or 1.0):
            break
        largest.append(left)
        if len(largest) > STALLED_AFTER and min(largest[-STALLED_AFTER:]) >= min(largest[:-STALLED_AFTER]):
            raise ArithmeticError(f"a residual of {left} is left and no longer shrinks; tol={tol} is too small for these ratings")
        per_user = sums.over("movie_id", state, "p").join(users, "user_id").select("user_id", (F.col("total") / weight).alias("u"))
        q = weight * F.col("p") - F.col("total")
        state = materialize(state.join(sums.over("user_id", per_user, "u"), "movie_id").select("movie_id", "n", "b_i", "r", "p", q.alias("q")))
        step = size / state.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        state = state.select("movie_id", "n", (F.col("b_i") + F.lit(step) * F.col("p")).alias("b_i"), (F.col("r") - F.lit(step) * F.col("q")).alias("r"), "p")
        smaller = state.agg(F.sum(F.col("r") ** 2 / weight)).first()[0]
        state = state.withColumn("p", F.col("r") / weight + F.lit(smaller / size) * F.col("p"))
    movie_bias = state.select("movie_id", "n", "b_i")
    b_u = (F.col("above") - F.col("total")) / weight
    user_bias = materialize(users.join(sums.over("movie_id", movie_bias, "b_i"), "user_id").select("user_id", "n", b_u.alias("b_u")))
    return mu, user_bias, movie_bias


def rating_bias_model(ratings: DataFrame, reg: float = 10.0, tol: float = 1e-7) -> DataFrame:
    """``(entity, id, n, bias, mu)`` for every user and movie with a valid rating."""
    valid = ratings.where(is_valid_rating("rating"))
    mu, users, movies = fit_biases(valid, reg, tol)
    u = users.select(F.lit("user").alias("entity"), F.col("user_id").alias("id"), "n", F.col("b_u").alias("bias"))
    m = movies.select(F.lit("movie").alias("entity"), F.col("movie_id").alias("id"), "n", F.col("b_i").alias("bias"))
    return u.unionByName(m).withColumn("mu", F.lit(mu))


# ---------------------------------------------------------------- clustering


def movie_kmeans_clusters(ratings: DataFrame, k: int = 8, seed: int = 1, max_iter: int = 300) -> DataFrame:
    """``(movie_id, cluster, distance)``: k-means on (mean rating, ln(1 + ratings)) run to a fixed point.

    The library's fit stops after ``max_iter`` rounds at the latest; its centres
    are then moved to their movies' means until they stay where they are.
    """
    features = (
        ratings.where(F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(F.avg("rating").alias("x"), F.log1p(F.count("*")).alias("y"))
    )
    features = materialize(features)
    vec = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(features)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features", predictionCol="cluster").fit(vec)
    centers = [(float(x), float(y)) for x, y in model.clusterCenters()]
    while True:
        nearest = _nearest(centers)
        means = features.groupBy(nearest["cluster"].alias("cluster")).agg(F.avg("x").alias("x"), F.avg("y").alias("y")).collect()
        moved = list(centers)
        for r in means:
            moved[r["cluster"]] = (r["x"], r["y"])
        if max(map(math.dist, moved, centers)) < 1e-9:
            return features.select("movie_id", nearest["cluster"].alias("cluster"), nearest["distance"].alias("distance"))
        centers = moved


def _nearest(centers: list[tuple[float, float]]) -> F.Column:
    """``struct(distance, cluster)`` of the centre nearest to the columns ``x`` and ``y``."""
    return F.array_min(F.array(*[
        F.struct(F.hypot(F.col("x") - F.lit(x), F.col("y") - F.lit(y)).alias("distance"), F.lit(i).alias("cluster"))
        for i, (x, y) in enumerate(centers)
    ]))


# ---------------------------------------------------------------- rating prediction


def _train_test(ratings: DataFrame, cut: str) -> tuple[DataFrame, DataFrame]:
    valid = ratings.where(is_valid_rating("rating"))
    train = valid.where(_before_cut(cut))
    later = valid.where(~_before_cut(cut))
    latest = later.groupBy("user_id", "movie_id").agg(F.max_by("rating", "rated_at").alias("rating"))
    known_users = train.select("user_id").distinct()
    known_movies = train.select("movie_id").distinct()
    # Both lists have one row for each id, so these joins keep a test pair once and drop those without a match.
    test = skew_join(skew_join(latest, known_users, "user_id"), known_movies, "movie_id")
    return train, materialize(test.select("user_id", "movie_id", "rating"))


def dense_index(ids: DataFrame, col: str, index_col: str) -> DataFrame:
    """``(col, index_col)`` numbering the distinct ids 0..n-1, for libraries that need 32-bit ids."""
    numbered = global_row_number(ids.select(col).distinct(), [F.col(col).asc()], rank_col="_n")
    return numbered.select(col, (F.col("_n") - 1).cast("int").alias(index_col))


def train_rating_model(train: DataFrame, model_dir: str, rank: int = 8, reg: float = 0.3, seed: int = 3) -> None:
    """Fit biases and ALS factors on their residuals and save both below ``model_dir``.

    Ids are 64-bit while ALS takes 32-bit ones, so users and movies are
    renumbered densely and the numbering is saved with the model.
    """
    dense_index(train, "user_id", "u").write.mode("errorifexists").parquet(f"{model_dir}/user_index")
    dense_index(train, "movie_id", "m").write.mode("errorifexists").parquet(f"{model_dir}/movie_index")
    spark = train.sparkSession
    user_index = spark.read.parquet(f"{model_dir}/user_index")
    movie_index = spark.read.parquet(f"{model_dir}/movie_index")
    mu, users, movies = fit_biases(train)
    users.select("user_id", "b_u").write.mode("errorifexists").parquet(f"{model_dir}/user_bias")
    movies.select("movie_id", "b_i").write.mode("errorifexists").parquet(f"{model_dir}/movie_bias")
    train.sparkSession.createDataFrame([(float(mu),)], "mu double").write.mode("errorifexists").parquet(f"{model_dir}/mu")
    per_user = users.select("user_id", "b_u").join(user_index, "user_id")
    per_movie = movies.select("movie_id", "b_i").join(movie_index, "movie_id")
    hot_users = find_hot_keys(train.select("user_id"), "user_id")
    hot_movies = find_hot_keys(train.select("movie_id"), "movie_id")
    rated = train.select("user_id", "movie_id", "rating")
    resid = skew_join(skew_join(rated, per_user, "user_id", hot=hot_users), per_movie, "movie_id", hot=hot_movies).select(
        "u", "m", (F.col("rating") - F.lit(mu) - F.col("b_u") - F.col("b_i")).alias("r")
    )
    # Factors are sent to every block that holds a partner, so blocks are as few as cores and memory allow.
    blocks = max(spark.sparkContext.defaultParallelism, train.count() // RATINGS_IN_BLOCK + 1)
    als = ALS(rank=rank, regParam=reg, maxIter=10, numUserBlocks=blocks, numItemBlocks=blocks, userCol="u", itemCol="m", ratingCol="r", seed=seed, coldStartStrategy="nan")
    als.fit(resid).write().save(f"{model_dir}/als")


def score_with_saved_model(spark: SparkSession, pairs: DataFrame, model_dir: str) -> DataFrame:
    """Predictions in [0.5, 5.0] for ``(user_id, movie_id)`` pairs from a model saved by :func:`train_rating_model`."""
    mu = spark.read.parquet(f"{model_dir}/mu").first()["mu"]
    als = ALSModel.load(f"{model_dir}/als")
    per_user = spark.read.parquet(f"{model_dir}/user_index").join(spark.read.parquet(f"{model_dir}/user_bias"), "user_id", "left")
    per_movie = spark.read.parquet(f"{model_dir}/movie_index").join(spark.read.parquet(f"{model_dir}/movie_bias"), "movie_id", "left")
    indexed = skew_join(skew_join(pairs, per_user, "user_id", how="left"), per_movie, "movie_id", how="left")
    scored = als.transform(indexed)
    raw = F.lit(mu) + F.coalesce("b_u", F.lit(0.0)) + F.coalesce("b_i", F.lit(0.0)) + F.coalesce(F.nanvl("prediction", F.lit(0.0)), F.lit(0.0))
    return scored.withColumn("prediction", F.least(F.lit(5.0), F.greatest(F.lit(0.5), raw)))


def rating_prediction_model(spark: SparkSession, ratings: DataFrame, model_dir: str, cut: str = TRAIN_CUT) -> DataFrame:
    """``(user_id, movie_id, rating, prediction)`` for each later pair whose user and movie were seen in training."""
    train, test = _train_test(ratings, cut)
    train_rating_model(train, model_dir)
    return score_with_saved_model(spark, test, model_dir).select("user_id", "movie_id", "rating", "prediction")


# ---------------------------------------------------------------- recommendations


def train_popularity_model(train: DataFrame, model_dir: str) -> None:
    """Rank training movies by likes (ratings >= 4), then ratings, then id, and save the ranking."""
    per_movie = train.groupBy("movie_id").agg(
        F.count_if(F.col("rating") >= 4.0).cast("double").alias("score"), F.count("*").alias("n")
    )
    ranked = global_row_number(per_movie, [F.col("score").desc(), F.col("n").desc(), F.col("movie_id").asc()], rank_col="pop_rank")
    ranked.write.mode("errorifexists").parquet(model_dir)


def recommend_unseen(spark: SparkSession, train: DataFrame, model_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` best-ranked movies each user did not rate in training.

    A user who rated ``s`` training movies finds ``k`` unseen ones among the
    top ``k + s`` of the ranking, so each user expands to ``k + s`` candidate
    ranks: the work grows with the ratings, never with users times movies.
    """
    ranked = spark.read.parquet(model_dir)
    pairs = train.select("user_id", "movie_id")
    tasks = tasks_for(pairs)
    seen = pairs.repartition(tasks, "user_id", "movie_id").distinct()
    depth = seen.groupBy("user_id").agg(F.count("*").alias("s"))
    candidates = depth.select("user_id", F.explode(F.sequence(F.lit(1), F.col("s") + F.lit(k))).alias("pop_rank"))
    # Every user's candidates include ranks 1..k, so those ranks are hot keys of this join.
    ranks = skew_join(candidates, ranked, "pop_rank").repartition(tasks, "user_id", "movie_id")
    scored = ranks.join(seen, ["user_id", "movie_id"], "left_anti")
    best = top_k(scored, "user_id", [F.col("pop_rank").asc()], k)
    return best.select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "score")


def top_n_recommendations(spark: SparkSession, ratings: DataFrame, model_dir: str, cut: str = TRAIN_CUT, k: int = 10) -> DataFrame:
    """``(user_id, rank, movie_id, score)``: ``k`` unseen training movies for every user with a training row."""
    train = ratings.where(_before_cut(cut))
    train_popularity_model(train, model_dir)
    return recommend_unseen(spark, train, model_dir, k)


# ---------------------------------------------------------------- supervised models


def genre_examples(movies: DataFrame, movie_genres: DataFrame, genre: str = "Drama") -> DataFrame:
    texts = movies.where(F.col("synopsis").isNotNull() & (F.col("synopsis") != "")).groupBy("movie_id").agg(
        F.min("synopsis").alias("synopsis")
    )
    tagged = movie_genres.where(F.col("genre") == genre).select("movie_id").distinct().withColumn("_tag", F.lit(1))
    return texts.join(tagged, "movie_id", "left").select(
        "movie_id", "synopsis", F.coalesce("_tag", F.lit(0)).cast("int").alias("label")
    )


def genre_from_synopsis_classifier(spark: SparkSession, movies: DataFrame, movie_genres: DataFrame, model_dir: str) -> DataFrame:
    """``(movie_id, label, probability)`` for held-out movies (id divisible by 5), from a saved text model."""
    examples = genre_examples(movies, movie_genres)
    train = examples.where(F.col("movie_id") % 5 != 0)
    test = examples.where(F.col("movie_id") % 5 == 0)
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="synopsis", outputCol="words", pattern=r"\p{L}+", gaps=False, toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 18),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ])
    pipeline.fit(train.withColumn("label", F.col("label").cast("double"))).write().save(model_dir)
    scored = PipelineModel.load(model_dir).transform(test)
    return scored.select("movie_id", "label", vector_to_array("probability")[1].alias("probability"))


def revenue_examples(movies: DataFrame) -> DataFrame:
    return movies.distinct().where(
        (F.col("budget") > 0) & (F.col("revenue") > 0) & F.col("popularity").isNotNull() & F.col("release_date").isNotNull()
    ).select(
        "movie_id",
        "budget",
        F.log(F.col("budget").cast("double")).alias("log_budget"),
        F.log1p(F.col("popularity")).alias("log_popularity"),
        F.year("release_date").cast("double").alias("year"),
        F.log(F.col("revenue").cast("double")).alias("actual"),
    )


def revenue_regressor(spark: SparkSession, movies: DataFrame, model_dir: str) -> DataFrame:
    """``(movie_id, budget, actual, predicted)`` of ln(revenue) for held-out movies, from a saved model."""
    examples = revenue_examples(movies)
    train = examples.where(F.col("movie_id") % 5 != 0)
    test = examples.where(F.col("movie_id") % 5 == 0)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["log_budget", "log_popularity", "year"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="actual", predictionCol="predicted", regParam=0.01),
    ])
    pipeline.fit(train).write().save(model_dir)
    scored = PipelineModel.load(model_dir).transform(test)
    return scored.select("movie_id", "budget", "actual", "predicted")


def rmse(df: DataFrame, actual: str, predicted: str) -> float:
    return math.sqrt(df.agg(F.avg(F.pow(F.col(actual) - F.col(predicted), 2))).first()[0])
