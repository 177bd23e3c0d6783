"""Which raters will rate again soon, learned from what earlier ones did."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = ["log_rows", "log_rows_30", "log_rows_90", "log_rows_365", "log_idle_days", "log_active_days"]


def _activity(ratings: DataFrame, day: int, cut: Column, known: Column, horizon: int) -> DataFrame:
    """``(user_id, <features>, returned)`` as things stood ``day`` days before the cut.

    Features come from the rows known by then, ``returned`` from those of the ``horizon`` days that follow.
    """
    then = cut - F.make_dt_interval(F.lit(day))
    before = (F.col("rated_at") < then) & (F.col("loaded_at") < then)
    age = (F.unix_micros(then) - F.unix_micros("rated_at")) / 86_400e6
    after = (F.col("rated_at") >= then) & (F.col("rated_at") < then + F.make_dt_interval(F.lit(horizon)))
    recent = [F.log1p(F.count_if(before & (age <= days))).alias(f"log_rows_{days}") for days in (30, 90, 365)]
    return ratings.where(known).groupBy("user_id").agg(
        F.count_if(before).alias("n"), F.log1p(F.count_if(before)).alias("log_rows"), *recent,
        F.log1p(F.min(F.when(before, age))).alias("log_idle_days"),
        F.log1p(F.max(F.when(before, age)) - F.min(F.when(before, age))).alias("log_active_days"),
        F.coalesce(F.bool_or(after), F.lit(False)).cast("int").alias("returned"),
    ).where("n > 0").drop("n")


def returning_rater_forecast(
    spark: SparkSession, ratings: DataFrame, model_dir: str, cut: str = "2018-01-01 00:00:00", horizon: int = 90, periods: int = 4
) -> DataFrame:
    """``(user_id, returned, probability)`` for every user known at ``cut`` (UTC).

    ``returned`` tells whether the user rated within ``horizon`` days from the
    cut, ``probability`` is the forecast of it.  The model learns from the
    ``periods`` periods of that length before the cut, each seen from its own
    beginning, and from no row that was rated or loaded later than the cut.  It is
    saved in ``model_dir`` and read back for the forecast.  Without earlier
    activity there is nothing to learn from, and the forecast is 0.5.
    """
    at = F.to_timestamp(F.lit(f"{cut}+00:00"))
    known = (F.col("rated_at") < at) & (F.col("loaded_at") < at)
    past = [_activity(ratings, horizon * k, at, known, horizon) for k in range(1, periods + 1)]
    examples = past[0]
    for other in past[1:]:
        examples = examples.unionByName(other)
    now = _activity(ratings, 0, at, F.lit(True), horizon)
    if examples.isEmpty():
        return now.select("user_id", "returned", F.lit(0.5).alias("probability"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="returned", regParam=1e-3),
    ])
    pipeline.fit(examples).write().save(model_dir)
    scored = PipelineModel.load(model_dir).transform(now)
    return scored.select("user_id", "returned", vector_to_array("probability")[1].alias("probability"))


RETURNED_RATERS_SQL = """
SELECT user_id, coalesce(bool_or(rated_at >= '2018-01-01' AND rated_at < TIMESTAMP '2018-01-01' + INTERVAL 90 DAY), false)::INTEGER AS returned
FROM ratings GROUP BY user_id HAVING bool_or(rated_at < '2018-01-01' AND loaded_at < '2018-01-01')
"""
