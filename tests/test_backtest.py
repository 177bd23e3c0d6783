import math

import pytest
from pyspark.sql import functions as F

from cinelytics.plans import backtest
from tests.conftest import duck
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_simple_predictions_match_sql(spark, data_root, folder):
    ratings = spark.read.parquet(f"{data_root}/{folder}/ratings.parquet")
    assert_same_rows(backtest.rating_model_backtest(ratings).drop("rmse_learned"), duck(f"{data_root}/{folder}"), backtest.SIMPLE_PREDICTIONS_SQL)


def test_learned_model_is_better_than_the_mean(spark, data_root):
    rows = backtest.rating_model_backtest(spark.read.parquet(f"{data_root}/sf0.1/ratings.parquet")).collect()
    pooled = lambda name: math.sqrt(sum(r.n_test * r[name] ** 2 for r in rows) / sum(r.n_test for r in rows))
    assert pooled("rmse_learned") < 0.9 * pooled("rmse_mean")


def test_learned_errors_equal_predictions_one_by_one(spark):
    # Made-up ratings of three years by few users, some of them new in the last year.
    rows = [(u, m, y, 0.5 + (3 * u + 5 * m + y) % 10 / 2) for u in range(6) for m in range(5) for y in (2012, 2013, 2014) if (u + m + y) % 3 and (u < 5 or y > 2013)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, y int, rating double").select("user_id", "movie_id", F.make_timestamp("y", *[F.lit(1)] * 2, *[F.lit(0)] * 3).alias("rated_at"), "rating")
    got = backtest.rating_model_backtest(ratings).collect()

    def parts(u, m, y):
        known = [r for r in rows if r[2] < y]
        mean = sum(r[3] for r in known) / len(known)
        lean = lambda k, v: sum(r[3] - mean for r in known if r[k] == v) / (sum(r[k] == v for r in known) + backtest.DAMPING)
        return mean, lean(1, m), lean(0, u)

    train = [(r[3] - p[0], p[1], p[2]) for r in rows if r[2] == 2013 for p in [parts(*r[:3])]]
    d = backtest.DAMPING
    mm, mu, uu = sum(a * a for _, a, _ in train) + d, sum(a * b for _, a, b in train), sum(b * b for *_, b in train) + d
    mr, ur = sum(e * a for e, a, _ in train) + d, sum(e * b for e, _, b in train) + d
    wm, wu = (mr * uu - ur * mu) / (mm * uu - mu * mu), (ur * mm - mr * mu) / (mm * uu - mu * mu)
    errors = [(r[3] - p[0] - wm * p[1] - wu * p[2]) ** 2 for r in rows if r[2] == 2014 for p in [parts(*r[:3])]]
    assert len(got) == 1 and got[0].rmse_learned == pytest.approx(math.sqrt(sum(errors) / len(errors)))
