"""A task takes a bounded number of rows, however few partitions Spark would deal them to."""

import re

import pytest

from cinelytics.operators import partitions
from cinelytics.plans import backtest, data_quality, models, time_series
from cinelytics.sources.storage import new_run_dir
from cinelytics.streaming import ratings_stream


@pytest.fixture
def ratings(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_IN_TASK", 100)
    columns = ["id % 97 user_id", "id % 301 movie_id", "0.5 + id % 10 * 0.5 rating"]
    times = [f"timestamp_seconds(1300000000 + id * 40000) {c}" for c in ("rated_at", "loaded_at")]
    return spark.range(6000).selectExpr(*columns, *times)


def assert_dealt_out(df, capsys):
    df.explain()
    assert "61" in re.findall(r"hashpartitioning\([^\n]*?, (\d+)\)", capsys.readouterr().out)


def test_sessions(ratings, capsys):
    assert_dealt_out(time_series.user_rating_sessions(ratings), capsys)


def test_sessions_of_busy_users_are_the_same(ratings):
    close = ratings.selectExpr("user_id % 5 user_id", "movie_id", "timestamp_seconds(unix_seconds(rated_at) div 100) rated_at")
    whole, by_hour = (time_series.user_rating_sessions(close, rows_per_task=n) for n in (None, 10))
    assert whole.count() > 5
    assert sorted(whole.collect()) == sorted(by_hour.collect())


def test_sessions_from_a_stream(spark, ratings, capsys):
    root = new_run_dir(spark, "test-bounded-sessions")
    ratings.write.parquet(f"{root}/ratings")
    assert_dealt_out(ratings_stream.user_rating_sessions_stream(spark, f"{root}/ratings", f"{root}/out", f"{root}/ck"), capsys)


def test_latest_rating_per_pair(ratings, capsys):
    assert_dealt_out(data_quality.latest_rating_per_pair(ratings), capsys)


def test_recommendations(spark, ratings, capsys):
    model = new_run_dir(spark, "test-bounded-recommendations") + "/model"
    assert_dealt_out(models.top_n_recommendations(spark, ratings, model, cut="2030-01-01"), capsys)


def test_backtest(ratings, capsys):
    assert_dealt_out(backtest.rating_model_backtest(ratings), capsys)


def test_factor_model_has_as_few_blocks_as_fit_into_tasks(spark, ratings, monkeypatch):
    class Reached(Exception):
        pass

    def als(**settings):
        raise Reached(settings["numUserBlocks"], settings["numItemBlocks"])

    monkeypatch.setattr(models, "ALS", als)
    monkeypatch.setattr(models, "RATINGS_IN_BLOCK", 60)
    with pytest.raises(Reached) as reached:
        models.train_rating_model(ratings, new_run_dir(spark, "test-factor-blocks") + "/model")
    assert reached.value.args == (101, 101)
