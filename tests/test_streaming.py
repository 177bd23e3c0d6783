import math
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from cinelytics.plans.data_quality import DEDUPE_RATINGS_SQL
from cinelytics.sources.storage import new_run_dir
from cinelytics.streaming import ratings_stream as rs
from tests.conftest import duck
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def split_feed(spark, odd_dir):
    """The odd ratings written as several files, so the stream sees several micro-batches."""
    path = new_run_dir(spark, "test-feed") + "/ratings"
    spark.read.parquet(f"{odd_dir}/ratings.parquet").repartition(6).write.parquet(path)
    return path


def test_ingest_survives_restart_and_equals_distinct(spark, odd_dir, split_feed):
    root = new_run_dir(spark, "test-ingest")
    target, ck = f"{root}/table", f"{root}/ck"
    rs.incremental_ratings_ingest(spark, split_feed, target, ck, max_files_per_trigger=1, stop_after_batches=2)
    partial = rs.read_ingested(spark, target).count()
    done = rs.incremental_ratings_ingest(spark, split_feed, target, ck, max_files_per_trigger=1)
    assert 0 < partial <= done.count()
    assert_same_rows(done, duck(odd_dir), DEDUPE_RATINGS_SQL)
    again = rs.incremental_ratings_ingest(spark, split_feed, target, ck, max_files_per_trigger=1)
    assert again.count() == done.count()


def test_replayed_batch_writes_nothing_twice(spark, odd_dir):
    root = new_run_dir(spark, "test-replay")
    batch = spark.read.parquet(f"{odd_dir}/ratings.parquet")
    write = rs.ingest_batch(f"{root}/table")
    write(batch, 0)
    write(batch, 0)
    assert_same_rows(rs.read_ingested(spark, f"{root}/table"), duck(odd_dir), DEDUPE_RATINGS_SQL)


def test_daily_counts_with_restart(spark, odd_dir, split_feed):
    root = new_run_dir(spark, "test-daily")
    out, ck = f"{root}/out", f"{root}/ck"
    rs.daily_movie_counts_stream(spark, split_feed, out, ck, max_files_per_trigger=1, stop_after_batches=2)
    df = rs.daily_movie_counts_stream(spark, split_feed, out, ck, max_files_per_trigger=1)
    assert_same_rows(df.select("movie_id", "window_start", "n_ratings", "n_rated", "mean_rating"), duck(odd_dir), rs.DAILY_MOVIE_COUNTS_SQL)


def test_sliding_genre_activity(spark, odd_dir, split_feed):
    root = new_run_dir(spark, "test-sliding")
    genres = spark.read.parquet(f"{odd_dir}/movie_genres.parquet")
    df = rs.sliding_genre_activity_stream(spark, split_feed, genres, f"{root}/out", f"{root}/ck", max_files_per_trigger=2)
    assert_same_rows(df, duck(odd_dir), rs.SLIDING_GENRE_ACTIVITY_SQL)
    # Users are counted before the counts are repeated for each window.
    counted_by = re.search(r"Generate explode.*\n\W*Aggregate \[([^]]*)\]", df._jdf.queryExecution().optimizedPlan().toString())
    assert "user_id" not in counted_by[1]


def test_daily_active_users_estimate(spark, odd_dir, split_feed):
    root = new_run_dir(spark, "test-dau")
    df = rs.approx_daily_active_users_stream(spark, split_feed, f"{root}/out", f"{root}/ck", max_files_per_trigger=2)
    users, rows = defaultdict(set), defaultdict(int)
    for r in pq.read_table(f"{odd_dir}/ratings.parquet").to_pylist():
        users[r["rated_at"].date()].add(r["user_id"])
        rows[r["rated_at"].date()] += 1
    got = {r["day"]: r for r in df.collect()}
    assert set(got) == set(users)
    for day, us in users.items():
        assert got[day]["n_rows"] == rows[day]
        exact = len(us)
        assert abs(got[day]["est_users"] - exact) <= (2 if exact < 100 else 0.1 * exact)


def test_watermarked_counts_never_exceed_full_counts(spark, odd_dir, split_feed):
    root = new_run_dir(spark, "test-watermark")
    df = rs.watermarked_daily_counts_stream(spark, split_feed, f"{root}/out", f"{root}/ck", max_files_per_trigger=1)
    full = {(r[0], r[1].replace(tzinfo=None)): r[2] for r in duck(odd_dir).execute(rs.DAILY_MOVIE_COUNTS_SQL).fetchall()}
    rows = df.collect()
    assert rows
    for r in rows:
        assert r["n_ratings"] <= full[(r["movie_id"], r["window_start"])]
        assert not math.isnan(r["n_ratings"])


def test_sessions_from_the_stream_equal_batch_sessions(spark, odd_dir, split_feed):
    from cinelytics.plans.time_series import USER_RATING_SESSIONS_SQL

    root = new_run_dir(spark, "test-sessions")
    rs.user_rating_sessions_stream(spark, split_feed, f"{root}/out", f"{root}/ck", max_files_per_trigger=1, stop_after_batches=2)
    df = rs.user_rating_sessions_stream(spark, split_feed, f"{root}/out", f"{root}/ck", max_files_per_trigger=1)
    assert_same_rows(df, duck(odd_dir), USER_RATING_SESSIONS_SQL)


def test_batch_writer_writes_a_replayed_batch_once(spark, odd_dir):
    root = new_run_dir(spark, "test-batch-writer") + "/out"
    batch = spark.read.parquet(f"{odd_dir}/ratings.parquet").select("user_id", "movie_id", "rated_at")
    write = rs.batch_folder_writer(root)
    write(batch, 3)
    write(batch, 3)
    got = rs.read_batches(spark, root, rs.LANDED_RATINGS_SCHEMA)
    assert got.count() == batch.count()
    assert {r["_batch"] for r in got.select("_batch").distinct().collect()} == {3}
    empty = rs.read_batches(spark, new_run_dir(spark, "test-empty") + "/out", rs.LANDED_RATINGS_SCHEMA)
    assert empty.count() == 0


def test_ingest_restarts_after_its_first_write_broke_off(spark, odd_dir, tmp_path):
    target = tmp_path / "ratings"
    (target / "_temporary" / "0").mkdir(parents=True)
    got = rs.incremental_ratings_ingest(spark, f"{odd_dir}/ratings.parquet", str(target), str(tmp_path / "checkpoint"))
    assert got.count() == spark.read.parquet(f"{odd_dir}/ratings.parquet").dropDuplicates(rs.KEY).count()
