import pytest
from pyspark.sql import functions as F

from cinelytics import jobs
from cinelytics.plans import events
from cinelytics.sources.storage import new_run_dir
from cinelytics.streaming import events_stream
from tests.conftest import duck
from tests.helpers import assert_same_rows

TABLES = ("events", "orders", "lineitem")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name,sql",
    [
        ("event_before_event", events.EVENT_BEFORE_EVENT_SQL),
        ("event_funnel_stream", events.EVENT_FUNNELS_SQL),
        ("order_lines_stream_join", events_stream.MATCHED_LINES_SQL),
    ],
)
def test_matches_sql(spark, data_root, name, sql, folder):
    assert_same_rows(getattr(jobs, name)(spark, f"{data_root}/{folder}"), duck(f"{data_root}/{folder}", TABLES), sql)


def portions(df, path, portion, n):
    """``df`` written as ``n`` files that a stream reads one after the other."""
    for i in range(n):
        df.where(portion == i).coalesce(1).write.mode("append").parquet(path)
    return path


def test_funnels_survive_a_stop_and_late_events(spark, odd_dir):
    root = new_run_dir(spark, "test-funnels")
    # Dealt out by a hash, so that every portion has events that belong before earlier ones.
    feed = portions(spark.read.parquet(f"{odd_dir}/events.parquet"), f"{root}/feed", F.pmod(F.xxhash64("event_id", "ts"), F.lit(4)), 4)
    run = lambda **stop: events_stream.event_funnel_stream(spark, feed, f"{root}/out", f"{root}/ck", max_files_per_trigger=1, **stop)
    partial = run(stop_after_batches=2)
    done = run()
    assert 0 < partial.count() < done.count()
    assert_same_rows(done, duck(odd_dir, TABLES), events.EVENT_FUNNELS_SQL)


def test_stream_join_survives_a_stop_and_forgets_what_has_passed(spark, odd_dir):
    root = new_run_dir(spark, "test-stream-join")
    orders, lines = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("orders", "lineitem"))
    # Orders come in portions of a year, lines of two years, so one stream runs ahead of the other.
    orders = portions(orders, f"{root}/orders", F.coalesce(F.year("o_orderdate") - 1995, F.lit(0)), 7)
    lines = portions(lines, f"{root}/lines", F.coalesce(F.floor((F.year("l_shipdate") - 1995) / 2), F.lit(0)), 4)
    run = lambda **stop: events_stream.order_lines_stream_join(spark, orders, lines, f"{root}/out", f"{root}/ck", max_files_per_trigger=1, **stop)
    partial = run(stop_after_batches=3).count()
    done = run()
    assert 0 < partial < done.count()
    assert_same_rows(done, duck(odd_dir, TABLES), events_stream.MATCHED_LINES_SQL)
    for side, total in (("left", 15_000), ("right", 60_000)):
        kept = spark.read.format("statestore").option("joinSide", side).load(f"{root}/ck").count()
        assert kept < total / 5
