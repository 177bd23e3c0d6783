"""Structured Streaming jobs over events, orders and order lines.

* :func:`event_funnel_stream`     - how far each view led, kept up to date as events arrive in any order.
* :func:`order_lines_stream_join` - orders with the lines shipped soon after them, both arriving as streams.

Both survive a stop at any point: progress lies in the checkpoint folder, and a
micro-batch that runs again adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.plans.events import FUNNEL_STEPS, event_funnels, funnel_days, micros
from cinelytics.streaming.ratings_stream import _as_stream_path, _run, batch_folder_writer, latest_per_key, read_batches

LANDED_STEPS = "user_id long, ts timestamp_ntz, event_type string, day date"
FUNNELS = "user_id long, viewed_at timestamp_ntz, clicked_at timestamp_ntz, purchased_at timestamp_ntz"
MATCHED_LINES = (
    "o_orderkey long, o_custkey long, o_orderdate timestamp_ntz, l_linenumber int, l_partkey long, l_quantity double, l_shipdate timestamp_ntz"
)


def _stream(spark: SparkSession, path: str, max_files_per_trigger: int | None) -> DataFrame:
    """The Parquet files under ``path`` as a stream, with the columns that they have now."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_as_stream_path(spark, path))


def event_funnel_stream(spark: SparkSession, source: str, out: str, checkpoint: str, max_files_per_trigger: int | None = None, **run) -> DataFrame:
    """The funnels of :func:`event_funnels`, maintained from the stream of events under ``source``.

    Each micro-batch lands its events in order of days, then follows the views anew that
    they can matter to: those of the same user and day, or the day before.  Only
    these days' events are read again, however long the history, and an event that
    comes late corrects what was found without it.
    """
    landed, funnels = f"{out}/events", f"{out}/funnels"
    land, write = batch_folder_writer(landed), batch_folder_writer(funnels)

    def follow(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # In order, so that Parquet's statistics lead to single days.
        land(batch.sortWithinPartitions("day"), batch_id)
        events = read_batches(session, landed, LANDED_STEPS)
        new = events.where(F.col("_batch") == batch_id)
        touched = new.select("user_id", F.explode(funnel_days(F.col("event_type"), F.col("day"))).alias("touched")).distinct()
        days = [r[0] for r in touched.select("touched").distinct().collect()]
        # A view's later steps lie on its own day or the next one; both are looked for by day, so that others aren't read.
        at_hand = events.where(F.col("day").isin(days) | F.date_sub("day", 1).isin(days))
        found = event_funnels(at_hand.join(touched.select("user_id").distinct(), "user_id", "left_semi"))
        again = touched.withColumnRenamed("touched", "day")
        write(found.withColumn("day", F.to_date("viewed_at")).join(again, ["user_id", "day"], "left_semi").drop("day"), batch_id)

    steps = _stream(spark, source, max_files_per_trigger).select("user_id", "ts", "event_type", F.to_date("ts").alias("day"))
    steps = steps.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isin(*FUNNEL_STEPS))
    _run(steps.writeStream.foreachBatch(follow), checkpoint, **run)
    return latest_per_key(read_batches(spark, funnels, FUNNELS), ["user_id", "viewed_at"], ["clicked_at", "purchased_at"])


def matched_lines(orders: DataFrame, lines: DataFrame, days: int = 90, grace: str = "1 day") -> DataFrame:
    """Each order with its lines shipped from the order date to ``days`` days after it, both ends included.

    As streams, orders arrive by order date and lines by shipping date.  Either may
    run ahead: what has passed on one side is forgotten only once the other has
    come so far that nothing can match it any more.  ``grace`` lets the rows of one
    date arrive in several portions.
    """
    orders = orders.where(F.col("o_orderdate").isNotNull()).select("o_orderkey", "o_custkey", "o_orderdate")
    lines = lines.where(F.col("l_shipdate").isNotNull()).select("l_orderkey", "l_linenumber", "l_partkey", "l_quantity", "l_shipdate")
    # Watermarks need instants; hours keep clear of days that a time zone makes longer or shorter.
    ordered = orders.withColumn("ordered", F.timestamp_micros(micros("o_orderdate"))).withWatermark("ordered", grace)
    shipped = lines.withColumn("shipped", F.timestamp_micros(micros("l_shipdate"))).withWatermark("shipped", grace)
    in_range = F.expr(f"shipped >= ordered AND shipped <= ordered + INTERVAL {24 * days} HOURS")
    return ordered.join(shipped, (F.col("o_orderkey") == F.col("l_orderkey")) & in_range).drop("l_orderkey", "ordered", "shipped")


def order_lines_stream_join(
    spark: SparkSession, orders: str, lines: str, out: str, checkpoint: str, days: int = 90, max_files_per_trigger: int | None = None, **run
) -> DataFrame:
    """:func:`matched_lines` of the two streams under ``orders`` and ``lines``."""
    matched = matched_lines(_stream(spark, orders, max_files_per_trigger), _stream(spark, lines, max_files_per_trigger), days)
    _run(matched.writeStream.outputMode("append").foreachBatch(batch_folder_writer(out)), checkpoint, **run)
    return read_batches(spark, out, MATCHED_LINES).drop("_batch")


MATCHED_LINES_SQL = """
SELECT o_orderkey, o_custkey, o_orderdate, l_linenumber, l_partkey, l_quantity, l_shipdate
FROM orders JOIN lineitem ON o_orderkey = l_orderkey AND l_shipdate BETWEEN o_orderdate AND o_orderdate + INTERVAL 90 DAY
"""
