"""Structured Streaming jobs over the ratings feed.

The feed is a folder (or glob) of Parquet files read with
``spark.readStream``; each job keeps its progress and state in a checkpoint
folder, so a stopped job restarts where it left off.  Sinks written from
``foreachBatch`` put each micro-batch in its own attempt folder; a batch
replayed after a failure is skipped once an attempt committed, and readers
take one committed attempt per batch, so no output is counted twice and
nothing is overwritten.

* :func:`incremental_ratings_ingest` - de-duplicated append into a ratings table.
* :func:`daily_movie_counts_stream`  - per movie and UTC day counts and mean, no row dropped.
* :func:`watermarked_daily_counts_stream` - the same counts closed one day after event time passes a day.
* :func:`sliding_genre_activity_stream` - ratings and raters per genre in 7-day windows sliding daily.
* :func:`approx_daily_active_users_stream` - HyperLogLog estimate of raters per day.
* :func:`user_rating_sessions_stream` - rating sessions maintained from the stream.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from cinelytics.functions.columns import month_start, utc_date
from cinelytics.operators.aggregates import arg_max
from cinelytics.operators.joins import skew_join
from cinelytics.sources.schemas import RATING_COLUMNS, RATINGS
from cinelytics.sources.storage import attempt_committed, attempt_folder, committed_attempts, path_exists

KEY = ["user_id", "movie_id", "rated_at"]
DAY = "1 day"

# Row layouts of the micro-batch outputs.
DAILY_COUNTS_SCHEMA = "movie_id bigint, window_start timestamp, n_ratings bigint, n_rated bigint, mean_rating double"
GENRE_DAY_USER_SCHEMA = "genre string, day date, user_id bigint, n bigint"
DAILY_USERS_SCHEMA = "window_start timestamp, n_rows bigint, est_users double"
INGESTED_SCHEMA = StructType([*RATINGS.fields, StructField("rated_month", DateType())])
LANDED_RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rated_at timestamp"


def _as_stream_path(spark: SparkSession, path: str) -> str:
    """File stream sources list folders; a single file is addressed through a one-file glob."""
    if any(c in path for c in "*?[{"):
        return path
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(fs_path) and fs.getFileStatus(fs_path).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def ratings_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The ratings Parquet files under ``path`` as a stream with the ratings schema."""
    reader = spark.readStream.schema(RATINGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_as_stream_path(spark, path)).select(*RATING_COLUMNS)


def batch_folder_writer(path: str, partition_by: list[str] | None = None) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function writing each micro-batch once below ``path``.

    A batch replayed after a failure is skipped when an earlier attempt
    committed; otherwise it is written to a new attempt folder.  Nothing is
    overwritten, and :func:`read_batches` reads one committed attempt per batch.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        if attempt_committed(df.sparkSession, path, "batch", batch_id):
            return
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(attempt_folder(path, "batch", batch_id))

    return write


def _run(query_writer, checkpoint: str, stop_after_batches: int | None = None) -> None:
    """Run a query over everything available now, or stop it after ``stop_after_batches`` micro-batches.

    Stopping early leaves the checkpoint at a batch boundary; running the
    same query again resumes from there.
    """
    writer = query_writer.option("checkpointLocation", checkpoint)
    if stop_after_batches is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    query = writer.trigger(processingTime="0 seconds").start()
    try:
        while query.isActive:
            last = query.lastProgress
            if last is not None and last["batchId"] + 1 >= stop_after_batches:
                break
            query.awaitTermination(0.2)
    finally:
        query.stop()


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All committed micro-batch outputs under ``path`` with their batch number in ``_batch``.

    ``schema`` describes the rows, so a stream that saw no data yet reads as
    an empty table.
    """
    attempts = committed_attempts(spark, path, "batch")
    if not attempts:
        return spark.createDataFrame([], schema).withColumn("_batch", F.lit(None).cast("long"))
    df = spark.read.schema(schema).parquet(*[attempts[b] for b in sorted(attempts)])
    number = F.regexp_extract(F.col("_metadata.file_path"), r"/batch=([0-9]+)\.", 1).cast("long")
    return df.withColumn("_batch", number)


def latest_per_key(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The values of each key from the newest micro-batch that updated it."""
    return arg_max(df, keys, values, [F.col("_batch")])


# ---------------------------------------------------------------- ingest


def ingest_batch(target: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending the batch's new distinct rows to ``target``.

    Rows are de-duplicated within the batch and against the rows already
    stored for the batch's months (partition pruning plus a ``rated_at``
    range the Parquet reader checks against file statistics), so a replayed
    batch finds its rows present and appends nothing.  The batch is range
    partitioned on ``rated_at`` before writing, so each task writes one or
    two month folders instead of every month it happens to hold.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(KEY).withColumn("rated_month", month_start(utc_date("rated_at")))
        span = fresh.agg(F.min("rated_at").alias("lo"), F.max("rated_at").alias("hi"), F.collect_set("rated_month").alias("months")).first()
        if span["lo"] is None:
            return
        if path_exists(spark, target):
            # A first write that broke off leaves a folder without data, which has no schema of its own.
            present = (
                spark.read.schema(INGESTED_SCHEMA).parquet(target)
                .where(F.col("rated_month").isin(span["months"]) & F.col("rated_at").between(span["lo"], span["hi"]))
                .select(*KEY)
            )
            fresh = fresh.join(present, KEY, "left_anti")
        parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        fresh.repartitionByRange(parts, "rated_at").write.mode("append").partitionBy("rated_month").parquet(target)

    return write


def incremental_ratings_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    stop_after_batches: int | None = None,
) -> DataFrame:
    """Ingest the ratings stream at ``source`` into the de-duplicated table ``target``; return the table.

    The target is partitioned by UTC month of ``rated_at``; each micro-batch
    reads only the partitions of its own months to skip rows already stored,
    late rows included.  Rows equal in (user, movie, rated_at) are copies.
    """
    stream = ratings_stream(spark, source, max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(ingest_batch(target)), checkpoint, stop_after_batches)
    return read_ingested(spark, target)


def read_ingested(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(INGESTED_SCHEMA).parquet(target).select(*RATING_COLUMNS)


# ---------------------------------------------------------------- windowed counts


def daily_movie_counts_stream(spark: SparkSession, source: str, out: str, checkpoint: str, **run) -> DataFrame:
    """Keep ``(movie_id, window_start, n_ratings, n_rated, mean_rating)`` per UTC day of rating up to date.

    A stateful aggregation without watermark (no row is ever dropped) emits
    the changed groups of each micro-batch; the newest value of each group is
    the current count.
    """
    stream = ratings_stream(spark, source, run.pop("max_files_per_trigger", None))
    counts = stream.groupBy("movie_id", F.window("rated_at", DAY).start.alias("window_start")).agg(
        F.count("*").alias("n_ratings"), F.count("rating").alias("n_rated"), F.avg("rating").alias("mean_rating")
    )
    _run(counts.writeStream.outputMode("update").foreachBatch(batch_folder_writer(out)), checkpoint, **run)
    return read_daily_movie_counts(spark, out)


def read_daily_movie_counts(spark: SparkSession, out: str) -> DataFrame:
    rows = read_batches(spark, out, DAILY_COUNTS_SCHEMA)
    return latest_per_key(rows, ["movie_id", "window_start"], ["n_ratings", "n_rated", "mean_rating"])


DAILY_MOVIE_COUNTS_SQL = """
SELECT movie_id, time_bucket(INTERVAL 1 DAY, rated_at) AS window_start, CAST(count(*) AS BIGINT) AS n_ratings,
       CAST(count(rating) AS BIGINT) AS n_rated, avg(rating) AS mean_rating
FROM ratings GROUP BY 1, 2
"""


def watermarked_daily_counts_stream(spark: SparkSession, source: str, out: str, checkpoint: str, lateness: str = DAY, **run) -> DataFrame:
    """Daily counts per movie, each day finalised once event time is ``lateness`` past its end.

    Rows arriving after their day was finalised are dropped.  Finalised days
    are appended to a Parquet table exactly once (the file sink records each
    committed batch in its own log).
    """
    stream = ratings_stream(spark, source, run.pop("max_files_per_trigger", None)).withWatermark("rated_at", lateness)
    counts = stream.groupBy("movie_id", F.window("rated_at", DAY)).agg(
        F.count("*").alias("n_ratings"), F.count("rating").alias("n_rated"), F.avg("rating").alias("mean_rating")
    )
    flat = counts.select(
        "movie_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "n_ratings", "n_rated", "mean_rating"
    )
    _run(flat.writeStream.outputMode("append").format("parquet").option("path", out), checkpoint, **run)
    return spark.read.parquet(out)


def sliding_genre_activity_stream(
    spark: SparkSession, source: str, movie_genres: DataFrame, out: str, checkpoint: str, window_days: int = 7, **run
) -> DataFrame:
    """``(genre, window_start, n_ratings, n_users)`` over ``window_days``-day windows starting at every UTC midnight.

    Each micro-batch joins its ratings to the static genre pairs (salting
    movies that hold many of the batch's rows) and stores counts per (genre,
    day, user); the windows are then read off those counts, so late rows land
    in every window they belong to and distinct users are exact.
    """
    members = movie_genres.select("movie_id", "genre").distinct()
    stream = ratings_stream(spark, source, run.pop("max_files_per_trigger", None)).select(
        "movie_id", "user_id", utc_date("rated_at").alias("day")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        # Joined per micro-batch so movies holding many of the batch's ratings are salted.
        tagged = skew_join(batch, members, "movie_id")
        counts = tagged.groupBy("genre", "day", "user_id").agg(F.count("*").alias("n"))
        batch_folder_writer(out)(counts, batch_id)

    _run(stream.writeStream.foreachBatch(write), checkpoint, **run)
    return read_sliding_genre_activity(spark, out, window_days)


def read_sliding_genre_activity(spark: SparkSession, out: str, window_days: int = 7) -> DataFrame:
    """The windows over all counts stored below ``out``.

    A user counts in a window on the first of their active days in it.  Which windows
    those are follows from the days since they were last active, so users are
    counted by genre, day and that pause, and only these few counts go to the windows.
    """
    stored = read_batches(spark, out, GENRE_DAY_USER_SCHEMA).repartition("genre", "user_id")
    per_user_day = stored.groupBy("genre", "user_id", "day").agg(F.sum("n").alias("n"))
    pause = F.date_diff("day", F.lag("day").over(Window.partitionBy("genre", "user_id").orderBy("day")))
    pause = F.least(F.coalesce(pause, F.lit(window_days)), F.lit(window_days))
    per_day = per_user_day.withColumn("pause", pause).groupBy("genre", "day", "pause").agg(F.sum("n").alias("n"), F.count("user_id").alias("users"))
    starts = F.sequence(F.date_sub("day", window_days - 1), F.col("day"))
    windows = per_day.select("*", F.explode(starts).alias("start"))
    first_there = F.when(F.date_diff("day", "start") < F.col("pause"), F.col("users")).otherwise(0)
    agg = windows.groupBy("genre", "start").agg(F.sum("n").alias("n_ratings"), F.sum(first_there).alias("n_users"))
    midnight = F.timestamp_seconds(F.unix_date("start").cast("long") * F.lit(86_400))
    return agg.select("genre", midnight.alias("window_start"), "n_ratings", "n_users")


def approx_daily_active_users_stream(spark: SparkSession, source: str, out: str, checkpoint: str, lg_k: int = 12, **run) -> DataFrame:
    """``(day, n_rows, est_users)`` per UTC day; the state per day is one HyperLogLog sketch."""
    stream = ratings_stream(spark, source, run.pop("max_files_per_trigger", None))
    daily = stream.groupBy(F.window("rated_at", DAY).start.alias("window_start")).agg(
        F.count("*").alias("n_rows"), F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("est_users")
    )
    _run(daily.writeStream.outputMode("update").foreachBatch(batch_folder_writer(out)), checkpoint, **run)
    latest = latest_per_key(read_batches(spark, out, DAILY_USERS_SCHEMA), ["window_start"], ["n_rows", "est_users"])
    return latest.select(utc_date("window_start").alias("day"), "n_rows", "est_users")


SLIDING_GENRE_ACTIVITY_SQL = """
WITH g AS (SELECT DISTINCT movie_id, genre FROM movie_genres),
d AS (SELECT g.genre, r.user_id, CAST(r.rated_at AS DATE) AS day FROM ratings r JOIN g ON g.movie_id = r.movie_id),
w AS (SELECT genre, user_id, unnest(generate_series(day - INTERVAL 6 DAY, day, INTERVAL 1 DAY)) AS ws FROM d)
SELECT genre, CAST(ws AS TIMESTAMPTZ) AS window_start, CAST(count(*) AS BIGINT) AS n_ratings,
       CAST(count(DISTINCT user_id) AS BIGINT) AS n_users
FROM w GROUP BY genre, ws
"""


def user_rating_sessions_stream(spark: SparkSession, source: str, out: str, checkpoint: str, gap_minutes: int = 30, **run) -> DataFrame:
    """Sessions of each user's ratings maintained from the stream; late rows can merge sessions.

    Each micro-batch lands its (user, movie, rated_at) rows once in its own
    attempt folder.  Sessions are
    then cut over everything landed so far with the batch session logic, so
    the result after all input equals the batch result, whatever order the
    rows arrived in.
    """
    from cinelytics.plans.time_series import user_rating_sessions

    stream = ratings_stream(spark, source, run.pop("max_files_per_trigger", None)).select("user_id", "movie_id", "rated_at")
    _run(stream.writeStream.foreachBatch(batch_folder_writer(out)), checkpoint, **run)
    landed = read_batches(spark, out, LANDED_RATINGS_SCHEMA)
    return user_rating_sessions(landed.select("user_id", "movie_id", "rated_at"), gap_minutes)
