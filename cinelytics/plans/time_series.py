"""Rating activity over time: trends, rolling windows, gaps, sessions, cohorts and feed lateness.

Calendar units are UTC days, Monday weeks and months of the event time
``rated_at`` (``loaded_at`` for arrival).  Per-user sequence logic (gaps,
sessions) never puts a huge history into one window: its windows run
per (user, UTC hour), and only the small per-hour summaries are stitched
together per user, so a user with a third of all ratings is spread over as
many tasks as they have active hours, and the stitching window holds at
most one row per active hour of the rating history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.functions.columns import month_start, seconds_between, utc_date, week_start
from cinelytics.operators.aggregates import group_percentile, top_k
from cinelytics.operators.joins import find_hot_keys, skew_join
from cinelytics.operators.materialize import materialize, written_table
from cinelytics.operators.partitions import ROWS_IN_TASK, dealt_out
from cinelytics.operators.sequences import with_next_value, with_values_before

MICROS_PER_SECOND = 1_000_000


def rating_zscore_per_user(ratings: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Each non-null rating centred on its rater's mean and scaled by their sample standard deviation.

    ``z`` is null for raters with fewer than two ratings or no spread.  The
    per-user statistics are one row per user; users holding more rows than a
    task should take are salted in the join back to their ratings.
    """
    rated = ratings.where(F.col("rating").isNotNull()).select("user_id", "movie_id", "rated_at", "rating")
    stats = rated.groupBy("user_id").agg(
        F.avg("rating").alias("_mean"), F.stddev_samp("rating").alias("_sd"), F.count("*").alias("_n")
    )
    hot = find_hot_keys(rated.select("user_id"), "user_id", rows_per_task)
    joined = skew_join(rated, stats, "user_id", hot=hot)
    centered = F.col("rating") - F.col("_mean")
    z = F.when((F.col("_n") >= 2) & (F.col("_sd") > 0), centered / F.col("_sd"))
    return joined.select("user_id", "movie_id", "rated_at", "rating", centered.alias("centered"), z.alias("z"))


RATING_ZSCORE_PER_USER_SQL = """
WITH r AS (SELECT * FROM ratings WHERE rating IS NOT NULL),
s AS (SELECT user_id, avg(rating) AS m, stddev_samp(rating) AS sd, count(*) AS n FROM r GROUP BY user_id)
SELECT r.user_id, r.movie_id, r.rated_at, r.rating, r.rating - s.m AS centered,
       CASE WHEN s.n >= 2 AND s.sd > 0 THEN (r.rating - s.m) / s.sd END AS z
FROM r JOIN s ON r.user_id = s.user_id
"""


def monthly_rating_trend(ratings: DataFrame) -> DataFrame:
    """Per UTC month: ratings, distinct raters, raters new that month, and mean rating."""
    with_month = ratings.select("user_id", "rating", month_start(utc_date("rated_at")).alias("month"))
    per_month = with_month.groupBy("month").agg(
        F.count("*").alias("n_ratings"), F.count_distinct("user_id").alias("n_users"), F.avg("rating").alias("mean_rating")
    )
    firsts = (
        ratings.groupBy("user_id")
        .agg(F.min("rated_at").alias("first"))
        .groupBy(month_start(utc_date("first")).alias("month"))
        .agg(F.count("*").alias("n_new_users"))
    )
    return per_month.join(firsts, "month", "left").select(
        "month", "n_ratings", "n_users", F.coalesce("n_new_users", F.lit(0)).cast("long").alias("n_new_users"), "mean_rating"
    )


MONTHLY_RATING_TREND_SQL = """
WITH m AS (SELECT date_trunc('month', CAST(rated_at AS DATE)) AS month, user_id, rating FROM ratings),
f AS (SELECT date_trunc('month', CAST(min(rated_at) AS DATE)) AS month, user_id FROM ratings GROUP BY user_id),
nf AS (SELECT month, count(*) AS n FROM f GROUP BY month)
SELECT CAST(m.month AS DATE) AS month, CAST(count(*) AS BIGINT) AS n_ratings,
       CAST(count(DISTINCT m.user_id) AS BIGINT) AS n_users,
       CAST(coalesce(any_value(nf.n), 0) AS BIGINT) AS n_new_users, avg(m.rating) AS mean_rating
FROM m LEFT JOIN nf ON nf.month = m.month GROUP BY m.month
"""


def rolling_movie_rating_30d(ratings: DataFrame, days: int = 30) -> DataFrame:
    """Per (movie, UTC day rated): that day's ratings, and count and mean over the trailing ``days`` days.

    Ratings are first counted per (movie, day), so a window partition holds
    at most one row per day of the rating history, however popular the movie.
    """
    per_day = ratings.groupBy("movie_id", utc_date("rated_at").alias("day")).agg(
        F.count("*").alias("n_day"), F.sum("rating").alias("_s"), F.count("rating").alias("_c")
    )
    day_no = F.unix_date("day")
    w = Window.partitionBy("movie_id").orderBy(day_no).rangeBetween(-(days - 1), 0)
    return per_day.select(
        "movie_id",
        "day",
        "n_day",
        F.sum("n_day").over(w).alias("n_30d"),
        F.try_divide(F.sum("_s").over(w), F.sum("_c").over(w)).alias("mean_30d"),
    )


ROLLING_MOVIE_RATING_30D_SQL = """
WITH d AS (SELECT movie_id, CAST(rated_at AS DATE) AS day, count(*) AS n, sum(rating) AS s, count(rating) AS c
           FROM ratings GROUP BY 1, 2)
SELECT a.movie_id, a.day, CAST(a.n AS BIGINT) AS n_day, CAST(sum(b.n) AS BIGINT) AS n_30d,
       CASE WHEN sum(b.c) = 0 THEN NULL ELSE sum(b.s) / sum(b.c) END AS mean_30d
FROM d a JOIN d b ON a.movie_id = b.movie_id AND b.day BETWEEN a.day - INTERVAL 29 DAY AND a.day
GROUP BY a.movie_id, a.day, a.n
"""


# Width of the time buckets that bound per-user windows: one UTC hour.
BUCKET_MICROS = 3_600 * MICROS_PER_SECOND


def _per_user_bucket(ratings: DataFrame) -> DataFrame:
    """Rows tagged with their UTC hour number in ``_bucket``."""
    bucket = F.floor(F.unix_micros("rated_at") / F.lit(BUCKET_MICROS)).cast("long")
    return ratings.select("user_id", "movie_id", "rated_at", bucket.alias("_bucket"))


def user_rating_gaps(ratings: DataFrame) -> DataFrame:
    """Per user with two or more distinct rating times: gaps, exact median gap, longest gap and mean gap (seconds).

    Gaps inside a UTC hour come from a window over that (user, hour); the gap
    across hours pairs each active hour's first time with the previous active
    hour's last time.  The median is an exact sort-based percentile, so a
    user with a huge history is spread over many tasks.
    """
    times = _per_user_bucket(ratings).select("user_id", "_bucket", "rated_at").distinct()
    in_bucket = Window.partitionBy("user_id", "_bucket").orderBy("rated_at")
    inner = times.select(
        "user_id", seconds_between(F.col("rated_at"), F.lag("rated_at").over(in_bucket)).alias("gap")
    ).where(F.col("gap").isNotNull())
    buckets = times.groupBy("user_id", "_bucket").agg(F.min("rated_at").alias("_first"), F.max("rated_at").alias("_last"))
    across = buckets.select(
        "user_id",
        seconds_between(F.col("_first"), F.lag("_last").over(Window.partitionBy("user_id").orderBy("_bucket"))).alias("gap"),
    ).where(F.col("gap").isNotNull())
    all_gaps = written_table(inner.unionByName(across), "rating-gaps")
    gaps = all_gaps.groupBy("user_id").agg(
        F.count("*").alias("n_gaps"), F.max("gap").alias("max_gap_seconds"), F.avg("gap").alias("mean_gap_seconds")
    )
    median = group_percentile(all_gaps, "user_id", "gap", 0.5, "median_gap_seconds")
    return gaps.join(median, "user_id").select("user_id", "n_gaps", "median_gap_seconds", "max_gap_seconds", "mean_gap_seconds")


USER_RATING_GAPS_SQL = """
WITH t AS (SELECT DISTINCT user_id, rated_at FROM ratings),
g AS (SELECT user_id, rated_at,
             (epoch_us(rated_at) - epoch_us(lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at))) / 1e6 AS gap
      FROM t)
SELECT user_id, CAST(count(gap) AS BIGINT) AS n_gaps, median(gap) AS median_gap_seconds, max(gap) AS max_gap_seconds,
       (epoch_us(max(rated_at)) - epoch_us(min(rated_at))) / 1e6 / count(gap) AS mean_gap_seconds
FROM g GROUP BY user_id HAVING count(gap) >= 1
"""


def user_rating_sessions(ratings: DataFrame, gap_minutes: int = 30, rows_per_task: int | None = None) -> DataFrame:
    """Sessions of each user's ratings: runs in which each rating is at most ``gap_minutes`` after the previous.

    Returns ``(user_id, session_start, session_end, n_ratings, n_movies)``.
    Users are dealt out to tasks of a bounded number of rows, each of which cuts and
    counts the sessions of its users.  Users with more rows than one task should
    take are cut hour by hour instead.  Ratings without a user or a time are in no session.
    """
    gap_us = gap_minutes * 60 * MICROS_PER_SECOND
    rows = ratings.select("user_id", "movie_id", "rated_at").where(F.col("user_id").isNotNull() & F.col("rated_at").isNotNull())
    busy = F.broadcast(materialize(find_hot_keys(rows, "user_id", rows_per_task or ROWS_IN_TASK)))
    by_time = Window.partitionBy("user_id").orderBy("rated_at")
    prev = F.lag("rated_at").over(by_time)
    first = F.when(prev.isNull() | (F.unix_micros("rated_at") - F.unix_micros(prev) > gap_us), F.col("rated_at"))
    cut = dealt_out(rows.join(busy, "user_id", "left_anti"), "user_id").withColumn("_first", first)
    labelled = cut.withColumn("_session", F.max("_first").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    return _counted_sessions(labelled).unionByName(_sessions_by_hour(rows.join(busy, "user_id", "left_semi"), gap_us))


def _counted_sessions(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("user_id", "_session").agg(
        F.min("rated_at").alias("session_start"),
        F.max("rated_at").alias("session_end"),
        F.count("*").alias("n_ratings"),
        F.count_distinct("movie_id").alias("n_movies"),
    ).drop("_session")


def _sessions_by_hour(ratings: DataFrame, gap_us: int) -> DataFrame:
    """Sessions of users whose ratings are too many for one task.

    Sessions are first cut within each (user, UTC hour); the hour pieces of
    a user are then chained in time order, joining a piece to the previous
    one when it starts at most the gap after that one ended.  Rows are finally
    labelled with their session and counted.
    """
    rows = _per_user_bucket(ratings)
    in_bucket = Window.partitionBy("user_id", "_bucket").orderBy("rated_at")
    prev = F.lag("rated_at").over(in_bucket)
    starts = F.when(prev.isNull() | (F.unix_micros("rated_at") - F.unix_micros(prev) > gap_us), 1).otherwise(0)
    pieces = rows.withColumn("_piece", F.sum(starts).over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    bounds = pieces.groupBy("user_id", "_bucket", "_piece").agg(F.min("rated_at").alias("_start"), F.max("rated_at").alias("_end"))
    by_time = Window.partitionBy("user_id").orderBy("_start")
    prev_end = F.lag("_end").over(by_time)
    new_session = F.when(prev_end.isNull() | (F.unix_micros("_start") - F.unix_micros(prev_end) > gap_us), 1).otherwise(0)
    chained = bounds.withColumn("_session", F.sum(new_session).over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    labelled = pieces.join(chained.select("user_id", "_bucket", "_piece", "_session"), ["user_id", "_bucket", "_piece"])
    return _counted_sessions(labelled)


USER_RATING_SESSIONS_SQL = """
WITH o AS (SELECT user_id, movie_id, rated_at,
                  lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at) AS prev FROM ratings),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(rated_at) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
                 OVER (PARTITION BY user_id ORDER BY rated_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM o)
SELECT user_id, min(rated_at) AS session_start, max(rated_at) AS session_end, CAST(count(*) AS BIGINT) AS n_ratings,
       CAST(count(DISTINCT movie_id) AS BIGINT) AS n_movies
FROM s GROUP BY user_id, sid
"""


def user_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Per (cohort month, months since): active cohort members, cohort size and retention.

    A user's cohort is the UTC month of their first rating.  Activity is
    reduced to distinct (user, month) pairs, at most one per month of
    history per user, before it meets the cohort table.
    """
    active = ratings.select("user_id", month_start(utc_date("rated_at")).alias("month")).distinct()
    cohorts = active.groupBy("user_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count("*").alias("cohort_size"))
    months_since = (
        (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    ).cast("int")
    counts = (
        active.join(cohorts, "user_id")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_users"))
    )
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "months_since", "active_users", "cohort_size", (F.col("active_users") / F.col("cohort_size")).alias("retention")
    )


USER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT user_id, date_trunc('month', CAST(rated_at AS DATE)) AS month FROM ratings),
c AS (SELECT user_id, min(month) AS cm FROM a GROUP BY user_id),
sz AS (SELECT cm, count(*) AS n FROM c GROUP BY cm),
x AS (SELECT c.cm, CAST((year(a.month) - year(c.cm)) * 12 + month(a.month) - month(c.cm) AS INTEGER) AS ms, count(*) AS n
      FROM a JOIN c ON a.user_id = c.user_id GROUP BY 1, 2)
SELECT CAST(x.cm AS DATE) AS cohort_month, x.ms AS months_since, CAST(x.n AS BIGINT) AS active_users,
       CAST(sz.n AS BIGINT) AS cohort_size, x.n / sz.n AS retention
FROM x JOIN sz ON sz.cm = x.cm
"""


def late_arrival_report(ratings: DataFrame, late_after_seconds: float = 86_400.0) -> DataFrame:
    """Per UTC day of arrival: rows, late rows (delay above ``late_after_seconds``), late share, worst delay and oldest event."""
    delay = seconds_between(F.col("loaded_at"), F.col("rated_at"))
    per_day = ratings.select(utc_date("loaded_at").alias("load_day"), delay.alias("_delay"), "rated_at")
    return per_day.groupBy("load_day").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("_delay") > late_after_seconds).cast("long").alias("n_late"),
        (F.count_if(F.col("_delay") > late_after_seconds) / F.count("*")).alias("late_share"),
        F.max("_delay").alias("max_delay_seconds"),
        F.min("rated_at").alias("oldest_rated_at"),
    )


LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (SELECT CAST(loaded_at AS DATE) AS load_day, (epoch_us(loaded_at) - epoch_us(rated_at)) / 1e6 AS delay, rated_at
           FROM ratings)
SELECT load_day, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE delay > 86400) AS BIGINT) AS n_late,
       count(*) FILTER (WHERE delay > 86400) / count(*) AS late_share, max(delay) AS max_delay_seconds,
       min(rated_at) AS oldest_rated_at
FROM d GROUP BY load_day
"""


def weekly_trending_movies(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Per Monday-starting UTC week: the ``k`` most rated movies (ties by movie id) with their mean rating."""
    per_week = ratings.groupBy(week_start(utc_date("rated_at")).alias("week_start"), "movie_id").agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )
    ranked = top_k(per_week, "week_start", [F.col("n_ratings").desc(), F.col("movie_id").asc()], k)
    return ranked.select("week_start", F.col("rank").cast("int").alias("rank"), "movie_id", "n_ratings", "mean_rating")


WEEKLY_TRENDING_MOVIES_SQL = """
WITH w AS (SELECT CAST(date_trunc('week', CAST(rated_at AS DATE)) AS DATE) AS week_start, movie_id,
                  count(*) AS n, avg(rating) AS m FROM ratings GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY n DESC, movie_id) AS rank FROM w)
SELECT week_start, CAST(rank AS INTEGER) AS rank, movie_id, CAST(n AS BIGINT) AS n_ratings, m AS mean_rating
FROM r WHERE rank <= 10
"""


def rating_against_prior_opinion(ratings: DataFrame) -> DataFrame:
    """Each rating beside the number and mean of its movie's and its rater's ratings before it.

    Repeated rows count once, null ratings not at all, and ratings at the same
    instant not for each other.  Arrival plays no part: a rating that was loaded
    late still counts for every later one.
    """
    found = ratings.where(F.col("rating").isNotNull()).select("user_id", "movie_id", "rated_at", "rating").distinct()
    for key, name in (("movie_id", "movie"), ("user_id", "user")):
        own = {f"{name}_n_before": F.lit(1).cast("long"), f"{name}_total": F.col("rating")}
        found = with_values_before(found, key, F.unix_micros("rated_at"), own, F.sum)
        mean = F.try_divide(f"{name}_total", f"{name}_n_before").alias(f"{name}_mean_before")
        n = F.coalesce(f"{name}_n_before", F.lit(0)).alias(f"{name}_n_before")
        found = found.select(*found.columns[:-2], n, mean)
    return found


RATING_AGAINST_PRIOR_OPINION_SQL = """
WITH r AS (SELECT DISTINCT user_id, movie_id, rated_at, rating FROM ratings WHERE rating IS NOT NULL)
SELECT *, count(*) OVER m AS movie_n_before, avg(rating) OVER m AS movie_mean_before,
       count(*) OVER u AS user_n_before, avg(rating) OVER u AS user_mean_before
FROM r
WINDOW m AS (PARTITION BY movie_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       u AS (PARTITION BY user_id ORDER BY rated_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""


def next_rated_movies(ratings: DataFrame, k: int = 10) -> DataFrame:
    """``(movie_id, rank, next_id, n_steps, share)``: the ``k`` movies that a movie's raters most often rate next.

    A step leads from each of a user's ratings to the next one, by time and then
    movie; steps that stay with the movie are left out.  ``share`` is of all steps
    from the movie, whatever they lead to.
    """
    rated = ratings.select("user_id", "movie_id", "rated_at").distinct()
    steps = with_next_value(rated, "user_id", ["rated_at", "movie_id"], "movie_id", "next_id").where(F.col("next_id") != F.col("movie_id"))
    # Read for the ranks and for the totals.
    counts = written_table(steps.groupBy("movie_id", "next_id").agg(F.count("*").alias("n_steps")), "rating-steps")
    totals = counts.groupBy("movie_id").agg(F.sum("n_steps").alias("total"))
    ranked = top_k(counts, "movie_id", [F.col("n_steps").desc(), F.col("next_id").asc()], k).join(totals, "movie_id")
    return ranked.select("movie_id", F.col("rank").cast("int").alias("rank"), "next_id", "n_steps", (F.col("n_steps") / F.col("total")).alias("share"))


NEXT_RATED_MOVIES_SQL = """
WITH r AS (SELECT DISTINCT user_id, movie_id, rated_at FROM ratings),
s AS (SELECT movie_id, lead(movie_id) OVER (PARTITION BY user_id ORDER BY rated_at, movie_id) AS next_id FROM r),
c AS (SELECT movie_id, next_id, count(*) AS n_steps FROM s WHERE next_id != movie_id GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY n_steps DESC, next_id) AS rank,
             n_steps / sum(n_steps) OVER (PARTITION BY movie_id) AS share FROM c)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, next_id, n_steps, share FROM k WHERE rank <= 10
"""
