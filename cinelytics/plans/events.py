"""What users did before and after each event.

* :func:`event_before_event` - every event with the user's latest earlier event of one type.
* :func:`event_funnels`      - how far each view led: to a click, and on to a purchase, within a day.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.operators.sequences import with_values_before

EVENT_COLUMNS = ["event_id", "ts", "user_id", "event_type"]
FUNNEL_STEPS = ("view", "click", "purchase")
EPOCH = datetime.datetime(1970, 1, 1)


def micros(ts: str) -> Column:
    """Microseconds since 1970 of a timestamp without a zone."""
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), F.col(ts))


def event_before_event(events: DataFrame, event_type: str = "click") -> DataFrame:
    """Each distinct event with the same user's latest event of ``event_type`` strictly before it.

    Among several at that instant the highest ``event_id`` is taken.  Events
    without a user or a time have none, and are none for others.
    """
    distinct = events.select(*EVENT_COLUMNS).distinct()
    placeable = F.col("user_id").isNotNull() & F.col("ts").isNotNull()
    earlier = F.when(F.col("event_type") == event_type, F.struct("ts", "event_id"))
    found = with_values_before(distinct.where(placeable), "user_id", micros("ts"), {"before": earlier}, F.max)
    found = found.unionByName(distinct.where(~placeable), allowMissingColumns=True)
    return found.select(*EVENT_COLUMNS, F.col("before.event_id").alias(f"{event_type}_id"), F.col("before.ts").alias(f"{event_type}_ts"))


EVENT_BEFORE_EVENT_SQL = """
WITH e AS (SELECT DISTINCT event_id, ts, user_id, event_type FROM events),
c AS (SELECT user_id, ts, max(event_id) AS event_id FROM e WHERE event_type = 'click' AND user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
SELECT e.*, c.event_id AS click_id, c.ts AS click_ts FROM e ASOF LEFT JOIN c ON c.user_id = e.user_id AND c.ts < e.ts
"""


def funnel_days(event_type: Column, day: Column) -> Column:
    """The days whose views an event can matter to: its own, and for a later step also the one before."""
    return F.when(event_type == FUNNEL_STEPS[0], F.array(day)).otherwise(F.array(day, F.date_sub(day, 1)))


def event_funnels(events: DataFrame, hours: int = 24) -> DataFrame:
    """``(user_id, viewed_at, clicked_at, purchased_at)`` for each user and instant with a view.

    ``clicked_at`` is the first click after the view, ``purchased_at`` the first
    purchase after that click; either counts only up to ``hours`` (24 at most)
    after the view.  Work is dealt out by user and day, with the next day's later
    steps at hand, so no task holds a user's whole history.
    """
    view, click, purchase = FUNNEL_STEPS
    steps = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isin(*FUNNEL_STEPS))
    steps = steps.select("user_id", "ts", "event_type").distinct()
    steps = steps.select("*", F.explode(funnel_days(F.col("event_type"), F.to_date("ts"))).alias("day"))
    # Latest first, so that what follows an event is what the window has already seen.
    after = Window.partitionBy("user_id", "day").orderBy(-micros("ts")).rangeBetween(Window.unboundedPreceding, -1)
    bought = steps.withColumn("bought", F.min(F.when(F.col("event_type") == purchase, F.col("ts"))).over(after))
    clicked = bought.withColumn("next", F.min(F.when(F.col("event_type") == click, F.struct("ts", "bought"))).over(after))
    until = F.col("ts") + F.expr(f"INTERVAL {hours} HOURS")
    in_time = F.col("next.ts") <= until
    return clicked.where(F.col("event_type") == view).select(
        "user_id", F.col("ts").alias("viewed_at"), F.when(in_time, F.col("next.ts")).alias("clicked_at"),
        F.when(in_time & (F.col("next.bought") <= until), F.col("next.bought")).alias("purchased_at"),
    )


EVENT_FUNNELS_SQL = """
WITH v AS (SELECT DISTINCT user_id, ts AS viewed_at FROM events WHERE event_type = 'view' AND user_id IS NOT NULL AND ts IS NOT NULL),
c AS (SELECT v.*, min(e.ts) AS clicked_at FROM v LEFT JOIN events e
      ON e.user_id = v.user_id AND e.event_type = 'click' AND e.ts > viewed_at AND e.ts <= viewed_at + INTERVAL 24 HOUR GROUP BY ALL)
SELECT c.*, min(e.ts) AS purchased_at FROM c LEFT JOIN events e
ON e.user_id = c.user_id AND e.event_type = 'purchase' AND e.ts > clicked_at AND e.ts <= viewed_at + INTERVAL 24 HOUR GROUP BY ALL
"""
