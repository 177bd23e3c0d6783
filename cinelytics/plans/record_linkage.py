"""Delivered movies that the catalogue already holds under another id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.columns import release_year
from cinelytics.functions.text import normalised_title
from cinelytics.operators.joins import skew_join
from cinelytics.operators.materialize import written_table
from cinelytics.plans.deliveries import latest_delivery

# Shorter titles must be equal: one other character makes them another title.
LEAST_CHARS = 5


def _spellings(title: Column) -> Column:
    """Hashes of a title and of what is left of it without each one of its characters.

    Two titles that differ by one inserted, removed or replaced character have one in common.
    """
    places = F.when(F.length(title) >= LEAST_CHARS, F.sequence(F.lit(1), F.length(title))).otherwise(F.array().cast("array<int>"))
    shorter = F.transform(places, lambda i: F.xxhash64(F.concat(F.substring(title, F.lit(1), i - 1), F.substring(title, i + 1, F.length(title)))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(title)), shorter))


def link_delivered_movies(movies: DataFrame, clean: DataFrame) -> DataFrame:
    """``(movie_id, title, linked_id, edits)`` for every delivered movie whose id the catalogue lacks.

    ``linked_id`` is a catalogue movie released at most a year earlier or later,
    whose normalised title is equal (``edits`` 0) or differs in one character
    (1); the fewest edits win, then the smallest id.  Both are null without one.

    Titles meet only where they share a spelling, so a title is compared with
    its equals and those one character away, however large the catalogue is.
    """
    new = latest_delivery(clean).join(movies.select("movie_id").distinct(), "movie_id", "left_anti")

    def compared(rows: DataFrame) -> DataFrame:
        return rows.select("movie_id", "title", F.struct(normalised_title(F.col("title")).alias("name"), release_year("release_date").alias("year")).alias("work"))

    new = written_table(compared(new), "new-movies")
    usable = "work.name != '' and work.year is not null"
    held = compared(movies.select("movie_id", "title", "release_date").distinct()).where(usable).groupBy("work").agg(F.min("movie_id").alias("linked_id"))
    held = held.select(F.col("work").alias("held"), "linked_id", F.col("work.year").alias("year"), F.explode(_spellings(F.col("work.name"))).alias("spelling"))
    years = F.explode(F.array(*[F.col("work.year") + d for d in (-1, 0, 1)])).alias("year")
    wanted = new.where(usable).select("work").distinct().select("work", years, _spellings(F.col("work.name")).alias("spellings"))
    pairs = wanted.select("work", "year", F.explode("spellings").alias("spelling")).join(held, ["year", "spelling"])
    edits = F.levenshtein("work.name", "held.name")
    long_enough = F.least(F.length("work.name"), F.length("held.name")) >= LEAST_CHARS
    close = pairs.select("work", "linked_id", edits.alias("edits"), long_enough.alias("long")).where("edits = 0 or (edits = 1 and long)")
    best = close.groupBy("work").agg(F.min(F.struct("edits", "linked_id")).alias("best"))
    return skew_join(new, best, "work", how="left").select("movie_id", "title", "best.linked_id", "best.edits")


LINKED_MOVIES_SQL = """
SELECT n.movie_id, n.title, arg_min(m.movie_id, (n.name <> m.name, m.movie_id)) AS linked_id,
       min(CASE WHEN m.movie_id IS NOT NULL THEN (n.name <> m.name)::INTEGER END) AS edits
FROM new_movies n LEFT JOIN held_movies m
  ON n.name <> '' AND m.name <> '' AND abs(n.year - m.year) <= 1
 AND (n.name = m.name OR (length(n.name) >= 5 AND length(m.name) >= 5 AND levenshtein(n.name, m.name) = 1))
GROUP BY n.movie_id, n.title
"""
