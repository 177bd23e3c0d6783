"""Loading the raw deliveries of movies, genres and ratings as one consistent set of tables.

No line gets lost: it is either loaded as a typed row or set aside unchanged,
with the reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.functions.columns import split_field
from cinelytics.operators.joins import skew_join
from cinelytics.operators.materialize import written_table
from cinelytics.plans.data_quality import is_valid_rating
from cinelytics.sources.movie_records import rejection_reason, typed_movie, with_fields
from cinelytics.sources.schemas import MOVIE_COLUMNS
from cinelytics.sources.tables import decimal_from_text, integer_from_text

GENRE_VALUES = ("movie_id", "genre")
RATING_VALUES = ("user_id", "movie_id", "rating", "rated_at_seconds")


def movie_outcomes(movie_lines: DataFrame) -> DataFrame:
    """Every movie line with its typed fields and ``outcome``: 'malformed', 'superseded' by a later record of its movie, or 'loaded'."""
    records = with_fields(movie_lines).select(*typed_movie(["line_no", "batch_id", "line"]), rejection_reason().alias("reason"))
    records = written_table(records, "parsed-movie-lines")
    well_formed = F.col("reason").isNull() & F.col("movie_id").isNotNull()
    newest = records.where(well_formed).groupBy("movie_id").agg(F.max(F.struct("batch_id", "line_no")).alias("r"))
    # Joined by record and not by movie, so a movie with very many records is no hot key.
    newest = newest.select("r.batch_id", "r.line_no", F.lit("loaded").alias("outcome"))
    placed = records.where(well_formed).join(newest, ["batch_id", "line_no"], "left").fillna("superseded", ["outcome"])
    malformed = records.where(~well_formed).withColumn("outcome", F.lit("malformed"))
    return placed.unionByName(malformed).drop("reason")


def _line_outcomes(parsed: DataFrame, values: tuple[str, ...], known: DataFrame, name: str) -> DataFrame:
    """``parsed`` with ``outcome``: 'malformed' if a value is null, 'unknown_movie', or 'loaded' for one of equal rows and 'repeated' for the others."""
    rows = written_table(parsed.withColumn("row_no", F.monotonically_increasing_id()), name)
    complete = reduce(Column.__and__, [F.col(v).isNotNull() for v in values])
    first = rows.where(complete).groupBy(*values).agg(F.min("row_no").alias("row_no")).select("row_no", F.lit(True).alias("first"))
    placed = skew_join(rows.where(complete), known, "movie_id", how="left").join(first, "row_no", "left")
    outcome = F.when(F.col("known").isNull(), "unknown_movie").when(F.col("first"), "loaded").otherwise("repeated")
    malformed = rows.where(~complete).withColumn("outcome", F.lit("malformed"))
    return placed.withColumn("outcome", outcome).drop("known", "first").unionByName(malformed).drop("row_no")


def load_all_deliveries(movies: DataFrame, movie_lines: DataFrame, genre_lines: DataFrame, rating_lines: DataFrame, folder: str) -> DataFrame:
    """``(delivery, outcome, n_lines)``, after writing every delivered line to a table below the new folder ``folder``.

    ``movies``, ``genres`` and ``ratings`` hold the loaded lines as typed rows,
    ``set_aside`` the others as ``(delivery, outcome, line)``.  Genres and ratings
    are loaded only for movies of the catalogue or of loaded movie lines.  The
    catalogue itself stays as it is.
    """
    delivered = written_table(movie_outcomes(movie_lines), "movie-outcomes")
    loaded_ids = delivered.where("outcome = 'loaded'").select("movie_id")
    known = written_table(movies.select("movie_id").union(loaded_ids).distinct().withColumn("known", F.lit(True)), "known-movies")

    def field(position: int) -> Column:
        return split_field("line", ",", position)

    genre, rating = field(1), decimal_from_text(field(2))
    tags = genre_lines.select("line", integer_from_text(field(0)).alias("movie_id"), F.when(genre != "", genre).alias("genre"))
    rated = rating_lines.select(
        "line", integer_from_text(field(0)).alias("user_id"), integer_from_text(field(1)).alias("movie_id"),
        F.when(is_valid_rating(rating), rating).alias("rating"), integer_from_text(field(3)).alias("rated_at_seconds"),
    )
    outcomes = {
        "movie_lines": ("movies", MOVIE_COLUMNS, delivered),
        "genre_lines": ("genres", GENRE_VALUES, written_table(_line_outcomes(tags, GENRE_VALUES, known, "parsed-genre-lines"), "genre-outcomes")),
        "rating_lines": ("ratings", RATING_VALUES, written_table(_line_outcomes(rated, RATING_VALUES, known, "parsed-rating-lines"), "rating-outcomes")),
    }
    lines = []
    for delivery, (name, columns, rows) in outcomes.items():
        rows.where("outcome = 'loaded'").select(*columns).write.mode("errorifexists").parquet(f"{folder}/{name}")
        lines.append(rows.select(F.lit(delivery).alias("delivery"), "outcome", "line"))
    every = reduce(DataFrame.unionByName, lines)
    every.where("outcome != 'loaded'").write.mode("errorifexists").parquet(f"{folder}/set_aside")
    return every.groupBy("delivery", "outcome").agg(F.count("*").alias("n_lines"))
