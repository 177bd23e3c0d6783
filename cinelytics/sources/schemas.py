"""Column names and types of every table, in file position order.

Headerless CSV files carry no names, so names are assigned by position.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MOVIES = _schema(
    ("movie_id", LongType()),
    ("title", StringType()),
    ("synopsis", StringType()),
    ("release_date", DateType()),
    ("extra", StringType()),
    ("budget", LongType()),
    ("revenue", LongType()),
    ("popularity", DoubleType()),
)

MOVIE_GENRES = _schema(("movie_id", LongType()), ("genre", StringType()))

RATINGS = _schema(
    ("user_id", LongType()),
    ("movie_id", LongType()),
    ("rating", DoubleType()),
    ("rated_at", TimestampType()),
    ("loaded_at", TimestampType()),
)

MOVIE_LINES = _schema(("line_no", LongType()), ("batch_id", IntegerType()), ("line", StringType()))

GENRE_LINES = _schema(("line", StringType()))

TABLES: dict[str, StructType] = {
    "movies": MOVIES,
    "movie_genres": MOVIE_GENRES,
    "ratings": RATINGS,
    "movie_lines": MOVIE_LINES,
    "genre_lines": GENRE_LINES,
}

MOVIE_COLUMNS = [f.name for f in MOVIES.fields]
RATING_COLUMNS = [f.name for f in RATINGS.fields]
