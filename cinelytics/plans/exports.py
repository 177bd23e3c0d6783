"""Exports of the catalogue and ratings in open formats, each proven by reading it back.

* :func:`csv_parquet_round_trip`   - movies as headerless CSV and back, text intact.
* :func:`export_json_lines`        - a table as text with one JSON object per row.
* :func:`partitioned_ratings_export` - ratings as Parquet partitioned by rating year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.functions.columns import utc_year
from cinelytics.sources.schemas import MOVIES, RATING_COLUMNS, RATINGS
from cinelytics.sources.sinks import read_csv_back, write_csv, write_json_lines
from cinelytics.sources.storage import attempt_folder, committed_attempts, list_subfolders


def csv_parquet_round_trip(spark: SparkSession, movies: DataFrame, folder: str) -> DataFrame:
    """Write movies as headerless CSV in ``folder`` and return the rows read back by position.

    Commas, doubled quotes, newlines, tabs, edge spaces, empty strings, nulls,
    large money and dates all come back unchanged.
    """
    write_csv(movies.select(*[f.name for f in MOVIES.fields]), folder)
    return read_csv_back(spark, folder, MOVIES)


def export_json_lines(spark: SparkSession, df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` as JSON lines in ``folder`` and return the written lines as ``(line)``."""
    write_json_lines(df, folder)
    return spark.read.text(folder).withColumnRenamed("value", "line")


def with_rated_year(ratings: DataFrame) -> DataFrame:
    return ratings.select(*RATING_COLUMNS, utc_year("rated_at").alias("rated_year"))


def partitioned_ratings_export(spark: SparkSession, ratings: DataFrame, folder: str) -> DataFrame:
    """Export ratings below ``folder`` as Parquet partitioned by UTC rating year; return the current export.

    Each export is a new version folder (``export=<n>.<attempt>``) holding
    ``rated_year=YYYY`` partitions.  Readers take every year from the newest
    committed version that holds it, so a new export replaces earlier output
    of the same years and leaves other years as they were, without deleting
    anything.  Each task writes the years its rows fall in, so no single task
    receives a whole year.
    """
    versions = committed_attempts(spark, folder, "export")
    target = attempt_folder(folder, "export", max(versions, default=0) + 1)
    with_rated_year(ratings).write.mode("errorifexists").partitionBy("rated_year").parquet(target)
    return read_ratings_export(spark, folder)


def current_year_folders(spark: SparkSession, folder: str) -> dict[int, str]:
    """For every exported year, its partition folder in the newest committed export version."""
    versions = committed_attempts(spark, folder, "export")
    latest: dict[int, str] = {}
    for number in sorted(versions):
        for name in list_subfolders(spark, versions[number]):
            if name.startswith("rated_year=") and name.split("=", 1)[1].isdigit():
                latest[int(name.split("=", 1)[1])] = f"{versions[number]}/{name}"
    return latest


def read_ratings_export(spark: SparkSession, folder: str, year: int | None = None) -> DataFrame:
    """Rows of the current export, or only those of one year (only that year's folder is read)."""
    years = current_year_folders(spark, folder)
    paths = [years[y] for y in sorted(years) if year is None or y == year]
    if not paths:
        return spark.createDataFrame([], RATINGS).withColumn("rated_year", F.lit(None).cast("int"))
    df = spark.read.schema(RATINGS).parquet(*paths)
    rated_year = F.regexp_extract(F.col("_metadata.file_path"), r"/rated_year=([0-9]+)/", 1).cast("int")
    return df.select(*RATING_COLUMNS, rated_year.alias("rated_year"))
