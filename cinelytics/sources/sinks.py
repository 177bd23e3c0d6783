"""Writers that keep text intact and read back to the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.sources.tables import scan_csv_quoted

# Writing CSV: quote doubling instead of backslashes, no trimming, ISO dates,
# null as an empty field and an empty string as "".
CSV_WRITE_OPTIONS = {
    "header": "false",
    "sep": ",",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save ``df`` as headerless CSV whose text survives a read with the same schema."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_back(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV written by :func:`write_csv` with its positional schema."""
    return scan_csv_quoted(spark, path, schema, multi_line=True)


def json_lines(df: DataFrame) -> DataFrame:
    """``(line)``: one JSON object per row, members named and ordered as the columns.

    Nulls are omitted, dates are ``YYYY-MM-DD`` strings and numbers stay JSON
    numbers; newlines, tabs and quotes inside text are escaped.
    """
    return df.select(F.to_json(F.struct(*df.columns), {"dateFormat": "yyyy-MM-dd"}).alias("line"))


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save ``df`` as text files with one JSON object per line."""
    json_lines(df).write.mode(mode).text(path)


def write_text(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Save one line per row (JSON objects), the text sink of the result tables."""
    write_json_lines(df, path, mode)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Save ``df`` as a new Parquet table at ``path`` (failing if it exists), optionally partitioned."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_lines(spark: SparkSession, path: str, line_col: str = "line") -> DataFrame:
    """Lines of a delimited input: a text file (one row per line) or a table with a ``line`` column."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select(F.col(line_col).alias("line"))
    return spark.read.text(path).select(F.col("value").alias("line"))
