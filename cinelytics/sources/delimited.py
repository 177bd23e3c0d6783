"""Raw delimited text: lines split on every comma, quotes ignored, nothing trimmed.

Keys taken from such lines are compared as exact text, so ``'42'``,
``'0042'`` and ``'42 '`` differ and empty keys match each other.  The CSV
reader would turn empty fields into nulls and strip quotes, so these helpers
split the text themselves with native string functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def split_commas(line: Column) -> Column:
    """All comma-separated pieces of a line, empty pieces kept."""
    return F.split(line, ",", -1)


def scan_delimited(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file as ``(line, fields)`` rows, one per line."""
    return split_delimited_lines(spark.read.text(path).withColumnRenamed("value", "line"))


def split_delimited_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``(line, fields, n_fields)``: each line with its raw fields and their number."""
    fields = split_commas(F.col(line_col))
    return lines.select(
        F.col(line_col).alias("line"),
        fields.alias("fields"),
        F.size(fields).cast("int").alias("n_fields"),
    )


def split_key(fields: Column, position: int) -> tuple[Column, Column]:
    """The field at ``position`` (0-based) and the other fields in their original order."""
    key = F.get(fields, position)
    rest = F.filter(fields, lambda _x, i: i != F.lit(position))
    return key, rest


def keyed_records(lines: DataFrame, position: int, line_col: str = "line", rest_name: str = "rest") -> DataFrame:
    """``(key, rest)`` per line; lines with too few fields for ``position`` are skipped."""
    fields = split_commas(F.col(line_col))
    key, rest = split_key(fields, position)
    return lines.where(F.size(fields) > F.lit(position)).select(key.alias("key"), rest.alias(rest_name))
