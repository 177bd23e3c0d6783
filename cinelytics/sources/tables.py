"""Load the movie tables from headerless CSV or Parquet by column position.

Both formats give the same typed rows.  Columns are named by position, so a
Parquet file converted from CSV with generic names (``_c0``, ``_c1``, ...)
loads like one with proper names, and columns past the known ones are
ignored.  Text that is not a valid number or date becomes null instead of
failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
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

from cinelytics.sources.schemas import TABLES

SUPPORTED_FORMATS = ("csv", "parquet")

# Options that keep CSV text intact in both directions: RFC 4180 quote
# doubling and no trimming.  An unquoted empty field is null while a quoted
# empty field ("") is the empty string: the null marker is set to a character
# that never stands alone in a field, because the reader would otherwise
# also turn "" into null.
CSV_READ_OPTIONS = {
    "nullValue": "\u0000",
    "lineSep": "\n",
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"
DECIMAL_TEXT = r"^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
LEADING_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"


def integer_from_text(text: Column, dtype: str = "bigint") -> Column:
    """Optional sign and digits, outer spaces allowed; anything else (or an overflow) is null."""
    return F.when(text.rlike(INTEGER_TEXT), F.trim(text).try_cast(dtype))


def decimal_from_text(text: Column) -> Column:
    """A plain decimal number, outer spaces allowed; anything else is null."""
    return F.when(text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))


def date_from_text(text: Column) -> Column:
    """The date in a text's leading ``YYYY-MM-DD``; null when absent or impossible."""
    return F.regexp_extract(text, LEADING_DATE, 1).try_cast("date")


def timestamp_from_text(text: Column) -> Column:
    return F.trim(text).try_cast("timestamp")


def typed_from_text(text: Column, dtype) -> Column:
    """Parse one text column into ``dtype`` leniently (bad text gives null)."""
    if isinstance(dtype, LongType):
        return integer_from_text(text, "bigint")
    if isinstance(dtype, IntegerType):
        return integer_from_text(text, "int")
    if isinstance(dtype, DoubleType):
        return decimal_from_text(text)
    if isinstance(dtype, DateType):
        return date_from_text(text)
    if isinstance(dtype, TimestampType):
        return timestamp_from_text(text)
    return text


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Name ``df``'s columns by position after ``schema`` and cast them to its types.

    Missing trailing columns become null, extra ones are dropped, and text
    columns are parsed leniently.
    """
    cols = []
    for i, field in enumerate(schema.fields):
        if i < len(df.columns):
            src = F.col(f"`{df.columns[i]}`")
            src_type = df.schema.fields[i].dataType
            if src_type == field.dataType:
                c = src
            elif isinstance(src_type, StringType):
                c = typed_from_text(src, field.dataType)
            else:
                c = src.try_cast(field.dataType)
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def text_schema(width: int) -> StructType:
    return StructType([StructField(f"_c{i}", StringType(), True) for i in range(width)])


def scan_csv_quoted(spark: SparkSession, path: str, schema: StructType, multi_line: bool = True) -> DataFrame:
    """Read headerless CSV whose text may hold commas, doubled quotes and newlines.

    Every field is read as text and parsed into ``schema`` by position.
    ``multi_line`` allows quoted newlines; such a file is read by one task, so
    large deliveries should come as many files.
    """
    raw = (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("multiLine", str(multi_line).lower())
        .schema(text_schema(len(schema.fields)))
        .csv(path)
    )
    return conform(raw, schema)


def scan_csv_inferred(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read headerless CSV with column types inferred from the data (generic ``_cN`` names)."""
    return (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("multiLine", str(multi_line).lower())
        .option("inferSchema", "true")
        .csv(path)
    )


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def load_table(spark: SparkSession, path: str, table: str, fmt: str = "parquet") -> DataFrame:
    """One of the known tables from ``path`` in ``fmt`` ('csv' or 'parquet'), typed by position.

    Any other format is rejected.  Free-text tables (movies, movie_lines) are
    read from CSV with quoted newlines allowed.
    """
    if fmt not in SUPPORTED_FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {SUPPORTED_FORMATS}")
    schema = TABLES[table]
    if fmt == "parquet":
        df = scan_parquet(spark, path)
        names = [f.name for f in schema.fields]
        if df.columns[: len(names)] == names and all(
            df.schema[n].dataType == schema[n].dataType for n in names
        ):
            return df.select(*names)
        return conform(df, schema)
    return scan_csv_quoted(spark, path, schema, multi_line=table in ("movies", "movie_lines"))


class Tables:
    """The tables of one data folder, each loaded lazily from ``<data_dir>/<name>.<fmt>``."""

    def __init__(self, spark: SparkSession, data_dir: str, fmt: str = "parquet"):
        if fmt not in SUPPORTED_FORMATS:
            raise ValueError(f"unsupported format {fmt!r}; use one of {SUPPORTED_FORMATS}")
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.{self.fmt}"

    def load(self, name: str) -> DataFrame:
        return load_table(self.spark, self.path(name), name, self.fmt)

    @property
    def movies(self) -> DataFrame:
        return self.load("movies")

    @property
    def movie_genres(self) -> DataFrame:
        return self.load("movie_genres")

    @property
    def ratings(self) -> DataFrame:
        return self.load("ratings")

    @property
    def movie_lines(self) -> DataFrame:
        return self.load("movie_lines")

    @property
    def genre_lines(self) -> DataFrame:
        return self.load("genre_lines")


def csv_to_parquet(spark: SparkSession, src: str, dst: str, schema: StructType | None = None) -> DataFrame:
    """Convert a headerless CSV file set to Parquet and return the written table.

    With ``schema`` the columns are parsed by position into it; without one,
    types are inferred from the data and columns get generic names.  Fails
    when ``dst`` already exists, without writing.
    """
    df = scan_csv_quoted(spark, src, schema) if schema is not None else scan_csv_inferred(spark, src)
    df.write.mode("errorifexists").parquet(dst)
    return spark.read.parquet(dst)


def sql_over_views(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run ``sql`` with each keyword DataFrame visible as a temporary view of that name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
