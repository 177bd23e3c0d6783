"""Column expressions: money, calendar and text arithmetic as native Spark code.

Every function returns a ``Column`` so it stays inside whole-stage code
generation; none of them is a Python UDF.  Calendar helpers work on the
microseconds since the epoch, so their result is UTC whatever the session
time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def release_year(c: ColumnOrName) -> Column:
    """Calendar year of a DATE column (dates carry no time zone)."""
    return F.year(_col(c))


def year_prefix(c: ColumnOrName) -> Column:
    """Year read from the first four characters of a text date, null when not a number."""
    return F.substring(_col(c), 1, 4).try_cast("int")


def cast_numeric(c: ColumnOrName, data_type: str) -> Column:
    """Text to a number; bad or empty text gives null instead of failing the job."""
    return _col(c).try_cast(data_type)


def split_field(c: ColumnOrName, sep: str, position: int) -> Column:
    """Field ``position`` (0-based) of a text split on a literal separator; null when absent."""
    import re

    return F.get(F.split(_col(c), re.escape(sep), -1), position)


def profit_pct(revenue: ColumnOrName, budget: ColumnOrName) -> Column:
    """Percentage return ``(revenue - budget) * 100 / budget`` as a double.

    The arithmetic is done in double precision so money above 2^31 cannot
    overflow; a zero budget gives null rather than an error.
    """
    diff = (_col(revenue) - _col(budget)).cast("double")
    return F.try_divide(diff * F.lit(100.0), _col(budget).cast("double"))


def period_label(year: ColumnOrName, from_year: int = 2000, to_year: int = 2019, width: int = 5) -> Column:
    """Label such as ``'2000-2004'`` for the ``width``-year bucket holding ``year``.

    Buckets start at ``from_year``; years outside ``[from_year, to_year]`` give null.
    """
    y = _col(year)
    lo = F.lit(from_year) + F.floor((y - F.lit(from_year)) / F.lit(width)).cast("int") * F.lit(width)
    label = F.format_string("%d-%d", lo, lo + F.lit(width - 1))
    return F.when(y.between(from_year, to_year), label)


def word_count(text: ColumnOrName) -> Column:
    """Pieces between single spaces: the number of space characters plus one.

    Doubled, leading and trailing spaces therefore add words, while tabs and
    newlines do not separate; null text gives null.
    """
    t = _col(text)
    return (F.length(t) - F.length(F.replace(t, F.lit(" "), F.lit("")))).cast("long") + F.lit(1)


def utc_date(ts: ColumnOrName) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_year(ts: ColumnOrName) -> Column:
    """UTC calendar year of a timestamp."""
    return F.year(utc_date(ts))


def month_start(day: ColumnOrName) -> Column:
    """First day of the month of a DATE."""
    return F.trunc(_col(day), "month")


def week_start(day: ColumnOrName) -> Column:
    """Monday of the week holding a DATE."""
    return F.trunc(_col(day), "week")


def seconds_between(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Difference of two timestamps in seconds, with microsecond fractions."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))).cast("double") / F.lit(1_000_000.0)


def from_year_start(year: int) -> Column:
    """First day of ``year`` as a DATE literal, so range filters reach the Parquet scan."""
    return F.make_date(F.lit(year), F.lit(1), F.lit(1))
