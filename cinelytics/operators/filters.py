"""Row filters and projections used across the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def project_columns(df: DataFrame, names: Sequence[str | int] | str) -> DataFrame:
    """Select by name or 0-based position; ``'*'`` keeps every column."""
    if names == "*":
        return df
    cols = [df.columns[n] if isinstance(n, int) else n for n in names]
    return df.select(*cols)


def filter_range(df: DataFrame, col: str, low=None, high=None, inclusive: bool = True) -> DataFrame:
    """Rows with ``low <= col <= high`` (or strict bounds); a missing bound is open."""
    c = F.col(col)
    cond = F.lit(True)
    if low is not None:
        cond = cond & ((c >= low) if inclusive else (c > low))
    if high is not None:
        cond = cond & ((c <= high) if inclusive else (c < high))
    return df.where(cond)


def filter_present(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where every column in ``cols`` is non-null, and non-empty for text."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
        if isinstance(df.schema[c].dataType, StringType):
            cond = cond & (F.col(c) != F.lit(""))
    return df.where(cond)


def filter_text(df: DataFrame, col: str, pattern: str, like: bool = False) -> DataFrame:
    """Rows whose text equals ``pattern`` exactly (case-sensitive) or matches it as SQL ``LIKE``."""
    return df.where(F.col(col).like(pattern) if like else (F.col(col) == F.lit(pattern)))
