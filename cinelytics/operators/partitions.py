"""Tasks that hold about the same number of rows, however large a table is.

Spark sizes the tasks after a shuffle by compressed bytes or by a fixed number of
partitions.  Narrow rows such as ratings compress well and take many times that
space in sorts and hash tables, so a task's memory would grow with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_IN_TASK = 1 << 18


def tasks_for(rows: DataFrame) -> int:
    return rows.count() // ROWS_IN_TASK + 1


def dealt_out(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` shuffled by ``keys`` into one task for each :data:`ROWS_IN_TASK` of them.

    Windows and groups whose keys include ``keys`` need no further shuffle.
    """
    return rows.repartition(tasks_for(rows), *keys)
