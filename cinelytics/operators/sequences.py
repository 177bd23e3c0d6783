"""Values that depend on a key's earlier or later rows, for keys too busy for one task.

A window over ``PARTITION BY key ORDER BY time`` puts all rows of a key into one
task.  Here rows are dealt out by key and time together, so a busy key fills
several slices, each with all its rows of some span of time.  Windows run within
a slice.  What they need from other slices - a total so far, the first row of the
next slice - is one value for each key and slice, handed on as an extra row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.operators.materialize import written_table

# Stands before every real instant, with room to subtract from it.
BEFORE_ALL = -(1 << 62)


def _in_slices(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with the number of their slice in ``__slice``; rows equal in ``key`` and ``order`` share a slice.

    The slices are written down, because dealing the rows out again could draw other borders.
    """
    slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return written_table(rows.repartitionByRange(slices, key, *order).withColumn("__slice", F.spark_partition_id()), "time-slices")


def with_values_before(rows: DataFrame, key: str, at: Column, values: dict[str, Column], combine: Callable[[str], Column]) -> DataFrame:
    """``rows`` with each of ``values`` combined over the rows of the same ``key`` with a smaller ``at``.

    ``at`` is a whole number such as microseconds; neither it nor the key may be
    null.  Rows at the same instant don't count for each other.  ``combine`` is an
    aggregate whose results it can combine again (``F.sum``, ``F.min``, ``F.max``);
    a value without earlier rows is null.
    """
    own = {name: f"__{name}" for name in values}
    placed = _in_slices(rows.select("*", at.alias("__at"), *[v.alias(own[name]) for name, v in values.items()]), key, ["__at"])
    earlier = Window.partitionBy(key).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(key, "__slice").agg(*[combine(c).alias(c) for c in own.values()])
    handed_on = totals.select(key, "__slice", F.lit(BEFORE_ALL).alias("__at"), *[combine(c).over(earlier).alias(c) for c in own.values()])
    before = Window.partitionBy(key, "__slice").orderBy("__at").rangeBetween(Window.unboundedPreceding, -1)
    found = placed.unionByName(handed_on, allowMissingColumns=True).select("*", *[combine(c).over(before).alias(name) for name, c in own.items()])
    return found.where(F.col("__at") > BEFORE_ALL).select(*rows.columns, *values)


def with_next_value(rows: DataFrame, key: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """``rows`` with ``value`` of the key's next row under ``order`` in ``name``; null for the last.

    ``order`` must tell any two rows of a key apart, and may not hold nulls.
    """
    placed = _in_slices(rows, key, order)
    firsts = placed.groupBy(key, "__slice").agg(F.min_by(value, F.struct(*order)).alias(value))
    following = F.lead(value).over(Window.partitionBy(key).orderBy("__slice"))
    handed_back = firsts.select(key, "__slice", following.alias("__value"), F.lit(1).alias("__last"))
    stacked = placed.select("*", F.col(value).alias("__value"), F.lit(0).alias("__last")).unionByName(handed_back, allowMissingColumns=True)
    within = Window.partitionBy(key, "__slice").orderBy("__last", *order)
    return stacked.withColumn(name, F.lead("__value").over(within)).where("__last = 0").select(*rows.columns, name)
