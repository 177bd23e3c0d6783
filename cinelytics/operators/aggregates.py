"""Grouped aggregates: counts, means, mean of means, arg-max rows, top-k and shares.

All of them are declarative aggregates or ranking windows, so Spark combines
partial results before the shuffle: a group holding a third of the rows
costs one partial row per input partition, not a third of the data in one
task.  Ranking filters (``rank``/``row_number`` <= k) are planned with a
per-partition group limit before the shuffle as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.operators.joins import skew_join
from cinelytics.operators.materialize import written_table

Keys = str | Sequence[str]


def _keys(keys: Keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def count_rows(df: DataFrame) -> DataFrame:
    """One row ``(n)``: the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def distinct_rows(df: DataFrame, cols: Keys) -> DataFrame:
    """Distinct combinations of ``cols``."""
    return df.select(*_keys(cols)).distinct()


def count_distinct(df: DataFrame, col: str) -> DataFrame:
    """One row ``(n_distinct)``: distinct non-null values of ``col``."""
    return df.agg(F.count_distinct(col).alias("n_distinct"))


def group_count(df: DataFrame, keys: Keys) -> DataFrame:
    """``(keys..., n)`` rows per key."""
    return df.groupBy(*_keys(keys)).agg(F.count(F.lit(1)).alias("n"))


def group_mean(df: DataFrame, keys: Keys, col: str) -> DataFrame:
    """``(keys..., total, n, mean)`` of the non-null values of ``col`` per key."""
    return df.groupBy(*_keys(keys)).agg(
        F.sum(col).alias("total"), F.count(col).alias("n"), F.avg(col).alias("mean")
    )


def mean_of_means(df: DataFrame, outer: Keys, inner: Keys, col: str, mean_name: str = "mean", count_name: str = "n_inner") -> DataFrame:
    """Unweighted two-level mean: the mean of ``col`` per inner group, then their plain mean per outer group."""
    outer_k, inner_k = _keys(outer), _keys(inner)
    firsts = df.where(F.col(col).isNotNull()).groupBy(*outer_k, *inner_k).agg(F.avg(col).alias("_m"))
    return firsts.groupBy(*outer_k).agg(F.avg("_m").alias(mean_name), F.count(F.lit(1)).alias(count_name))


def arg_max(df: DataFrame, keys: Keys, values: Sequence[str], order: Sequence[Column], prefix: str = "") -> DataFrame:
    """One row per group: ``values`` of the row with the largest ``order`` struct.

    Put a tie-breaker last in ``order`` to make the choice deterministic.
    """
    k = _keys(keys)
    best = F.max_by(F.struct(*values), F.struct(*order)).alias("_best")
    out = df.groupBy(*k).agg(best)
    return out.select(*k, *[F.col(f"_best.{v}").alias(prefix + v) for v in values])


def arg_min(df: DataFrame, keys: Keys, values: Sequence[str], order: Sequence[Column], prefix: str = "") -> DataFrame:
    """One row per group: ``values`` of the row with the smallest ``order`` struct."""
    k = _keys(keys)
    best = F.min_by(F.struct(*values), F.struct(*order)).alias("_best")
    out = df.groupBy(*k).agg(best)
    return out.select(*k, *[F.col(f"_best.{v}").alias(prefix + v) for v in values])


def best_and_worst(df: DataFrame, keys: Keys, score: str, value: str, ties: Sequence[Column]) -> DataFrame:
    """Highest and lowest ``score`` row per group with ``value``; ``ties`` (smaller wins) decide both.

    Returns ``(keys..., best_<value>, best_<score>, worst_<value>, worst_<score>)``.
    The worst order is not the best order reversed: the same tie-breakers
    apply, so one row can be both best and worst.
    """
    k = _keys(keys)
    payload = F.struct(F.col(value).alias("v"), F.col(score).alias("s"))
    best = F.min_by(payload, F.struct(-F.col(score), *ties)).alias("_best")
    worst = F.min_by(payload, F.struct(F.col(score), *ties)).alias("_worst")
    out = df.where(F.col(score).isNotNull()).groupBy(*k).agg(best, worst)
    return out.select(
        *k,
        F.col("_best.v").alias(f"best_{value}"),
        F.col("_best.s").alias(f"best_{score}"),
        F.col("_worst.v").alias(f"worst_{value}"),
        F.col("_worst.s").alias(f"worst_{score}"),
    )


def top_with_ties(df: DataFrame, keys: Keys, score: str) -> DataFrame:
    """Every row equal to its group's maximum ``score`` (ties all kept)."""
    w = Window.partitionBy(*_keys(keys)).orderBy(F.col(score).desc())
    return df.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def top_k(df: DataFrame, keys: Keys, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*_keys(keys)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def share_of_groups(df: DataFrame, condition: Column, above_name: str = "n_above", total_name: str = "n_total", pct_name: str = "pct") -> DataFrame:
    """One row: groups meeting ``condition``, all groups, and their ratio times 100 (null for none)."""
    counts = df.agg(
        F.count_if(condition).cast("long").alias(above_name), F.count(F.lit(1)).alias(total_name)
    )
    return counts.withColumn(pct_name, F.try_divide(F.col(above_name), F.col(total_name)) * F.lit(100.0))


def with_group_values(df: DataFrame, key: str, aggregates: Sequence[Column]) -> DataFrame:
    """Every row with ``aggregates`` over all rows of its ``key``, as a window without order gives them.

    Groups are aggregated and joined back, so a key with a third of the rows
    is not gathered in one task; rows with a null key form no group.
    """
    return skew_join(df, df.groupBy(key).agg(*aggregates), key, how="left")


def filter_groups(df: DataFrame, keys: Keys, aggregates: Sequence[Column], condition: Column) -> DataFrame:
    """Groups whose aggregates satisfy ``condition`` (SQL ``HAVING``)."""
    return df.groupBy(*_keys(keys)).agg(*aggregates).where(condition)


def global_row_number(df: DataFrame, order: Sequence[Column], n_partitions: int | None = None, rank_col: str = "rank") -> DataFrame:
    """Number all rows 1..N in ``order`` without funnelling them through one task.

    Rows are range-partitioned and sorted on ``order`` and written once with
    their partition and place in it; each partition's offset is the row count
    of the partitions before it, a table with one row per partition.
    ``order`` must end with a unique key so the numbering is total.
    """
    parts = n_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    # The identifier holds the partition in its upper bits and the place in the partition in the lower 33.
    placed = written_table(ranged.withColumn("__at", F.monotonically_increasing_id()), "numbered-rows")
    partition = F.shiftright("__at", 33).alias("__part")
    counts = placed.groupBy(partition).agg(F.count("*").alias("__n"))
    before = F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select("__part", F.coalesce(before, F.lit(0)).alias("__before"))
    numbered = placed.withColumn("__part", partition).join(F.broadcast(offsets), "__part")
    place = F.col("__at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return numbered.withColumn(rank_col, F.col("__before") + place).drop("__part", "__at", "__before")


def group_first(df: DataFrame, keys: Keys, values: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Collapse each group to the ``values`` of its first row (deterministic ``first``).

    ``order`` holds value columns compared as one struct, smallest first;
    negate a numeric column to prefer large values.
    """
    return arg_min(df, keys, values, order)


def sort_rows(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Global ascending sort in binary string order (range-partitioned, so it scales)."""
    return df.orderBy(*keys)


def limit_rows(df: DataFrame, n: int, order: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows under ``order``: per-partition top-n, then one merge of at most n rows per partition."""
    return df.orderBy(*order).limit(n)


def group_percentile(df: DataFrame, keys: Keys, value: str, q: float = 0.5, name: str = "percentile") -> DataFrame:
    """Exact percentile of ``value`` per group, interpolating between the two nearest ranks.

    For ``q = 0.5`` this is the median (mean of the two middle values for an
    even count).  Rows are range-sorted on (group, value) and numbered
    globally, so a group holding a third of all rows is spread over many
    sorted partitions; each group's answer is then read from the one or two
    row positions it needs, found by an equi-join on position.  Null values
    are ignored.
    """
    k = _keys(keys)
    rows = df.where(F.col(value).isNotNull()).select(*k, F.col(value).alias("_v"))
    numbered = global_row_number(rows, [*[F.col(c).asc() for c in k], F.col("_v").asc()], rank_col="_pos")
    bounds = numbered.groupBy(*k).agg(F.min("_pos").alias("_start"), F.count("*").alias("_n"))
    exact = (F.col("_n") - 1).cast("double") * F.lit(q)
    lo, hi = F.floor(exact).cast("long"), F.ceil(exact).cast("long")
    targets = bounds.select(
        *k,
        (F.col("_start") + lo).alias("_lo"),
        (F.col("_start") + hi).alias("_hi"),
        (exact - lo).alias("_frac"),
    )
    wanted = targets.select(*k, F.explode(F.array_distinct(F.array("_lo", "_hi"))).alias("_pos"))
    picked = numbered.select("_pos", "_v").join(wanted, "_pos")
    values = picked.join(targets, k).groupBy(*k).agg(
        F.max(F.when(F.col("_pos") == F.col("_lo"), F.col("_v"))).alias("_vlo"),
        F.max(F.when(F.col("_pos") == F.col("_hi"), F.col("_v"))).alias("_vhi"),
        F.first("_frac").alias("_frac"),
    )
    return values.select(*k, (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias(name))
