"""Joins that stay fast when one key holds a large share of the rows.

Spark plans an equi-join as a broadcast hash join when one side is known to
be small, else as a shuffle (sort-merge) join.  In a shuffle join every row
of one key lands in one task, so a key holding a tenth or a third of a fact
table turns one task into the whole job.  :func:`skew_join` spreads such keys
over several tasks: a row of a hot key gets a salt from its own content, and
the other side's rows of that key are copied once per salt value, while
ordinary keys keep salt 0 and are not copied.  Every pair of rows meets exactly
once, and a task that runs again deals its rows out as before.

The hot keys are a table of their own, found by one grouped count inside the
same query.  It has fewer rows than there are shuffle partitions, so it is
broadcast; whether a side of the join itself is broadcast is left to Spark's
own size-checked planning, except where a ``limit`` bounds it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.sources.delimited import keyed_records

JOIN_STRATEGIES = ("auto", "broadcast", "shuffle")


def join_inner(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Inner equi-join keeping duplicates: m left and n right rows of a key give m*n rows."""
    return left.join(right, on, "inner")


def with_strategy(df: DataFrame, strategy: str) -> DataFrame:
    """Mark ``df`` as the side to broadcast, or force a shuffle join, or leave the choice to Spark."""
    if strategy not in JOIN_STRATEGIES:
        raise ValueError(f"unknown join strategy {strategy!r}; use one of {JOIN_STRATEGIES}")
    if strategy == "broadcast":
        return F.broadcast(df)
    if strategy == "shuffle":
        return df.hint("merge")
    return df


def find_hot_keys(df: DataFrame, key: str, rows_per_task: int | None = None) -> DataFrame:
    """``(key, fanout)`` of the keys holding more rows than one task should take, and how many tasks to spread each over.

    ``rows_per_task`` defaults to the table's rows divided by the shuffle
    partitions, so fewer than that many keys can qualify: the result is
    bounded by the partition count, never by the data.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("_n"))
    return hot_among(counts, key, "_n", rows_per_task)


def hot_among(counts: DataFrame, key: str, count: str, rows_per_task: int | None = None) -> DataFrame:
    """Like :func:`find_hot_keys`, from one row for each key with the number of its rows in ``count``."""
    if rows_per_task is None:
        partitions = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        per_task = F.ceil(counts.select(F.sum(count)).scalar() / F.lit(partitions))
    else:
        per_task = F.lit(rows_per_task)
    return counts.where(F.col(count) > 2 * per_task).select(key, F.ceil(F.col(count) / per_task).cast("int").alias("fanout"))


def skew_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    how: str = "inner",
    rows_per_task: int | None = None,
    hot: DataFrame | None = None,
    strategy: str = "auto",
    split_both: bool = False,
    many_equal: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``key`` with hot keys of ``big`` spread over tasks.

    ``how`` is 'inner' or 'left' (every ``big`` row kept).  ``small`` is
    "small per key", not small overall: it is shuffled like ``big`` unless
    Spark finds it small enough to broadcast.  Where ``small`` has hot keys of
    its own, ``split_both`` spreads those too; it needs an inner join.  ``hot``
    takes the result of :func:`find_hot_keys` on ``big`` where a caller joins
    the same keys several times.  ``strategy`` is as in :func:`with_strategy`.

    Equal rows have the same salt.  Where a hot key may consist of them, as in raw
    files, ``many_equal`` counts a hot key's equal rows first, deals their number
    out over the tasks and repeats each row after the join.  It reads the split
    sides once more.  ``tasks`` sets how many tasks join the rows; see
    :mod:`cinelytics.operators.partitions`.
    """
    if how not in ("inner", "left") or (split_both and how == "left"):
        raise ValueError("skew_join supports 'inner' and 'left', and splits both sides only of an inner join")
    hot = find_hot_keys(big, key, rows_per_task) if hot is None else hot
    spread = _counted if many_equal else _salted
    big_salted = spread(big, key, hot, "__salt")
    small_salted = _copied(small, key, hot, "__salt")
    salts = ["__salt"]
    if split_both:
        hot_small = find_hot_keys(small, key, rows_per_task)
        small_salted = _copied(spread(small, key, hot_small, "__salt_small"), key, hot, "__salt")
        big_salted = _copied(big_salted, key, hot_small, "__salt_small")
        salts.append("__salt_small")
    if tasks:
        big_salted = big_salted.repartition(tasks, key, *salts)
    joined = big_salted.join(with_strategy(small_salted, strategy), [key, *salts], how)
    for salt in salts if many_equal else []:
        joined = joined.withColumn(salt, F.explode(F.array_repeat(F.lit(0), F.col(f"{salt}_rows")))).drop(f"{salt}_rows")
    return joined.drop(*salts)


def _salted(df: DataFrame, key: str, hot: DataFrame, salt: str) -> DataFrame:
    """Rows of hot keys get a salt below the key's fanout, taken from their content."""
    content = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    marked = df.join(F.broadcast(hot), key, "left")
    return marked.withColumn(salt, F.coalesce(F.pmod(content, F.col("fanout")), F.lit(0)).cast("int")).drop("fanout")


def _counted(df: DataFrame, key: str, hot: DataFrame, salt: str) -> DataFrame:
    """Like :func:`_salted`, but the equal rows of a hot key become one row for each salt, with their number in ``<salt>_rows``."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    marked = df.join(F.broadcast(hot), key, "left")
    single = marked.where(F.col("fanout").isNull()).select(*columns, F.lit(0).alias(salt), F.lit(1).alias(f"{salt}_rows"))
    equal = marked.where(F.col("fanout").isNotNull()).groupBy(*columns, "fanout").agg(F.count("*").alias("__n"))
    parts = F.least("__n", "fanout")
    dealt = equal.select(*columns, "fanout", "__n", parts.alias("__parts"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("__part"))
    rows = F.floor((F.col("__n") + F.col("__parts") - 1 - F.col("__part")) / F.col("__parts"))
    place = F.pmod(F.pmod(F.xxhash64(*columns), F.col("fanout")) + F.col("__part"), F.col("fanout"))
    return single.unionByName(dealt.select(*columns, place.cast("int").alias(salt), rows.cast("int").alias(f"{salt}_rows")))


def _copied(df: DataFrame, key: str, hot: DataFrame, salt: str) -> DataFrame:
    """Rows of hot keys are repeated for every salt below the key's fanout."""
    marked = df.join(F.broadcast(hot), key, "left")
    return marked.withColumn(salt, F.explode(F.sequence(F.lit(0), F.coalesce("fanout", F.lit(1)) - 1))).drop("fanout")


def join_broadcast(small_lines: DataFrame, small_key: int, large_lines: DataFrame, large_key: int, line_col: str = "line") -> DataFrame:
    """Enrich large delimited lines from small ones by raw text key at the given positions.

    Returns ``(key, large_rest, small_rest)``.  Spark broadcasts the small side
    while it is within its broadcast threshold and shuffles it beyond that.
    """
    small = keyed_records(small_lines, small_key, line_col, "small_rest")
    large = keyed_records(large_lines, large_key, line_col, "large_rest")
    return skew_join(large, small, "key", many_equal=True).select("key", "large_rest", "small_rest")


def join_repartition(
    left_lines: DataFrame,
    left_key: int,
    right_lines: DataFrame,
    right_key: int,
    line_col: str = "line",
    rows_per_task: int | None = None,
) -> DataFrame:
    """Join two large delimited inputs by raw text key, both sides shuffled on the key.

    Returns ``(key, left_rest, right_rest)``.  Keys holding more rows than a
    task should take on either side are spread as in :func:`skew_join`.
    """
    left = keyed_records(left_lines, left_key, line_col, "left_rest")
    right = keyed_records(right_lines, right_key, line_col, "right_rest")
    joined = skew_join(left, right, "key", "inner", rows_per_task=rows_per_task, strategy="shuffle", split_both=True, many_equal=True)
    return joined.select("key", "left_rest", "right_rest")


def join_limited(
    dim: DataFrame,
    facts: DataFrame,
    on: str,
    order: Sequence[str],
    n: int = 100,
    strategy: str = "auto",
) -> DataFrame:
    """Join the first ``n`` rows of ``dim`` in ``order`` to ``facts`` with the requested strategy.

    The taken side has at most ``n`` rows, so broadcasting it is always
    safe; 'shuffle' forces a sort-merge join with hot keys spread, and 'auto'
    lets Spark choose.  Every strategy returns the same rows.
    """
    taken = dim.orderBy(*order).limit(n)
    if strategy == "shuffle":
        return skew_join(facts, taken, on, strategy=strategy)
    return with_strategy(taken, strategy).join(facts, on, "inner")


def union_tagged(left: DataFrame, right: DataFrame, tag_col: str = "source", tags: tuple[str, str] = ("left", "right")) -> DataFrame:
    """Stack two tables with the same columns, marking each row's origin and keeping duplicates."""
    return left.withColumn(tag_col, F.lit(tags[0])).unionByName(right.withColumn(tag_col, F.lit(tags[1])))


def join_implicit(left: DataFrame, right: DataFrame, condition) -> DataFrame:
    """Join written as a condition (SQL ``FROM a, b WHERE a.k = b.k``); Spark turns the equality into an equi-join."""
    return left.join(right, condition, "inner")


def join_composite_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on several key columns at once, e.g. (genre, user_id)."""
    return left.join(right, list(keys), "inner")


def join_aggregated(dim: DataFrame, facts: DataFrame, on: str, aggregates: Sequence) -> DataFrame:
    """Join a de-duplicated dimension to facts reduced per key first, so the join sees one fact row per key."""
    return dim.distinct().join(facts.groupBy(on).agg(*aggregates), on, "inner")


def join_three_way(movie_genres: DataFrame, ratings: DataFrame, movies: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Each rating with every genre and every catalogue row of its movie (title and popularity).

    Both joins are keyed on ``movie_id``; movies holding more ratings than a
    task should take are salted in each of them.
    """
    hot = find_hot_keys(ratings.select("movie_id"), "movie_id", rows_per_task)
    with_genre = skew_join(ratings, movie_genres.select("movie_id", "genre"), "movie_id", hot=hot)
    return skew_join(with_genre, movies.select("movie_id", "title", "popularity"), "movie_id", hot=hot)
