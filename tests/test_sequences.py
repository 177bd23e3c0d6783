import random

from pyspark.sql import functions as F

from cinelytics.operators import sequences

SCHEMA = "k long, t long, v long"


def rows_with_a_busy_key():
    """One key has a third of the rows, over many instants of which some recur."""
    random.seed(4)
    return [(random.choice([7, random.randrange(40), random.randrange(40)]), random.randrange(700), i) for i in range(3_000)]


def test_values_before_by_brute_force(spark):
    rows = rows_with_a_busy_key()
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = sequences.with_values_before(df, "k", F.col("t"), {"total": F.col("v"), "even": F.when(F.col("v") % 2 == 0, F.col("v"))}, F.max).collect()
    for k, t, v, total, even in got:
        earlier = [x for a, b, x in rows if a == k and b < t]
        assert (total, even) == (max(earlier, default=None), max((x for x in earlier if x % 2 == 0), default=None))
    assert sorted(r[:3] for r in map(tuple, got)) == sorted(rows)


def test_next_value_by_brute_force(spark):
    rows = rows_with_a_busy_key()
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {tuple(r)[:3]: r["after"] for r in sequences.with_next_value(df, "k", ["t", "v"], "v", "after").collect()}
    in_order = sorted(rows)
    want = {a: b[2] if b and a[0] == b[0] else None for a, b in zip(in_order, [*in_order[1:], None])}
    assert got == want


def test_a_busy_key_fills_several_slices(spark):
    placed = sequences._in_slices(spark.createDataFrame(rows_with_a_busy_key(), SCHEMA), "k", ["t"])
    sizes = [r["count"] for r in placed.where("k = 7").groupBy("__slice").count().collect()]
    assert len(sizes) > 2 and max(sizes) < 1_000
    assert placed.groupBy("k", "t").agg(F.count_distinct("__slice").alias("n")).where("n > 1").count() == 0
