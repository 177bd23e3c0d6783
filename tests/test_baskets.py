import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from cinelytics import jobs
from cinelytics.plans import baskets

SCHEMA = "l_orderkey long, l_partkey long"


def closed_sets(lines):
    """All sets of two or more parts that some orders share, from intersecting every set with every order."""
    orders, containing = defaultdict(set), defaultdict(set)
    for order, part in lines:
        if part is not None:
            orders[order].add(part)
            containing[part].add(order)
    shared, new = set(), {frozenset(parts & orders[other]) for order, parts in orders.items() for p in parts for other in containing[p] if other != order}
    while new := {s for s in new if len(s) > 1} - shared:
        shared |= new
        new = {s & orders[o] for s in new for p in s for o in containing[p]}
    return {tuple(sorted(s)): len(set.intersection(*(containing[p] for p in s))) for s in shared}


def found(df):
    rows = df.collect()
    sets = {tuple(r["parts"]): r["n_orders"] for r in rows}
    assert len(sets) == len(rows)
    return sets


@pytest.mark.parametrize("extra", [[], [99]])
def test_sets_of_any_size_by_brute_force(spark, extra):
    random.seed(2)
    # Small made-up orders of few parts share many sets; one part is in a third of them, and in the second case one in all.
    lines = [(o, p) for o in range(60) for p in random.sample(range(9), random.randrange(1, 7)) + [50] * (o % 3 == 0) + extra]
    lines += [(100, p) for p in [*range(20, 33), *extra]] * 2 + [(101, p) for p in [*range(20, 33), *extra]] + [(102, None), (0, None)]
    assert found(baskets.parts_bought_together(spark.createDataFrame(lines, SCHEMA).repartition(3))) == closed_sets(lines)


def test_only_recurring_pairs_are_followed(spark):
    orders = spark.createDataFrame([([1, 2, 3], 1, 1), ([2, 3, 4, 5], 2, 1), ([6, 7], 3, 2), ([1, 4, 8], 5, 1)], "basket array<long>, first_order long, times long")
    assert sorted(map(tuple, baskets._recurring(orders, 2).collect())) == [([2, 3], 1), ([2, 3], 1), ([6, 7], 2)]


def test_few_orders(spark):
    lines = [(1, 5), (1, 6), (2, 5), (2, 6), (2, 7)]
    assert found(baskets.parts_bought_together(spark.createDataFrame(lines, SCHEMA))) == {(5, 6): 2}
    assert found(baskets.parts_bought_together(spark.createDataFrame(lines[:2], SCHEMA))) == {}
    assert found(baskets.parts_bought_together(spark.createDataFrame([], SCHEMA))) == {}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_orders_by_brute_force(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    table = pq.read_table(f"{path}/lineitem.parquet", columns=["l_orderkey", "l_partkey"])
    lines = list(zip(*(c.to_pylist() for c in table.columns)))
    assert found(jobs.parts_bought_together(spark, path)) == closed_sets(lines)
