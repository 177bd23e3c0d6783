"""Parts that are bought together: every set of parts that recurs in several orders.

Of sets that occur in the same orders only the largest is worth a row: the parts
that all those orders share.  Such closed sets form a tree in which each one is
reached once.  A set grows by a part that comes after the last one added; all
parts that the remaining orders share join it at once; and if one of them comes
before the added part, the same set is found on another branch, so this one ends.

The branches of one level grow together, as one table of orders and the sets they
contain.  A part in very many orders is counted in many tasks, and no pairs of
orders are ever formed.  Orders of the same parts are one row with their number, and
a part that no other order has together with any part of its order is left out first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.operators.joins import hot_among, skew_join
from cinelytics.operators.materialize import written_table

FIRST = -(1 << 63)


def _recurring(orders: DataFrame, least_orders: int) -> DataFrame:
    """``(basket, times)`` of ``orders``, with the parts that make a pair found in ``least_orders`` orders or more.

    All sets of two or more parts that so many orders contain are still in all of these orders.
    """
    firsts = orders.select("first_order", "times", "basket", F.posexplode("basket").alias("at", "part"))
    others = F.slice("basket", F.col("at") + 2, F.size("basket"))
    pairs = firsts.select("first_order", "times", "part", F.explode(others).alias("other"))
    often = pairs.groupBy("part", "other").agg(F.sum("times").alias("n"), F.count("*").alias("rows")).where(F.col("n") >= least_orders)
    often = written_table(often.select(F.struct("part", "other").alias("pair"), "rows"), "recurring-pairs")
    pairs = pairs.select("first_order", "times", F.struct("part", "other").alias("pair"))
    met = skew_join(pairs, often.select("pair"), "pair", hot=hot_among(often, "pair", "rows"))
    parts = met.select("first_order", "times", F.explode(F.array("pair.part", "pair.other")).alias("part"))
    return parts.groupBy("first_order", "times").agg(F.array_sort(F.collect_set("part")).alias("basket")).select("basket", "times")


def parts_bought_together(lines: DataFrame, least_orders: int = 2) -> DataFrame:
    """``(parts, n_orders)`` for each set of two or more parts that ``least_orders`` orders or more contain.

    A set has a row only if no other part is in all of its orders.  Null parts and
    repeated lines don't count.  The search goes on until no set grows further,
    which takes as many levels as the largest set has parts at most.
    """
    bought = lines.where(F.col("l_partkey").isNotNull()).select("l_orderkey", "l_partkey").distinct()
    # An order's parts are few, however many orders there are.
    orders = bought.groupBy("l_orderkey").agg(F.array_sort(F.collect_list("l_partkey")).alias("basket"))
    orders = orders.groupBy("basket").agg(F.min("l_orderkey").alias("first_order"), F.count("*").alias("times"))
    orders = written_table(_recurring(written_table(orders, "baskets"), least_orders), "recurring-baskets")
    n_orders = F.sum("times").alias("n_orders")
    total = orders.agg(n_orders).first()[0] or 0
    everywhere = orders.select("times", F.explode("basket").alias("part")).groupBy("part").agg(n_orders).where(F.col("n_orders") == total)
    # Parts of every order, no more than the smallest order has.
    shared = sorted(r["part"] for r in everywhere.collect())
    level = orders.select(F.lit(shared).cast("array<long>").alias("parts"), F.lit(FIRST).alias("last"), "basket", "times")
    found = [level.limit(1).select("parts", F.lit(total).alias("n_orders")).where(F.lit(total >= least_orders))]
    while True:
        new = F.filter("basket", lambda part: (part > F.col("last")) & ~F.array_contains("parts", part))
        grown = level.select("parts", "basket", "times", F.explode(new).alias("added")).withColumn("branch", F.struct("parts", "added"))
        counts = grown.groupBy("branch").agg(n_orders).where(F.col("n_orders") >= least_orders)
        each = grown.select("branch", "times", F.explode("basket").alias("part")).groupBy("branch", "part").agg(n_orders)
        # What as many orders contain as there are is in all of them.
        closed = each.join(counts, ["branch", "n_orders"]).groupBy("branch", "n_orders").agg(F.array_sort(F.collect_list("part")).alias("closed"))
        elsewhere = F.exists("closed", lambda part: (part < F.col("branch.added")) & ~F.array_contains("branch.parts", part))
        closed = written_table(closed.where(~elsewhere), "closed-part-sets")
        if closed.isEmpty():
            break
        found.append(closed.select(F.col("closed").alias("parts"), "n_orders"))
        following = skew_join(grown.select("branch", "basket", "times"), closed.select("branch", "closed"), "branch")
        level = written_table(following.select(F.col("closed").alias("parts"), F.col("branch.added").alias("last"), "basket", "times"), "growing-part-sets")
    return reduce(DataFrame.unionByName, found).where(F.size("parts") > 1)
