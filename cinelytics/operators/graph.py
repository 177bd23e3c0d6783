"""Connected components of any graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.operators.materialize import materialize


def _star(links: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node itself, to the smallest of them."""
    smallest = neighbours.groupBy("node").agg(F.min("other").alias("low"))
    smallest = smallest.select("node", F.least("node", "low").alias("low"))
    linked = links.join(smallest, "node").select(F.col("other").alias("node"), F.col("low").alias("other"))
    itself = smallest.select("node", F.col("low").alias("other"))
    return linked.unionByName(itself).where(F.col("node") > F.col("other")).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node with an edge to another; the component is its smallest node.

    Alternates two contractions until the links no longer change: first each
    node's larger neighbours are linked to its smallest neighbour, then its
    smaller ones.  A chain of n nodes needs about log n rounds rather than n.
    The links never outnumber the edges and nodes together, and a node with
    many edges is reduced to a minimum before it is joined back.
    """
    pairs = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    links = materialize(pairs.where(F.col("node") != F.col("other")).distinct())
    state = None
    while state != (state := _state(links)):
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        links = materialize(_star(both.where(F.col("other") > F.col("node")), both))
        links = materialize(_star(links, links))
    roots = links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return links.select("node", F.col("other").alias("component")).unionByName(roots)
