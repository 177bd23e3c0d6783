"""Clusters of vectors around centroids, with most distances ruled out by Ptolemy's inequality.

For any four points, the product of the diagonals is at most the sum of the
products of opposite sides.  With two fixed pivots p and q, the distance from a
vector v to a centroid c is therefore at least
``|d(v,p) d(c,q) - d(v,q) d(c,p)| / d(p,q)``.  The vectors' distances to the pivots
are computed once and kept, so each round needs only those of the few centroids.
Centroids whose bound is above the distance to a nearer one are ruled out, and the
others are compared exactly, in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.vectors import packed_vectors, unpacked
from cinelytics.operators.materialize import written_table

PIVOT_PAIRS = 6
# Bounds are lowered by this part, far more than rounding can add to them.
ROUNDING = 1e-9


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    return ((vectors - point) ** 2).sum(axis=1)


def pivot_pairs(points: np.ndarray) -> list[tuple[int, int]]:
    """The places of the pairs of ``points`` that lie farthest apart; pairs of equal points are of no use."""
    apart = {(a, b): int(squared_distances(points[a : a + 1], points[b])[0]) for a, b in combinations(range(len(points)), 2)}
    return sorted((p for p in apart if apart[p]), key=lambda p: (-apart[p], p))[:PIVOT_PAIRS]


def lower_bounds(to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray, pairs: list[tuple[int, int]]) -> np.ndarray:
    """For each vector and centroid, a squared distance that theirs is not below."""
    of_centroids = np.sqrt([squared_distances(pivots, c) for c in centroids])
    bounds = np.zeros((len(to_pivots), len(centroids)))
    for p, q in pairs:
        apart = np.sqrt(float(squared_distances(pivots[p : p + 1], pivots[q])[0]))
        first, second = np.outer(to_pivots[:, p], of_centroids[:, q]), np.outer(to_pivots[:, q], of_centroids[:, p])
        # Rounding errors grow with the products, not with their difference.
        np.maximum(bounds, (np.abs(first - second) - ROUNDING * (first + second)) / apart, out=bounds)
    return bounds**2 * (1 - ROUNDING)


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray, pairs: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, int]:
    """For each vector its nearest centroid (the first of equally near ones) and squared distance, and how many distances it took."""
    bounds = lower_bounds(to_pivots, centroids, pivots, pairs)
    guess = bounds.argmin(axis=1)
    distance, cluster = squared_distances(vectors, centroids[guess]), guess.copy()
    compared = len(vectors)
    for number, centroid in enumerate(centroids):
        open_ = np.flatnonzero((bounds[:, number] <= distance) & (guess != number))
        compared += len(open_)
        found = squared_distances(vectors[open_], centroid)
        better = (found < distance[open_]) | (found == distance[open_]) & (number < cluster[open_])
        distance[open_[better]], cluster[open_[better]] = found[better], number
    return cluster, distance, compared


def _with_pivot_distances(packed: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``(ids, block, to_pivots)``: each block with its vectors' distances to the pivots."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = [np.sqrt([squared_distances(block, p) for p in pivots]).T.tobytes() for _, block in unpacked([batch])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(distances, pa.binary())], ["ids", "block", "to_pivots"])

    ids = packed.schema["ids"].dataType.simpleString()
    return written_table(packed.select("ids", "block").mapInArrow(measure, f"ids {ids}, block binary, to_pivots binary"), "pivot-distances")


def _assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray, pivots: np.ndarray, pairs: list[tuple[int, int]]) -> Iterator[tuple]:
    """Identifiers, vectors, clusters and squared distances of each block."""
    for batch in batches:
        for (ids, block), known in zip(unpacked([batch]), batch.column("to_pivots")):
            to_pivots = np.frombuffer(known.as_buffer()).reshape(len(block), len(pivots))
            yield ids, block, *nearest(block, to_pivots, centroids, pivots, pairs)[:2]


def _moved(blocks: DataFrame, centroids: np.ndarray, pivots: np.ndarray, pairs: list[tuple[int, int]]) -> np.ndarray:
    """Centroids at the floored mean of their vectors; one without vectors stays."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(centroids), np.int64), np.zeros_like(centroids)
        for _, block, cluster, _ in _assigned(batches, centroids, pivots, pairs):
            counts += np.bincount(cluster, minlength=len(centroids))
            for number in np.unique(cluster):
                sums[number] += block[cluster == number].sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(centroids))), pa.array(counts), pa.array(sums.tolist())], ["cluster", "n", "sums"])

    parts = blocks.mapInArrow(add, "cluster long, n long, sums array<long>").where(F.col("n") > 0)
    # As many numbers come back as the centroids have, however many vectors there are.
    totals = parts.select("cluster", "n", F.posexplode("sums")).groupBy("cluster", "pos").agg(F.sum("n").alias("n"), F.sum("col").alias("total"))
    moved = centroids.copy()
    for cluster, place, n, total in totals.collect():
        moved[cluster, place] = total // n
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, length: int = 64, seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024
) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` for each usable vector.

    Entries are taken as whole numbers, ``floor(scale * c)``.  The first centroids
    are the vectors whose identifiers have the smallest digests of
    ``<seed>:<identifier>``.  In each round every vector goes to the nearest
    centroid, the one with the smaller number if several are equally near, and
    every centroid to the floored mean of its vectors.  ``distance`` is squared,
    the inertias are its sums over the cluster and over all vectors, and the
    digest is of the final centroid's numbers, joined by commas.

    Vectors that are null, of another length, or hold a null or an entry that is
    not finite have no rows.  Repeated rows count and come back as often as they
    occur, and may each become a centroid, of which the first gets their vectors.
    With fewer vectors than clusters, each is a first centroid; null identifiers
    come last.
    """
    spark = vectors.sparkSession
    packed = packed_vectors(vectors.where(F.size(vector_col) == length), id_col, vector_col, scale)
    schema = f"vec_id {vectors.schema[id_col].dataType.simpleString()}, cluster int, distance long"
    placed = packed.select("block", F.posexplode("ids").alias("row", "vec_id"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    vector = F.substring("block", F.col("row") * (8 * length) + 1, 8 * length)
    first = placed.select(digest.alias("digest"), vector.alias("vector")).orderBy(F.asc_nulls_last("digest"), "vector").limit(clusters).collect()
    if not first:
        return spark.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.array([np.frombuffer(r["vector"], "<i8") for r in first])
    pivots, pairs = centroids, pivot_pairs(centroids)
    blocks = _with_pivot_distances(packed, pivots)
    for _ in range(rounds):
        centroids = _moved(blocks, centroids, pivots, pairs)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in _assigned(batches, centroids, pivots, pairs):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = written_table(blocks.mapInArrow(assign, schema), "assigned-vectors")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    found = [(number, total, sum(inertia.values()), digests[number]) for number, total in inertia.items()]
    # One row for each centroid.
    about = spark.createDataFrame(found, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
