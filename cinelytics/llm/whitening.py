"""Whitened embeddings: the leading principal components, each scaled to unit variance.

The components come from a subspace that is multiplied by the covariance again and
again.  A product is one pass over the centred vectors, XᵀXQ, so neither the
covariance nor the vectors are ever in one place.  Between passes a Chebyshev
polynomial combines the products so that everything below the smallest variance
in the subspace is damped and what lies above grows fast.  Rayleigh-Ritz then
finds the components within the subspace, and what a product adds to them beside
their own direction tells how exact they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.vectors import packed_vectors, unpacked

# Products combined by one polynomial.
DEGREE = 10
# The subspace has so many dimensions for each component asked for.
SPARE = 4
# Largest error of a component that counts as exact, relative to the largest variance.
EXACT = 1e-13
WHITENED = "component int, n long, deviation long, whitened double, explained double, identity_error double"


class Covariance:
    """The covariance of ``n`` packed vectors of one length as an operator: ``times(basis)`` is one pass over them."""

    def __init__(self, blocks: DataFrame, n: int, sums: np.ndarray):
        self.blocks, self.n, self.sums = blocks, n, sums

    def times(self, basis: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The covariance times ``basis``, and the variance of each dimension."""
        n, sums, width = self.n, self.sums, basis.shape[1]

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((len(sums), width + 1))
            for _, block in unpacked(batches):
                x = (n * block - sums) / n
                total[:, :-1] += x.T @ (x @ basis)
                total[:, -1] += (x * x).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), *map(pa.array, total.T / n)], ["dimension", *names])

        names = [f"c{i}" for i in range(width + 1)]
        parts = self.blocks.mapInArrow(multiply, ", ".join(["dimension long", *(f"{c} double" for c in names)]))
        # One row for each dimension comes back, however many vectors there are.
        rows = parts.groupBy("dimension").agg(*[F.sum(c).alias(c) for c in names]).collect()
        product = np.array([r[1:] for r in sorted(rows)])
        return product[:, :-1], product[:, -1]


def _filtered(covariance: Covariance, basis: np.ndarray, product: np.ndarray, largest: float, bound: float) -> np.ndarray:
    """A Chebyshev polynomial of the covariance times ``basis``: at most 1 in size from 0 to ``bound``, growing fast beyond.

    ``product`` is the covariance times ``basis``.  Values are kept relative to
    the polynomial's at ``largest``, so that they don't overflow.
    """
    half = bound / 2
    first = half / (largest - half)
    ratio, before, now = first, basis, (product - half * basis) * first / half
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - ratio)
        product, _ = covariance.times(now)
        before, now = now, 2 * following / half * (product - half * now) - ratio * following * before
        ratio = following
    return now


def leading_components(covariance: Covariance, components: int) -> tuple[np.ndarray, np.ndarray, float]:
    """``(variances, unit vectors as columns, total variance)`` of the leading components, largest variance first.

    Runs until a product changes no component but in length.  A subspace that
    stops improving, as when many variances are equal, is widened; at full width
    its components are exact.  Components without variance are left out.
    """
    dimensions = len(covariance.sums)
    random = np.random.default_rng(0)
    basis = random.standard_normal((dimensions, min(dimensions, SPARE * components)))
    basis, _ = np.linalg.qr(covariance.times(basis)[0])
    last_error = np.inf
    while True:
        product, variances = covariance.times(basis)
        within = basis.T @ product
        values, turn = np.linalg.eigh((within + within.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, product = basis @ turn, product @ turn
        wanted = int((values[:components] > EXACT * dimensions * values[0]).sum())
        error = np.linalg.norm((product - values * basis)[:, :wanted], axis=0).max(initial=0) / max(values[0], 1e-300)
        width = basis.shape[1]
        if error <= EXACT or width == dimensions:
            return values[:wanted], basis[:, :wanted], float(variances.sum())
        if error > last_error / 2:
            basis = np.hstack([basis, random.standard_normal((dimensions, min(width, dimensions - width)))])
            last_error = np.inf
        else:
            basis = _filtered(covariance, basis, product, values[0], max(values[-1], values[0] / 100))
            last_error = error
        basis, _ = np.linalg.qr(basis)


def whiten(vectors: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 1024, shift: int = 100_000) -> DataFrame:
    """``(vec_id, component, n, deviation, whitened, explained, identity_error)`` for each usable vector and component.

    Entries are taken as whole numbers, ``floor(scale * c) + shift``, so sums over
    ``n`` vectors are exact.  ``deviation`` is the squared distance of n times the
    vector from the sum of all, null where it needs more than 64 bits.
    ``whitened`` has mean 0 and variance 1 over all vectors; ``explained`` is the
    component's share of the total variance, and ``identity_error`` the largest
    difference between the whitened covariance and the identity.

    Vectors that are null or empty, or hold a null or an entry that is not finite,
    have no rows, and neither have those of another length than most (the longest
    where several are equally frequent).  Repeated rows count and come back as
    often as they occur.  Without variance, as with a single vector, there are no
    components and no rows.
    """
    packed = packed_vectors(vectors, id_col, vector_col, scale, shift)
    lengths = packed.groupBy("length").agg(F.sum("n").alias("n"))
    length, n = lengths.orderBy(F.desc("n"), F.desc("length")).first() or (0, 0)
    schema = f"vec_id {vectors.schema[id_col].dataType.simpleString()}, {WHITENED}"
    if not n:
        return vectors.sparkSession.createDataFrame([], schema)
    of_length = packed.where(F.col("length") == length)
    sums = of_length.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect()
    blocks, sums = of_length.select("ids", "block"), np.array([s for _, s in sorted(sums)], np.int64)
    covariance = Covariance(blocks, n, sums)
    variances, directions, total = leading_components(covariance, components)
    found = len(variances)
    if not found:
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = directions / np.sqrt(variances)
    error = float(np.abs(scaled.T @ covariance.times(scaled)[0] - np.eye(found)).max())
    explained = variances / total

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in unpacked(batches):
            centred, rows = n * block - sums, len(block)
            fits = (centred.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            deviation = (np.where(fits[:, None], centred, 0) ** 2).sum(axis=1)
            once = np.repeat(np.arange(rows), found)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(once)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), rows)), pa.array(np.full(rows * found, n)),
                    pa.array(deviation[once], mask=~fits[once]), pa.array((centred / n @ scaled).ravel()), pa.array(np.tile(explained, rows)), pa.array(np.full(rows * found, error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return blocks.mapInArrow(project, schema)
