"""The most similar vectors of each vector, by an index of coarse cells.

Vectors are dealt out to cells, each around a vector of the table, so that crowded
regions have more cells.  A search looks into the cells nearest to it only.  How
many it needs depends on the data: a sample of vectors is compared with all others,
and the fewest cells are taken that hold enough of their true neighbours.  The more
the vectors fall into groups, the fewer that is.

Equal vectors are one entry of the index, so thousands of copies are not compared
with each other.  Cells are cut into pieces of a fixed size, and only pieces meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.operators.aggregates import top_k
from cinelytics.operators.joins import skew_join
from cinelytics.operators.materialize import written_table

ROWS_IN_CELL = 4_096
MOST_CELLS = 16_384
SAMPLE = 256
# Share of the sample's true neighbours that the cells looked into must hold.
ENOUGH = 0.95



def usable_vectors(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(vec_id, length, key, vector)`` of vectors that have a direction: all entries finite, one at least not 0.

    Equal vectors have the same ``key``, two hashes of the vector in one.
    """
    rows = embeddings.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")).where("vec_id is not null").distinct()
    finite = F.forall("vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = rows.where((F.size("vector") > 0) & finite & F.exists("vector", lambda c: c != 0))
    key = F.concat(F.hex(F.xxhash64("vector")), F.hex(F.hash("vector")))
    return rows.select("vec_id", F.size("vector").alias("length"), key.alias("key"), "vector")


def _matrix(block: pa.BinaryScalar, length: int) -> np.ndarray:
    return np.frombuffer(block.as_buffer()).reshape(-1, length)


def _best(similarities: np.ndarray, k: int) -> np.ndarray:
    """For each row the places of its ``k`` largest values."""
    return np.argpartition(-similarities, min(k, similarities.shape[1] - 1), axis=1)[:, :k]


def _pieces(entries: DataFrame, centres: np.ndarray, cells: int) -> DataFrame:
    """``(cell, keys, vectors, reach, near)``: the unit vectors of each nearest cell, in pieces of bounded size.

    A vector looks into its ``cells`` nearest cells.  ``reach`` has its similarity to
    the centre of the last of them, and ``near`` the cells that any vector of the piece looks into.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = np.array(batch.column(1).flatten()).reshape(len(batch), -1)
            # Scaled first, so that squares of very large or small entries are numbers.
            vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            unit = pa.array(list(vectors), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([pa.array((vectors @ centres.T).argmax(axis=1), pa.int32()), batch.column(0), unit], ["cell", "key", "vector"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, keys, vectors = None, [], []

        def piece() -> pa.RecordBatch:
            whole = np.array(vectors)
            to_centres = whole @ centres.T
            reach = np.partition(to_centres, -cells, axis=1)[:, -cells]
            near = np.flatnonzero((to_centres >= reach[:, None]).any(axis=0))
            columns = {"vectors": whole.tobytes(), "reach": reach.tobytes()}
            return pa.RecordBatch.from_pydict({"cell": pa.array([cell], pa.int32()), "keys": [list(keys)]} | {n: pa.array([v], pa.binary()) for n, v in columns.items()} | {"near": pa.array([near], pa.list_(pa.int32()))})

        for batch in batches:
            rows = np.array(batch.column(2).flatten()).reshape(len(batch), -1)
            for own, key, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), rows):
                if keys and (own != cell or len(keys) == ROWS_IN_CELL):
                    yield piece()
                    keys, vectors = [], []
                cell = own
                keys.append(key)
                vectors.append(vector)
        if keys:
            yield piece()

    dealt = entries.select("key", "vector").mapInArrow(deal, "cell int, key string, vector array<double>")
    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(pack, "cell int, keys array<string>, vectors binary, reach binary, near array<int>")


def _compared(wanted: DataFrame, cells: DataFrame, centres: np.ndarray, k: int) -> DataFrame:
    """``(key, near)``: for each vector of ``wanted`` the best of the ``cells`` it looks into, as ``(-similarity, key)``, itself left out.

    Both sides are tables of pieces.  Each task reads some pieces of either and keeps
    only the best that it has found for a vector, so no vector is sent to its cells.
    """
    length = centres.shape[1]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # For each piece of wanted vectors its keys and their best so far: similarities, keys and cells.
        found: dict[str, tuple[np.ndarray, ...]] = {}
        for batch in batches:
            for wanted_keys, wanted_vectors, reach, cell, keys, vectors in zip(*batch.columns):
                first = wanted_keys[0].as_py()
                if first not in found:
                    mine = np.array(wanted_keys.as_py(), "S")
                    found[first] = mine, np.full((len(mine), k), -np.inf), np.zeros((len(mine), k), "S32"), np.zeros((len(mine), k), np.int32)
                mine, best, best_keys, best_cells = found[first]
                unit, names = _matrix(wanted_vectors, length), np.array(keys.as_py(), "S")
                looks = np.flatnonzero(unit @ centres[cell.as_py()] >= np.frombuffer(reach.as_buffer()) - 1e-12)
                similarities = unit[looks] @ _matrix(vectors, length).T
                _, at, same = np.intersect1d(mine[looks], names, assume_unique=True, return_indices=True)
                similarities[at, same] = -np.inf
                # Most vectors of a later piece are no better than what is known.
                better = np.flatnonzero((similarities > best[looks].min(axis=1, keepdims=True)).any(axis=1))
                if not len(better):
                    continue
                rows, places = looks[better], _best(similarities[better], k)
                values = np.hstack([best[rows], np.take_along_axis(similarities[better], places, axis=1)])
                kept = _best(values, k)
                best[rows] = np.take_along_axis(values, kept, axis=1)
                best_keys[rows] = np.take_along_axis(np.hstack([best_keys[rows], names[places]]), kept, axis=1)
                best_cells[rows] = np.take_along_axis(np.hstack([best_cells[rows], np.full(places.shape, cell.as_py(), np.int32)]), kept, axis=1)
        for mine, *bests in found.values():
            near = [[{"order": -v, "key": n.decode(), "cell": c} for v, n, c in zip(*row) if v > -np.inf] for row in zip(*(b.tolist() for b in bests))]
            yield pa.RecordBatch.from_arrays([pa.array([m.decode() for m in mine.tolist()], pa.string()), pa.array(near, near_type)], ["key", "near"])

    near_type = pa.list_(pa.struct([("order", pa.float64()), ("key", pa.string()), ("cell", pa.int32())]))
    wanted = wanted.select(F.col("keys").alias("wanted_keys"), F.col("vectors").alias("wanted"), "reach", "near")
    pairs = wanted.join(cells.select("cell", "keys", "vectors"), F.array_contains("near", F.col("cell")))
    met = pairs.select("wanted_keys", "wanted", "reach", "cell", "keys", "vectors")
    best = met.mapInArrow(compare, "key string, near array<struct<order: double, key: string, cell: int>>")
    # A vector has k of each task that it was compared in at most.
    return best.groupBy("key").agg(F.slice(F.array_sort(F.flatten(F.collect_list("near"))), 1, k).alias("near"))


def write_vector_index(entries: DataFrame, length: int, path: str, k: int = 10) -> None:
    """Write an index of distinct vectors ``(key, vector)`` of one ``length`` to the new folder ``path``.

    Its table ``cells`` holds the vectors, its one row ``about`` the ``centres`` of
    the cells, how many ``cells`` a search looks into, and the ``recall`` that this
    gives: the share of a sample's ``k`` nearest vectors that lie in them.
    """
    spark = entries.sparkSession
    wanted_cells = min(MOST_CELLS, -(-entries.count() // ROWS_IN_CELL))
    # Keys are hashes, so their order is random.
    centres = np.array([r["vector"] for r in entries.orderBy("key").limit(wanted_cells).collect()])
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    _pieces(entries, centres, 1).select("cell", "keys", "vectors").write.partitionBy("cell").parquet(f"{path}/cells")
    sample = entries.orderBy(F.reverse("key")).limit(SAMPLE)
    # The sample has a fixed size and is compared with every piece.
    wanted = F.broadcast(_pieces(sample, centres, len(centres)))
    true = _compared(wanted, _cells(spark, path), centres, k).join(F.broadcast(sample), "key").collect()
    vectors = np.array([r["vector"] for r in true]).reshape(-1, length)
    order = np.argsort(np.argsort(-(vectors @ centres.T), axis=1), axis=1)
    depth = np.sort([order[i, near["cell"]] for i, r in enumerate(true) for near in r["near"]] or [0])
    cells = int(depth[min(len(depth) - 1, int(ENOUGH * len(depth)))]) + 1
    about = [(centres.tobytes(), cells, float((depth < cells).mean()))]
    spark.createDataFrame(about, "centres binary, cells int, recall double").coalesce(1).write.parquet(f"{path}/about")


def _cells(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("keys array<string>, vectors binary, cell int").parquet(f"{path}/cells")


def search_vector_index(entries: DataFrame, length: int, path: str, k: int = 10) -> DataFrame:
    """``(key, near)``: the ``k`` nearest other vectors that the index under ``path`` finds for each of ``entries``."""
    spark = entries.sparkSession
    about = spark.read.parquet(f"{path}/about").first()
    centres = np.frombuffer(about["centres"]).reshape(-1, length)
    # Written first, since every task that compares reads its pieces anew.
    wanted = written_table(_pieces(entries, centres, about["cells"]), "wanted-vectors")
    return _compared(wanted, _cells(spark, path), centres, k)


def nearest_embeddings(embeddings: DataFrame, folder: str, k: int = 10) -> DataFrame:
    """``(vec_id, rank, neighbour_id, similarity)``: the ``k`` most similar other vectors of each.

    Similarity is the cosine, exact for each pair; a few nearer vectors may be
    missed.  Only vectors of the same length are compared, each length with an index
    of its own below ``folder``.  Vectors without a direction have no rows.
    """
    members = written_table(usable_vectors(embeddings), "usable-vectors")
    lengths = sorted(r["length"] for r in members.select("length").distinct().collect())
    found = members.select("vec_id", F.lit(0).alias("rank"), F.col("vec_id").alias("neighbour_id"), F.lit(0.0).alias("similarity")).limit(0)
    for length in lengths:
        of_length = members.where(F.col("length") == length)
        # One identifier more than asked for, since a vector is no neighbour of itself.
        firsts = top_k(of_length.select("key", "vec_id"), "key", [F.col("vec_id").asc()], k + 1).groupBy("key").agg(F.collect_list("vec_id").alias("ids"))
        entries = written_table(of_length.groupBy("key").agg(F.first("vector").alias("vector")), "distinct-vectors")
        write_vector_index(entries, length, f"{folder}/length-{length}", k)
        near = search_vector_index(entries, length, f"{folder}/length-{length}", k)
        others = near.select("key", F.explode("near").alias("n")).select("key", F.col("n.order").alias("order"), F.col("n.key").alias("other"))
        copies = entries.select("key", F.lit(-1.0).alias("order"), F.col("key").alias("other"))
        candidates = others.unionByName(copies).join(firsts.withColumnRenamed("key", "other"), "other").select("key", F.explode("ids").alias("id"), "order")
        best = candidates.groupBy("key").agg(F.slice(F.array_sort(F.collect_list(F.struct("order", "id"))), 1, k + 1).alias("best"))
        own = skew_join(of_length.select("key", "vec_id"), best, "key")
        kept = F.slice(F.filter("best", lambda b: b["id"] != F.col("vec_id")), 1, k)
        rows = own.select("vec_id", F.posexplode(kept).alias("at", "b"))
        found = found.unionByName(rows.select("vec_id", (F.col("at") + 1).alias("rank"), F.col("b.id").alias("neighbour_id"), (-F.col("b.order")).alias("similarity")))
    return found
