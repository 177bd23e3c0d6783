"""Vectors as whole numbers in blocks, for jobs that pass over all of them many times.

Such a job reads its input once.  Each later pass reads blocks of integers, which
need no check or conversion and are multiplied by numpy as they lie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.operators.materialize import written_table

ROWS_IN_BLOCK = 4_096
# Differences of smaller numbers can be squared and added up in 64 bits.
LARGEST = 1 << 26


def packed_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int, shift: int = 0) -> DataFrame:
    """``(length, n, ids, sums, block)``: blocks of vectors of one length, each entry c as ``floor(scale * c) + shift``.

    Vectors that are null or empty, or hold a null or an entry that is not
    finite, are left out.  An entry of ``LARGEST`` or more after scaling fails
    the job, since later sums could not be exact.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lists = batch.columns
            lengths = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            entries = lists.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
            starts = np.cumsum(lengths) - lengths
            for length in np.unique(lengths[lengths > 0]).tolist():
                rows = np.flatnonzero(lengths == length)
                values = entries[starts[rows, None] + np.arange(length)]
                usable = np.isfinite(values).all(axis=1)
                scaled = np.floor(scale * values[usable])
                if (np.abs(scaled) >= LARGEST).any():
                    raise OverflowError(f"an entry times {scale} reaches {LARGEST}")
                whole, rows = scaled.astype("<i8") + shift, rows[usable]
                for at in range(0, len(rows), ROWS_IN_BLOCK):
                    part = whole[at : at + ROWS_IN_BLOCK]
                    yield pa.RecordBatch.from_pylist(
                        [{"length": length, "n": len(part), "ids": ids.take(pa.array(rows[at : at + ROWS_IN_BLOCK])).to_pylist(), "sums": part.sum(axis=0).tolist(), "block": part.tobytes()}],
                        schema=pa.schema([("length", pa.int32()), ("n", pa.int64()), ("ids", pa.list_(ids.type)), ("sums", pa.list_(pa.int64())), ("block", pa.binary())]),
                    )

    id_type = vectors.schema[id_col].dataType.simpleString()
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    return written_table(rows.mapInArrow(pack, f"length int, n long, ids array<{id_type}>, sums array<long>, block binary"), "packed-vectors")


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The identifiers and the matrix of each block with the columns ``ids`` and ``block``, one block at a time."""
    for batch in batches:
        for ids, block in zip(batch.column("ids"), batch.column("block")):
            yield ids.values, np.frombuffer(block.as_buffer(), "<i8").reshape(len(ids), -1)
