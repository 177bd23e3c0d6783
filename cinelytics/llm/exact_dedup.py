"""Exact duplicates by sorting contents.

Sampled splitters range-partition the texts, each partition is sorted on disk
where memory is short, and equal texts then lie next to each other, where full
comparisons find them.  The splitters compare a bounded prefix, then the digest
of the whole text, then the identifier: the sample stays small however long
the texts are, and a text with very many copies is spread over several
partitions.  The runs at partition edges - two at most for each partition - are
then put together again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cinelytics.operators.materialize import written_table

PREFIX_CHARS = 32
ROWS_AT_ONCE = 2_000


def _sorted_by_content(docs: DataFrame, columns: list[Column], keep: str) -> DataFrame:
    """Rows of ``content``, ``id`` and ``columns``, in range partitions where equal contents are neighbours."""
    if keep not in ("largest", "smallest"):
        raise ValueError("keep must be 'largest' or 'smallest'")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.col("id").desc_nulls_last() if keep == "largest" else F.col("id").asc_nulls_last()
    keys = [F.substring("content", 1, PREFIX_CHARS), F.col("sha256"), order]
    rows = docs.select(*columns).withColumn("sha256", F.sha2("content", 256))
    return rows.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)


def _content(text_col: str, normalise: Callable[[Column], Column] | None) -> Column:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return (normalise(text) if normalise else text).alias("content")


def duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] | None = None,
    keep: str = "smallest",
) -> DataFrame:
    """One row for each input row: ``(doc_id, keep_id, group_size, kept, text_sha256)``.

    Rows are equal when their whole texts are, after ``normalise``; null
    counts as empty.  The row with the smallest (or largest) identifier is
    kept, one row only where that identifier repeats.  A null identifier is
    kept only if the group has no other.
    """
    kind, id_type = docs.schema[id_col].dataType.simpleString(), to_arrow_type(docs.schema[id_col].dataType)
    rows = _sorted_by_content(docs, [_content(text_col, normalise), F.col(id_col).alias("id")], keep)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()
        ordered = (row for batch in batches for row in _rows(batch))
        names = ["id", "keep_id", "group_size", "first", "sha256", "partition", "edge", "edge_text"]
        types = [id_type, id_type, pa.int64(), pa.bool_(), pa.string(), pa.int64(), pa.int32(), pa.string()]
        out: list[tuple] = []
        held, number = None, 0
        for text, run in groupby(ordered, key=itemgetter(0)):
            if held:
                yield from _put(out, held, partition, int(number == 1), names, types)
            number += 1
            _, first_id, sha256 = next(run)
            held = text, sha256, [first_id, *(row[1] for row in run)]
        if held:
            yield from _put(out, held, partition, 3 if number == 1 else 2, names, types)
        if out:
            yield _batch(out, names, types)

    marked = written_table(
        rows.select("content", "id", "sha256").mapInArrow(
            runs,
            f"id {kind}, keep_id {kind}, group_size long, first boolean, sha256 string, partition long, edge int, edge_text string",
        ),
        "exact-duplicates",
    )
    # Runs at partition edges: at most two for each partition, so these tables stay small.
    edges = marked.where("edge > 0 and first")
    whole = edges.groupBy("edge_text").agg(
        F.min_by("keep_id", "partition").alias("whole_keep"),
        F.sum("group_size").alias("whole_size"),
        F.min("partition").alias("whole_start"),
    )
    whole = edges.join(whole, "edge_text").select("partition", "edge", "whole_keep", "whole_size", "whole_start")
    at_edge = F.col("whole_size").isNotNull()
    return marked.join(F.broadcast(whole), ["partition", "edge"], "left").select(
        F.col("id").alias("doc_id"),
        F.when(at_edge, F.col("whole_keep")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("whole_size", "group_size").alias("group_size"),
        (F.col("first") & (~at_edge | (F.col("partition") == F.col("whole_start")))).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    for start in range(0, len(batch), ROWS_AT_ONCE):
        yield from zip(*(column.to_pylist() for column in batch.slice(start, ROWS_AT_ONCE).columns))


def _put(out: list[tuple], run: tuple, partition: int, edge: int, names: list, types: list) -> Iterator[pa.RecordBatch]:
    """Add the rows of one run to ``out`` and give ``out`` away whenever it is full."""
    text, sha256, ids = run
    for i, doc_id in enumerate(ids):
        out.append((doc_id, ids[0], len(ids), i == 0, sha256, partition, edge, text if edge and i == 0 else None))
        if len(out) >= ROWS_AT_ONCE:
            yield _batch(out, names, types)
            out.clear()


def _batch(rows: list[tuple], names: list, types: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def without_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] | None = None,
    keep: str = "smallest",
) -> DataFrame:
    """The rows that :func:`duplicate_groups` keeps, with all their columns."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    rows = _sorted_by_content(docs, [_content(text_col, normalise), F.col(id_col).alias("id"), row], keep)
    row_type = to_arrow_type(rows.schema["row"].dataType)

    def firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition, last, seen = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                texts, chosen = part.column(0).to_pylist(), []
                for i, text in enumerate(texts):
                    if text != last:
                        chosen.append(i)
                        last = text
                if chosen:
                    kept = part.column(1).take(pa.array(chosen))
                    first = [seen == 0 and i == 0 for i in range(len(chosen))]
                    seen += len(chosen)
                    columns = [kept, pa.array([partition] * len(chosen), pa.int64()), pa.array(first)]
                    yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(chosen), pa.string())], ["row", "partition", "first", "last"])
        if seen:
            # The last text, to be compared with the next partition's first.
            columns = [pa.nulls(1, row_type), pa.array([partition], pa.int64()), pa.array([False]), pa.array([last])]
            yield pa.RecordBatch.from_arrays(columns, ["row", "partition", "first", "last"])

    kind = rows.schema["row"].dataType.simpleString()
    marked = written_table(
        rows.select("content", "row").mapInArrow(firsts, f"row {kind}, partition long, first boolean, last string"),
        "distinct-texts",
    )
    content = _content(f"row.`{text_col}`", normalise)
    begins = marked.where("first").select(content, F.col("partition"))
    ends = marked.where("last is not null").select(F.col("last").alias("content"), F.col("partition").alias("before"))
    # One row at most for each partition: its first text continues a run of an earlier one.
    continued = begins.join(ends, "content").where("before < partition").select("partition", F.lit(True).alias("first")).distinct()
    return (
        marked.where("last is null").join(F.broadcast(continued), ["partition", "first"], "left_anti").select("row.*")
    )
