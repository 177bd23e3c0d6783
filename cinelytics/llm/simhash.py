"""Near duplicates by SimHash.

Each document gets a 64-bit fingerprint, and documents whose fingerprints
differ in few bits belong together.  To find such fingerprints without
comparing all of them, each is mapped to its bit counts in 32 segments: two
fingerprints that differ in d bits have counts at a Manhattan distance of d at
most.  A grid range-join on the counts leaves the fingerprints that may have a
neighbour; those are then compared exactly, and links are followed to whole
groups.

Both steps meet half-way: two fingerprints within 2 bits share one that is
within 1 bit of either.  At most 65 fingerprints are that close to any other
one, so no group of pairs is ever formed, however many near copies there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.operators.graph import connected_components
from cinelytics.operators.materialize import written_table

SEED = 42
SEGMENT_BITS = 2
# The lower bit of every segment.
LOWER_BITS = 0x5555555555555555

# The eight bits of every byte value, the highest first.
BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, each as often as it occurs.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text with fewer words is one shingle; one without words gets zero.  A
    bit is set when it is set in more than half of the shingles' hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], ">u8")
    byte_columns = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(byte_columns[:, i], minlength=256) @ BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text_key, fingerprint)`` for every row; the fingerprint is a signed 64-bit integer.

    ``text_key`` hashes the text, so that rows which share an identifier can be told apart.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(2)], np.uint64)
            columns = [batch.column(0), batch.column(1), pa.array(values.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, text_key long, fingerprint long")


def _grid_cells(bits: Column) -> Column:
    """The fingerprint's segment counts packed into one integer, and those with one count higher or lower."""
    lower, upper = bits.bitwiseAND(F.lit(LOWER_BITS)), F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(LOWER_BITS))
    own = lower.bitwiseXOR(upper).bitwiseOR(F.shiftleft(lower.bitwiseAND(upper), 1))
    steps = []
    for at in range(0, 64, SEGMENT_BITS):
        count = F.shiftrightunsigned(own, at).bitwiseAND(F.lit(3))
        one, both = (F.shiftleft(F.lit(mask).cast("long"), at) for mask in (1, 3))
        # Exclusive or changes this segment alone: 0 to 1, 1 to 0 and 2, 2 to 1.
        steps += [own.bitwiseXOR(F.when(count == 2, both).otherwise(one)), F.when(count == 1, own.bitwiseXOR(both))]
    return F.array_compact(F.array(own, *steps))


def _within_one_bit(bits: Column) -> Column:
    return F.array(bits, *[bits.bitwiseXOR(F.shiftleft(F.lit(1).cast("long"), i)) for i in range(64)])


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """``(a, b)`` links among distinct fingerprints that join all those within 2 bits of each other.

    Not every such pair gets a link of its own: fingerprints around a common
    one are linked to the smallest of them.
    """
    partitions = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A small table that grows fifty-fold here, so it is dealt out anew.
    distinct = distinct.repartition(partitions, "fingerprint")
    cells = distinct.select("fingerprint", F.explode(_grid_cells(F.col("fingerprint"))).alias("cell"))
    shared = cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select("cell")
    candidates = cells.join(shared, "cell", "left_semi").select("fingerprint").distinct()
    around = candidates.select("fingerprint", F.explode(_within_one_bit(F.col("fingerprint"))).alias("middle"))
    stars = around.groupBy("middle").agg(F.collect_list("fingerprint").alias("near")).where(F.size("near") > 1)
    return stars.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a != b").distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, text_key, fingerprint, component_id)`` for every row.

    Rows are linked when their fingerprints differ in ``max_bits`` bits or
    fewer (0 or 2), and ``component_id`` is the smallest identifier that
    can be reached over links.  Null texts count as empty; texts without words
    are linked to each other.  A null identifier is never a component's.
    """
    return _grouped(docs, shingle_words, max_bits, id_col, text_col).drop("component")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, id_col: str, text_col: str) -> DataFrame:
    """The near-duplicate groups with ``component``, which tells groups apart even where they share an identifier."""
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 or 2")
    marked = written_table(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    groups = written_table(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "distinct-fingerprints")
    if max_bits:
        linked = connected_components(fingerprint_links(groups))
        linked = linked.select(F.col("node").alias("fingerprint"), "component")
        groups = groups.join(linked, "fingerprint", "left")
        groups = groups.select("fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component"))
        smallest = groups.groupBy("component").agg(F.min("smallest").alias("component_id"))
        groups = groups.join(smallest, "component").select("fingerprint", "component", "component_id")
    else:
        groups = groups.select("fingerprint", F.col("fingerprint").alias("component"), F.col("smallest").alias("component_id"))
    return marked.join(groups, "fingerprint").select("doc_id", "text_key", "fingerprint", "component", "component_id")


def without_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the smallest identifier.

    Where several texts carry that identifier, one text stays; repeated rows
    with equal identifier and text count as one document and stay together.
    """
    groups = _grouped(docs, shingle_words, max_bits, id_col, text_col)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key"))
    kept = groups.groupBy("component").agg(first.alias("row"))
    kept = kept.select(F.col("row.doc_id").alias("kept_id"), F.col("row.text_key").alias("kept_text"))
    # Told apart by alias, since documents may have columns of the same names.
    same = F.col(f"docs.{id_col}").eqNullSafe(F.col("kept.kept_id")) & (F.xxhash64(f"docs.{text_col}") == F.col("kept.kept_text"))
    return docs.alias("docs").join(kept.alias("kept"), same, "left_semi")
