"""Document scores from the cross-entropy difference of two language models.

A target model is counted over texts of the wanted kind, a background model over
the whole corpus.  Both are bigram models of the same form over one vocabulary,
so the difference of their losses on a document says how much closer it is to
the target than to the corpus, whatever its words are worth in general.

Every word and every pair of words has its own count, so the models grow with the
corpus and never lie in one place.  Texts are kept in blocks of a fixed number of
words.  A block sends each of its distinct words and pairs once, with their counts
in the block; they are added up where all blocks' counts of them meet, and the
totals return to the block, where its texts are scored whole.  Words and pairs
travel as 64-bit hashes.  However frequent one is, a block sends it once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from cinelytics.operators.joins import skew_join
from cinelytics.operators.materialize import written_table

# Everything in ASCII but letters, digits and white space separates words.
SEPARATORS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))
# Stands before the first word of a text; no word looks like it.
START = b"."
WORDS_IN_BLOCK = 1 << 20
# Counts of words and pairs that one task adds up at once.
COUNTS_AT_ONCE = 1 << 21
# Weight of the single words' probabilities in those of the pairs.
WEIGHT = 50.0
# An odd number makes the hash of a pair depend on the order of its words.
FIRST_OF_PAIR = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().translate(SEPARATORS).split()


def to_planes(values: np.ndarray) -> bytes:
    """The first bytes of all numbers, then the second ones and so on, which compress well where numbers are small."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(planes: bytes, dtype: str) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(size, -1).T).view(dtype).ravel()


class Block:
    """Texts as numbers of their distinct words, the start before each text's first one included."""

    def __init__(self, words: bytes, hashes: bytes):
        self.hashes = from_planes(hashes, "<u8")
        self.words = from_planes(words, "<u4").astype(np.int64)
        start = np.flatnonzero(self.hashes == np.uint64(xxhash.xxh3_64_intdigest(START)))
        # Every word but a start makes a pair with the one before.
        self.in_pair = np.flatnonzero(self.words != start) if len(start) else self.words
        size = max(1, len(self.hashes))
        self.pairs, distinct = pd.factorize(self.words[self.in_pair - 1] * size + self.words[self.in_pair])
        self.before, self.word = np.divmod(distinct, size)
        # The lowest bit tells words from pairs.
        one = np.uint64(1)
        keys = np.concatenate([self.hashes | one, (self.hashes[self.before] * FIRST_OF_PAIR + self.hashes[self.word]) & ~one])
        self.order = np.argsort(keys, kind="stable")
        self.keys = keys[self.order]

    def counts(self, occurs: np.ndarray) -> np.ndarray:
        """How often each key occurs, if each word counts as often as ``occurs`` says."""
        single = np.bincount(self.words, occurs, len(self.hashes))
        double = np.bincount(self.pairs, occurs[self.in_pair], len(self.before))
        return np.concatenate([single, double])[self.order]

    def losses(self, counts: np.ndarray, total: int, vocabulary: int) -> np.ndarray:
        """Minus the log-probability of each word after the one before, given the corpus's count of each key."""
        by_place = np.empty(len(counts))
        by_place[self.order] = counts
        single, double = np.split(by_place, [len(self.hashes)])
        prior = WEIGHT * (single + 1) / (total + vocabulary)
        return (np.log(single[self.before] + WEIGHT) - np.log(double + prior[self.word]))[self.pairs]


def _in_blocks(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(block, doc_ids, n_words, words, hashes, n_keys)``: see :class:`Block`."""
    kind, id_type = docs.schema[id_col].dataType.simpleString(), to_arrow_type(docs.schema[id_col].dataType)
    fields = [("block", pa.int64()), ("doc_ids", pa.list_(id_type)), ("n_words", pa.list_(pa.int64())), ("words", pa.binary()), ("hashes", pa.binary()), ("n_keys", pa.int64())]

    def block(number: int, ids: list, texts: list[np.ndarray], names: dict[bytes, int]) -> pa.RecordBatch:
        words = np.concatenate(texts)
        # Frequent words get small numbers.
        order = np.argsort(-np.bincount(words, minlength=len(names)), kind="stable")
        rank = np.empty(len(names), "<u4")
        rank[order] = np.arange(len(names))
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, names), "<u8", len(names))[order]
        planes = to_planes(rank[words]), to_planes(hashes)
        row = [number, ids, [max(0, len(t) - 1) for t in texts], *planes, len(Block(*planes).keys)]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, (_, t) in zip(row, fields)], [name for name, _ in fields])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0
        names: dict[bytes, int] = defaultdict(lambda: len(names))
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = words_of(text.as_py())
                ids.append(doc_id)
                texts.append(np.fromiter(map(names.__getitem__, chain([START], found) if found else ()), np.int64))
                size += len(found) + 1
                if size >= WORDS_IN_BLOCK:
                    yield block(number, ids, texts, names)
                    number, ids, texts, size = number + 1, [], [], 0
                    names.clear()
        if ids:
            yield block(number, ids, texts, names)

    schema = f"block long, doc_ids array<{kind}>, n_words array<long>, words binary, hashes binary, n_keys long"
    return written_table(docs.select(id_col, text_col).mapInArrow(pack, schema), "text-blocks")


def _sent(blocks: DataFrame, ranges: int) -> DataFrame:
    """``(range, block, keys, n, n_target)``: each block's keys and counts, dealt out by the keys' size."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, n_words, words, hashes, targets in zip(*batch.columns):
                block, lengths = Block(words.as_py(), hashes.as_py()), np.array(n_words.as_py())
                is_target = np.zeros(len(lengths))
                is_target[targets.as_py() or []] = 1
                counts = [block.counts(o).astype("<u4") for o in (np.ones(len(block.words)), np.repeat(is_target, lengths + (lengths > 0)))]
                of_range = (block.keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
                found, starts = np.unique(of_range, return_index=True)
                pieces = list(zip(starts, [*starts[1:], len(block.keys)]))
                steps = [to_planes(np.diff(block.keys[a:b], prepend=np.uint64(0))) for a, b in pieces]
                columns = [pa.array(found.astype(np.int32)), pa.array([number.as_py()] * len(found), pa.int64()), pa.array(steps, pa.binary())]
                columns += [pa.array([to_planes(c[a:b]) for a, b in pieces], pa.binary()) for c in counts]
                yield pa.RecordBatch.from_arrays(columns, ["range", "block", "keys", "n", "n_target"])

    rows = blocks.select("block", "n_words", "words", "hashes", "targets")
    return rows.mapInArrow(send, "range int, block long, keys binary, n binary, n_target binary")


def _totals(sent: DataFrame, ranges: int) -> DataFrame:
    """``(block, range, n, n_target, vocabulary)``: what was sent, with each key's counts in all blocks.

    ``vocabulary`` adds up to the number of distinct words, the start included.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = [piece for batch in batches for piece in zip(*(c.to_pylist() for c in batch.columns))]
        if not pieces:
            return
        keys = [np.cumsum(from_planes(p[2], "<u8"), dtype=np.uint64) for p in pieces]
        place, distinct = pd.factorize(np.concatenate(keys))
        totals = [np.bincount(place, np.concatenate([from_planes(p[c], "<u4") for p in pieces])).astype("<u8") for c in (3, 4)]
        vocabulary, at = int((distinct & np.uint64(1)).sum()), 0
        for (of_range, number, *_), k in zip(pieces, keys):
            own = place[at : at + len(k)]
            row = [number, of_range, *[to_planes(t[own]) for t in totals], vocabulary]
            yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64()))], ["block", "range", "n", "n_target", "vocabulary"])
            vocabulary, at = 0, at + len(k)

    met = sent.repartitionById(ranges, F.col("range"))
    return written_table(met.mapInArrow(add, "block long, range int, n binary, n_target binary, vocabulary long"), "word-totals")


def cross_entropy_difference(docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, target_loss, background_loss, score)`` for every row.

    ``target_ids`` names the documents of the wanted kind in its first column.
    Losses are means for each word in nats; ``score`` is the target's less the
    background's, so lower is closer to the target.  A text without words, null
    included, has null losses.  Repeated rows count as often as they occur.
    """
    blocks = _in_blocks(docs, id_col, text_col)
    wanted = target_ids.select(F.col(target_ids.columns[0]).alias("doc_id")).where("doc_id is not null").distinct()
    placed = blocks.select("block", F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("place", "doc"))
    placed = placed.select("block", "place", F.col("doc.doc_ids").alias("doc_id"), F.col("doc.n_words").alias("n_words"))
    targets = skew_join(placed, wanted, "doc_id").groupBy("block").agg(F.collect_list("place").alias("targets"), F.sum("n_words").alias("n_target"))
    targets = written_table(targets, "target-texts")

    zero = F.lit(0)
    sizes = blocks.agg(F.coalesce(F.sum("n_keys"), zero), F.coalesce(F.sum(F.aggregate("n_words", F.lit(0).cast("long"), lambda a, b: a + b)), zero)).first()
    total = [sizes[1], targets.agg(F.coalesce(F.sum("n_target"), zero)).first()[0]]
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), sizes[0] // COUNTS_AT_ONCE + 1)
    totals = _totals(_sent(blocks.join(targets, "block", "left"), ranges), ranges)
    # The start is no word.
    vocabulary = (totals.agg(F.sum("vocabulary")).first()[0] or 1) - 1

    def score(block: pa.Table, returned: pa.Table) -> pa.Table:
        ids, n_words, words, hashes = (block[c][0] for c in ("doc_ids", "n_words", "words", "hashes"))
        texts, lengths = Block(words.as_py(), hashes.as_py()), np.array(n_words.as_py(), np.int64)
        of_text = np.repeat(np.arange(len(lengths)), lengths)
        returned = returned.sort_by("range")
        means = []
        for name, size in (("n_target", total[1]), ("n", total[0])):
            counts = np.concatenate([np.zeros(0), *(from_planes(planes.as_py(), "<u8") for planes in returned[name])])
            sums = np.bincount(of_text, texts.losses(counts, size, vocabulary), len(lengths))
            means.append(sums / np.maximum(lengths, 1))
        losses = [pa.array(m, mask=lengths == 0) for m in (*means, means[0] - means[1])]
        return pa.table([ids.values, pa.array(lengths), *losses], ["doc_id", "n_words", "target_loss", "background_loss", "score"])

    # As many numbers return to a block as it sent.  Grouped by block, a task holds those of one block at a time.
    rows = blocks.select("block", "doc_ids", "n_words", "words", "hashes").groupBy("block")
    met = rows.cogroup(totals.select("block", "range", "n", "n_target").groupBy("block"))
    return met.applyInArrow(score, f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_words long, target_loss double, background_loss double, score double")
