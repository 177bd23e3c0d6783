"""Byte-level BPE as a streaming transducer with bounded lookahead.

BPE merges pairs in the order of a merge list, so a token early in a long word
may depend on what follows it - but only on so much of it.
:func:`sufficient_lookahead` computes from the merge list how many bytes can
matter; :class:`Encoder` emits a token as soon as that many bytes after it are
known and then forgets it.  Its working memory therefore depends on the merge
list, not on the text.  :class:`Decoder` turns ids back into text with a
byte-to-text state machine that holds at most one unfinished character.

:func:`encode` and :func:`decode` apply them to DataFrames in Arrow batches, and
:func:`encode_and_decode` both in one pass.
The ids equal those of the ``tokenizers`` library for the same file.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import json
import re
import struct
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Unicode white space.  Python's own \s also holds the separators U+001C to U+001F, which belong to words here.
SPACE = "\t-\r \x85\xa0  -     　"

# How a byte-level vocabulary splits text before merging.
PRE_TOKEN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)

ID_BITS = (1 << 32) - 1
NO_RULE = 1 << 62

# Words whose ids a worker remembers; at about 250 bytes each this stays under 50 MB.
REMEMBERED_WORDS = 200_000
ROWS_AT_ONCE = 500


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merge rules and token bytes of a byte-level BPE file's content, in the ``tokenizers`` JSON format.

    ``merges`` maps a pair of ids to the rule's rank, shifted above the id of
    the merged token, so that the smallest value is the rule to apply first.
    """

    def __init__(self, content: bytes):
        spec = json.loads(content)
        alphabet = byte_alphabet()
        ids = spec["model"]["vocab"]
        self.token_bytes = {i: bytes(alphabet[c] for c in token) for token, i in ids.items() if all(c in alphabet for c in token)}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes |= {i: content.encode() for content, i in self.added.items()}
        self.byte_ids = [0] * 256
        for char, byte in alphabet.items():
            self.byte_ids[byte] = ids[char]
        self.merges: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            self.merges[ids[left], ids[right]] = rank << 32 | ids[left + right]


def sufficient_lookahead(vocabulary: Vocabulary) -> int:
    """Bytes after a token boundary beyond which no text can change the tokens before that boundary.

    Take two texts that agree up to some point.  Going through the merge list
    in order, their tokens first differ at that point; a rule ``(u, v)`` moves
    the difference left by the length of ``u`` when ``v`` starts there in only
    one of them.  The next such rule needs a later rank and a right part that
    grew from ``u``: ``u`` lies on the chain of left parts from which that
    right part was merged, and had not grown yet.  The longest such chain of
    rules, in bytes of their left parts, bounds the effect.
    """
    length = {i: len(b) for i, b in vocabulary.token_bytes.items()}
    made_by = {rule & ID_BITS: (rule >> 32, left) for (left, _), rule in vocabulary.merges.items()}
    ranks: dict[int, list[int]] = {}
    reach: dict[int, list[int]] = {}  # for a left part: the longest chain ending in its rules so far, by rank
    longest = 0
    for (left, right), rule in sorted(vocabulary.merges.items(), key=lambda item: item[1]):
        rank = rule >> 32
        before, part, until = 0, right, rank
        while True:
            k = bisect_left(ranks.get(part, []), until)
            if k:
                before = max(before, reach[part][k - 1])
            if part not in made_by:
                break
            until, part = made_by[part][0] + 1, made_by[part][1]
        total = before + length[left]
        ranks.setdefault(left, []).append(rank)
        chain = reach.setdefault(left, [])
        chain.append(max(total, chain[-1] if chain else 0))
        longest = max(longest, total)
    return longest


def merge_all(ids: list[int], merges: dict[tuple[int, int], int]) -> list[int]:
    """The tokens of a byte sequence given as byte ids: lowest rank first, leftmost first."""
    rule = merges.get
    if len(ids) > 200:
        return _merge_with_heap(ids, merges)
    ids = list(ids)
    found = [rule(pair, NO_RULE) for pair in zip(ids, ids[1:])]
    while found and (best := min(found)) < NO_RULE:
        i = found.index(best)
        ids[i : i + 2] = [best & ID_BITS]
        del found[i]
        if i:
            found[i - 1] = rule((ids[i - 1], ids[i]), NO_RULE)
        if i < len(found):
            found[i] = rule((ids[i], ids[i + 1]), NO_RULE)
    return ids


def _merge_with_heap(ids: list[int], merges: dict[tuple[int, int], int]) -> list[int]:
    """:func:`merge_all` for long sequences, in n log n steps."""
    ids, n = list(ids), len(ids)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(merges[pair], i, pair) for i, pair in enumerate(zip(ids, ids[1:])) if pair in merges]
    heapq.heapify(heap)
    while heap:
        rule, i, pair = heapq.heappop(heap)
        j = after[i]
        if j >= n or ids[i] != pair[0] or ids[j] != pair[1]:
            continue  # one of the two has been merged since
        ids[i], ids[j], after[i] = rule & ID_BITS, -1, after[j]
        if after[i] < n:
            before[after[i]] = i
        for k in (before[i], i):
            if k >= 0 and after[k] < n and (ids[k], ids[after[k]]) in merges:
                pair = ids[k], ids[after[k]]
                heapq.heappush(heap, (merges[pair], k, pair))
    return [i for i in ids if i >= 0]


def pack(ids: list[int]) -> bytes:
    """Ids as little-endian 32-bit integers."""
    return struct.pack(f"<{len(ids)}i", *ids)


class Encoder:
    """Encodes texts word by word, remembering the ids of recent words."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        # Without merge rules no byte matters to another, but the window must still move.
        self.lookahead = max(1, sufficient_lookahead(vocabulary))
        self.added = re.compile("|".join(map(re.escape, sorted(vocabulary.added, key=len, reverse=True))) or r"(?!)")
        self.words: dict[str, bytes] = {}

    def stable_tokens(self, word: bytes) -> Iterator[list[int]]:
        """The ids of one pre-token in parts, each given out once no later byte can change it."""
        byte_ids, merges, lengths = self.vocabulary.byte_ids, self.vocabulary.merges, self.vocabulary.token_bytes
        start, window = 0, 8 * self.lookahead
        while len(word) - start > window:
            end, out = start, []
            for token in merge_all([byte_ids[b] for b in word[start : start + window]], merges):
                if end + len(lengths[token]) > start + window - self.lookahead:
                    break
                out.append(token)
                end += len(lengths[token])
            yield out
            start = end
        yield merge_all([byte_ids[b] for b in word[start:]], merges)

    def stream(self, text: str) -> Iterator[bytes]:
        """The packed ids of a text, word by word; the strings of added tokens stand for those tokens."""
        start = 0
        for found in self.added.finditer(text):
            yield from self._plain(text[start : found.start()])
            yield pack([self.vocabulary.added[found[0]]])
            start = found.end()
        yield from self._plain(text[start:] if start else text)

    def _plain(self, text: str) -> Iterator[bytes]:
        known = self.words
        for found in PRE_TOKEN.finditer(text):
            word = found[0]
            ids = known.get(word)
            if ids is None:
                if len(word) >= 100:
                    yield from map(pack, self.stable_tokens(word.encode()))
                    continue
                ids = b"".join(map(pack, self.stable_tokens(word.encode())))
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                known[word] = ids
            yield ids

    def text(self, text: str) -> bytearray:
        """The packed ids of a whole text."""
        out = bytearray()
        for ids in self.stream(text):
            out += ids
        return out


class Decoder:
    """Turns ids into text; bytes that are no valid UTF-8 become U+FFFD."""

    CHUNK = 65_536

    def __init__(self, vocabulary: Vocabulary):
        self.token_bytes = vocabulary.token_bytes

    def stream(self, ids: Sequence[int]) -> Iterator[str]:
        """Text for each run of ids as soon as its characters are complete."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for i in range(0, len(ids), self.CHUNK):
            yield machine.decode(b"".join([self.token_bytes[t] for t in ids[i : i + self.CHUNK]]))
        yield machine.decode(b"", final=True)

    def text(self, ids: Sequence[int]) -> str:
        return "".join(self.stream(ids))


class VocabularyFile:
    """A vocabulary file on its way from Spark's driver to the executors, known there by its content."""

    def __init__(self, spark: SparkSession, path: str):
        with open(path, "rb") as f:
            content = f.read()
        self.digest = hashlib.sha256(content).digest()
        self.shared = spark.sparkContext.broadcast(content)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, VocabularyFile) and self.digest == other.digest

    def __hash__(self) -> int:
        return hash(self.digest)


@lru_cache(maxsize=1)
def _encoder(file: VocabularyFile) -> Encoder:
    """The encoder that a Python worker keeps from task to task, with the words it remembers."""
    return Encoder(Vocabulary(file.shared.value))


def _encoded(encoder: Encoder, texts: pa.Array) -> pa.ListArray:
    ids = [encoder.text(text.as_py() or "") for text in texts]
    offsets = np.cumsum([0, *map(len, ids)], dtype=np.int64) // 4
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), "<i4")))


def _decoded(decoder: Decoder, lists: pa.Array) -> pa.Array:
    return pa.array([decoder.text(ids.values.to_numpy() if ids.is_valid else []) for ids in lists], pa.string())


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def encode(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, token_ids)`` for every row and its whole text.

    A null or empty text has no tokens; repeated rows and null ids come
    through as they are.  Other columns are ignored, whatever their names.
    ``vocabulary_path`` is a file on the driver, sent to the executors once.
    """
    return _encode(docs, vocabulary_path, id_col, text_col, with_text=False)


def encode_and_decode(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Like :func:`encode`, with a column ``decoded``: the text that the ids give back."""
    return _encode(docs, vocabulary_path, id_col, text_col, with_text=True)


def _encode(docs: DataFrame, vocabulary_path: str, id_col: str, text_col: str, with_text: bool) -> DataFrame:
    file = VocabularyFile(docs.sparkSession, vocabulary_path)
    names = ["doc_id", "token_ids", "decoded"][: 2 + with_text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(file)
        decoder = Decoder(encoder.vocabulary)
        for part in _parts(batches):
            ids = _encoded(encoder, part.column(1))
            yield pa.RecordBatch.from_arrays([part.column(0), ids, *([_decoded(decoder, ids)] if with_text else [])], names)

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, token_ids array<int>" + (", decoded string" if with_text else ""))


def decode(tokens: DataFrame, vocabulary_path: str) -> DataFrame:
    """``tokens`` with a column ``decoded``: the text of its ``token_ids`` (null: empty text)."""
    file = VocabularyFile(tokens.sparkSession, vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(Vocabulary(file.shared.value))
        for part in _parts(batches):
            yield pa.RecordBatch.from_arrays([*part.columns, _decoded(decoder, part.column(1))], ["doc_id", "token_ids", "decoded"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "token_ids").mapInArrow(run, f"doc_id {kind}, token_ids array<int>, decoded string")


def token_digests(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)``: what encoding and decoding every document gives.

    The first digest is of the decimal ids joined by commas, the second of
    the decoded text in UTF-8.
    """
    return encode_and_decode(docs, vocabulary_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
