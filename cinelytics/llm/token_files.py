"""Token ids in seekable Zstandard files.

Every document is a frame of its own, so a reader decompresses only the
documents it is asked for.  Behind the frames come two skippable frames, which
plain Zstandard tools ignore: the document identifiers, and a seek table in the
public seekable format with the sizes and a checksum of each frame.

=================  =========================================================
document frames    ids of one document, little-endian, 2 or 4 bytes each
identifier frame   bytes per id, number of null identifiers (which come
                   first), then the other identifiers as 64-bit integers
seek table         compressed size, size and checksum of each document frame
=================  =========================================================
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.llm.bpe import byte_alphabet
from cinelytics.llm.files import create_file, open_file
from cinelytics.operators.materialize import written_table

IDENTIFIERS_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
# Words whose ids a worker remembers; at about 200 bytes each this stays near 240 MB.
REMEMBERED_WORDS = 1_200_000
DOCUMENTS_AT_ONCE = 500


class WordwiseTokenizer:
    """A ``tokenizers`` tokenizer that drops white space, run once for each distinct word of a batch.

    Such a tokenizer treats every word by itself, so a text's ids are those
    of its words in turn.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        self.lowers = self.tokenizer.encode("A", add_special_tokens=False).ids == self.tokenizer.encode("a", add_special_tokens=False).ids
        self.added = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.alphabet = {byte: ord(char) for char, byte in byte_alphabet().items()}
        samples = ["a", "the", "straße", "élève", "мир", "日本"]
        self.direct = list(map(self._letters, samples)) == self._whole(samples)
        self.words: dict[bytes, bytes] = {}

    def _words(self, text: str | None) -> list[bytes]:
        raw = (text or "").encode()
        # Capitals make no difference, except in the strings of added tokens.
        low = raw.lower() if self.lowers else raw
        return (raw if any(token in low for token in self.added) else low).split()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text, packed in ``width`` bytes each."""
        texts = [self._words(t) for t in texts]
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        known = self.words
        new = {w for words in texts for w in words if w not in known}
        # A comma or full stop behind a letter or digit is a word of its own.
        ending = {w for w in new if w[-1] in b",." and w[-2:-1].isalnum()}
        alone = new - ending | {w[:-1] for w in ending} | {b",", b"."}
        self._learn([w for w in alone if w not in known])
        for w in ending:
            known[w] = known[w[:-1]] + known[w[-1:]]
        return [b"".join(map(known.__getitem__, words)) for words in texts]

    def _letters(self, word: str) -> list[int] | None:
        """The ids of a word of small letters only, which needs no normalising or splitting; None for any other."""
        if word.isalpha() and word == word.lower() and is_normalized("NFC", word):
            return [t.id for t in self.tokenizer.model.tokenize(word.encode().decode("latin-1").translate(self.alphabet))]
        return None

    def _whole(self, words: list[str]) -> list[list[int]]:
        return [found.ids for found in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, words: list[bytes]) -> None:
        texts = [w.decode() for w in words]
        ids = list(map(self._letters, texts)) if self.direct else [None] * len(texts)
        other = iter(self._whole([t for t, known in zip(texts, ids) if known is None]))
        kind = "H" if self.width == 2 else "I"
        for word, known in zip(words, ids):
            known = next(other) if known is None else known
            self.words[word] = struct.pack(f"<{len(known)}{kind}", *known)


class TokenFileWriter:
    def __init__(self, uri: str, width: int, level: int = 3):
        self.file, self.width = create_file(uri), width
        self.compressor = zstandard.ZstdCompressor(level=level)
        self.entries: list[tuple[int, int, int]] = []
        self.ids: list[int | None] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append a document; those with a null identifier must come first."""
        frame = self.compressor.compress(ids)
        self.file.write(frame)
        self.entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.ids.append(doc_id)

    def close(self) -> None:
        known = [i for i in self.ids if i is not None]
        header = struct.pack("<BI", self.width, len(self.ids) - len(known))
        self._skippable(IDENTIFIERS_MAGIC, header + np.array(known, "<i8").tobytes())
        footer = struct.pack("<IBI", len(self.entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self._skippable(SEEK_TABLE_MAGIC, np.array(self.entries, ENTRY).tobytes() + footer)
        self.file.close()

    def _skippable(self, magic: int, content: bytes) -> None:
        self.file.write(struct.pack("<II", magic, len(content)) + content)


class TokenFile:
    """A token file whose documents can be read one by one."""

    def __init__(self, uri: str):
        self.uri, self.file = uri, open_file(uri)
        end = self.file.size()
        count, _, magic = struct.unpack("<IBI", self._at(end - 9, 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{uri} has no seek table")
        table = end - 9 - count * ENTRY.itemsize
        self.entries = np.frombuffer(self._at(table, count * ENTRY.itemsize), ENTRY)
        self.offsets = np.concatenate([[0], np.cumsum(self.entries["stored"], dtype=np.int64)])
        begin = int(self.offsets[-1])
        header = self._at(begin, table - 8 - begin)[8:]
        self.width, nulls = struct.unpack("<BI", header[:5])
        self.doc_ids = [None] * nulls + np.frombuffer(header[5:], "<i8").tolist()
        self.starts = np.concatenate([[0], np.cumsum(self.entries["size"], dtype=np.int64)]) // self.width
        self.decompressor = zstandard.ZstdDecompressor()

    def _at(self, position: int, size: int) -> bytes:
        self.file.seek(position)
        return self.file.read(size)

    def document(self, number: int) -> np.ndarray:
        """The ids of the document at this place, checked; nothing else is decompressed."""
        stored, size, checksum = self.entries[number].tolist()
        ids = self.decompressor.decompress(self._at(int(self.offsets[number]), stored), max_output_size=size) if size else b""
        if len(ids) != size or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != checksum:
            raise ValueError(f"document {number} of {self.uri} is damaged")
        return np.frombuffer(ids, f"<u{self.width}")


def write_token_files(
    docs: DataFrame, tokenizer_path: str, folder: str, end_id: int | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Write every document's ids in ascending order of identifier; returns the table of files.

    That table has ``(shard, path, n_documents, n_tokens, tokens_before)``, the
    last being the ids in all earlier files.  Null texts count as empty, null
    identifiers come first, repeated rows are written as often as they occur.
    ``end_id`` is appended to each document.  A task that runs again writes a
    new file, and the table names one file for each shard.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, writer, tokens = TaskContext.get().partitionId(), None, 0
        tokenizer = _tokenizer(name)
        end = b"" if end_id is None else int(end_id).to_bytes(tokenizer.width, "little")
        path = f"{folder}/tokens-{shard:06d}-{uuid.uuid4().hex}.zst"
        for batch in batches:
            writer = writer or TokenFileWriter(path, tokenizer.width)
            for start in range(0, len(batch), DOCUMENTS_AT_ONCE):
                ids, texts = (c.to_pylist() for c in batch.slice(start, DOCUMENTS_AT_ONCE).columns)
                for doc_id, encoded in zip(ids, tokenizer.encode(texts)):
                    writer.add(doc_id, encoded + end)
                    tokens += len(encoded + end) // tokenizer.width
        if writer:
            writer.close()
            row = {"shard": [shard], "path": [path], "n_documents": [len(writer.ids)], "n_tokens": [tokens]}
            yield pa.RecordBatch.from_pydict(row)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange(partitions, F.asc_nulls_first("doc_id")).sortWithinPartitions(F.asc_nulls_first("doc_id"), "text")
    files = written_table(rows.mapInArrow(write, "shard long, path string, n_documents long, n_tokens long"), "token-files")
    # One row for each file, so a single task can add them up.
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("tokens_before", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


_tokenizers: dict[str, WordwiseTokenizer] = {}


def _tokenizer(name: str) -> WordwiseTokenizer:
    if name not in _tokenizers:
        _tokenizers[name] = WordwiseTokenizer(SparkFiles.get(name))
    return _tokenizers[name]


def read_token_files(files: DataFrame, with_ids: bool = True) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32, token_ids)`` of every document in ``files``.

    ``start`` counts the ids of all documents before it; the CRC is of the ids
    as little-endian 32-bit integers.  ``with_ids=False`` leaves out the ids.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(row["path"])
                for first in range(0, len(file.doc_ids), DOCUMENTS_AT_ONCE):
                    numbers = range(first, min(first + DOCUMENTS_AT_ONCE, len(file.doc_ids)))
                    ids = [file.document(i).astype("<u4") for i in numbers]
                    columns = {
                        "doc_id": pa.array([file.doc_ids[i] for i in numbers], pa.int64()),
                        "start": pa.array(file.starts[first : numbers.stop] + row["tokens_before"], pa.int64()),
                        "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                        "ids_crc32": pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64()),
                    }
                    if with_ids:
                        columns["token_ids"] = pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32()))
                    yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", token_ids array<int>" * with_ids
    partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "tokens_before", "shard").repartition(partitions, "shard").mapInArrow(read, schema)
