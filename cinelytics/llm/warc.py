"""Web archives (WARC): from one gzip stream for a whole file to one for each record.

Archives written as a single gzip stream can only be read from the start.
:func:`normalise_archives` inflates each such stream once, writes every record
again as a gzip member of its own, and puts an index of their offsets beside the
file, so a reader can go straight to any record.  Payloads that occur more than
once in the collection are kept once; the others become revisit records.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.llm.files import create_file, open_file
from cinelytics.operators.materialize import written_table

GZIP = 31
LEVEL = 3
VERSION = b"WARC/1.1"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Shorter payloads are cheaper to repeat than to refer to.
LEAST_REVISIT_BYTES = 100
RECORDS_AT_ONCE = 1_000


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(record: str | None) -> int | None:
    number = (record or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def make_record(headers: dict[str, str], block: bytes) -> bytes:
    lines = [VERSION, *(f"{name}: {value}".encode() for name, value in headers.items()), b"Content-Length: %d" % len(block)]
    return b"\r\n".join(lines) + b"\r\n\r\n" + block + b"\r\n\r\n"


def http_head(payload_bytes: int) -> bytes:
    return b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % payload_bytes


def response_record(page_id: int | None, url: str | None, payload: bytes, date: str) -> tuple[bytes, str]:
    """A response record and the SHA-256 of its payload."""
    digest = hashlib.sha256(payload).hexdigest()
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "about:blank").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    return make_record(headers, http_head(len(payload)) + payload), digest


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an inflated stream, one at a time."""
    while line := stream.readline():
        if line.strip() != VERSION:
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        headers = {}
        while (line := stream.readline().strip()):
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers.pop("Content-Length")))
        stream.read(4)
        yield headers, block


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a response record for every page, one gzip stream for each task's archive.

    Returns the table ``(archive, number, page_id, payload_bytes, sha256)`` of
    all records.  A null ``html`` is an empty payload.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file, number = f"{folder}/delivered-{uuid.uuid4().hex}.warc.gz", None, 0
        packer, date = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
        for batch in batches:
            file = file or create_file(path)
            for start in range(0, len(batch), RECORDS_AT_ONCE):
                rows = []
                for page_id, url, html in zip(*(c.to_pylist() for c in batch.slice(start, RECORDS_AT_ONCE).columns)):
                    payload = (html or "").encode()
                    record, digest = response_record(page_id, url, payload, date)
                    file.write(packer.compress(record))
                    rows.append({"archive": path, "number": number, "page_id": page_id, "payload_bytes": len(payload), "sha256": digest})
                    number += 1
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)
        if file:
            file.write(packer.flush())
            file.close()

    schema = pa.schema([("archive", pa.string()), ("number", pa.int64()), ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("sha256", pa.string())])
    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return written_table(rows.mapInArrow(write, "archive string, number long, page_id long, payload_bytes long, sha256 string"), "archive-records")


def revisits(records: DataFrame) -> DataFrame:
    """``(archive, number, refers_to)`` of the records whose payload another page holds.

    Of equal payloads of at least 100 bytes, that with the smallest ``page_id``
    stays; records that share this smallest identifier all do.
    """
    large = records.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES)
    first = large.groupBy("sha256").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1 and refers_to is not null")
    return large.join(first, "sha256").where(~F.col("page_id").eqNullSafe(F.col("refers_to"))).select("archive", "number", "refers_to")


def normalise_archives(archives: DataFrame, repeated: DataFrame, folder: str) -> DataFrame:
    """Rewrite single-stream archives with a gzip member for each record and an offset index beside each file.

    ``archives`` names the files in ``archive``; ``repeated`` lists the records
    to turn into revisits, as :func:`revisits` returns them.  Returns the table
    ``(path, index_path, n_records)``; the delivered files stay as they are.
    """
    wanted = repeated.groupBy("archive").agg(F.collect_list(F.struct("number", "refers_to")).alias("repeated"))
    partitions = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Few rows with much work each: dealt out anew, as adaptive execution would put them in one task.
    jobs = archives.select("archive").distinct().join(wanted, "archive", "left").repartition(partitions, F.xxhash64("archive"))

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for job in batch.to_pylist():
                refers = {r["number"]: r["refers_to"] for r in job["repeated"] or ()}
                path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                offset, index = 0, []
                with open_file(job["archive"]) as source, create_file(path) as target:
                    for number, (headers, block) in enumerate(read_records(gzip.open(source))):
                        if number in refers:
                            headers |= {"WARC-Type": "revisit", "WARC-Refers-To": record_id(refers[number]), "WARC-Profile": REVISIT_PROFILE}
                            block = block[: block.index(b"\r\n\r\n") + 4]
                        packer = zlib.compressobj(LEVEL, zlib.DEFLATED, GZIP)
                        member = packer.compress(make_record(headers, block)) + packer.flush()
                        target.write(member)
                        index.append([offset, len(member), headers["WARC-Record-ID"], headers["WARC-Type"]])
                        offset += len(member)
                with create_file(f"{path}.index.jsonl") as target:
                    for entry in index:
                        target.write(json.dumps(entry).encode() + b"\n")
                yield pa.RecordBatch.from_pydict({"path": [path], "index_path": [f"{path}.index.jsonl"], "n_records": [len(index)]})

    return written_table(jobs.mapInArrow(rewrite, "path string, index_path string, n_records long"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` of every record, found by the index.

    Size and digest are those of the full payload, for revisits too.  Payloads
    that are there are checked against them.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.to_pylist():
                with open_file(archive["index_path"]) as file:
                    index = [json.loads(line) for line in file.read().splitlines()]
                with open_file(archive["path"]) as file:
                    for start in range(0, len(index), RECORDS_AT_ONCE):
                        rows = [_read_record(file, *entry[:2]) for entry in index[start : start + RECORDS_AT_ONCE]]
                        yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    partitions = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.repartition(partitions, "path").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    )


def _read_record(file: pa.NativeFile, offset: int, size: int) -> dict:
    file.seek(offset)
    member = io.BytesIO(zlib.decompress(file.read(size), GZIP))
    ((headers, block),) = read_records(member)
    head, _, payload = block.partition(b"\r\n\r\n")
    length = int(head.rpartition(b"Content-Length: ")[2])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha256:")
    if headers["WARC-Type"] == "response" and (len(payload) != length or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"the payload of {headers['WARC-Record-ID']} is damaged")
    return {
        "page_id": page_of(headers["WARC-Record-ID"]), "payload_bytes": length, "payload_digest": digest,
        "record_type": headers["WARC-Type"], "refers_to": page_of(headers.get("WARC-Refers-To")),
    }
