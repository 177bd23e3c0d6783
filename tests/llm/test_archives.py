import gzip
import hashlib

from cinelytics.llm import warc
from cinelytics.llm.files import pyarrow_uri


def test_archives_round_trip(spark, tmp_path):
    page = "<p>Grüße</p>" * 20
    rows = [(5, "http://a.example/", page), (3, "http://b.example/ x\r\ny", page), (9, None, page), (9, None, page), (1, "http://c.example/", None), (2, "u", ""), (4, "u", "short"), (6, "u", "short"), (None, "u", page), (7, "u", "y" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = f"file://{tmp_path}"
    records = warc.write_archives(pages, folder)
    archives = warc.normalise_archives(records, warc.revisits(records), folder)
    got = sorted(map(tuple, warc.read_archives(archives).collect()), key=str)

    def expected(page_id, html):
        payload = (html or "").encode()
        again = html == page and page_id != 3
        return page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", 3 if again else None

    assert got == sorted((expected(i, html) for i, _, html in rows), key=str)
    # Every record is a gzip member of its own, and the file is still one valid stream.
    total = 0
    for row in archives.collect():
        with gzip.open(row.path.removeprefix("file://")) as stream:
            total += sum(1 for _ in warc.read_records(stream))
    assert total == len(rows)


def test_no_pages(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    records = warc.write_archives(none, f"file://{tmp_path}")
    assert warc.read_archives(warc.normalise_archives(records, warc.revisits(records), f"file://{tmp_path}")).count() == 0


def test_spark_paths_as_pyarrow_spells_them():
    paths = {"s3a://bucket/a/b.warc": "s3://bucket/a/b.warc", "s3n://bucket/a": "s3://bucket/a", "s3://bucket/a": "s3://bucket/a", "file:///s3a/b": "file:///s3a/b", "/s3a/b": "/s3a/b", "hdfs://h:1/a": "hdfs://h:1/a"}
    assert {p: pyarrow_uri(p) for p in paths} == paths
