import datetime
import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cinelytics import jobs
from cinelytics.plans.exports import read_ratings_export
from cinelytics.sources.schemas import MOVIE_COLUMNS

FOLDERS = ["sf0.01", "odd"]


def source_rows(data_dir, table):
    return Counter(tuple(r.values()) for r in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist())


@pytest.mark.parametrize("folder", FOLDERS)
def test_csv_round_trip_is_exact(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = Counter(tuple(r) for r in jobs.csv_parquet_round_trip(spark, data_dir).collect())
    assert got == source_rows(data_dir, "movies")


def test_csv_round_trip_edge_text(spark, tmp_path):
    from cinelytics.plans.exports import csv_parquet_round_trip
    from cinelytics.sources.schemas import MOVIES

    # Invented rows with every kind of awkward text.
    rows = [
        (1, 'Beta, "The"', "tail ", datetime.date(2000, 1, 1), "", 0, 3_000_000_000, 1.5),
        (2, " lead", "two\nlines\tand\r\nmore", None, None, None, -5, None),
        (3, "", '""', datetime.date(1900, 12, 31), "95.0", 1, 2, 1e-7),
    ]
    df = spark.createDataFrame(rows, MOVIES)
    got = Counter(tuple(r) for r in csv_parquet_round_trip(spark, df, str(tmp_path / "m.csv")).collect())
    assert got == Counter(rows)


@pytest.mark.parametrize("folder", FOLDERS)
def test_json_lines_parse_back(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    lines = [r["line"] for r in jobs.export_json_lines(spark, data_dir).collect()]
    parsed = Counter()
    for line in lines:
        obj = json.loads(line)
        assert "\n" not in line
        assert [k for k in MOVIE_COLUMNS if k in obj] == list(obj)
        d = obj.get("release_date")
        parsed[tuple(
            datetime.date.fromisoformat(d) if k == "release_date" and d is not None else obj.get(k)
            for k in MOVIE_COLUMNS
        )] += 1
    assert parsed == source_rows(data_dir, "movies")


@pytest.mark.parametrize("folder", FOLDERS)
def test_partitioned_export_reads_back(spark, data_root, folder, tmp_path):
    from cinelytics.plans.exports import partitioned_ratings_export

    data_dir = f"{data_root}/{folder}"
    out = str(tmp_path / "ratings")
    df = partitioned_ratings_export(spark, spark.read.parquet(f"{data_dir}/ratings.parquet"), out)
    src = pq.read_table(f"{data_dir}/ratings.parquet").to_pylist()
    want = Counter(tuple(r.values()) + (r["rated_at"].year,) for r in src)
    got = Counter(tuple(v.replace(tzinfo=datetime.timezone.utc) if isinstance(v, datetime.datetime) else v for v in r) for r in df.collect())
    assert got == want
    one = read_ratings_export(spark, out, 2005)
    assert one.count() == sum(1 for r in src if r["rated_at"].year == 2005)
    assert one.inputFiles() and all("/rated_year=2005/" in f for f in one.inputFiles())


def test_job_export_has_every_row(spark, odd_dir):
    assert jobs.partitioned_ratings_export(spark, odd_dir).count() == spark.read.parquet(f"{odd_dir}/ratings.parquet").count()


def test_export_replaces_same_partitions_only(spark, odd_dir, tmp_path):
    from cinelytics.plans.exports import partitioned_ratings_export

    # The second export holds ten rows of 2005 only: it replaces 2005 and leaves other years.
    ratings = spark.read.parquet(f"{odd_dir}/ratings.parquet")
    folder = str(tmp_path / "ratings")
    partitioned_ratings_export(spark, ratings, folder)
    only_2005 = ratings.where(F.year("rated_at") == 2005).limit(10)
    out = partitioned_ratings_export(spark, only_2005, folder)
    assert out.count() == ratings.count() - ratings.where(F.year("rated_at") == 2005).count() + 10
    assert read_ratings_export(spark, folder, 2005).count() == 10
    assert read_ratings_export(spark, folder, 2006).count() == ratings.where(F.year("rated_at") == 2006).count()


def test_write_parquet_refuses_an_existing_table(spark, tmp_path):
    from cinelytics.sources.sinks import write_parquet

    df = spark.createDataFrame([(1, 2001), (2, 2002)], "id bigint, year int")
    path = str(tmp_path / "t")
    write_parquet(df, path, ["year"])
    assert sorted(r["year"] for r in spark.read.parquet(path).collect()) == [2001, 2002]
    with pytest.raises(Exception):
        write_parquet(df, path)


def test_line_breaks_of_every_kind_survive_the_round_trip(spark):
    from cinelytics.plans.exports import csv_parquet_round_trip
    from cinelytics.sources.schemas import MOVIES
    from cinelytics.sources.storage import new_run_dir

    # Invented texts, that with CR LF first in its file.
    rows = [(i, text, None, None, None, None, None, None) for i, text in enumerate(["a\r\nb", "a\rb", "a\nb", "a\r"])]
    movies = spark.createDataFrame(rows, MOVIES).coalesce(1)
    back = csv_parquet_round_trip(spark, movies, new_run_dir(spark, "test-line-breaks") + "/movies.csv")
    assert sorted(map(tuple, back.collect())) == sorted(rows)
