from collections import Counter

import pyarrow.parquet as pq
import pytest

from cinelytics import jobs
from tests.record_parser import reason, split_record, typed

FOLDERS = ["sf0.01", "odd"]


def lines_of(data_dir):
    return pq.read_table(f"{data_dir}/movie_lines.parquet").to_pylist()


# Invented records covering each way a record can fail or pass.
HAND_RECORDS = [
    (1, 1, '7,"Title, The","say ""hi""\nthen",2001-02-03T00:00:00.000Z,90.0,100,300,1.5'),
    (2, 1, '8,a"b,c,2001-02-03,x,1,2,3.0'),
    (3, 1, '9,"ab"c,d,2001-02-03,x,1,2,3.0'),
    (4, 1, '10,"never closed,2001-02-03,x,1,2,3.0'),
    (5, 2, "11,short,text,2001-02-03,x"),
    (6, 2, ",no id,text,2001-02-03,x,1,2,3.0"),
    (7, 2, '12,t,s,2001-02-03,x,"12,000",2,3.0'),
    (8, 2, "13,t,s,2001-02-03,x,n/a,2,3.0"),
    (9, 2, "14,t,s,2001-02-03,x,1.5e6,2,3.0"),
    (10, 2, "15,t,s,someday,x,1,2,3.0"),
    (11, 3, " 16,t,s,2001-02-03,x, 5 ,2,"),
    (12, 3, "17,t,s,2001-02-03,x,1,2,3.0,extra"),
    (13, 3, "18,t,,,,,,"),
    (14, 3, '19,"",s,2001-13-45,x,99999999999999999999,2,.5'),
]


def hand_lines(spark):
    return spark.createDataFrame(HAND_RECORDS, "line_no bigint, batch_id int, line string")


@pytest.mark.parametrize("folder", FOLDERS)
def test_convert_matches_plain_parser(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = sorted(tuple(r) for r in jobs.convert_movies_csv_to_parquet(spark, data_dir).collect())
    want = sorted(
        (r["line_no"], r["batch_id"], *typed(split_record(r["line"])))
        for r in lines_of(data_dir)
        if split_record(r["line"]) is not None
    )
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_matches_plain_parser(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = sorted(tuple(r) for r in jobs.quarantine_movie_records(spark, data_dir).collect())
    want = sorted(
        (r["line_no"], r["batch_id"], reason(r["line"]), r["line"]) for r in lines_of(data_dir) if reason(r["line"])
    )
    assert got == want


def expected_upsert(data_dir):
    movies = pq.read_table(f"{data_dir}/movies.parquet").to_pylist()
    latest = {}
    for r in lines_of(data_dir):
        if reason(r["line"]) is None:
            t = typed(split_record(r["line"]))
            if t[0] is None:
                continue
            k = (r["batch_id"], r["line_no"])
            if t[0] not in latest or k > latest[t[0]][0]:
                latest[t[0]] = (k, t)
    kept = [tuple(m.values()) for m in movies if m["movie_id"] not in latest]
    return sorted(kept + [v[1] for v in latest.values()], key=repr)


def test_upsert_in_one_go_equals_plain_merge(spark, odd_dir):
    got = sorted((tuple(r) for r in jobs.upsert_movies_from_deliveries(spark, odd_dir).collect()), key=repr)
    assert got == expected_upsert(odd_dir)


def expected_history(data_dir):
    per_movie = {}
    for r in lines_of(data_dir):
        if reason(r["line"]) is None:
            t = typed(split_record(r["line"]))
            if t[0] is not None:
                per_movie.setdefault(t[0], []).append((r["batch_id"], r["line_no"], t))
    out = []
    for mid, recs in per_movie.items():
        recs.sort()
        per_batch = {}
        for b, _, t in recs:
            per_batch[b] = t
        versions = []
        for b in sorted(per_batch):
            if not versions or versions[-1][1] != per_batch[b]:
                versions.append((b, per_batch[b]))
        for i, (b, t) in enumerate(versions):
            nxt = versions[i + 1][0] if i + 1 < len(versions) else None
            out.append((mid, b, nxt, nxt is None, t[1], t[5], t[6], t[7]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_version_history_matches_plain_history(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = sorted((tuple(r) for r in jobs.movie_version_history(spark, data_dir).collect()), key=repr)
    assert got == expected_history(data_dir)
    current = [g for g in got if g[3]]
    assert len(current) == len({g[0] for g in got})


def test_infer_csv_schema_reads_typed_columns(spark, odd_dir):
    df = jobs.infer_csv_schema(spark, odd_dir)
    assert df.columns[:8] == [f"_c{i}" for i in range(8)]
    assert df.count() > 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_change_preview_matches_plain_comparison(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    names = ["movie_id", "title", "synopsis", "release_date", "extra", "budget", "revenue", "popularity"]
    rows, newest, count = {}, {}, Counter()
    for m in pq.read_table(f"{data_dir}/movies.parquet").to_pylist():
        rows.setdefault(m["movie_id"], []).append(m)
    for r in sorted(lines_of(data_dir), key=lambda r: (r["batch_id"], r["line_no"])):
        if reason(r["line"]) is None and (t := typed(split_record(r["line"])))[0] is not None:
            newest[t[0]] = dict(zip(names, t))
            count[t[0]] += 1
    want = {}
    for i, new in newest.items():
        changed = sorted(c for c in names if all(m[c] != new[c] for m in rows[i])) if i in rows else []
        want[i] = ("changed" if changed else "same" if i in rows else "new", changed, count[i])
    got = jobs.delivery_change_preview(spark, data_dir).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == len(want)
