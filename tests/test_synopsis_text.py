import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cinelytics import jobs
from cinelytics.plans import synopsis_text as st
from tests.conftest import duck
from tests.helpers import assert_same_rows

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_term_frequency_matches_sql(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(jobs.synopsis_term_frequency_by_genre(spark, data_dir), duck(data_dir), st.SYNOPSIS_TERM_FREQUENCY_BY_GENRE_SQL)


def shingle_sets(data_dir):
    texts = {}
    for m in pq.read_table(f"{data_dir}/movies.parquet", columns=["movie_id", "synopsis"]).to_pylist():
        s = m["synopsis"]
        if s is None or len(re.findall(r"[^\W_]+", s.lower())) < 5:
            continue
        if m["movie_id"] not in texts or s < texts[m["movie_id"]]:
            texts[m["movie_id"]] = s
    out = {}
    for mid, s in texts.items():
        toks = re.findall(r"[^\W_]+", s.lower())
        out[mid] = {" ".join(toks[i:i + 5]) for i in range(len(toks) - 4)}
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_copy_groups_against_all_pairs(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    sets = shingle_sets(data_dir)
    ids = sorted(sets)
    truth = {}
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            inter = len(sets[a] & sets[b])
            if inter:
                j = inter / len(sets[a] | sets[b])
                if j >= 0.7:
                    truth[(a, b)] = j
    linked = {m: {m} for m in ids}
    for a, b in truth:
        if linked[a] is not linked[b]:
            linked[a] |= linked[b]
            for m in linked[b]:
                linked[m] = linked[a]
    rows = jobs.synopsis_copy_groups(spark, data_dir).collect()
    got = {r["movie_id"]: r["group_id"] for r in rows}
    assert len(rows) == len(got) and sorted(got) == ids
    sizes = Counter(got.values())
    for r in rows:
        assert r["n_movies"] == sizes[r["group_id"]] and r["group_id"] <= r["movie_id"] and r["group_id"] in linked[r["movie_id"]]
    strong = [p for p, j in truth.items() if j >= 0.9]
    if folder == "odd":
        assert strong, "the odd rows hold near copies"
    assert sum(got[a] == got[b] for a, b in strong) >= 0.9 * len(strong)


def test_no_link_at_the_threshold_is_missed(spark):
    # Made-up pairs of texts that share 28 of 40 shingles, a similarity of 0.7.
    rows = []
    for i in range(400):
        shared = [f"p{i}x{j}" for j in range(32)]
        rows += [(2 * i + side, " ".join([*shared, *(f"p{i}{'yz'[side]}{j}" for j in range(6))])) for side in (0, 1)]
    groups = st.synopsis_copy_groups(spark.createDataFrame(rows, "movie_id long, synopsis string")).collect()
    assert {(r.movie_id, r.group_id, r.n_movies) for r in groups} == {(i, i - i % 2, 2) for i in range(800)}


def test_shingles_are_never_broadcast(spark, tmp_path):
    # Made-up texts that compress to little, so their file looks small enough to broadcast.
    rows = [(i, " ".join(f"w{(i + j) % 50}" for j in range(60))) for i in range(200)]
    spark.createDataFrame(rows, "doc long, text string").write.parquet(str(tmp_path / "texts"))
    texts = spark.read.parquet(str(tmp_path / "texts"))
    docs = texts.select("doc", st.shingles(st.tokens(F.col("text"), st.LETTER_OR_DIGIT_RUN), st.SHINGLE_TOKENS).alias("sh"))
    plan = st._rarest_shingles(docs, 0.7)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin Inner" not in plan
