import math
from collections import defaultdict

import numpy as np
import pytest

from cinelytics import jobs
from cinelytics.plans import vector_search


def share_found(rows, vectors, k=10):
    """Checks every row against brute force and returns the share that is as near as the true ``k`` nearest."""
    usable = {i: np.array(v, float) for i, v in vectors if v and all(c is not None and math.isfinite(c) for c in v) and any(v)}
    found = defaultdict(dict)
    for r in rows:
        found[r["vec_id"]][r["rank"]] = (r["neighbour_id"], r["similarity"])
    good = total = 0
    for length in {len(v) for v in usable.values()}:
        ids = [i for i, v in usable.items() if len(v) == length]
        unit = np.array([usable[i] / np.linalg.norm(usable[i]) for i in ids])
        cosines = unit @ unit.T
        place = {i: p for p, i in enumerate(ids)}
        for i in ids:
            others = np.sort(np.delete(cosines[place[i]], place[i]))[::-1][:k]
            got = [pair for _, pair in sorted(found.pop(i, {}).items())]
            assert len({n for n, _ in got}) == len(got) == len(others) and i not in dict(got)
            assert [s for _, s in got] == pytest.approx([cosines[place[i], place[n]] for n, _ in got], abs=1e-9)
            assert got == sorted(got, key=lambda g: (-g[1], g[0]))
            good += sum(s >= others[-1] - 1e-9 for _, s in got)
            total += len(got)
    assert not found
    return good / total


@pytest.mark.parametrize("rows_in_cell", [4_096, 100])
def test_most_true_neighbours_are_found(spark, odd_dir, monkeypatch, rows_in_cell):
    monkeypatch.setattr(vector_search, "ROWS_IN_CELL", rows_in_cell)
    vectors = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()]
    assert share_found(jobs.nearest_embeddings(spark, odd_dir).collect(), vectors) >= 0.9


def test_copies_other_lengths_and_vectors_without_direction(spark, tmp_path):
    random = np.random.default_rng(1)
    vectors = [(i, random.normal(size=4).tolist()) for i in range(60)]
    # Many copies of one vector, a pair and a single one of other lengths, and some of no use.
    vectors += [(100 + i, vectors[0][1]) for i in range(40)] + [(200, [1.0, 2.0]), (201, [2.0, 1.0]), (202, [1.0])]
    vectors += [(300, None), (301, []), (302, [0.0] * 4), (303, [math.nan] * 4), (304, [1.0, None, 0.0, 0.0]), (305, [math.inf, 0.0, 0.0, 0.0])]
    rows = vector_search.nearest_embeddings(spark.createDataFrame(vectors + vectors[:5], "vec_id long, embedding array<double>"), f"file://{tmp_path}/index").collect()
    assert share_found(rows, vectors) == 1
    # A later search finds the written index.
    one = vector_search.usable_vectors(spark.createDataFrame([(1, vectors[7][1])], "vec_id long, embedding array<double>")).select("key", "vector")
    near = vector_search.search_vector_index(one, 4, f"file://{tmp_path}/index/length-4", k=3).first()["near"]
    assert [-n["order"] for n in near] == pytest.approx([r["similarity"] for r in sorted(rows, key=lambda r: r["rank"]) if r["vec_id"] == 7][:3])
    assert [r["neighbour_id"] for r in sorted(rows, key=lambda r: r["rank"]) if r["vec_id"] == 105] == [0, *range(100, 105), *range(106, 110)]


def test_vectors_are_not_copied_for_each_cell_they_look_into(spark):
    random = np.random.default_rng(2)
    entries = spark.createDataFrame([(f"{i:03}", random.normal(size=4).tolist()) for i in range(300)], "key string, vector array<double>")
    pieces = vector_search._pieces(entries, np.eye(4), 3).collect()
    assert sorted(key for piece in pieces for key in piece["keys"]) == [f"{i:03}" for i in range(300)]
