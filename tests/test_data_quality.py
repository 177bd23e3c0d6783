import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from cinelytics import jobs
from cinelytics.plans import data_quality as dq
from tests.conftest import duck
from tests.helpers import assert_same_rows

CASES = [
    ("validate_ratings", dq.VALIDATE_RATINGS_SQL),
    ("dedupe_ratings", dq.DEDUPE_RATINGS_SQL),
    ("latest_rating_per_pair", dq.LATEST_RATING_PER_PAIR_SQL),
    ("unrated_movies", dq.UNRATED_MOVIES_SQL),
    ("orphan_ratings_report", dq.ORPHAN_RATINGS_REPORT_SQL),
    ("movies_without_genres", dq.MOVIES_WITHOUT_GENRES_SQL),
    ("duplicate_movie_ids_report", dq.DUPLICATE_MOVIE_IDS_REPORT_SQL),
    ("column_profile", dq.COLUMN_PROFILE_SQL),
    ("catalogue_rows_in_context", dq.CATALOGUE_ROWS_IN_CONTEXT_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duck(data_dir), sql)


def test_dedupe_movies_keeps_one_whole_row_per_id(spark, odd_dir):
    out = jobs.dedupe_movies(spark, odd_dir).collect()
    src = pq.read_table(f"{odd_dir}/movies.parquet").to_pylist()
    rows_by_id = defaultdict(set)
    for r in src:
        rows_by_id[r["movie_id"]].add(tuple(r.values()))
    assert len(out) == len(rows_by_id)
    for r in out:
        assert tuple(r) in rows_by_id[r["movie_id"]]


def test_duplicate_titles_against_python(spark, odd_dir):
    src = pq.read_table(f"{odd_dir}/movies.parquet", columns=["movie_id", "title"]).to_pylist()
    groups = defaultdict(set)
    for r in src:
        if r["title"] is not None:
            norm = " ".join(unicodedata.normalize("NFKC", r["title"]).casefold().split())
            groups[norm].add(r["movie_id"])
    want = {k: sorted(v) for k, v in groups.items() if len(v) >= 2}
    got = {r["norm_title"]: list(r["movie_ids"]) for r in jobs.duplicate_titles(spark, odd_dir).collect()}
    assert got == want
    assert want, "the odd folder has shared titles"


def test_duplicate_titles_laws(spark):
    # Invented titles: width, case, composition and spacing variants of one title.
    rows = [(1, "Ｃafé  Noir"), (2, "café noir "), (3, "CAFÉ NOIR"), (4, "Other"), (4, "Other"), (5, None)]
    df = spark.createDataFrame(rows, "movie_id bigint, title string")
    from cinelytics.plans.data_quality import duplicate_titles

    got = [(r["norm_title"], r["n_movies"], list(r["movie_ids"])) for r in duplicate_titles(df).collect()]
    assert got == [("café noir", 3, [1, 2, 3])]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_harmonised_genres_by_plain_counting(spark, data_root, folder):
    tags = [(r["movie_id"], r["genre"]) for r in pq.read_table(f"{data_root}/{folder}/movie_genres.parquet").to_pylist()]
    # Made-up spellings: full-width letters, inner white space, a tie between two cases.
    tags += [(1, "\uff24rama"), (1, " science\t Fiction "), (2, "Stra\u00dfe"), (2, "STRASSE"), (2, "")]
    rows = spark.createDataFrame(tags, "movie_id long, genre string")
    tidy = {g: " ".join(unicodedata.normalize("NFKC", g).split()) for _, g in tags}
    uses = Counter(tidy[g] for _, g in tags)
    names = {}
    for name in sorted(uses, key=lambda t: (-uses[t], t.encode())):
        names.setdefault(name.casefold(), name)
    want = Counter((m, names[tidy[g].casefold()]) for m, g in tags)
    spellings = dq.genre_spellings(rows)
    got = dq.harmonise_genre_tags(rows, spellings).collect()
    assert {(r.movie_id, r.genre): r.n_rows for r in got} == want and len(got) == len(want)
    assert {r.spelling: r.genre for r in spellings.collect()} == {g: names[t.casefold()] for g, t in tidy.items()}
