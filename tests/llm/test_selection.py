import hashlib
import math
import os
import random
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from cinelytics.llm import contamination, lm_scoring, personal_data, quality
from cinelytics.llm.jobs import graded
from tests.llm.conftest import PASSAGE, WORDS


def read(spark, folder, name):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def test_quality_on_ratings_it_has_not_seen(spark, data_root, odd_docs, no_docs):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = quality.fit_quality_model(docs, graded(labels).where("doc_id % 3 > 0"))
    rated = quality.rated_documents(docs, model).join(labels.where("doc_id % 3 = 0"), "doc_id")
    kept = {(r.quality, r.toxic): r.share for r in rated.groupBy("quality", "toxic").agg(F.avg(F.col("selected").cast("int")).alias("share")).collect()}
    assert kept[1, 0] > 0.98 and kept[0, 0] < 0.1 and kept[1, 1] < 0.3
    assert quality.rated_documents(odd_docs, model).count() == odd_docs.count()
    assert quality.selected_documents(no_docs, model).columns == odd_docs.columns


def test_without_ratings_every_text_passes(odd_docs):
    ratings = odd_docs.select("doc_id", F.lit(1).alias("grade"))
    model = quality.fit_quality_model(odd_docs, ratings)
    assert quality.selected_documents(odd_docs, model).count() == odd_docs.count()


def test_quality_model_does_not_depend_on_how_repeated_rows_are_stored(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs, ratings = read(spark, folder, "documents"), graded(read(spark, folder, "labels"))
    # Texts made up for the test: one rated document many times, also with other texts and grades.
    first = ratings.orderBy("doc_id").first().doc_id
    more = spark.range(3_000).select(F.lit(first).alias("doc_id"), F.concat(F.lit("text of "), F.col("id") % 7).alias("text"))
    docs = docs.select("doc_id", "text").union(more)
    ratings = ratings.union(ratings.where(f"doc_id = {first}").select("doc_id", F.col("grade") + 1))
    models = [quality.fit_quality_model(d, r, sample_rows=60) for d, r in ((docs.repartition(3), ratings), (docs.orderBy(F.desc("text")).repartition(7), ratings.repartition(5)))]
    assert models[0].weights == models[1].weights and (models[0].thresholds == models[1].thresholds).all()


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def hits(text, items):
    found, leaked, w = set(), set(), words(text)
    for item_id, item in items:
        v = words(item)
        for start in range(max(1, len(v) - 9) if v else 0):
            window = v[start : start + 10]
            for at in range(len(w) - len(window) + 1):
                if w[at : at + len(window)] == window:
                    found.update(range(at, at + len(window)))
                    leaked.add(str(item_id))
    return len(w), len(found), len(leaked), hashlib.sha256(",".join(sorted(leaked)).encode()).hexdigest(), bool(found)


def test_contamination_by_brute_force(spark, odd_docs, no_docs):
    items = [(1, PASSAGE), (10, PASSAGE), (2, "short text"), (3, None), (4, "..."), (5, "À l'œuvre"), (6, "word " * 12), (7, "mu"), (8, " ".join(WORDS))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(tuple(r)[2:] + (str(r.doc_id),) for r in contamination.contamination(odd_docs, benchmark).collect())
    assert got == sorted(hits(r.text, items) + (str(r.doc_id),) for r in odd_docs.collect())
    clean = contamination.without_contaminated(odd_docs, benchmark)
    assert clean.columns == odd_docs.columns
    assert sorted(str(r.doc_id) for r in clean.collect()) == sorted(d for *_, leaked, d in got if not leaked)
    clashing = odd_docs.withColumnsRenamed({"words": "hit_id", "kept": "hit_key"})
    assert contamination.without_contaminated(clashing, benchmark).count() == clean.count()
    assert contamination.contamination(no_docs, benchmark).count() == 0
    assert contamination.without_contaminated(odd_docs, benchmark.limit(0)).count() == odd_docs.count()


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def certain(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            luhn = sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
            if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else 0, "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]:
                found.append(f"{kind}:{m.start()}:{m.end()}")
    return found


def test_certain_personal_data_by_brute_force(spark, no_docs):
    random.seed(6)
    # Made-up fragments of addresses and numbers.
    parts = ["a", "@", "b.c", ".", "_", "-", "+1", "1", "25", "256", "555", "4111111111111111", " ", "(", ")", "é", "😀", "0", "%", "a@b.co", "\n"]
    texts = {i: "".join(random.choices(parts, k=25)) for i in range(1500)} | {1500: None, 1501: "", 1502: "a@b.c 1.2.3.4 " * 700}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = personal_data.span_summary(personal_data.personal_data(docs)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = certain(texts[row.doc_id] or "")
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert set(spans) <= set(row.spans.split(",")) | {""}
        assert row.n_email == sum(s.startswith("email") for s in spans)
    assert personal_data.personal_data(no_docs).count() == 0


def test_long_mixed_strings_are_candidates(spark):
    # Made-up keys whose first digit or letter comes late.
    keys = ["k" * 60 + "7Q2x9", "4" * 60 + "k7"]
    texts = spark.createDataFrame([(f"token {k} end",) for k in keys] + [("k" * 200_000,)], "text string")
    found = texts.select(personal_data.located(F.col("text"), personal_data.CANDIDATE)["found"].alias("found")).collect()
    assert [r.found for r in found] == [[k] for k in keys] + [[]]


def made_up_spans(n):
    """Sentences with one made-up string each: ``(text, string, whether it is personal)``.  A third has no telling word before it."""
    rng = random.Random(11)

    def some(letters, k):
        return "".join(rng.choices(letters, k=k))

    digits, hexes, mixed = "0123456789", "0123456789abcdef", "abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789"
    kinds = [
        (True, ("call me at", "phone:", "Tel."), lambda: f"{some('23456789', 3)}-{some(digits, 3)}-{some(digits, 4)}"),
        (True, ("contact", "mail me:"), lambda: f"{some(mixed, 6)} [at] {some('abcdefg', 7)} [dot] org"),
        (True, ("password =", "token:", "the secret is"), lambda: "a7K" + some(mixed, 20) + "9x2"),
        (True, ("token =", "api key:"), lambda: "a1" + some(hexes, 38)),
        (False, ("commit", "sha1:", "checksum"), lambda: "b2" + some(hexes, 38)),
        (False, ("order no.", "invoice", "tracking number"), lambda: some("123456789", 14)),
        (False, ("ISBN", "isbn:"), lambda: f"978-3-{some(digits, 2)}-{some(digits, 6)}-{some(digits, 1)}"),
        (False, ("dated", "since"), lambda: f"20{some('01', 2)}-0{some('123456789', 1)}-1{some(digits, 1)}"),
        (False, ("file", "image"), lambda: f"holiday_photo-{some(digits, 4)}"),
    ]
    for i in range(n):
        personal, words, make = kinds[i % len(kinds)]
        found = make()
        # A file hash and a token look alike, so those always have their word.
        word = rng.choice(words) if len(found) == 40 or rng.random() < 2 / 3 else "then"
        yield f"{' '.join(rng.choices(WORDS, k=5))} {word} {found} {rng.choice(WORDS)}.", found, personal


def test_added_personal_data_is_told_from_other_strings(spark):
    cases = list(made_up_spans(1800))
    docs = spark.createDataFrame([(i, text) for i, (text, _, _) in enumerate(cases)], "doc_id long, text string")
    hits = {r.doc_id: {(s.start, s.end) for s in r.spans if not s.certain} for r in personal_data.personal_data(docs).collect()}
    found = [(text.index(string), text.index(string) + len(string)) in hits[i] for i, (text, string, _) in enumerate(cases)]
    right = sum(f and personal for f, (_, _, personal) in zip(found, cases))
    added = sum(map(len, hits.values()))
    assert right >= 0.9 * sum(personal for _, _, personal in cases)
    # Accepting every candidate would be right in four of nine cases.
    assert right >= 0.9 * added, (right, added)


def test_votes_show_which_labeler_to_trust():
    # Two labelers agree on 90 of 100 cases, the third votes at random.
    counts = {(1, 1, 1): 45, (1, 1, 0): 45, (0, 0, 1): 45, (0, 0, 0): 45, (1, 0, 1): 5, (0, 1, 0): 5}
    belief, rates = personal_data.reliabilities(counts)
    assert belief[1, 1, 0] > 0.9 and belief[0, 0, 1] < 0.1
    assert abs(rates[2][0] - rates[2][1]) < 0.2 < rates[0][0] - rates[0][1]


def test_language_models_prefer_texts_like_the_target(spark, odd_docs, no_docs):
    random.seed(3)
    first, second = WORDS[:10], WORDS[10:]
    rows = [(i, " ".join(random.choices(first if i % 2 else second, k=60))) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    wanted = docs.where("doc_id % 2 = 1 and doc_id < 200").select("doc_id")
    scores = {r.doc_id: r.score for r in lm_scoring.cross_entropy_difference(docs, wanted).collect()}
    # Documents from 200 on are held out.
    assert max(scores[i] for i in range(201, 400, 2)) < min(scores[i] for i in range(200, 400, 2))
    odd = lm_scoring.cross_entropy_difference(odd_docs, odd_docs.select("doc_id")).collect()
    assert len(odd) == odd_docs.count() and sum(r.score is None for r in odd) == 4
    assert lm_scoring.cross_entropy_difference(no_docs, wanted).count() == 0


def test_texts_are_scored_one_block_at_a_time(spark, monkeypatch, capsys):
    docs = spark.range(60).selectExpr("id doc_id", "concat_ws(' ', transform(sequence(1, 20), i -> 'w' || (id * i) % 17)) text")
    wanted = docs.where("doc_id % 3 = 0").select("doc_id")
    whole = {r.doc_id: r.score for r in lm_scoring.cross_entropy_difference(docs, wanted).collect()}
    monkeypatch.setattr(lm_scoring, "WORDS_IN_BLOCK", 40)
    scored = lm_scoring.cross_entropy_difference(docs, wanted)
    assert {r.doc_id: r.score for r in scored.collect()} == pytest.approx(whole)
    scored.explain()
    assert "FlatMapCoGroupsInArrow" in capsys.readouterr().out


def losses(texts):
    """``(mean loss of each text)`` under a model counted over the given texts, word by word."""
    def fit(known, vocabulary):
        single, double = Counter(), Counter()
        for w in known:
            single.update([".", *w] if w else [])
            double.update(pairwise([".", *w]))
        total = sum(single.values()) - single["."]
        return lambda w: sum(-math.log((double[b, x] + 50 * (single[x] + 1) / (total + vocabulary)) / (single[b] + 50)) for b, x in pairwise([".", *w])) / len(w)

    found = {i: text.split() for i, text in texts.items()}
    vocabulary = len({x for w in found.values() for x in w})
    models = [fit([w for i, w in found.items() if i in kept], vocabulary) for kept in (range(0, len(found), 3), found)]
    return {i: [m(w) for m in models] for i, w in found.items()}


def test_every_word_and_pair_has_its_own_count(spark):
    random.seed(8)
    # Made-up words, more than 50,000 of them and mostly rare, between a few frequent ones.
    texts = {i: " ".join(["of the", *(random.choice(["of the", "the", f"w{random.randrange(90_000)}", f"w{int(random.paretovariate(0.7)) % 90_000}"]) for _ in range(300))]) for i in range(900)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = lm_scoring.cross_entropy_difference(docs, docs.where("doc_id % 3 = 0").select("doc_id")).collect()
    want = losses(texts)
    assert len(got) == len(texts)
    for r in got:
        assert [r.target_loss, r.background_loss] == pytest.approx(want[r.doc_id], abs=1e-9)
        assert r.n_words == len(texts[r.doc_id].split())
