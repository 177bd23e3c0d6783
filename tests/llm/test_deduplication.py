import hashlib
import random
from collections import Counter

import xxhash

from cinelytics.llm import exact_dedup, simhash


def by_brute_force(rows, largest):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    out = Counter()
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = (max if largest else min)(known) if known else None
        digest = hashlib.sha256(text.encode()).hexdigest()
        for n, doc_id in enumerate(sorted(ids, key=lambda i: i != keep)):
            out[doc_id, keep, len(ids), n == 0, digest] += 1
    return out


def test_exact_groups_of_odd_rows(odd_docs):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    for keep in ("largest", "smallest"):
        got = exact_dedup.duplicate_groups(odd_docs, keep=keep).collect()
        assert Counter(map(tuple, got)) == by_brute_force(rows, keep == "largest")


def test_a_text_with_most_rows_spans_partitions(spark):
    texts = ["the same text"] * 3000 + [f"text {i % 700}" for i in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = exact_dedup.duplicate_groups(docs, keep="largest").collect()
    assert Counter(map(tuple, got)) == by_brute_force(list(enumerate(texts)), True)
    kept = exact_dedup.without_duplicates(docs, keep="largest").collect()
    assert sorted(r.doc_id for r in kept) == sorted(r.doc_id for r in got if r.kept)


def test_distinct_rows_keep_all_columns(odd_docs, no_docs):
    kept = exact_dedup.without_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert Counter(r.text or "" for r in kept.collect()) == Counter({r.text or "" for r in odd_docs.collect()})
    assert exact_dedup.without_duplicates(no_docs).count() == exact_dedup.duplicate_groups(no_docs).count() == 0


def slow_fingerprint(text, size):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints(odd_docs):
    for row in odd_docs.collect():
        assert simhash.fingerprint(row.text, 3) == slow_fingerprint(row.text, 3)


def test_links_join_exactly_the_fingerprints_within_two_bits(spark):
    random.seed(5)
    found = {0}
    for _ in range(60):
        value = random.getrandbits(64)
        for _ in range(random.randint(0, 12)):
            found.add(value)
            value ^= sum(1 << b for b in random.sample(range(64), random.randint(1, 3)))
        found.add(value)
    found = sorted(found)
    signed = [v - (1 << 64) if v >> 63 else v for v in found]
    links = simhash.fingerprint_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))

    def groups(pairs):
        group = {v: {v} for v in signed}
        for a, b in pairs:
            if group[a] is not group[b]:
                group[a] |= group[b]
                for v in group[b]:
                    group[v] = group[a]
        return {frozenset(g) for g in group.values()}

    near = [(a, b) for a, x in zip(signed, found) for b, y in zip(signed, found) if a < b and (x ^ y).bit_count() <= 2]
    got = [tuple(r) for r in links.collect()]
    assert set(map(tuple, map(sorted, got))) <= set(near)
    assert groups(got) == groups(near)


def test_near_groups_of_odd_rows(odd_docs, no_docs):
    got = {(r.doc_id, r.text_key): r.component_id for r in simhash.near_duplicate_groups(odd_docs).collect()}
    assert {got[k] for k in got if k[0] in (1, 2, 3)} == {1}  # texts without words
    assert {got[k] for k in got if k[0] in (5, 11)} == {4}
    kept = simhash.without_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    # Identical rows count as one document and stay together.
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id) == [1, 4, 4, 4, 6, 7, 8, 9, 10]
    assert simhash.without_near_duplicates(no_docs).count() == 0
    clashing = odd_docs.withColumnsRenamed({"words": "kept_id", "fingerprint": "kept_text"})
    again = simhash.without_near_duplicates(clashing)
    assert again.columns == clashing.columns and sorted(map(str, again.collect())) == sorted(str(r) for r in kept.withColumnsRenamed({"words": "kept_id", "fingerprint": "kept_text"}).collect())
