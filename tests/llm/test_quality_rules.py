import os
import re
from collections import Counter

from pyspark.sql import functions as F

from cinelytics.llm import quality_rules
from tests.llm.conftest import WORDS

# Texts made up for the test: repeated lines and passages that overlap, touch or stand apart.
REPEATS = [
    " ".join(WORDS[:7] + WORDS[:6]), " ".join(WORDS[:5] * 2 + WORDS[5:]), "a " * 9, "a b c d e f a b c d", " ".join(WORDS + ["x"] + WORDS[3:9]),
    "one\n \none\ntwo\n\none\n one\ntwo", "#1 $5 & 50% <b>|</b> *", "a b c\x0bd\x0ce", "\x00 \x1f", "é é\né é",
]


def brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    repeated = {at + k for at, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed


def test_statistics_by_brute_force(spark, odd_docs, no_docs):
    more = spark.createDataFrame([(100 + i, t, "a", 1, False) for i, t in enumerate(REPEATS)], odd_docs.schema)
    docs = odd_docs.union(more)
    ratings = docs.select("doc_id", F.lit(True).alias("good"))
    got = quality_rules.judged_documents(docs, ratings).collect()
    assert sorted((str(r.doc_id), *r[1:7]) for r in got) == sorted((str(r.doc_id), *brute_force(r.text)) for r in docs.collect())
    assert all(r.rule is None and r.kept != r.base_failed for r in got)
    assert quality_rules.judged_documents(no_docs, ratings).count() == 0


def test_rules_on_ratings_they_have_not_seen(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in ("documents", "labels"))
    ratings = labels.select("doc_id", (F.col("quality") == 1).alias("good"))
    judged = quality_rules.judged_documents(docs, ratings.where("doc_id % 3 > 0")).join(ratings.where("doc_id % 3 = 0"), "doc_id")
    found = {r.good: r for r in judged.where("n_words >= 10").groupBy("good").agg(F.avg(F.col("kept").cast("int")).alias("kept"), F.count("rule").alias("by_rule")).collect()}
    assert found[True].kept > 0.99 and found[False].kept < 0.1 and found[False].by_rule > 50


def test_conditions_are_combined_and_read_well(spark):
    # Long words are bad only where symbols are many; every other combination is sound.
    rows = [(i, *((1.0, 9.0), (0.0, 9.0), (1.0, 3.0), (0.0, 3.0))[i % 4], i % 4 > 0) for i in range(800)]
    made = spark.createDataFrame(rows, "doc_id long, symbols double, chars double, good boolean")
    statistics = made.select(
        "doc_id", F.lit(20).alias("n_words"), (20 * F.col("chars")).alias("word_chars"), (20 * F.col("symbols")).alias("n_symbols"),
        *[F.lit(0).alias(c) for c in ("n_exclamations", "n_capitals", "n_digits", "n_dup_lines", "n_repeat_words")], F.lit(1).alias("n_lines"),
    )
    # Nulls and ratings of unknown texts don't count.
    ratings = made.select("doc_id", "good").union(spark.createDataFrame([(None, False), (3, None), (9999, False)], "doc_id long, good boolean"))
    rules = quality_rules.learn_rules(statistics, ratings)
    assert [set(quality_rules.in_words(r).split(" AND ")) for r in rules] == [{"symbols_per_word >= 1", "chars_per_word >= 9"}]
    judged = statistics.select("doc_id", quality_rules.verdict(rules).alias("rule")).collect()
    assert all((r.rule == 1) == (r.doc_id % 4 == 0) for r in judged)
    assert quality_rules.learn_rules(statistics, ratings.where("good")) == []
