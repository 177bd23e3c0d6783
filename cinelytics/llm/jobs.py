"""One entry point for each operator: ``job(spark, data_dir)`` reads ``<data_dir>/<table>.parquet``.

Tokenizer files are taken from the folder that the environment variable
``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm import (
    bpe,
    clustering,
    contamination,
    exact_dedup,
    lm_scoring,
    personal_data,
    quality,
    quality_rules,
    simhash,
    token_counts,
    token_files,
    warc,
    whitening,
)
from cinelytics.sources.storage import new_run_dir

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
END_OF_DOCUMENT = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def graded(labels: DataFrame) -> DataFrame:
    """Grades from 0 to 2: one for sound text and one for a civil tone."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def web_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives, made seekable, and read back."""
    folder = new_run_dir(spark, "web-archives")
    records = warc.write_archives(table(spark, data_dir, "pages"), folder)
    return warc.read_archives(warc.normalise_archives(records, warc.revisits(records), folder))


def rate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is good enough to train on."""
    docs = table(spark, data_dir, "documents")
    return quality.rated_documents(docs, quality.fit_quality_model(docs, graded(table(spark, data_dir, "labels"))))


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    found = contamination.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.drop("text_key")


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.token_digests(table(spark, data_dir, "documents"), tokenizer_file(BYTE_BPE))


def score_by_language_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much closer every document is to well-rated ones than to the corpus."""
    wanted = table(spark, data_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    return lm_scoring.cross_entropy_difference(table(spark, data_dir, "documents"), wanted)


def token_id_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids written to seekable files, and read back."""
    docs = table(spark, data_dir, "documents")
    files = token_files.write_token_files(docs, tokenizer_file(WORD_BPE), new_run_dir(spark, "token-ids"), END_OF_DOCUMENT)
    return token_files.read_token_files(files, with_ids=False)


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens in every document under a unigram model."""
    return token_counts.count_tokens(table(spark, data_dir, "documents"), tokenizer_file(BYTE_RANKS))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicate_groups(table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.span_summary(personal_data.personal_data(table(spark, data_dir, "documents")))


def group_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts of every document, and which of them stays."""
    return exact_dedup.duplicate_groups(table(spark, data_dir, "documents"), keep="largest")


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the eight leading principal components, each with unit variance."""
    return whitening.whiten(table(spark, data_dir, "embeddings"))


def judge_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document, and whether the fixed and the learned quality rules keep it."""
    ratings = table(spark, data_dir, "labels").select("doc_id", (F.col("quality") == 1).alias("good"))
    return quality_rules.judged_documents(table(spark, data_dir, "documents"), ratings)


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with its distance from the centroid."""
    return clustering.cluster_vectors(table(spark, data_dir, "embeddings"))
