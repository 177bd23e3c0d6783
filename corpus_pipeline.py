"""From raw documents to training tokens, in five stages.

Texts of low quality go first, then exact copies, near copies and leaked
benchmark texts; what is left is encoded.  Each stage takes the documents that
the one before it kept and is written as Parquet, so a run that breaks off loses
one stage at most.

Null texts count as empty and null identifiers come through; documents may have
more columns, whatever their names.  Of rows with equal texts one stays.  Without
ratings every text passes the first stage, and without documents every stage
gives an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm import bpe, contamination, exact_dedup, quality, simhash
from cinelytics.llm.jobs import BYTE_BPE, graded, table, tokenizer_file
from cinelytics.operators.materialize import written_table


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that probably have the highest grade."""
    return quality.selected_documents(docs, quality.fit_quality_model(docs, graded(table(spark, data_dir, "labels"))))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.without_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with nearly the same fingerprint."""
    return simhash.without_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which no benchmark passage occurs."""
    return contamination.without_contaminated(docs, table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """``(doc_id, n_tokens, token_ids, decoded_sha256)``: the ids to train on, and a digest of the text they decode to."""
    decoded = bpe.encode_and_decode(docs, tokenizer_file(BYTE_BPE))
    return decoded.select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality", select_quality),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark contamination", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result of all stages for ``<data_dir>/documents.parquet``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written_table(stage(spark, docs, data_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
