"""Prepare a crawl for training: from raw documents to tokens, in five stages.

Every stage works on all documents that its predecessor kept. ``STAGES`` lists their
names and functions; each takes the session, the documents and the folder of tables, and
returns the documents for the next stage. The last one returns tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import decontamination, jobs, quality, secrets, similarity_join
from ledgerlens.llm.storage import share_code, stored


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    share_code(spark)
    return quality.keep_good(docs, jobs.quality_model(spark, docs, tables_dir))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of copies and near-copies."""
    share_code(spark)
    return similarity_join.one_of_each_class(docs)


def leave_out_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark question, also with its parameters changed."""
    share_code(spark)
    return decontamination.without_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return secrets.redact_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts as tokens: ``(doc_id, variant, n_tokens, tokens)``."""
    share_code(spark)
    return jobs.tokenised(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near_copies", keep_one_of_near_copies),
    ("decontamination", leave_out_benchmarks),
    ("secrets", redact_secrets),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written as Parquet before the next one reads it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
