"""The operations of this subpackage applied to a folder of tables.

Each job takes ``(spark, tables_dir)``, reads ``<table>.parquet`` from that folder
and returns a DataFrame.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerlens.llm import (chat_formatting, decontamination, hard_negatives, language_id, licenses,
                            nearest_neighbours, phrases, quality, secrets, sentencepieces, similarity_join, toxicity,
                            url_filters)
from ledgerlens.llm.storage import share_code


#: A merge-type SentencePiece model in the folder that TOKENIZER_DIR names.
PIECES_FILE = "piece_bpe_32k.model"

#: Which language sections of which sites are wanted.
SITE_RULES = [url_filters.Rule(*rule) for rule in (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"),
    ("block", "net/fr/"))]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    share_code(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(doc_id: Column, folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by a checksum of its id."""
    return F.crc32(doc_id.cast("string")) % folds


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> quality.QualityModel:
    """Learn from the good documents of ``labels`` outside the held-out fold, and from unlabelled text."""
    labels = _table(spark, tables_dir, "labels").where((F.col("quality") == 1) & (fold(F.col("doc_id"), 5) != 0))
    return quality.fit(docs.where(fold(F.col("doc_id"), 5) != 0), labels.select("doc_id"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, and whether it counts as good."""
    docs = _table(spark, tables_dir, "documents")
    scored = quality.score(docs, quality_model(spark, docs, tables_dir))
    return scored.select(F.col("id").alias("doc_id"), (fold(F.col("id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= quality.ACCEPT_SCORE).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones outside the held-out fold."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").where(fold(F.col("doc_id"), 5) != 0)
    scored = toxicity.score(docs, toxicity.fit(docs, labels))
    return scored.select(F.col("id").alias("doc_id"), (fold(F.col("id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted"))


def language_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.mine_phrases(_table(spark, tables_dir, "documents"))


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class of near-copies of every document, with its links to other texts and its exact copies."""
    classes = similarity_join.similarity_classes(_table(spark, tables_dir, "documents"))
    return classes.withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from the labelled documents outside the held-out fold."""
    docs = _table(spark, tables_dir, "documents")
    model = language_id.fit(docs.where(fold(F.col("doc_id"), 4) != 2))
    return language_id.identify(docs, model).select(
        F.col("id").alias("doc_id"), (fold(F.col("id"), 4) == 2).alias("held_out"),
        F.col("language").alias("lang_pred"), "score")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with its numbers, names and units changed."""
    found = decontamination.benchmark_matches(_table(spark, tables_dir, "documents"),
                                              _table(spark, tables_dir, "benchmark"))
    return found.withColumnRenamed("id", "doc_id")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as tokens, with a tenth of the candidate merges skipped, anew for each word of each document."""
    return tokenised(_table(spark, tables_dir, "documents"))


def tokenised(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document: ``(doc_id, variant, n_tokens, tokens)``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = sentencepieces.load_vocabulary(os.path.join(folder, PIECES_FILE))
    return sentencepieces.encode(docs, vocabulary).select(
        F.col("id").alias("doc_id"), "variant", F.coalesce(F.size("tokens"), F.lit(0)).alias("n_tokens"), "tokens")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the known forms, and all spans."""
    docs = secrets.with_secret_spans(_table(spark, tables_dir, "documents").select("doc_id", "text"), spans_col="found")

    def count(kind: int) -> Column:
        return F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long")

    counts = [count(kind).alias(f"n_{name}") for kind, name in enumerate(secrets.KNOWN_FORMS)]
    known = F.filter("found", lambda s: s["kind"] < len(secrets.KNOWN_FORMS))
    return docs.select("doc_id", *counts, F.sha2(secrets.spans_as_text(known), 256).alias("base_sha256"),
                       secrets.spans_as_text(F.col("found")).alias("spans"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that documents name."""
    return licenses.license_notices(_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to keep by the site rules and those on their aliases."""
    return url_filters.judge_pages(_table(spark, tables_dir, "pages"), SITE_RULES).withColumnRenamed("id", "page_id")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    found = nearest_neighbours.nearest(_table(spark, tables_dir, "embeddings"), "id % 20 = 0")
    return found.withColumnRenamed("id", "vec_id")


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth embedding and each of its five nearest of the same label."""
    share_code(embeddings.sparkSession)
    return hard_negatives.mine(embeddings, "id % 100 = 0")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and read them back: what each training text holds, as counts and digests.

    ``turns_sha256`` covers the role and text of every turn, ``loss_sha256`` the text
    that the model learns to write.
    """
    share_code(turns.sparkSession)
    return chat_formatting.format_conversations(turns).mapInArrow(
        _read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                    "formatted_chars long")


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conversation, formatted, learnt in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            turns = chat_formatting.read_turns(formatted)
            lines = "".join(f"{role}\n{text}\n" for role, text in turns)
            learnt_text = chat_formatting.read_learnt(formatted, [(span["start"], span["end"]) for span in learnt])
            rows.append((conversation, len(turns), hashlib.sha256(lines.encode()).hexdigest(), len(learnt_text),
                         hashlib.sha256(learnt_text.encode()).hexdigest(), len(formatted)))
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows], pa.schema(
            [(name, pa.string() if "sha256" in name else pa.int64()) for name in names]))
