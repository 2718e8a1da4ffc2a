"""Guess the language of texts by prediction by partial matching over bytes.

For each language the training texts give counts of how often a symbol follows
the one and the two symbols before it. Under these frozen counts a text has an
exact code length in every language: a symbol seen in its context costs its
share there; an unseen one costs an escape, then its price in the next shorter
context. The language that codes the text in the fewest bits wins.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.llm.text_arrays import lower_bytes, text_runs

UNDETERMINED = "und"
SYMBOLS = 64

# Symbol 0 stands for everything between letters, 1 to 26 for a to z. The bytes
# of other scripts' letters share the rest.
_SYMBOL = np.zeros(256, np.uint8)
_SYMBOL[ord("a"):ord("z") + 1] = np.arange(1, 27)
_SYMBOL[0x80:] = 27 + np.arange(128) % 37


@dataclass
class LanguageModel:
    """Languages, and the bits that each of them charges for every (symbol, symbol, next symbol)."""

    languages: list[str]
    bits: np.ndarray


def _contexts(run) -> np.ndarray:
    """Each byte's symbol with the two before it, as one number; a text starts after a gap."""
    symbols = _SYMBOL[lower_bytes(run.data)].astype(np.int32)
    before, two_before = np.zeros_like(symbols), np.zeros_like(symbols)
    before[1:], two_before[2:] = symbols[:-1], symbols[:-2]
    starts = run.bounds[:-1][np.diff(run.bounds) > 0]
    before[starts] = two_before[starts] = 0
    second = starts + 1
    two_before[second[second < len(symbols)]] = 0
    return (two_before * SYMBOLS + before) * SYMBOLS + symbols


def fit(labelled: DataFrame, text_col: str = "text", language_col: str = "lang") -> LanguageModel:
    """Count symbols in context over all labelled texts, whole.

    Rows with a null text or language teach nothing. Counts are summed inside
    tasks first; the driver gets at most one number per language and context.
    """
    rows = labelled.select(F.col(language_col).cast("string").alias("language"), F.col(text_col).alias("text")).where(
        "language IS NOT NULL AND text IS NOT NULL")
    counted = (rows.mapInArrow(_count_contexts, "language string, context int, n long")
               .groupBy("language", "context").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["language"].unique())
    bits = np.zeros((SYMBOLS**3, len(languages)), np.float32)
    for k, language in enumerate(languages):
        own = counted[counted["language"] == language]
        counts = np.zeros(SYMBOLS**3)
        counts[own["context"]] = own["n"]
        bits[:, k] = code_lengths(counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)).ravel()
    return LanguageModel(languages, bits)


def code_lengths(counts: np.ndarray) -> np.ndarray:
    """Bits for each symbol after each two symbols, from counts[two before, before, symbol].

    A context that had n symbols, d of them different, gives a symbol seen c times
    the share c / (n + d) and the escape d / (n + d). A context never seen passes
    to the shorter one for free; below the shortest all symbols cost the same.
    """
    bits = np.full(SYMBOLS, np.log2(SYMBOLS))
    for seen in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        total = seen.sum(axis=-1, keepdims=True)
        kinds = (seen > 0).sum(axis=-1, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            own, escape = -np.log2(seen / (total + kinds)), -np.log2(kinds / (total + kinds))
        bits = np.where(total == 0, bits, np.where(seen > 0, own, escape + bits))
    return bits


def _count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch.column(0).dictionary_encode()
        which = languages.indices.to_numpy()
        for k, language in enumerate(languages.dictionary.to_pylist()):
            counts = np.zeros(SYMBOLS**3, np.int64)
            for run in text_runs(batch.column(1).filter(pa.array(which == k))):
                counts += np.bincount(_contexts(run), minlength=SYMBOLS**3)
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(seen), pa.string()),
                                              pa.array(seen.astype(np.int32)), pa.array(counts[seen])],
                                             names=["language", "context", "n"])


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every text, as ``(id, language, score)``, one row per input row.

    ``score`` is the chance of that language if each were equally likely before
    reading, from 0 to 1. Texts that are null or have no letter, and all texts if
    the model knows no language, are ``und`` with score 0. Ties go to the language
    that comes first by name.
    """
    model_on_workers = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), has_letter(F.col(text_col)).alias("readable"),
                       F.col(text_col).alias("text"))
    return rows.mapInArrow(_identifier(model_on_workers), "id long, language string, score double")


def _identifier(model_on_workers) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: LanguageModel = model_on_workers.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            bits = np.zeros((batch.num_rows, max(1, len(model.languages))))
            for part in text_runs(batch.column(2)) if model.languages else ():
                filled = np.flatnonzero(np.diff(part.bounds))
                if len(filled):
                    bits[part.first_row + filled] = np.add.reduceat(
                        model.bits[_contexts(part)], part.bounds[filled], axis=0, dtype=np.float64)
            best = bits.argmin(axis=1)
            score = 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)
            known = batch.column(1).to_numpy(zero_copy_only=False) & bool(model.languages)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names[np.where(known, best, -1)], pa.string()),
                 pa.array(np.where(known, score, 0.0))], names=["id", "language", "score"])

    return run
