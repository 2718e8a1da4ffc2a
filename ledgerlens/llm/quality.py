"""Score texts for quality with a classifier learnt from good examples and unlabelled text.

Reliable labels exist for good texts; the rest of a crawl is unlabelled and
holds good and bad alike. The classifier therefore learns from trusted positives
and unlabelled text: it minimises the non-negative unbiased estimate of the
classification risk, which needs the share of good texts among the unlabelled.
That share is estimated from the data first.

Texts are described by their shape, not their words: how kinds of characters
follow one another and how often words repeat. This works in any language that
separates words by spaces.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.text_arrays import find_words, text_runs

#: Most texts that a model is fitted on, of each of the two kinds.
SAMPLE_ROWS = 8000
#: From this score on a text counts as good.
ACCEPT_SCORE = 0.3

_KINDS = 9
_REPEAT_DISTANCES = (1, 2, 3, 4, 6, 8, 12)
_FEATURES = _KINDS * _KINDS + len(_REPEAT_DISTANCES) + 3

_KIND = np.full(256, 5, np.uint8)
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t",
                                b".,;:'\"?()-")):
    _KIND[list(_bytes)] = _kind
_KIND[list(b"\n\r")] = 6
_KIND[ord("!")] = 7
_KIND[0x80:] = 8


@dataclass
class QualityModel:
    """A linear model over standardised features, with the estimated share of good texts."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    prior: float


def text_features(column: pa.Array) -> np.ndarray:
    """Describe every text of a string column; null and empty texts get zeros."""
    features = np.zeros((len(column), _FEATURES), np.float32)
    for run in text_runs(column):
        kinds = _KIND[run.data].astype(np.int64)
        words = find_words(run)
        for row in np.flatnonzero(np.diff(run.bounds)):
            own = kinds[run.bounds[row]:run.bounds[row + 1]]
            pairs = np.bincount(own[:-1] * _KINDS + own[1:], minlength=_KINDS**2)
            features[run.first_row + row, :_KINDS**2] = np.sqrt(pairs / len(own))
        at = _KINDS**2
        counts = np.bincount(words.rows, minlength=run.rows)
        rows = slice(run.first_row, run.first_row + run.rows)
        for distance in _REPEAT_DISTANCES:
            same = (words.hashes[distance:] == words.hashes[:-distance]) & (words.rows[distance:] == words.rows[:-distance])
            repeats = np.bincount(words.rows[distance:][same], minlength=run.rows)
            features[rows, at] = repeats / np.maximum(counts, 1)
            at += 1
        features[rows, at] = np.log1p(counts)
        features[rows, at + 1] = np.bincount(words.rows, words.ends - words.starts, run.rows) / np.maximum(counts, 1) / 10
        features[rows, at + 2] = counts / np.maximum(np.diff(run.bounds), 1)
    return features


def _sampled_features(docs: DataFrame, ids: DataFrame) -> np.ndarray:
    """Features of the documents whose ids are among the sampled ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes() for x in text_features(batch.column(0))], pa.binary())],
                                             names=["features"])

    found = docs.join(F.broadcast(ids), "id", "left_semi").select("text").mapInArrow(run, "features binary").collect()
    return np.frombuffer(b"".join(bytes(x[0]) for x in found), np.float32).reshape(-1, _FEATURES).astype(np.float64)


def _sample(ids: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` ids, chosen by a hash."""
    return ids.orderBy(F.xxhash64("id", F.lit(17)), "id").limit(rows)


def fit(docs: DataFrame, good_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on at most ``sample_rows`` known good documents and as many unlabelled ones.

    ``good_ids`` has one column, the ids of documents known to be good. The sample
    is drawn by a hash of the id; its bound is what the driver holds. Without any
    good or unlabelled document the model scores everything by the prior 0.5.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    good = good_ids.select(F.col(good_ids.columns[0]).cast("long").alias("id"))
    positive = _sampled_features(texts, _sample(good, sample_rows))
    unlabelled = _sampled_features(texts, _sample(texts.select("id"), sample_rows))
    return fit_features(positive, unlabelled)


def fit_features(positive: np.ndarray, unlabelled: np.ndarray) -> QualityModel:
    if not len(positive) or not len(unlabelled):
        width = positive.shape[1]
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0, 0.5)
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    p, u = ((x - mean) / scale for x in (positive, unlabelled))
    prior = class_prior(p, u)
    weights, bias = minimise_risk(p, u, prior)
    return QualityModel(mean, scale, weights, bias, prior)


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the share of positives among the unlabelled.

    A first classifier tells positives from unlabelled rows on one half of the
    data. On the other half, the share of unlabelled rows above a threshold,
    divided by that of positives, is at least the prior for any threshold and
    comes close to it where only positives score high. The smallest ratio, with an
    allowance for chance, is the estimate.
    """
    weights, bias = minimise_risk(positive[::2], unlabelled[::2], None)
    p, u = (np.sort(x[1::2] @ weights + bias) for x in (positive, unlabelled))
    if not len(p) or not len(u):
        return 0.5
    thresholds = np.quantile(p, np.linspace(0, 0.9, 91))
    of_p, of_u = (1 - np.searchsorted(x, thresholds) / len(x) for x in (p, u))
    allowance = np.sqrt(np.log(20) / 2) * (len(p)**-0.5 + len(u)**-0.5)
    best = np.argmin((of_u + allowance) / of_p)
    return float(np.clip(of_u[best] / of_p[best], 0.05, 0.98))


def minimise_risk(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None, steps: int = 600,
                  rate: float = 0.03, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Fit a linear model by the non-negative risk for a prior, or plain positive-against-unlabelled without one.

    The risk on negatives is that of the unlabelled less that of the positives
    among them. Where this estimate falls below zero the model has begun to fit
    noise, and the step goes back instead.
    """
    def sigmoid(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x, -40, 40)))

    p, u = (np.hstack([x, np.ones((len(x), 1))]) for x in (positive, unlabelled))
    w, first, second = np.zeros(p.shape[1]), np.zeros(p.shape[1]), np.zeros(p.shape[1])
    share = 0.5 if prior is None else prior
    for step in range(1, steps + 1):
        of_p, of_u = p @ w, u @ w
        up = -share * ((1 - sigmoid(of_p)) @ p) / len(p)
        down = sigmoid(of_u) @ u / len(u) * (0.5 if prior is None else 1)
        if prior is not None:
            down = down - prior * (sigmoid(of_p) @ p) / len(p)
            negative_risk = np.logaddexp(0, of_u).mean() - prior * np.logaddexp(0, of_p).mean()
            gradient = up + down if negative_risk >= 0 else -down
        else:
            gradient = up + down
        gradient[:-1] += decay * w[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def score_texts(model: QualityModel, column: pa.Array) -> np.ndarray:
    """Chance that each text is good, from 0 to 1; 0 for null and empty texts."""
    features = text_features(column)
    value = ((features - model.mean) / model.scale) @ model.weights + model.bias
    score = 1 / (1 + np.exp(-np.clip(value, -40, 40)))
    return np.where(features.any(axis=1), score, 0.0)


def _scorer(model_on_workers, text_at: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(score_texts(model_on_workers.value, batch.column(text_at)))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], scores], names=[*batch.schema.names[1:], "score"])

    return run


def score(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: ``(id, score)``, one row per input row; null and empty texts score 0."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("id"))
    return rows.mapInArrow(_scorer(shared, 0), "id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text",
              accept_score: float = ACCEPT_SCORE) -> DataFrame:
    """Leave out the documents that score below ``accept_score``; all columns stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score_texts(shared.value, batch.column(at))
            yield batch.filter(pa.array(scores >= accept_score))

    at = docs.columns.index(text_col)
    return docs.mapInArrow(run, docs.schema)
