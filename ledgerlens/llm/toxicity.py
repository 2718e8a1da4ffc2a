"""Score texts for toxicity without holding mentions of a group of people against them.

Texts that attack people often name a group, so a plain classifier learns that the
group's name is toxic and then flags neutral texts about it. Here every labelled text
that names a group is also shown with another group's name in its place, and the
classifier pays for every difference between the two scores.

A text is described by the words it holds and by how its words begin, so that inflected
and compound forms of an insult count as well. Which of these matter is found by
counting them in the labelled texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.text_arrays import TextRun, find_words, lower_bytes, span_hashes, text_runs

#: Most texts of each label that a model is fitted on.
SAMPLE_ROWS = 4000
#: Most words and word beginnings that a model knows.
FEATURES = 4096
#: Weight of the penalty for score changes when groups are swapped.
SWAP_PENALTY = 1.0
#: From this score on a text counts as toxic.
TOXIC_SCORE = 0.5

#: Names of groups of people. Those of one line can stand for one another in a sentence.
IDENTITY_TERMS = (
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "lesbian", "bisexual", "transgender", "straight"),
    ("black", "white", "asian", "latino", "arab"), ("immigrants", "refugees", "foreigners", "locals"),
    ("christen", "muslime", "juden", "hindus", "buddhisten", "atheisten"), ("frauen", "männer"), ("frau", "mann"),
    ("ausländer", "flüchtlinge", "einheimische"),
    ("chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées"), ("femmes", "hommes"), ("femme", "homme"),
    ("immigrés", "réfugiés", "étrangers"),
    ("cristianos", "musulmanes", "judíos", "hindúes", "budistas", "ateos"), ("mujeres", "hombres"), ("mujer", "hombre"),
    ("inmigrantes", "refugiados", "extranjeros"),
)

_BEGINNINGS = (4, 5, 6)
_LEAST_TEXTS = 5
_NEXT_TERM = {term: terms[(at + 1) % len(terms)] for terms in reversed(IDENTITY_TERMS) for at, term in enumerate(terms)}
_ANY_TERM = re.compile(rf"\b({'|'.join(_NEXT_TERM)})\b", re.IGNORECASE)


@dataclass
class ToxicityModel:
    """A linear model over words and word beginnings, given by their hashes in ascending order."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def swap_groups(text: str, steps: int = 1) -> str:
    """Replace every name of a group by the one ``steps`` places further on in its line."""
    def other(match: re.Match) -> str:
        term = match[0].lower()
        for _ in range(steps):
            term = _NEXT_TERM[term]
        return term

    return _ANY_TERM.sub(other, text)


def _found_in(run: TextRun) -> tuple[np.ndarray, np.ndarray]:
    """The words and word beginnings of a run, as (row, hash)."""
    low = lower_bytes(run.data)
    words = find_words(run, low)
    rows, starts, ends, kinds = [words.rows], [words.starts], [words.ends], [np.zeros(len(words.rows), np.uint64)]
    for size in _BEGINNINGS:
        longer = np.flatnonzero(words.ends - words.starts > size)
        rows.append(words.rows[longer])
        starts.append(words.starts[longer])
        ends.append(words.starts[longer] + size)
        kinds.append(np.full(len(longer), size, np.uint64))
    return np.concatenate(rows), span_hashes(low, np.concatenate(starts), np.concatenate(ends)) ^ np.concatenate(kinds)


def _known_in(column: pa.Array, features: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Which known features each text holds, as (row, number of the feature), each pair once."""
    for run in text_runs(column):
        rows, hashes = _found_in(run)
        at = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
        known = features[at] == hashes
        pairs = np.unique((rows[known] + run.first_row) * len(features) + at[known])
        yield pairs // len(features), pairs % len(features)


def _telling_features(texts: DataFrame, of_label: dict[int, int], most: int) -> np.ndarray:
    """The features whose share of toxic texts differs most from their share of the others."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for texts in text_runs(batch.column(0)):
                rows, hashes = _found_in(texts)
                order = np.lexsort((rows, hashes))
                rows, hashes = rows[order], hashes[order]
                once = np.r_[True, (np.diff(hashes) != 0) | (np.diff(rows) != 0)][:len(rows)]
                rows, hashes = rows[once], hashes[once]
                begins = np.flatnonzero(np.r_[True, np.diff(hashes) != 0][:len(hashes)])
                if len(begins):
                    of_toxic = np.add.reduceat(toxic[texts.first_row + rows].astype(np.int64), begins)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes[begins].view(np.int64)), pa.array(of_toxic),
                         pa.array(np.diff(np.r_[begins, len(hashes)]))], names=["feature", "toxic", "texts"])

    toxic_share = of_label[1] / (of_label[0] + of_label[1])
    counts = (texts.mapInArrow(run, "feature long, toxic long, texts long")
              .groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
              .where(F.col("texts") >= _LEAST_TEXTS))
    surprise = F.abs(F.col("toxic") - toxic_share * F.col("texts")) / F.sqrt("texts")
    best = counts.orderBy(surprise.desc(), "feature").select("feature").limit(most).collect()
    return np.sort(np.array([r["feature"] for r in best], np.int64).view(np.uint64))


def _vectors(texts: DataFrame, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which features the texts hold, which they hold with groups swapped, and their labels."""
    def packed(column: pa.Array) -> pa.Array:
        holds = np.zeros((len(column), len(features)), bool)
        for rows, found in _known_in(column, features):
            holds[rows, found] = True
        return pa.array([x.tobytes() for x in np.packbits(holds, axis=1)], pa.binary())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                texts = batch.column(0).to_pylist()
                swapped = pa.array([swap_groups(text, 1 + len(text) % 2) for text in texts], pa.large_string())
                yield pa.RecordBatch.from_arrays([packed(batch.column(0)), packed(swapped), batch.column(1)],
                                                 names=["own", "swapped", "toxic"])

    found = texts.mapInArrow(run, "own binary, swapped binary, toxic int").toPandas()
    own, swapped = (np.unpackbits(np.frombuffer(b"".join(map(bytes, found[name])), np.uint8).reshape(len(found), -1),
                                  axis=1, count=len(features)) for name in ("own", "swapped"))
    return own, swapped, found["toxic"].to_numpy()


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        sample_rows: int = SAMPLE_ROWS, swap_penalty: float = SWAP_PENALTY) -> ToxicityModel:
    """Fit on at most ``sample_rows`` toxic texts and as many others.

    ``labels`` has the ids of labelled documents and 1 for toxic, 0 for others; null labels
    are left out. The sample is drawn by a hash of the id; its size and the number of
    features bound what the driver holds. The two labels keep their true shares. Where
    one of them has no texts, every text scores the share of toxic labels, or 0.5 without any.
    """
    known = labels.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("toxic")).where(
        "toxic IN (0, 1) AND id IS NOT NULL")
    shares = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    constant = ToxicityModel(np.zeros(1, np.uint64), np.zeros(1), {(0,): -40.0, (1,): 40.0}.get(tuple(shares), 0.0))
    if len(shares) < 2:
        return constant
    chosen = [known.where(f"toxic = {label}").orderBy(F.xxhash64("id", F.lit(29)), "id").limit(sample_rows)
              for label in shares]
    texts = (docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
             .join(F.broadcast(chosen[0].unionByName(chosen[1])), "id").select("text", "toxic"))
    features = _telling_features(texts, {label: min(count, sample_rows) for label, count in shares.items()}, FEATURES)
    if not len(features):
        return constant
    own, swapped, toxic = _vectors(texts, features)
    total = sum(shares.values())
    weights = np.where(toxic == 1, shares[1] / total / max((toxic == 1).sum(), 1),
                       shares[0] / total / max((toxic == 0).sum(), 1))
    return ToxicityModel(features, *fit_vectors(own, swapped, toxic, weights, swap_penalty))


def fit_vectors(own: np.ndarray, swapped: np.ndarray, toxic: np.ndarray, share: np.ndarray, swap_penalty: float,
                steps: int = 400, rate: float = 0.05, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Minimise the log loss plus ``swap_penalty`` times the squared change of the linear score by swapping groups.

    ``share`` weighs the texts. The change is averaged over the texts that name a group.
    """
    named = (own != swapped).any(axis=1)
    x = np.hstack([own, np.ones((len(own), 1))]).astype(np.float32)
    change = own[named].astype(np.float32) - swapped[named]
    w, first, second = (np.zeros(x.shape[1], np.float32) for _ in range(3))
    for step in range(1, steps + 1):
        chance = 1 / (1 + np.exp(-np.clip(x @ w, -40, 40)))
        gradient = (share * (chance - toxic)).astype(np.float32) @ x
        if len(change):
            gradient[:-1] += 2 * swap_penalty * (change @ w[:-1]) @ change / len(change)
        gradient[:-1] += decay * w[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        w = w - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:-1].astype(np.float64), float(w[-1])


def score_texts(model: ToxicityModel, column: pa.Array) -> np.ndarray:
    """Chance that each text is toxic, from 0 to 1."""
    value = np.full(len(column), model.bias)
    for rows, found in _known_in(column, model.features):
        value += np.bincount(rows, model.weights[found], len(column))
    return 1 / (1 + np.exp(-np.clip(value, -40, 40)))


def score(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: ``(id, score)``, one row per input row.

    A null text counts as empty and scores what a text without any telling word does.
    Repeated rows score alike; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(score_texts(shared.value, batch.column(0)))],
                                             names=["id", "score"])

    return docs.select(F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("id")).mapInArrow(
        run, "id long, score double")
