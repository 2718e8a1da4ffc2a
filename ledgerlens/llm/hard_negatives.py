"""Find hard negatives: rows of other labels that are close to an anchor, but not too close.

For contrastive training, an anchor is paired with its nearest rows of the same label, its
positives. Every positive opens a window of scores in which negatives are wanted: up
to a share of the positive's own score, so that false negatives stay out, and down to
another, so that the negatives remain hard.

The windows of one anchor overlap. Their upper limits cut all scores into slots that don't
overlap; every task keeps the best rows of each slot only. Since a window reaches from its
limit down, its answer lies in its own slot and those below, in falling order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ledgerlens.session import new_work_dir

#: Nearest rows of the same label that count as positives of an anchor.
POSITIVES = 5
#: Negatives per anchor and positive.
NEGATIVES = 10
#: A negative's score lies between these percentages of the positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90

_ANCHORS_PER_PASS = 8192
_TILE_CELLS = 1 << 21
_LARGEST_EXACT = 2.0**53
_RESULT = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


@dataclass
class _Anchors:
    """Some anchors: ids, labels, whole-number vectors, and per anchor the upper limits of its slots, falling."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    limits: np.ndarray


def _vectors(column: pa.Array) -> np.ndarray:
    return np.stack(column.to_numpy(zero_copy_only=False)) if len(column) else np.zeros((0, 0))


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, exact in double precision or refused."""
    if len(rows) and np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1] >= _LARGEST_EXACT:
        raise ValueError("components are too large for exact scores")
    return anchors @ rows.T


def _best_columns(scores: np.ndarray, keep: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``keep`` highest scores of each line, as (line, column); earlier columns win ties, -inf never does."""
    if scores.shape[1] > keep:
        least = np.partition(scores, scores.shape[1] - keep, axis=1)[:, -keep]
        lines, columns = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
    else:
        lines, columns = np.nonzero(scores > -np.inf)
    order = np.lexsort((columns, -scores[lines, columns], lines))
    lines, columns = lines[order], columns[order]
    nth = np.arange(len(lines)) - np.searchsorted(lines, lines)
    return lines[nth < keep], columns[nth < keep]


def _best_rows(rows: DataFrame, anchors: _Anchors, same_label: bool, keep: int) -> DataFrame:
    """Compare all rows with the anchors: ``(anchor_id, slot, id, score)``, the best ``keep`` of each slot.

    Every task keeps its best rows until its end, so that it sends few, however many it read.
    """
    shared = rows.sparkSession.sparkContext.broadcast(anchors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, best = shared.value, None
        for batch in batches:
            order = np.argsort(batch.column(0).to_numpy(), kind="stable")
            ids, labels = (batch.column(at).to_numpy()[order] for at in (0, 1))
            vectors = _vectors(batch.column(2))[order]
            found = [] if best is None else [best]
            tile = max(1, _TILE_CELLS // max(1, len(ids)))
            for begin in range(0, len(anchors.ids), tile):
                end = begin + tile
                scores = _scores(anchors.vectors[begin:end], vectors)
                alike = anchors.labels[begin:end, None] == labels
                allowed = alike == same_label
                if same_label:
                    allowed &= anchors.ids[begin:end, None] != ids
                limits = anchors.limits[begin:end]
                for slot in range(limits.shape[1]):
                    inside = allowed & (scores <= limits[:, slot, None])
                    if slot + 1 < limits.shape[1]:
                        inside &= scores > limits[:, slot + 1, None]
                    at, column = _best_columns(np.where(inside, scores, -np.inf), keep)
                    found.append(np.stack([at + begin, np.full(len(at), slot), ids[column],
                                           scores[at, column].astype(np.int64)]))
            merged = np.concatenate(found, axis=1)
            merged = merged[:, np.lexsort((merged[2], -merged[3], merged[1], merged[0]))]
            group = merged[0] * anchors.limits.shape[1] + merged[1]
            best = merged[:, np.arange(len(group)) - np.searchsorted(group, group) < keep]
        if best is not None:
            yield pa.RecordBatch.from_arrays([pa.array(anchors.ids[best[0]]), *map(pa.array, best[1:])],
                                             names=["anchor_id", "slot", "id", "score"])

    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return (rows.mapInArrow(run, "anchor_id long, slot long, id long, score long")
            .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= keep))


def mine(table: DataFrame, anchors: str, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding",
         label_col: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
         least_percent: int = LEAST_PERCENT, most_percent: int = MOST_PERCENT) -> DataFrame:
    """Mine negatives for the rows that the SQL condition ``anchors`` on ``id`` selects.

    Components count as whole numbers, ``floor(scale * component)``, so that scores (inner
    products) are exact; components too large for that fail the job. Rows with a
    null id, label, vector or component or a component that is not finite take no part,
    nor do vectors of another length than most.

    Returns ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``:
    for each anchor and each of its ``positives`` best other rows of its label, the best
    ``negatives`` rows of other labels inside the positive's window. Ties go to the smaller id.
    A positive without any such row is left out. Rows that repeat an id are candidates each,
    but one anchor: that with the smallest label. Other columns are ignored.

    All rows are compared with all anchors, in passes of a bounded number of anchors. A pass
    uses as many tasks as the session's default parallelism, so that each sees many rows.
    """
    spark = table.sparkSession
    rows = (table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                         F.col(vector_col).cast("array<double>").alias("vector"))
            .where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND "
                   "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double"))))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("vector") == (lengths["length"] if lengths else 0))
    chosen = rows.where(anchors)
    passes = -(-chosen.count() // _ANCHORS_PER_PASS)
    if not passes:
        return spark.createDataFrame([], _RESULT)
    dealt, path = rows.coalesce(spark.sparkContext.defaultParallelism), new_work_dir(spark, "hard-negatives")
    for part in range(passes):
        own = chosen.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == part).toPandas()
        own = own.sort_values(["id", "label"]).drop_duplicates("id")
        if own.empty:
            continue
        block = _Anchors(own["id"].to_numpy(), own["label"].to_numpy(), np.stack(own["vector"]),
                         np.full((len(own), 1), np.inf))
        near = _best_rows(dealt, block, True, positives).toPandas()
        block.limits = np.full((len(own), positives), -np.inf)
        block.limits[np.searchsorted(block.ids, near["anchor_id"]), near["nth"] - 1] = near["score"] * most_percent // 100
        pairs = spark.createDataFrame(near[["anchor_id", "id", "score"]],
                                      "anchor_id long, positive_id long, positive_score long")
        _in_windows(pairs, _best_rows(dealt, block, False, negatives), negatives, least_percent,
                    most_percent).write.mode("append").parquet(path)
    return spark.read.schema(_RESULT).parquet(path)


def _in_windows(pairs: DataFrame, by_slot: DataFrame, keep: int, least_percent: int, most_percent: int) -> DataFrame:
    """Answer the window of every positive from the best rows of the anchor's slots, in falling order."""
    falling = by_slot.groupBy("anchor_id").agg(
        F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "id"))).alias("falling"))
    inside = F.filter("falling", lambda row: (-100 * row["below"]).between(
        least_percent * F.col("positive_score"), most_percent * F.col("positive_score")))
    return (pairs.join(falling, "anchor_id").select("*", F.posexplode(F.slice(inside, 1, keep)).alias("nth", "row"))
            .select("anchor_id", "positive_id", (F.col("nth") + 1).alias("rank"), F.col("row.id").alias("negative_id"),
                    "positive_score", (-F.col("row.below")).alias("negative_score")))
