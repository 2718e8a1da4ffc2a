"""Idempotent micro-batch outputs.

Streams write into snapshot tables (``plans.stored_table``), one delta per
micro-batch, recorded with the stream's checkpoint and the batch id. A batch
replayed after a failure is recognised and skipped, and a table recorded by
another stream is refused.

Running aggregates emit only the groups a batch changed. Those updates go to a
snapshot table as one delta per batch (tagged with the batch id); reading
resolves, per key, the row of the latest batch, and every few batches the
resolved result is compacted into a new snapshot, so reads stay in proportion
to the number of groups rather than the number of batches. A replayed batch
id that is already recorded is skipped.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.plans.stored_table import SnapshotTable

COMPACT_EVERY = 8


def _latest_rows(keys: list[str], rows: DataFrame) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return rows.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def update_table(spark: SparkSession, folder: str, keys: list[str]) -> SnapshotTable:
    """The table of per-key updates at ``folder``, resolved to the latest row per key."""
    return SnapshotTable(spark, folder, resolve=partial(_latest_rows, keys), keys=keys)


def batch_marker(checkpoint: str, batch_id: int) -> str:
    return f"{checkpoint}|{batch_id}"


def last_batch(table: SnapshotTable, checkpoint: str) -> int:
    """The last batch id recorded in ``table`` by the stream with ``checkpoint`` (-1 if none).

    A table is written by one stream: a table recorded under another
    checkpoint is refused, since that stream's batch ids mean other data.
    """
    last = table.last_commit()
    if last is None or not last.marker:
        return -1
    owner, _, batch = last.marker.rpartition("|")
    if owner != checkpoint:
        raise ValueError(f"{table.root} is written by the stream checkpointed at {owner}, not {checkpoint}")
    return int(batch)


def record_updates(table: SnapshotTable, updates: DataFrame, batch_id: int, checkpoint: str,
                   compact_every: int = COMPACT_EVERY) -> None:
    """Append one batch of updated groups, unless that batch is already recorded."""
    if batch_id <= last_batch(table, checkpoint):
        return
    marker = batch_marker(checkpoint, batch_id)
    table.append(updates.withColumn("batch_id", F.lit(batch_id).cast("bigint")), marker=marker)
    if table.worth_compacting(compact_every):
        table.compact(marker=marker)


def latest_per_key(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """Per key, the row of the latest batch that changed it."""
    current = update_table(spark, folder, keys).read()
    if current is None:
        raise ValueError(f"no batch has been recorded in {folder}")
    return current.drop("batch_id")


def run_available(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Block until queries started with an available-now trigger have processed their input."""
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
