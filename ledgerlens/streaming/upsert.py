"""Continuous merge of an arriving change feed into the stored sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators import sales_tables as st
from ledgerlens.plans.stored_table import SnapshotTable
from ledgerlens.streaming.batches import batch_marker, last_batch
from ledgerlens.streaming.sources import changes_stream


def start_change_merge(spark: SparkSession, changes_landing: str, table_root: str, checkpoint: str,
                       initial_sales: DataFrame | None = None, files_per_batch: int | None = None,
                       available_now: bool = True, compact_every: int = 8) -> StreamingQuery:
    """Merge each micro-batch of changes into the snapshot table at ``table_root``.

    The table keeps each id's winning version, including deletes, with its
    ``changed_at`` and ``change_id``, so a change that arrives in a later batch
    than a newer change for the same id still loses to it. Each batch is
    written as a small delta of its winning versions; every ``compact_every``
    batches the table is compacted into a new snapshot. The commit log records
    the checkpoint and last merged batch id; a batch replayed after a restart
    is recognised and skipped, and a table written under another checkpoint
    is refused rather than silently skipped over.
    """
    table = SnapshotTable(spark, table_root, resolve=st.merge_versions, keys=["transaction_id"])
    if table.last_commit() is None:
        base = initial_sales if initial_sales is not None else spark.createDataFrame(
            [], "transaction_id BIGINT, customer_id STRING, product STRING, category STRING, price DOUBLE, "
                "quantity BIGINT, date STRING, ingested_at TIMESTAMP")
        table.commit(st.as_versioned_base(st.latest_per_transaction(base)), marker=batch_marker(checkpoint, -1))
    last_batch(table, checkpoint)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= last_batch(table, checkpoint):
            return
        marker = batch_marker(checkpoint, batch_id)
        table.append(st.merge_versions(st.as_versioned_changes(batch)), marker=marker)
        if table.worth_compacting(compact_every):
            table.compact(marker=marker)

    writer = (changes_stream(spark, changes_landing, files_per_batch).writeStream
              .foreachBatch(each_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_table(spark: SparkSession, table_root: str) -> DataFrame:
    """Live rows of the stored table."""
    table = SnapshotTable(spark, table_root, resolve=st.merge_versions, keys=["transaction_id"])
    return st.current_rows(table.read())
