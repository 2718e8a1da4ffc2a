"""Pairs of sales and the corrections that follow them, from two streams.

Either stream may run ahead of the other, and a sale that is sent again must not open a
new window. So sales and changes wait in stored tables until both streams have passed
them. Of a sale whose window is over only its id and time of arrival stay, by which later
repeats are recognised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.money import amount_cents, to_money
from ledgerlens.operators.sales_tables import DEDUP_ORDER, keep_best_per_id
from ledgerlens.plans.stored_table import SnapshotTable
from ledgerlens.sources.schemas import SALE_COLUMNS
from ledgerlens.streaming.batches import (COMPACT_EVERY, batch_marker, last_batch, latest_per_key, record_updates,
                                          update_table)
from ledgerlens.streaming.sources import changes_stream, sales_stream

#: Days of 24 hours after a sale's arrival in which its corrections count.
WINDOW_DAYS = 30

_KEYS = ["change_id"]
_CHANGE_COLUMNS = ["change_id", "transaction_id", "op", "changed_at", "price", "quantity"]


def first_arrivals(sales: DataFrame) -> DataFrame:
    """One row per transaction id: the earliest arrival, ties to the greatest values."""
    return keep_best_per_id(sales, [F.asc("ingested_at"), *(F.desc_nulls_last(c) for c in DEDUP_ORDER[1:])])


def _window_end(days: int) -> Column:
    return F.timestamp_micros(F.unix_micros("ingested_at") + days * 86_400_000_000)


def paired(sales: DataFrame, changes: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Each change with the sale it corrects, if it comes within ``days`` of the sale's arrival.

    ``sales`` has one row per transaction id. Amounts are exact; null if price or quantity is
    missing, and the new amount also for a deletion.
    """
    before = sales.select("transaction_id", "product", "ingested_at", _window_end(days).alias("_until"),
                          to_money(amount_cents()).alias("old_amount"))
    after = changes.select("change_id", "transaction_id", "op", "changed_at",
                           F.when(F.col("op") != "delete", to_money(amount_cents())).alias("new_amount"))
    return (after.join(before, "transaction_id").where("changed_at BETWEEN ingested_at AND _until")
            .select("change_id", "transaction_id", "op", "product", "ingested_at", "changed_at", "old_amount", "new_amount"))


def start_sale_corrections(spark: SparkSession, sales_landing: str, changes_landing: str, out: str, checkpoint: str,
                           days: int = WINDOW_DAYS, files_per_batch: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Pair arriving sales with their corrections; each stream is expected in order of arrival.

    A pair is recorded by the micro-batch that has seen both of its sides.
    """
    pairs = update_table(spark, f"{out}/pairs", _KEYS)
    sales = SnapshotTable(spark, f"{out}/sales", resolve=first_arrivals, keys=["transaction_id"])
    waiting = SnapshotTable(spark, f"{out}/waiting_changes")
    for table in (pairs, sales, waiting):
        last_batch(table, checkpoint)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        marker = batch_marker(checkpoint, batch_id)
        if batch_id > last_batch(sales, checkpoint):
            sales.append(batch.where("sale IS NOT NULL").select("sale.*").withColumn("closed", F.lit(False)), marker)
        if batch_id > last_batch(waiting, checkpoint):
            waiting.append(batch.where("change IS NOT NULL").select("change.*"), marker)
        found = paired(sales.read().where("NOT closed"), waiting.read(), days)
        known = pairs.read()
        if known is not None:
            same = [found[c].eqNullSafe(known[c]) for c in found.columns]
            found = found.join(known, same, "left_anti")
        record_updates(pairs, found, batch_id, checkpoint)
        if waiting.pending_deltas() >= COMPACT_EVERY:
            _forget(sales, waiting, days, marker)

    both = (sales_stream(spark, sales_landing, files_per_batch).select(F.struct(*SALE_COLUMNS).alias("sale"))
            .unionByName(changes_stream(spark, changes_landing, files_per_batch)
                         .select(F.struct(*_CHANGE_COLUMNS).alias("change")), allowMissingColumns=True))
    writer = both.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def _forget(sales: SnapshotTable, waiting: SnapshotTable, days: int, marker: str) -> None:
    """Drop changes that no coming sale can precede, and empty sales whose window both streams have passed.

    The latest change always stays, as it tells how far its stream has come.
    """
    fronts = [table.read().agg(F.max(F.unix_micros(time))).first()[0]
              for table, time in ((sales, "ingested_at"), (waiting, "changed_at"))]
    if None in fronts:
        return
    front = F.timestamp_micros(F.lit(min(fronts)))
    waiting.commit(waiting.read().where(F.col("changed_at") >= front), marker)
    over = F.col("closed") | (_window_end(days) < front)
    kept = {c: F.when(~over, F.col(c)) for c in SALE_COLUMNS if c not in ("transaction_id", "ingested_at")}
    sales.commit(sales.read().withColumns({**kept, "closed": over}), marker)


def sale_corrections(spark: SparkSession, out: str) -> DataFrame:
    """All pairs so far: ids, operation, product, both times, and the amount before and after."""
    return latest_per_key(spark, f"{out}/pairs", _KEYS)
