"""Alerts on customers whose sales of one day exceed a spending limit.

The running total of a day has to leave out repeated sales and to follow the order of
arrival, which no streaming aggregate does. The sales of open days are therefore kept in
a table of their own. Every micro-batch adds its sales there and totals the days it
touched anew. Sales after an alert aren't kept, so that a busy customer's day stays
small, and days before the batch's are dropped when the table is compacted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.dates import utc_day
from ledgerlens.functions.money import amount_cents, to_money
from ledgerlens.plans.stored_table import SnapshotTable
from ledgerlens.streaming.batches import (COMPACT_EVERY, batch_marker, last_batch, latest_per_key, record_updates,
                                          update_table)
from ledgerlens.streaming.sources import sales_stream

#: A day's spending above this raises an alert.
SPEND_LIMIT = 10_000

_KEYS = ["customer_id", "day"]


def countable_sales(sales: DataFrame) -> DataFrame:
    """Sales with a customer and an amount: ``customer_id, day, transaction_id, ingested_at, cents``."""
    return (sales.select(F.upper(F.btrim("customer_id", F.lit(" "))).alias("customer_id"),
                         utc_day("ingested_at").alias("day"), "transaction_id", "ingested_at",
                         amount_cents().alias("cents"))
            .where("customer_id != '' AND cents IS NOT NULL"))


def first_excess(sales: DataFrame, limit: float = SPEND_LIMIT) -> DataFrame:
    """Per customer and day, when the running total first exceeds ``limit``, and the total then.

    Of sales that share an id the earliest counts, of those the greatest. Sales of one moment
    count together, before totals run, so that a day is totalled from its moments.
    """
    repeats = Window.partitionBy(*_KEYS, "transaction_id").orderBy("ingested_at", F.desc("cents"))
    moments = (sales.withColumn("_nth", F.row_number().over(repeats)).where("_nth = 1")
               .groupBy(*_KEYS, "ingested_at").agg(F.sum("cents").alias("cents")))
    so_far = Window.partitionBy(*_KEYS).orderBy("ingested_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (moments.withColumn("total", F.sum("cents").over(so_far)).where(F.col("total") > round(limit * 100))
            .groupBy(*_KEYS).agg(F.min(F.struct("ingested_at", "total")).alias("first"))
            .select(*_KEYS, F.col("first.ingested_at").alias("alerted_at"), to_money("first.total").alias("spend")))


def start_spend_alerts(spark: SparkSession, landing: str, out: str, checkpoint: str, limit: float = SPEND_LIMIT,
                       files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Raise an alert as soon as a customer's sales that arrive within one UTC day exceed ``limit``.

    An alert is recorded by the micro-batch that exceeds the limit. Sales are expected in order of
    arrival; should some of the very moment of an alert follow in the next batch, they complete its total.
    """
    raised = update_table(spark, f"{out}/alerts", _KEYS)
    kept = SnapshotTable(spark, f"{out}/open_sales", resolve=lambda rows: rows)
    for table in (raised, kept):
        last_batch(table, checkpoint)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        sales, known = countable_sales(batch), raised.read()
        if known is not None:
            before = known.select(*_KEYS, "alerted_at")
            sales = (sales.join(before, _KEYS, "left").where("alerted_at IS NULL OR ingested_at <= alerted_at")
                     .drop("alerted_at"))
        if batch_id > last_batch(kept, checkpoint):
            kept.append(sales, batch_marker(checkpoint, batch_id))
        touched = sales.select(*_KEYS).distinct()
        alerts = first_excess(kept.read().join(touched, _KEYS, "left_semi"), limit)
        if known is not None:
            alerts = alerts.join(known.drop("batch_id"), [*_KEYS, "alerted_at", "spend"], "left_anti")
        record_updates(raised, alerts, batch_id, checkpoint)
        first_open = batch.agg(F.min(utc_day("ingested_at"))).first()[0]
        if first_open is not None and kept.pending_deltas() >= COMPACT_EVERY:
            kept.commit(kept.read().where(F.col("day") >= F.lit(first_open)), batch_marker(checkpoint, batch_id))

    writer = (sales_stream(spark, landing, files_per_batch).writeStream.foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def spend_alerts(spark: SparkSession, out: str) -> DataFrame:
    """All alerts so far: ``customer_id, day, alerted_at, spend``."""
    return latest_per_key(spark, f"{out}/alerts", _KEYS)
