"""Running aggregates over arriving sales and text lines.

Each job is a streaming ``groupBy`` in update mode: Spark keeps one state row
per group and each micro-batch emits the groups it changed, which
``foreachBatch`` records as a delta of an update table
(``batches.record_updates``). The current result is the latest row per group
(``batches.latest_per_key``). Amounts are summed as exact cents, as in the
batch reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.dates import sale_day, utc_day, utc_hour
from ledgerlens.functions.labels import SEGMENT_HIGH, SEGMENT_MEDIUM, value_segment
from ledgerlens.functions.money import amount_cents, mean_money, to_money
from ledgerlens.functions.words import explode_words
from ledgerlens.streaming.batches import last_batch, latest_per_key, record_updates, update_table
from ledgerlens.streaming.sources import lines_stream, sales_stream

DAY_MICROS = 86_400_000_000


def _start_updates(aggregated: DataFrame, finish, out: str, checkpoint: str, available_now: bool,
                   keys: list[str]) -> StreamingQuery:
    table = update_table(aggregated.sparkSession, out, keys)
    last_batch(table, checkpoint)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        record_updates(table, finish(batch), batch_id, checkpoint)

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(each_batch)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_monthly_revenue(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Revenue and transactions per calendar month; late rows count in their sale month."""
    sales = sales_stream(spark, landing, files_per_batch)
    day = sale_day("date")
    agg = (sales.where(day.isNotNull())
           .groupBy(F.year(day).alias("year"), F.month(day).alias("month"))
           .agg(F.coalesce(F.sum(amount_cents()), F.lit(0)).alias("_cents"), F.count(F.lit(1)).alias("transactions")))
    def finish(b: DataFrame) -> DataFrame:
        return b.select("year", "month", to_money("_cents").alias("revenue"), "transactions")
    return _start_updates(agg, finish, out, checkpoint, available_now, ["year", "month"])


def monthly_revenue(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, ["year", "month"])


def start_word_count(spark: SparkSession, landing: str, out: str, checkpoint: str,
                     files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Occurrences of each normalised word."""
    lines = lines_stream(spark, landing, files_per_batch)
    agg = explode_words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return _start_updates(agg, lambda b: b, out, checkpoint, available_now, ["word"])


def word_counts(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, ["word"])


def start_customer_segments(spark: SparkSession, landing: str, out: str, checkpoint: str,
                            high: float = SEGMENT_HIGH, medium: float = SEGMENT_MEDIUM,
                            files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Per customer: spend, purchases, average purchase and the segment of the current totals."""
    sales = sales_stream(spark, landing, files_per_batch).withColumn("_amount", amount_cents())
    agg = sales.groupBy("customer_id").agg(F.sum("_amount").alias("_cents"), F.count(F.lit(1)).alias("num_purchases"),
                                           F.count("_amount").alias("_amounts"))

    def finish(b: DataFrame) -> DataFrame:
        return (b.withColumn("total_spend", to_money("_cents"))
                .select("customer_id", "total_spend", "num_purchases",
                        mean_money("_cents", "_amounts").alias("avg_purchase_value"),
                        value_segment("total_spend", high, medium).alias("segment")))
    return _start_updates(agg, finish, out, checkpoint, available_now, ["customer_id"])


def customer_segments(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, ["customer_id"])


def start_quality_counts(spark: SparkSession, landing: str, out: str, checkpoint: str,
                         files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Per arrival hour (UTC): rows processed, negative prices, null or NaN prices."""
    sales = sales_stream(spark, landing, files_per_batch)
    p = F.col("price")
    agg = (sales.groupBy(utc_hour("ingested_at").alias("hour"))
           .agg(F.count(F.lit(1)).alias("processed_count"), F.count_if(p < 0).alias("error_count"),
                F.count_if(p.isNull() | F.isnan(p)).alias("null_price_count")))
    return _start_updates(agg, lambda b: b, out, checkpoint, available_now, ["hour"])


def quality_counts(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, ["hour"])


def start_final_daily_revenue(spark: SparkSession, landing: str, out: str, checkpoint: str,
                              allowed_lateness: str = "30 days", files_per_batch: int | None = None,
                              available_now: bool = True) -> StreamingQuery:
    """Daily revenue finalised once the sale day is ``allowed_lateness`` behind the newest sale day seen.

    The watermark trails the latest sale day by the allowance; a day's row is
    emitted once, when the watermark passes the end of the day, and rows for a
    day that is already final are dropped. As in all Spark watermarks, a row
    is judged late against the watermark reached by the previous micro-batch. Output goes to a Parquet file sink,
    whose own log makes each finalised day appear exactly once.
    """
    sales = sales_stream(spark, landing, files_per_batch)
    day = sale_day("date")
    timed = (sales.where(day.isNotNull()).withColumn("_day_start", F.timestamp_micros(F.unix_date(day).cast("bigint") * DAY_MICROS))
             .withColumn("_amount", amount_cents())
             .withWatermark("_day_start", allowed_lateness))
    daily = (timed.groupBy(F.window("_day_start", "1 day").alias("_w"))
             .agg(F.coalesce(F.sum("_amount"), F.lit(0)).alias("_cents"), F.count(F.lit(1)).alias("transactions"))
             .select(utc_day("_w.start").alias("day"), to_money("_cents").alias("revenue"), "transactions"))
    writer = (daily.writeStream.outputMode("append").format("parquet").option("path", out)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
