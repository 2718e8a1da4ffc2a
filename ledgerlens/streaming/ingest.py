"""Continuous ingest of arriving sale files into a valid table and a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.operators import sales_tables as st
from ledgerlens.sources import schemas
from ledgerlens.streaming.sources import sales_stream


def start_ingest(spark: SparkSession, landing: str, valid_path: str, quarantine_path: str, checkpoint: str,
                 files_per_batch: int | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Validate arriving sales and append them to two Parquet folders.

    Valid rows (date as a date) and quarantined rows (with ``reason``) are written by
    one stream each, with its own folder under ``checkpoint``. Spark's file sink keeps
    a log of the files it has finished, so after a restart every row is there once.
    """
    queries = []
    for name, rows, path in (("valid", st.valid_sales, valid_path), ("quarantine", st.quarantined_sales, quarantine_path)):
        writer = (rows(sales_stream(spark, landing, files_per_batch)).writeStream.format("parquet").outputMode("append")
                  .option("path", path).option("checkpointLocation", f"{checkpoint}/{name}"))
        queries.append((writer.trigger(availableNow=True) if available_now else
                        writer.trigger(processingTime="1 minute")).start())
    return queries


def read_valid(spark: SparkSession, valid_path: str) -> DataFrame:
    """All valid rows ingested so far."""
    return spark.read.schema(st.valid_sales(_no_sales(spark)).schema).parquet(valid_path)


def read_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    """All quarantined rows ingested so far, with ``reason``."""
    return spark.read.schema(st.quarantined_sales(_no_sales(spark)).schema).parquet(quarantine_path)


def _no_sales(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.TRANSACTIONS)
