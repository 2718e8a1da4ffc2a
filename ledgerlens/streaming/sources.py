"""Streaming readers for arriving files, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources import schemas


def _stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def sales_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    return _stream(spark, folder, schemas.TRANSACTIONS, files_per_batch)


def changes_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    return _stream(spark, folder, schemas.TRANSACTION_CHANGES, files_per_batch)


def lines_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    return _stream(spark, folder, schemas.TEXT_LINES, files_per_batch)
