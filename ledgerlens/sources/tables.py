"""Reading the sales tables with their declared schemas.

A folder of tables holds one Parquet file or folder per table, named
``<table>.parquet``. Reads check the stored schema against the declared one and
fail on a missing column or a different type; extra stored columns are ignored.
The check reads only file footers, and the selection that follows lets the scan
prune every column a query does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.sources import schemas


class SchemaMismatch(ValueError):
    """Stored data lacks a declared column or holds it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, where: str = "input") -> DataFrame:
    """Select the declared columns of ``df`` in declared order, failing on a mismatch."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(f"column {field.name} is {stored[field.name].simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))
    return df.select(*[F.col(f.name) for f in schema.fields])


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` and conform it to ``schema``; a missing path fails."""
    return conform(spark.read.parquet(path), schema, where=path)


# Columns naming a row's physical position: its file and its index in that file.
ROW_POSITION = ["_row_file", "_row_index"]


def read_with_row_position(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Like :func:`read_declared`, plus each row's file name and index within the file.

    The position tells exact copies of a row apart and does not depend on how
    Spark splits the files into tasks.
    """
    raw = spark.read.parquet(path)
    conform(raw, schema, where=path)
    return raw.select(*[F.col(f.name) for f in schema.fields],
                      F.col("_metadata.file_name").alias(ROW_POSITION[0]),
                      F.col("_metadata.row_index").alias(ROW_POSITION[1]))


def read_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "transactions"), schemas.TRANSACTIONS)


def read_transaction_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "transaction_changes"), schemas.TRANSACTION_CHANGES)


def read_product_costs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "product_costs"), schemas.PRODUCT_COSTS)


def read_key_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "key_values"), schemas.KEY_VALUES)


def read_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_declared(spark, table_path(tables_dir, "text_lines"), schemas.TEXT_LINES)


def from_rows(spark: SparkSession, rows, schema: T.StructType | str) -> DataFrame:
    """A small table from local rows, for lookup data such as a product catalogue."""
    return spark.createDataFrame(list(rows), schema)


def catalogue_from_costs(spark: SparkSession, costs: dict[str, int], category: str | None = None) -> DataFrame:
    """A product catalogue (``product, category, cost``) from a product-to-cost mapping."""
    return from_rows(spark, [(p, category, int(c)) for p, c in costs.items()], schemas.PRODUCT_COSTS)
