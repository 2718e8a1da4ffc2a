"""File sinks and text files.

Every writer replaces earlier output at its target folder. Readers take the
schema of what was written, so values read back with the types they had.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.session import new_work_dir


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet, replacing earlier output; optionally partitioned by columns."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False, order_by: list | None = None) -> None:
    """Write ``df`` as CSV with a header line, replacing earlier output.

    Nulls are written as empty fields and empty strings as quoted ``""`` so the
    two read back apart; doubles are written in full precision. ``single_file``
    gathers the finished rows into one data file (one writing task), which
    suits small reports; the rows are moved by a shuffle so that the work
    producing them keeps its parallelism. ``order_by`` orders rows within
    each file.
    """
    if single_file:
        df = df.repartition(1)
    if order_by:
        df = df.sortWithinPartitions(*order_by)
    (df.write.mode("overwrite")
       .option("header", True)
       .option("nullValue", "")
       .option("emptyValue", '""')
       .option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))


# Null marker used when reading: unquoted empty fields read as null through it,
# while a quoted "" stays an empty string.
_READ_NULL = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with the report's schema.

    Unquoted empty fields read back as null and quoted ``""`` as an empty string.
    """
    return (spark.read.schema(schema)
            .option("header", True)
            .option("nullValue", _READ_NULL)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .csv(path))


def write_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON Lines, one object per row, keeping null fields."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def write_text_files(lines: DataFrame, path: str, source: str = "source", order: str = "line_no",
                     text: str = "text") -> None:
    """Write lines as one text file per source, in ``order``, lines joined by a line feed.

    Files land in ``<path>/source=<escaped source>/``; a null line is written as
    an empty line. Each source goes to one task so that it becomes one file.
    """
    (lines.select(F.col(source).alias("source"), F.col(order).alias("_order"),
                  F.coalesce(F.col(text), F.lit("")).alias("value"))
          .repartition("source")
          .sortWithinPartitions("source", "_order")
          .drop("_order")
          .write.mode("overwrite")
          .partitionBy("source")
          .option("lineSep", "\n")
          .text(path))


def read_text_files(spark: SparkSession, path: str, by_source: bool = True) -> DataFrame:
    """Read text files as one row per line: ``source``, 1-based ``line_no``, ``text``.

    Lines are split on line feeds only and kept byte for byte. ``source`` comes
    from the folder written by :func:`write_text_files`, or is the file path for
    other layouts. Line numbers are exact even when a large file is split
    across tasks: each split counts its own lines, and a small prefix sum over
    the splits of a file gives each split's first line number.
    """
    reader = spark.read.option("lineSep", "\n")
    if by_source:
        # Declared so that a source such as "2024" stays text.
        reader = reader.schema("value string, source string")
    raw = reader.text(path)
    placed = raw.select(
        F.col("value").alias("text"),
        (F.col("source") if by_source else F.col("_metadata.file_path")).alias("source"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
    )
    # Two scans of the files may be split differently, for instance after executors joined or left. Lines and
    # offsets therefore come from one scan, written down with the place of every line.
    table = new_work_dir(spark, "placed-lines")
    placed.write.parquet(table)
    lines = spark.read.schema(placed.schema).parquet(table)
    splits = lines.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_block", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # Written and read back, the offsets have a known size, so that Spark sends them to the lines rather than
    # shuffling the text.
    table = new_work_dir(spark, "line-offsets")
    offsets.write.parquet(table)
    offsets = spark.read.schema(offsets.schema).parquet(table)
    return (lines.join(offsets, ["_file", "_block"])
                 .select("source",
                         (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).alias("line_no"),
                         "text"))


def read_plain_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as one row per line, ``text`` only: one scan, for uses without line numbers."""
    return spark.read.option("lineSep", "\n").schema("value string").text(path).select(F.col("value").alias("text"))


def read_lines_or(spark: SparkSession, path: str, fallback: list[str] | None = None) -> DataFrame:
    """Lines of the text files at ``path`` (``source, line_no, text``).

    When ``path`` does not exist and the caller passes ``fallback`` lines, those
    lines are returned instead, numbered from 1 under the source ``<fallback>``;
    without a fallback the missing path is an error.
    """
    try:
        return read_text_files(spark, path, by_source=False)
    except AnalysisException as error:
        if fallback is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = [("<fallback>", i + 1, line) for i, line in enumerate(fallback)]
        return spark.createDataFrame(rows, "source string, line_no bigint, text string")
