"""Key/value statistics and the distributed integer sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.sources.synthetic import number_sequence


def keyed_average(pairs: DataFrame) -> DataFrame:
    """Per key (exact text, null keys as one group): ``avg_value``, mean of non-null values.

    The mean is the exact 64-bit sum over the count, not a running double sum.
    """
    return (pairs.groupBy("key")
            .agg(F.try_divide(F.sum("value").cast("double"), F.count("value").cast("double")).alias("avg_value")))


KEYED_AVERAGE_SQL = """
SELECT key, CAST(sum(value) AS DOUBLE) / count(value) AS avg_value FROM key_values GROUP BY key"""


def keyed_stats(pairs: DataFrame) -> DataFrame:
    """Per key: ``rows, values, total, min_value, max_value``."""
    return (pairs.groupBy("key")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("value").alias("values"),
                 F.sum("value").alias("total"), F.min("value").alias("min_value"),
                 F.max("value").alias("max_value")))


KEYED_STATS_SQL = """
SELECT key, count(*)::BIGINT AS rows, count(value)::BIGINT AS "values", sum(value)::BIGINT AS total,
       min(value) AS min_value, max(value) AS max_value
FROM key_values GROUP BY key"""


def range_sum(spark: SparkSession, n: int) -> DataFrame:
    """One row, ``total`` = 1 + 2 + ... + n summed over a distributed sequence (0 for n = 0)."""
    if n < 0:
        raise ValueError("n must be at least 0")
    return number_sequence(spark, n).agg(F.coalesce(F.sum("id"), F.lit(0)).cast("bigint").alias("total"))


RANGE_SUM_SQL = "SELECT (count(*) * (count(*) + 1) / 2)::BIGINT AS total FROM key_values"
