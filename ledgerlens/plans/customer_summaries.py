"""How many different customers bought in a period, answered from stored daily summaries.

Distinct customers can't be added up over days. Each sale day and category therefore keeps
a sketch of its customers, and sketches of any days can be merged. Up to a few hundred
customers a sketch is a list of their hashes, so small counts come out exactly; above that
the estimate is off by about 0.8% (standard error).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Log2 of the sketch's register count.
SKETCH_SIZE = 14

_STORED = "category string, sales bigint, customers binary, date date"


def store_summaries(clean: DataFrame, folder: str, days: DataFrame | None = None) -> None:
    """Write one summary per sale day and category of ``clean`` to ``folder``.

    Only the days that occur in ``clean`` are rewritten. To refresh days whose sales changed,
    pass all their present sales and, as ``days(date)``, the days themselves: one that has
    lost all its sales is then stored as empty.
    """
    summaries = (clean.where("customer_id IS NOT NULL").groupBy("category", "date")
                 .agg(F.count(F.lit(1)).alias("sales"), F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("customers"))
                 .select("category", "sales", "customers", "date"))
    if days is not None:
        gone = days.select("date").distinct().join(summaries.select("date"), "date", "left_anti")
        summaries = summaries.unionByName(gone.select(
            F.lit(None).cast("string").alias("category"), F.lit(0).cast("bigint").alias("sales"),
            F.lit(None).cast("binary").alias("customers"), "date"))
    (summaries.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(folder))


def whole_month_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Every run of whole calendar months between the first and the last stored sale day: ``first_day, last_day``."""
    months = (spark.read.schema(_STORED).parquet(folder).where("sales > 0")
              .agg(F.trunc(F.min("date"), "month").alias("first"), F.trunc(F.max("date"), "month").alias("last"))
              .where("first IS NOT NULL"))
    begins = months.select("last", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("first_day"))
    ends = begins.select("first_day", F.explode(F.expr("sequence(first_day, last, interval 1 month)")).alias("last_month"))
    return ends.select("first_day", F.last_day("last_month").alias("last_day"))


def customers_in_periods(spark: SparkSession, folder: str, periods: DataFrame) -> DataFrame:
    """Estimated number of different customers per period, by category and over all categories.

    ``periods(first_day, last_day)`` includes both days. The sketches of each month are merged
    once, for all periods that hold the whole month; only the days at the ends of a period are
    looked up one by one. Periods without sales give no row.
    """
    by_day = spark.read.schema(_STORED).parquet(folder).where("sales > 0")
    by_month = by_day.groupBy("category", F.trunc("date", "month").alias("begins")).agg(
        F.hll_union_agg("customers").alias("customers")).withColumn("whole_month", F.lit(True))
    summaries = by_month.unionByName(by_day.select("category", F.col("date").alias("begins"), "customers",
                                                   F.lit(False).alias("whole_month")))
    whole = F.expr("trunc(day, 'month') >= first_day AND last_day(day) <= last_day")
    parts = (periods.select("first_day", "last_day").distinct()
             .withColumn("day", F.explode(F.sequence("first_day", "last_day"))).withColumn("whole_month", whole)
             .withColumn("begins", F.when(F.col("whole_month"), F.trunc("day", "month")).otherwise(F.col("day")))
             .select("first_day", "last_day", "whole_month", "begins").distinct())
    by_category = parts.join(summaries, ["whole_month", "begins"]).groupBy("first_day", "last_day", "category").agg(
        F.hll_union_agg("customers").alias("customers"))
    together = by_category.groupBy("first_day", "last_day").agg(F.hll_union_agg("customers").alias("customers"))
    return (by_category.withColumn("all_categories", F.lit(False))
            .unionByName(together.withColumns({"all_categories": F.lit(True), "category": F.lit(None).cast("string")}))
            .select("first_day", "last_day", "all_categories", "category",
                    F.hll_sketch_estimate("customers").alias("customers_estimate")))
