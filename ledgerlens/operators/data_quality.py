"""Data-quality reports on arriving sales: how late rows arrive, and category disagreements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import SQL_SALE_DAY, sale_day, utc_day

# A sale counts as late when it arrives at least this many days after its sale day,
# and as very late beyond the second bound.
LATE_DAYS = 2
VERY_LATE_DAYS = 30


def arrival_delay_profile(sales: DataFrame, late_days: int = LATE_DAYS, very_late_days: int = VERY_LATE_DAYS
                          ) -> DataFrame:
    """Per sale month: ``sales, late_sales, very_late_sales, avg_delay_days, max_delay_days``.

    The delay is the number of days from the sale day to the (UTC) arrival day.
    Useful to choose the lateness allowance of streaming reports.
    """
    delay = F.datediff(utc_day("ingested_at"), F.col("_day"))
    dated = sales.withColumn("_day", sale_day("date")).where(F.col("_day").isNotNull()).withColumn("_delay", delay)
    return (dated.groupBy(F.year("_day").alias("year"), F.month("_day").alias("month"))
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.count_if(F.col("_delay") >= late_days).alias("late_sales"),
                 F.count_if(F.col("_delay") > very_late_days).alias("very_late_sales"),
                 F.avg("_delay").alias("avg_delay_days"),
                 F.max("_delay").alias("max_delay_days")))


ARRIVAL_DELAY_PROFILE_SQL = f"""
WITH d AS (SELECT {SQL_SALE_DAY} AS day, CAST(ingested_at AS DATE) AS arrived FROM transactions),
x AS (SELECT day, CAST(arrived - day AS INTEGER) AS delay FROM d WHERE day IS NOT NULL)
SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, count(*)::BIGINT AS sales,
       count(*) FILTER (WHERE delay >= {LATE_DAYS})::BIGINT AS late_sales,
       count(*) FILTER (WHERE delay > {VERY_LATE_DAYS})::BIGINT AS very_late_sales,
       avg(delay) AS avg_delay_days, max(delay) AS max_delay_days
FROM x GROUP BY 1, 2"""


def category_mismatches(sales: DataFrame, costs: DataFrame) -> DataFrame:
    """Per catalogue product sold: ``catalogue_category, sales, mismatched_sales`` (sold category differs).

    Products are matched by exact name; a sale with a null category is not a
    mismatch. The catalogue side is small and is broadcast when Spark measures
    it under its broadcast threshold.
    """
    catalogue = costs.select("product", F.col("category").alias("catalogue_category"))
    joined = sales.select("product", "category").join(catalogue, "product")
    return (joined.groupBy("product", "catalogue_category")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.count_if(F.col("category") != F.col("catalogue_category")).alias("mismatched_sales")))


CATEGORY_MISMATCHES_SQL = """
SELECT t.product, c.category AS catalogue_category, count(*)::BIGINT AS sales,
       count(*) FILTER (WHERE t.category <> c.category)::BIGINT AS mismatched_sales
FROM transactions t JOIN product_costs c ON t.product = c.product
GROUP BY 1, 2"""
