"""When customers buy: their visits, and how long they take to come back.

Both reports start from one row per customer and day, so that a customer with a large
share of all sales has no more rows here than there are days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import amount_cents, to_money

MAX_GAP_DAYS = 7


def customer_visits(clean: DataFrame, max_gap: int = MAX_GAP_DAYS) -> DataFrame:
    """Group each customer's sale days into visits; a gap of more than ``max_gap`` days begins a new one."""
    days = (clean.where("customer_id IS NOT NULL").groupBy("customer_id", "date")
            .agg(F.count(F.lit(1)).alias("sales"), F.sum(amount_cents()).alias("cents")))
    by_day = Window.partitionBy("customer_id").orderBy("date")
    gap = F.date_diff("date", F.lag("date").over(by_day))
    return (days.withColumn("_begins", F.coalesce((gap > max_gap).cast("int"), F.lit(1)))
            .withColumn("visit", F.sum("_begins").over(by_day).cast("int"))
            .groupBy("customer_id", "visit")
            .agg(F.min("date").alias("first_day"), F.max("date").alias("last_day"), F.count(F.lit(1)).alias("active_days"),
                 F.sum("sales").alias("sales"), to_money(F.coalesce(F.sum("cents"), F.lit(0))).alias("revenue")))


def time_to_next_purchase(clean: DataFrame) -> DataFrame:
    """Share of customers still waiting for their next purchase after so many days.

    Every sale day of a customer starts a wait, which ends at the next one. The last wait stays
    open until the latest day of ``clean``; it counts as waiting for as long as it was observed
    (the product-limit estimate). Only the counts per length are ordered, at most one row a day.
    """
    day = F.unix_date("date")
    # One row without customer carries the latest day of sales that name nobody.
    days = clean.groupBy("customer_id", day.alias("day")).agg(F.lit(1).alias("_one")).drop("_one")
    by_day = Window.partitionBy("customer_id").orderBy("day")
    waits = days.withColumn("next", F.lead("day").over(by_day))
    named = F.col("customer_id").isNotNull()
    ends = (waits.groupBy("day", (F.col("next") - F.col("day")).alias("length"))
            .agg(F.count_if(named).alias("waits"))
            .withColumn("latest", F.max("day").over(Window.partitionBy())))
    lengths = (ends.withColumn("days", F.coalesce("length", F.col("latest") - F.col("day"))).groupBy("days")
               .agg(F.sum("waits").alias("waits"), F.coalesce(F.sum(F.when(F.col("length").isNotNull(), F.col("waits"))),
                                                              F.lit(0)).alias("returned")))
    longest_first, shortest_first = (Window.partitionBy().orderBy(order) for order in (F.desc("days"), F.asc("days")))
    return (lengths.withColumn("at_risk", F.sum("waits").over(longest_first)).where("returned > 0")
            .withColumn("still_waiting", F.product(1 - F.col("returned") / F.col("at_risk")).over(
                shortest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
            .select("days", "at_risk", "returned", "still_waiting"))


CUSTOMER_VISITS_SQL = f"""
WITH days AS (SELECT customer_id, date, count(*) AS sales, sum(amount) AS amount FROM clean_sales
              WHERE customer_id IS NOT NULL GROUP BY ALL),
marked AS (SELECT *, coalesce(date - lag(date) OVER w > {MAX_GAP_DAYS}, true) AS begins FROM days
           WINDOW w AS (PARTITION BY customer_id ORDER BY date)),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY customer_id ORDER BY date) AS visit FROM marked)
SELECT customer_id, visit::INT AS visit, min(date) AS first_day, max(date) AS last_day, count(*) AS active_days,
       sum(sales)::BIGINT AS sales, coalesce(sum(amount), 0.0) AS revenue
FROM numbered GROUP BY ALL"""

TIME_TO_NEXT_PURCHASE_SQL = """
WITH days AS (SELECT DISTINCT customer_id, date FROM clean_sales WHERE customer_id IS NOT NULL),
waits AS (SELECT lead(date) OVER (PARTITION BY customer_id ORDER BY date) AS next,
            coalesce(next, (SELECT max(date) FROM clean_sales)) - date AS days FROM days),
ended AS (SELECT days, count(*) AS returned FROM waits WHERE next IS NOT NULL GROUP BY days),
counted AS (SELECT e.days, (SELECT count(*) FROM waits w WHERE w.days >= e.days) AS at_risk, returned FROM ended e)
SELECT days::INT AS days, at_risk, returned,
       product(1 - returned / at_risk) OVER (ORDER BY days) AS still_waiting
FROM counted"""
