"""Products bought together: pair support over customer-day baskets.

Only products that are themselves in at least ``min_support`` baskets can be in
a pair that is (a pair is never in more baskets than either product), so
baskets are first reduced to those products. Each basket becomes the sorted
set of its products, and its pairs are generated from that set, which holds
at most one entry per frequent product however many rows the basket had.
Pair counts are then combined per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import SQL_SALE_DAY, sale_day


def copurchase_pairs(sales: DataFrame, min_support: int = 20) -> DataFrame:
    """Unordered product pairs (``product_a < product_b``) with ``baskets`` >= ``min_support``."""
    items = (sales.where(F.col("customer_id").isNotNull() & F.col("product").isNotNull())
             .withColumn("_day", sale_day("date")).where(F.col("_day").isNotNull())
             .select("customer_id", "_day", "product").distinct())
    frequent = (items.groupBy("product").agg(F.count(F.lit(1)).alias("_support"))
                .where(F.col("_support") >= min_support).select("product"))
    baskets = (items.join(frequent, "product", "left_semi")
               .groupBy("customer_id", "_day").agg(F.array_sort(F.collect_set("product")).alias("_items"))
               .where(F.size("_items") >= 2))
    # One product at a time, so that a large basket's pairs stream by instead of filling one row.
    firsts = baskets.select(F.posexplode("_items").alias("_at", "product_a"), "_items")
    pairs = firsts.select("product_a", F.explode(F.slice("_items", F.col("_at") + 2, F.size("_items"))).alias("product_b"))
    return (pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("baskets"))
            .where(F.col("baskets") >= min_support))


def copurchase_pairs_sql(min_support: int = 20) -> str:
    return f"""WITH i AS (SELECT DISTINCT customer_id, {SQL_SALE_DAY} AS day, product FROM transactions
           WHERE customer_id IS NOT NULL AND product IS NOT NULL AND {SQL_SALE_DAY} IS NOT NULL)
SELECT a.product AS product_a, b.product AS product_b, count(*)::BIGINT AS baskets
FROM i a JOIN i b ON a.customer_id = b.customer_id AND a.day = b.day AND a.product < b.product
GROUP BY 1, 2 HAVING count(*) >= {min_support}"""
