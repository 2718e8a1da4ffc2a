"""Grouped sales reports.

All reports aggregate with ``groupBy().agg()``, so Spark combines rows inside
each map task before the shuffle: a hot key (one customer with a large share
of all sales) is reduced to one partial row per task and never lands whole on
one reducer. Money is summed as integer cents (see ``functions.money``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import SQL_SALE_DAY, sale_day
from ledgerlens.functions.labels import SEGMENT_HIGH, SEGMENT_MEDIUM, price_tier, sql_price_tier, value_segment
from ledgerlens.functions.money import (SQL_AMOUNT_CENTS, SQL_PRICE_CENTS, amount_cents, mean_money,
                                        price_cents, sum_money, sum_money_or_zero, to_money)
from ledgerlens.operators.rows import DEFAULT_PRICE_FLOOR, price_above, with_unit_cost

def _rows():
    """Aggregate: number of rows."""
    return F.count(F.lit(1))


def _with_amount(sales: DataFrame) -> DataFrame:
    return sales.withColumn("_amount", amount_cents())


# Shared DuckDB view of sales with exact amounts in cents and the parsed day.
SALES_CTE = f"WITH s AS (SELECT *, {SQL_AMOUNT_CENTS} AS amount, {SQL_SALE_DAY} AS day FROM transactions)"


def kpis(sales: DataFrame) -> DataFrame:
    """One row: ``total_revenue, total_transactions, unique_customers, avg_order_value``.

    Every row counts; a null customer counts as one more distinct customer.
    All four figures come from one aggregation over one scan.
    """
    agg = _with_amount(sales).agg(
        F.coalesce(F.sum("_amount"), F.lit(0)).alias("_cents"),
        _rows().alias("total_transactions"),
        (F.count_distinct("customer_id")
         + F.max(F.when(F.col("customer_id").isNull(), 1).otherwise(0))).alias("_customers"),
    )
    return agg.select(
        to_money("_cents").alias("total_revenue"),
        "total_transactions",
        F.coalesce(F.col("_customers"), F.lit(0)).cast("bigint").alias("unique_customers"),
        F.coalesce(F.try_divide(to_money("_cents"), F.col("total_transactions").cast("double")),
                   F.lit(0.0)).alias("avg_order_value"),
    )


KPIS_SQL = f"""{SALES_CTE}
SELECT CAST(coalesce(sum(amount), 0) AS DOUBLE) / 100.0 AS total_revenue,
       count(*)::BIGINT AS total_transactions,
       (count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END))::BIGINT
         AS unique_customers,
       coalesce(CAST(coalesce(sum(amount), 0) AS DOUBLE) / 100.0 / nullif(count(*), 0), 0) AS avg_order_value
FROM s"""


def top_products(sales: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with the highest revenue: ``product, revenue, units_sold``.

    Ties go to the lower product name (null first). Sort plus limit plans as a
    per-task top-k followed by a merge of k rows per task.
    """
    per_product = (_with_amount(sales).groupBy("product")
                   .agg(F.coalesce(F.sum("_amount"), F.lit(0)).alias("_cents"),
                        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units_sold")))
    return (per_product.orderBy(F.desc("_cents"), F.asc_nulls_first("product")).limit(k)
            .select("product", to_money("_cents").alias("revenue"), "units_sold"))


def top_products_sql(k: int = 5) -> str:
    return f"""{SALES_CTE}
SELECT product, CAST(coalesce(sum(amount), 0) AS DOUBLE) / 100.0 AS revenue,
       coalesce(sum(quantity), 0)::BIGINT AS units_sold
FROM s GROUP BY product
ORDER BY coalesce(sum(amount), 0) DESC, product ASC NULLS FIRST LIMIT {k}"""


def customer_spend(sales: DataFrame) -> DataFrame:
    """Per customer: ``_spend_cents`` (null if no amount), ``num_purchases``, ``_amounts``."""
    return (_with_amount(sales).groupBy("customer_id")
            .agg(F.sum("_amount").alias("_spend_cents"),
                 _rows().alias("num_purchases"),
                 F.count("_amount").alias("_amounts")))


def customer_segments(sales: DataFrame, high: float = SEGMENT_HIGH, medium: float = SEGMENT_MEDIUM) -> DataFrame:
    """Per customer: ``total_spend, num_purchases, avg_purchase_value, segment``."""
    return (customer_spend(sales)
            .withColumn("total_spend", to_money("_spend_cents"))
            .select("customer_id", "total_spend", "num_purchases",
                    mean_money("_spend_cents", "_amounts").alias("avg_purchase_value"),
                    value_segment("total_spend", high, medium).alias("segment")))


def customer_segments_sql(high: float = SEGMENT_HIGH, medium: float = SEGMENT_MEDIUM) -> str:
    return f"""{SALES_CTE}, c AS (
  SELECT customer_id, CAST(sum(amount) AS DOUBLE) / 100.0 AS total_spend, count(*)::BIGINT AS num_purchases,
         CAST(sum(amount) AS DOUBLE) / 100.0 / count(amount) AS avg_purchase_value
  FROM s GROUP BY customer_id)
SELECT *, CASE WHEN total_spend > {high} THEN 'High Value' WHEN total_spend > {medium} THEN 'Medium Value'
               ELSE 'Low Value' END AS segment
FROM c"""


def segment_summary(sales: DataFrame, high: float = SEGMENT_HIGH, medium: float = SEGMENT_MEDIUM) -> DataFrame:
    """Per value segment: ``customers`` and their exact ``total_spend`` (0 if none)."""
    per_customer = customer_spend(sales).withColumn(
        "segment", value_segment(to_money("_spend_cents"), high, medium))
    return (per_customer.groupBy("segment")
            .agg(_rows().alias("customers"), sum_money_or_zero("_spend_cents").alias("total_spend")))


SEGMENT_SUMMARY_SQL = f"""{SALES_CTE}, c AS (
  SELECT customer_id, sum(amount) AS cents FROM s GROUP BY customer_id)
SELECT CASE WHEN CAST(cents AS DOUBLE) / 100.0 > {SEGMENT_HIGH} THEN 'High Value'
            WHEN CAST(cents AS DOUBLE) / 100.0 > {SEGMENT_MEDIUM} THEN 'Medium Value' ELSE 'Low Value' END AS segment,
       count(*)::BIGINT AS customers, CAST(coalesce(sum(cents), 0) AS DOUBLE) / 100.0 AS total_spend
FROM c GROUP BY 1"""


def _dated(sales: DataFrame) -> DataFrame:
    """Sales with a valid sale day in ``_day``; others are left out."""
    return sales.withColumn("_day", sale_day("date")).where(F.col("_day").isNotNull())


def monthly_category_sales(sales: DataFrame) -> DataFrame:
    """Per month number and category: ``total_sales, num_transactions, unique_customers``."""
    return (_with_amount(_dated(sales)).withColumn("month", F.month("_day"))
            .groupBy("month", "category")
            .agg(sum_money("_amount").alias("total_sales"),
                 _rows().alias("num_transactions"),
                 F.count_distinct("customer_id").alias("unique_customers"))
            .orderBy("month", "category"))


MONTHLY_CATEGORY_SALES_SQL = f"""{SALES_CTE}
SELECT CAST(month(day) AS INTEGER) AS month, category, CAST(sum(amount) AS DOUBLE) / 100.0 AS total_sales,
       count(*)::BIGINT AS num_transactions, count(DISTINCT customer_id)::BIGINT AS unique_customers
FROM s WHERE day IS NOT NULL GROUP BY 1, 2"""


def quarterly_category_sales(sales: DataFrame) -> DataFrame:
    """Per calendar year, quarter and category: ``total_sales, num_transactions, unique_customers``."""
    return (_with_amount(_dated(sales))
            .withColumns({"year": F.year("_day"), "quarter": F.quarter("_day")})
            .groupBy("year", "quarter", "category")
            .agg(sum_money("_amount").alias("total_sales"),
                 _rows().alias("num_transactions"),
                 F.count_distinct("customer_id").alias("unique_customers")))


QUARTERLY_CATEGORY_SALES_SQL = f"""{SALES_CTE}
SELECT CAST(year(day) AS INTEGER) AS year, CAST(quarter(day) AS INTEGER) AS quarter, category,
       CAST(sum(amount) AS DOUBLE) / 100.0 AS total_sales, count(*)::BIGINT AS num_transactions,
       count(DISTINCT customer_id)::BIGINT AS unique_customers
FROM s WHERE day IS NOT NULL GROUP BY 1, 2, 3"""


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Per sale day: ``revenue`` (0 if none), ``transactions``, ``unique_customers``."""
    return (_with_amount(_dated(sales)).groupBy(F.col("_day").alias("day"))
            .agg(sum_money_or_zero("_amount").alias("revenue"),
                 _rows().alias("transactions"),
                 F.count_distinct("customer_id").alias("unique_customers")))


DAILY_REVENUE_SQL = f"""{SALES_CTE}
SELECT day, CAST(coalesce(sum(amount), 0) AS DOUBLE) / 100.0 AS revenue, count(*)::BIGINT AS transactions,
       count(DISTINCT customer_id)::BIGINT AS unique_customers
FROM s WHERE day IS NOT NULL GROUP BY day"""


def product_price_summary(sales: DataFrame) -> DataFrame:
    """Per product in one pass: ``count`` of sales and ``total_price``, the exact sum of unit prices."""
    return (sales.groupBy("product")
            .agg(_rows().alias("count"), sum_money(price_cents()).alias("total_price")))


PRODUCT_PRICE_SUMMARY_SQL = f"""
SELECT product, count(*)::BIGINT AS count, CAST(sum({SQL_PRICE_CENTS}) AS DOUBLE) / 100.0 AS total_price
FROM transactions GROUP BY product"""


def customer_price_totals(sales: DataFrame) -> DataFrame:
    """Per customer: ``total``, the exact sum of unit prices (not price times quantity)."""
    return sales.groupBy("customer_id").agg(sum_money(price_cents()).alias("total"))


CUSTOMER_PRICE_TOTALS_SQL = f"""
SELECT customer_id, CAST(sum({SQL_PRICE_CENTS}) AS DOUBLE) / 100.0 AS total
FROM transactions GROUP BY customer_id"""


def repartitioned_customer_totals(sales: DataFrame, parts: int = 10) -> DataFrame:
    """:func:`customer_price_totals` after redistributing sales by customer into ``parts`` parts.

    Each input task first combines its own rows per customer (a group on
    customer and task), so what is redistributed is one partial sum per
    customer per task; a customer holding a large share of the rows costs one
    small row per task, not its raw rows on one reducer. The final group-by
    reuses the redistribution and adds no shuffle.
    """
    partial = (sales.groupBy("customer_id", F.spark_partition_id().alias("_task"))
               .agg(F.sum(price_cents()).alias("_cents")))
    return (partial.repartition(parts, "customer_id")
            .groupBy("customer_id")
            .agg(sum_money("_cents").alias("total")))


def product_revenue(sales: DataFrame) -> DataFrame:
    """Per product: ``revenue``, null when the product has no amount."""
    return _with_amount(sales).groupBy("product").agg(sum_money("_amount").alias("revenue"))


PRODUCT_REVENUE_SQL = f"""{SALES_CTE}
SELECT product, CAST(sum(amount) AS DOUBLE) / 100.0 AS revenue FROM s GROUP BY product"""


def filtered_product_revenue(sales: DataFrame, floor: float = DEFAULT_PRICE_FLOOR) -> DataFrame:
    """Per product: ``revenue`` over sales with unit price strictly above ``floor``."""
    return product_revenue(sales.where(price_above(floor)))


def filtered_product_revenue_sql(floor: float = DEFAULT_PRICE_FLOOR) -> str:
    return f"""{SALES_CTE}
SELECT product, CAST(sum(amount) AS DOUBLE) / 100.0 AS revenue FROM s
WHERE price > {floor} AND NOT isnan(price) GROUP BY product"""


def category_avg_amount(sales: DataFrame) -> DataFrame:
    """Per category: ``avg_amount``, the exact sum of amounts over their number."""
    return (_with_amount(sales).groupBy("category")
            .agg(mean_money(F.sum("_amount"), F.count("_amount")).alias("avg_amount")))


CATEGORY_AVG_AMOUNT_SQL = f"""{SALES_CTE}
SELECT category, CAST(sum(amount) AS DOUBLE) / 100.0 / count(amount) AS avg_amount FROM s GROUP BY category"""


def quality_counts(sales: DataFrame) -> DataFrame:
    """One row: ``processed_count``, ``error_count`` (negative price), ``null_price_count`` (null or NaN).

    Counted by an aggregation, so task retries cannot count a row twice.
    """
    p = F.col("price")
    return sales.agg(_rows().alias("processed_count"),
                     F.count_if(p < 0).alias("error_count"),
                     F.count_if(p.isNull() | F.isnan(p)).alias("null_price_count"))


def observe_quality(sales: DataFrame, name: str = "price_quality"):
    """``(sales, observation)``: the same rows, with quality counts gathered while an action runs.

    Lets a job count processed and bad-price rows during the write it does
    anyway, with no second pass; read ``observation.get`` after the action.
    """
    from pyspark.sql import Observation
    seen = Observation(name)
    p = F.col("price")
    observed = sales.observe(seen, _rows().alias("processed_count"),
                             F.count_if(p < 0).alias("error_count"),
                             F.count_if(p.isNull() | F.isnan(p)).alias("null_price_count"))
    return observed, seen


QUALITY_COUNTS_SQL = """
SELECT count(*)::BIGINT AS processed_count, count(*) FILTER (WHERE price < 0)::BIGINT AS error_count,
       count(*) FILTER (WHERE price IS NULL OR isnan(price))::BIGINT AS null_price_count
FROM transactions"""


def price_tier_summary(sales: DataFrame) -> DataFrame:
    """Per price tier (null for null or NaN prices): ``sales`` and ``revenue`` (0 if none)."""
    return (_with_amount(sales).groupBy(price_tier("price").alias("price_category"))
            .agg(_rows().alias("sales"), sum_money_or_zero("_amount").alias("revenue")))


PRICE_TIER_SUMMARY_SQL = f"""{SALES_CTE}
SELECT {sql_price_tier()} AS price_category, count(*)::BIGINT AS sales,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) / 100.0 AS revenue
FROM s GROUP BY 1"""


def product_profit_summary(sales: DataFrame, costs: DataFrame) -> DataFrame:
    """Per product: ``sales``, ``avg_unit_profit`` and ``total_margin`` against catalogue cost.

    Unit profit is the price in cents minus the cost in cents, so the mean and
    the margin (unit profit times quantity) are exact.
    """
    profit = F.when(~F.isnan("price"), price_cents() - F.col("cost") * 100)
    priced = with_unit_cost(sales, costs).withColumn("_profit", profit)
    return (priced.groupBy("product")
            .agg(_rows().alias("sales"),
                 mean_money(F.sum("_profit"), F.count("_profit")).alias("avg_unit_profit"),
                 sum_money_or_zero(F.col("_profit") * F.col("quantity")).alias("total_margin")))


PRODUCT_PROFIT_SUMMARY_SQL = f"""
WITH p AS (
  SELECT t.product, t.quantity,
         {SQL_PRICE_CENTS.replace('price', 't.price')} - coalesce(c.cost, 0) * 100 AS profit
  FROM transactions t LEFT JOIN product_costs c ON t.product = c.product)
SELECT product, count(*)::BIGINT AS sales, CAST(sum(profit) AS DOUBLE) / 100.0 / count(profit) AS avg_unit_profit,
       CAST(coalesce(sum(profit * quantity), 0) AS DOUBLE) / 100.0 AS total_margin
FROM p GROUP BY product"""


def customer_first_last_purchase(sales: DataFrame) -> DataFrame:
    """Per customer: ``first_day, last_day, active_days, span_days, purchases`` over valid days."""
    return (_dated(sales).where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.min("_day").alias("first_day"), F.max("_day").alias("last_day"),
                 F.count_distinct("_day").alias("active_days"), _rows().alias("purchases"))
            .select("customer_id", "first_day", "last_day", "active_days",
                    F.datediff("last_day", "first_day").alias("span_days"), "purchases"))


CUSTOMER_FIRST_LAST_PURCHASE_SQL = f"""{SALES_CTE}
SELECT customer_id, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day)::BIGINT AS active_days,
       CAST(max(day) - min(day) AS INTEGER) AS span_days, count(*)::BIGINT AS purchases
FROM s WHERE day IS NOT NULL AND customer_id IS NOT NULL GROUP BY customer_id"""
