"""Row-level operators on sales: derived columns, filters, labels and lookups.

None of these shuffles. Filters are written on stored columns so that Catalyst
pushes them into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import SQL_SALE_DAY, sale_day
from ledgerlens.functions.labels import PRICE_TIER_BOUNDS, PRICE_TIER_NAMES, price_tier, sql_price_tier
from ledgerlens.functions.money import SQL_AMOUNT_CENTS, amount_cents, to_money

DEFAULT_PRICE_FLOOR = 100.0
DEFAULT_SINCE = "2023-06-01"
DEFAULT_CATEGORY = "Electronics"


def enrich(sales: DataFrame) -> DataFrame:
    """Add ``total_amount`` (price rounded to cents times quantity), ``month`` and ``quarter``."""
    day = sale_day("date")
    return sales.withColumns({
        "total_amount": to_money(amount_cents()),
        "month": F.month(day),
        "quarter": F.quarter(day),
    })


ENRICHED_SALES_SQL = f"""
SELECT *, CAST({SQL_AMOUNT_CENTS} AS DOUBLE) / 100.0 AS total_amount,
       CAST(month({SQL_SALE_DAY}) AS INTEGER) AS month,
       CAST(quarter({SQL_SALE_DAY}) AS INTEGER) AS quarter
FROM transactions
"""


def price_above(floor: float = DEFAULT_PRICE_FLOOR):
    """Predicate: unit price strictly above ``floor``; null and NaN prices fail it."""
    return (F.col("price") > F.lit(floor)) & ~F.isnan("price")


def filter_min_price(sales: DataFrame, floor: float = DEFAULT_PRICE_FLOOR) -> DataFrame:
    """Sales whose unit price is strictly above ``floor``."""
    return sales.where(price_above(floor))


SALES_ABOVE_PRICE_FLOOR_SQL = "SELECT * FROM transactions WHERE price > 100 AND NOT isnan(price)"


def count_date_category(sales: DataFrame, since: str = DEFAULT_SINCE, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """One row, ``matches``: sales on or after ``since`` in ``category``.

    For exact ``yyyy-MM-dd`` text, text order is day order, so both the
    category test and a text bound on ``date`` are pushed into the scan; the
    exact day check runs on what is left.
    """
    since_day = dt.date.fromisoformat(since)
    return (sales.where((F.col("category") == F.lit(category)) & (F.col("date") >= F.lit(since)))
                 .where(sale_day("date") >= F.lit(since_day))
                 .agg(F.count(F.lit(1)).alias("matches")))


def date_category_matches_sql(since: str = DEFAULT_SINCE, category: str = DEFAULT_CATEGORY) -> str:
    return (f"SELECT count(*)::BIGINT AS matches FROM transactions "
            f"WHERE category = '{category}' AND {SQL_SALE_DAY} >= DATE '{since}'")


def price_tiers(sales: DataFrame, bounds=PRICE_TIER_BOUNDS, names=PRICE_TIER_NAMES) -> DataFrame:
    """``transaction_id, product, price, price_category`` for every sale."""
    return sales.select("transaction_id", "product", "price",
                        price_tier("price", bounds, names).alias("price_category"))


PRICE_TIERS_SQL = f"SELECT transaction_id, product, price, {sql_price_tier()} AS price_category FROM transactions"


def validate_records(sales: DataFrame) -> DataFrame:
    """``transaction_id, price, is_valid``: a price is valid unless negative, null or NaN."""
    p = F.col("price")
    return sales.select("transaction_id", "price",
                        (p.isNotNull() & ~F.isnan(p) & (p >= 0)).alias("is_valid"))


VALID_PRICE_FLAGS_SQL = """
SELECT transaction_id, price, (price IS NOT NULL AND NOT isnan(price) AND price >= 0) AS is_valid
FROM transactions
"""


def with_unit_cost(sales: DataFrame, costs: DataFrame) -> DataFrame:
    """Add ``cost``: the catalogue cost of the exactly equal product name, 0 when unknown.

    The catalogue has one row per product, so the left join keeps one row per
    sale. Spark broadcasts it when its measured size is under the broadcast
    threshold and falls back to a shuffled join otherwise.
    """
    catalogue = costs.select("product", F.col("cost").alias("_cost"))
    return (sales.join(catalogue, on="product", how="left")
                 .withColumn("cost", F.coalesce(F.col("_cost"), F.lit(0).cast("bigint")))
                 .drop("_cost"))


def unit_profit(sales: DataFrame, costs: DataFrame) -> DataFrame:
    """``transaction_id, product, price, cost, profit`` with profit = price - cost per unit."""
    p = F.col("price")
    return (with_unit_cost(sales, costs)
            .select("transaction_id", "product", "price", "cost",
                    F.when(~F.isnan(p), p - F.col("cost")).alias("profit")))


UNIT_PROFIT_SQL = """
SELECT t.transaction_id, t.product, t.price, coalesce(c.cost, 0) AS cost,
       CASE WHEN isnan(t.price) THEN NULL ELSE t.price - coalesce(c.cost, 0) END AS profit
FROM transactions t LEFT JOIN product_costs c ON t.product = c.product
"""
