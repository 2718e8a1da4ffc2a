"""Rankings: top k per group and a total order of all rows.

``row_number() <= k`` over a window lets Spark insert a partial group limit
before the shuffle, so each task sends at most k rows per group and a group
with millions of members is never sorted whole on one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import sale_day
from ledgerlens.functions.money import amount_cents, to_money
from ledgerlens.operators.reports import SALES_CTE
from ledgerlens.sources.schemas import SALE_COLUMNS


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int, rank: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order``; ranks are distinct."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= k)


def _monthly(sales: DataFrame, not_null: str) -> DataFrame:
    day = sale_day("date")
    return (sales.where(F.col(not_null).isNotNull())
            .withColumn("_day", day).where(F.col("_day").isNotNull())
            .withColumns({"year": F.year("_day"), "month": F.month("_day"), "_amount": amount_cents()}))


def top_customers_by_month(sales: DataFrame, k: int = 10) -> DataFrame:
    """Per calendar month, the ``k`` highest-spending customers: ``year, month, rank, customer_id, spend``."""
    spend = (_monthly(sales, "customer_id").groupBy("year", "month", "customer_id")
             .agg(F.coalesce(F.sum("_amount"), F.lit(0)).alias("_cents")))
    ranked = top_k_per_group(spend, ["year", "month"], [F.desc("_cents"), F.asc("customer_id")], k)
    return ranked.select("year", "month", "rank", "customer_id", to_money("_cents").alias("spend"))


def top_customers_by_month_sql(k: int = 10) -> str:
    return f"""{SALES_CTE}, c AS (
  SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, customer_id,
         coalesce(sum(amount), 0) AS cents
  FROM s WHERE day IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY cents DESC, customer_id) AS INTEGER)
      AS rank FROM c)
SELECT year, month, rank, customer_id, CAST(cents AS DOUBLE) / 100.0 AS spend FROM r WHERE rank <= {k}"""


def product_rank_by_month(sales: DataFrame, k: int = 5) -> DataFrame:
    """Per calendar month, the ``k`` products with the highest revenue, with units sold."""
    per_product = (_monthly(sales, "product").groupBy("year", "month", "product")
                   .agg(F.coalesce(F.sum("_amount"), F.lit(0)).alias("_cents"),
                        F.coalesce(F.sum("quantity"), F.lit(0)).alias("units_sold")))
    ranked = top_k_per_group(per_product, ["year", "month"], [F.desc("_cents"), F.asc("product")], k)
    return ranked.select("year", "month", "rank", "product", to_money("_cents").alias("revenue"), "units_sold")


def product_rank_by_month_sql(k: int = 5) -> str:
    return f"""{SALES_CTE}, c AS (
  SELECT CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, product,
         coalesce(sum(amount), 0) AS cents, coalesce(sum(quantity), 0)::BIGINT AS units_sold
  FROM s WHERE day IS NOT NULL AND product IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY cents DESC, product) AS INTEGER)
      AS rank FROM c)
SELECT year, month, rank, product, CAST(cents AS DOUBLE) / 100.0 AS revenue, units_sold FROM r WHERE rank <= {k}"""


# Total order of sales used by first_rows: identity and arrival first, then values.
FIRST_ROWS_ORDER = ["transaction_id", "ingested_at", "customer_id", "product", "category", "price",
                    "quantity", "date"]


def first_rows(sales: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` sales in ascending order of all columns, nulls first, NaN above all numbers."""
    return (sales.orderBy(*[F.asc_nulls_first(c) for c in FIRST_ROWS_ORDER]).limit(n)
            .select(*SALE_COLUMNS))


def first_rows_sql(n: int = 20) -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in FIRST_ROWS_ORDER)
    return f"SELECT * FROM transactions ORDER BY {order} LIMIT {n}"
