"""Jobs that write outputs: Parquet, CSV and JSON sinks, generated data and the SQL view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerlens.functions.money import SQL_PRICE_CENTS, amount_cents
from ledgerlens.operators import python_columns, reports, rows
from ledgerlens.session import new_work_dir
from ledgerlens.sources import schemas
from ledgerlens.sources.files import read_csv, read_json, write_csv, write_json, write_parquet
from ledgerlens.sources.synthetic import synthetic_key_values, synthetic_transactions
from ledgerlens.sources.tables import read_key_values, read_product_costs, read_transactions

KPI_SCHEMA = T.StructType([
    T.StructField("total_revenue", T.DoubleType()),
    T.StructField("total_transactions", T.LongType()),
    T.StructField("unique_customers", T.LongType()),
    T.StructField("avg_order_value", T.DoubleType()),
])
TOP_PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("units_sold", T.LongType()),
])
MONTHLY_TREND_SCHEMA = T.StructType([
    T.StructField("month", T.IntegerType()),
    T.StructField("revenue", T.DoubleType()),
    T.StructField("transactions", T.LongType()),
    T.StructField("prev_month_revenue", T.DoubleType()),
    T.StructField("growth_rate", T.DoubleType()),
])
SEGMENTS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("total_spend", T.DoubleType()),
    T.StructField("num_purchases", T.LongType()),
    T.StructField("avg_purchase_value", T.DoubleType()),
    T.StructField("segment", T.StringType()),
])

DEFAULT_SEED = 7


def parquet_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sales table as Parquet to a new folder and read it back."""
    target = new_work_dir(spark, "sales-parquet")
    write_parquet(read_transactions(spark, tables_dir), target)
    return spark.read.schema(schemas.TRANSACTIONS).parquet(target)


def segments_csv_round_trip(spark: SparkSession, tables_dir: str, single_file: bool = False) -> DataFrame:
    """Write the customer segments report as CSV with a header and read it back."""
    target = new_work_dir(spark, "segments-csv")
    write_csv(reports.customer_segments(read_transactions(spark, tables_dir)), target, single_file=single_file)
    return read_csv(spark, target, SEGMENTS_SCHEMA)


def kpis_json_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the KPI record as one JSON object and read it back."""
    target = new_work_dir(spark, "kpis-json")
    write_json(reports.kpis(read_transactions(spark, tables_dir)), target)
    return read_json(spark, target, KPI_SCHEMA)


def generated_sales(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """As many clean synthetic sales as the sales table has rows."""
    return synthetic_transactions(spark, read_transactions(spark, tables_dir).count(), seed)


def generated_pairs(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """As many clean synthetic key/value pairs as the key/value table has rows."""
    return synthetic_key_values(spark, read_key_values(spark, tables_dir).count(), seed)


def generated_sales_stored(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate clean sales, store them as Parquet in a new folder and read them back."""
    target = new_work_dir(spark, "generated-sales")
    write_parquet(generated_sales(spark, tables_dir, seed), target)
    return spark.read.parquet(target)


def price_tier_by_python(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``transaction_id, price, derived`` with the tier computed by :func:`tier_of_price`."""
    return python_columns.price_tier_by_python(read_transactions(spark, tables_dir))


def unit_profit_by_python(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``transaction_id, product, price, derived`` with profit from the catalogue cost."""
    return python_columns.unit_profit_by_python(read_transactions(spark, tables_dir),
                                                read_product_costs(spark, tables_dir))


# Product and category pairs ranked by revenue, answered by Spark SQL over the
# enriched sales view. Revenue is summed in exact cents.
PRODUCT_RANKING_QUERY = """
SELECT product, category,
       COUNT(*) AS purchase_count,
       CAST(SUM(amount_cents) AS DOUBLE) / 100 AS total_revenue,
       CAST(SUM(amount_cents) AS DOUBLE) / 100 / COUNT(amount_cents) AS avg_order_value
FROM transactions
GROUP BY product, category
ORDER BY SUM(amount_cents) DESC NULLS LAST, product ASC NULLS FIRST, category ASC NULLS FIRST
LIMIT {k}
"""


def register_enriched_sales(sales: DataFrame, view: str = "transactions") -> None:
    """Expose enriched sales (with exact ``amount_cents``) to SQL as a session view."""
    rows.enrich(sales).withColumn("amount_cents", amount_cents()).createOrReplaceTempView(view)


def product_ranking(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` product and category pairs by revenue, through SQL text over the view."""
    register_enriched_sales(read_transactions(spark, tables_dir))
    return spark.sql(PRODUCT_RANKING_QUERY.format(k=int(k)))


PRODUCT_RANKING_SQL = f"""
WITH s AS (SELECT *, {SQL_PRICE_CENTS} * quantity
                      AS amount_cents FROM transactions)
SELECT product, category, count(*)::BIGINT AS purchase_count,
       CAST(sum(amount_cents) AS DOUBLE) / 100 AS total_revenue,
       CAST(sum(amount_cents) AS DOUBLE) / 100 / count(amount_cents) AS avg_order_value
FROM s GROUP BY product, category
ORDER BY sum(amount_cents) DESC NULLS LAST, product ASC NULLS FIRST, category ASC NULLS FIRST LIMIT 10"""
