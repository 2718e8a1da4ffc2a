"""The reporting job: KPIs, top products, monthly trend and customer segments, written to files.

``build`` returns the four reports as lazy DataFrames; ``run`` writes the KPI
record as JSON and the other three as CSV with a header under one folder,
replacing earlier outputs, and returns a summary read back from the files.
Each report is its own aggregation over a column-pruned scan of the sales;
with ``cache_input`` the pruned sales are kept in executor memory (spilling
to disk) for the four reports and released afterwards.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.dates import SQL_SALE_DAY
from ledgerlens.functions.money import SQL_PRICE_CENTS
from ledgerlens.operators import periods, reports
from ledgerlens.plans.outputs import KPI_SCHEMA, MONTHLY_TREND_SCHEMA, SEGMENTS_SCHEMA, TOP_PRODUCTS_SCHEMA
from ledgerlens.session import new_work_dir
from ledgerlens.sources.files import read_csv, read_json, write_csv, write_json
from ledgerlens.sources import schemas
from ledgerlens.sources.tables import read_declared, table_path

REPORTS = ("kpis", "top_products", "monthly_trend", "customer_segments")
MONEY_COLUMN = {"kpis": "total_revenue", "top_products": "revenue", "monthly_trend": "revenue",
                "customer_segments": "total_spend"}
SCHEMAS = {"kpis": KPI_SCHEMA, "top_products": TOP_PRODUCTS_SCHEMA, "monthly_trend": MONTHLY_TREND_SCHEMA,
           "customer_segments": SEGMENTS_SCHEMA}


def build(sales: DataFrame) -> dict[str, DataFrame]:
    """The four reports with default parameters."""
    return {
        "kpis": reports.kpis(sales),
        "top_products": reports.top_products(sales),
        "monthly_trend": periods.monthly_trend(sales, "month"),
        "customer_segments": reports.customer_segments(sales),
    }


def write_reports(built: dict[str, DataFrame], out_dir: str) -> dict[str, str]:
    """Write each report under ``out_dir``; returns the folder of each."""
    paths = {name: f"{out_dir.rstrip('/')}/{name}" for name in REPORTS}
    write_json(built["kpis"], paths["kpis"])
    write_csv(built["top_products"], paths["top_products"], single_file=True,
              order_by=[F.desc("revenue"), F.asc_nulls_first("product")])
    write_csv(built["monthly_trend"], paths["monthly_trend"], single_file=True, order_by=["month"])
    # Segments grow with the number of customers: written by many tasks.
    write_csv(built["customer_segments"], paths["customer_segments"])
    return paths


def read_reports(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    out = {"kpis": read_json(spark, paths["kpis"], KPI_SCHEMA)}
    for name in REPORTS[1:]:
        out[name] = read_csv(spark, paths[name], SCHEMAS[name])
    return out


def summary(written: dict[str, DataFrame]) -> DataFrame:
    """One row per report: ``report, row_count, revenue`` (money column summed exactly, 0 if all null)."""
    parts = []
    for name in REPORTS:
        money = F.col(MONEY_COLUMN[name]).cast("decimal(38,2)")
        parts.append(written[name].agg(
            F.lit(name).alias("report"),
            F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum(money), F.lit(0)).cast("double").alias("revenue")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def run(spark: SparkSession, sales_path: str, out_dir: str, cache_input: bool = False) -> DataFrame:
    """Load sales from Parquet, compute and write the four reports, return the read-back summary."""
    sales = read_declared(spark, sales_path, schemas.TRANSACTIONS)
    if cache_input:
        sales = sales.select("customer_id", "product", "price", "quantity", "date").persist(
            StorageLevel.MEMORY_AND_DISK)
    try:
        paths = write_reports(build(sales), out_dir)
    finally:
        if cache_input:
            sales.unpersist()
    return summary(read_reports(spark, paths))


def dashboard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the reporting job on the sales table into a new folder."""
    return run(spark, table_path(tables_dir, "transactions"), new_work_dir(spark, "dashboard"))


# The summary the job returns, stated over the sales table.
REPORT_SUMMARY_SQL = f"""
WITH s AS (SELECT *, {SQL_PRICE_CENTS} * quantity AS amount,
                  {SQL_SALE_DAY} AS day
           FROM transactions),
p AS (SELECT product, coalesce(sum(amount), 0) AS c FROM s GROUP BY product
      ORDER BY c DESC, product ASC NULLS FIRST LIMIT 5),
m AS (SELECT month(day) AS month, coalesce(sum(amount), 0) AS c FROM s WHERE day IS NOT NULL GROUP BY 1),
c AS (SELECT customer_id, sum(amount) AS c FROM s GROUP BY 1)
SELECT 'kpis' AS report, 1::BIGINT AS row_count, CAST(coalesce(sum(amount), 0) AS DOUBLE) / 100.0 AS revenue FROM s
UNION ALL SELECT 'top_products', count(*)::BIGINT, CAST(coalesce(sum(c), 0) AS DOUBLE) / 100.0 FROM p
UNION ALL SELECT 'monthly_trend', count(*)::BIGINT, CAST(coalesce(sum(c), 0) AS DOUBLE) / 100.0 FROM m
UNION ALL SELECT 'customer_segments', count(*)::BIGINT, CAST(coalesce(sum(c), 0) AS DOUBLE) / 100.0 FROM c
"""
