"""Jobs that build the clean sales table and reports on top of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.money import to_money
from ledgerlens.operators import (clean_sales as cs, purchase_sequences, purchase_timing, recommendations, repurchase,
                                  revenue_views, sales_tables as st)
from ledgerlens.plans import customer_summaries, dashboard
from ledgerlens.session import new_work_dir
from ledgerlens.sources.files import write_parquet
from ledgerlens.sources.tables import read_product_costs, read_transaction_changes, read_transactions

FIGURES = "category string, sales bigint, cents bigint, year int, month int"


def build_clean_sales(sales: DataFrame, changes: DataFrame, catalogue: DataFrame, out_dir: str) -> DataFrame:
    """Write ``clean_sales`` and ``quarantine`` under ``out_dir``, replacing earlier ones; return the clean sales.

    The merge of sales and corrections, the one large shuffle here, is written once and
    read for both outputs.
    """
    spark = sales.sparkSession
    merged = new_work_dir(spark, "current-sales")
    write_parquet(st.apply_changes(sales, changes), merged)
    current = spark.read.schema(sales.schema).parquet(merged)
    clean = cs.clean_sales(current, catalogue)
    write_parquet(clean, f"{out_dir}/clean_sales")
    write_parquet(st.quarantined_sales(current), f"{out_dir}/quarantine")
    return spark.read.schema(clean.schema).parquet(f"{out_dir}/clean_sales")


def cleaned_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean sales from the raw ones, their corrections and the catalogue, written to a new folder."""
    return build_clean_sales(read_transactions(spark, tables_dir), read_transaction_changes(spark, tables_dir),
                             read_product_costs(spark, tables_dir), new_work_dir(spark, "clean-sales"))


def sales_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each sale with its validity period."""
    return cs.sale_versions(st.latest_per_transaction(read_transactions(spark, tables_dir)),
                            read_transaction_changes(spark, tables_dir))


def unusual_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales priced far from their product's median price."""
    return cs.price_anomalies(cleaned_sales(spark, tables_dir))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returning customers and their spend per first-purchase month."""
    return cs.cohort_retention(cleaned_sales(spark, tables_dir))


def subtotalled_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales, customers and revenue by year, category and product with all subtotals."""
    return revenue_views.sales_cube(cleaned_sales(spark, tables_dir))


def explained_revenue_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's change in monthly revenue, split into effects of volume and price."""
    return revenue_views.revenue_change_drivers(cleaned_sales(spark, tables_dir))


def past_revenue_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue as it was known at every past month end."""
    return revenue_views.revenue_as_of(sales_history(spark, tables_dir))


def customers_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different customers in every run of whole months, from stored daily summaries."""
    folder = new_work_dir(spark, "customer-summaries")
    customer_summaries.store_summaries(cleaned_sales(spark, tables_dir), folder)
    return customer_summaries.customers_in_periods(spark, folder, customer_summaries.whole_month_periods(spark, folder))


def visits_of_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's purchases grouped into visits."""
    return purchase_timing.customer_visits(cleaned_sales(spark, tables_dir))


def waits_for_next_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long customers take to buy again."""
    return purchase_timing.time_to_next_purchase(cleaned_sales(spark, tables_dir))


def likely_repurchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, the probability of buying again in the coming quarter."""
    return repurchase.repurchase_scores(cleaned_sales(spark, tables_dir))


def recommended_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products to recommend to each customer.

    The customers' product sets and the similar products are written first, so that Spark
    knows the size of both when it joins them.
    """
    sets, pairs = new_work_dir(spark, "customer-products"), new_work_dir(spark, "similar-products")
    bought = recommendations.customer_products(cleaned_sales(spark, tables_dir))
    write_parquet(bought, sets)
    bought = spark.read.schema(bought.schema).parquet(sets)
    similar = recommendations.similar_products(bought)
    write_parquet(similar, pairs)
    return recommendations.recommend(bought, spark.read.schema(similar.schema).parquet(pairs))


def products_bought_in_turn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sequences of products that many customers buy one after another."""
    return purchase_sequences.purchase_sequences(cleaned_sales(spark, tables_dir))


def restate_months(spark: SparkSession, table_path: str, figures: DataFrame) -> DataFrame:
    """Bring the stored monthly figures at ``table_path`` up to date and return both sides compared.

    Only months with a changed figure are rewritten, so a second run with the same
    figures writes nothing. A category that no longer has sales in a month stays stored
    with zeros, which also replaces a month that has lost all its sales.
    """
    stored = spark.read.schema(FIGURES).parquet(table_path)
    compared_at = new_work_dir(spark, "restated-months")
    compared = cs.figures_compared(stored, figures)
    write_parquet(compared, compared_at)
    compared = spark.read.schema(compared.schema).parquet(compared_at)
    differs = (F.col("sales_before") != F.col("sales_after")) | (F.col("cents_before") != F.col("cents_after"))
    changed = compared.where(differs).select("year", "month").distinct()
    fresh = compared.join(changed, ["year", "month"], "left_semi").select(
        "category", F.col("sales_after").alias("sales"), F.col("cents_after").alias("cents"), "year", "month")
    (fresh.repartition("year", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("year", "month").parquet(table_path))
    return compared.where("sales_before > 0 OR sales_after > 0").select(
        "year", "month", "category", "sales_before", "sales_after", to_money("cents_before").alias("revenue_before"),
        to_money("cents_after").alias("revenue_after"),
        to_money(F.col("cents_after") - F.col("cents_before")).alias("difference"))


def restated_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store monthly revenue per category without the corrections, then restate it with them."""
    sales, changes = read_transactions(spark, tables_dir), read_transaction_changes(spark, tables_dir)
    catalogue = read_product_costs(spark, tables_dir)
    table = new_work_dir(spark, "monthly-revenue")
    uncorrected = cs.clean_sales(st.latest_per_transaction(sales), catalogue)
    write_parquet(cs.month_category_figures(uncorrected).repartition("year", "month"), table, partition_by=["year", "month"])
    return restate_months(spark, table, cs.month_category_figures(
        cs.clean_sales(st.apply_changes(sales, changes), catalogue)))


def published_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the sales once, write all four dashboard reports from them, and sum up every output."""
    target = new_work_dir(spark, "sales-reports")
    clean = build_clean_sales(read_transactions(spark, tables_dir), read_transaction_changes(spark, tables_dir),
                              read_product_costs(spark, tables_dir), target)
    paths = dashboard.write_reports(dashboard.build(clean.withColumn("date", F.col("date").cast("string"))), target)
    amount = F.coalesce(F.sum(F.col("amount").cast("decimal(38,2)")), F.lit(0)).cast("double")
    rejected = spark.read.schema(st.quarantined_sales(read_transactions(spark, tables_dir)).schema).parquet(
        f"{target}/quarantine")
    tables = clean.agg(F.lit("clean_sales").alias("output"), F.count(F.lit(1)).alias("row_count"), amount.alias("revenue"))
    rejects = rejected.agg(F.lit("quarantine").alias("output"), F.count(F.lit(1)).alias("row_count"),
                           F.lit(None).cast("double").alias("revenue"))
    reports = dashboard.summary(dashboard.read_reports(spark, paths)).withColumnRenamed("report", "output")
    return tables.unionByName(rejects).unionByName(reports)
