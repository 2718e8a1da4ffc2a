"""Estimate, basket and clustering jobs over the sales and note tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import baskets, clustering, customer_scores, estimates
from ledgerlens.sources import schemas
from ledgerlens.sources.tables import read_text_lines, read_transactions, read_with_row_position, table_path


def monthly_unique_customer_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar month: ``customers_estimate`` of distinct non-null customers."""
    return estimates.unique_customers_by_month(read_transactions(spark, tables_dir))


def category_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: ``n`` amounts and approximate ``p50`` and ``p90`` (values that occur)."""
    return estimates.amount_quantiles(read_transactions(spark, tables_dir))


def frequent_word_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words with estimated count at least ``support`` of all words: ``word, count_estimate``."""
    return estimates.heavy_words(read_text_lines(spark, tables_dir))


def sample_based_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPIs estimated from a 1% sample drawn per physical row of the sales table."""
    sales = read_with_row_position(spark, table_path(tables_dir, "transactions"), schemas.TRANSACTIONS)
    return estimates.sampled_kpis(sales)


def spend_tertile_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer segments whose thresholds are the spend tertiles of the customers."""
    return estimates.tertile_segments(read_transactions(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unordered product pairs (``product_a < product_b``) with ``baskets`` >= ``min_support``."""
    return baskets.copurchase_pairs(read_transactions(spark, tables_dir))


def customer_spend_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: the three features and ``cluster`` in 0..k-1, ordered by centre spend."""
    return clustering.customer_clusters(read_transactions(spark, tables_dir))


def customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and monetary scores (1..5) per customer."""
    return customer_scores.rfm_scores(read_transactions(spark, tables_dir))
