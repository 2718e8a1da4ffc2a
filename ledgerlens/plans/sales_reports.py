"""Sales report jobs: read the sales table and run one report with its default parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import data_quality, keyed, periods, ranking, reports, rows
from ledgerlens.sources.tables import read_key_values, read_product_costs, read_transactions

# The shops' product categories, as columns of the revenue matrix.
CATEGORIES = ["Electronics", "Accessories", "Audio", "Wearables", "Storage", "Networking"]


def enriched_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add ``total_amount`` (price rounded to cents times quantity), ``month`` and ``quarter``."""
    return rows.enrich(read_transactions(spark, tables_dir))


def sales_above_price_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales whose unit price is strictly above ``floor``."""
    return rows.filter_min_price(read_transactions(spark, tables_dir))


def date_category_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row, ``matches``: sales on or after ``since`` in ``category``."""
    return rows.count_date_category(read_transactions(spark, tables_dir))


def sale_price_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``transaction_id, product, price, price_category`` for every sale."""
    return rows.price_tiers(read_transactions(spark, tables_dir))


def valid_price_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``transaction_id, price, is_valid``: a price is valid unless negative, null or NaN."""
    return rows.validate_records(read_transactions(spark, tables_dir))


def sale_unit_profit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``transaction_id, product, price, cost, profit`` with profit = price - cost per unit."""
    return rows.unit_profit(read_transactions(spark, tables_dir), read_product_costs(spark, tables_dir))


def headline_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``total_revenue, total_transactions, unique_customers, avg_order_value``."""
    return reports.kpis(read_transactions(spark, tables_dir))


def best_selling_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` products with the highest revenue: ``product, revenue, units_sold``."""
    return reports.top_products(read_transactions(spark, tables_dir))


def customer_value_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: ``total_spend, num_purchases, avg_purchase_value, segment``."""
    return reports.customer_segments(read_transactions(spark, tables_dir))


def value_segment_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per value segment: ``customers`` and their exact ``total_spend`` (0 if none)."""
    return reports.segment_summary(read_transactions(spark, tables_dir))


def month_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month number and category: ``total_sales, num_transactions, unique_customers``."""
    return reports.monthly_category_sales(read_transactions(spark, tables_dir))


def quarter_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar year, quarter and category: ``total_sales, num_transactions, unique_customers``."""
    return reports.quarterly_category_sales(read_transactions(spark, tables_dir))


def revenue_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale day: ``revenue`` (0 if none), ``transactions``, ``unique_customers``."""
    return reports.daily_revenue(read_transactions(spark, tables_dir))


def product_unit_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product in one pass: ``count`` of sales and ``total_price``, the exact sum of unit prices."""
    return reports.product_price_summary(read_transactions(spark, tables_dir))


def customer_unit_price_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: ``total``, the exact sum of unit prices (not price times quantity)."""
    return reports.customer_price_totals(read_transactions(spark, tables_dir))


def customer_totals_after_redistribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """:func:`customer_price_totals` after redistributing sales by customer into ``parts`` parts."""
    return reports.repartitioned_customer_totals(read_transactions(spark, tables_dir))


def revenue_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: ``revenue``, null when the product has no amount."""
    return reports.product_revenue(read_transactions(spark, tables_dir))


def revenue_by_product_above_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: ``revenue`` over sales with unit price strictly above ``floor``."""
    return reports.filtered_product_revenue(read_transactions(spark, tables_dir))


def average_amount_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: ``avg_amount``, the exact sum of amounts over their number."""
    return reports.category_avg_amount(read_transactions(spark, tables_dir))


def price_quality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: ``processed_count``, ``error_count`` (negative price), ``null_price_count`` (null or NaN)."""
    return reports.quality_counts(read_transactions(spark, tables_dir))


def price_tier_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per price tier (null for null or NaN prices): ``sales`` and ``revenue`` (0 if none)."""
    return reports.price_tier_summary(read_transactions(spark, tables_dir))


def product_margin_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: ``sales``, ``avg_unit_profit`` and ``total_margin`` against catalogue cost."""
    return reports.product_profit_summary(read_transactions(spark, tables_dir), read_product_costs(spark, tables_dir))


def customer_purchase_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: ``first_day, last_day, active_days, span_days, purchases`` over valid days."""
    return reports.customer_first_last_purchase(read_transactions(spark, tables_dir))


def revenue_trend_by_month_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and transactions per month number (years folded), with the previous month and growth."""
    return periods.monthly_trend(read_transactions(spark, tables_dir), "month")


def revenue_trend_by_calendar_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and transactions per calendar month, with the previous month present and growth."""
    return periods.monthly_trend(read_transactions(spark, tables_dir), "year_month")


def customer_spend_by_month_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's spend per month number on sales priced above 100, with their previous month."""
    return periods.customer_monthly_spend(read_transactions(spark, tables_dir), period="month")


def customer_spend_by_calendar_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's spend per calendar month on sales priced above 100, with their previous month."""
    return periods.customer_monthly_spend(read_transactions(spark, tables_dir), period="year_month")


def customer_spend_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-month customer spend with ``growth_rate`` from the customer's previous active month."""
    return periods.customer_spend_growth(read_transactions(spark, tables_dir))


def category_running_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category and calendar month: ``revenue`` and ``cumulative_revenue`` since its first month."""
    return periods.running_revenue(read_transactions(spark, tables_dir))


def category_revenue_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category with at least two months: least-squares trend of monthly revenue and next month's forecast."""
    return periods.monthly_revenue_forecast(read_transactions(spark, tables_dir))


def monthly_top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar month, the ``k`` highest-spending customers: ``year, month, rank, customer_id, spend``."""
    return ranking.top_customers_by_month(read_transactions(spark, tables_dir))


def monthly_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar month, the ``k`` products with the highest revenue, with units sold."""
    return ranking.product_rank_by_month(read_transactions(spark, tables_dir))


def leading_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ``n`` sales in ascending order of all columns, nulls first, NaN above all numbers."""
    return ranking.first_rows(read_transactions(spark, tables_dir))


def loaded_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales table with its declared schema; a missing path or wrong schema fails."""
    return read_transactions(spark, tables_dir)


def key_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key (exact text, null keys as one group): ``avg_value``, mean of non-null values."""
    return keyed.keyed_average(read_key_values(spark, tables_dir))


def key_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: ``rows, values, total, min_value, max_value``."""
    return keyed.keyed_stats(read_key_values(spark, tables_dir))


def sequence_sum_sized_by_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of 1..n where n is the number of key/value rows."""
    n = read_key_values(spark, tables_dir).count()
    return keyed.range_sum(spark, n)


def sale_arrival_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sale month: ``sales, late_sales, very_late_sales, avg_delay_days, max_delay_days``."""
    return data_quality.arrival_delay_profile(read_transactions(spark, tables_dir))


def catalogue_category_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalogue product sold: ``catalogue_category, sales, mismatched_sales`` (sold category differs)."""
    return data_quality.category_mismatches(read_transactions(spark, tables_dir), read_product_costs(spark, tables_dir))


def category_revenue_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per calendar month with one revenue column per category and one for all others."""
    return periods.category_month_pivot(read_transactions(spark, tables_dir), CATEGORIES)
