"""Every batch query against SQL stating its result, on the small and the odd tables."""

import pytest

from ledgerlens.functions.labels import sql_price_tier
from ledgerlens.operators import baskets, customer_scores, data_quality, estimates, keyed, periods, ranking, reports, rows, sales_tables, words
from ledgerlens.plans import analytics_jobs, outputs, sales_reports, table_jobs, text_reports
from ledgerlens.sources.tables import read_transactions
from tests.support import assert_same, duck

CASES = {
    "loaded_sales": (sales_reports.loaded_sales, "SELECT * FROM transactions"),
    "enriched": (sales_reports.enriched_sales, rows.ENRICHED_SALES_SQL),
    "price_floor": (sales_reports.sales_above_price_floor, rows.SALES_ABOVE_PRICE_FLOOR_SQL),
    "date_category": (sales_reports.date_category_matches, rows.date_category_matches_sql()),
    "price_tiers": (sales_reports.sale_price_tiers, rows.PRICE_TIERS_SQL),
    "validate": (sales_reports.valid_price_flags, rows.VALID_PRICE_FLAGS_SQL),
    "unit_profit": (sales_reports.sale_unit_profit, rows.UNIT_PROFIT_SQL),
    "kpis": (sales_reports.headline_kpis, reports.KPIS_SQL),
    "top_products": (sales_reports.best_selling_products, reports.top_products_sql()),
    "segments": (sales_reports.customer_value_segments, reports.customer_segments_sql()),
    "segment_summary": (sales_reports.value_segment_summary, reports.SEGMENT_SUMMARY_SQL),
    "month_category": (sales_reports.month_category_sales, reports.MONTHLY_CATEGORY_SALES_SQL),
    "quarter_category": (sales_reports.quarter_category_sales, reports.QUARTERLY_CATEGORY_SALES_SQL),
    "daily": (sales_reports.revenue_by_day, reports.DAILY_REVENUE_SQL),
    "product_prices": (sales_reports.product_unit_price_summary, reports.PRODUCT_PRICE_SUMMARY_SQL),
    "customer_prices": (sales_reports.customer_unit_price_totals, reports.CUSTOMER_PRICE_TOTALS_SQL),
    "redistributed": (sales_reports.customer_totals_after_redistribution, reports.CUSTOMER_PRICE_TOTALS_SQL),
    "product_revenue": (sales_reports.revenue_by_product, reports.PRODUCT_REVENUE_SQL),
    "floor_revenue": (sales_reports.revenue_by_product_above_floor, reports.filtered_product_revenue_sql()),
    "category_avg": (sales_reports.average_amount_by_category, reports.CATEGORY_AVG_AMOUNT_SQL),
    "quality": (sales_reports.price_quality_counts, reports.QUALITY_COUNTS_SQL),
    "tier_summary": (sales_reports.price_tier_totals, reports.PRICE_TIER_SUMMARY_SQL),
    "margins": (sales_reports.product_margin_summary, reports.PRODUCT_PROFIT_SUMMARY_SQL),
    "purchase_span": (sales_reports.customer_purchase_span, reports.CUSTOMER_FIRST_LAST_PURCHASE_SQL),
    "trend_month": (sales_reports.revenue_trend_by_month_number, periods.monthly_trend_sql("month")),
    "trend_year_month": (sales_reports.revenue_trend_by_calendar_month, periods.monthly_trend_sql("year_month")),
    "spend_month": (sales_reports.customer_spend_by_month_number, periods.customer_monthly_spend_sql("month")),
    "spend_year_month": (sales_reports.customer_spend_by_calendar_month,
                         periods.customer_monthly_spend_sql("year_month")),
    "spend_growth": (sales_reports.customer_spend_change, periods.CUSTOMER_SPEND_GROWTH_SQL),
    "running": (sales_reports.category_running_revenue, periods.RUNNING_REVENUE_SQL),
    "forecast": (sales_reports.category_revenue_forecast, periods.MONTHLY_REVENUE_FORECAST_SQL),
    "top_customers": (sales_reports.monthly_top_customers, ranking.top_customers_by_month_sql()),
    "top_products_month": (sales_reports.monthly_top_products, ranking.product_rank_by_month_sql()),
    "first_rows": (sales_reports.leading_sales, ranking.first_rows_sql()),
    "key_avg": (sales_reports.key_averages, keyed.KEYED_AVERAGE_SQL),
    "key_stats": (sales_reports.key_statistics, keyed.KEYED_STATS_SQL),
    "range_sum": (sales_reports.sequence_sum_sized_by_pairs, keyed.RANGE_SUM_SQL),
    "word_count": (text_reports.word_frequencies, words.WORD_COUNT_SQL),
    "top_words": (text_reports.most_frequent_words, words.top_words_sql()),
    "top_words_source": (text_reports.most_frequent_words_per_source, words.top_words_by_source_sql()),
    "note_files": (text_reports.note_file_lines,
                   "SELECT source, line_no, coalesce(text, '') AS text FROM text_lines"),
    "note_report": (text_reports.note_file_word_report, words.top_words_sql()),
    "parquet_sink": (outputs.parquet_round_trip, "SELECT * FROM transactions"),
    "csv_sink": (outputs.segments_csv_round_trip, reports.customer_segments_sql()),
    "json_sink": (outputs.kpis_json_round_trip, reports.KPIS_SQL),
    "python_tier": (outputs.price_tier_by_python,
                    f"SELECT transaction_id, price, {sql_price_tier()} AS derived FROM transactions"),
    "python_profit": (outputs.unit_profit_by_python,
                      rows.UNIT_PROFIT_SQL.replace("coalesce(c.cost, 0) AS cost,", "").replace("AS profit",
                                                                                             "AS derived")),
    "sql_ranking": (outputs.product_ranking, outputs.PRODUCT_RANKING_SQL),
    "ingest": (table_jobs.ingested_valid_sales, sales_tables.VALID_SALES_SQL),
    "by_period": (table_jobs.period_partitioned_sales,
                  "SELECT *, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month "
                  f"FROM ({sales_tables.VALID_SALES_SQL})"),
    "dedup": (table_jobs.deduplicated_sales, sales_tables.LATEST_PER_TRANSACTION_SQL),
    "upsert": (table_jobs.upserted_sales, sales_tables.CHANGES_APPLIED_SQL),
    "incremental": (table_jobs.incrementally_loaded_sales, sales_tables.LATEST_PER_TRANSACTION_SQL),
    "tertiles": (analytics_jobs.spend_tertile_segments, estimates.tertile_segments_sql()),
    "copurchase": (lambda spark, d: baskets.copurchase_pairs(read_transactions(spark, d), min_support=2),
                   baskets.copurchase_pairs_sql(min_support=2)),
    "arrival_delays": (sales_reports.sale_arrival_delays, data_quality.ARRIVAL_DELAY_PROFILE_SQL),
    "category_mismatch": (sales_reports.catalogue_category_mismatches, data_quality.CATEGORY_MISMATCHES_SQL),
    "rfm": (analytics_jobs.customer_value_scores, customer_scores.rfm_scores_sql()),
    "copurchase_default": (analytics_jobs.products_bought_together, baskets.copurchase_pairs_sql()),
}


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, request, tables, name):
    tables_dir = request.getfixturevalue(tables)
    job, sql = CASES[name]
    got = job(spark, tables_dir).toPandas()
    want = duck(tables_dir).sql(sql).df()
    assert_same(got, want)
