"""Threshold, tie, null and empty-input rules on hand-made rows."""

import datetime as dt
import math

from pyspark.sql import functions as F

from ledgerlens.operators import periods, reports, rows
from tests import fixtures


def by_id(df, col):
    return {r["transaction_id"]: r[col] for r in df.collect()}


def test_kpis_count_every_row_and_null_customer(spark):
    k = reports.kpis(fixtures.sales(spark)).first()
    assert k.total_revenue == 25194.99
    assert k.total_transactions == 9
    assert k.unique_customers == 5
    assert math.isclose(k.avg_order_value, 25194.99 / 9)


def test_kpis_of_empty_table_are_zero(spark):
    k = reports.kpis(fixtures.sales(spark, [])).first()
    assert (k.total_revenue, k.total_transactions, k.unique_customers, k.avg_order_value) == (0.0, 0, 0, 0.0)


def test_top_products_break_ties_by_name(spark):
    top = reports.top_products(fixtures.sales(spark)).collect()
    assert [r.product for r in top] == ["Laptop", "Tablet", "Phone", "Watch", "Headphones"]
    assert [r.revenue for r in top] == [10000.0, 10000.0, 5000.0, 100.0, 99.99]
    assert top[0].units_sold == 10


def test_segments_use_strict_thresholds(spark):
    seg = {r.customer_id: r.segment for r in reports.customer_segments(fixtures.sales(spark)).collect()}
    assert seg == {"CUST0001": "Medium Value", "CUST0002": "Low Value", "CUST0003": "High Value",
                   "CUST0004": "Low Value", None: "Low Value"}


def test_customer_without_amounts_has_null_spend(spark):
    seg = {r.customer_id: r for r in reports.customer_segments(fixtures.sales(spark)).collect()}
    assert seg["CUST0004"].total_spend is None and seg["CUST0004"].avg_purchase_value is None
    assert seg["CUST0004"].num_purchases == 1


def test_price_tiers_bounds_and_nulls(spark):
    tiers = by_id(rows.price_tiers(fixtures.sales(spark)), "price_category")
    assert tiers == {1: "Premium", 2: "Premium", 3: "Premium", 4: "Premium", 5: "Mid-range", 6: "Budget",
                     7: "Premium", 8: "Budget", 9: None}


def test_price_tier_of_nan_is_null(spark):
    nan_row = [(10, "C", "P", "X", float("nan"), 1, "2023-01-01", fixtures.ARRIVED)]
    assert rows.price_tiers(fixtures.sales(spark, nan_row)).first().price_category is None


def test_unit_profit_per_unit_with_unknown_cost_zero(spark):
    profit = by_id(rows.unit_profit(fixtures.sales(spark), fixtures.costs(spark)), "profit")
    expected = {1: 270, 2: 270, 3: 135, 4: 135, 5: 36, 6: 58.99, 7: 790, 8: -5, 9: None}
    for tid, value in expected.items():
        assert (profit[tid] is None) if value is None else math.isclose(profit[tid], value), tid


def test_unit_profit_keeps_row_count(spark):
    assert rows.unit_profit(fixtures.sales(spark), fixtures.costs(spark)).count() == 9


def test_filters(spark):
    s = fixtures.sales(spark)
    assert sorted(r.transaction_id for r in rows.filter_min_price(s).collect()) == [1, 2, 3, 4, 7]
    assert rows.count_date_category(s).first().matches == 2


def test_date_filter_rejects_malformed_days(spark):
    # Deliberately malformed day texts, made up for the test.
    odd = [(1, "C", "P", "Electronics", 1.0, 1, d, fixtures.ARRIVED)
           for d in ["2023-06-01 ", "2023/06/02", "2023-02-30", "2023-06-03T00:00:00", "", None, "2023-07-01"]]
    assert rows.count_date_category(fixtures.sales(spark, odd)).first().matches == 1


def test_growth_skips_missing_months(spark):
    trend = {r.month: r for r in periods.monthly_trend(fixtures.sales(spark)).collect()}
    assert sorted(trend) == [1, 3, 5, 6, 7, 8, 9]
    assert trend[1].prev_month_revenue is None and trend[1].growth_rate is None
    assert trend[3].growth_rate == 0
    assert trend[5].growth_rate == -50
    assert math.isclose(trend[6].growth_rate, 4)
    assert trend[9].revenue == 0 and trend[9].transactions == 1


def test_growth_after_zero_revenue_is_null(spark):
    extra = fixtures.EDGE_SALES + [(10, "CUST0005", "Watch", "Accessories", 10.0, 1, "2023-10-05", fixtures.ARRIVED)]
    trend = {r.month: r for r in periods.monthly_trend(fixtures.sales(spark, extra)).collect()}
    assert trend[10].prev_month_revenue == 0 and trend[10].growth_rate is None


def test_same_month_in_two_years(spark):
    two_years = [(1, "A", "P", "X", 10.0, 1, "2022-03-01", fixtures.ARRIVED),
                 (2, "A", "P", "X", 20.0, 1, "2023-03-01", fixtures.ARRIVED)]
    s = fixtures.sales(spark, two_years)
    folded = periods.monthly_trend(s, "month").collect()
    assert len(folded) == 1 and folded[0].revenue == 30.0 and folded[0].transactions == 2
    calendar = periods.monthly_trend(s, "year_month").orderBy("year").collect()
    assert [(r.year, r.revenue) for r in calendar] == [(2022, 10.0), (2023, 20.0)]
    assert calendar[1].growth_rate == 100.0


def test_quality_counts(spark):
    q = reports.quality_counts(fixtures.sales(spark)).first()
    assert (q.processed_count, q.error_count, q.null_price_count) == (9, 1, 1)


def test_validate_marks_negative_null_and_nan(spark):
    extra = fixtures.EDGE_SALES + [(10, "C", "P", "X", float("nan"), 1, "2023-01-01", fixtures.ARRIVED),
                                   (11, "C", "P", "X", 0.0, 1, "2023-01-01", fixtures.ARRIVED)]
    valid = by_id(rows.validate_records(fixtures.sales(spark, extra)), "is_valid")
    assert [t for t, ok in valid.items() if not ok] == [8, 9, 10]


def test_reports_of_empty_table_are_empty(spark):
    empty = fixtures.sales(spark, [])
    for report in (reports.top_products(empty), reports.customer_segments(empty), periods.monthly_trend(empty),
                   reports.monthly_category_sales(empty)):
        assert report.count() == 0


def test_revenue_agrees_across_reports(spark, small_tables):
    from ledgerlens.sources.tables import read_transactions
    s = read_transactions(spark, small_tables)
    total = reports.kpis(s).first().total_revenue
    by_customer = reports.customer_spend(s).agg(F.sum("_spend_cents")).first()[0] / 100
    by_product = reports.product_revenue(s).agg(F.sum(F.col("revenue").cast("decimal(38,2)"))).first()[0]
    assert math.isclose(total, by_customer) and math.isclose(total, float(by_product))


def test_amounts_are_exact_in_cents(spark):
    many = [(i, "C", "P", "X", 0.1, 3, "2023-01-01", fixtures.ARRIVED) for i in range(1000)]
    assert reports.kpis(fixtures.sales(spark, many)).first().total_revenue == 300.0


def test_sale_day_is_strict(spark):
    from ledgerlens.functions.dates import sale_day
    # Made-up day texts, most of them deliberately malformed.
    texts = ["2023-04-05", "2023-4-05", "2023-04-05 ", " 2023-04-05", "2023-02-29", "2024-02-29", "05-04-2023",
             "n/a", "", None]
    got = spark.createDataFrame([(t,) for t in texts], "d string").select(sale_day("d").alias("x")).collect()
    assert [r.x for r in got] == [dt.date(2023, 4, 5), None, None, None, None, dt.date(2024, 2, 29), None, None,
                                  None, None]


def test_quality_counts_observed_during_a_write(spark, scratch):
    observed, seen = reports.observe_quality(fixtures.sales(spark))
    observed.write.parquet(scratch + "/out")
    assert seen.get == {"processed_count": 9, "error_count": 1, "null_price_count": 1}


def test_utc_hour_and_day_ignore_session_time_zone(spark):
    from ledgerlens.functions.dates import utc_day, utc_hour
    ts = spark.createDataFrame([(dt.datetime(2024, 3, 1, 23, 45, 10),)], "ts timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "Asia/Kolkata", "America/St_Johns"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = ts.select(F.unix_seconds(utc_hour("ts")).alias("h"), utc_day("ts").alias("d")).first()
            results.append((row.h, row.d))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert len(set(results)) == 1
    assert results[0][0] % 3600 == 0


def test_results_do_not_depend_on_partitioning(spark, odd_tables):
    from ledgerlens.operators import ranking, words
    from ledgerlens.sources.tables import read_text_lines, read_transactions
    sales = read_transactions(spark, odd_tables)
    lines = read_text_lines(spark, odd_tables)
    for build in (reports.kpis, reports.top_products, reports.customer_segments, periods.monthly_trend,
                  ranking.top_customers_by_month, reports.category_avg_amount):
        one, many = build(sales.repartition(1)).collect(), build(sales.repartition(13)).collect()
        assert sorted(map(repr, one)) == sorted(map(repr, many)), build.__name__
    assert sorted(words.word_count(lines.repartition(1)).collect()) == sorted(
        words.word_count(lines.repartition(11)).collect())


def test_category_month_pivot_adds_up_to_the_months(spark, odd_tables):
    from ledgerlens.sources.tables import read_transactions
    sales = read_transactions(spark, odd_tables)
    wide = periods.category_month_pivot(sales, ["Audio", "Storage"]).toPandas()
    assert list(wide.columns) == ["year", "month", "Audio", "Storage", "other"]
    months = {(r.year, r.month): r.revenue for r in periods.monthly_trend(sales, period="year_month").collect()}
    assert len(wide) == len(months)
    for row in wide.itertuples(index=False):
        assert math.isclose(row.Audio + row.Storage + row.other, months[row.year, row.month], abs_tol=0.001)


def test_category_month_pivot_refuses_clashing_columns(spark):
    import pytest
    for names in (["Audio", "audio"], ["month"]):
        with pytest.raises(ValueError):
            periods.category_month_pivot(fixtures.sales(spark), names)
