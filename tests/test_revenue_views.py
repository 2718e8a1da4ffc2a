"""Subtotals, causes of change, past figures, visits and waits, against SQL and values worked out by hand."""

import datetime as dt

import pytest

from ledgerlens.operators import purchase_timing, revenue_views
from ledgerlens.plans import clean_jobs
from tests.support import assert_same, duck_frames


@pytest.fixture(scope="module", params=["small_tables", "odd_tables"])
def clean(request, spark):
    return clean_jobs.cleaned_sales(spark, request.getfixturevalue(request.param))


@pytest.mark.parametrize("report, sql", [
    (revenue_views.sales_cube, revenue_views.SALES_CUBE_SQL),
    (purchase_timing.customer_visits, purchase_timing.CUSTOMER_VISITS_SQL),
    (purchase_timing.time_to_next_purchase, purchase_timing.TIME_TO_NEXT_PURCHASE_SQL)])
def test_reports_match_sql(clean, report, sql):
    assert_same(report(clean).toPandas(), duck_frames(clean_sales=clean.toPandas()).sql(sql).df())


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_past_figures_match_joining_every_version(spark, request, tables):
    history = clean_jobs.sales_history(spark, request.getfixturevalue(tables))
    assert_same(revenue_views.revenue_as_of(history).toPandas(),
                duck_frames(sales_history=history.toPandas()).sql(revenue_views.REVENUE_AS_OF_SQL).df())


def clean_rows(spark, *rows):
    """Clean sales from (customer, product, price, quantity, date)."""
    rows = [(k, c, p, "X", price, n, dt.date.fromisoformat(d), None if n is None else price * n, dt.datetime(2024, 1, 1))
            for k, (c, p, price, n, d) in enumerate(rows)]
    return spark.createDataFrame(rows, "transaction_id long, customer_id string, product string, category string, price double, "
                                       "quantity long, date date, amount double, ingested_at timestamp")


def test_changes_split_into_volume_and_price(spark):
    clean = clean_rows(spark, ("C", "A", 10.0, 3, "2024-01-05"), ("C", "A", 12.0, 4, "2024-02-05"), ("C", "B", 5.0, 1, "2024-01-31"),
                       ("C", None, 1.0, None, "2024-02-01"), ("C", None, 1.0, 0, "2024-04-01"), ("C", "A", 0.01, 1, "2024-04-01"))
    found = {(r.month, r["product"]): tuple(r)[3:] for r in revenue_views.revenue_change_drivers(clean).collect()}
    assert found == {(2, "A"): (30.0, 48.0, 3, 4, 10.0, 8.0), (2, "B"): (5.0, 0.0, 1, 0, -5.0, 0.0),
                     (3, "A"): (48.0, 0.0, 4, 0, -48.0, 0.0), (4, "A"): (0.0, 0.01, 0, 1, 0.01, 0.0),
                     (4, None): (0.0, 0.0, 0, 0, 0.0, 0.0)}


def test_volume_effects_round_half_away_from_zero(spark):
    up = clean_rows(spark, ("C", "A", 0.05, 1, "2024-01-05"), ("C", "A", 0.0, 1, "2024-01-05"), ("C", "A", 1.0, 3, "2024-02-05"),
                    ("C", "A", 0.0, 2, "2024-03-05"))
    effects = {r.month: r.volume_effect for r in revenue_views.revenue_change_drivers(up).collect()}
    assert effects == {2: 0.03, 3: -1.0}


def test_a_gap_of_exactly_a_week_continues_a_visit(spark):
    clean = clean_rows(spark, *[("C", "A", 1.0, n, d) for n, d in ((1, "2024-01-01"), (2, "2024-01-08"), (None, "2024-01-08"),
                                                                   (1, "2024-01-16"))], (None, "A", 1.0, 1, "2024-01-01"))
    found = [tuple(r)[1:] for r in purchase_timing.customer_visits(clean).orderBy("visit").collect()]
    assert found == [(1, dt.date(2024, 1, 1), dt.date(2024, 1, 8), 2, 3, 3.0),
                     (2, dt.date(2024, 1, 16), dt.date(2024, 1, 16), 1, 1, 1.0)]


def test_open_waits_count_until_the_data_ends(spark):
    clean = clean_rows(spark, ("C", "A", 1.0, 1, "2024-01-01"), ("C", "A", 1.0, 1, "2024-01-03"), ("D", "A", 1.0, 1, "2024-01-01"),
                       ("D", "A", 1.0, 1, "2024-01-05"), (None, "A", 1.0, 1, "2024-01-09"))
    # Waits: 2 and 6 (open) days of C, 4 and 4 (open) days of D.
    found = [tuple(r) for r in purchase_timing.time_to_next_purchase(clean).orderBy("days").collect()]
    assert found == [(2, 4, 1, 0.75), (4, 3, 1, pytest.approx(0.5))]


def test_subtotals_copy_no_customer_rows(spark):
    clean = clean_rows(spark, ("C", "A", 1.0, 1, "2024-01-01"), ("C", "B", 1.0, 1, "2024-01-01"), (None, "B", 1.0, 1, "2024-01-02"))
    cube = revenue_views.sales_cube(clean)
    copied = [line for line in cube._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Expand" in line]
    assert copied and not any("customer_id" in line for line in copied)
    assert {(r.grouped_by, r["product"]): (r.sales, r.customers) for r in cube.where("grouped_by IN ('total', 'product')").collect()} == {
        ("total", None): (3, 1), ("product", "A"): (1, 1), ("product", "B"): (2, 1)}


def test_reports_on_no_sales(spark):
    clean = clean_rows(spark, ("C", "A", 1.0, 1, "2024-01-01")).limit(0)
    for report in (revenue_views.sales_cube, revenue_views.revenue_change_drivers, purchase_timing.customer_visits,
                   purchase_timing.time_to_next_purchase):
        assert report(clean).count() == 0
