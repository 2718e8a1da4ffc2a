"""Answers from stored indexes and summaries, against reading everything."""

import datetime as dt
import os

import pytest

from ledgerlens.plans import clean_jobs, customer_summaries, line_index, text_reports
from ledgerlens.sources import schemas
from tests.support import assert_same, duck, duck_frames, plan_text


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_best_lines_match_sql(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    assert_same(text_reports.best_matching_lines(spark, tables_dir).toPandas(), duck(tables_dir).sql(line_index.LINE_SEARCH_SQL).df())


def test_searches_read_their_parts_only(spark, scratch):
    rows = [(1, "a", 1, "Red, red apple"), (2, "a", 2, "red pear tree in a garden"), (3, "a", 3, None), (4, "a", 4, " .,"),
            (5, "b", 1, "plum"), (6, "b", 2, "Red, red apple")]
    line_index.build_index(spark.createDataFrame(rows, schemas.TEXT_LINES), scratch)
    found = line_index.search(spark, scratch, "RED unknown red.", k=2)
    assert "PartitionFilters: [isnotnull(part" in plan_text(found) or "PartitionFilters: [part" in plan_text(found)
    assert sorted((r["rank"], r.line_id, r.text) for r in found.collect()) == [(1, 1, "Red, red apple"), (2, 6, "Red, red apple")]
    assert line_index.search(spark, scratch, "unknown").count() == line_index.search(spark, scratch, " . ").count() == 0
    line_index.build_index(spark.createDataFrame(rows[2:4], schemas.TEXT_LINES), scratch + "/empty")
    assert line_index.search(spark, scratch + "/empty", "red").count() == 0


CUSTOMERS_SQL = """
SELECT first_day, last_day, grouping(category) = 1 AS all_categories, category, count(DISTINCT customer_id) AS customers_estimate
FROM periods JOIN clean_sales ON date BETWEEN first_day AND last_day WHERE customer_id IS NOT NULL
GROUP BY GROUPING SETS ((first_day, last_day, category), (first_day, last_day))"""


def test_customer_estimates_are_close_and_small_counts_exact(spark, small_tables, scratch):
    clean = clean_jobs.cleaned_sales(spark, small_tables)
    customer_summaries.store_summaries(clean, scratch)
    periods = customer_summaries.whole_month_periods(spark, scratch).toPandas()
    assert len(periods) == 36 * 37 / 2
    periods.loc[len(periods)] = [dt.date(2022, 1, 30), dt.date(2022, 4, 2)]
    periods.loc[len(periods)] = [dt.date(2030, 1, 1), dt.date(2030, 1, 2)]
    found = customer_summaries.customers_in_periods(spark, scratch, spark.createDataFrame(periods)).toPandas()
    exact = duck_frames(clean_sales=clean.toPandas(), periods=periods).sql(CUSTOMERS_SQL).df()
    assert_same(found, exact, rel=0.05)
    few = exact["customers_estimate"] <= 100
    keys = ["first_day", "last_day", "all_categories", "category"]
    order = [frame.astype({"first_day": str, "last_day": str}).fillna({"category": "-"}).sort_values(keys) for frame in (found, exact)]
    assert few.any() and ((order[0]["customers_estimate"].to_numpy() == order[1]["customers_estimate"].to_numpy())
                          | (order[1]["customers_estimate"].to_numpy() > 100)).all()


def test_changed_days_alone_are_rewritten(spark, scratch):
    def sales(*rows):
        return spark.createDataFrame([(c, "X", dt.date(2024, 1, d)) for c, d in rows], "customer_id string, category string, date date")

    def files():
        return {name: sorted(os.listdir(f"{scratch}/{name}")) for name in os.listdir(scratch) if name.startswith("date=")}

    customer_summaries.store_summaries(sales(("A", 1), ("B", 1), ("A", 2), ("C", 3)), scratch)
    before = files()
    days = spark.createDataFrame([(dt.date(2024, 1, 2),), (dt.date(2024, 1, 3),)], "date date")
    customer_summaries.store_summaries(sales(("D", 2), ("E", 2)), scratch, days)
    assert {name for name, content in files().items() if content != before[name]} == {"date=2024-01-02", "date=2024-01-03"}
    period = spark.createDataFrame([(dt.date(2024, 1, 2), dt.date(2024, 1, 3)), (dt.date(2024, 1, 1), dt.date(2024, 1, 31))],
                                   "first_day date, last_day date")
    found = customer_summaries.customers_in_periods(spark, scratch, period).where("all_categories").collect()
    assert {(r.last_day.day, r.customers_estimate) for r in found} == {(3, 2), (31, 4)}
