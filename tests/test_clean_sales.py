"""Clean sales, their history and the reports on top of them, against values worked out by hand."""

import datetime as dt
import os

from ledgerlens.operators import clean_sales as cs, sales_tables as st, words
from ledgerlens.plans import clean_jobs
from ledgerlens.sources import schemas
from ledgerlens.sources.files import write_parquet
from ledgerlens.sources.tables import read_text_lines, read_transaction_changes, read_transactions
from tests.support import assert_same, duck

T0 = dt.datetime(2024, 1, 1)


def sales_of(spark, *rows):
    """Sales from (id, customer, product, category, price, quantity, date), arriving a minute apart."""
    return spark.createDataFrame([(*row, T0 + dt.timedelta(minutes=k)) for k, row in enumerate(rows)], schemas.TRANSACTIONS)


def catalogue_of(spark, *rows):
    return spark.createDataFrame([(*row, 1) for row in rows], schemas.PRODUCT_COSTS)


def test_names_follow_the_catalogue(spark):
    sales = sales_of(spark, (1, " cust1 ", " LAMP", "Old", 1.005, 3, "2024-02-29"), (2, "  ", "lamp", None, 2.0, None, "2024-01-01"),
                     (3, None, "Rug", "Home", 0.0, 1, "2024-01-01"), (4, "C", None, "X", 1.0, 1, "2024-01-01"),
                     (5, "C", "Lamp", "X", -1.0, 1, "2024-01-01"), (6, "C", "Lamp", "X", 1.0, 1, "2023-02-30"))
    clean = cs.clean_sales(sales, catalogue_of(spark, ("Lamp", "Light"), ("lamp", "Small light"), ("LaMP", "Odd")))
    found = {r.transaction_id: (r.customer_id, r.product, r.category, r.amount) for r in clean.collect()}
    assert found == {1: ("CUST1", "LaMP", "Odd", 3.0), 2: (None, "lamp", "Small light", None), 3: (None, "Rug", "Home", 0.0),
                     4: ("C", None, "X", 1.0)}


def test_versions_end_where_the_next_begins(spark):
    sales = sales_of(spark, (1, "C", "P", "X", 1.0, 1, "2024-01-01"), (2, "C", "P", "X", 2.0, 1, "2024-01-01"))
    late, early = T0 + dt.timedelta(days=1), T0 - dt.timedelta(days=1)
    changes = spark.createDataFrame(
        [(2, 1, "update", "C", "P", "X", 5.0, 1, "2024-01-01", late), (1, 1, "delete", *[None] * 6, late),
         (3, 2, "delete", *[None] * 6, early), (4, 3, "insert", *[None] * 6, late)], schemas.TRANSACTION_CHANGES)
    found = [(r.transaction_id, r.version, r.price, r.valid_from, r.valid_to, r.is_current)
             for r in cs.sale_versions(sales, changes).orderBy("transaction_id", "version").collect()]
    assert found == [(1, 1, 1.0, T0, late, False), (1, 2, 5.0, late, None, True), (2, 1, 2.0, early, early, False),
                     (3, 1, None, late, None, True)]


def test_current_versions_are_the_merged_sales(spark, odd_tables):
    sales, changes = read_transactions(spark, odd_tables), read_transaction_changes(spark, odd_tables)
    current = cs.sale_versions(st.latest_per_transaction(sales), changes).where("is_current")
    columns = ["transaction_id", "customer_id", "product", "category", "price", "quantity", "date"]
    assert_same(current.select(columns).toPandas(), st.apply_changes(sales, changes).select(columns).toPandas())


def test_prices_at_the_bounds_are_usual(spark):
    prices = [2.0, 10.0, 10.0, 50.0, 50.01, 1.99]
    clean = cs.clean_sales(sales_of(spark, *[(k, "C", "P", "X", p, 1, "2024-01-01") for k, p in enumerate(prices)],
                                    (9, "C", "Free", "X", 0.0, 1, "2024-01-01"), (10, "C", "Free", "X", 0.0, 1, "2024-01-01"),
                                    (11, "C", "Free", "X", 1.0, 1, "2024-01-01")), catalogue_of(spark, ("P", "X")))
    found = {(r.transaction_id, r.median_price, r.ratio) for r in cs.price_anomalies(clean).collect()}
    assert found == {(4, 10.0, 50.01 / 10), (5, 10.0, 1.99 / 10), (11, 0.0, None)}


def test_cohorts_count_customers_once_a_month(spark):
    clean = cs.clean_sales(sales_of(
        spark, (1, "a", "P", "X", 1.0, 1, "2023-12-31"), (2, "A ", "P", "X", 2.0, 1, "2023-12-01"), (3, "b", "P", "X", 4.0, None, "2023-12-05"),
        (4, "a", "P", "X", 8.0, 1, "2024-02-01"), (5, None, "P", "X", 16.0, 1, "2024-02-01")), catalogue_of(spark, ("P", "X")))
    assert sorted(map(tuple, cs.cohort_retention(clean).collect())) == [
        (2023, 12, 0, 2, 2, 1.0, 3.0), (2023, 12, 2, 1, 2, 0.5, 8.0)]


def test_only_changed_months_are_rewritten(spark, scratch):
    def figures(*rows):
        return spark.createDataFrame(rows, clean_jobs.FIGURES)

    def files():
        return {os.path.join(at, name) for at, _, names in os.walk(table) for name in names if name.endswith(".parquet")}

    table = scratch + "/months"
    write_parquet(figures(("X", 1, 100, 2024, 1), (None, 2, 50, 2024, 2), ("X", 1, 10, 2024, 3)), table, ["year", "month"])
    first = files()
    after = figures(("X", 1, 100, 2024, 1), (None, 2, 70, 2024, 2), ("Y", 1, 5, 2024, 2))
    found = {(r.month, r.category, r.sales_before, r.sales_after, r.difference)
             for r in clean_jobs.restate_months(spark, table, after).collect()}
    assert found == {(1, "X", 1, 1, 0.0), (2, None, 2, 2, 0.2), (2, "Y", 0, 1, 0.05), (3, "X", 1, 0, -0.1)}
    second = files()
    assert {path for path in first & second} == {path for path in first if "month=1/" in path}
    again = clean_jobs.restate_months(spark, table, after)
    assert files() == second and again.where("difference != 0").isEmpty()


def test_published_reports_share_their_revenue(spark, small_tables):
    found = {r.output: r for r in clean_jobs.published_reports(spark, small_tables).collect()}
    assert len({found[name].revenue for name in ("clean_sales", "kpis", "monthly_trend", "customer_segments")}) == 1
    merged = st.apply_changes(read_transactions(spark, small_tables), read_transaction_changes(spark, small_tables)).count()
    assert found["clean_sales"].row_count + found["quarantine"].row_count == merged and found["quarantine"].revenue is None


def test_characteristic_words(spark, small_tables, odd_tables):
    lines = spark.createDataFrame([(1, "a", 1, "The cat, the CAT."), (2, "b", 1, "the dog ..."), (3, "c", 1, None)],
                                  schemas.TEXT_LINES)
    assert [tuple(r)[:4] for r in words.characteristic_words(lines).orderBy("source").collect()] == [
        ("a", 1, "cat", 2), ("b", 1, "dog", 1)]
    for tables in (small_tables, odd_tables):
        assert_same(words.characteristic_words(read_text_lines(spark, tables)).toPandas(),
                    duck(tables).sql(words.characteristic_words_sql()).df())
