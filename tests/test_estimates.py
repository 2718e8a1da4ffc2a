"""Estimates checked against exact answers computed by brute force."""

import math
import random
from collections import Counter

import pytest

from ledgerlens.operators import estimates, reports
from ledgerlens.sources.tables import read_text_lines, read_transactions
from tests import fixtures


def test_unique_customers_exact_when_small_and_close_when_large(spark):
    rows = ([(i, f"CUST{i % 80:04d}", "P", "X", 1.0, 1, "2023-01-05", fixtures.ARRIVED) for i in range(4000)]
            + [(i, f"CUST{i:06d}", "P", "X", 1.0, 1, "2023-02-05", fixtures.ARRIVED) for i in range(20000)]
            + [(0, None, "P", "X", 1.0, 1, "2023-01-06", fixtures.ARRIVED),
               (0, "cust0001", "P", "X", 1.0, 1, "2023-01-06", fixtures.ARRIVED)])
    got = {(r.year, r.month): r.customers_estimate
           for r in estimates.unique_customers_by_month(fixtures.sales(spark, rows)).collect()}
    assert got[(2023, 1)] == 81
    assert abs(got[(2023, 2)] - 20000) <= 0.05 * 20000


def test_amount_quantiles_rank_error(spark, odd_tables):
    result = estimates.amount_quantiles(read_transactions(spark, odd_tables)).collect()
    amounts = read_transactions(spark, odd_tables).toPandas()
    amounts = amounts[amounts.price.notna() & amounts.quantity.notna()]
    for r in result:
        group = amounts[amounts.category.isna()] if r.category is None else amounts[amounts.category == r.category]
        values = sorted(round(round(p * 100) * q / 100, 2) for p, q in zip(group.price, group.quantity))
        assert r.n == len(values)
        for p, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if math.isclose(x, v)]
            assert ranks and min(abs(k - math.ceil(p * len(values))) for k in ranks) <= 0.01 * len(values)


def test_heavy_words_bounds(spark, small_tables):
    from tests.test_text import python_words
    lines = read_text_lines(spark, small_tables)
    exact = python_words([r.text for r in lines.collect()])
    total = sum(exact.values())
    got = {r.word: r.count_estimate for r in estimates.heavy_words(lines.repartition(5)).collect()}
    for word, c in exact.items():
        if c >= 0.001 * total:
            assert word in got
    for word, est in got.items():
        assert exact[word] >= 0.0005 * total
        assert exact[word] <= est <= exact[word] + 0.0005 * total


def test_heavy_words_bound_with_tight_task_lists(spark):
    # Made-up text: a few frequent words over a long tail, split over many tasks.
    random.seed(1)
    words = [f"w{int(random.paretovariate(1.1))}" for _ in range(30000)]
    lines = spark.createDataFrame([(" ".join(words[i:i + 30]),) for i in range(0, len(words), 30)], "text string")
    got = {r.word: r.count_estimate for r in estimates.heavy_words(lines.repartition(12), 0.01, 0.005).collect()}
    exact, total = Counter(words), len(words)
    assert {w for w, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert all(exact[w] <= e <= exact[w] + 0.005 * total for w, e in got.items())


def test_sampled_kpis_independent_of_partitioning_and_close(spark, odd_tables):
    sales = read_transactions(spark, odd_tables)
    a = estimates.sampled_kpis(sales.repartition(1), 0.5, seed=3).first()
    b = estimates.sampled_kpis(sales.repartition(9), 0.5, seed=3).first()
    assert a == b
    k = reports.kpis(sales).first()
    assert abs(a.est_transactions - k.total_transactions) <= 0.05 * k.total_transactions
    assert abs(a.est_revenue - k.total_revenue) <= 0.05 * k.total_revenue
    assert estimates.sampled_kpis(sales, 0.5, seed=4).first() != a


@pytest.mark.parametrize("accuracy", [10, 10_000])
def test_order_statistics_exact(spark, accuracy):
    random.seed(accuracy)
    values = [float(random.randint(0, 300)) for _ in range(5000)] + [None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(4)
    clean = sorted(v for v in values if v is not None and not math.isnan(v))
    positions = [1, 17, 1667, 2500, 3334, 4999, 5000]
    assert estimates.order_statistics(df, "v", positions, accuracy) == [clean[p - 1] for p in positions]


def test_tertile_segments_split_customers(spark, small_tables):
    seg = estimates.tertile_segments(read_transactions(spark, small_tables)).toPandas()
    spends = sorted(seg.total_spend.dropna())
    n = len(spends)
    assert seg.low_cut.iloc[0] == spends[(n + 2) // 3 - 1] and seg.high_cut.iloc[0] == spends[(2 * n + 2) // 3 - 1]
    shares = seg.segment.value_counts(normalize=True)
    assert all(abs(shares[s] - 1 / 3) < 0.05 for s in ("Low Value", "Medium Value", "High Value"))


def test_kmeans_clusters_ordered_by_spend(spark, small_tables):
    from ledgerlens.operators.clustering import customer_clusters
    clusters = customer_clusters(read_transactions(spark, small_tables), k=3).toPandas()
    assert clusters.customer_id.is_unique and set(clusters.cluster) <= {0, 1, 2}
    means = clusters.groupby("cluster").total_spend.mean()
    assert list(means.index) == sorted(means.index) and means.is_monotonic_increasing


def test_kmeans_recovers_well_separated_groups(spark):
    from ledgerlens.operators.clustering import customer_clusters
    rows, group = [], {}
    for g, (price, purchases) in enumerate([(10.0, 2), (400.0, 10), (9000.0, 30)]):
        for c in range(40):
            customer = f"CUST{g}{c:03d}"
            group[customer] = g
            rows += [(len(rows), customer, "P", "X", price + c % 3, 1, "2023-01-01", fixtures.ARRIVED)
                     for _ in range(purchases)]
    clusters = customer_clusters(fixtures.sales(spark, rows), k=3).toPandas()
    assert {r.customer_id: r.cluster for r in clusters.itertuples()} == group


def test_catalogue_from_costs(spark):
    from ledgerlens.sources.tables import catalogue_from_costs
    rows = catalogue_from_costs(spark, {"Laptop": 800, "Phone": 400}, "Electronics").collect()
    assert sorted((r.product, r.cost) for r in rows) == [("Laptop", 800), ("Phone", 400)]


def test_sample_draws_copies_independently(spark, scratch):
    from ledgerlens.sources import schemas
    from ledgerlens.sources.tables import read_with_row_position
    # Made-up sales where one row's copies are a third of all rows.
    hot = (1, "CUST0007", "P", "X", 100.0, 1, "2023-01-01", fixtures.ARRIVED)
    rows = [hot] * 10000 + [(i, "C", "P", "X", 100.0, 1, "2023-01-01", fixtures.ARRIVED) for i in range(2, 20002)]
    fixtures.sales(spark, rows).repartition(3).write.parquet(scratch + "/copies")
    estimates_by_split = []
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for size in ("128m", "4k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            sales = read_with_row_position(spark, scratch + "/copies", schemas.TRANSACTIONS)
            estimates_by_split.append(estimates.sampled_kpis(sales, 0.5, seed=9).first())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert estimates_by_split[0] == estimates_by_split[1]
    assert abs(estimates_by_split[0].est_transactions - 30000) <= 0.05 * 30000


def test_order_statistics_with_heavy_ties(spark):
    values = [1.0] * 700 + [2.0] * 5000 + [3.0] + [4.0] * 5000 + [9.0]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    positions = [1, 700, 701, 5700, 5701, 5702, len(values) - 1, len(values), len(values) + 1]
    assert estimates.order_statistics(df, "v", positions, 100) == [
        values[p - 1] if p <= len(values) else None for p in positions]


def test_unique_customers_count_an_empty_id(spark):
    from tests import fixtures
    rows = [(k, c, "P", "Audio", 1.0, 1, "2023-01-01", fixtures.ARRIVED) for k, c in enumerate(["", "C1", "C1", None])]
    assert estimates.unique_customers_by_month(fixtures.sales(spark, rows)).first().customers_estimate == 2
