"""Synthetic data: domains, uniformity and independence from partitioning."""

from collections import Counter

from ledgerlens.operators.keyed import range_sum
from ledgerlens.sources import synthetic


def chi_square_ok(counts, categories, n):
    """Chi-square statistic below the 0.001 critical value (normal approximation for large df)."""
    expected = n / categories
    stat = sum((counts.get(c, 0) - expected) ** 2 / expected for c in range(categories))
    df = categories - 1
    z = 3.09
    critical = df * (1 - 2 / (9 * df) + z * (2 / (9 * df)) ** 0.5) ** 3
    return stat < critical


def test_transactions_same_under_any_partitioning(spark):
    a = synthetic.synthetic_transactions(spark, 5000, seed=3, num_partitions=1).collect()
    b = synthetic.synthetic_transactions(spark, 5000, seed=3, num_partitions=7).collect()
    assert sorted(a) == sorted(b)
    c = synthetic.synthetic_transactions(spark, 5000, seed=4).collect()
    assert sorted(a) != sorted(c)


def test_transaction_domains_and_uniformity(spark):
    n = 60000
    rows = synthetic.synthetic_transactions(spark, n, seed=1).toPandas()
    assert sorted(rows.transaction_id) == list(range(1, n + 1))
    assert rows.notna().all().all()
    assert rows.customer_id.str.fullmatch(r"CUST\d{4}").all()
    tie = dict(zip(synthetic.PRODUCTS, synthetic.PRODUCT_CATEGORIES))
    assert (rows["product"].map(tie) == rows["category"]).all()
    cents = (rows.price * 100).round().astype(int)
    assert cents.between(5000, 200000).all() and rows.quantity.between(1, 5).all()
    assert rows.date.between("2023-01-01", "2023-12-31").all()
    customers = Counter(int(c[4:]) - 1 for c in rows.customer_id)
    products = Counter(synthetic.PRODUCTS.index(p) for p in rows["product"])
    quantities = Counter(q - 1 for q in rows.quantity)
    days = Counter((rows.date.astype("datetime64[ns]") - rows.date.astype("datetime64[ns]").min()).dt.days)
    assert chi_square_ok(customers, 100, n) and chi_square_ok(products, 5, n)
    assert chi_square_ok(quantities, 5, n) and chi_square_ok(days, 365, n)
    price_bins = Counter(((cents - 5000) * 20 // 195001).tolist())
    assert chi_square_ok(price_bins, 20, n)


def test_key_values_domain_and_uniformity(spark):
    n = 50000
    rows = synthetic.synthetic_key_values(spark, n, seed=5).toPandas()
    assert set(rows.key) == set("ABCDEFGHIJ") and rows.value.between(1, 100).all()
    assert chi_square_ok(Counter("ABCDEFGHIJ".index(k) for k in rows.key), 10, n)
    assert chi_square_ok(Counter(v - 1 for v in rows.value), 100, n)
    same = synthetic.synthetic_key_values(spark, n, seed=5, num_partitions=3).toPandas()
    assert sorted(map(tuple, rows.values)) == sorted(map(tuple, same.values))


def test_range_sum(spark):
    assert range_sum(spark, 1000).first().total == 500500
    assert range_sum(spark, 0).first().total == 0
    assert range_sum(spark, 10**6).first().total == 10**6 * (10**6 + 1) // 2
