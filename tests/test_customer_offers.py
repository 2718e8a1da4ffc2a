"""Recommendations and repurchase scores against brute force and their own rules."""

import datetime as dt
import math
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerlens.operators import recommendations, repurchase
from ledgerlens.plans import clean_jobs


def brute_force_offers(sales, k):
    """Recommendations from (customer, product) pairs, by comparing every product with every other."""
    bought, buyers = defaultdict(set), defaultdict(set)
    for customer, product in sales:
        if customer is not None and product is not None:
            bought[customer].add(product)
            buyers[product].add(customer)
    alike = {(a, b): math.floor(len(buyers[a] & buyers[b]) * 10**9 / math.sqrt(len(buyers[a]) * len(buyers[b])) + 0.5)
             for a in buyers for b in buyers}
    found = set()
    for customer, own in bought.items():
        scores = {other: sum(alike[other, product] for product in own) for other in buyers if other not in own}
        ranked = sorted((-score, other) for other, score in scores.items() if score > 0)[:k]
        found |= {(customer, rank, other, -score / 10**9) for rank, (score, other) in enumerate(ranked, 1)}
    return found


def offers(sales, k=5):
    bought = recommendations.customer_products(sales)
    return {tuple(row) for row in recommendations.recommend(bought, recommendations.similar_products(bought), k).collect()}


def test_recommendations_by_hand(spark):
    rows = [("a", "p"), ("a", "q"), ("a", "q"), ("b", "q"), ("b", "r"), ("c", "s"), (None, "p"), ("c", None)]
    sales = spark.createDataFrame(rows, "customer_id string, product string")
    assert offers(sales) == {("a", 1, "r", 0.707106781), ("b", 1, "p", 0.707106781)}
    assert offers(sales.limit(0)) == set()


def test_recommendations_match_brute_force(spark, odd_tables, small_tables):
    for tables in (odd_tables, small_tables):
        sales = clean_jobs.cleaned_sales(spark, tables).select("customer_id", "product")
        assert offers(sales) == brute_force_offers(map(tuple, sales.collect()), 5)


def test_recommendations_from_many_small_tasks(spark, small_tables, monkeypatch):
    for name, size in {"CUSTOMERS": 40, "PRODUCTS": 60, "PURCHASES": 16}.items():
        monkeypatch.setattr(recommendations, name, size)
    sales = clean_jobs.cleaned_sales(spark, small_tables).select("customer_id", "product")
    assert offers(sales) == brute_force_offers(map(tuple, sales.collect()), 5)


def ranking_quality(rows, value):
    """The chance that a random buyer has a higher value than a random other customer, ties counting half."""
    yes, no = ([row[value] for row in rows if row["buys_again"] == side] for side in (True, False))
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def made_up_sales(spark, customers=2000):
    """Sales invented for the test: customer k buys about every 20 to 420 days, on days spread by a hash."""
    return (spark.range(customers).select(F.col("id"), F.explode(F.sequence(F.lit(0), F.lit(1095), F.lit(5))).alias("day"))
            .where(F.pmod(F.xxhash64("id", "day"), 4 + F.col("id") % 80) == 0)
            .select(F.concat(F.lit("C"), "id").alias("customer_id"), F.date_add(F.lit(dt.date(2022, 1, 1)), F.col("day")).alias("date")))


def test_repurchase_scores_rank_and_add_up(spark):
    sales = made_up_sales(spark)
    counts = sales.where("date < '2024-10-01'").groupBy("customer_id").agg(F.count("*").alias("n"))
    scores = repurchase.repurchase_scores(sales)
    rows = scores.join(counts, "customer_id").collect()
    assert len(rows) == counts.count() == scores.count()
    assert ranking_quality(rows, "probability") >= ranking_quality(rows, "n") - 0.03
    assert abs(sum(r.probability - r.buys_again for r in rows)) / len(rows) <= 0.03


def test_own_later_sales_leave_the_score_alone(spark):
    sales = made_up_sales(spark, 300)
    without = sales.where("customer_id != 'C7' OR date < '2024-10-01'")
    extra = spark.createDataFrame([("C7", dt.date(2024, 10, 1))], "customer_id string, date date")
    first, second = (repurchase.repurchase_scores(s).where("customer_id = 'C7'").first() for s in (without, without.union(extra)))
    assert (first.buys_again, second.buys_again) == (False, True)
    assert math.isclose(first.probability, second.probability, rel_tol=1e-9)


def test_repurchase_of_few_customers(spark):
    def scores(*rows):
        sales = spark.createDataFrame(rows, "customer_id string, date date")
        return {r.customer_id: (r.buys_again, r.probability) for r in repurchase.repurchase_scores(sales).collect()}

    early, last, late = dt.date(2024, 9, 30), dt.date(2024, 12, 29), dt.date(2024, 12, 30)
    assert scores() == {} and scores(("a", late), (None, early)) == {}
    assert scores(("a", early), ("a", late)) == {"a": (False, 0.5)} and scores(("a", early), ("a", last)) == {"a": (True, 0.5)}
