"""Sequences of products against trying every sequence on every customer."""

import datetime as dt
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from ledgerlens.operators import purchase_sequences as sequences
from ledgerlens.operators.purchase_sequences import purchase_sequences
from ledgerlens.plans import clean_jobs


def followed(days, longest):
    """All sequences of one customer, from their sets of products in order of day."""
    found = {()}
    for products in days:
        found |= {s + (p,) for s in found for p in products if len(s) < longest}
    return found


def brute_force(rows, min_share, longest):
    days = defaultdict(lambda: defaultdict(set))
    for customer, product, date in rows:
        if customer is not None and product is not None:
            days[customer][date].add(product)
    counts = Counter(s for by_day in days.values() for s in followed([by_day[d] for d in sorted(by_day)], longest))
    return {s: n for s, n in counts.items() if len(s) > 1 and n >= Fraction(str(min_share)) * len(days)}


def found_in(spark, rows, min_share):
    frame = spark.createDataFrame(rows, "customer_id string, product string, date date")
    return {tuple(r.products): (r.customers, r.share) for r in purchase_sequences(frame, min_share).collect()}


def test_matches_trying_every_sequence(spark):
    draw = random.Random(5)
    rows = [(f"C{draw.randrange(12)}", draw.choice("AAABBCDé"), dt.date(2024, 1, draw.randrange(1, 9))) for _ in range(90)]
    rows += rows[:20] + [(None, "A", rows[0][2]), ("C1", None, rows[0][2])]
    want = brute_force(rows, 0.25, 8)
    assert max(map(len, want)) >= 4 and any(len(set(s)) < len(s) for s in want)
    assert found_in(spark, rows, 0.25) == {s: (n, n / 12) for s, n in want.items()}


def test_sales_of_one_day_have_no_order(spark):
    first, second = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    rows = [("C", "A", first), ("C", "B", first), ("C", "A", second), ("D", "B", second)]
    assert found_in(spark, rows, 0.5) == {("A", "A"): (1, 0.5), ("B", "A"): (1, 0.5)}
    assert found_in(spark, rows, 0.51) == found_in(spark, [], 0.5) == {}
    with pytest.raises(ValueError):
        found_in(spark, rows, 0)


def test_rows_per_customer_and_sequence_hold_no_names(spark, monkeypatch):
    stored, kept = {}, sequences._stored
    monkeypatch.setattr(sequences, "_stored", lambda rows, label: stored.setdefault(label, rows.schema) and kept(rows, label))
    days = [dt.date(2024, 1, day) for day in (1, 2, 3)]
    assert len(found_in(spark, [("C", "A", day) for day in days], 0.5)) == 2
    assert "string" not in stored["longer-sequences"].simpleString() + stored["product-days"].simpleString()


def test_given_sales(spark, small_tables):
    clean = clean_jobs.cleaned_sales(spark, small_tables)
    pairs = {s: n for s, (n, _) in found_in(spark, rows_of(clean), 0.03).items() if len(s) == 2}
    assert pairs == brute_force(rows_of(clean), 0.03, 2)


def rows_of(clean):
    return [tuple(r) for r in clean.select("customer_id", "product", "date").collect()]
