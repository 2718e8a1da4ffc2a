"""Estimates with stated error bounds, and exact order statistics at scale.

* distinct customers per month: an HLL sketch per month, merged across tasks;
  it counts small months exactly and large ones within about 1%.
* amount quantiles: Spark's ``percentile_approx`` (rank error at most N/accuracy).
* frequent words: a sketch of bounded size per task, merged (see :func:`heavy_words`).
* sampled KPIs: each row is kept by a hash of its identity and the seed, so the
  sample does not depend on partitioning.
* exact order statistics: approximate quantiles and exact counts narrow down where
  the wanted rank lies, until one value is left (see :func:`order_statistics`).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import sale_day
from ledgerlens.functions.labels import value_segment
from ledgerlens.functions.money import amount_cents, to_money
from ledgerlens.functions.words import explode_words
from ledgerlens.operators.reports import customer_segments
from ledgerlens.session import shared_root
from ledgerlens.sources.tables import ROW_POSITION

# log2 of the HLL sketch's register count: relative standard error about 0.8%.
HLL_LG_K = 14


def unique_customers_by_month(sales: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per calendar month: ``customers_estimate`` of distinct non-null customers.

    The sketch skips empty strings, so ids are counted behind a letter.
    """
    dated = sales.withColumn("_day", sale_day("date")).where(F.col("_day").isNotNull())
    return (dated.groupBy(F.year("_day").alias("year"), F.month("_day").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("k"), "customer_id"), lg_k)).alias("customers_estimate")))


def amount_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per category: ``n`` amounts and approximate ``p50`` and ``p90`` (values that occur)."""
    amounts = sales.select("category", to_money(amount_cents()).alias("_amount")).where(F.col("_amount").isNotNull())
    q = F.percentile_approx("_amount", [0.5, 0.9], accuracy)
    return (amounts.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def heavy_words(lines: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Words with estimated count at least ``support`` of all words: ``word, count_estimate``.

    Each task counts words in a sketch of bounded size and only the sketches are
    merged. An estimate is never below the exact count and at most ``error`` times
    the word total above it, so every word with at least ``support`` is returned.
    """
    if support < 2 * error:
        raise ValueError("support must be at least twice the error")
    most, tracked = math.ceil(2 / support), math.ceil(5 / error)
    counted = explode_words(lines).agg(F.expr(f"approx_top_k(word, {most}, {max(most, tracked)})").alias("_top"),
                                       F.count("word").alias("_total"))
    return (counted.select(F.explode("_top").alias("_word"), "_total")
            .where(F.col("_word.count") >= F.lit(support) * F.col("_total"))
            .select(F.col("_word.item").alias("word"), F.col("_word.count").alias("count_estimate")))


# Columns hashed for a row's sampling draw when its physical position is unknown.
SAMPLE_IDENTITY = ["transaction_id", "ingested_at", "price", "quantity"]


def sampled_kpis(sales: DataFrame, fraction: float = 0.01, seed: int = 17,
                 identity: list[str] | None = None) -> DataFrame:
    """Headline figures estimated from a Bernoulli sample: ``sampled_rows, est_transactions, est_revenue``.

    A row is kept when a 53-bit hash of the seed and its ``identity`` columns,
    scaled to [0, 1), is below ``fraction``. By default the identity is the
    row's file and index within the file when present (see
    ``sources.tables.read_with_row_position``), so exact copies of a row get
    independent draws; otherwise it is the row's id, arrival, price and
    quantity, which gives copies one shared draw. Either way the sample does
    not depend on partitioning.
    """
    if not 0 < fraction <= 1:
        raise ValueError("fraction must be in (0, 1]")
    if identity is None:
        identity = ROW_POSITION if set(ROW_POSITION) <= set(sales.columns) else SAMPLE_IDENTITY
    draw = F.pmod(F.xxhash64(F.lit(seed), *identity), F.lit(1 << 53)).cast("double") / float(1 << 53)
    kept = sales.where(draw < F.lit(fraction)).withColumn("_amount", amount_cents())
    return kept.agg(F.count(F.lit(1)).alias("sampled_rows"),
                    F.coalesce(F.sum("_amount"), F.lit(0)).alias("_cents")).select(
        "sampled_rows",
        (F.col("sampled_rows") / F.lit(fraction)).alias("est_transactions"),
        (to_money("_cents") / F.lit(fraction)).alias("est_revenue"))


def order_statistics(values: DataFrame, column: str, positions: list[int], accuracy: int = 10_000) -> list:
    """Exact values at 1-based ``positions`` of the ascending non-null values of ``column``.

    Each position is known to lie in an interval of values. An approximate quantile
    inside the interval gives two values around the position, and counting what lies
    below and at them either finds the position's value or narrows the interval to
    one without them. So only a few numbers reach the driver, however many values
    there are and however often one repeats. All positions share the passes.
    ``values`` should be cheap to recompute (for example checkpointed). Positions
    outside 1..N give None.
    """
    v = values.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    n = v.count()
    # Position -> exclusive ends of its interval, and how many values lie below and inside.
    open_: dict[int, tuple] = {p: (None, None, 0, n) for p in positions if 1 <= p <= n}
    found = {}
    while open_:
        guesses = []
        for pos, (low, high, below, inside) in open_.items():
            within = F.lit(True)
            if low is not None:
                within = within & (F.col("v") > low)
            if high is not None:
                within = within & (F.col("v") < high)
            rank, width = (pos - below) / inside, 1.5 / accuracy
            guesses.append(F.percentile_approx(F.when(within, F.col("v")), [max(0.0, rank - width), min(1.0, rank + width)],
                                               accuracy))
        ends = list(v.agg(*guesses).first())
        tallies = v.agg(*[F.count_if(test) for a, b in ends
                          for test in (F.col("v") < a, F.col("v") <= a, F.col("v") < b, F.col("v") <= b)]).first()
        narrowed = {}
        for k, (pos, (low, high, below, inside)) in enumerate(open_.items()):
            (a, b), (under_a, to_a, under_b, to_b) = ends[k], tallies[4 * k:4 * k + 4]
            if pos <= under_a:
                narrowed[pos] = (low, a, below, under_a - below)
            elif pos <= to_a:
                found[pos] = a
            elif pos <= under_b:
                narrowed[pos] = (a, b, to_a, under_b - to_a)
            elif pos <= to_b:
                found[pos] = b
            else:
                narrowed[pos] = (b, high, to_b, below + inside - to_b)
        open_ = narrowed
    return [found.get(p) for p in positions]


def tertile_segments(sales: DataFrame) -> DataFrame:
    """Customer segments whose thresholds are the spend tertiles of the customers.

    ``low_cut`` and ``high_cut`` are the values at positions ceil(N/3) and
    ceil(2N/3) of the N non-null total spends; segments then follow the usual
    rule (above high_cut High, above low_cut Medium, otherwise Low).
    """
    shared_root(sales.sparkSession)
    per_customer = customer_segments(sales).checkpoint(eager=True)
    n = per_customer.where(F.col("total_spend").isNotNull()).count()
    low_cut, high_cut = order_statistics(per_customer, "total_spend", [(n + 2) // 3, (2 * n + 2) // 3])
    return per_customer.select(
        "customer_id", "total_spend", "num_purchases", "avg_purchase_value",
        (value_segment("total_spend", high_cut, low_cut) if n else F.lit("Low Value")).alias("segment"),
        F.lit(low_cut).cast("double").alias("low_cut"), F.lit(high_cut).cast("double").alias("high_cut"))


def tertile_segments_sql() -> str:
    from ledgerlens.operators.reports import customer_segments_sql
    return f"""WITH c AS ({customer_segments_sql()}),
r AS (SELECT total_spend, row_number() OVER (ORDER BY total_spend) AS pos, count(*) OVER () AS n
      FROM c WHERE total_spend IS NOT NULL),
t AS (SELECT max(CASE WHEN pos = (n + 2) // 3 THEN total_spend END) AS low_cut,
             max(CASE WHEN pos = (2 * n + 2) // 3 THEN total_spend END) AS high_cut FROM r)
SELECT c.customer_id, c.total_spend, c.num_purchases, c.avg_purchase_value,
       CASE WHEN c.total_spend > t.high_cut THEN 'High Value' WHEN c.total_spend > t.low_cut THEN 'Medium Value'
            ELSE 'Low Value' END AS segment, t.low_cut, t.high_cut
FROM c, t"""
