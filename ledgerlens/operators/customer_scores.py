"""Recency, frequency and monetary (RFM) scores per customer.

Each customer gets three scores from 1 to ``levels`` (default 5): how
recently they bought (days from their last sale day to the latest sale day in
the data; recent is high), how often (number of sales) and how much (exact
spend). Cut points are exact quantiles of the customers' values: the values
at positions ceil(k * N / levels) for k = 1 .. levels - 1. A score is 1 plus
the number of cut points the value is above (for recency, ``levels`` minus
that number), so ties always get the same score.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.dates import SQL_SALE_DAY, sale_day
from ledgerlens.functions.money import SQL_AMOUNT_CENTS, amount_cents, to_money
from ledgerlens.operators.estimates import order_statistics
from ledgerlens.session import shared_root


def _above(col: str, cuts: list) -> F.Column:
    return sum((F.col(col) > F.lit(c)).cast("int") for c in cuts) if cuts else F.lit(0)


def rfm_scores(sales: DataFrame, levels: int = 5) -> DataFrame:
    """Per customer with a valid sale day: ``recency_days, frequency, monetary, r_score, f_score, m_score``."""
    shared_root(sales.sparkSession)
    dated = (sales.where(F.col("customer_id").isNotNull()).withColumn("_day", sale_day("date"))
             .where(F.col("_day").isNotNull()))
    per_customer = (dated.groupBy("customer_id")
                    .agg(F.max("_day").alias("_last"), F.count(F.lit(1)).alias("frequency"),
                         F.coalesce(F.sum(amount_cents()), F.lit(0)).alias("_cents"))
                    .checkpoint(eager=True))
    as_of = per_customer.agg(F.max("_last")).first()[0]
    if as_of is None:
        return per_customer.select("customer_id", F.lit(0).alias("recency_days"), "frequency",
                                   to_money("_cents").alias("monetary"), *[F.lit(1).alias(c) for c in
                                                                           ("r_score", "f_score", "m_score")])
    measured = per_customer.withColumn("recency_days", F.datediff(F.lit(as_of), F.col("_last")))
    n = measured.count()
    positions = [(k * n + levels - 1) // levels for k in range(1, levels)]
    cuts = {col: order_statistics(measured, col, positions) for col in ("recency_days", "frequency", "_cents")}
    return measured.select(
        "customer_id", "recency_days", "frequency", to_money("_cents").alias("monetary"),
        (F.lit(levels) - _above("recency_days", cuts["recency_days"])).alias("r_score"),
        (F.lit(1) + _above("frequency", cuts["frequency"])).alias("f_score"),
        (F.lit(1) + _above("_cents", cuts["_cents"])).alias("m_score"))


def rfm_scores_sql(levels: int = 5) -> str:
    def cuts(col: str) -> str:
        picks = ", ".join(
            f"max(CASE WHEN pos = ({k} * n + {levels - 1}) // {levels} THEN v END) AS c{k}" for k in range(1, levels))
        return (f"(SELECT {picks} FROM (SELECT {col} AS v, row_number() OVER (ORDER BY {col}) AS pos, "
                f"count(*) OVER () AS n FROM m))")

    def above(col: str, table: str) -> str:
        return " + ".join(f"CAST({col} > {table}.c{k} AS INTEGER)" for k in range(1, levels))

    return f"""WITH s AS (SELECT customer_id, {SQL_SALE_DAY} AS day, {SQL_AMOUNT_CENTS} AS amount FROM transactions),
c AS (SELECT customer_id, max(day) AS last_day, count(*)::BIGINT AS frequency, coalesce(sum(amount), 0) AS cents
      FROM s WHERE day IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1),
m AS (SELECT c.*, CAST((SELECT max(last_day) FROM c) - last_day AS INTEGER) AS recency_days FROM c),
r AS {cuts("recency_days")}, f AS {cuts("frequency")}, d AS {cuts("cents")}
SELECT customer_id, recency_days, frequency, CAST(cents AS DOUBLE) / 100.0 AS monetary,
       CAST({levels} - ({above("recency_days", "r")}) AS INTEGER) AS r_score,
       CAST(1 + {above("frequency", "f")} AS INTEGER) AS f_score,
       CAST(1 + {above("cents", "d")} AS INTEGER) AS m_score
FROM m, r, f, d"""
