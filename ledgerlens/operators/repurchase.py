"""How likely each customer is to buy again soon, from their purchases so far.

A logistic model over purchase counts and dates. Customers are dealt into folds, and each
fold is scored by a model fitted on the others, so nobody's own outcome is part of their score.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import shared_root

FEATURES = ["purchases", "days_since_last", "days_since_first"]


def repurchase_scores(clean: DataFrame, cutoff: dt.date = dt.date(2024, 10, 1), horizon: int = 90,
                      folds: int = 3) -> DataFrame:
    """Per customer with a sale before ``cutoff``: ``buys_again`` and its estimated ``probability``.

    ``buys_again`` tells whether they have a sale in the ``horizon`` days from ``cutoff`` on.
    """
    shared_root(clean.sparkSession)
    start = F.lit(cutoff)
    before = F.col("date") < start
    customers = (clean.where(F.col("customer_id").isNotNull() & (F.col("date") < F.date_add(start, horizon)))
                 .groupBy("customer_id")
                 .agg(F.count_if(before).alias("n"), F.max(F.when(before, F.col("date"))).alias("last"),
                      F.min("date").alias("first"), F.max(~before).alias("buys_again"))
                 .where("n > 0")
                 .select("customer_id", "buys_again", F.pmod(F.xxhash64("customer_id"), F.lit(folds)).alias("fold"),
                         F.log1p("n").alias("purchases"), F.log1p(F.datediff(start, "last")).alias("days_since_last"),
                         F.log1p(F.datediff(start, "first")).alias("days_since_first"))
                 .checkpoint(eager=True))
    counts = {row["fold"]: (row["n"], row["buyers"]) for row in customers.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("buys_again").alias("buyers")).collect()}
    probability = F.lit(None).cast("double")
    for fold in counts:
        others = [counts[other] for other in counts if other != fold]
        score = _fitted(customers.where(F.col("fold") != fold), sum(n for n, _ in others), sum(b for _, b in others))
        probability = F.when(F.col("fold") == fold, score).otherwise(probability)
    return customers.select("customer_id", "buys_again", probability.alias("probability"))


def _fitted(customers: DataFrame, total: int, buyers: int) -> Column:
    """The probability as an expression of the features; one half without customers, their share if all agree."""
    if buyers in (0, total):
        return F.lit(buyers / total if total else 0.5)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        customers.withColumn("label", F.col("buys_again").cast("double")))
    model = LogisticRegression(maxIter=25, regParam=1e-4).fit(rows)
    line = F.lit(float(model.intercept))
    for name, weight in zip(FEATURES, model.coefficients):
        line = line + F.col(name) * float(weight)
    return 1 / (1 + F.exp(-line))
