"""Columns derived by a caller's own Python function.

This is the extension point for logic Spark has no expression for. Functions
run as Arrow-batched Python UDFs: values cross to Python in columnar batches
rather than one pickled row at a time. Built-in expressions (such as
``functions.labels.price_tier``) stay the fast path whenever they can express
the rule.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators.rows import with_unit_cost
from ledgerlens.session import ship_by_value

def with_python_column(df: DataFrame, fn: Callable, return_type: T.DataType | str, inputs: list[str],
                       name: str = "derived") -> DataFrame:
    """Add column ``name`` = ``fn(*inputs)`` per row; null inputs reach ``fn`` as ``None``.

    An exception raised by ``fn`` fails the job.
    """
    udf = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(name, udf(*[F.col(c) for c in inputs]))


def with_shared_lookup_column(df: DataFrame, fn: Callable, return_type: T.DataType | str, inputs: list[str],
                              shared: Mapping, name: str = "derived") -> DataFrame:
    """Add ``name`` = ``fn(*inputs, shared)``, with ``shared`` sent once to each executor.

    ``shared`` is read-only lookup data that the caller already holds; for a
    table, join it and pass its columns to the function instead. It is broadcast, not captured in the function, so it is shipped once per
    executor rather than once per task.
    """
    spark = df.sparkSession
    handle = spark.sparkContext.broadcast(dict(shared))

    def apply(*values):
        return fn(*values, handle.value)

    return with_python_column(df, apply, return_type, inputs, name)


def tier_of_price(price):
    """The price-tier rule in plain Python: below 100 Budget, below 500 Mid-range, else Premium."""
    if price is None or math.isnan(price):
        return None
    if price < 100:
        return "Budget"
    if price < 500:
        return "Mid-range"
    return "Premium"


def profit_over_cost(price, cost):
    """Unit price minus the catalogue cost."""
    if price is None or math.isnan(price):
        return None
    return float(price - cost)


def price_tier_by_python(sales: DataFrame) -> DataFrame:
    """``transaction_id, price, derived`` with the tier computed by :func:`tier_of_price`."""
    return with_python_column(sales, tier_of_price, T.StringType(), ["price"]).select(
        "transaction_id", "price", "derived")


def unit_profit_by_python(sales: DataFrame, costs: DataFrame) -> DataFrame:
    """``transaction_id, product, price, derived`` with profit from the joined catalogue cost.

    The catalogue is joined first, so Spark picks the join by its size and no
    lookup data passes through the driver.
    """
    return with_python_column(with_unit_cost(sales, costs), profit_over_cost, T.DoubleType(), ["price", "cost"]).select(
        "transaction_id", "product", "price", "derived")


# Executors may not have this package installed.
ship_by_value(__name__)
