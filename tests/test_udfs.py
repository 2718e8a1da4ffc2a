"""Python-function columns agree with the built-in expressions they mirror."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.operators import python_columns, rows
from ledgerlens.sources.tables import read_product_costs, read_transactions
from tests import fixtures
from tests.support import assert_same


def test_python_tier_equals_builtin(spark, odd_tables):
    sales = read_transactions(spark, odd_tables)
    py = python_columns.price_tier_by_python(sales)
    native = rows.price_tiers(sales).select("transaction_id", "price", F.col("price_category").alias("derived"))
    assert_same(py.toPandas(), native.toPandas())


def test_python_profit_equals_join(spark, odd_tables):
    sales, costs = read_transactions(spark, odd_tables), read_product_costs(spark, odd_tables)
    py = python_columns.unit_profit_by_python(sales, costs)
    native = rows.unit_profit(sales, costs).select("transaction_id", "product", "price",
                                                   F.col("profit").alias("derived"))
    assert_same(py.toPandas(), native.toPandas())


def test_function_error_fails_job(spark):
    def broken(price):
        raise ValueError("bad price")
    df = python_columns.with_python_column(fixtures.sales(spark), broken, T.StringType(), ["price"])
    with pytest.raises(Exception):
        df.collect()
