"""Synthetic data generated by Spark itself.

Each value is drawn from a 64-bit hash of (seed, field name, row id), so a row
depends only on its id and the seed: the same ``n`` and ``seed`` give the same
rows however the id range is split into partitions, and no data passes through
the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Domains of the generated sales.
CUSTOMER_COUNT = 100                       # CUST0001 .. CUST0100
PRODUCTS = ["Laptop", "Phone", "Tablet", "Watch", "Headphones"]
PRODUCT_CATEGORIES = ["Electronics", "Electronics", "Electronics", "Accessories", "Accessories"]
PRICE_CENTS_RANGE = (5000, 200000)         # 50.00 .. 2000.00 in whole cents
QUANTITY_RANGE = (1, 5)
FIRST_DAY, DAY_COUNT = "2023-01-01", 365   # every day of 2023

# Domains of the generated key/value pairs.
KEYS = ["A", "B", "C", "D", "E", "F", "G", "H", "I", "J"]
VALUE_RANGE = (1, 100)

ROWS_PER_PARTITION = 2_000_000


def uniform_int(seed: int, field: str, row_id: Column, low: int, high: int) -> Column:
    """Integer uniform over ``low..high`` drawn from a hash of (seed, field, id)."""
    h = F.xxhash64(F.lit(seed), F.lit(field), row_id)
    return F.lit(low) + F.pmod(h, F.lit(high - low + 1))


def _partitions(n: int, num_partitions: int | None) -> int:
    return num_partitions or max(1, -(-n // ROWS_PER_PARTITION))


def number_sequence(spark: SparkSession, n: int, num_partitions: int | None = None) -> DataFrame:
    """The integers 1..n as column ``id``."""
    return spark.range(1, n + 1, 1, _partitions(max(n, 1), num_partitions))


def synthetic_transactions(spark: SparkSession, n: int, seed: int, num_partitions: int | None = None) -> DataFrame:
    """``n`` clean sales with ids 1..n and uniform customers, products, prices, quantities and days."""
    ids = number_sequence(spark, n, num_partitions)
    tid = F.col("id")
    product_ix = uniform_int(seed, "product", tid, 1, len(PRODUCTS))
    products = F.array(*[F.lit(p) for p in PRODUCTS])
    categories = F.array(*[F.lit(c) for c in PRODUCT_CATEGORIES])
    return ids.select(
        tid.alias("transaction_id"),
        F.format_string("CUST%04d", uniform_int(seed, "customer", tid, 1, CUSTOMER_COUNT)).alias("customer_id"),
        F.element_at(products, product_ix.cast("int")).alias("product"),
        F.element_at(categories, product_ix.cast("int")).alias("category"),
        (uniform_int(seed, "price", tid, *PRICE_CENTS_RANGE).cast("double") / 100.0).alias("price"),
        uniform_int(seed, "quantity", tid, *QUANTITY_RANGE).alias("quantity"),
        F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"),
                                 uniform_int(seed, "day", tid, 0, DAY_COUNT - 1).cast("int")),
                      "yyyy-MM-dd").alias("date"),
    )


def synthetic_key_values(spark: SparkSession, n: int, seed: int, num_partitions: int | None = None) -> DataFrame:
    """``n`` clean pairs: key uniform over A..J, value uniform over 1..100."""
    ids = number_sequence(spark, n, num_partitions)
    keys = F.array(*[F.lit(k) for k in KEYS])
    return ids.select(
        F.element_at(keys, uniform_int(seed, "key", F.col("id"), 1, len(KEYS)).cast("int")).alias("key"),
        uniform_int(seed, "value", F.col("id"), *VALUE_RANGE).alias("value"),
    )
