"""Declared schemas of the tables the library reads."""

from pyspark.sql import types as T

TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
])

TRANSACTION_CHANGES = T.StructType([
    T.StructField("change_id", T.LongType()),
    T.StructField("transaction_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("date", T.StringType()),
    T.StructField("changed_at", T.TimestampType()),
])

PRODUCT_COSTS = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("cost", T.LongType()),
])

KEY_VALUES = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.LongType()),
])

TEXT_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("text", T.StringType()),
])

# Columns of a sale, in table order.
SALE_COLUMNS = [f.name for f in TRANSACTIONS.fields]
# Value columns a change carries.
CHANGE_VALUE_COLUMNS = ["customer_id", "product", "category", "price", "quantity", "date"]
