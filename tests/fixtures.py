"""Hand-made sales rows at the edges of the rules (thresholds, ties, nulls, negatives)."""

import datetime as dt

from ledgerlens.sources import schemas

ARRIVED = dt.datetime(2023, 12, 31, 12, 0, 0)

EDGE_SALES = [
    (1, "CUST0001", "Laptop", "Electronics", 1000.00, 5, "2023-01-15", ARRIVED),
    (2, "CUST0001", "Laptop", "Electronics", 1000.00, 5, "2023-03-31", ARRIVED),
    (3, "CUST0002", "Phone", "Electronics", 500.00, 5, "2023-05-31", ARRIVED),
    (4, "CUST0002", "Phone", "Electronics", 500.00, 5, "2023-06-01", ARRIVED),
    (5, "CUST0003", "Watch", "Accessories", 100.00, 1, "2023-06-01", ARRIVED),
    (6, "CUST0003", "Headphones", "Accessories", 99.99, 1, "2023-07-01", ARRIVED),
    (7, "CUST0003", "Tablet", "Electronics", 2000.00, 5, "2023-07-02", ARRIVED),
    (8, None, "Cable", "Accessories", -5.00, 1, "2023-08-01", ARRIVED),
    (9, "CUST0004", "Watch", "Accessories", None, 1, "2023-09-01", ARRIVED),
]

# Unit costs of the catalogue products.
CATALOGUE = [
    ("Laptop", "Electronics", 730),
    ("Phone", "Electronics", 365),
    ("Tablet", "Electronics", 1210),
    ("Watch", "Accessories", 64),
    ("Headphones", "Accessories", 41),
]


def sales(spark, rows=EDGE_SALES):
    return spark.createDataFrame(rows, schemas.TRANSACTIONS)


def costs(spark):
    return spark.createDataFrame(CATALOGUE, schemas.PRODUCT_COSTS)
