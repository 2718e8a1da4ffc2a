"""Keeping the sales table clean: validation, de-duplication and change feeds.

De-duplication and change merging share one idea: every candidate row for a
transaction id carries a precedence, and one window per id keeps the row of
highest precedence. Base rows and changes go through the same window after a
union, so merging a change feed costs one shuffle by id and no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import sale_day
from ledgerlens.sources.schemas import CHANGE_VALUE_COLUMNS, SALE_COLUMNS

# Quarantine reasons, in the order they are tested.
REASONS = ("null_price", "negative_price", "bad_date")


def rejection_reason() -> Column:
    """Why a sale is invalid, or null when it is valid; the first failing test wins."""
    p = F.col("price")
    return (F.when(p.isNull() | F.isnan(p), F.lit(REASONS[0]))
            .when(p < 0, F.lit(REASONS[1]))
            .when(sale_day("date").isNull(), F.lit(REASONS[2])))


def valid_sales(sales: DataFrame) -> DataFrame:
    """Valid sales with ``date`` as a date; no text is trimmed or re-cased."""
    return (sales.where(rejection_reason().isNull())
            .withColumn("date", sale_day("date"))
            .select(*SALE_COLUMNS))


def quarantined_sales(sales: DataFrame) -> DataFrame:
    """Invalid sales with all original columns plus ``reason``."""
    return sales.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def with_period(sales: DataFrame) -> DataFrame:
    """Add ``year`` and ``month`` of the (date-typed) sale day."""
    return sales.withColumns({"year": F.year("date"), "month": F.month("date")})


# Tie order among rows of one id: latest arrival, then the greatest values,
# nulls lowest.
DEDUP_ORDER = ["ingested_at", "price", "quantity", "customer_id", "product", "category", "date"]


def _desc(cols):
    return [F.desc_nulls_last(c) for c in cols]


def keep_best_per_id(rows: DataFrame, order: list[Column]) -> DataFrame:
    """One row per ``transaction_id``: the first by ``order``."""
    w = Window.partitionBy("transaction_id").orderBy(*order)
    return rows.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_per_transaction(sales: DataFrame) -> DataFrame:
    """One row per transaction id: the latest arrival, ties to the greatest values."""
    return keep_best_per_id(sales, _desc(DEDUP_ORDER)).select(*SALE_COLUMNS)


# Versioned rows carry their precedence so that merges can be repeated and
# applied in any number of steps: changes (source 1) beat base rows (source 0);
# among changes the greatest changed_at then change_id wins; deletes stay as
# tombstones so a late, older change cannot bring an id back.
VERSION_COLUMNS = ["_source", "_changed_at", "_change_id", "_deleted"]
VERSION_ORDER = ["_source", "_changed_at", "_change_id"] + DEDUP_ORDER


def as_versioned_base(sales: DataFrame) -> DataFrame:
    """Sales as base versions."""
    return sales.select(*SALE_COLUMNS, F.lit(0).alias("_source"),
                        F.lit(None).cast("timestamp").alias("_changed_at"),
                        F.lit(None).cast("bigint").alias("_change_id"), F.lit(False).alias("_deleted"))


def as_versioned_changes(changes: DataFrame) -> DataFrame:
    """Change rows as versions: after-images with ``ingested_at`` = ``changed_at``."""
    return changes.select(
        "transaction_id", *CHANGE_VALUE_COLUMNS, F.col("changed_at").alias("ingested_at"),
        F.lit(1).alias("_source"), F.col("changed_at").alias("_changed_at"),
        F.col("change_id").alias("_change_id"), (F.col("op") == F.lit("delete")).alias("_deleted"),
    ).select(*SALE_COLUMNS, *VERSION_COLUMNS)


def merge_versions(*versions: DataFrame) -> DataFrame:
    """The winning version per id among all given versions (tombstones kept)."""
    merged = versions[0]
    for v in versions[1:]:
        merged = merged.unionByName(v)
    return keep_best_per_id(merged, _desc(VERSION_ORDER))


def current_rows(versioned: DataFrame) -> DataFrame:
    """Live rows of a versioned table: tombstones dropped, version columns removed."""
    return versioned.where(~F.col("_deleted")).select(*SALE_COLUMNS)


def apply_changes(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Sales de-duplicated, then the change feed applied: latest change per id wins, deletes remove."""
    return current_rows(merge_versions(as_versioned_base(sales), as_versioned_changes(changes)))


LATEST_PER_TRANSACTION_SQL = """
SELECT transaction_id, customer_id, product, category, price, quantity, date, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC NULLS LAST,
    price DESC NULLS LAST, quantity DESC NULLS LAST, customer_id DESC NULLS LAST, product DESC NULLS LAST,
    category DESC NULLS LAST, date DESC NULLS LAST) AS rn
  FROM transactions) WHERE rn = 1"""

CHANGES_APPLIED_SQL = f"""
WITH base AS ({LATEST_PER_TRANSACTION_SQL}),
ch AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
         ORDER BY changed_at DESC, change_id DESC) AS rn FROM transaction_changes) WHERE rn = 1)
SELECT transaction_id, customer_id, product, category, price, quantity, date, ingested_at
FROM base WHERE transaction_id NOT IN (SELECT transaction_id FROM ch)
UNION ALL
SELECT transaction_id, customer_id, product, category, price, quantity, date, changed_at AS ingested_at
FROM ch WHERE op <> 'delete'"""

VALID_SALES_SQL = """
SELECT transaction_id, customer_id, product, category, price, quantity, try_strptime(date, '%Y-%m-%d')::DATE AS date,
       ingested_at
FROM transactions
WHERE price IS NOT NULL AND NOT isnan(price) AND price >= 0
  AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL"""
