"""Exact money arithmetic.

Amounts are carried as whole cents in 64-bit integers: a unit price is rounded
to cents once, multiplied by the quantity and summed as integers, so sums do not
depend on partitioning or summation order. Under Spark's ANSI mode an overflow
fails the job instead of wrapping. Values leave as doubles only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def price_cents(price: Column | str = "price") -> Column:
    """Unit price rounded to whole cents (halves away from zero); null for a null or NaN price.

    Written with sign, floor and abs so it stays in plain double arithmetic
    inside generated code.
    """
    p = _col(price)
    scaled = p * 100
    return F.when(~F.isnan(p), (F.signum(scaled) * F.floor(F.abs(scaled) + 0.5)).cast("bigint"))


def amount_cents(price: Column | str = "price", quantity: Column | str = "quantity") -> Column:
    """Price rounded to cents times quantity; null if either is null or the price is NaN."""
    return price_cents(price) * _col(quantity)


def to_money(cents: Column | str) -> Column:
    """Cents as a double in currency units (exact integer divided once by 100)."""
    return _col(cents).cast("double") / F.lit(100.0)


def mean_money(cents_sum: Column | str, count: Column | str) -> Column:
    """Mean of amounts from their exact cent sum and their count; null when the count is 0."""
    return F.try_divide(to_money(cents_sum), _col(count).cast("double"))


def sum_money(cents: Column | str) -> Column:
    """Aggregate: exact sum of cents as money; null when there is no non-null amount."""
    return to_money(F.sum(_col(cents)))


def sum_money_or_zero(cents: Column | str) -> Column:
    """Aggregate: exact sum of cents as money; 0 when there is no non-null amount."""
    return to_money(F.coalesce(F.sum(_col(cents)), F.lit(0)))


# DuckDB spelling of the same rules, used by the SQL statements that state
# what a query returns.
SQL_PRICE_CENTS = ("CAST(sign(CASE WHEN isnan(price) THEN NULL ELSE price END * 100) "
                   "* floor(abs(CASE WHEN isnan(price) THEN NULL ELSE price END * 100) + 0.5) AS BIGINT)")
SQL_AMOUNT_CENTS = f"({SQL_PRICE_CENTS} * quantity)"
