"""Labels derived from thresholds: price tiers and customer value segments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Price tier bounds: below 100 Budget, below 500 Mid-range, otherwise Premium.
PRICE_TIER_BOUNDS = (100.0, 500.0)
PRICE_TIER_NAMES = ("Budget", "Mid-range", "Premium")

# Value segment thresholds on total spend: above 10000 High, above 5000 Medium.
SEGMENT_HIGH = 10000.0
SEGMENT_MEDIUM = 5000.0


def price_tier(price: Column | str = "price", bounds=PRICE_TIER_BOUNDS, names=PRICE_TIER_NAMES) -> Column:
    """Tier of a unit price: the first tier whose upper bound is strictly above it.

    Bounds are ascending; a price equal to a bound falls in the higher tier.
    Null and NaN prices give null.
    """
    if len(names) != len(bounds) + 1:
        raise ValueError("need one more tier name than bounds")
    p = F.col(price) if isinstance(price, str) else price
    expr = F.when(p < F.lit(bounds[0]), F.lit(names[0]))
    for bound, name in zip(bounds[1:], names[1:-1]):
        expr = expr.when(p < F.lit(bound), F.lit(name))
    expr = expr.otherwise(F.lit(names[-1]))
    return F.when(p.isNotNull() & ~F.isnan(p), expr)


def value_segment(spend: Column | str, high: float = SEGMENT_HIGH, medium: float = SEGMENT_MEDIUM) -> Column:
    """'High Value' above ``high``, 'Medium Value' above ``medium``, else 'Low Value' (null spend too)."""
    s = F.col(spend) if isinstance(spend, str) else spend
    return (F.when(s > F.lit(high), F.lit("High Value"))
            .when(s > F.lit(medium), F.lit("Medium Value"))
            .otherwise(F.lit("Low Value")))


def sql_price_tier(low: float = PRICE_TIER_BOUNDS[0], high: float = PRICE_TIER_BOUNDS[1]) -> str:
    """DuckDB spelling of the two-bound price tier."""
    return (f"(CASE WHEN price IS NULL OR isnan(price) THEN NULL WHEN price < {low} THEN 'Budget' "
            f"WHEN price < {high} THEN 'Mid-range' ELSE 'Premium' END)")
