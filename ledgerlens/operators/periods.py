"""Reports over time periods: trends with the previous period, running totals, forecasts.

Windows run only on already-aggregated rows: at most one row per period (or
per customer and period), so a window never sees raw sales. Periods are the
month number with years folded together (``period="month"``), or calendar
year and month (``period="year_month"``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import sale_day
from ledgerlens.functions.money import amount_cents, to_money
from ledgerlens.operators.reports import SALES_CTE
from ledgerlens.operators.rows import DEFAULT_PRICE_FLOOR, price_above

PERIODS = {"month": ["month"], "year_month": ["year", "month"]}


def _period_columns(period: str) -> dict:
    if period not in PERIODS:
        raise ValueError(f"period must be one of {sorted(PERIODS)}")
    cols = {"month": F.month("_day")}
    if period == "year_month":
        cols = {"year": F.year("_day"), "month": F.month("_day")}
    return cols


def _dated_with_period(sales: DataFrame, period: str) -> DataFrame:
    return (sales.withColumn("_day", sale_day("date")).where(F.col("_day").isNotNull())
            .withColumns(_period_columns(period)))


def growth(current, previous):
    """Percentage change from ``previous`` to ``current``; null when previous is null or 0."""
    return F.when(previous != 0, (current - previous) / previous * 100)


def monthly_trend(sales: DataFrame, period: str = "month") -> DataFrame:
    """Per period: ``revenue, transactions, prev_month_revenue, growth_rate``.

    The previous revenue is that of the nearest earlier period present; missing
    periods are skipped, not filled.
    """
    keys = PERIODS[period]
    per_period = (_dated_with_period(sales, period).withColumn("_amount", amount_cents())
                  .groupBy(*keys)
                  .agg(F.coalesce(F.sum("_amount"), F.lit(0)).alias("_cents"),
                       F.count(F.lit(1)).alias("transactions"))
                  .withColumn("revenue", to_money("_cents")))
    # One row per period: the single-partition window sees a few hundred rows at most.
    order = Window.orderBy(*keys)
    prev = F.lag("revenue").over(order)
    return (per_period.select(*keys, "revenue", "transactions", prev.alias("prev_month_revenue"))
            .withColumn("growth_rate", growth(F.col("revenue"), F.col("prev_month_revenue"))))


def monthly_trend_sql(period: str = "month") -> str:
    keys = ", ".join(f"CAST({k}(day) AS INTEGER) AS {k}" for k in PERIODS[period])
    order = ", ".join(PERIODS[period])
    return f"""{SALES_CTE}, m AS (
  SELECT {keys}, CAST(coalesce(sum(amount), 0) AS DOUBLE) / 100.0 AS revenue, count(*)::BIGINT AS transactions
  FROM s WHERE day IS NOT NULL GROUP BY ALL),
l AS (SELECT *, lag(revenue) OVER (ORDER BY {order}) AS prev_month_revenue FROM m)
SELECT *, CASE WHEN prev_month_revenue <> 0 THEN (revenue - prev_month_revenue) / prev_month_revenue * 100 END
  AS growth_rate
FROM l"""


def customer_monthly_spend(sales: DataFrame, floor: float = DEFAULT_PRICE_FLOOR, period: str = "month") -> DataFrame:
    """Per customer and period, over sales priced above ``floor``: ``monthly_spend, prev_month_spend``.

    Spend is aggregated first (combining rows per task before the shuffle), so
    the per-customer window sees one row per period of a customer.
    """
    keys = PERIODS[period]
    per_period = (_dated_with_period(sales.where(price_above(floor)), period)
                  .withColumn("_amount", amount_cents())
                  .groupBy("customer_id", *keys)
                  .agg(to_money(F.sum("_amount")).alias("monthly_spend")))
    order = Window.partitionBy("customer_id").orderBy(*keys)
    return per_period.withColumn("prev_month_spend", F.lag("monthly_spend").over(order))


def customer_monthly_spend_sql(period: str = "month", floor: float = DEFAULT_PRICE_FLOOR) -> str:
    keys = ", ".join(f"CAST({k}(day) AS INTEGER) AS {k}" for k in PERIODS[period])
    order = ", ".join(PERIODS[period])
    return f"""{SALES_CTE}, m AS (
  SELECT customer_id, {keys}, CAST(sum(amount) AS DOUBLE) / 100.0 AS monthly_spend
  FROM s WHERE day IS NOT NULL AND price > {floor} AND NOT isnan(price) GROUP BY ALL)
SELECT *, lag(monthly_spend) OVER (PARTITION BY customer_id ORDER BY {order}) AS prev_month_spend FROM m"""


def customer_spend_growth(sales: DataFrame, floor: float = DEFAULT_PRICE_FLOOR) -> DataFrame:
    """Calendar-month customer spend with ``growth_rate`` from the customer's previous active month."""
    return (customer_monthly_spend(sales, floor, "year_month")
            .withColumn("growth_rate", growth(F.col("monthly_spend"), F.col("prev_month_spend"))))


CUSTOMER_SPEND_GROWTH_SQL = f"""WITH g AS ({customer_monthly_spend_sql("year_month")})
SELECT *, CASE WHEN prev_month_spend <> 0 THEN (monthly_spend - prev_month_spend) / prev_month_spend * 100 END
  AS growth_rate
FROM g"""


def category_monthly_revenue(sales: DataFrame) -> DataFrame:
    """Per category and calendar month: ``_cents`` (exact revenue, 0 if none)."""
    return (_dated_with_period(sales, "year_month").withColumn("_amount", amount_cents())
            .groupBy("category", "year", "month")
            .agg(F.coalesce(F.sum("_amount"), F.lit(0)).alias("_cents")))


def running_revenue(sales: DataFrame) -> DataFrame:
    """Per category and calendar month: ``revenue`` and ``cumulative_revenue`` since its first month.

    The running total is summed in exact cents, so the last one equals the
    category's total.
    """
    upto = (Window.partitionBy("category").orderBy("year", "month")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (category_monthly_revenue(sales)
            .select("category", "year", "month", to_money("_cents").alias("revenue"),
                    to_money(F.sum("_cents").over(upto)).alias("cumulative_revenue")))


RUNNING_REVENUE_SQL = f"""{SALES_CTE}, m AS (
  SELECT category, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
         coalesce(sum(amount), 0) AS cents
  FROM s WHERE day IS NOT NULL GROUP BY ALL)
SELECT category, year, month, CAST(cents AS DOUBLE) / 100.0 AS revenue,
       CAST(sum(cents) OVER (PARTITION BY category ORDER BY year, month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 100.0 AS cumulative_revenue
FROM m"""


def monthly_revenue_forecast(sales: DataFrame) -> DataFrame:
    """Per category with at least two months: least-squares trend of monthly revenue and next month's forecast.

    Periods are numbered ``t = 12 * year + month``; the fit uses Spark's
    ``regr_slope`` / ``regr_intercept`` aggregates over the category's months.
    """
    monthly = (category_monthly_revenue(sales)
               .select("category", (F.col("year") * 12 + F.col("month")).cast("double").alias("t"),
                       to_money("_cents").alias("y")))
    fit = (monthly.groupBy("category")
           .agg(F.regr_slope("y", "t").alias("slope"), F.regr_intercept("y", "t").alias("intercept"),
                F.max("t").alias("t_last"), F.count(F.lit(1)).alias("n"))
           .where(F.col("n") >= 2))
    t_next = (F.col("t_last") + 1).cast("int")
    return fit.select(
        "category",
        F.floor((t_next - 1) / 12).cast("int").alias("next_year"),
        (F.pmod(t_next - 1, F.lit(12)) + 1).cast("int").alias("next_month"),
        "slope", "intercept",
        (F.col("intercept") + F.col("slope") * (F.col("t_last") + 1)).alias("forecast"),
    )


MONTHLY_REVENUE_FORECAST_SQL = f"""{SALES_CTE}, m AS (
  SELECT category, CAST(year(day) * 12 + month(day) AS DOUBLE) AS t,
         CAST(coalesce(sum(amount), 0) AS DOUBLE) / 100.0 AS y
  FROM s WHERE day IS NOT NULL GROUP BY category, year(day), month(day)),
f AS (SELECT category, regr_slope(y, t) AS slope, regr_intercept(y, t) AS intercept, max(t) AS t_last, count(*) AS n
      FROM m GROUP BY category HAVING count(*) >= 2)
SELECT category, CAST(floor((t_last + 1 - 1) / 12) AS INTEGER) AS next_year,
       CAST(((t_last + 1 - 1) % 12) + 1 AS INTEGER) AS next_month, slope, intercept,
       intercept + slope * (t_last + 1) AS forecast
FROM f"""


def category_month_pivot(sales: DataFrame, categories: list[str]) -> DataFrame:
    """One row per calendar month (``year, month``), one revenue column per category, and ``other``.

    Cells are the exact revenue of that category in that month, 0 when it had no
    sales. ``other`` holds the revenue of all further categories and of sales
    without one, so a row adds up to the month's revenue. Category names become
    column names, so they may not differ only in case or be called like the
    other columns.
    """
    names = ["year", "month", *categories, "other"]
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(f"categories can't become columns with clashing names: {categories}")
    monthly = category_monthly_revenue(sales)
    known = F.coalesce(F.col("category").isin(*categories), F.lit(False))

    def revenue(belongs: Column, name: str) -> Column:
        return to_money(F.coalesce(F.sum(F.when(belongs, F.col("_cents"))), F.lit(0))).alias(name)

    return monthly.groupBy("year", "month").agg(
        *[revenue(F.col("category") == name, name) for name in categories], revenue(~known, "other"))
