"""Revenue seen from several sides: subtotals, causes of change, and as it was known in the past."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import sale_day, utc_day
from ledgerlens.functions.money import SQL_AMOUNT_CENTS, amount_cents, to_money

LEVELS = ["year", "category", "product"]


def sales_cube(clean: DataFrame) -> DataFrame:
    """Sales, customers and revenue by year, category and product, with all subtotals.

    ``grouped_by`` names the columns of a row's group, such as ``year+product``; it is ``total``
    for all sales. Sales and revenue are summed by all three columns first, so only these few
    rows are copied for the eight groupings. Customers are counted from one row per customer,
    which holds the groups that they bought in.
    """
    sales = clean.select(F.year("date").alias("year"), "category", "product", "customer_id", amount_cents().alias("cents"))
    used = F.concat_ws("+", *[F.when(F.grouping(level) == 0, F.lit(level)) for level in LEVELS])
    sums = (sales.groupBy(*LEVELS).agg(F.count(F.lit(1)).alias("sales"), F.sum("cents").alias("cents")).cube(*LEVELS)
            .agg(used.alias("used"), F.sum("sales").alias("sales"), F.sum("cents").alias("cents")).where("sales > 0"))
    groupings = [names for size in range(len(LEVELS) + 1) for names in combinations(LEVELS, size)]
    groups = [F.struct(F.lit("+".join(names)).alias("used"),
                       *[F.when(F.lit(level in names), F.col(level)).alias(level) for level in LEVELS]) for names in groupings]
    customers = (sales.where("customer_id IS NOT NULL").groupBy("customer_id")
                 .agg(*[F.collect_set(group).alias(f"groups_{k}") for k, group in enumerate(groups)])
                 .select(F.explode(F.concat(*[f"groups_{k}" for k in range(len(groups))])).alias("group"))
                 .select("group.*").groupBy("used", *LEVELS).agg(F.count(F.lit(1)).alias("customers")))
    return (sums.unionByName(customers, allowMissingColumns=True).groupBy("used", *LEVELS)
            .agg(F.sum("sales").alias("sales"), F.coalesce(F.sum("customers"), F.lit(0)).alias("customers"),
                 to_money(F.coalesce(F.sum("cents"), F.lit(0))).alias("revenue"))
            .select(F.when(F.col("used") == "", "total").otherwise(F.col("used")).alias("grouped_by"), *LEVELS,
                    "sales", "customers", "revenue"))


def revenue_change_drivers(clean: DataFrame) -> DataFrame:
    """Split each product's change in revenue against the month before into a volume and a price effect.

    The volume effect is what the change in units would have made at the former average price,
    rounded to cents; the price effect is the rest. A product sold in only one of the two
    months has its whole change in the volume effect. Every month up to the last one with sales is compared.
    """
    month = F.year("date") * 12 + F.month("date") - 1
    figures = (clean.where("amount IS NOT NULL").groupBy("product", month.alias("at"))
               .agg(F.sum(amount_cents()).alias("cents"), F.sum("quantity").alias("units")))
    nothing = F.lit(0).cast("bigint")
    own = figures.select("product", "at", "cents", "units", nothing.alias("prev_cents"), nothing.alias("prev_units"),
                         F.lit(True).alias("sold"))
    before = figures.select("product", (F.col("at") + 1).alias("at"), nothing.alias("cents"), nothing.alias("units"),
                            F.col("cents").alias("prev_cents"), F.col("units").alias("prev_units"), F.lit(False).alias("sold"))
    months = Window.partitionBy()
    sums = [F.sum(name).alias(name) for name in ("cents", "units", "prev_cents", "prev_units")]
    compared = (own.unionByName(before).groupBy("product", "at").agg(*sums, F.max("sold").alias("sold"))
                .withColumn("_first", F.min(F.when(F.col("sold"), F.col("at"))).over(months))
                .withColumn("_last", F.max(F.when(F.col("sold"), F.col("at"))).over(months))
                .where("at > _first AND at <= _last"))
    change = F.col("cents") - F.col("prev_cents")
    volume = F.when((F.col("units") > 0) & (F.col("prev_units") > 0), _rounded_ratio(
        (F.col("units") - F.col("prev_units")).cast("decimal(19, 0)") * F.col("prev_cents").cast("decimal(19, 0)"),
        F.col("prev_units"))).otherwise(change)
    return compared.withColumn("_volume", volume).select(
        F.floor(F.col("at") / 12).cast("int").alias("year"), (F.col("at") % 12 + 1).cast("int").alias("month"), "product",
        to_money("prev_cents").alias("prev_revenue"), to_money("cents").alias("revenue"), "prev_units", "units",
        to_money("_volume").alias("volume_effect"), to_money(change - F.col("_volume")).alias("price_effect"))


def _rounded_ratio(top: Column, bottom: Column) -> Column:
    """``top / bottom`` for whole numbers, rounded half away from zero without leaving whole numbers."""
    size = F.call_function("div", 2 * F.abs(top) + bottom, 2 * bottom)
    return (F.signum(top.cast("double")) * size).cast("bigint")


def revenue_as_of(versions: DataFrame) -> DataFrame:
    """Revenue of each sale month as it was known at the end of every month (UTC).

    ``versions`` are those of ``clean_sales.sale_versions``. A version adds its amount at the end of
    the month in which it begins to hold and takes it away at the end of the month in which
    it ceases to. Summing these changes over time gives every past state without joining versions with dates.
    """
    def month_of(at: str) -> Column:
        return F.year(utc_day(at)) * 12 + F.month(utc_day(at)) - 1

    day = sale_day("date")
    held = versions.select((F.year(day) * 12 + F.month(day) - 1).alias("sold"), F.coalesce(amount_cents(), F.lit(0)).alias("cents"),
                           month_of("valid_from").alias("begins"), month_of("valid_to").alias("ends"))
    changes = (held.select("sold", F.explode(F.array(
        F.struct(F.col("begins").alias("at"), F.lit(1).alias("count"), F.col("cents").alias("cents")),
        F.struct(F.col("ends").alias("at"), F.lit(-1).alias("count"), (-F.col("cents")).alias("cents")))).alias("change"))
        .select("sold", "change.*").where("at IS NOT NULL")
        .groupBy("sold", "at").agg(F.sum("count").alias("count"), F.sum("cents").alias("cents"))
        .withColumn("last", F.max("at").over(Window.partitionBy())))
    over_time = Window.partitionBy("sold").orderBy("at")
    states = (changes.where("sold IS NOT NULL")
              .select("sold", "at", F.sum("count").over(over_time).alias("transactions"), F.sum("cents").over(over_time).alias("cents"),
                      F.coalesce(F.lead("at").over(over_time) - 1, "last").alias("until"))
              .where("transactions > 0"))
    known = states.withColumn("month_end", F.explode(F.sequence("at", "until")))
    return known.select(
        F.last_day(F.make_date(F.floor(F.col("month_end") / 12).cast("int"), (F.col("month_end") % 12 + 1).cast("int"),
                               F.lit(1))).alias("as_of"),
        F.floor(F.col("sold") / 12).cast("int").alias("year"), (F.col("sold") % 12 + 1).cast("int").alias("month"),
        to_money("cents").alias("revenue"), "transactions")


SALES_CUBE_SQL = """
SELECT CASE grouping_id(y, category, product) WHEN 0 THEN 'year+category+product' WHEN 1 THEN 'year+category'
         WHEN 2 THEN 'year+product' WHEN 3 THEN 'year' WHEN 4 THEN 'category+product' WHEN 5 THEN 'category'
         WHEN 6 THEN 'product' ELSE 'total' END AS grouped_by, y AS year, category, product,
       count(*) AS sales, count(DISTINCT customer_id) AS customers, coalesce(round(sum(amount), 2), 0.0) AS revenue
FROM (SELECT year(date)::INT AS y, * FROM clean_sales) GROUP BY CUBE (y, category, product) HAVING count(*) > 0"""

REVENUE_AS_OF_SQL = f"""
WITH v AS (SELECT *, {SQL_AMOUNT_CENTS} AS cents,
             CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(date, '%Y-%m-%d') END AS d
           FROM sales_history),
ends AS (SELECT unnest(generate_series(date_trunc('month', min(valid_from)),
           greatest(max(valid_from), max(valid_to)), INTERVAL 1 MONTH)) + INTERVAL 1 MONTH AS e FROM v)
SELECT (e - INTERVAL 1 DAY)::DATE AS as_of, year(d)::INT AS year, month(d)::INT AS month,
       coalesce(sum(cents), 0) / 100.0 AS revenue, count(*) AS transactions
FROM ends JOIN v ON valid_from < e AND (valid_to IS NULL OR valid_to >= e) WHERE d IS NOT NULL GROUP BY ALL"""
