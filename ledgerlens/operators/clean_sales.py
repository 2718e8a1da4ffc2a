"""Clean, typed sales for reports, and reports that build on them.

Sales arrive with repeats, later corrections and names in several spellings. Cleaning
applies the corrections, brings names into one spelling and takes categories from the
catalogue. Rows that no report can use are set aside with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.dates import sale_day
from ledgerlens.functions.money import amount_cents, price_cents, to_money
from ledgerlens.operators.sales_tables import rejection_reason

CLEAN_COLUMNS = ["transaction_id", "customer_id", "product", "category", "price", "quantity", "date", "amount",
                 "ingested_at"]


def _tidy_name(column: str):
    """Text without surrounding spaces; null if nothing is left."""
    return F.nullif(F.btrim(column), F.lit(""))


def clean_sales(current: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Usable sales with tidy names, catalogue categories, a typed date and the exact ``amount``.

    ``current`` has one row per transaction. A product takes the spelling and category
    of the catalogue name that equals it but for case: an exactly equal one if there
    is one, else the first by code point. Other products keep what was recorded.
    """
    names = (catalogue.where("product IS NOT NULL")
             .groupBy(F.lower("product").alias("_name"))
             .agg(F.array_sort(F.collect_set(F.struct("product", "category"))).alias("_known")))
    sales = (current.where(rejection_reason().isNull())
             .withColumns({"customer_id": F.upper(_tidy_name("customer_id")), "product": _tidy_name("product"),
                           "date": sale_day("date"), "amount": to_money(amount_cents())})
             .withColumn("_name", F.lower("product")))
    exact = F.filter("_known", lambda name: name["product"] == F.col("product"))
    match = F.coalesce(F.get(exact, F.lit(0)), F.get("_known", F.lit(0)))
    return (sales.join(names, "_name", "left").withColumn("_match", match)
            .withColumns({"product": F.coalesce("_match.product", "product"),
                          "category": F.when(F.col("_match").isNotNull(), F.col("_match.category"))
                          .otherwise(F.col("category"))})
            .select(*CLEAN_COLUMNS))


def sale_versions(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each sale with the period in which it held.

    ``sales`` has one row per transaction; its changes follow by time, then change id. A
    deletion ends the version before it and gives no row. A sale that arrived after its
    first change is taken to hold from that change on.
    """
    values = ["customer_id", "product", "category", "price", "quantity", "date"]
    first = sales.select("transaction_id", *values, F.col("ingested_at").alias("at"), F.lit(-1).alias("step"),
                         F.lit(None).cast("bigint").alias("change_id"), F.lit(False).alias("deleted"))
    later = changes.select("transaction_id", *values, F.col("changed_at").alias("at"), F.lit(0).alias("step"),
                           "change_id", (F.col("op") == "delete").alias("deleted"))
    by_time = Window.partitionBy("transaction_id").orderBy(
        "step", F.when(F.col("step") == 0, F.col("at")), "change_id")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (first.unionByName(later)
            .withColumn("valid_to", F.lead("at").over(by_time))
            .withColumn("version", F.sum((~F.col("deleted")).cast("int")).over(so_far).cast("int"))
            .where("NOT deleted")
            .select("transaction_id", "version", *values,
                    F.when(F.col("step") == 0, F.col("at")).otherwise(F.least("at", "valid_to")).alias("valid_from"),
                    "valid_to", F.col("valid_to").isNull().alias("is_current")))


def price_anomalies(clean: DataFrame, factor: int = 5) -> DataFrame:
    """Sales priced more than ``factor`` times above or below their product's median price.

    The median is the lower one of an even number of prices. It comes from counts per
    price, so a product with a large share of all sales is no burden on one task.
    """
    priced = clean.where("product IS NOT NULL").withColumn("cents", price_cents())
    up_to = Window.partitionBy("product").orderBy("cents")
    usual = (priced.groupBy("product", "cents").agg(F.count(F.lit(1)).alias("n"))
             .withColumn("seen", F.sum("n").over(up_to))
             .withColumn("total", F.sum("n").over(Window.partitionBy("product")))
             .where("2 * seen >= total").groupBy("product").agg(F.min("cents").alias("median")))
    far = (F.col("cents") > factor * F.col("median")) | (factor * F.col("cents") < F.col("median"))
    return (priced.join(usual, "product").where(far)
            .select("transaction_id", "product", "price", to_money("median").alias("median_price"),
                    F.try_divide("price", to_money("median")).alias("ratio")))


def cohort_retention(clean: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months, and what they spend."""
    month = F.year("date") * 12 + F.month("date") - 1
    active = (clean.where("customer_id IS NOT NULL").withColumn("cents", amount_cents())
              .groupBy("customer_id", month.alias("at")).agg(F.sum("cents").alias("cents"))
              .withColumn("cohort", F.min("at").over(Window.partitionBy("customer_id"))))
    months = active.groupBy("cohort", (F.col("at") - F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"), F.coalesce(F.sum("cents"), F.lit(0)).alias("cents"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return months.withColumn("cohort_size", size).select(
        F.floor(F.col("cohort") / 12).cast("int").alias("cohort_year"),
        (F.col("cohort") % 12 + 1).cast("int").alias("cohort_month"), F.col("months_since").cast("int"), "customers",
        "cohort_size", (F.col("customers") / F.col("cohort_size")).alias("retention"), to_money("cents").alias("revenue"))


def month_category_figures(clean: DataFrame) -> DataFrame:
    """Sales and revenue in cents per calendar month and category: ``year, month, category, sales, cents``."""
    return (clean.groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "category")
            .agg(F.count(F.lit(1)).alias("sales"), F.coalesce(F.sum(amount_cents()), F.lit(0)).alias("cents")))


def figures_compared(before: DataFrame, after: DataFrame) -> DataFrame:
    """Two sets of monthly figures side by side; a group that a set lacks has zeros there."""
    def side(figures: DataFrame, name: str, other: str) -> DataFrame:
        return figures.select("year", "month", "category", F.col("sales").alias(f"sales_{name}"),
                              F.col("cents").alias(f"cents_{name}"), F.lit(0).cast("bigint").alias(f"sales_{other}"),
                              F.lit(0).cast("bigint").alias(f"cents_{other}"))

    figures = ["sales_before", "sales_after", "cents_before", "cents_after"]
    return (side(before, "before", "after").unionByName(side(after, "after", "before"))
            .groupBy("year", "month", "category").agg(*[F.sum(name).alias(name) for name in figures]))
