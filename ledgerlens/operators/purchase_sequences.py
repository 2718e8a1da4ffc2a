"""Products that many customers buy one after another.

Sequences grow by one product at a time. A customer's row holds the earliest day on
which they can have completed a sequence, so the next product counts if they bought it
on any later day. Customers, products and sequences are numbered, as these rows are many;
names stand only in the short list of common sequences. A sequence is only tried if it is still common without its first and
without its last product, since dropping a product never loses a customer. One customer
has at most one row per sequence, however often they buy.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import new_work_dir
from ledgerlens.sources.files import write_parquet

MIN_SHARE = 0.03


def _stored(rows: DataFrame, label: str) -> DataFrame:
    folder = new_work_dir(rows.sparkSession, label)
    write_parquet(rows, folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def purchase_sequences(clean: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Sequences of two or more products that at least ``min_share`` of all customers follow.

    Takes clean sales; those without customer or product are left out. Each product of a
    sequence is bought on a later day than the one before, with anything in between, and
    may occur again. Returns ``products, customers, share``.
    """
    if min_share <= 0:
        raise ValueError(f"min_share must be above 0, got {min_share}")
    named = clean.where("customer_id IS NOT NULL AND product IS NOT NULL").select("customer_id", "product", "date")
    customers = _stored(named.repartition("customer_id")
                        .groupBy("customer_id", "product").agg(F.array_sort(F.collect_set("date")).alias("days"))
                        .groupBy("customer_id").agg(F.collect_list(F.struct("product", "days")).alias("bought"))
                        .select(F.monotonically_increasing_id().alias("customer"), "bought"), "customers")
    total = customers.count()
    least = max(1, math.ceil(Fraction(str(min_share)) * total))

    def common(rows: DataFrame, key: str) -> DataFrame:
        return rows.groupBy(key).agg(F.count(F.lit(1)).alias("customers")).where(F.col("customers") >= least)

    single = customers.select("customer", F.inline("bought"))
    frequent = _stored(common(single, "product").select(F.monotonically_increasing_id().alias("sequence"),
                                                        F.array("product").alias("products"), "customers"), "common-sequences")
    numbers = frequent.select(F.col("products")[0].alias("product"), F.col("sequence").alias("number"))
    bought = _stored(single.join(numbers, "product").select("customer", "number", "days"), "product-days")
    reached = bought.select("customer", F.col("number").alias("sequence"), F.col("days")[0].alias("until"))
    found = frequent.limit(0)
    while not frequent.isEmpty():
        tried = _stored(_continuations(frequent).join(numbers, "product")
                        .select("sequence", "number", F.concat("products", F.array("product")).alias("products"),
                                F.monotonically_increasing_id().alias("longer")), "tried-sequences")
        steps = reached.join(bought, "customer").join(tried.drop("products"), ["sequence", "number"])
        later = F.array_min(F.filter("days", lambda day: day > F.col("until")))
        longer = _stored(steps.select("customer", F.col("longer").alias("sequence"), later.alias("until"))
                         .where("until IS NOT NULL"), "longer-sequences")
        names = tried.select(F.col("longer").alias("sequence"), "products")
        frequent = _stored(common(longer, "sequence").join(names, "sequence").select("sequence", "products", "customers"),
                           "common-sequences")
        found = found.union(frequent)
        reached = longer.join(frequent.select("sequence"), "sequence", "left_semi")
    return found.select("products", "customers", (F.col("customers") / F.lit(max(total, 1))).alias("share"))


def _continuations(frequent: DataFrame) -> DataFrame:
    """``sequence, products, product``: what may follow a sequence, as its end and the product form a common sequence too."""
    size = F.size("products")
    ends = frequent.select("sequence", "products", F.slice("products", F.lit(2), size - 1).alias("shared"))
    begins = frequent.select(F.slice("products", F.lit(1), size - 1).alias("shared"),
                             F.element_at("products", -1).alias("product"))
    return ends.join(begins, "shared").select("sequence", "products", "product")
