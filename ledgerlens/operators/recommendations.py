"""Products to recommend: those whose buyers resemble the buyers of what a customer already has.

Each customer becomes one row with the set of their products, which has at most one
entry per catalogue product however many sales there were. Scores are summed for many
customers at once: a task takes some of the customers and what a block of products has in
common with all others, and keeps the best products of the block for each customer.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import ship_by_value

#: Similarities are whole billionths, so that sums are exact and don't depend on their order.
UNITS = 1_000_000_000
#: Customers and products that a task scores, about, and how many purchases it looks up at a time.
CUSTOMERS, PRODUCTS, PURCHASES = 50_000, 512, 4096


def customer_products(clean: DataFrame) -> DataFrame:
    """``(customer_id, products)``: the sorted set of products that each customer bought."""
    return (clean.where("customer_id IS NOT NULL AND product IS NOT NULL").groupBy("customer_id")
            .agg(F.array_sort(F.collect_set("product")).alias("products")))


def _dealt(bought: DataFrame) -> DataFrame:
    """The customers spread over a fixed number of tasks, which Spark doesn't merge for being small."""
    return bought.repartition(int(bought.sparkSession.conf.get("spark.sql.shuffle.partitions")), "customer_id")


def similar_products(bought: DataFrame) -> DataFrame:
    """``(product, other, units)``: similarity in billionths of products that share a buyer.

    It is the number of shared buyers over the geometric mean of both numbers of buyers.
    Each product is also paired with itself.
    """
    firsts = _dealt(bought).select(F.posexplode("products").alias("at", "a"), "products")
    pairs = firsts.select("a", F.explode(F.slice("products", F.col("at") + 1, F.size("products"))).alias("b"))
    shared = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("both"))
    buyers = shared.where("a = b")
    units = F.floor(F.col("both") * UNITS / F.sqrt(F.col("n_a").cast("double") * F.col("n_b")) + 0.5)
    rated = (shared.join(buyers.select("a", F.col("both").alias("n_a")), "a")
             .join(buyers.select("b", F.col("both").alias("n_b")), "b").select("a", "b", units.alias("units")))
    return (rated.select(F.col("a").alias("product"), F.col("b").alias("other"), "units")
            .unionByName(rated.where("a != b").select(F.col("b").alias("product"), F.col("a").alias("other"), "units")))


def recommend(bought: DataFrame, similar: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products per customer that are most similar to all they bought: ``customer_id, rank, product, score``.

    Products that the customer has are left out. Ties go to the first product by code point.
    """
    bought = bought.where(F.size("products") > 0)
    parts = max(1, math.ceil(bought.count() / CUSTOMERS))
    blocks = max(1, math.ceil(similar.select("other").distinct().count() / PRODUCTS))

    def dealt(column: str, among: int):
        return F.pmod(F.xxhash64(column), F.lit(among)).cast("int")

    def each(among: int):
        return F.explode(F.sequence(F.lit(0), F.lit(among - 1)))

    customers = bought.select("customer_id", "products", dealt("customer_id", parts).alias("part"), each(blocks).alias("block"))
    pairs = similar.select("product", "other", "units", dealt("other", blocks).alias("block"), each(parts).alias("part"))
    best = (customers.groupBy("part", "block").cogroup(pairs.groupBy("part", "block"))
            .applyInArrow(_scorer(k), "customer_id string, other string, units long"))
    return (best.withColumn("rank", F.expr("row_number() OVER (PARTITION BY customer_id ORDER BY units DESC, other)"))
            .where(F.col("rank") <= k)
            .select("customer_id", "rank", F.col("other").alias("product"), (F.col("units") / UNITS).alias("score")))


def _scorer(k: int) -> Callable:
    """Tasks that find the ``k`` best of a block of products for each of their customers."""

    def run(customers: pa.Table, pairs: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        others, products = (pc.unique(pairs[name]) for name in ("other", "product"))
        others = others.take(pc.sort_indices(others))
        if customers.num_rows and len(others):
            alike = np.zeros((len(products) + 1, len(others)), np.int64)
            alike[_places(pairs["product"], products), _places(pairs["other"], others)] = pairs["units"].to_numpy()
            sizes = pc.list_value_length(customers["products"]).to_numpy().astype(np.int64)
            ends, own = np.cumsum(sizes), pc.list_flatten(customers["products"])
            rows, columns = _places(own, products), _places(own, others)
            cuts = np.flatnonzero(np.diff(ends // PURCHASES, prepend=-1))
            for first, last in zip(cuts.tolist(), [*cuts[1:].tolist(), len(ends)], strict=True):
                begin, end = ends[first] - sizes[first], ends[last - 1]
                scores = np.add.reduceat(alike[rows[begin:end]], ends[first:last] - sizes[first:last] - begin)
                has = columns[begin:end] >= 0
                scores[np.repeat(np.arange(last - first), sizes[first:last])[has], columns[begin:end][has]] = 0
                # One number orders by score, then by name.
                order = scores * len(others) + np.arange(len(others))[::-1]
                if k < len(others):
                    order = np.partition(order, len(others) - k, axis=1)[:, len(others) - k:]
                who, at = np.nonzero(order >= len(others))
                units, place = np.divmod(order[who, at], len(others))
                found.append((who + first, len(others) - 1 - place, units))
        who, which, units = (np.concatenate(x) for x in zip(*found, strict=True))
        return pa.table({"customer_id": customers["customer_id"].take(pa.array(who)), "other": others.take(pa.array(which)),
                         "units": units})

    return run


def _places(values: pa.ChunkedArray, known: pa.Array) -> np.ndarray:
    """Where each value is in ``known``; -1 if it isn't there."""
    return pc.fill_null(pc.index_in(values, value_set=known), -1).to_numpy()


# Executors may not have this package installed.
ship_by_value(__name__)
