"""Connected components of a graph whose edges are a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.storage import stored


def connected_components(edges: DataFrame, max_rounds: int = 60) -> DataFrame:
    """Label every node of ``edges(a, b)`` with the smallest node of its component.

    Returns one row ``(node, component)`` per node. Edges with a null end are
    left out; an edge from a node to itself only makes the node known. Nodes may
    be of any type that Spark can order.

    Every round moves edges towards smaller nodes by the alternating large-star
    and small-star steps, until only stars are left. The minimum per node is
    combined inside tasks before the shuffle, so a node with very many edges
    doesn't gather them in one place, and the join that follows is one that
    Spark can split. Edges stay in tables; only two numbers a round reach the
    driver.
    """
    graph = stored(edges.where("a IS NOT NULL AND b IS NOT NULL")
                   .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    nodes = graph.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = graph.where("a != b")
    before = None
    for _ in range(max_rounds):
        links = stored(_small_star(_large_star(links)), "stars")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    labels = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return (nodes.join(labels, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.select("a", "b").union(links.select(F.col("b"), F.col("a")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them; ``a > b`` in every edge."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).where("a != b").distinct()
