"""Approximate nearest neighbours by a neighbour graph that Spark joins improve step by step.

The graph starts from comparisons inside groups of nearby vectors. Then it descends:
neighbours of one vector are likely neighbours of each other, so in every round all
that a vector is linked to, in either direction, are compared with one another, and
better neighbours replace worse ones. Queries search the graph greedily: they look at
the neighbours of the best vectors found so far until nothing better turns up.

Equal vectors are one node of the graph, so many copies neither crowd the lists nor
gather in one task. The graph is built on rounded unit vectors; the scores returned
are exact inner products of the original ones.

A long vector can have a large inner product with one that points elsewhere, where links
by angle don't lead. So the longest quarter of the vectors has a graph of its own, and so
has the longest quarter of these, as long as their lengths differ. A search follows the
links of all these graphs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.storage import stored

#: Neighbours per node of the graph, and vectors that a search keeps.
LINKS, BEAM = 32, 128
#: Vectors drawn as centres of the first groups at most; the driver holds them.
MOST_CENTRES = 2048
#: Vectors per first group, and how many groupings are made.
GROUP_ROWS, GROUPINGS = 6000, 5
#: Members of one side of a node's neighbourhood that meet in one task row.
SIDE_ROWS = 64
#: The descent ends when a round changes at most this share of the graph's links.
SETTLED = 0.01

#: Vectors whose lengths differ by at most this factor rank about the same by angle and by inner product.
SAME_LENGTH = 1.05

_FOUND = "id long, other long, near int"


def nearest(vectors: DataFrame, is_query: str, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other rows of every query row, by inner product.

    ``is_query`` is a condition on ``id`` that marks the queries; all rows are
    candidates. Returns ``(query_id, rank, id, score)``, nearest first, ties to the
    smaller id, with the inner product in double precision. A query has fewer rows if
    there are fewer candidates. Vectors that are null, zero, of another length than most,
    or hold a null or non-finite component take no part; of repeated rows of an id one
    takes part.
    """
    rows = stored(_usable(vectors, id_col, vector_col), "vectors")
    nodes = stored(rows.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "nodes")
    small = stored(nodes.select("id", "vector").mapInArrow(_round_vectors, "id long, small binary"), "rounded")
    graph = descend(small, first_links(small))
    for layer, size in longest_layers(nodes):
        among = stored(small.join(layer, "id", "left_semi"), "layer")
        links = first_links(among)  # complete if all of them fit into one group
        graph = graph.union(links if size < 2 * GROUP_ROWS else descend(among, links))
    members = _first_members(rows, nodes, k + 1)
    queries = rows.where(F.expr(is_query)).select(F.col("id").alias("query_id"), "vector")
    asked = stored(queries.join(nodes.select(F.col("id").alias("node"), "vector"), "vector").select("query_id", "node"),
                   "queries")
    starts = stored(nodes.join(asked.select(F.col("node").alias("id")).distinct(), "id")
                    .select(F.col("id").alias("query_id"), F.col("vector").alias("query"), F.col("id").alias("node")), "starts")
    near = search(starts, graph, nodes).join(members, "node").select(F.col("query_id").alias("node"), "id", "score")
    # Equal queries share one search. One row more than wanted, as each query then leaves itself out.
    near = _best(near, "node", ("score", "id"), k + 1).drop("rank")
    best = _best(asked.join(near, "node").where("id != query_id"), "query_id", ("score", "id"), k)
    return best.select("query_id", "rank", "id", "score")


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.where(F.size("vector") == (usual["n"] if usual else 0))
    zero = F.transform("vector", lambda x: x + 0.0)  # makes -0.0 and 0.0 equal
    return rows.select("id", zero.alias("vector")).groupBy("id").agg(F.min("vector").alias("vector"))


def longest_layers(nodes: DataFrame) -> list[tuple[DataFrame, int]]:
    """The longest quarter of all vectors, the longest quarter of those and so on, as (ids, number of ids).

    Ends when a layer's vectors are about equally long or few enough to be linked to all others.
    Vectors of one length stay together, so a layer may be larger or smaller than a quarter.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    everything = layer = stored(nodes.select("id", length.alias("length")), "lengths")
    layers: list[tuple[DataFrame, int]] = []
    while True:
        size, shortest, longest, limit = layer.agg(F.count("*"), F.min("length"), F.max("length"),
                                                   F.percentile_approx("length", 0.75)).first()
        if layer is not everything:
            layers.append((layer.select("id"), size))
        if size <= LINKS or longest <= SAME_LENGTH * shortest:
            return layers
        layer = layer.where(F.col("length") >= limit if limit > shortest else F.col("length") > limit)


def _first_members(rows: DataFrame, nodes: DataFrame, count: int) -> DataFrame:
    """The ``count`` smallest ids of each node's equal vectors: all that a result can need of them.

    They are ranked within slices of each node first, so that no task ranks all copies
    of a frequent vector.
    """
    alone = nodes.where("copies = 1").select(F.col("id").alias("node"), "id")
    shared = (nodes.where("copies > 1").select(F.col("id").alias("node"), "vector").join(rows, "vector")
              .select("node", "id", F.pmod(F.xxhash64("id"), F.lit(64)).alias("slice")))
    for keys in (["node", "slice"], ["node"]):
        shared = shared.withColumn("rank", F.expr(f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY id)")).where(
            F.col("rank") <= count).drop("rank")
    return alone.union(shared.select("node", "id"))


def _round_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors in bytes. Sums of their products are whole numbers, the same in every task."""
    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
        unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        scale = 127 * max(1.0, vectors.shape[1]**0.5 / 4)  # components beyond four times the usual size are cut
        small = np.clip(np.rint(unit * scale), -127, 127).astype(np.int8)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.tobytes() for x in small], pa.binary())],
                                         names=["id", "small"])


def _matrix(column: pa.Array) -> np.ndarray:
    values = column.to_pylist()
    return np.frombuffer(b"".join(values), np.int8).reshape(len(values), -1).astype(np.float32)


def first_links(small: DataFrame) -> DataFrame:
    """A first graph ``(id, other, near)``: neighbours within groups around randomly drawn centres."""
    total = small.count()
    centres = min(MOST_CENTRES, max(1, total // GROUP_ROWS))
    drawn = small.orderBy(F.xxhash64("id")).limit(centres * GROUPINGS).toPandas()["small"].tolist()
    shared = small.sparkSession.sparkContext.broadcast([drawn[k::GROUPINGS] for k in range(GROUPINGS)])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch.column(1)) if batch.num_rows else None
            for grouping, centre_rows in enumerate(shared.value):
                if own is not None and centre_rows:
                    middle = _matrix(pa.array(centre_rows, pa.binary()))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0), batch.column(1), pa.array(np.full(batch.num_rows, grouping, np.int32)),
                         pa.array((own @ middle.T).argmax(axis=1).astype(np.int32))],
                        names=["id", "small", "grouping", "centre"])

    placed = stored(small.mapInArrow(place, "id long, small binary, grouping int, centre int"), "placed")
    parts = placed.groupBy("grouping", "centre").agg(F.ceil(F.count("*") / (2 * GROUP_ROWS)).alias("parts"))
    groups = (placed.join(parts, ["grouping", "centre"])
              .groupBy("grouping", "centre", F.pmod(F.xxhash64("id", "grouping"), "parts").alias("part"))
              .agg(F.collect_list(F.struct("id", "small")).alias("members")))
    found = groups.select("members").mapInArrow(_compare_groups, _FOUND)
    return stored(_best(found.distinct(), "id", ("near", "other"), LINKS).drop("rank"), "graph")


def _top(near: np.ndarray, count: int) -> np.ndarray:
    """Columns of the ``count`` largest values of each row."""
    count = min(count, near.shape[1])
    return np.argpartition(-near, count - 1, axis=1)[:, :count]


def _compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for members in batch.column(0):
            ids, own = members.values.field("id").to_numpy(), _matrix(members.values.field("small"))
            if len(ids) < 2:
                continue
            for first in range(0, len(ids), 1000):
                some = np.arange(first, min(first + 1000, len(ids)))
                near = own[some] @ own.T
                near[some - first, some] = -np.inf
                best = _top(near, min(LINKS, len(ids) - 1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids[some], best.shape[1])), pa.array(ids[best].ravel()),
                     pa.array(np.take_along_axis(near, best, 1).ravel().astype(np.int32))], names=["id", "other", "near"])


def _best(found: DataFrame, group: str, order: tuple[str, str], count: int) -> DataFrame:
    """The first ``count`` rows of each group by descending value, then ascending id, with their rank."""
    value, tie = order
    return found.withColumn("rank", F.expr(
        f"row_number() OVER (PARTITION BY {group} ORDER BY {value} DESC, {tie})")).where(F.col("rank") <= count)


def descend(small: DataFrame, graph: DataFrame) -> DataFrame:
    """Improve the graph until it settles: compare all that each node is linked to with one another.

    Two nodes that were linked to a third one before the last round, in either direction,
    have met there. So only pairs with a new link are compared, and nodes without one are
    left out.
    """
    graph = graph.withColumn("new", F.lit(True))
    changed = size = graph.count()
    while changed > SETTLED * size:
        worst = graph.groupBy("id").agg(F.min("near").alias("worst"), F.count("*").alias("n"))
        worst = worst.select("id", F.when(F.col("n") >= LINKS, F.col("worst")).otherwise(-2**31).alias("worst"))
        ends = small.join(worst, "id", "left").select(F.col("id").alias("member"), "small",
                                                      F.coalesce("worst", F.lit(-2**31)).alias("worst"))
        both = (graph.selectExpr("id AS middle", "other AS member", "new", "false AS names")
                .union(graph.selectExpr("other AS middle", "id AS member", "new", "true AS names"))
                .groupBy("middle", "member").agg(F.min("new").alias("new"), F.min("names").alias("names")))
        # A node that many others name has its namers dealt into parts, each of which meets the node's own links.
        middles = both.groupBy("middle").agg(
            F.greatest(F.lit(1), F.ceil(F.count_if("names") / SIDE_ROWS)).cast("int").alias("parts"),
            F.max("new").alias("any_new")).where("any_new")
        own_part = F.array(F.pmod(F.xxhash64("member"), "parts").cast("int"))
        dealt = both.join(middles, "middle").select("middle", "member", "new", F.explode(
            F.when(F.col("names"), own_part).otherwise(F.sequence(F.lit(0), F.col("parts") - 1))).alias("part"))
        around = (dealt.join(ends, "member").groupBy("middle", "part")
                  .agg(F.collect_list(F.struct("member", "small", "worst", "new")).alias("members")))
        better = around.select("members").mapInArrow(_compare_neighbours, _FOUND)
        known = graph.withColumn("new", F.lit(False)).union(better.withColumn("new", F.lit(True)))
        known = known.groupBy("id", "other", "near").agg(F.min("new").alias("new"))
        graph = stored(_best(known, "id", ("near", "other"), LINKS).drop("rank"), "graph")
        changed = graph.where("new").count()
    return graph.drop("new")


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of members, one of them new, that are nearer than the worst neighbour one of them has."""
    for batch in batches:
        ids_out, others, nears = [], [], []
        for members in batch.column(0):
            ids, own = members.values.field("member").to_numpy(), _matrix(members.values.field("small"))
            new = members.values.field("new").to_numpy(zero_copy_only=False)
            near = own @ own.T
            np.fill_diagonal(near, -np.inf)
            rows, columns = np.nonzero((near > members.values.field("worst").to_numpy()[:, None])
                                       & (new[:, None] | new[None, :]))
            ids_out.append(ids[rows])
            others.append(ids[columns])
            nears.append(near[rows, columns].astype(np.int32))
        if ids_out:
            found = np.stack([np.concatenate(ids_out), np.concatenate(others), np.concatenate(nears).astype(np.int64)])
            found = found[:, np.lexsort(found[:2])]
            found = found[:, np.concatenate([[True], (found[:2, 1:] != found[:2, :-1]).any(axis=0)])] if found.size else found
            yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1]), pa.array(found[2].astype(np.int32))],
                                             names=["id", "other", "near"])


def search(queries: DataFrame, graph: DataFrame, nodes: DataFrame) -> DataFrame:
    """Greedy search from each query's own node: ``(query_id, node, score)``, the best nodes found.

    Each step looks at the neighbours, in either direction, of the nodes that have just
    come into the beam. It ends when no beam has a new node.
    """
    links = stored(graph.select("id", "other").union(graph.select("other", "id")).distinct(), "links")
    beam = stored(_scored(queries.select("query_id", "node"), queries, nodes), "beam")
    fresh = beam
    while not fresh.isEmpty():
        seen = fresh.join(links, fresh["node"] == links["id"]).select("query_id", F.col("other").alias("node")).distinct()
        scored = _scored(seen.join(beam, ["query_id", "node"], "left_anti"), queries, nodes)
        merged = stored(_best(beam.union(scored), "query_id", ("score", "node"), BEAM).drop("rank"), "beam")
        fresh = stored(merged.join(beam, ["query_id", "node"], "left_anti"), "fresh")
        beam = merged
    return beam


def _scored(pairs: DataFrame, queries: DataFrame, nodes: DataFrame) -> DataFrame:
    rows = (pairs.join(nodes.select(F.col("id").alias("node"), "vector"), "node")
            .join(queries.select("query_id", "query"), "query_id").select("query_id", "node", "query", "vector"))
    return rows.mapInArrow(_inner_products, "query_id long, node long, score double")


def _inner_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            a, b = (batch.column(k).flatten().to_numpy().reshape(batch.num_rows, -1) for k in (2, 3))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.einsum("ij,ij->i", a, b))],
                                             names=["query_id", "node", "score"])
