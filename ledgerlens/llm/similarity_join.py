"""Find near-copies among documents: a chosen-path join on the Jaccard similarity of word n-grams.

Steps:

1. Texts with the same words are copies; one document of each such set, the
   one with the smallest id, stands for all of them.
2. Every representative gets a MinHash sketch of its n-grams. Two sketches agree
   on a coordinate with a probability equal to the Jaccard similarity.
3. Chosen paths: starting from one set of all sketches, a keyed hash samples
   coordinates, and sketches that share the value of a sampled coordinate go on
   together into a smaller bucket. Unrelated texts part after a step or two.
   Small buckets are compared by brute force; large ones are split further, each
   within one task once it fits there. Independent repeats bring a pair at the
   threshold together with at least the target recall.
4. Candidates are verified on their whole n-gram sets, so every link reported is
   exact. Groups too large for one task are verified block against block.
5. Linked documents form classes: connected components of the links.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.storage import stored
from ledgerlens.llm.text_arrays import find_words, mixed, row_slices, text_runs, word_windows

COORDINATES = 64
#: Splits that every sketch goes through before bucket sizes are looked at.
FIRST_SPLITS = 2
#: Largest bucket compared by brute force, and the number of splits after which a bucket's members are all candidates.
BUCKET_ROWS, MOST_SPLITS = 128, 6
#: Largest bucket that one task splits to the end: about 7 MB of sketches.
TASK_ROWS = 50_000
#: N-grams that one side of a verification task holds at most, unless a single text has more.
BLOCK_NGRAMS = 400_000

_SKETCH = "id long, copy_a long, copy_b long, n_grams long, sketch binary"


def similarity_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ngram: int = 5,
                       threshold: float = 0.8, target_recall: float = 0.99) -> DataFrame:
    """Class of near-copies of every document.

    Two texts are linked if the Jaccard similarity of their sets of ``ngram``
    neighbouring words is at least ``threshold``. A text of fewer words has one
    n-gram, all its words. Returns one row per document id:

    * ``id``: the document; ``class_id``: smallest id of its class;
    * ``n_links``: how many different texts its own text is linked to;
    * ``n_copies``: documents with exactly the same words, itself included.

    Null texts and texts without a word are linked to nothing and copies of
    nothing. Repeated rows of one id count once; an id that carries several texts
    is in the class of the one with the smallest hash. Rows with a null id are
    left out.
    """
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL")
    sketches = stored(own.mapInArrow(_sketcher(ngram), _SKETCH), "sketches")
    one_each = sketches.groupBy("id").agg(F.min(F.struct("copy_a", "copy_b", "n_grams")).alias("c")).select("id", "c.*")
    with_words = one_each.where("n_grams > 0")
    copies = stored(with_words.groupBy("copy_a", "copy_b")
                    .agg(F.min("id").alias("rep"), F.count("*").alias("n_copies")), "copies")
    reps = stored(sketches.join(copies.select(F.col("rep").alias("id"), "copy_a", "copy_b"),
                                ["id", "copy_a", "copy_b"]).dropDuplicates(["id"])
                  .select("id", "n_grams", "sketch"), "representatives")

    groups = connected_components(_candidates(reps, threshold, target_recall))
    texts = own.join(reps.select("id").join(groups.select(F.col("node").alias("id")), "id"), "id").dropDuplicates(["id"])
    found = stored(_verified(texts, groups, reps, ngram, threshold), "links")
    classes = connected_components(found.select(F.col("id").alias("a"), F.col("linked_to").alias("b")))
    links = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))

    of_reps = (copies.join(classes, copies["rep"] == classes["node"], "left")
               .join(links, copies["rep"] == links["id"], "left")
               .select("copy_a", "copy_b", F.coalesce("component", "rep").alias("class_id"),
                       F.coalesce("n_links", F.lit(0)).alias("n_links"), "n_copies"))
    return (one_each.join(of_reps, ["copy_a", "copy_b"], "left")
            .select("id", F.when(F.col("n_grams") > 0, F.col("class_id")).otherwise(F.col("id")).alias("class_id"),
                    F.when(F.col("n_grams") > 0, F.col("n_links")).otherwise(0).alias("n_links"),
                    F.when(F.col("n_grams") > 0, F.col("n_copies")).otherwise(1).alias("n_copies")))


def repeats_for(target_recall: float, threshold: float) -> int:
    """Repeats after which a pair at the threshold has met in some bucket with the target recall.

    The sketches of such a pair agree on a binomial number of coordinates, the same
    ones in every repeat. Each split samples a coordinate with probability
    1 / (threshold * COORDINATES), and a shared branch goes on from each sampled one
    that agrees. The pair may part at every split, and large buckets are split
    ``MOST_SPLITS`` times.
    """
    agreeing = np.arange(COORDINATES + 1)
    chance = np.array([math.comb(COORDINATES, k) * threshold**k * (1 - threshold)**(COORDINATES - k)
                       for k in agreeing.tolist()])
    if chance[0] >= 1 - target_recall:
        raise ValueError(f"{COORDINATES} coordinates can't reach a recall of {target_recall} at similarity {threshold}")
    share, lost = 1 / (threshold * COORDINATES), np.zeros(COORDINATES + 1)
    for _ in range(MOST_SPLITS):
        lost = (1 - share + share * lost)**agreeing
    repeats = 1
    while chance @ lost**repeats > 1 - target_recall:
        repeats += 1
    return repeats


def ngram_sets(words, rows: int, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """N-gram hashes (repeats included) of each row that has a word, as (row, hashes)."""
    at, hashes = word_windows(words, size)
    grams, owners = row_slices(words.rows[at], rows), row_slices(words.rows, rows)
    for row in range(rows):
        if grams[row + 1] > grams[row]:
            yield row, hashes[grams[row]:grams[row + 1]]
        elif owners[row + 1] > owners[row]:
            yield row, _whole(words.hashes[owners[row]:owners[row + 1]])


def _whole(hashes: np.ndarray) -> np.ndarray:
    """One hash of all words in order."""
    odd = np.arange(len(hashes), dtype=np.uint64) * np.uint64(2) + np.uint64(0x9E3779B97F4A7C15)
    return mixed((hashes * mixed(odd)).sum(dtype=np.uint64, keepdims=True))


def _sketcher(ngram: int) -> Callable:
    seeds = mixed(np.arange(1, COORDINATES + 1, dtype=np.uint64)) | np.uint64(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = batch.num_rows
            copy = np.zeros((2, size), np.int64)
            grams = np.zeros(size, np.int64)
            sketch = np.zeros((size, COORDINATES), np.uint16)
            for part in text_runs(batch.column(1)):
                rows, sets = [], []
                words = find_words(part)
                owners = row_slices(words.rows, part.rows)
                for row, hashes in ngram_sets(words, part.rows, ngram):
                    own = words.hashes[owners[row]:owners[row + 1]]
                    copy[:, part.first_row + row] = (_whole(own).view(np.int64)[0],
                                                     _whole(own[::-1]).view(np.int64)[0])
                    rows.append(part.first_row + row)
                    sets.append(hashes)
                if not rows:
                    continue
                lengths = np.array([len(x) for x in sets])
                begins, values = np.concatenate([[0], np.cumsum(lengths)[:-1]]), np.concatenate(sets)
                grams[rows] = lengths
                for k, seed in enumerate(seeds):
                    least = np.minimum.reduceat((values * seed) ^ (values >> np.uint64(29)), begins)
                    sketch[rows, k] = (mixed(least) >> np.uint64(48)).astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(copy[0]), pa.array(copy[1]), pa.array(grams),
                 pa.array([row.tobytes() for row in sketch], pa.binary())],
                names=["id", "copy_a", "copy_b", "n_grams", "sketch"])

    return run


def _sketch_matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, COORDINATES)


def split_paths(paths: np.ndarray, sketches: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """One split: the paths on which each row goes on, as (row number, longer path).

    Which coordinates a path samples depends only on the path, so rows that were
    together and share a sampled value stay together.
    """
    share = np.uint64(int((1 / (threshold * COORDINATES)) * 2**64))
    rows, longer = [], []
    for k in range(COORDINATES):
        draw = mixed(paths ^ mixed(np.array([k + 1000], np.uint64)))
        chosen = np.flatnonzero(draw < share)
        rows.append(chosen)
        longer.append(mixed(draw[chosen] + sketches[chosen, k].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)))
    return np.concatenate(rows), np.concatenate(longer)


def _splitter(threshold: float, repeats: int = 0, splits: int = 1) -> Callable:
    """Tasks that take (id, sketch) or (id, sketch, path) rows and return (id, path) rows after some splits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, sketches = batch.column(0).to_numpy(), _sketch_matrix(batch.column(1))
            if repeats:
                roots = mixed(np.arange(1, repeats + 1, dtype=np.uint64))
                paths, at = np.repeat(roots, len(ids)), np.tile(np.arange(len(ids)), repeats)
            else:
                paths, at = batch.column(2).to_numpy().view(np.uint64), np.arange(len(ids))
            for _ in range(splits):
                rows, paths = split_paths(paths, sketches[at], threshold)
                at = at[rows]
            yield pa.RecordBatch.from_arrays([pa.array(ids[at]), pa.array(paths.view(np.int64))], names=["id", "path"])

    return run


def _candidates(reps: DataFrame, threshold: float, target_recall: float) -> DataFrame:
    """Edges ``(a, b)`` that connect every two representatives likely to be similar."""
    repeats = repeats_for(target_recall, threshold)
    rows = reps.select("id", "sketch").mapInArrow(_splitter(threshold, repeats, FIRST_SPLITS), "id long, path long")
    rows, edges = stored(rows, "paths"), None
    for splits in range(FIRST_SPLITS, MOST_SPLITS + 1):
        sizes = rows.groupBy("path").agg(F.count("*").alias("n"), F.min("id").alias("least")).where("n > 1")
        shared = stored(rows.join(sizes, "path"), "buckets")
        small = (shared.where(F.col("n") <= BUCKET_ROWS).join(reps.select("id", "sketch"), "id")
                 .groupBy("path").agg(F.collect_list(F.struct("id", "sketch")).alias("members"))
                 .select("members").mapInArrow(_bucket_linker(threshold), "a long, b long"))
        edges = small if edges is None else edges.union(small)
        if splits == MOST_SPLITS:
            return edges.union(shared.where(F.col("n") > BUCKET_ROWS)
                               .select(F.col("id").alias("a"), F.col("least").alias("b")))
        edges = edges.union(shared.where(F.col("n").between(BUCKET_ROWS + 1, TASK_ROWS)).select("id", "path")
                            .join(reps.select("id", "sketch"), "id").groupBy("path")
                            .applyInArrow(_bucket_splitter(threshold, MOST_SPLITS - splits), "a long, b long"))
        large = shared.where(F.col("n") > TASK_ROWS)
        if large.isEmpty():
            return edges
        rows = stored(large.select("id", "path").join(reps.select("id", "sketch"), "id").select("id", "sketch", "path")
                      .mapInArrow(_splitter(threshold), "id long, path long"), "paths")
    return edges


def similar_members(bucket: np.ndarray, sketches: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of every two members of a bucket whose sketches are similar; rows of one bucket are neighbours."""
    enough = threshold - 3 * math.sqrt(threshold * (1 - threshold) / COORDINATES)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for gap in range(1, int(np.bincount(bucket).max(initial=0))):
        at = np.flatnonzero(bucket[:-gap] == bucket[gap:])
        at = at[(sketches[at] == sketches[at + gap]).mean(axis=1) >= enough]
        left.append(at)
        right.append(at + gap)
    return np.concatenate(left), np.concatenate(right)


def _forest_edges(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> list[pa.Array]:
    """The fewest edges, as two columns of ids, that keep connected what the given ones connect."""
    labels = forest(left, right, len(ids))
    moved = np.flatnonzero(labels != np.arange(len(ids)))
    return [pa.array(x) for x in np.unique(np.stack([ids[moved], ids[labels[moved]]]), axis=1)]


def _bucket_linker(threshold: float) -> Callable:
    """Compare all sketches of a bucket; return the edges that keep its similar members connected."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(0)
            members = lists.flatten()
            if not len(members):
                continue
            sizes = lists.value_lengths().to_numpy()
            similar = similar_members(np.repeat(np.arange(len(sizes)), sizes), _sketch_matrix(members.field("sketch")),
                                      threshold)
            yield pa.RecordBatch.from_arrays(_forest_edges(members.field("id").to_numpy(), *similar), names=["a", "b"])

    return run


def _bucket_splitter(threshold: float, splits: int) -> Callable:
    """Split one bucket up to ``splits`` times; return the edges that keep the candidates found in it connected.

    The parts are the same that further rounds of splits over all tasks would make,
    but only edges leave the task: fewer than the bucket has members.
    """

    def run(bucket: pa.Table) -> pa.Table:
        ids, sketches = bucket["id"].to_numpy(), _sketch_matrix(bucket["sketch"])
        paths, at = bucket["path"].to_numpy().view(np.uint64), np.arange(len(ids))
        left, right = [], []
        for _ in range(splits):
            rows, paths = split_paths(paths, sketches[at], threshold)
            order = np.argsort(paths, kind="stable")
            paths, at = paths[order], at[rows[order]]
            _, first, part, sizes = np.unique(paths, return_index=True, return_inverse=True, return_counts=True)
            small = np.flatnonzero((sizes[part] > 1) & (sizes[part] <= BUCKET_ROWS))
            a, b = similar_members(part[small], sketches[at[small]], threshold)
            left.append(at[small[a]])
            right.append(at[small[b]])
            large = sizes[part] > BUCKET_ROWS
            least = at[first[part[large]]]
            paths, at = paths[large], at[large]
        return pa.Table.from_arrays(_forest_edges(ids, np.concatenate([*left, at]), np.concatenate([*right, least])),
                                    names=["a", "b"])

    return run


def forest(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Smallest member of the component of each of ``size`` nodes under the given edges."""
    labels = np.arange(size)
    while len(left):
        before = labels.copy()
        least = np.minimum(labels[left], labels[right])
        for ends in (left, right):
            np.minimum.at(labels, labels[ends], least)
            np.minimum.at(labels, ends, least)
        labels = labels[labels]
        if (labels == before).all():
            break
    return labels


def _verified(texts: DataFrame, groups: DataFrame, reps: DataFrame, ngram: int, threshold: float) -> DataFrame:
    """Exact links inside candidate groups: ``(id, n_links, linked_to)``, several rows per id.

    Each group is dealt into blocks by a hash of the id. Every two blocks of a
    group meet in one task, so a group of any size is compared whole.
    """
    sized = groups.join(reps, groups["node"] == reps["id"]).select("id", "component", "n_grams")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n_grams") / BLOCK_NGRAMS).cast("int").alias("n_blocks"))
    placed = sized.join(blocks, "component").select(
        "id", "component", "n_blocks", F.pmod(F.xxhash64("id"), F.col("n_blocks")).cast("int").alias("block"))
    sets = texts.select("id", "text").mapInArrow(_set_builder(ngram), "id long, grams binary")
    met = placed.join(sets, "id").withColumn("other", F.explode(F.expr("sequence(0, n_blocks - 1)")))
    return (met.groupBy("component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
            .agg(F.collect_list(F.struct("id", "block", "grams")).alias("members"))
            .select("low", "high", "members")
            .mapInArrow(_link_counter(threshold), "id long, n_links long, linked_to long"))


def _set_builder(ngram: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams: list[bytes | None] = [None] * batch.num_rows
            for part in text_runs(batch.column(1)):
                for row, hashes in ngram_sets(find_words(part), part.rows, ngram):
                    grams[part.first_row + row] = np.unique((hashes >> np.uint64(32)).astype(np.uint32)).tobytes()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(grams, pa.binary())], names=["id", "grams"])

    return run


def overlaps(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Sizes of the intersections of all sets with one another, counted a few thousand values at a time."""
    if len(sets) == 2:
        shared = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return np.array([[len(sets[0]), shared], [shared, len(sets[1])]], np.float32)
    owners = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], owners[order]
    number = np.cumsum(np.concatenate([[0], values[1:] != values[:-1]]))
    common = np.flatnonzero(np.bincount(number)[number] > 1)
    number, owners = number[common], owners[common]
    number = np.cumsum(np.concatenate([[0], number[1:] != number[:-1]])) if len(number) else number
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(number[-1]) + 1 if len(number) else 0, columns):
        a, b = np.searchsorted(number, [first, first + columns])
        held = np.zeros((len(sets), min(columns, int(number[-1]) + 1 - first)), np.float32)
        held[owners[a:b], number[a:b] - first] = 1
        total += held @ held.T
    np.fill_diagonal(total, [len(x) for x in sets])
    return total


def _link_counter(threshold: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for low, high, members in zip(*(batch.column(k) for k in range(3)), strict=True):
                members = members.values
                ids, block = members.field("id").to_numpy(), members.field("block").to_numpy()
                sets = [np.frombuffer(x.as_buffer(), np.uint32) for x in members.field("grams")]
                if len(sets) < 2:
                    continue
                shared, sizes = overlaps(sets), np.array([len(x) for x in sets], np.float32)
                linked = shared >= threshold * (sizes[:, None] + sizes[None, :] - shared) - 1e-3
                np.fill_diagonal(linked, False)
                if low.as_py() != high.as_py():
                    linked &= block[:, None] != block[None, :]
                counts = linked.sum(axis=1)
                labels = forest(*np.nonzero(np.triu(linked)), len(ids))
                kept = np.flatnonzero(counts)
                out.append((ids[kept], counts[kept], ids[labels[kept]]))
            columns = [np.concatenate(x) for x in zip(*out, strict=True)] if out else [np.zeros(0, np.int64)] * 3
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in columns],
                                             names=["id", "n_links", "linked_to"])

    return run


def one_of_each_class(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Keep one document of each class of near-copies: the one with the smallest id.

    All columns stay as they are. Of repeated rows with one id, one stays. Rows
    with a null id stay, as nothing can be said to repeat them.
    """
    kept = similarity_classes(docs, id_col, **options).where("id = class_id").select(F.col("id").alias("kept_id"))
    known = docs.where(F.col(id_col).isNotNull())
    return (known.join(kept, known[id_col] == kept["kept_id"], "left_semi").dropDuplicates([id_col])
            .unionByName(docs.where(F.col(id_col).isNull())))
