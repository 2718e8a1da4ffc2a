"""Find benchmark questions in training documents, also where their numbers, names or units were changed.

Texts are reduced to templates: every number, name and unit of measure becomes a
placeholder of its kind. Windows of neighbouring template words are hashed and
joined between benchmark and documents. What stood in the placeholders, the
slots, then tells whether the document has the item as it is or with its
parameters changed: each name of the item must stand for one name throughout
the document's passage.

Items too short for a window, or so full of placeholders that no window says much,
are searched for by their exact words instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.llm.text_arrays import (TextRun, Words, find_words, lower_bytes, mixed, span_hashes, text_runs,
                                         word_windows)

#: Neighbouring words in a window, and how many of them must be words rather than placeholders.
WINDOW, LEAST_WORDS = 8, 5
#: Share of an item's windows that a document must have, in the item's order.
LEAST_COVERAGE = 0.6
#: Words by which a passage may grow or shrink, at least, and still count as one.
SLACK = 4
#: Words that an item needs to be searched for; fewer, such as "Yes", say nothing about where they come from.
LEAST_ITEM_WORDS = 4
#: Benchmark windows that are sent to the workers at a time.
FILTER_WINDOWS = 2_000_000

#: Units of measure that count as a unit when they follow a number.
UNITS = ("mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres "
         "kilometer kilometers kilometre kilometres g kg mg lb lbs oz gram grams kilogram kilograms pound pounds "
         "ounce ounces ton tons tonne tonnes ml l litre litres liter liters gallon gallons cup cups s sec min h hr "
         "second seconds minute minutes hour hours day days week weeks month months year years km2 m2 m3 mph kmh "
         "usd eur gbp dollar dollars euro euros cent cents percent degree degrees c f k").split()

_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (11, 12, 13))
_WINDOWS = "id long, window long, size int, at int, slots array<long>"


def _word_hashes(words: list[str]) -> np.ndarray:
    return np.concatenate([find_words(run).hashes for run in text_runs(pa.array(words), 1)])


_UNIT_HASHES = np.sort(_word_hashes(UNITS))


@dataclass
class TemplateWords:
    """Words of a run, where a placeholder counts as one word.

    ``exact`` are the words as they are and ``template`` has placeholders in their place.
    ``slots`` tell what stood there, and are 0 for plain words. Their lowest bit marks
    names inside sentences.
    """

    exact: Words
    template: Words
    slots: np.ndarray


def template_words(run: TextRun) -> TemplateWords:
    """A run's words with numbers, units and names as placeholders.

    A word that begins with a digit is a number, together with those that a point or comma
    ties to it (``1,250``); a unit right after one is a unit; neighbouring capitalised words
    are one name, also where a sentence begins.
    """
    low = lower_bytes(run.data)
    words = find_words(run, low)
    if not len(words.hashes):
        return TemplateWords(words, words, words.hashes)
    first = run.data[words.starts]
    number = (first >= ord("0")) & (first <= ord("9"))
    second = run.data[np.minimum(words.starts + 1, len(run.data) - 1)]
    capital = ((first >= ord("A")) & (first <= ord("Z"))) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    near = (words.rows[1:] == words.rows[:-1]) & (words.starts[1:] - words.ends[:-1] == 1)
    sign = run.data[words.ends[:-1]]
    unit = np.zeros(len(first), bool)
    unit[1:] = number[:-1] & near & (sign == ord(" ")) & np.isin(words.hashes[1:], _UNIT_HASHES)
    name = capital & ~unit
    begins = np.ones(len(first), bool)
    begins[1:] = ~(near & (number[1:] & number[:-1] & ((sign == ord(".")) | (sign == ord(",")))
                           | name[1:] & name[:-1] & (sign == ord(" "))))
    starts, ends, rows = words.starts[begins], words.ends[np.append(begins[1:], True)], words.rows[begins]
    number, unit, name = number[begins], unit[begins], name[begins]
    hashes = span_hashes(low, starts, ends)
    stops = np.concatenate([[0], np.cumsum(np.isin(run.data, np.frombuffer(b".!?:\n", np.uint8)))])
    inside = np.zeros(len(starts), bool)
    inside[1:] = (stops[starts[1:]] == stops[ends[:-1]]) & (rows[1:] == rows[:-1])
    values = (hashes | np.uint64(3)) ^ (~(name & inside)).astype(np.uint64)
    template = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, hashes)))
    return TemplateWords(Words(starts, ends, rows, hashes), Words(starts, ends, rows, template),
                         np.where(number | unit | name, values, np.uint64(0)))


def _template_windows(words: TemplateWords) -> tuple[np.ndarray, np.ndarray]:
    """Windows with enough plain words, as (index of first word, hash)."""
    at, hashes = word_windows(words.template, WINDOW)
    filled = np.concatenate([[0], np.cumsum(words.slots != 0)])
    plain = WINDOW - (filled[at + WINDOW] - filled[at]) >= LEAST_WORDS
    return at[plain], hashes[plain]


def _exact_windows(words: TemplateWords, size: int) -> tuple[np.ndarray, np.ndarray]:
    at, hashes = word_windows(words.exact, size)
    return at, mixed(hashes + np.uint64(size))


def _window_rows(ids: np.ndarray, part: TextRun, words: TemplateWords, size: int, at: np.ndarray,
                 found: np.ndarray) -> pa.RecordBatch:
    """Windows as rows of (id, window, size, at, slots); exact windows have no slots."""
    begins = np.searchsorted(words.exact.rows, np.arange(part.rows))
    rows, width = words.exact.rows[at], WINDOW if size == 0 else 0
    values = words.slots[at[:, None] + np.arange(width)].view(np.int64).ravel()
    offsets = pa.array(np.arange(len(at) + 1, dtype=np.int32) * width)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids[part.first_row + rows]), pa.array(found.view(np.int64)), pa.array(np.full(len(at), size, np.int32)),
         pa.array((at - begins[rows]).astype(np.int32)), pa.ListArray.from_arrays(offsets, pa.array(values, pa.int64()))],
        names=["id", "window", "size", "at", "slots"])


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Template windows of items (size 0); of items without any, exact windows of up to ``WINDOW`` words."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        for part in text_runs(batch.column(1)):
            words = template_words(part)
            at, found = _template_windows(words)
            yield _window_rows(ids, part, words, 0, at, found)
            lengths = np.bincount(words.exact.rows, minlength=part.rows)
            lengths[words.exact.rows[at]] = 0
            for size in range(LEAST_ITEM_WORDS, WINDOW + 1):
                at, found = _exact_windows(words, size)
                wanted = np.minimum(lengths, WINDOW)[words.exact.rows[at]] == size
                yield _window_rows(ids, part, words, size, at[wanted], found[wanted])


def _window_finder(wanted, sizes: list[int]) -> Callable:
    """Tasks that return those windows of texts whose hashes are wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = wanted.value
        maybe = np.zeros(1 << 24, bool)
        maybe[hashes >> np.uint64(40)] = True
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for part in text_runs(batch.column(1)):
                words = template_words(part)
                for size in sizes:
                    at, found = _exact_windows(words, size) if size else _template_windows(words)
                    likely = np.flatnonzero(maybe[found >> np.uint64(40)])
                    place = np.minimum(np.searchsorted(hashes, found[likely]), len(hashes) - 1)
                    likely = likely[hashes[place] == found[likely]]
                    if len(likely):
                        yield _window_rows(ids, part, words, size, at[likely], found[likely])

    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark items found in documents, one row per document and item.

    * ``id``, ``item_id``; ``coverage``: share of the item's template windows that
      the document has in about the same place of one passage;
    * ``changed_slots``: slot values of the item that differ in the document. 0
      means the passage has the item's own numbers, names and units.

    A document counts if the coverage of an item reaches ``LEAST_COVERAGE`` and every
    name inside the item's sentences stands for one name in the document. Short items, and
    those made up of placeholders, must have their exact words there. Items of under
    ``LEAST_ITEM_WORDS`` words, null texts and rows with a null id match nothing. Of an item or document
    id with several texts, any may match.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("id"), F.col(item_text_col).alias("text"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = stored(items.where("id IS NOT NULL").mapInArrow(_item_windows, _WINDOWS)
                   .select(F.col("id").alias("item_id"), "window", "size", F.col("at").alias("item_at"),
                           F.col("slots").alias("item_slots")).distinct(), "benchmark-windows")
    hits = _document_windows(texts.where("id IS NOT NULL"), known)
    sizes = known.groupBy("item_id").agg(F.countDistinct("item_at").alias("n_windows"))
    passage = ["id", "item_id", "band"]
    # Windows of one passage differ little in their shift against the item. Bands overlap by half.
    shift = F.col("at") - F.col("item_at")
    bands = [F.floor((shift + k * SLACK) / (2 * SLACK)) * 2 + k for k in range(2)]
    met = hits.drop("size").join(known.drop("size"), "window").withColumn("band", F.explode(F.array(*bands)))
    covered = met.groupBy(*passage).agg(F.countDistinct("item_at").alias("n_found"))
    is_name = F.col("item_value").bitwiseAND(F.lit(1)) == 1
    slots = (met.select(*passage, F.explode(F.arrays_zip("item_slots", "slots")).alias("s"))
             .where("s.item_slots != 0").groupBy(*passage, F.col("s.item_slots").alias("item_value"))
             .agg(F.min("s.slots").alias("low"), F.max("s.slots").alias("high"))
             .groupBy(*passage).agg(F.sum((is_name & (F.col("low") != F.col("high"))).cast("int")).alias("torn"),
                                    F.sum(((F.col("low") != F.col("item_value")) | (F.col("high") != F.col("item_value")))
                                          .cast("int")).alias("changed")))
    share: Column = F.col("n_found") / F.col("n_windows")
    return (covered.join(sizes, "item_id").where(share >= LEAST_COVERAGE).join(slots, passage, "left")
            .where(F.coalesce("torn", F.lit(0)) == 0)
            .groupBy("id", "item_id").agg(F.max(share).alias("coverage"),
                                          F.min(F.coalesce("changed", F.lit(0))).alias("changed_slots")))


def _document_windows(texts: DataFrame, known: DataFrame) -> DataFrame:
    """The documents' windows that some benchmark item has.

    Workers get the benchmark's window hashes to leave out all other windows before
    the join. They get a fixed number at a time, so a benchmark of any size is
    searched for whole, in more passes over the documents.
    """
    hashes = known.select("window").distinct()
    sizes = sorted(row["size"] for row in known.select("size").distinct().collect())
    passes = max(1, -(-hashes.count() // FILTER_WINDOWS))
    found = None
    for k in range(passes):
        part = hashes.where(F.pmod(F.xxhash64("window"), F.lit(passes)) == k).toPandas()["window"]
        wanted = texts.sparkSession.sparkContext.broadcast(np.sort(part.to_numpy(np.int64).view(np.uint64)))
        if len(wanted.value) or found is None and k == passes - 1:
            these = texts.mapInArrow(_window_finder(wanted, sizes), _WINDOWS) if len(wanted.value) else \
                texts.sparkSession.createDataFrame([], _WINDOWS)
            found = these if found is None else found.union(these)
    return stored(found, "document-windows")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", **columns: str) -> DataFrame:
    """Leave out the documents that hold a benchmark item; all columns stay as they are."""
    found = benchmark_matches(docs, benchmark, id_col, **columns).select(F.col("id").alias("found_id")).distinct()
    return docs.join(found, docs[id_col] == found["found_id"], "left_anti")
