"""Find phrases whose words occur together more often than apart, per language.

A phrase can only be frequent if its parts are. A sample of the documents therefore
proposes phrases first. One pass over all documents then counts the proposals and
their border: every phrase that wasn't proposed although its parts were. If a phrase of
the border turns out frequent, the sample missed it, and further passes count what
it makes possible, until nothing new turns up. All counts are exact.

Tasks know the proposals as a bitmap of hashes, whose size doesn't grow with the
corpus. Two phrases that share a bit only make a task count more than it needs to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlens.llm.storage import stored
from ledgerlens.llm.text_arrays import mixed, span_hashes

#: Most words of a phrase.
LONGEST = 4
#: Occurrences from which on a phrase counts as frequent.
MIN_COUNT = 30
#: One of this many documents is in the sample.
SAMPLE_STEP = 4
#: Phrases that are this frequent in the sample, relative to their least share, are proposed.
SAMPLE_SLACK = 0.7
#: A phrase is left out if a longer one around it has at least this percentage of its occurrences.
COVERED_PERCENT = 80
#: Best phrases returned per language.
BEST = 2000

_BITMAP_BITS = 26
_RUN_BYTES = 1 << 20
_SPACE, _BREAK = ord(" "), ord("\n")

_CLEAN = bytearray(range(256))
for _capital in range(ord("A"), ord("Z") + 1):
    _CLEAN[_capital] = _capital + 32
for _mark in b".,;:!?\n\v\f\r":
    _CLEAN[_mark] = _BREAK
_CLEAN[ord("\t")] = _SPACE

_COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("count", pa.int64())])


def _runs(column: pa.Array, langs: pa.Array) -> Iterator[tuple[str, bytes]]:
    """The texts of each language, joined in runs of some megabytes by a mark that ends a piece."""
    for lang in pc.unique(langs).to_pylist():
        run, size = [], 0
        for at in np.flatnonzero(pc.equal(langs, lang)):
            run.append(column[int(at)].as_buffer().to_pybytes())
            size += len(run[-1])
            if size >= _RUN_BYTES:
                yield lang, b"\n".join(run)
                run, size = [], 0
        if size:
            yield lang, b"\n".join(run)


class _Phrases:
    """Words of one run of text, with a hash of every phrase of up to ``LONGEST`` words by its first word."""

    def __init__(self, lang: str, text: bytes, longest: int) -> None:
        text = text.translate(bytes(_CLEAN))
        while b"  " in text:
            text = text.replace(b"  ", b" ")
        self.data = np.frombuffer(text, np.uint8)
        filled = np.zeros(len(text) + 2, np.int8)
        filled[1:-1] = (self.data != _SPACE) & (self.data != _BREAK)
        change = np.diff(filled)
        self.starts, self.ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        words = span_hashes(self.data, self.starts, self.ends)
        joined = (self.data[self.ends[:-1]] == _SPACE) & (self.ends[:-1] + 1 == self.starts[1:])
        seed = span_hashes(np.frombuffer(lang.encode(), np.uint8), np.array([0]), np.array([len(lang.encode())]))
        #: Per number of words: where such a phrase begins, as one flag per word, and its hash.
        self.fits, self.hashes = [np.ones(len(words), bool)], [words ^ seed]
        for more in range(1, longest):
            fits, hashes = self.fits[-1].copy(), self.hashes[-1].copy()
            fits[max(0, len(fits) - more):] = False
            fits[:-more] &= joined[more - 1:]
            hashes[:-more] = mixed(hashes[:-more] * np.uint64(31) + words[more:])
            self.fits.append(fits)
            self.hashes.append(hashes)

    def possible(self, bitmap: np.ndarray) -> list[np.ndarray]:
        """Per number of words: the phrases whose two longest parts are in the bitmap."""
        found = [self.fits[0]]
        for fits, hashes in zip(self.fits[1:], self.hashes, strict=False):
            known = _in_bitmap(bitmap, hashes)
            fits = fits.copy()
            fits[:-1] &= known[:-1] & known[1:]
            found.append(fits)
        return found

    def texts(self, first: np.ndarray, words: int) -> pa.Array:
        """The phrases of ``words`` words that begin at the given words."""
        begin, end = self.starts[first], self.ends[first + words - 1]
        offsets = np.concatenate([[0], np.cumsum(end - begin)])
        data = self.data[np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], end - begin)]
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)),
                                                pa.py_buffer(data)).cast(pa.string())


def _in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bits = (hashes >> np.uint64(64 - _BITMAP_BITS)).astype(np.int64)
    return (bitmap[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 == 1


def _distinct(hashes: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each different hash among the chosen ones occurs first in hash order, and how often."""
    at = np.flatnonzero(chosen)
    order = at[np.argsort(hashes[at])]
    begins = np.flatnonzero(np.r_[True, np.diff(hashes[order]) != 0][:len(order)])
    return order[begins], np.diff(np.r_[begins, len(order)])


def _hash_counts(docs: DataFrame, shared: Broadcast, longest: int) -> DataFrame:
    """Count the hashes of phrases that one shared bitmap makes possible, without those that the one before it did."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap, before = shared.value
        for batch in batches:
            for lang, text in _runs(batch.column(0), batch.column(1)):
                phrases = _Phrases(lang, text, longest)
                wanted = phrases.possible(bitmap)
                if before is not None:
                    wanted = [now & ~then for now, then in zip(wanted, phrases.possible(before), strict=True)]
                for words, (hashes, chosen) in enumerate(zip(phrases.hashes, wanted, strict=True), 1):
                    first, count = _distinct(hashes, chosen)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes[first].view(np.int64)), pa.array(np.full(len(first), words, np.int32)),
                         pa.array(count)], names=["hash", "words", "count"])

    return docs.mapInArrow(run, "hash long, words int, count long").groupBy("hash", "words").agg(F.sum("count").alias("count"))


def _bitmap(hashes: DataFrame) -> np.ndarray:
    """A bitmap of hashes. Only the finished parts of it reach the driver."""
    bit = f"shiftrightunsigned(hash, {64 - _BITMAP_BITS}) + 1"
    parts = (hashes.groupBy(F.expr(f"bitmap_bucket_number({bit})").alias("part"))
             .agg(F.expr(f"bitmap_construct_agg(bitmap_bit_position({bit}))").alias("bits")).collect())
    bitmap = np.zeros(1 << (_BITMAP_BITS - 3), np.uint8)
    for part in parts:
        own = np.frombuffer(bytes(part["bits"]), np.uint8)
        begin = (part["part"] - 1) * len(own)
        bitmap[begin:begin + len(own)] = own
    return bitmap


def _likely_frequent(docs: DataFrame, min_count: int, proposed: np.ndarray, longest: int) -> DataFrame:
    """Hashes of all phrases with at least ``min_count`` occurrences: ``(hash, words)``.

    Passes go on until no phrase of the border is frequent: ``longest`` of them without any
    proposal, one if the proposals were complete.
    """
    bitmap, before, found = proposed, None, None
    while True:
        shared = docs.sparkSession.sparkContext.broadcast((bitmap, before))
        new = stored(_hash_counts(docs, shared, longest).where(F.col("count") >= min_count).select("hash", "words"),
                     "phrase-hashes")
        shared.destroy()
        found = new if found is None else found.unionByName(new)
        grown = bitmap | _bitmap(new.where(F.col("words") < longest))
        if np.array_equal(grown, bitmap):
            return found
        before, bitmap = bitmap, grown


def frequent_phrases(docs: DataFrame, min_count: int, proposed: np.ndarray | None = None,
                     longest: int = LONGEST) -> DataFrame:
    """Count every phrase of ``docs(text, lang)`` with at least ``min_count`` occurrences.

    Returns ``(lang, phrase, words, count)``, each phrase once, and per language the
    empty phrase with the number of all words. ``proposed`` is a bitmap of phrases to begin with.
    """
    if proposed is None:
        proposed = np.zeros(1 << (_BITMAP_BITS - 3), np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(_bitmap(_likely_frequent(docs, min_count, proposed, longest)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in _runs(batch.column(0), batch.column(1)):
                phrases = _Phrases(lang, text, longest)
                yield _batch(lang, pa.array([""]), 0, np.array([len(phrases.starts)]))
                for words, (hashes, fits) in enumerate(zip(phrases.hashes, phrases.fits, strict=True), 1):
                    first, count = _distinct(hashes, fits & _in_bitmap(shared.value, hashes))
                    yield _batch(lang, phrases.texts(first, words), words, count)

    counts = docs.mapInArrow(run, "lang string, phrase string, words int, count long")
    return stored(counts.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))
                  .where(F.col("count") >= min_count), "phrases")


def _batch(lang: str, texts: pa.Array, words: int, count: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([lang] * len(texts), pa.string()), texts,
                                       pa.array(np.full(len(texts), words, np.int32)), pa.array(count)], schema=_COUNTS)


def _part(first: str, count: str) -> Column:
    return F.array_join(F.slice("split", F.expr(first), F.expr(count)), " ")


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", min_count: int = MIN_COUNT,
                 best: int = BEST, sample_step: int = SAMPLE_STEP) -> DataFrame:
    """Rank the phrases of two to ``LONGEST`` words per language.

    Letters A-Z count as lower case. Texts fall into pieces at ``. , ; : ! ?`` and line
    breaks, pieces into words at spaces and tabs. A phrase is cut where its two parts
    explain it best: its score is 2,000,000 times its occurrences divided by those of
    both parts together, at the cut that makes this least (the first of such).
    Phrases inside a longer one with nearly as many occurrences are left out.

    Returns the ``best`` phrases per language, ties by occurrences and then by phrase:
    ``(lang, rank, phrase, a, l, r, n, score)``, where ``a`` counts the phrase, ``l`` and
    ``r`` its parts and ``n`` all words. A null language is ``und``, a null text empty.
    Repeated rows count each time; other columns are ignored. No rows give no phrases. A text is taken whole,
    so the longest one bounds the memory of a task.
    """
    texts = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"))
    sample = stored(texts.where(F.pmod(F.xxhash64("text"), F.lit(sample_step)) == 0), "phrase-sample")
    least = max(2, round(SAMPLE_SLACK * min_count / sample_step))
    nothing = np.zeros(1 << (_BITMAP_BITS - 3), np.uint8)
    proposed = _bitmap(_likely_frequent(sample, least, nothing, LONGEST).where(F.col("words") < LONGEST))
    return rank_phrases(frequent_phrases(texts, min_count, proposed), best)


def rank_phrases(frequent: DataFrame, best: int = BEST) -> DataFrame:
    """Score phrases by their cuts, leave out covered ones and keep the best of each language."""
    counts = frequent.where("words > 0").select("lang", "phrase", "count")
    whole = (frequent.where("words > 1").withColumn("split", F.split("phrase", " ", -1)))
    cuts = whole.select("lang", "phrase", "split", "words", F.col("count").alias("a"),
                        F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _part("1", "cut").alias("left"),
                       _part("cut + 1", "words - cut").alias("right"))
    scored = (cuts.join(counts.toDF("lang", "left", "l"), ["lang", "left"])
              .join(counts.toDF("lang", "right", "r"), ["lang", "right"])
              .withColumn("score", F.expr("cast(2000000 * cast(a AS decimal(20, 0)) div (l + r) AS long)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least")))
    inside = whole.where("words > 2").select(
        "lang", "split", "words", F.col("count").alias("around"),
        F.explode(F.expr("sequence(2, words - 1)")).alias("size"))
    inside = (inside.withColumn("first", F.explode(F.expr("sequence(1, words - size + 1)")))
              .select("lang", _part("first", "size").alias("phrase"), "around")
              .groupBy("lang", "phrase").agg(F.max("around").alias("around")))
    free = scored.join(inside, ["lang", "phrase"], "left").where(
        f"around IS NULL OR 100 * cast(around AS decimal(20, 0)) < {COVERED_PERCENT} * cast(a AS decimal(20, 0))")
    order = Window.partitionBy("lang").orderBy(F.desc("least.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= best)
    words = frequent.where("words = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "least.l", "least.r", "n", "least.score")


def phrases_sql(min_count: int = MIN_COUNT, best: int = BEST) -> str:
    """The same result from a table ``documents``, by counting every phrase."""
    return f"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents),
split AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces),
starts AS (SELECT lang, w, unnest(range(1, len(w) + 1)) AS i FROM split),
grams AS (
  SELECT lang, w[i:i + size - 1] AS p, count(*) AS f
  FROM starts, (SELECT unnest(range(1, {LONGEST + 1})) AS size)
  WHERE i + size - 1 <= len(w) GROUP BY ALL HAVING count(*) >= {min_count}),
cuts AS (
  SELECT lang, p, f, unnest(range(1, len(p))) AS k FROM grams WHERE len(p) > 1),
scored AS (
  SELECT c.lang, c.p, c.f AS a, l.f AS l, r.f AS r, (2000000::HUGEINT * c.f) // (l.f + r.f) AS score,
    row_number() OVER (PARTITION BY c.lang, c.p ORDER BY (2000000::HUGEINT * c.f) // (l.f + r.f), k) AS nth
  FROM cuts c JOIN grams l ON l.lang = c.lang AND l.p = c.p[1:k] JOIN grams r ON r.lang = c.lang AND r.p = c.p[k + 1:]),
inner_phrases AS (
  SELECT lang, f, p, size, unnest(range(1, len(p) - size + 2)) AS i
  FROM grams, (SELECT unnest(range(2, {LONGEST})) AS size) WHERE size < len(p)),
covered AS (SELECT lang, p[i:i + size - 1] AS p, max(f) AS around FROM inner_phrases GROUP BY ALL),
total AS (SELECT lang, count(*) AS n FROM starts GROUP BY lang),
ranked AS (
  SELECT s.lang, row_number() OVER (PARTITION BY s.lang ORDER BY score DESC, a DESC,
    encode(array_to_string(s.p, ' '))) AS rank, array_to_string(s.p, ' ') AS phrase, a, l, r, n, score
  FROM scored s JOIN total USING (lang) LEFT JOIN covered c ON c.lang = s.lang AND c.p = s.p
  WHERE nth = 1 AND (around IS NULL OR 100::HUGEINT * around < {COVERED_PERCENT}::HUGEINT * a))
SELECT lang, rank, phrase, a, l, r, n, CAST(score AS BIGINT) AS score FROM ranked WHERE rank <= {best}
"""
