"""Word frequencies over text lines.

Tokenising is a JVM expression (regex split, lower-case, trim) feeding
``explode``; counting is a ``groupBy`` whose per-task partial counts keep
frequent words such as "the" from piling onto one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.words import SQL_WORDS, SQL_WHITESPACE_RUN, explode_words, normalized_words
from ledgerlens.operators.ranking import top_k_per_group


def word_count(lines: DataFrame, text: str = "text") -> DataFrame:
    """One row per distinct normalised word: ``word, count``."""
    return explode_words(lines, text).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


WORD_COUNT_SQL = f"SELECT word, count(*)::BIGINT AS count FROM {SQL_WORDS} GROUP BY word"


def top_words(lines: DataFrame, k: int = 10, text: str = "text") -> DataFrame:
    """The ``k`` most frequent words, ties by word in code point order."""
    return word_count(lines, text).orderBy(F.desc("count"), F.asc("word")).limit(k)


def top_words_sql(k: int = 10) -> str:
    return f"{WORD_COUNT_SQL} ORDER BY count DESC, word LIMIT {k}"


def top_words_by_source(lines: DataFrame, k: int = 10) -> DataFrame:
    """Per source, its ``k`` most frequent words: ``source, rank, word, count``."""
    counts = (explode_words(lines, "text", keep=("source",))
              .groupBy("source", "word").agg(F.count(F.lit(1)).alias("count")))
    return (top_k_per_group(counts, ["source"], [F.desc("count"), F.asc("word")], k)
            .select("source", "rank", "word", "count"))


def top_words_by_source_sql(k: int = 10) -> str:
    return f"""WITH w AS (
  SELECT source, trim(lower(p), '.,') AS word
  FROM (SELECT source, unnest(regexp_split_to_array(text, '{SQL_WHITESPACE_RUN}')) AS p FROM text_lines)
  WHERE p <> ''),
c AS (SELECT source, word, count(*)::BIGINT AS count FROM w GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY source ORDER BY count DESC, word) AS INTEGER) AS rank FROM c)
SELECT source, rank, word, count FROM r WHERE rank <= {k}"""


def characteristic_words(lines: DataFrame, k: int = 10) -> DataFrame:
    """Per source, the ``k`` words that tell it from the others: ``source, rank, word, count, score``.

    The score is the word's count in the source times the logarithm of how rare sources
    with that word are, so a word that every source has scores 0 and is left out.
    Counts the sources first, which runs a job when called.
    """
    has_word = F.exists(normalized_words("text"), lambda word: word != "")
    n_sources = lines.where(has_word).select("source").distinct().count()
    counts = (explode_words(lines, "text", keep=("source",)).where("word != ''")
              .groupBy("source", "word").agg(F.count(F.lit(1)).alias("count")))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < n_sources)
    scored = counts.join(spread, "word").withColumn(
        "score", F.round(F.col("count") * F.log(F.lit(float(n_sources)) / F.col("n")), 6)).where("score > 0")
    return (top_k_per_group(scored, ["source"], [F.desc("score"), F.asc("word")], k)
            .select("source", "rank", "word", "count", "score"))


def characteristic_words_sql(k: int = 10) -> str:
    return f"""WITH w AS (
  SELECT source, trim(lower(p), '.,') AS word
  FROM (SELECT source, unnest(regexp_split_to_array(text, '{SQL_WHITESPACE_RUN}')) AS p FROM text_lines)
  WHERE p <> '' AND trim(lower(p), '.,') <> ''),
c AS (SELECT source, word, count(*)::BIGINT AS count FROM w GROUP BY ALL),
s AS (SELECT *, round(count * ln((SELECT count(DISTINCT source) FROM w)::DOUBLE
                                 / count(*) OVER (PARTITION BY word)), 6) AS score FROM c),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY source ORDER BY score DESC, word) AS INTEGER) AS rank
      FROM s WHERE score > 0)
SELECT source, rank, word, count, score FROM r WHERE rank <= {k}"""
