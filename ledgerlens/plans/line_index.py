"""A stored word index over text lines, and searches that read only their part of it.

The index is a folder of Parquet tables: occurrences per word and line, dealt into parts by
a hash of the word; the lines, dealt by a hash of their id; and the totals that scores
need. A search opens the parts of its words and those of the few lines it returns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.words import SQL_WHITESPACE_RUN, normalized_words

PARTS = 64
#: How fast more occurrences of a word stop adding to a score, and how much a line's length counts.
SATURATION, LENGTH_SHARE = 1.2, 0.75

DEFAULT_SEARCH = "from this or that"

_RESULT = "rank int, line_id bigint, source string, line_no bigint, text string, score double"


def _part(key: Column | str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")


def build_index(lines: DataFrame, folder: str) -> None:
    """Write the index of ``lines(line_id, source, line_no, text)`` to ``folder``, replacing an earlier one.

    Lines without a word are left out. Parts are levelled before writing, so that a word
    found in most lines is written by several tasks.
    """
    words = F.filter(normalized_words("text"), lambda word: word != "")
    worded = lines.select("line_id", "source", "line_no", "text", words.alias("words")).where(F.size("words") > 0)
    found = (worded.select("line_id", F.size("words").alias("length"), F.explode("words").alias("word"))
             .groupBy("word", "line_id", "length").agg(F.count(F.lit(1)).alias("times")).withColumn("part", _part("word")))
    kept = worded.drop("words").withColumn("part", _part("line_id"))
    for name, table in (("words", found), ("lines", kept)):
        table.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(f"{folder}/{name}")
    (worded.agg(F.count(F.lit(1)).alias("lines"), F.coalesce(F.avg(F.size("words")), F.lit(0.0)).alias("length"))
     .write.mode("overwrite").parquet(f"{folder}/totals"))


def search(spark: SparkSession, folder: str, text: str = DEFAULT_SEARCH, k: int = 10) -> DataFrame:
    """The ``k`` lines that match the words of ``text`` best: ``rank, line_id, source, line_no, text, score``.

    Rare words count more, and so do repeated words, ever less with each repeat, and short
    lines (the BM25 score). Ties go to the smaller line id.
    """
    totals = spark.read.parquet(f"{folder}/totals").first()
    wanted = (spark.range(1).select(F.explode(F.array_distinct(normalized_words(F.lit(text)))).alias("word"))
              .where("word != ''").select("word", _part("word").alias("part")).collect())
    if not wanted or not totals["lines"]:
        return spark.createDataFrame([], _RESULT)
    table = spark.read.parquet(f"{folder}/words")
    postings = table.where(F.col("part").isin([w["part"] for w in wanted]) & F.col("word").isin([w["word"] for w in wanted]))
    weight = F.lit(None).cast("double")
    for row in postings.groupBy("word").count().collect():
        rarity = math.log(1 + (totals["lines"] - row["count"] + 0.5) / (row["count"] + 0.5))
        weight = F.when(F.col("word") == row["word"], rarity).otherwise(weight)
    damping = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / totals["length"])
    adds = weight * (SATURATION + 1) * F.col("times") / (F.col("times") + damping)
    best = (postings.groupBy("line_id").agg(F.round(F.sum(adds), 6).alias("score"))
            .orderBy(F.desc("score"), "line_id").limit(k).select("line_id", "score", _part("line_id").alias("part")).collect())
    if not best:
        return spark.createDataFrame([], _RESULT)
    ranks = spark.createDataFrame([(rank, r["line_id"], r["score"]) for rank, r in enumerate(best, 1)],
                                  "rank int, line_id bigint, score double")
    lines = spark.read.parquet(f"{folder}/lines").where(
        F.col("part").isin([r["part"] for r in best]) & F.col("line_id").isin([r["line_id"] for r in best]))
    return lines.join(F.broadcast(ranks), "line_id").select("rank", "line_id", "source", "line_no", "text", "score")


LINE_SEARCH_SQL = f"""
WITH split AS (SELECT *, list_filter(list_transform(list_filter(regexp_split_to_array(text, '{SQL_WHITESPACE_RUN}'),
                 lambda w: w <> ''), lambda w: trim(lower(w), '.,')), lambda w: w <> '') AS words FROM text_lines),
worded AS (SELECT *, len(words) AS length FROM split WHERE len(words) > 0),
found AS (SELECT line_id, word, length, len(list_filter(words, lambda w: w = word)) AS f
          FROM worded, (SELECT unnest(string_split('{DEFAULT_SEARCH}', ' ')) AS word) WHERE list_contains(words, word)),
rarity AS (SELECT word, ln(1 + ((SELECT count(*) FROM worded) - count(*) + 0.5) / (count(*) + 0.5)) AS idf FROM found GROUP BY word),
scored AS (SELECT line_id, round(sum(idf * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / (SELECT avg(length) FROM worded)))), 6) AS score
           FROM found JOIN rarity USING (word) GROUP BY line_id)
SELECT CAST(row_number() OVER (ORDER BY score DESC, line_id) AS INTEGER) AS rank, line_id, source, line_no, text, score
FROM scored JOIN text_lines USING (line_id) ORDER BY rank LIMIT 10"""
