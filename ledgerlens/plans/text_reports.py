"""Text jobs over the note lines: word counts, top words and reading note files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import words
from ledgerlens.plans import line_index
from ledgerlens.session import new_work_dir
from ledgerlens.sources.files import read_plain_lines, read_text_files, write_text_files
from ledgerlens.sources.tables import read_text_lines


def word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct normalised word: ``word, count``."""
    return words.word_count(read_text_lines(spark, tables_dir))


def most_frequent_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``k`` most frequent words, ties by word in code point order."""
    return words.top_words(read_text_lines(spark, tables_dir))


def most_frequent_words_per_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, its ``k`` most frequent words: ``source, rank, word, count``."""
    return words.top_words_by_source(read_text_lines(spark, tables_dir))


def source_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source, the words that tell it from the others, with their counts and scores."""
    return words.characteristic_words(read_text_lines(spark, tables_dir))


def export_note_files(spark: SparkSession, tables_dir: str) -> str:
    """Write the note lines as one text file per source into a new folder and return it."""
    folder = new_work_dir(spark, "notes")
    write_text_files(read_text_lines(spark, tables_dir), folder)
    return folder


def note_file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the note lines as files, then read the files back line by line."""
    return read_text_files(spark, export_note_files(spark, tables_dir))


def note_file_word_report(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of the note files, read back as lines."""
    return words.top_words(read_plain_lines(spark, export_note_files(spark, tables_dir)), k)


def best_matching_lines(spark: SparkSession, tables_dir: str, text: str = line_index.DEFAULT_SEARCH, k: int = 10) -> DataFrame:
    """Index the note lines and return those that match a search text best."""
    folder = new_work_dir(spark, "line-index")
    line_index.build_index(read_text_lines(spark, tables_dir), folder)
    return line_index.search(spark, folder, text, k)
