"""Word normalisation for text lines.

A line is split on runs of whitespace, empty pieces are dropped, each piece is
lower-cased and '.' and ',' are stripped from both ends. A piece made only of
those marks becomes the empty word, which is counted like any other word.
Other punctuation stays, so ``(bar)`` and ``a.b`` are words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the information separators U+001C..U+001F: the same
# 29 characters Python's str.split() splits on.
WHITESPACE_RUN = r"(?U)[\s\x{1C}-\x{1F}]+"

# Characters stripped from both ends of each piece.
EDGE_MARKS = ".,"


def normalized_words(text: Column | str = "text") -> Column:
    """Array of the normalised words of a line; null for a null line."""
    t = F.col(text) if isinstance(text, str) else text
    pieces = F.filter(F.split(t, WHITESPACE_RUN, -1), lambda p: p != F.lit(""))
    return F.transform(pieces, lambda p: F.btrim(F.lower(p), F.lit(EDGE_MARKS)))


def explode_words(df, text: str = "text", keep: tuple[str, ...] = ()):
    """One row per word occurrence, with ``word`` and the ``keep`` columns."""
    return df.select(*keep, F.explode(normalized_words(text)).alias("word"))


# DuckDB spelling: RE2 has no Unicode \s, so the 29 characters are listed.
SQL_WHITESPACE_RUN = (
    "[\\x{9}-\\x{d}\\x{1c}-\\x{20}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+"
)
SQL_WORDS = (
    "(SELECT trim(lower(w), '.,') AS word "
    f"FROM (SELECT unnest(regexp_split_to_array(text, '{SQL_WHITESPACE_RUN}')) AS w FROM text_lines) "
    "WHERE w <> '')"
)
