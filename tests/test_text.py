"""Word normalisation and text files read back line by line."""

from collections import Counter

from ledgerlens.operators import words
from ledgerlens.sources import schemas
from ledgerlens.sources.files import read_text_files, write_text_files


def counts(spark, lines):
    df = spark.createDataFrame([(t,) for t in lines], "text string")
    return {r.word: r["count"] for r in words.word_count(df).collect()}


def python_words(lines):
    out = Counter()
    for line in lines:
        for piece in (line or "").split():
            out[piece.lower().strip(".,")] += 1
    return dict(out)


def test_punctuation_and_empty_word(spark):
    assert counts(spark, ["Foo, foo. ... a.b (Bar)."]) == {"foo": 2, "": 1, "a.b": 1, "(bar)": 1}


def test_empty_null_and_blank_lines_give_nothing(spark):
    assert counts(spark, ["", None, "   ", "\t"]) == {}


def test_unicode_separators_split_words(spark):
    lines = ["a b", "c　d", "e f", "g\x1ch\x1di\x1ej\x1fk", "l\tm", "n​o"]
    assert counts(spark, lines) == python_words(lines)


def test_matches_python_split_on_mixed_text(spark):
    # Made-up lines mixing cases, accents, separators and punctuation.
    lines = ["Ébène, ÉBÈNE. àlà", "Über über ÜBER", "x..y,, ,,z.. (q)", "İstanbul ΣΊΣΥΦΟΣ"] * 3
    assert counts(spark, lines) == python_words(lines)


def test_counts_sum_to_pieces(spark):
    lines = ["a b c", " a  ", "...", "b,"]
    assert sum(counts(spark, lines).values()) == 6


def test_top_words_ties_by_word(spark):
    df = spark.createDataFrame([("b a c b a c d",)], "text string")
    assert [(r.word, r["count"]) for r in words.top_words(df, 3).collect()] == [("a", 2), ("b", 2), ("c", 2)]


def test_text_files_round_trip_exactly(spark, scratch):
    rows = [(1, "dir/one.txt", 1, "first line"), (2, "dir/one.txt", 2, None), (3, "dir/one.txt", 3, "  padded \r"),
            (4, "dir/one.txt", 4, ""), (5, "two, =%.txt", 1, "ünïcödé text"), (6, "2024", 1, "x")]
    lines = spark.createDataFrame(rows, schemas.TEXT_LINES)
    write_text_files(lines, scratch + "/notes")
    back = {(r.source, r.line_no): r.text for r in read_text_files(spark, scratch + "/notes").collect()}
    assert back == {(s, n): (t or "") for _, s, n, t in rows}


def test_line_numbers_exact_when_file_is_split(spark, scratch):
    text = [(i, "big.txt", i, f"line {i} " + "x" * (i % 17)) for i in range(1, 5001)]
    write_text_files(spark.createDataFrame(text, schemas.TEXT_LINES), scratch + "/big")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        back = read_text_files(spark, scratch + "/big")
        assert back.rdd.getNumPartitions() > 1
        got = {r.line_no: r.text for r in back.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {n: t for _, _, n, t in text}


def test_no_line_is_lost_when_split_sizes_change_before_the_read(spark, scratch):
    text = [(i, "big.txt", i, f"line {i} " + "x" * (i % 17)) for i in range(1, 5001)]
    write_text_files(spark.createDataFrame(text, schemas.TEXT_LINES), scratch + "/big")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for while_building, while_reading in (("4096", "9000"), ("9000", "4096"), (old, "4096")):
            spark.conf.set("spark.sql.files.maxPartitionBytes", while_building)
            back = read_text_files(spark, scratch + "/big")
            spark.conf.set("spark.sql.files.maxPartitionBytes", while_reading)
            assert sorted((r.line_no, r.text) for r in back.collect()) == [(n, t) for _, _, n, t in text]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_missing_text_path_uses_fallback_only_when_given(spark, scratch):
    import pytest
    from ledgerlens.sources.files import read_lines_or
    lines = read_lines_or(spark, scratch + "/missing", ["one line", "two, lines."])
    assert [(r.line_no, r.text) for r in lines.orderBy("line_no").collect()] == [(1, "one line"), (2, "two, lines.")]
    with pytest.raises(Exception):
        read_lines_or(spark, scratch + "/missing")
