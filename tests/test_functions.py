"""Column functions: tokenising, strict parsing, arithmetic, CSV fields, file round trips."""

import datetime as dt

from pyspark.sql import functions as F

from eventflow.functions.text import char_count, piece_count, strict_int, tokenize, unicode_trim
from eventflow.functions.values import safe_ratio
from eventflow.sources.files import append_delimited, read_delimited, split_csv_fields


def _one(spark, expr, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("y")).first()["y"]


def test_unicode_trim_removes_tabs_and_ideographic_spaces(spark):
    assert _one(spark, unicode_trim("x"), "\t　 ab c  ") == "ab c"


def test_tokenize_keeps_or_drops_empty_pieces(spark):
    assert _one(spark, tokenize("x", ".", lower=True), "A. b..") == ["a", "b", "", ""]
    assert _one(spark, tokenize("x", ".", drop_empty=True, lower=True), "A. b..") == ["a", "b"]
    assert _one(spark, tokenize("x", "."), "") == [""]


def test_literal_separator_is_not_a_pattern(spark):
    assert _one(spark, tokenize("x", "#", trim=True, drop_empty=True), "a#.#b") == ["a", ".", "b"]


def test_counts_code_points_and_pieces(spark):
    assert _one(spark, char_count("x"), "é🚀") == 2
    assert _one(spark, piece_count("x", " "), " a  b ") == 5


def test_strict_int(spark):
    values = ["12", "-3", " 4", "4.0", "2147483648", "", "x1"]
    df = spark.createDataFrame([(v,) for v in values], "x string")
    assert [r["y"] for r in df.select(strict_int("x").alias("y")).collect()] == \
        [12, -3, None, None, None, None, None]


def test_safe_ratio_is_null_on_zero(spark):
    df = spark.createDataFrame([(5, 0), (5, None), (6, 4)], "a long, b int")
    assert [r["y"] for r in df.select(safe_ratio("a", "b").alias("y")).collect()] == [None, None, 1.5]


def test_csv_fields_with_quotes(spark):
    lines = ['a,b,c', '"x, y",3,"q""t"', 'a,"open,1', 'a,,', '']
    df = spark.createDataFrame([(v,) for v in lines], "x string")
    got = [r["y"] for r in df.select(split_csv_fields(F.col("x")).alias("y")).collect()]
    assert got == [["a", "b", "c"], ["x, y", "3", 'q"t'], None, ["a", "", ""], [""]]


def test_pipe_table_round_trip(spark, tmp_path):
    # made-up member rows with separators, quotes, blanks and non-ASCII text
    rows = [("Ann | Lee", 31, ' "x" '), (" Zoë ", 40, None), ("a,b", 55, "漢字")]
    df = spark.createDataFrame(rows, "name string, age int, city string")
    path = str(tmp_path / "pipe")
    append_delimited(df, path)
    back = read_delimited(spark, path, "name STRING, age INT, city STRING")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    append_delimited(df, path)
    assert read_delimited(spark, path, "name STRING, age INT, city STRING").count() == 6
