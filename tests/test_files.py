"""File readers on small files with hand-worked results."""

import os
import time

from eventflow.functions.text import strict_int
from eventflow.sources.files import read_text_folder


def test_final_empty_lines_are_kept(spark, tmp_path):
    (tmp_path / "a.txt").write_text("p\nq\n\n")
    rows = read_text_folder(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in rows] == [(1, "p"), (2, "q"), (3, "")]


def test_one_large_file_is_numbered_over_several_tasks(spark, tmp_path):
    lines = [f"{i}\r" if i % 7 else "" for i in range(5000)]
    for name in ("a.txt", "b.txt"):
        (tmp_path / name).write_text("\n".join(lines) + "\n", newline="")
    (tmp_path / "empty.txt").write_text("")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 10
        rows = read_text_folder(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, rows)) == sorted((f"/{f}.txt", i + 1, line) for f in "ab" for i, line in enumerate(lines))


def test_only_digits_are_an_integer(spark):
    texts = spark.createDataFrame([("9",), ("9\r",), ("9\n",), ("-4",), ("",)], "t string")
    assert [r[0] for r in texts.select(strict_int("t")).collect()] == [9, None, None, -4, None]
