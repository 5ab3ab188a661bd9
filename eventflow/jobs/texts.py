"""Jobs over lines of text files (``text_lines``) and the small side file ``banner_lines``."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.text import byte_count, char_count, contains, piece_count, \
    starts_with, tokenize
from eventflow.functions.udfs import map_partitions_with_resource
from eventflow.operators import rolling
from eventflow.operators.routing import apply_params, int_tokens_above, prefix_lines, \
    short_text_routing, side_file_prefix
from eventflow.plans.ordering import table_bounds
from eventflow.plans.tables import read_table
from eventflow.session import new_work_dir

TABLE = "text_lines"


def lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words across all lines: split on '.', trimmed, lower-cased, empty words kept."""
    return rolling.word_count(lines(spark, base_dir), "line")


def word_count_rolling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each token occurrence with its word's count so far, in (line_id, position) order."""
    df = lines(spark, base_dir)
    bounds = table_bounds(df, f"{base_dir}/{TABLE}", "line_id")
    return rolling.word_count_rolling(df, "line", "line_id", bounds=bounds)


def tokens_per_line(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line's '.'-separated tokens, trimmed, lower-cased, empty ones dropped."""
    return lines(spark, base_dir).select(
        "line_id", tokenize("line", ".", trim=True, drop_empty=True, lower=True).alias("tokens"))


def measures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length, space-separated piece count, prefix 'ka' and substring 'lo' of each line."""
    return lines(spark, base_dir).select(
        "line_id", char_count("line").alias("n_chars"),
        piece_count("line", " ").alias("n_words"),
        starts_with("line", "ka").alias("has_prefix"), contains("line", "lo").alias("has_part"))


def integers_above_three(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer tokens (split on single spaces) greater than 3, with their positions."""
    return int_tokens_above(lines(spark, base_dir), "line", 3, keep=["line_id"])


def sentence_routing(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines under 20 characters to a reject output, the rest with a word count.

    One read, one pass: the routed lines are written once, partitioned by route, so the
    rejected lines land in their own folder table. The result is read back.
    """
    routed = short_text_routing(lines(spark, base_dir), "line", 20)
    out_dir = out_dir or new_work_dir(spark, "sentence-routes")
    routed.select("line_id", "route", "n_words").write.mode("errorifexists") \
        .partitionBy("route").parquet(out_dir)
    return spark.read.parquet(out_dir).select("line_id", "route", "n_words")


def banner_prefixed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line prefixed with the side file's contents and a space."""
    prefix = side_file_prefix(read_table(spark, base_dir, "banner_lines"), "line_no", "text")
    return prefix_lines(lines(spark, base_dir), "line", prefix).select("line_id", "line")


def with_job_params(spark: SparkSession, base_dir: str, **params: str) -> DataFrame:
    """Lines prefixed with job parameters 'prefix' and 'second' (defaults 'aaa', 's')."""
    out = apply_params(lines(spark, base_dir), "line", params,
                       defaults={"prefix": "aaa", "second": "s"})
    return out.select("line_id", "line")


def measured_per_task(spark: SparkSession, base_dir: str) -> DataFrame:
    """A per-task transform with set-up and tear-down: code points and UTF-8 bytes per line."""
    def measure(pdf: pd.DataFrame, _resource: object) -> pd.DataFrame:
        text = pdf["line"].astype(str)
        return pd.DataFrame({
            "line_id": pdf["line_id"].astype("int64"),
            "n_chars": text.str.len().astype("int32"),
            "n_bytes": text.map(lambda s: len(s.encode("utf-8", "surrogatepass"))).astype("int32"),
        })

    return map_partitions_with_resource(
        lines(spark, base_dir).select("line_id", "line"), measure,
        "line_id bigint, n_chars int, n_bytes int",
        open_fn=lambda: {"opened": True}, close_fn=lambda r: r.clear())


def measured_builtin(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same measures from built-in expressions."""
    return lines(spark, base_dir).select("line_id", char_count("line").alias("n_chars"),
                                         byte_count("line").alias("n_bytes"))
