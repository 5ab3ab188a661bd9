"""Ingest and output jobs: tagged multi-feed union, sequences and sinks."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.setops import union_all
from eventflow.plans.tables import read_table
from eventflow.session import new_work_dir
from eventflow.sources.files import append_text, format_line, write_per_task

# How each feed maps onto the common event shape: table, id, subject and event time.
FEEDS = {
    "visits": ("page_visits", "visit_id", "user_name", "visit_time"),
    "trades": ("trade_fills", "trade_id", "client_name", "trade_time"),
    "devices": ("device_readings", "reading_id", "device", "read_time"),
}


def tag_feed(df: DataFrame, origin: str, id_col: str, subject: str, event_time: str) -> DataFrame:
    """Map one feed (table or stream) onto the common shape, tagged with its origin."""
    return df.select(F.lit(origin).alias("origin"), F.col(id_col).cast("long").alias("event_id"),
                     F.col(subject).cast("string").alias("subject"),
                     F.col(event_time).alias("event_time"), "ingest_time", "arrival_seq")


def union_feeds(feeds: Mapping[str, tuple[DataFrame, str, str, str]]) -> DataFrame:
    """One relation from any number of named feeds, every delivery kept.

    ``feeds`` maps an origin name to ``(frame, id column, subject column, time column)``.
    Each feed keeps its own reader (and, on a stream, its own offsets).
    """
    return union_all(*[tag_feed(df, name, i, s, t) for name, (df, i, s, t) in feeds.items()])


def all_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits, trades and device readings in one tagged relation."""
    return union_feeds({name: (read_table(spark, base_dir, table), i, s, t)
                        for name, (table, i, s, t) in FEEDS.items()})


def sequence_to_visit_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integers 1..n, both ends included, where n is the number of visit deliveries."""
    n = read_table(spark, base_dir, "page_visits").count()
    return spark.range(1, n + 1).select(F.col("id").alias("value"))


def sequence_stream(spark: SparkSession, rows_per_batch: int = 1000) -> DataFrame:
    """The endless form: 0, 1, 2, ... with no gaps, from the rate source."""
    return (spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", str(rows_per_batch)).load()
            .select(F.col("value").cast("long").alias("value")))


def trades_through_writer(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every trade delivery written through a per-task user writer, then read back."""
    out_dir = out_dir or new_work_dir(spark, "trade-writer")
    cols = ["trade_id", "client_name", "amount", "trade_time", "arrival_seq"]
    write_per_task(read_table(spark, base_dir, "trade_fills").select(*cols), out_dir)
    return (spark.read.schema(", ".join(f"{c} string" for c in cols)).json(out_dir)
            .select(F.col("trade_id").cast("long"), "client_name",
                    F.col("amount").cast("long"), F.col("trade_time").cast("timestamp"),
                    F.col("arrival_seq").cast("long")))


def reading_line(df: DataFrame) -> F.Column:
    """device|reading|read_time|arrival_seq with microsecond UTC times; null is empty."""
    return format_line(F.col("device"), F.col("reading"),
                       F.date_format("read_time", "yyyy-MM-dd HH:mm:ss.SSSSSS"),
                       F.col("arrival_seq"))


def readings_as_text(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append one formatted line per reading delivery to a text folder and read it back."""
    out_dir = out_dir or new_work_dir(spark, "reading-lines")
    df = read_table(spark, base_dir, "device_readings")
    append_text(df, out_dir, reading_line(df))
    return spark.read.text(out_dir).select(F.col("value").alias("line"))


def labelled(df: DataFrame, label: str) -> DataFrame:
    """Attach a display label to each row."""
    return df.select(F.lit(label).alias("label"), *df.columns)


def _print_rows(rows) -> None:
    for row in rows:
        print(*row, sep="\t")


def show_labelled(df: DataFrame, label: str) -> DataFrame:
    """Print every row under a label, each from the task that holds it, and return the labelled rows.

    On a stream, use ``df.writeStream.format("console")`` on ``labelled(df, label)``:
    every micro-batch's new rows are printed.
    """
    out = labelled(df, label)
    if not df.isStreaming:
        out.foreachPartition(_print_rows)
    return out


def trades_on_console(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trade deliveries shown under the label 'trades'."""
    df = read_table(spark, base_dir, "trade_fills").select("trade_id", "client_name", "amount")
    return show_labelled(df, "trades")
