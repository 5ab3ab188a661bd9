"""Jobs over the sensor feed ``device_readings``.

Each job takes a session and the folder holding the tables and returns a DataFrame.
Readings arrive at least once; jobs keep each reading's first delivery and take a
device's rows in ``arrival_seq`` order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.text import join_list
from eventflow.functions.timefmt import epoch_millis
from eventflow.functions.values import append_value, element, is_multiple, wrap
from eventflow.operators import lateness, rolling, state, windows
from eventflow.operators.routing import multicast, partition_by_key, write_routes
from eventflow.plans.dedup import first_delivery
from eventflow.plans.ordering import table_bounds
from eventflow.plans.storage import materialize
from eventflow.plans.tables import read_table
from eventflow.session import new_work_dir

TABLE = "device_readings"


def readings(spark: SparkSession, base_dir: str, need_reading: bool = True,
             need_time: bool = False) -> DataFrame:
    """First delivery of each reading, optionally without null readings or times.

    The null filters apply to the first delivery: a re-sent delivery does not stand in
    for a first one whose reading was missing.
    """
    df = first_delivery(read_table(spark, base_dir, TABLE), "reading_id")
    if need_reading:
        df = df.where(F.col("reading").isNotNull())
    if need_time:
        df = df.where(F.col("read_time").isNotNull())
    return df


def seq_bounds(spark: SparkSession, base_dir: str, column: str = "arrival_seq") -> list[float]:
    """Bucket boundaries for order-dependent scans, from one column of the raw table."""
    raw = read_table(spark, base_dir, TABLE)
    return table_bounds(raw, f"{base_dir}/{TABLE}", column)


# --- rolling aggregates -----------------------------------------------------------

def rolling_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running sum of readings per device; other fields keep the device's first row."""
    df = readings(spark, base_dir)
    out = rolling.rolling(df, "device", "arrival_seq", F.col("reading").cast("long"), "sum",
                          "running_sum", keep_first=["read_time"],
                          bounds=seq_bounds(spark, base_dir))
    return out.select("arrival_seq", "device", "running_sum",
                      F.col("first_read_time").alias("first_read_time"))


def rolling_min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running minimum of readings per device; other fields keep the device's first row."""
    df = readings(spark, base_dir)
    out = rolling.rolling(df, "device", "arrival_seq", "reading", "min", "running_min",
                          keep_first=["read_time"], bounds=seq_bounds(spark, base_dir))
    return out.select("arrival_seq", "device", "running_min", "first_read_time")


def rolling_min_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every reading, the whole row holding the device's running minimum."""
    df = readings(spark, base_dir)
    out = rolling.rolling_min_by(df, "device", "arrival_seq", "reading",
                                 ["reading_id", "read_time"], bounds=seq_bounds(spark, base_dir))
    return out.select("arrival_seq", "device", "min_reading_id", "min_reading", "min_read_time")


# --- keyed state ------------------------------------------------------------------

def accumulate_reset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum per device; emit and restart whenever the sum modulo 10 is at least 6."""
    out = state.accumulate_reset(readings(spark, base_dir), "device", "arrival_seq", "reading",
                                 bounds=seq_bounds(spark, base_dir))
    return out.select("device", "arrival_seq", "emitted_sum")


def batches_of_three(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device's readings in full groups of three; the incomplete tail is held back."""
    out = state.batch_n(readings(spark, base_dir), "device", "arrival_seq", "reading", 3,
                        bounds=seq_bounds(spark, base_dir))
    return out.select("device", F.col("group_no").cast("long").alias("group_no"),
                      F.col("values").alias("readings"),
                      F.col("last_seq").alias("last_arrival_seq"))


def previous_reading(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each reading after a device's first, the device's preceding reading."""
    out = state.previous_value(readings(spark, base_dir), "device", "arrival_seq", "reading",
                               out="previous_reading", bounds=seq_bounds(spark, base_dir))
    return out.select("device", "arrival_seq", "previous_reading")


def running_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """The device and its 64-bit running sum for every reading."""
    out = state.running_total(readings(spark, base_dir), "device", "arrival_seq", "reading",
                              bounds=seq_bounds(spark, base_dir))
    return out.select("device", "arrival_seq", "running_sum")


def running_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Aggregating state: integer readings widened into a 64-bit total, emitted per row."""
    out = state.running_total(readings(spark, base_dir), "device", "arrival_seq", "reading",
                              out="total", bounds=seq_bounds(spark, base_dir))
    return out.select("device", "arrival_seq", "total")


def expiring_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running sum forgotten 6 hours (ingest clock) after its last update; readings
    strictly between 10 and 20 bypass the state and emit themselves."""
    df = readings(spark, base_dir)
    bypass = (F.col("reading") > 10) & (F.col("reading") < 20)
    out = state.ttl_sum(df, "device", "arrival_seq", "reading", "ingest_time", 6 * 3600,
                        bypass, bounds=seq_bounds(spark, base_dir))
    return out.select("device", "arrival_seq", "value", "bypass")


def inactivity_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert after 10 hours of event-time silence per device, with its lifetime count."""
    df = readings(spark, base_dir, need_reading=False, need_time=True)
    out = state.inactivity_alerts(df, "device", "read_time", "arrival_seq", 10 * 3600,
                                  bounds=seq_bounds(spark, base_dir, "read_time"))
    return out.select("device", "alert_time", "n")


def trailing_ten(spark: SparkSession, base_dir: str) -> DataFrame:
    """Oldest, newest and size of each device's buffer of its latest ten readings."""
    out = state.trailing_buffer(readings(spark, base_dir), "device", "arrival_seq", "reading",
                                10, bounds=seq_bounds(spark, base_dir))
    return out.select("device", "arrival_seq", F.col("first_value").alias("first_reading"),
                      F.col("last_value").alias("last_reading"), "size")


# --- windows ----------------------------------------------------------------------

def tumbling_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of readings per device per 3-hour tumbling window."""
    df = readings(spark, base_dir, need_time=True)
    return windows.window_sum(df, "device", "read_time", "reading", "3 hours",
                              out="reading_sum")


def sliding_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of readings per device over 5-hour windows starting every 3 hours."""
    df = readings(spark, base_dir, need_time=True)
    return windows.window_sum(df, "device", "read_time", "reading", "5 hours", "3 hours",
                              out="reading_sum")


def every_third_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """On every third reading of a device, the device's sum since its first reading."""
    out = windows.count_window_sums(readings(spark, base_dir), "device", "arrival_seq",
                                    "reading", 3, bounds=seq_bounds(spark, base_dir))
    return out.select("device", "arrival_seq", "position",
                      F.col("value_sum").alias("reading_sum"))


def every_third_sum_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """On every third reading of the whole feed, the sum of all readings so far."""
    out = windows.count_window_sums(readings(spark, base_dir), None, "arrival_seq",
                                    "reading", 3, bounds=seq_bounds(spark, base_dir))
    return out.select("arrival_seq", "position", F.col("value_sum").alias("reading_sum"))


def labels_per_half_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """All label lists of every device per 30-minute window, concatenated in arrival
    order, with the read time of the window's first arrival."""
    df = readings(spark, base_dir, need_reading=False, need_time=True)
    staged = windows.with_window(df, "read_time", "30 minutes")
    from eventflow.plans.ordering import ordered_list
    return (staged.groupBy("window_start", "window_end")
            .agg(F.min_by("read_time", "arrival_seq").alias("first_read_time"),
                 F.flatten(ordered_list(F.coalesce(F.col("labels"), F.array().cast("array<string>")),
                                        "arrival_seq")).alias("labels")))


def _five_hour_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings(spark, base_dir, need_time=True)


def smallest_per_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row with the least reading per device per 5-hour window (earliest wins ties)."""
    out = windows.window_min_row(_five_hour_readings(spark, base_dir), "device", "read_time",
                                 "5 hours", "reading", "arrival_seq",
                                 ["reading_id", "reading", "read_time"])
    return out.select("device", "window_start", "reading_id", "reading", "read_time")


def smallest_per_window_ms(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``smallest_per_window``, with the window start in epoch milliseconds."""
    out = windows.window_min_row(_five_hour_readings(spark, base_dir), "device", "read_time",
                                 "5 hours", "reading", "arrival_seq", ["reading_id", "reading"])
    return out.select("device", epoch_millis("window_start").alias("window_start_ms"),
                      "reading_id", "reading")


def window_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum, count and an underscore-prefixed trail of readings per device per 5 hours."""
    from eventflow.plans.ordering import ordered_list
    staged = windows.with_window(_five_hour_readings(spark, base_dir), "read_time", "5 hours")
    return (staged.groupBy("device", "window_start")
            .agg(F.sum(F.col("reading").cast("long")).alias("reading_sum"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.array_join(ordered_list(F.concat(F.lit("_"), F.col("reading").cast("string")),
                                           "arrival_seq"), "").alias("trail")))


def window_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per device and 5-hour window, with the window bounds."""
    out = windows.window_count(_five_hour_readings(spark, base_dir), "device", "read_time",
                               "5 hours", out="n_rows")
    return out.select("device", "window_start", "window_end", "n_rows")


def window_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every reading per device and 5-hour window, in arrival order."""
    out = windows.window_collect(_five_hour_readings(spark, base_dir), "device", "read_time",
                                 "5 hours", "reading", "arrival_seq", out="readings")
    return out.select("device", "window_start", "readings")


def window_last_three(spark: SparkSession, base_dir: str) -> DataFrame:
    """The readings of the last three arrivals of each device's 5-hour window."""
    out = windows.window_last_n(_five_hour_readings(spark, base_dir), "device", "read_time",
                                "5 hours", "reading", "arrival_seq", 3, out="readings")
    return out.select("device", "window_start", "readings")


def window_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Within each device's 5-hour window, the readings in full chunks of two."""
    out = windows.window_count_trigger(_five_hour_readings(spark, base_dir), "device",
                                       "read_time", "5 hours", "reading", "arrival_seq", 2,
                                       bounds=seq_bounds(spark, base_dir))
    return out.select("device", "window_start", "chunk", F.col("values").alias("readings"))


# --- progress and late data ---------------------------------------------------------

def _timed(spark: SparkSession, base_dir: str) -> DataFrame:
    return readings(spark, base_dir, need_reading=False, need_time=True)


def bounded_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each reading with the progress marker in force when it arrives (bound 0 s)."""
    out = lateness.progress(_timed(spark, base_dir), "read_time", "arrival_seq",
                            bounds=seq_bounds(spark, base_dir))
    return out.select("reading_id", "arrival_seq", "read_time", "watermark")


def marked_watermark(spark: SparkSession, base_dir: str) -> DataFrame:
    """Progress advanced only by marker rows (labels present and without 'late')."""
    df = _timed(spark, base_dir).withColumn(
        "is_marker", F.col("labels").isNotNull() &
        ~F.coalesce(F.array_contains("labels", "late"), F.lit(False)))
    out = lateness.progress(df, "read_time", "arrival_seq", out="progress",
                            marker=F.col("is_marker"), bounds=seq_bounds(spark, base_dir))
    return out.select("reading_id", "arrival_seq", "is_marker", "progress")


def _classified(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings with window and lateness class, written once: the revisions read it twice."""
    classified = lateness.classify_lateness(
        _timed(spark, base_dir).select("reading_id", "device", "reading", "read_time",
                                       "arrival_seq"),
        "read_time", "arrival_seq", "30 minutes", 15 * 60, bounds=seq_bounds(spark, base_dir))
    return materialize(classified, "late-classes")


def on_time_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """30-minute window totals over all devices that discard rows after their window closed."""
    out = lateness.on_time_totals(_classified(spark, base_dir), "reading")
    return out.select("window_start", "window_end", "n_rows",
                      F.col("value_sum").alias("reading_sum"))


def late_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """30-minute window totals kept open 15 minutes; each late row re-emits the result."""
    out = lateness.late_revisions(_classified(spark, base_dir), "reading", "arrival_seq",
                                  bounds=seq_bounds(spark, base_dir))
    return out.select("window_start", "revision", "n_rows",
                      F.col("value_sum").alias("reading_sum"))


def too_late_readings(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Readings beyond the allowed lateness, written to their own sink and read back.

    The main result (the revisions) and the side output come from one classification;
    both are written, the side output to ``<out_dir>/late``.
    """
    classified = _classified(spark, base_dir)
    out_dir = out_dir or new_work_dir(spark, "late-side-output")
    side = lateness.late_rows(classified).select(
        "reading_id", "device", "read_time", "arrival_seq", "window_start")
    main = lateness.late_revisions(classified, "reading", "arrival_seq",
                                   bounds=seq_bounds(spark, base_dir))
    main.write.parquet(f"{out_dir}/main")
    side.write.parquet(f"{out_dir}/late")
    return spark.read.parquet(f"{out_dir}/late")


# --- row-wise functions and routing ---------------------------------------------------

def rendered(spark: SparkSession, base_dir: str) -> DataFrame:
    """device:reading:labels as one text value (null reading as 'null')."""
    df = readings(spark, base_dir, need_reading=False)
    text = F.concat(F.col("device"), F.lit(":"),
                    F.coalesce(F.col("reading").cast("string"), F.lit("null")), F.lit(":"),
                    join_list("labels", ","))
    return df.select("reading_id", text.alias("text"))


def list_ops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wrap the reading in a list, append the device to the labels, read the first label."""
    df = readings(spark, base_dir, need_reading=False)
    return df.select("reading_id", wrap("reading").alias("wrapped"),
                     append_value("labels", "device").alias("tags"),
                     element("labels", 0).alias("first_label"))


def even_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readings whose value is even (negative evens included)."""
    df = readings(spark, base_dir)
    return df.where(is_multiple("reading", 2)).select("reading_id", "device", "reading",
                                                       "read_time")


def routed_copies(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each reading copied to every matching route (main, even, triple), written to one
    folder per route in a single pass and read back."""
    df = readings(spark, base_dir).select("reading_id", "reading")
    routed = multicast(df, {"main": None, "even": is_multiple("reading", 2),
                            "triple": is_multiple("reading", 3)})
    out_dir = out_dir or new_work_dir(spark, "routes")
    write_routes(routed, out_dir)
    return spark.read.parquet(out_dir).select("reading_id", "route", "reading")


def fan_out(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One read of the feed into two sinks: every reading, and error readings (-1).

    Both branches come from a single scan written once, partitioned by branch, so each
    branch is its own folder table; the result is their union read back.
    """
    df = readings(spark, base_dir, need_reading=False).select("reading_id", "device", "reading")
    branched = multicast(df, {"all": None, "errors": F.col("reading") == -1}, route_col="branch")
    out_dir = out_dir or new_work_dir(spark, "fan-out")
    write_routes(branched, out_dir, route_col="branch")
    return spark.read.parquet(out_dir).select("branch", "reading_id", "device", "reading")


def by_device(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every delivery, unchanged, hash-partitioned so each device sits in one partition."""
    df = read_table(spark, base_dir, TABLE)
    return partition_by_key(df, "device").select(
        "reading_id", "device", "reading", "labels", "read_time", "ingest_time", "arrival_seq")


def error_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive error readings (-1) per device, in arrival order.

    Each maximal run of a device's consecutive -1 readings is one row: its first and last
    arrival_seq, the number of readings in it and the read times at both ends. A running
    count of non-error readings numbers the runs (one prefix scan); the runs are then
    aggregated, so a device with very many readings is still spread over every task.
    """
    df = readings(spark, base_dir)
    numbered = rolling.rolling(df, "device", "arrival_seq",
                               (F.col("reading") != -1).cast("long"), "sum", "_island",
                               bounds=seq_bounds(spark, base_dir))
    errors = numbered.where(F.col("reading") == -1)
    return (errors.groupBy("device", "_island")
            .agg(F.min("arrival_seq").alias("first_arrival_seq"),
                 F.max("arrival_seq").alias("last_arrival_seq"),
                 F.count(F.lit(1)).alias("n_errors"),
                 F.min_by("read_time", "arrival_seq").alias("first_read_time"),
                 F.max_by("read_time", "arrival_seq").alias("last_read_time"))
            .drop("_island"))
