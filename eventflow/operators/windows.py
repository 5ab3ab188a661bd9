"""Time windows (tumbling, sliding, session), count windows, triggers and evictors.

Time windows are epoch-aligned and half-open, and empty windows produce nothing, which is
what Spark's ``window`` gives. Window aggregates are partial-aggregated before the
shuffle; order-dependent window contents use the explicit ``seq`` column.
"""

from __future__ import annotations

from typing import Callable, Sequence

import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.plans.ordering import Scan, ordered_list, prefix_scan
from eventflow.plans.storage import materialize


def _keys(key: str | Sequence[str] | None) -> list[str]:
    if key is None:
        return []
    return [key] if isinstance(key, str) else list(key)


def with_window(df: DataFrame, ts: str, size: str, slide: str | None = None) -> DataFrame:
    """Add ``window_start`` and ``window_end`` (a row lands in every window covering it)."""
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    return (df.withColumn("_w", w)
              .withColumn("window_start", F.col("_w.start"))
              .withColumn("window_end", F.col("_w.end"))
              .drop("_w"))


def window_sum(df: DataFrame, key: str | Sequence[str] | None, ts: str, value: str,
               size: str, slide: str | None = None, out: str = "value_sum") -> DataFrame:
    """Sum per key per tumbling (or sliding, with ``slide``) window."""
    return (with_window(df, ts, size, slide)
            .groupBy(*_keys(key), "window_start", "window_end")
            .agg(F.sum(F.col(value).cast("long")).alias(out)))


def window_count(df: DataFrame, key: str | Sequence[str] | None, ts: str, size: str,
                 value: str | None = None, out: str = "n") -> DataFrame:
    """Rows (or non-null ``value``) per key per tumbling window."""
    counted = F.count(F.lit(1)) if value is None else F.count(value)
    return (with_window(df, ts, size)
            .groupBy(*_keys(key), "window_start", "window_end").agg(counted.alias(out)))


def window_min_row(df: DataFrame, key: str | Sequence[str], ts: str, size: str, value: str,
                   seq: str, fields: Sequence[str]) -> DataFrame:
    """Per key and window, the row with the least ``value``; the earliest ``seq`` wins ties.

    ``min(struct(value, seq, ...))`` is a plain aggregate, so it is reduced map-side.
    """
    probe = F.struct(F.col(value).alias("_v"), F.col(seq).alias("_s"),
                     *[F.col(f).alias(f) for f in fields])
    return (with_window(df, ts, size)
            .groupBy(*_keys(key), "window_start", "window_end")
            .agg(F.min(probe).alias("_m"))
            .select(*_keys(key), "window_start", "window_end",
                    *[F.col(f"_m.{f}").alias(f) for f in fields]))


def window_collect(df: DataFrame, key: str | Sequence[str] | None, ts: str, size: str,
                   value: Column | str, seq: str, out: str = "values") -> DataFrame:
    """All values per key and window, in ``seq`` order."""
    return (with_window(df, ts, size)
            .groupBy(*_keys(key), "window_start", "window_end")
            .agg(ordered_list(value, seq).alias(out)))


def window_last_n(df: DataFrame, key: str | Sequence[str], ts: str, size: str, value: str,
                  seq: str, n: int, out: str = "values") -> DataFrame:
    """Evictor: keep the last ``n`` arrivals of each window, listed oldest first.

    ``row_number() <= n`` over descending ``seq`` is planned with a partial
    ``WindowGroupLimit``, so at most n rows per window leave each map task.
    """
    staged = with_window(df, ts, size)
    part = [*_keys(key), "window_start", "window_end"]
    w = Window.partitionBy(*part).orderBy(F.col(seq).desc())
    return (staged.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
            .groupBy(*part).agg(ordered_list(value, seq).alias(out)))


def window_count_trigger(df: DataFrame, key: str | Sequence[str], ts: str, size: str,
                         value: str, seq: str, every: int,
                         bounds: Sequence[float] | None = None) -> DataFrame:
    """Fire-and-purge every ``every`` rows of a window; a final remainder never fires.

    Returns ``key, window_start, chunk, values``. Rows are numbered per window with a
    prefix scan, so a crowded window is spread over tasks.
    """
    staged = with_window(df, ts, size)
    part = [*_keys(key), "window_start"]
    ranked = prefix_scan(staged, part, [seq], [Scan("_rank", "count", F.lit(1))], bounds=bounds)
    chunked = ranked.withColumn("chunk", (F.floor((F.col("_rank") - 1) / every) + 1).cast("int"))
    return (chunked.groupBy(*part, "chunk")
            .agg(ordered_list(value, seq).alias("values"), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") == every).drop("_n"))


def count_window_sums(df: DataFrame, key: str | Sequence[str] | None, seq: str, value: str,
                      every: int, bounds: Sequence[float] | None = None) -> DataFrame:
    """Count trigger without purge: on every ``every``-th row, the sum since the start.

    With ``key=None`` the count runs over the whole input; the prefix scan keeps that
    distributed rather than funnelling the table into one task.
    """
    scanned = prefix_scan(df, _keys(key), [seq],
                          [Scan("position", "count", F.lit(1)),
                           Scan("value_sum", "sum", F.col(value).cast("long"))], bounds=bounds)
    return scanned.where(F.col("position") % every == 0)


def sessions(df: DataFrame, key: str | Sequence[str], ts: str, tie: str, gap_seconds: int,
             bounds: Sequence[float] | None = None) -> DataFrame:
    """Activity sessions per key: a new session begins after a gap longer than ``gap``.

    A gap of exactly ``gap`` stays in the session; ``session_end`` is the last event plus
    the gap. Planned as two prefix scans in event-time order (previous event time, then
    the running number of session starts) and a partial-aggregated group-by, so one key
    with a third of the rows is still spread over every task.
    """
    keys = _keys(key)
    prev = prefix_scan(df, keys, [ts, tie], [Scan("_prev_ts", "lag", ts, n=1)], bounds=bounds)
    prev = materialize(prev.select(*keys, ts, tie, "_prev_ts"), "session-gaps")
    starts = prev.withColumn(
        "_starts", (F.col("_prev_ts").isNull() |
                    (F.unix_micros(ts) - F.unix_micros("_prev_ts") > gap_seconds * 1_000_000))
        .cast("long"))
    numbered = prefix_scan(starts, keys, [ts, tie], [Scan("_session", "sum", "_starts")],
                           bounds=bounds)
    return (numbered.groupBy(*keys, "_session")
            .agg(F.min(ts).alias("session_start"),
                 (F.max(ts) + F.expr(f"INTERVAL {gap_seconds} SECONDS")).alias("session_end"),
                 F.count(F.lit(1)).alias("n_events"))
            .drop("_session"))


def window_apply(df: DataFrame, key: str | Sequence[str], ts: str, size: str,
                 fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Hand each key's window (bounds and all rows) to a user function.

    ``fn`` receives one pandas frame per key and window, with ``window_start`` and
    ``window_end`` columns, and returns rows of ``schema``. Use built-in aggregates when
    they express the result; this is the path for logic they cannot.
    """
    staged = with_window(df, ts, size)
    return staged.groupBy(*_keys(key), "window_start", "window_end").applyInPandas(fn, schema)
