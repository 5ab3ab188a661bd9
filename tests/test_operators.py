"""Operators on small hand-built inputs with known results (keyed tuples, keyed counter,
late data, windows and joins)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventflow.operators import  rolling, windows
from eventflow.operators.routing import multicast

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def tuples(spark):
    # the keyed tuples (key, a, b) in arrival order
    rows = [("k1", 1, 1, 0), ("k1", 5, 5, 1), ("k2", 6, 6, 2), ("k2", 2, 2, 3)]
    return spark.createDataFrame(rows, "key string, a int, b long, seq long")


@pytest.fixture(scope="module")
def counter(spark):
    # the keyed counter: row n is (n % 5, n) at t = n seconds
    rows = [(n % 5, n, at(n), n) for n in range(25)]
    return spark.createDataFrame(rows, "key int, v int, ts timestamp, seq long")


def by_seq(df, *cols):
    return [tuple(r) for r in df.orderBy("seq").select(*cols).collect()]


def test_rolling_sum_keeps_first_row_fields(tuples):
    out = rolling.rolling(tuples, "key", "seq", F.col("a").cast("long"), "sum", "a_sum",
                          keep_first=["b"])
    assert by_seq(out, "key", "a_sum", "first_b") == [("k1", 1, 1), ("k1", 6, 1), ("k2", 6, 6),
                                                      ("k2", 8, 6)]


def test_rolling_min_and_min_by(tuples):
    mins = rolling.rolling(tuples, "key", "seq", "a", "min", "a_min", keep_first=["b"])
    assert by_seq(mins, "a_min", "first_b") == [(1, 1), (1, 1), (6, 6), (2, 6)]
    rows = rolling.rolling_min_by(tuples, "key", "seq", "a", ["b"])
    assert by_seq(rows, "key", "min_a", "min_b") == [("k1", 1, 1), ("k1", 1, 1), ("k2", 6, 6),
                                                     ("k2", 2, 2)]


def test_rolling_reduce(spark):
    df = spark.createDataFrame([("k1", 1, 1, 0), ("k2", 2, 2, 1), ("k1", 3, 3, 2), ("k2", 4, 3, 3)],
                               "key string, a int, b int, seq long")
    out = rolling.rolling_reduce_sum(df, "key", "seq", {"a_sum": "a", "b_sum": "b"})
    assert by_seq(out, "key", "a_sum", "b_sum") == [("k1", 1, 1), ("k2", 2, 2), ("k1", 4, 4),
                                                    ("k2", 6, 5)]


def test_multicast_routes(spark):
    df = spark.createDataFrame([(a,) for a in range(10)], "a int")
    out = multicast(df, {"main": None, "even": F.col("a") % 2 == 0, "triple": F.col("a") % 3 == 0})
    got = {r: sorted(x["a"] for x in out.where(F.col("route") == r).collect())
           for r in ("main", "even", "triple")}
    assert got == {"main": list(range(10)), "even": [0, 2, 4, 6, 8], "triple": [0, 3, 6, 9]}


def test_sessions_gap_exactly_equal_stays(spark):
    rows = [("u", at(0), 1), ("u", at(480), 2), ("u", at(961), 3), ("v", at(0), 4)]
    df = spark.createDataFrame(rows, "user string, ts timestamp, id long")
    out = windows.sessions(df, "user", "ts", "id", 480)
    got = sorted((r["user"], r["session_start"], r["n_events"]) for r in out.collect())
    assert got == [("u", at(0), 2), ("u", at(961), 1), ("v", at(0), 1)]


def test_count_trigger_drops_remainder_and_last_n(spark):
    rows = [("d", at(i), i, i) for i in range(5)]
    df = spark.createDataFrame(rows, "dev string, ts timestamp, v int, seq long")
    chunks = windows.window_count_trigger(df, "dev", "ts", "1 hour", "v", "seq", 2)
    assert sorted((r["chunk"], r["values"]) for r in chunks.collect()) == [(1, [0, 1]), (2, [2, 3])]
    last = windows.window_last_n(df, "dev", "ts", "1 hour", "v", "seq", 3)
    assert last.first()["values"] == [2, 3, 4]


def test_sliding_windows_hold_a_row_once_or_twice(spark):
    df = spark.createDataFrame([("d", dt.datetime(2026, 3, 2, 4, 0), 1)], "dev string, ts timestamp, v int")
    out = windows.window_sum(df, "dev", "ts", "v", "5 hours", "3 hours")
    assert sorted(r["window_start"].hour for r in out.collect()) == [0, 3]


def test_window_apply_runs_a_user_function_per_window(spark):
    import pandas as pd

    df = spark.createDataFrame([("d", at(1), 1), ("d", at(2), 2), ("d", at(4000), 3)],
                               "dev string, ts timestamp, v int")

    def count_rows(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"dev": pdf["dev"].iloc[:1], "n": [len(pdf)]})

    out = windows.window_apply(df, "dev", "ts", "1 hour", count_rows, "dev string, n long")
    assert sorted(r["n"] for r in out.collect()) == [1, 2]
