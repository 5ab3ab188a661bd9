"""Prefix scans against plain analytic windows, across bucket boundaries and hot keys."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventflow.plans.ordering import Scan, bucket_bounds, ordered_list, prefix_scan


def _rows(n=400, seed=7):
    # made-up rows: one hot key with most rows, a few cold keys, null values and ties
    rnd = random.Random(seed)
    out = []
    for seq in range(n):
        key = "hot" if rnd.random() < 0.6 else f"k{rnd.randint(0, 5)}"
        value = None if rnd.random() < 0.05 else rnd.randint(-5, 9)
        out.append((key, seq * 3 + 1, value, rnd.randint(0, 3)))
    return out


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(_rows(), "key string, seq long, v int, t int")


def _collect(frame, cols):
    return sorted(tuple(r) for r in frame.select(*cols).collect())


@pytest.mark.parametrize("n_buckets", [1, 3, 17])
def test_keyed_scans_match_windows(df, n_buckets):
    scans = [Scan("s", "sum", "v"), Scan("c", "count", F.lit(1)), Scan("mn", "min", "v"),
             Scan("mx", "max", "v", inclusive=False), Scan("f", "first", "v"),
             Scan("l1", "lag", "v", n=1), Scan("l4", "lag", "v", n=4),
             Scan("mb", "min", F.struct("v", "seq"))]
    got = prefix_scan(df, ["key"], ["seq"], scans, n_buckets=n_buckets)
    w = Window.partitionBy("key").orderBy("seq")
    inc = w.rowsBetween(Window.unboundedPreceding, 0)
    exc = w.rowsBetween(Window.unboundedPreceding, -1)
    want = df.select("key", "seq",
                     F.sum("v").over(inc).alias("s"), F.count(F.lit(1)).over(inc).alias("c"),
                     F.min("v").over(inc).alias("mn"), F.max("v").over(exc).alias("mx"),
                     F.first("v").over(inc).alias("f"), F.lag("v", 1).over(w).alias("l1"),
                     F.lag("v", 4).over(w).alias("l4"),
                     F.min(F.struct("v", "seq")).over(inc).alias("mb"))
    cols = ["key", "seq", "s", "c", "mn", "mx", "f", "l1", "l4", "mb"]
    assert _collect(got, cols) == _collect(want, cols)


def test_scan_without_key_matches_global_window(df):
    got = prefix_scan(df, [], ["seq"], [Scan("hi", "max", "v", inclusive=False),
                                         Scan("c", "count", F.lit(1))], n_buckets=5)
    w = Window.orderBy("seq")
    want = df.select("seq", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("hi"),
                     F.count(F.lit(1)).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("c"))
    assert _collect(got, ["seq", "hi", "c"]) == _collect(want, ["seq", "hi", "c"])


def test_two_order_columns_and_null_keys(spark):
    # made-up rows: a null key, and several rows sharing the first order column
    rows = [(None, 1, 1, 5), (None, 1, 2, 6), ("a", 1, 1, 1), ("a", 2, 1, 2), ("a", 2, 2, 3),
            (None, 3, 1, 7), ("a", 3, 1, 4)]
    df = spark.createDataFrame(rows, "key string, line long, pos int, v int")
    got = prefix_scan(df, ["key"], ["line", "pos"], [Scan("s", "sum", "v")], n_buckets=3)
    got_rows = sorted(map(tuple, got.select("key", "line", "pos", "s").collect()), key=str)
    assert got_rows == sorted(
        [(None, 1, 1, 5), (None, 1, 2, 11), (None, 3, 1, 18), ("a", 1, 1, 1), ("a", 2, 1, 3),
         ("a", 2, 2, 6), ("a", 3, 1, 10)], key=str)


def test_bucket_bounds_are_sorted_and_bounded(df):
    bounds = bucket_bounds(df, "seq", 10)
    assert bounds == sorted(bounds) and len(bounds) <= 9


def test_ordered_list_follows_order_not_shuffle(spark):
    df = spark.createDataFrame([("k", 3, "c"), ("k", 1, "a"), ("k", 2, None)],
                               "key string, seq int, v string").repartition(3)
    row = df.groupBy("key").agg(ordered_list("v", "seq").alias("vs")).first()
    assert row["vs"] == ["a", None, "c"]


def test_keyed_scan_plan_has_no_single_partition_exchange(df):
    got = prefix_scan(df, ["key"], ["seq"], [Scan("s", "sum", "v")], n_buckets=4)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
