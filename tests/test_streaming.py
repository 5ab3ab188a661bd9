"""Streams: results independent of micro-batch splits, and restarts without loss or repeats."""

import os

import pytest
from pyspark.sql import functions as F


def _write_parts(df, path, n):
    (df.repartitionByRange(n, "arrival_seq").sortWithinPartitions("arrival_seq")
       .write.mode("overwrite").parquet(path))
    names = sorted(f for f in os.listdir(path) if f.endswith(".parquet"))
    for i, name in enumerate(names):
        os.utime(os.path.join(path, name), (1_000_000 + i, 1_000_000 + i))
    return names


@pytest.fixture(scope="module")
def readings(spark, small):
    return spark.read.parquet(f"{small}/device_readings.parquet")


def _two_deliveries(df, src, run):
    """Run a job on the first half of a feed, then on the rest, with the same folders."""
    cut = df.approxQuantile("arrival_seq", [0.5], 0.0)[0]
    df.where(F.col("arrival_seq") <= cut).write.parquet(f"{src}/part=a")
    run(ended=False)
    df.where(F.col("arrival_seq") > cut).write.parquet(f"{src}/part=b")
    return run(ended=True)


def _first_readings(spark, small):
    from eventflow.jobs.devices import readings as first_readings
    return first_readings(spark, small)


def _stream_of(spark, df, path, n):
    _write_parts(df, path, n)
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", "1").parquet(path)


def test_inactivity_timer_stream_in_event_order(spark, tmp_path):
    import datetime as dt
    # made-up readings that arrive in event-time order per device
    base = dt.datetime(2026, 3, 2)
    rows = [("a", base + dt.timedelta(seconds=s), i) for i, s in enumerate([0, 5, 30, 40])]
    rows += [("b", base + dt.timedelta(seconds=1), 10), ("z", base + dt.timedelta(seconds=500), 11)]
    df = spark.createDataFrame(rows, "device string, read_time timestamp, arrival_seq long")
    from eventflow.streaming.state import inactivity_alerts_stream
    src = str(tmp_path / "src")
    df.write.parquet(src)
    stream = spark.readStream.schema(df.schema).parquet(src)
    got = inactivity_alerts_stream(spark, stream, "device", "read_time", "arrival_seq", 10,
                                   "0 seconds", str(tmp_path / "work"))
    alerts = sorted((r["device"], r["alert_time"], r["n"]) for r in got.collect())
    assert ("a", base + dt.timedelta(seconds=15), 2) in alerts
    assert ("b", base + dt.timedelta(seconds=11), 1) in alerts


def _visits_of_ann(spark, path, seconds):
    # made-up visits of one user, and a much later one of another, by which the earlier windows close
    at = "timestamp_micros(1700006400000000 + cast(s * 1000000 AS long))"
    rows = spark.createDataFrame([("ann", float(s)) for s in seconds] + [("bob", 90_000.0)], "user_name string, s double")
    rows.selectExpr("cast(s * 1000000 AS long) visit_id", "user_name", f"{at} visit_time",
                    "cast(s * 1000000 AS long) arrival_seq").coalesce(1).write.parquet(path)
