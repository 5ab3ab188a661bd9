"""Keyed state on streams with ``transformWithStateInPandas``: checkpointed buffers, folds
and event-time timers.

Each processor sorts a key's rows of one micro-batch by arrival order (a key's rows can
come as several frames) and continues from the state left by earlier batches, so the
output does not depend on how the stream is cut into batches as long as arrival order
rises from batch to batch. State lives in the query's checkpoint: a stopped query
restarted on the same checkpoint continues with the same buffers, sums and timers.
"""

from __future__ import annotations

from typing import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from eventflow.session import configure
from eventflow.streaming.jobs import file_stream, first_deliveries


def _frames(rows) -> pd.DataFrame:
    return pd.concat(list(rows), ignore_index=True)


class TrailingBuffer(StatefulProcessor):
    """The latest ``size`` values per key: oldest, newest and size for every row."""

    def __init__(self, key: str, seq: str, value: str, size: int = 10):
        self.key, self.seq, self.value, self.size = key, seq, value, size

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.buffer = handle.getListState("buffer", "v int")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _frames(rows).sort_values(self.seq)
        buf = [int(t[0]) for t in self.buffer.get()] if self.buffer.exists() else []
        firsts, lasts, sizes = [], [], []
        for v in pdf[self.value].astype("int64"):
            buf.append(int(v))
            if len(buf) > self.size:
                buf = buf[-self.size:]
            firsts.append(buf[0])
            lasts.append(buf[-1])
            sizes.append(len(buf))
        self.buffer.put([(v,) for v in buf])
        yield pd.DataFrame({self.key: pdf[self.key].to_numpy(),
                            self.seq: pdf[self.seq].astype("int64").to_numpy(),
                            "first_value": np.array(firsts, dtype="int32"),
                            "last_value": np.array(lasts, dtype="int32"),
                            "size": np.array(sizes, dtype="int32")})

    def close(self) -> None:
        pass


class AccumulateReset(StatefulProcessor):
    """Sum per key; emit the sum and restart when ``sum % modulus >= threshold``
    (remainder with the sign of the sum)."""

    def __init__(self, key: str, seq: str, value: str, modulus: int = 10, threshold: int = 6):
        self.key, self.seq, self.value = key, seq, value
        self.modulus, self.threshold = modulus, threshold

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.total = handle.getValueState("total", "total long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _frames(rows).sort_values(self.seq)
        total = int(self.total.get()[0]) if self.total.exists() else 0
        out_s, out_v = [], []
        for s, v in zip(pdf[self.seq].astype("int64"), pdf[self.value].astype("int64")):
            total += int(v)
            if int(np.fmod(total, self.modulus)) >= self.threshold:
                out_s.append(int(s))
                out_v.append(total)
                total = 0
        self.total.update((total,))
        if not out_s:
            return
        yield pd.DataFrame({self.key: [key[0]] * len(out_s),
                            self.seq: np.array(out_s, dtype="int64"),
                            "emitted_sum": np.array(out_v, dtype="int64")})

    def close(self) -> None:
        pass


class InactivityTimer(StatefulProcessor):
    """Alert when a key has been silent for ``timeout`` of event time, with its lifetime
    count. Gaps between rows are reported while reading rows; the final silence is
    reported by an event-time timer once the watermark passes it. The last reported
    silence is kept in state, so a restart never reports it twice."""

    def __init__(self, key: str, ts: str, seq: str, timeout_seconds: int):
        self.key, self.ts, self.seq = key, ts, seq
        self.timeout_us = timeout_seconds * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("activity", "n long, last_us long, reported_us long")

    def _emit(self, key, alert_us: list[int], counts: list[int]) -> pd.DataFrame:
        return pd.DataFrame({self.key: [key[0]] * len(counts),
                             "alert_time": pd.to_datetime(np.array(alert_us, dtype="int64"),
                                                          unit="us"),
                             "n": np.array(counts, dtype="int64")})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _frames(rows).sort_values([self.ts, self.seq])
        n, last_us, reported_us = self.state.get() if self.state.exists() else (0, None, None)
        alert_us, counts = [], []
        for t in pdf[self.ts]:
            t_us = int(pd.Timestamp(t).value // 1000)
            if last_us is not None and t_us - last_us > self.timeout_us and reported_us != last_us:
                alert_us.append(last_us + self.timeout_us)
                counts.append(int(n))
            n += 1
            if last_us is None or t_us >= last_us:
                if last_us is not None:
                    self.handle.deleteTimer(last_us // 1000 + self.timeout_us // 1000)
                last_us = t_us
        self.handle.registerTimer(last_us // 1000 + self.timeout_us // 1000)
        self.state.update((int(n), int(last_us), reported_us))
        if counts:
            yield self._emit(key, alert_us, counts)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        n, last_us, reported_us = self.state.get()
        if reported_us == last_us:
            return
        self.state.update((int(n), int(last_us), int(last_us)))
        yield self._emit(key, [last_us + self.timeout_us], [int(n)])

    def close(self) -> None:
        pass


def _run_keyed(spark: SparkSession, stream: DataFrame, key: str, processor: StatefulProcessor,
               schema: str, out: str, checkpoint: str, time_mode: str = "None",
               trigger: Mapping[str, object] | None = None) -> DataFrame:
    configure(spark)
    result = stream.groupBy(key).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=schema, outputMode="Append",
        timeMode=time_mode)
    q = (result.writeStream.outputMode("append").format("parquet").option("path", out)
         .option("checkpointLocation", checkpoint)
         .trigger(**(trigger or {"availableNow": True})).start())
    q.awaitTermination()
    return spark.read.parquet(out)


def trailing_buffer_stream(spark: SparkSession, stream: DataFrame, key: str, seq: str,
                           value: str, size: int, work_dir: str,
                           trigger: Mapping[str, object] | None = None) -> DataFrame:
    """Oldest, newest and size of each key's latest ``size`` values, per row, on a stream."""
    schema = f"{key} string, {seq} long, first_value int, last_value int, size int"
    return _run_keyed(spark, stream.select(key, seq, value), key,
                      TrailingBuffer(key, seq, value, size), schema, f"{work_dir}/out",
                      f"{work_dir}/checkpoint", trigger=trigger)


def device_trailing_window(spark: SparkSession, readings_dir: str, work_dir: str, size: int = 10) -> DataFrame:
    """First, last and number of each device's latest ``size`` readings, for every reading.

    The first deliveries among all files present are found first; the buffers of the second stream then go on from
    its checkpoint, also after a stop.
    """
    first_deliveries(spark, readings_dir, work_dir, "reading_id", max_files=None)
    stream = file_stream(spark, f"{work_dir}/firsts", None).where("reading is not null")
    buffers = trailing_buffer_stream(spark, stream, "device", "arrival_seq", "reading", size, f"{work_dir}/buffers")
    return buffers.select("device", "arrival_seq", F.col("first_value").alias("first_reading"),
                          F.col("last_value").alias("last_reading"), "size")


def accumulate_reset_stream(spark: SparkSession, stream: DataFrame, key: str, seq: str,
                            value: str, work_dir: str,
                            trigger: Mapping[str, object] | None = None) -> DataFrame:
    """The reset-on-threshold fold on a stream, continuing from checkpointed sums."""
    schema = f"{key} string, {seq} long, emitted_sum long"
    return _run_keyed(spark, stream.select(key, seq, value), key,
                      AccumulateReset(key, seq, value), schema, f"{work_dir}/out",
                      f"{work_dir}/checkpoint", trigger=trigger)


def inactivity_alerts_stream(spark: SparkSession, stream: DataFrame, key: str, ts: str,
                             seq: str, timeout_seconds: int, delay: str, work_dir: str,
                             trigger: Mapping[str, object] | None = None) -> DataFrame:
    """Event-time inactivity alerts on a stream watermarked by ``delay``."""
    schema = f"{key} string, alert_time timestamp, n long"
    watermarked = stream.select(key, ts, seq).withWatermark(ts, delay)
    return _run_keyed(spark, watermarked, key,
                      InactivityTimer(key, ts, seq, timeout_seconds), schema,
                      f"{work_dir}/out", f"{work_dir}/checkpoint", time_mode="EventTime",
                      trigger=trigger)

