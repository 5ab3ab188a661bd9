"""Arrival order as data, and running aggregates that survive hot keys.

Spark has no implicit arrival order, so every order-dependent operator takes explicit
order columns. A running aggregate is usually written as an analytic window
``partitionBy(key).orderBy(seq)``; that puts every row of a key into one task, and a
running aggregate with no key into a single task for the whole table.

``prefix_scan`` computes the same running values as a two-level scan:

1. rows are cut into buckets of contiguous order (quantile ranges of the first order
   column, computed once from one column);
2. each ``(key, bucket)`` is aggregated, with map-side partial aggregation, into a
   summary table that is at most ``keys x buckets`` rows;
3. an exclusive running aggregate over the summary gives each bucket the value of all
   earlier buckets of its key;
4. rows are shuffled once by ``(key, bucket)``, finish with a window inside their bucket,
   and combine with the carried value.

A key holding a third of the table is spread over all buckets, and a scan with no key
runs over every task. Only associative aggregates are offered: sum, count, min, max
(also of structs, which gives min-by), the value of the first row, and the value a
fixed number of rows back.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_scan_bucket"


@dataclass(frozen=True)
class Scan:
    """One running aggregate.

    kind: ``sum``, ``count``, ``min``, ``max``, ``first`` or ``lag``.
    expr: the value aggregated (a column name or expression); ``count`` counts non-null.
    inclusive: whether the current row takes part (``first`` and ``lag`` ignore it).
    n: for ``lag``, how many rows back (null when the key has fewer earlier rows).
    """

    out: str
    kind: str
    expr: Column | str
    inclusive: bool = True
    n: int = 1

    def column(self) -> Column:
        return F.col(self.expr) if isinstance(self.expr, str) else self.expr


def default_bucket_count(df: DataFrame) -> int:
    raw = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    try:
        return max(int(raw), 1)
    except ValueError:
        return 200


def bucket_bounds(df: DataFrame, col: str, n_buckets: int) -> list[float]:
    """Quantile boundaries of ``col`` cutting it into about ``n_buckets`` ranges.

    One aggregate job over a single column; only ``n_buckets`` numbers reach the driver.
    """
    if n_buckets <= 1:
        return []
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.select(F.col(col).cast("double").alias(col)).approxQuantile(
        col, probs, 1.0 / (4 * n_buckets))
    return sorted(set(b for b in bounds if b is not None))


_BOUNDS_CACHE: dict[tuple, list[float]] = {}


def table_bounds(df: DataFrame, source: str, col: str, n_buckets: int | None = None) -> list[float]:
    """``bucket_bounds`` of a stored table's column, computed once per session and table.

    ``source`` names the stored input (its path); the bounds only steer how rows are cut
    into buckets, so a table that grew since only makes buckets less even.
    """
    n = n_buckets or default_bucket_count(df)
    key = (id(df.sparkSession), source, col, n)
    if key not in _BOUNDS_CACHE:
        _BOUNDS_CACHE[key] = bucket_bounds(df, col, n)
    return _BOUNDS_CACHE[key]


def with_bucket(df: DataFrame, col: str, bounds: Sequence[float]) -> DataFrame:
    """Add the bucket number of ``col``: non-decreasing in ``col``, from 0."""
    if not bounds:
        return df.withColumn(_BUCKET, F.lit(0))
    from pyspark.ml.feature import Bucketizer

    splits = [float("-inf"), *bounds, float("inf")]
    tmp = "_scan_bucket_src"
    out = Bucketizer(splits=splits, inputCol=tmp, outputCol=_BUCKET,
                     handleInvalid="keep").transform(
        df.withColumn(tmp, F.col(col).cast("double")))
    return out.withColumn(_BUCKET, F.col(_BUCKET).cast("int")).drop(tmp)


def _null_free_keys(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Replace each key by two never-null columns (is it null, its value or a default).

    Joining and partitioning on the same plain columns lets the rows be shuffled once
    for both the join with the bucket summaries and the window inside each bucket; a
    null-safe join would hash on derived expressions and shuffle the rows again.
    """
    cols = []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType.simpleString()
        if dtype == "string":
            default = F.lit("")
        elif dtype in ("timestamp", "timestamp_ntz", "date"):
            default = F.lit(0).cast("timestamp").cast(dtype)
        elif dtype == "boolean":
            default = F.lit(False)
        else:
            default = F.lit(0).cast(dtype)
        df = (df.withColumn(f"_scan_kn{i}", F.col(k).isNull())
                .withColumn(f"_scan_kv{i}", F.coalesce(F.col(k), default)))
        cols += [f"_scan_kn{i}", f"_scan_kv{i}"]
    return df, cols


def prefix_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                scans: Sequence[Scan], n_buckets: int | None = None,
                bounds: Sequence[float] | None = None) -> DataFrame:
    """Add running aggregates per ``keys`` in ``order`` (the first order column buckets).

    ``keys`` may be empty for a scan over the whole input. ``order`` must be a total
    order within a key. ``bounds`` may be computed once from a cheaper input (such as
    the raw table's order column) with ``bucket_bounds``.
    """
    keys = list(keys)
    order = list(order)
    if bounds is None:
        bounds = bucket_bounds(df, order[0], n_buckets or default_bucket_count(df))
    staged, key_cols = _null_free_keys(with_bucket(df, order[0], bounds), keys)
    part = [*key_cols, _BUCKET]
    local = Window.partitionBy(*part).orderBy(*order)
    incl = local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = local.rowsBetween(Window.unboundedPreceding, -1)

    # Per-bucket summaries: one aggregate per scan, partial-aggregated map-side.
    bucket_aggs = [F.count(F.lit(1)).alias("_scan_rows")]
    for i, s in enumerate(scans):
        v = s.column()
        name = f"_scan_b{i}"
        if s.kind == "sum":
            bucket_aggs.append(F.sum(v).alias(name))
        elif s.kind == "count":
            bucket_aggs.append(F.count(v).alias(name))
        elif s.kind == "min":
            bucket_aggs.append(F.min(v).alias(name))
        elif s.kind == "max":
            bucket_aggs.append(F.max(v).alias(name))
        elif s.kind == "first":
            # value of the bucket's first row in order (nulls included)
            order_struct = F.struct(*[F.col(c) for c in order])
            bucket_aggs.append(F.min_by(F.struct(v.alias("v")), order_struct).alias(name))
        elif s.kind == "lag" and s.n == 1:
            order_struct = F.struct(*[F.col(c) for c in order])
            bucket_aggs.append(F.array(F.max_by(F.struct(v.alias("v")), order_struct)
                                       .getField("v")).alias(name))
        elif s.kind == "lag":
            pass  # the last n values come from a separate, limit-pushed branch below
        else:
            raise ValueError(f"unknown scan kind {s.kind!r}")
    summary = staged.groupBy(*part).agg(*bucket_aggs)
    for i, s in enumerate(scans):
        if s.kind == "lag" and s.n > 1:
            # Only each bucket's last n rows are needed; row_number() <= n lets Spark
            # cut every group to n rows before the exchange.
            tail_w = Window.partitionBy(*part).orderBy(*[F.col(c).desc() for c in order])
            tails = (staged.withColumn("_scan_tail", F.row_number().over(tail_w))
                     .where(F.col("_scan_tail") <= s.n)
                     .groupBy(*part)
                     .agg(ordered_list(s.column(), *order).alias(f"_scan_b{i}")))
            summary = summary.join(tails, on=part, how="inner")

    # Value of all earlier buckets of the same key.
    over_buckets = (Window.partitionBy(*key_cols) if keys else Window.partitionBy()) \
        .orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carried = [*[F.col(c) for c in part],
               (F.count(F.lit(1)).over(over_buckets) > 0).alias("_scan_has_prev")]
    for i, s in enumerate(scans):
        b = F.col(f"_scan_b{i}")
        name = f"_scan_p{i}"
        if s.kind in ("sum", "count"):
            carried.append(F.sum(b).over(over_buckets).alias(name))
        elif s.kind == "min":
            carried.append(F.min(b).over(over_buckets).alias(name))
        elif s.kind == "max":
            carried.append(F.max(b).over(over_buckets).alias(name))
        elif s.kind == "lag":
            # the last n values of up to n earlier (non-empty) buckets, oldest first
            near = (Window.partitionBy(*key_cols) if keys else Window.partitionBy()) \
                .orderBy(_BUCKET).rowsBetween(-s.n, -1)
            flat = F.flatten(F.collect_list(b).over(near))
            carried.append(F.slice(flat, F.greatest(F.size(flat) - s.n + 1, F.lit(1)),
                                   s.n).alias(name))
        else:
            carried.append(F.first(b).over(over_buckets).alias(name))
    carried_df = summary.select(*carried)

    joined = staged.join(carried_df, on=part, how="inner")

    out_cols = []
    for i, s in enumerate(scans):
        v = s.column()
        p = F.col(f"_scan_p{i}")
        frame = incl if s.inclusive else excl
        if s.kind == "sum":
            loc = F.sum(v).over(frame)
            val = F.coalesce(p + loc, p, loc)
        elif s.kind == "count":
            loc = F.count(v).over(frame)
            val = F.coalesce(p, F.lit(0)) + loc
        elif s.kind == "min":
            val = F.least(p, F.min(v).over(frame))
        elif s.kind == "max":
            val = F.greatest(p, F.max(v).over(frame))
        elif s.kind == "lag":
            idx = F.row_number().over(local)
            pos = F.size(p) - F.lit(s.n) + idx
            val = F.when(idx > s.n, F.lag(v, s.n).over(local)).when(
                pos >= 1, F.element_at(p, pos.cast("int")))
        else:
            val = F.when(F.col("_scan_has_prev"), p.getField("v")).otherwise(
                F.first(v).over(incl))
        out_cols.append(val.alias(s.out))
    helper = ["_scan_has_prev", *part, *[f"_scan_p{i}" for i in range(len(scans))]]
    return joined.select("*", *out_cols).drop(*helper)


def ordered_list(value: Column | str, *order: str) -> Column:
    """Aggregate: the group's values as a list sorted by ``order`` (nulls kept).

    ``collect_list`` alone follows shuffle order, which is not arrival order.
    """
    v = F.col(value) if isinstance(value, str) else value
    pairs = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in order], v.alias("_v"))))
    return F.transform(pairs, lambda r: r["_v"])
