"""Rolling aggregates that emit one row per input row, grouped counts and changelogs.

A rolling aggregate answers, for every row, "what is the key's aggregate so far?" in an
explicit arrival order. All of them run on ``prefix_scan``, so a hot key is spread over
every task instead of landing in one.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.text import tokenize
from eventflow.plans.ordering import Scan, prefix_scan


def _as_list(x: str | Sequence[str]) -> list[str]:
    return [x] if isinstance(x, str) else list(x)


def word_tokens(df: DataFrame, text: str, sep: str = ".", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token: split on a literal separator, trim, lower-case, keep empties.

    Adds ``pos`` (1-based position in the line) and ``word``.
    """
    return df.select(*keep, F.posexplode(tokenize(text, sep, trim=True, lower=True))
                     .alias("pos", "word")).withColumn("pos", F.col("pos") + 1)


def word_count(df: DataFrame, text: str, sep: str = ".") -> DataFrame:
    """Final count per word (partial aggregation map-side)."""
    return word_tokens(df, text, sep).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count_rolling(df: DataFrame, text: str, order: str, sep: str = ".",
                       bounds: Sequence[float] | None = None) -> DataFrame:
    """For each token occurrence, the word's count so far in (order, position) order."""
    tokens = word_tokens(df, text, sep, keep=[order])
    out = prefix_scan(tokens, ["word"], [order, "pos"], [Scan("n", "count", F.lit(1))],
                      bounds=bounds)
    return out.select(order, F.col("pos").cast("int").alias("pos"), "word", "n")


def rolling(df: DataFrame, key: str | Sequence[str], seq: str, value: Column | str,
            kind: str, out: str, keep_first: Sequence[str] = (),
            bounds: Sequence[float] | None = None) -> DataFrame:
    """Running ``sum``/``min``/``max``/``count`` of ``value`` per key in ``seq`` order.

    Fields named in ``keep_first`` take the key's first row's value, as a keyed stream's
    built-in sum and min do.
    """
    scans = [Scan(out, kind, value)]
    scans += [Scan(f"first_{c}", "first", c) for c in keep_first]
    return prefix_scan(df, _as_list(key), [seq], scans, bounds=bounds)


def rolling_min_by(df: DataFrame, key: str | Sequence[str], seq: str, value: str,
                   fields: Sequence[str], bounds: Sequence[float] | None = None) -> DataFrame:
    """For every row, the fields of the row holding the key's running minimum of ``value``.

    Ties go to the earliest row: the minimum is taken over ``struct(value, seq, fields)``.
    Adds ``min_<field>`` for ``value`` and each of ``fields``.
    """
    probe = F.struct(F.col(value).alias("v"), F.col(seq).alias("s"),
                     *[F.col(f).alias(f) for f in fields])
    out = prefix_scan(df, _as_list(key), [seq], [Scan("_min_row", "min", probe)],
                      bounds=bounds)
    return out.select("*", F.col("_min_row.v").alias(f"min_{value}"),
                      *[F.col(f"_min_row.{f}").alias(f"min_{f}") for f in fields]
                      ).drop("_min_row")


def rolling_reduce_sum(df: DataFrame, key: str | Sequence[str], seq: str,
                       fields: dict[str, Column | str],
                       bounds: Sequence[float] | None = None) -> DataFrame:
    """A running fold seeded by the first row that adds several fields (nulls add nothing)."""
    scans = [Scan(name, "sum", F.coalesce((F.col(c) if isinstance(c, str) else c).cast("long"),
                                          F.lit(0)))
             for name, c in fields.items()]
    return prefix_scan(df, _as_list(key), [seq], scans, bounds=bounds)


def group_count(df: DataFrame, key: str, value: str) -> DataFrame:
    """Number of non-null ``value`` per key; a null key is one group."""
    return df.groupBy(key).agg(F.count(value).alias("n"))


def group_changelog(df: DataFrame, key: str, seq: str, value: Column,
                    bounds: Sequence[float] | None = None) -> DataFrame:
    """Changelog of a per-key running count: ``+I`` first, then ``-U``/``+U`` on change.

    ``value`` is 1 for rows that raise the count and 0 for rows that leave it. Rows that
    leave it unchanged emit nothing, except a key's first row, which always emits ``+I``.
    Returns ``seq, op, key, n``; the last ``+I``/``+U`` per key is the final count.
    """
    scanned = prefix_scan(df, [key], [seq],
                          [Scan("_n", "sum", value.cast("long")), Scan("_rank", "count", F.lit(1))],
                          bounds=bounds)
    changes = F.when(F.col("_rank") == 1, F.array(F.struct(F.lit("+I").alias("op"),
                                                           F.col("_n").alias("n"))))\
        .when(value == 1, F.array(F.struct(F.lit("-U").alias("op"), (F.col("_n") - 1).alias("n")),
                                  F.struct(F.lit("+U").alias("op"), F.col("_n").alias("n"))))
    return (scanned.where(changes.isNotNull())
            .select(seq, key, F.inline(changes))
            .select(seq, "op", key, "n"))
