"""Row-wise transforms, routing to several outputs, placement and enrichment."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.functions.text import char_count, piece_count, split_literal, strict_int


def project_positions(df: DataFrame, *positions: int) -> DataFrame:
    """Pick columns by position."""
    return df.select(*[df.columns[i] for i in positions])


def int_tokens_above(df: DataFrame, text: str, threshold: int, sep: str = " ",
                     keep: Sequence[str] = ()) -> DataFrame:
    """One row per integer token greater than ``threshold``, with its 1-based position.

    Tokens come from splitting on a literal separator (empty pieces included); a token
    counts only when it is an optional minus and digits within INT range.
    """
    pieces = df.select(*keep, F.posexplode(split_literal(text, sep)).alias("pos", "_tok"))
    return (pieces.withColumn("value", strict_int("_tok"))
            .where(F.col("value") > threshold)
            .select(*keep, (F.col("pos") + 1).cast("int").alias("pos"), "value"))


def multicast(df: DataFrame, routes: Mapping[str, Column | None], route_col: str = "route") -> DataFrame:
    """Copy each row to every route whose predicate holds (``None`` means every row)."""
    tags = [F.when(pred, F.lit(name)) if pred is not None else F.lit(name)
            for name, pred in routes.items()]
    return df.withColumn(route_col, F.explode(F.array_compact(F.array(*tags))))


def route_exclusive(df: DataFrame, cases: Sequence[tuple[str, Column]], default: str,
                    route_col: str = "route") -> DataFrame:
    """Tag each row with the first matching route (or ``default``): one pass, one route each."""
    expr = None
    for name, pred in cases:
        expr = F.when(pred, F.lit(name)) if expr is None else expr.when(pred, F.lit(name))
    expr = F.lit(default) if expr is None else expr.otherwise(F.lit(default))
    return df.withColumn(route_col, expr)


def write_routes(df: DataFrame, path: str, route_col: str = "route", fmt: str = "parquet",
                 mode: str = "errorifexists") -> None:
    """Write every route to its own folder (``route=<name>``) in a single pass."""
    df.write.mode(mode).partitionBy(route_col).format(fmt).save(path)


def short_text_routing(df: DataFrame, text: str, min_chars: int) -> DataFrame:
    """Lines under ``min_chars`` code points go to ``rejected``; others to ``main`` with a
    word count (pieces between single spaces, empties included)."""
    routed = route_exclusive(df, [("rejected", char_count(text) < min_chars)], "main")
    return routed.withColumn("n_words", F.when(F.col("route") == "main",
                                                piece_count(text, " ")).cast("int"))


def partition_by_key(df: DataFrame, key: str, n: int | None = None) -> DataFrame:
    """Bring equal keys into one partition (hash of the key); rows are unchanged."""
    return df.repartition(n, key) if n else df.repartition(key)


def partition_by_rule(df: DataFrame, partition_id: Column, n: int,
                      out: str = "partition_id") -> DataFrame:
    """Place each row in exactly the partition a rule names (0 <= id < n)."""
    return df.withColumn(out, partition_id).repartitionById(n, F.col(out))


def prefix_rule(c: Column | str, prefixes: Sequence[str]) -> Column:
    """Partition id by text prefix: the index of the first matching prefix, else len(prefixes)."""
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for i, p in enumerate(prefixes):
        cond = F.startswith(col, F.lit(p))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return F.coalesce(expr, F.lit(len(prefixes))) if expr is not None else F.lit(0)


def side_file_prefix(side: DataFrame, order: str, text: str) -> Column:
    """A scalar subquery: the side file's lines in order, joined with no separator and
    with line breaks removed. Spark evaluates it once and ships the value to every task."""
    joined = side.agg(F.array_join(
        F.transform(F.array_sort(F.collect_list(F.struct(order, text))), lambda r: r[text]), ""
    ).alias("_p"))
    return F.regexp_replace(joined.scalar(), "[\r\n]", "")


def prefix_lines(df: DataFrame, text: str, prefix: Column, sep: str = " ") -> DataFrame:
    """Each line becomes ``prefix``, ``sep`` and the line."""
    return df.withColumn(text, F.concat(prefix, F.lit(sep), F.col(text)))


def apply_params(df: DataFrame, text: str, params: Mapping[str, str],
                 defaults: Mapping[str, str], overrides: Mapping[str, str] | None = None,
                 order: Sequence[str] | None = None) -> DataFrame:
    """Prefix each line with job parameters, space-separated.

    Values set in code (``overrides``) win over ``params`` given as arguments, which win
    over ``defaults``.
    """
    resolved = {**defaults, **params, **(overrides or {})}
    names = list(order or defaults.keys())
    return df.withColumn(text, F.concat_ws(" ", *[F.lit(resolved[n]) for n in names], F.col(text)))
