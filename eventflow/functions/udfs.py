"""User-defined functions for SQL: scalar, table-valued and aggregate, plus per-task maps.

The scalar and table functions are SQL functions (``CREATE TEMPORARY FUNCTION``): they are
inlined into the plan and stay inside the JVM and whole-stage code generation. Only the
per-task transform, which needs set-up and tear-down around a partition, runs in Python,
and then in Arrow batches.
"""

from __future__ import annotations

from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.values import ratio_of_sums

# Strict wall-clock text: yyyy-MM-dd HH:mm:ss and nothing else.
_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def register_day_function(spark: SparkSession, name: str = "day_of") -> str:
    """Register ``name(s STRING, n INT DEFAULT 0)``: the date of ``s``, ``n`` days earlier.

    ``s`` must be exactly ``yyyy-MM-dd HH:mm:ss`` naming a real date and time; anything
    else (30 February included) gives null. One name serves both call forms.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING, n INT DEFAULT 0)
        RETURNS STRING
        RETURN CASE WHEN s RLIKE '{_SHAPE}'
               THEN date_format(date_sub(to_date(try_to_timestamp(s, 'yyyy-MM-dd HH:mm:ss')), n),
                                'yyyy-MM-dd') END""")
    return name


def register_token_table_function(spark: SparkSession, name: str = "product_tokens",
                                  sep: str = "#", blocked: str = "recall") -> str:
    """Register the table function ``name(p STRING) RETURNS TABLE(word, length)``.

    ``p`` is split on the literal ``sep``; pieces are trimmed of Unicode white space and
    empty ones dropped. A null ``p`` or one containing ``blocked`` (case-sensitive) gives
    no rows. Use it with ``LATERAL name(col)`` or ``LEFT JOIN LATERAL ... ON true``.
    """
    esc_sep = "\\\\" + sep if not sep.isalnum() else sep
    # a generator over one array: Spark expands each row in place; a subquery would be joined to the distinct values
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {name}(p STRING)
        RETURNS TABLE (word STRING, length INT)
        RETURN SELECT word, length FROM inline(CASE WHEN NOT contains(p, '{blocked}') THEN transform(
                   filter(transform(split(p, '{esc_sep}', -1),
                                    x -> regexp_replace(x, '^[\\\\p{{IsWhite_Space}}]+|[\\\\p{{IsWhite_Space}}]+$', '')),
                          x -> length(x) > 0),
                   w -> struct(w AS word, char_length(w) AS length)) END)""")
    return name


def token_structs(c: Column | str, sep: str = "#", blocked: str = "recall") -> Column:
    """The same table function as a column expression: an array of (word, length) structs."""
    from eventflow.functions.text import tokenize
    col = F.col(c) if isinstance(c, str) else c
    toks = tokenize(col, sep, trim=True, drop_empty=True)
    pairs = F.transform(toks, lambda w: F.struct(w.alias("word"),
                                                 F.length(w).cast("int").alias("length")))
    return F.when(col.isNotNull() & ~F.contains(col, F.lit(blocked)), pairs)


def unit_price(price: Column | str, quantity: Column | str) -> Column:
    """Aggregate ``sum(price) / sum(quantity)``; null when the quantity sum is 0 or missing."""
    return ratio_of_sums(price, quantity)


def map_partitions_with_resource(df: DataFrame, fn: Callable[[pd.DataFrame, object], pd.DataFrame],
                                 schema: str, open_fn: Callable[[], object],
                                 close_fn: Callable[[object], None]) -> DataFrame:
    """Run ``fn(batch, resource)`` over each task's Arrow batches.

    ``open_fn`` runs once per task before the first batch and ``close_fn`` once after the
    last, also when the task fails.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_fn()
        try:
            for pdf in batches:
                yield fn(pdf, resource)
        finally:
            close_fn(resource)

    return df.mapInPandas(run, schema)
