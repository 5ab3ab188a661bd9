"""Literal rows as a typed relation (rule and lookup tables written in code)."""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession


def rows_table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """A DataFrame of literal rows under a declared DDL schema (never inferred)."""
    return spark.createDataFrame(list(rows), schema)


def integer_range(spark: SparkSession, lo: int, hi: int, name: str = "value") -> DataFrame:
    """Integers ``lo`` to ``hi``, both included, spread over the cluster."""
    return spark.range(lo, hi + 1).withColumnRenamed("id", name)
