"""Merging inputs: union of one shape, and two-input maps of differently typed feeds."""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import DataFrame


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate inputs of one shape by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def co_map(left: DataFrame, right: DataFrame, left_fn: Callable[[DataFrame], DataFrame],
           right_fn: Callable[[DataFrame], DataFrame],
           columns: Sequence[str] | None = None) -> DataFrame:
    """Map two differently typed inputs, each with its own function, into one output.

    Columns one side lacks are null. Works on streams as well as tables.
    """
    a = left_fn(left)
    b = right_fn(right)
    out = a.unionByName(b, allowMissingColumns=True)
    return out.select(*columns) if columns else out


co_flat_map = co_map
