"""The SQL surface: typed views over tables or streams, view chains and typed results."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def register_view(df: DataFrame, name: str, schema: str | StructType,
                  source_columns: Sequence[str] | None = None,
                  event_time: str | None = None, watermark: str = "0 seconds") -> DataFrame:
    """Expose a table or stream to SQL under ``name`` with declared names and types.

    ``source_columns`` are taken in order and renamed to the schema's fields; values are
    cast to the declared types. With ``event_time``, that column is declared as the
    event-time column through a watermark, so windowed SQL can run on a stream.
    """
    target = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    picked = df.select(*source_columns) if source_columns else df
    typed = picked.toDF(*target.fieldNames())
    typed = typed.select(*[typed[f.name].cast(f.dataType).alias(f.name) for f in target.fields])
    if event_time:
        typed = typed.withWatermark(event_time, watermark)
    typed.createOrReplaceTempView(name)
    return typed


def chain_view(df: DataFrame, name: str, query: str) -> DataFrame:
    """Register ``df`` as a view and run ``query`` (which reads it) on the same session."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(query)
