"""Reading the event tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.session import configure


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``.

    Projection and filters applied later are pushed into the Parquet scan by Catalyst,
    so callers select only the columns they need.
    """
    configure(spark)
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
