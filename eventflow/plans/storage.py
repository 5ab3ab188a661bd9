"""Cutting lineage with written intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventflow.session import new_work_dir


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Used between chained order-dependent stages: each prefix scan reads its input twice
    (summary and rows), so without a cut a chain of k scans would recompute its input
    2^k times. The written table also survives lost executors.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize_by(df: DataFrame, purpose: str, key: str, buckets: int = 0) -> DataFrame:
    """``materialize`` in at least ``buckets`` buckets of ``key``: to group or join by it, the rows needn't move again."""
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    name = path.rsplit("/", 1)[-1].replace("-", "_")
    buckets = max(buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))
    df.write.bucketBy(buckets, key).option("compression", "zstd").option("path", path).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the name: the files were written to a path of their own
    return table
