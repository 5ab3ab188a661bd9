"""At-least-once feeds: keep one delivery per event.

A feed may deliver an event twice as an identical row, and may re-send it later with the
same id and content under a later arrival sequence number. ``first_delivery`` keeps the
earliest delivery of each id; ``distinct_deliveries`` only folds identical copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_delivery(df: DataFrame, id_col: str, seq_col: str = "arrival_seq") -> DataFrame:
    """Keep each id's delivery with the least ``seq_col``; identical copies count once.

    Planned as ``row_number() = 1`` over ``id_col``: Spark inserts a partial
    ``WindowGroupLimit`` before the exchange, so copies are dropped map-side and the
    shuffle is balanced by id (ids are near-unique, so no hot partition can form).
    Row filters belong after this call: a later delivery may differ from the first.
    """
    w = Window.partitionBy(id_col).orderBy(F.col(seq_col).asc_nulls_last())
    return (df.withColumn("_delivery_rank", F.row_number().over(w))
              .where(F.col("_delivery_rank") == 1)
              .drop("_delivery_rank"))


def distinct_deliveries(df: DataFrame, seq_col: str = "arrival_seq") -> DataFrame:
    """Fold identical rows: rows equal in ``seq_col`` are copies of one delivery.

    ``dropDuplicates`` on the one column plans a hash aggregate with a map-side
    partial step, so copies are removed before the shuffle.
    """
    return df.dropDuplicates([seq_col])
