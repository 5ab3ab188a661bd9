"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.plans.storage import materialize

TASK_LINKS = 300_000  # links that one task joins by itself


def _union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The component of every node of a graph of bounded size."""
    above: dict[int, int] = {}

    def root(node: int) -> int:
        while (up := above.setdefault(node, node)) != node:
            above[node] = above[up]
            node = up
        return node

    for batch in batches:
        for a, b in zip(*(column.to_pylist() for column in batch.columns)):
            low, high = sorted((root(a), root(b)))
            above[high] = low
    nodes = list(above)
    yield pa.RecordBatch.from_arrays(
        [pa.array(nodes, pa.int64()), pa.array([root(n) for n in nodes], pa.int64())], ["node", "component"])


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Up to TASK_LINKS links are joined by one task. More take a union-find as joins: every round links all
    neighbours of a node to the smallest of them, first the larger neighbours, then the smaller ones, until
    only stars around the smallest nodes are left. The number of rounds grows with the logarithm of the
    longest chain. Each round is written, so a lost executor costs one round at most.
    """
    links = materialize(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    if links.count() <= TASK_LINKS:
        return materialize(links.coalesce(1).mapInArrow(_union_find, "node long, component long"), "components")
    seen = None
    while True:
        around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        links = (around.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .distinct())
        links = materialize(links, "links")
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        hooked = links.join(lowest, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = materialize(hooked.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct(), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
