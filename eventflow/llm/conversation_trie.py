"""The prefix trie of conversations: which openings they share, and how many bytes storing each once would save.

Conversations are sorted by their turns, so those that begin alike are neighbours and every prefix is an interval of
the order. The intervals are found from the lengths of the prefixes that neighbours share: a sparse table answers the
least such length of any range, and each prefix searches its two ends by halving steps, independently of all others.
The order is cut into ranges that tasks work on alone; what crosses a cut is summed up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.words import mix
from eventflow.plans.storage import materialize

RANGE_TURNS = 200_000  # turns that one task holds, or one longer conversation
IDS_TOGETHER = 4096  # conversation ids written into one text before hashing
DIGEST = 16

PARTS = ("node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_bytes long, seq string")


def conversation_steps(turns: DataFrame) -> DataFrame:
    """(conv_id, steps) from rows of conv_id, turn, role and text; a step is a turn's digest and the bytes of its text.

    Turns are ordered by ``turn``, null first; rows of one turn number by their digest. A null role or text
    counts as empty, repeated rows as turns of their own. Rows without conv_id belong to no conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256), 1, 2 * DIGEST)
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.struct(F.col("turn").isNotNull(), "turn", digest.alias("digest"),
                                                F.octet_length(text).cast("long").alias("size")).alias("row"))
    return rows.groupBy("conv_id").agg(F.expr(
        "transform(array_sort(collect_list(row)), r -> struct(r.digest, r.size))").alias("steps"))


def _shared(starts: np.ndarray, lengths: np.ndarray, turns: np.ndarray) -> np.ndarray:
    """How many first turns each row shares with the row before it; -1 for the first row."""
    shared = np.zeros(len(lengths), np.int64)
    shared[0] = -1
    both = np.minimum(lengths[1:], lengths[:-1])
    some = np.flatnonzero(both)
    both = both[some]
    begins = np.cumsum(both) - both
    at = np.arange(both.sum()) - np.repeat(begins, both)
    same = (turns[np.repeat(starts[some], both) + at] == turns[np.repeat(starts[some + 1], both) + at]).all(axis=1)
    if len(some):
        shared[some + 1] = np.minimum.reduceat(np.where(same, np.repeat(both, both), at), begins)
    return shared


def sparse_table(values: np.ndarray) -> list[np.ndarray]:
    """Level k holds the least of the 2**k values from each place on."""
    levels = [values]
    while 2 << len(levels) - 1 <= len(values):
        half = 1 << len(levels) - 1
        levels.append(np.minimum(levels[-1][:-half], levels[-1][half:]))
    return levels


def extents(levels: list[np.ndarray], rows: np.ndarray, depths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last row that share their first ``depths`` turns with ``rows``, from the table of shared lengths."""
    left, right = rows.copy(), rows.copy()
    last = len(levels[0]) - 1
    for k in range(len(levels) - 1, -1, -1):
        step, table = 1 << k, levels[k]
        at = np.minimum(right + 1, len(table) - 1)
        right += step * ((right + step <= last) & (table[at] >= depths))
        at = np.maximum(left - step + 1, 0)
        left -= step * ((left >= step) & (table[np.minimum(at, len(table) - 1)] >= depths))
    return left, right


def _least(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    out = np.empty(len(left), np.int64)
    level = np.frexp((right - left + 1).astype(float))[1] - 1
    for k in np.unique(level):
        own = level == k
        out[own] = np.minimum(levels[k][left[own]], levels[k][right[own] - (1 << int(k)) + 1])
    return out


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[values.dtype.type(0)], np.cumsum(values)])


def _range_nodes(group: pa.Table) -> pa.Table:
    """Every prefix met in one range of the order, with what the range's conversations add to it.

    The rows with ``n`` 0 are the neighbours on both sides: they tell which prefixes began before the
    range and whether the last one goes on.
    """
    group = group.sort_by("key")
    keys = group.column("key").to_pylist()
    count = group.column("n").to_numpy()
    own = np.flatnonzero(count)
    low, high = own[0], own[-1] + 1
    lengths = np.array([len(k) // DIGEST for k in keys])
    starts = np.cumsum(lengths) - lengths
    turns = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
    shared = _shared(starts, lengths, turns)
    ends = np.append(shared[1:], -1) < lengths  # no other conversation goes on from here
    place = np.arange(len(turns)) - np.repeat(starts, lengths)

    # a prefix is named by two sums over its turns, each turn weighed by its place
    names = []
    for i, base in enumerate((0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)):
        power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(lengths.max(), np.uint64(base))]))
        names.append(_sums(mix(turns[:, i] ^ mix(turns[:, 1 - i] + np.uint64(i + 1))) * power[place]))
    sizes = _sums(np.concatenate([np.asarray(s, np.int64) for s in group.column("sizes").to_pylist()]))

    def name(row: np.ndarray, depth: np.ndarray) -> pa.Array:
        begin = starts[row]
        both = np.column_stack([total[begin + depth] - total[begin] for total in names])
        return pa.FixedSizeBinaryArray.from_buffers(
            pa.binary(DIGEST), len(row), [None, pa.py_buffer(np.ascontiguousarray(both))]).cast(pa.binary())

    def first_bytes(row: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return sizes[starts[row] + depth] - sizes[starts[row]]

    # the range's first row brings all its prefixes, the root too, and every other row those that the last one lacks
    before = shared[low:high].copy()
    inside = before.copy()
    inside[0] = -1
    new = lengths[low:high] - inside
    row = np.repeat(np.arange(high - low), new)
    depth = np.arange(new.sum()) - np.repeat(np.cumsum(new) - new - inside - 1, new)
    left, right = extents(sparse_table(inside), row, depth)

    rows = np.arange(low, high)
    n, conv = count[low:high], group.column("conv_id").slice(low, high - low).to_numpy()
    whole = first_bytes(rows, lengths[low:high])
    members = _sums(n)[right + 1] - _sums(n)[left]
    above = np.maximum(depth - 1, 0)
    all_bytes = _sums(n * whole)
    new_bytes = _sums(whole - first_bytes(rows, np.maximum(before, 0)))
    sent = all_bytes[right + 1] - all_bytes[left] - members * first_bytes(left + low, above)
    stored = (new_bytes[right + 1] - new_bytes[left + 1] + whole[left]
              - first_bytes(left + low, np.maximum(above, before[left])))
    # children begin where neighbours share exactly this prefix, and at its first row
    width = len(rows) + 1
    forks = np.sort((before[1:] + 1) * width + np.arange(1, len(rows)))
    children = (np.searchsorted(forks, (depth + 1) * width + right, "right")
                - np.searchsorted(forks, (depth + 1) * width + left, "right")
                + ((lengths[low + left] > depth) & (before[left] <= depth)))
    leaves = _sums(ends[low:high].astype(np.int64))
    full = (lengths[low + row] == depth)
    seq = group.column("seq").combine_chunks().slice(low, high - low).take(pa.array(row))
    parent = name(row + low, above)
    return pa.table([
        name(row + low, depth), pa.compute.if_else(pa.array(depth > 0), parent, pa.scalar(None, pa.binary())),
        pa.array(depth), pa.array(_least(sparse_table(conv), left, right)), pa.array(members), pa.array(children),
        pa.array(leaves[right + 1] - leaves[left]), pa.array(sent - stored),
        pa.compute.if_else(pa.array(full), seq, pa.scalar(None, pa.string())),
    ], ["node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "seq"])


def _hash_streams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per run of equal ``seq`` over its comma-joined ``ids``; holds one batch at a time."""
    current = state = None

    def closed(done: list[tuple[str, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], pa.string()) for i in (0, 1)],
                                          ["seq", "ends_sha256"])

    for batch in batches:
        done = []
        for seq, ids in zip(batch.column("seq").to_pylist(), batch.column("ids").to_pylist()):
            if seq == current:
                state.update(b",")
            else:
                if state:
                    done.append((current, state.hexdigest()))
                current, state = seq, hashlib.sha256()
            state.update(ids.encode())
        yield closed(done)
    if state:
        yield closed([(current, state.hexdigest())])


def _member_digests(members: DataFrame) -> DataFrame:
    """(seq, ends_sha256): the digest of each sequence's conversation ids, ascending and joined by commas.

    A digest reads its input in order, so the ids of one sequence pass through one task, as a stream of joined texts.
    """
    joined = members.groupBy("seq", F.floor(F.col("conv_id") / IDS_TOGETHER).alias("at")).agg(F.expr(
        "array_join(transform(array_sort(collect_list(conv_id)), i -> string(i)), ',')").alias("ids"))
    return (joined.repartition("seq").sortWithinPartitions("seq", "at").select("seq", "ids")
            .mapInArrow(_hash_streams, "seq string, ends_sha256 string"))


def prefix_trie(conversations: DataFrame, range_turns: int = RANGE_TURNS) -> DataFrame:
    """One row per node of the trie over ``conversations`` (conv_id, steps), as ``conversation_steps`` gives them.

    A node is a distinct sequence of first turns; the root, of depth 0, holds every conversation, also one without
    turns. Columns: conv_id, the smallest member; depth; parent_conv_id, the parent's conv_id (null for the root);
    n_convs, the members; n_children; n_leaves, the nodes without children below it or itself; saved_bytes, the text
    bytes saved by storing each turn of its subtree once; ends_sha256, over the ids of members that end here.
    Without conversations there are no nodes. A null in ``steps`` is not allowed.
    """
    members = materialize(conversations.select(
        F.col("conv_id").cast("long"), F.expr("array_join(transform(steps, s -> s.digest), '')").alias("digests"),
        F.expr("transform(steps, s -> s.size)").alias("sizes"))
        .withColumn("seq", F.sha2("digests", 256)), "conversations")
    distinct = materialize(members.groupBy("seq").agg(
        F.unhex(F.any_value("digests")).alias("key"), F.any_value("sizes").alias("sizes"),
        F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id")), "sequences")
    total = distinct.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    ranged = materialize(distinct.repartitionByRange(total // range_turns + 1, "key")
                         .withColumn("part", F.spark_partition_id()), "ranges")
    # one row per range: its neighbours' nearest conversations
    order = Window.orderBy("part")
    edges = materialize(ranged.groupBy("part").agg(F.min(F.struct("key", "sizes")).alias("first"),
                                                   F.max(F.struct("key", "sizes")).alias("last"))
                        .select("part", F.array(F.lag("last").over(order), F.lead("first").over(order)).alias("near"))
                        .select("part", F.explode("near").alias("edge")).where("edge is not null"), "edges")
    rows = ranged.unionByName(edges.select("part", "edge.key", "edge.sizes", F.lit(0).cast("long").alias("n")),
                              allowMissingColumns=True)
    parts = rows.groupBy("part").applyInArrow(_range_nodes, PARTS)
    nodes = materialize(parts.groupBy("node").agg(
        F.any_value("parent").alias("parent"), F.any_value("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")),
        F.max("seq").alias("seq")), "nodes")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    digests = materialize(_member_digests(members), "digests")
    return nodes.join(parents, "parent", "left").join(digests, "seq", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
