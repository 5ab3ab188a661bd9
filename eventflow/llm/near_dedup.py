"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, union-find.

Documents are linked when the Jaccard similarity of their sets of word shingles reaches a threshold.
Signatures propose pairs; each proposed link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.components import connected_components
from eventflow.llm.words import BASE, hash_words, lower_ascii, map_texts, mix, slices, split_words
from eventflow.plans.storage import materialize
from eventflow.plans.tables import read_table

# 40 bands of 6 ranks: of pairs with similarity 0.8, five in a million share no band.
BANDS, BAND_RANKS = 40, 6
RANKS = 241  # a prime, so that every step in 1..240 walks through all positions
# An element walks the positions in equal steps; bands of mixed positions keep it from spoiling several in a row.
BANDED = np.random.default_rng(1).permutation(RANKS)[:BANDS * BAND_RANKS]
BLOCK = 1000  # members of one bucket that a task compares with each other at a time


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text as 64-bit hashes; shorter texts are one shingle."""
    words = split_words(lower_ascii(texts.fill_null("")))
    (hashes,) = hash_words(words)
    rolled = np.zeros(len(hashes), np.uint64)
    for i in range(width):
        part = hashes[i:]
        rolled[:len(part)] = rolled[:len(part)] * BASE + part
    rolled = mix(rolled)
    out = []
    for begin, end in zip(words.rows[:-1], words.rows[1:]):
        if end - begin >= width:
            found = np.sort(rolled[begin:end - width + 1])
            out.append(found[np.append(True, found[1:] != found[:-1])])
        else:
            whole = np.full(min(1, end - begin), end - begin, np.uint64)
            for h in hashes[begin:end]:
                whole = whole * BASE + h
            out.append(mix(whole))
    return out


def super_minhash(sets: list[np.ndarray]) -> np.ndarray:
    """One row of RANKS numbers per set; the share of equal numbers estimates the sets' similarity.

    Every element visits the positions in an order of its own, one per round, and offers round plus a
    random fraction; a position keeps the least offer. An element thus gives each position a different
    rank, which lowers the variance against independent hashes. A set is finished as soon as every
    position has an offer from an earlier round: later ones can't be lower.
    """
    ranks = np.full((len(sets), RANKS), np.iinfo(np.uint64).max, np.uint64)
    flat = ranks.reshape(-1)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate([*sets, np.empty(0, np.uint64)])
    at = (mix(elements ^ BASE) % np.uint64(RANKS)).astype(np.int64)
    step = (mix(elements + BASE) % np.uint64(RANKS - 1)).astype(np.int64) + 1
    for turn in range(RANKS):
        offer = (mix(elements + np.uint64((turn + 1) * int(BASE) % (1 << 64))) >> np.uint64(32)) | np.uint64(turn << 32)
        np.minimum.at(flat, owner * RANKS + at, offer)
        open_sets = ranks.max(axis=1) >= np.uint64((turn + 1) << 32)
        active = open_sets[owner]
        if not active.any():
            break
        owner, elements, step = owner[active], elements[active], step[active]
        at = (at[active] + step) % RANKS
    return ranks


def _signatures(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = shingle_sets(batch.column("text"), width)
            ranks = super_minhash(sets)[:, BANDED].reshape(len(sets), BANDS, BAND_RANKS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sets), BANDS))
            for i in range(BAND_RANKS):
                keys = mix(keys * BASE + ranks[:, :, i])
            whole = [s.sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(mix(s)).tobytes() for s in sets]
            bands = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, BANDS, dtype=np.int32),
                                             keys.view(np.int64).reshape(-1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(whole, pa.binary()),
                 bands], ["doc_id", "n_shingles", "set_key", "bands"])
    return run


def _sets(width: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])
    return run


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets share at least ``percent`` percent of their union."""
    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("_a"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("_b"))
    common = pairs.join(second, "b").join(first, "a").select(
        "a", "b", F.size(F.array_intersect("_a", "_b")).alias("both"), (F.size("_a") + F.size("_b")).alias("sum"))
    return common.where(100 * F.col("both") >= percent * (F.col("sum") - F.col("both"))).select("a", "b")


def _compare(percent: int):
    def run(block: pa.Table) -> pa.Table:
        """Pairs of different groups, one member of each side of the block, whose sets are similar enough."""
        sets = block.column("shingles").combine_chunks()
        sizes = np.diff(sets.offsets.to_numpy())
        starts = np.cumsum(sizes) - sizes
        elements, places = np.unique(sets.flatten().to_numpy(), return_inverse=True)
        ids, groups, sides = (block.column(c).to_numpy() for c in ("doc_id", "group", "side"))
        names, counts = np.unique(groups, return_counts=True)
        found = []
        for i in np.flatnonzero(groups != names[counts.argmax()]):  # one of each pair is outside the largest group
            present = np.zeros(len(elements), np.int32)
            present[places[starts[i]:starts[i] + sizes[i]]] = 1
            both = np.add.reduceat(present[places], starts)
            near = 100 * both >= percent * (sizes + sizes[i] - both)
            if sides.any():
                near &= sides != sides[i]
            found += [(min(ids[i], ids[k]), max(ids[i], ids[k])) for k in np.flatnonzero(near & (groups != groups[i]))]
        a, b = zip(*set(found)) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})
    return run


def links_across(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between ``members`` (band, doc_id, group) of one band whose group differs.

    Buckets are cut into blocks of about BLOCK members, and every block meets every other block of its
    bucket in a task of its own, so that neither a task nor the result holds all pairs of a large bucket.
    """
    # written before the join, so that Spark can split the rows of a very large bucket
    mixed = materialize(members.groupBy("band").agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
        .where("low < high").select("band", "blocks"), "mixed")
    own = F.expr("cast(pmod(xxhash64(doc_id), blocks) as int)")
    dealt = (members.join(mixed, "band").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("band", "doc_id", "group", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high"), (F.col("own") > F.col("other")).cast("int").alias("side"))
             .join(sets, "doc_id"))
    return dealt.groupBy("band", "low", "high").applyInArrow(_compare(percent), "a long, b long").distinct()


def near_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs``.

    component_id is the smallest doc_id that links lead to. Documents with equal sets are first
    reduced to one. Then every member of a band's bucket is compared with the bucket's first
    member, which settles large groups with one comparison per member; after that only members
    whose groups still differ are compared with each other. A text without words is linked with
    nothing. Rows that share a doc_id count as one document, rows without one stand alone and are kept.
    """
    signed = materialize(map_texts(
        docs.select("doc_id", "text"), _signatures(width),
        "doc_id long, n_shingles long, set_key binary, bands array<long>"), "signatures")
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    # written before they are joined, as are the shared bands, so that Spark can split the rows of a very large group
    classes = materialize(filled.groupBy("set_key").agg(F.min("doc_id").alias("class_id")), "classes")
    alone = classes.select("set_key", F.col("class_id").alias("doc_id"))
    banded = materialize(filled.join(alone, ["set_key", "doc_id"], "left_semi").select(
        "doc_id", F.explode("bands").alias("band")), "bands")
    shared = materialize(banded.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
                         .where("first < last").select("band", "first"), "shared")
    members = materialize(banded.join(shared, "band"), "members")
    candidates = docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi")
    sets = materialize(map_texts(
        candidates.select("doc_id", "text"), _sets(width), "doc_id long, shingles array<long>"), "sets")

    tried = members.where("doc_id <> first").select(F.col("first").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = materialize(confirmed(tried, sets, percent), "confirmed")
    groups = connected_components(links)
    placed = members.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "band", "doc_id", F.coalesce("component", "doc_id").alias("group"))
    more = materialize(links_across(placed, sets, percent), "confirmed")
    if not more.isEmpty():
        settled = groups.where("node <> component").select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = connected_components(settled.unionByName(more))

    named = filled.select("doc_id", "set_key").join(classes, "set_key").join(
        groups, F.col("class_id") == F.col("node"), "left").select(
        "doc_id", F.coalesce("component", "class_id").alias("component"))
    named = named.groupBy("doc_id").agg(F.min("component").alias("component"))
    out = signed.select("doc_id", "n_shingles").join(named, "doc_id", "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, all columns unchanged."""
    gone = near_groups(docs, width, percent).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti")


def groups_among_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its group of near-duplicates over four-word shingles."""
    return near_groups(read_table(spark, base_dir, "documents"), width=4)
