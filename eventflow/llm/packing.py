"""Packing documents into sequences of a fixed number of tokens.

Pieces longer than a third of a sequence can share it with one other of their kind at most, so these are
matched in pairs first; the smaller pieces then go where they leave the least room.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.tokens import token_ids
from eventflow.llm.words import map_texts, slices
from eventflow.plans.storage import materialize
from eventflow.plans.tables import read_table

CAPACITY = 4096
END = 1  # closes every document
GROUP_PIECES = 100_000  # pieces that one task packs; each such group leaves a few sequences unfilled


def _pieces(path: str, capacity: int, end: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            ids, at = token_ids(batch.column("text"), path)
            owners, numbers, starts, parts = [], [], [], []
            for i in range(batch.num_rows):
                own = np.append(ids[at[i]:at[i + 1]], np.uint32(end))
                for number, start in enumerate(range(0, len(own), capacity)):
                    owners.append(i)
                    numbers.append(number)
                    starts.append(start)
                    parts.append(own[start:start + capacity].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(owners)), pa.array(numbers, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array([len(p) // 4 for p in parts], pa.int64()),
                 pa.array(parts, pa.binary())], ["doc_id", "piece", "start", "length", "ids"])
    return run


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """doc_id, piece, start, length and ids (little-endian 32-bit) of every document's tokens.

    ``end`` closes each document; a null text holds nothing else. Only documents over ``capacity`` are cut.
    """
    return map_texts(
        docs.select("doc_id", "text"), _pieces(tokenizer, capacity, end),
        "doc_id long, piece int, start long, length long, ids binary")


def pack(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """The bin and the offset of each piece; ``lengths`` must fall.

    Open bins are kept by the room they have left. The bits of one number tell which rooms exist, so the
    tightest bin for a piece is the lowest bit at or above its length.
    """
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    exists = bins = 0
    left: list[int] = []
    where, offsets = [0] * len(lengths), [0] * len(lengths)
    large = sum(3 * n > capacity for n in lengths)

    def put(i: int, k: int) -> None:
        nonlocal exists
        where[i], offsets[i] = k, capacity - left[k]
        left[k] -= lengths[i]
        rooms[left[k]].append(k)
        exists |= 1 << left[k]

    # Matching: from the longest on, each piece takes the longest free one that still fits beside it.
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    present = 0
    for i in range(large - 1, -1, -1):
        free[lengths[i]].append(i)
        present |= 1 << lengths[i]

    def take(most: int) -> int | None:
        nonlocal present
        size = (present & ((1 << (most + 1)) - 1)).bit_length() - 1
        if size < 0:
            return None
        i = free[size].pop()
        if not free[size]:
            present ^= 1 << size
        return i

    while (i := take(capacity)) is not None:
        partner = take(capacity - lengths[i])
        where[i], offsets[i] = bins, 0
        left.append(capacity - lengths[i])
        if partner is None:
            rooms[left[bins]].append(bins)
            exists |= 1 << left[bins]
        else:
            put(partner, bins)
        bins += 1
    for i in range(large, len(lengths)):
        fitting = exists >> lengths[i]
        if fitting:
            room = lengths[i] + (fitting & -fitting).bit_length() - 1
            k = rooms[room].pop()
            if not rooms[room]:
                exists ^= 1 << room
        else:
            k = bins
            left.append(capacity)
            bins += 1
        put(i, k)
    return where, offsets


def _pack_group(capacity: int):
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        where, offsets = pack(group.column("length").to_pylist(), capacity)
        first = group.column("group")[0].as_py() << 32
        return (group.drop_columns("group").append_column("sequence_id", pa.array(np.array(where, np.int64) + first))
                .append_column("offset", pa.array(offsets, pa.int64())))
    return run


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` (doc_id, piece, length and more) with sequence_id and offset.

    Pieces are dealt by hash to groups of bounded size and each group is packed by one task. ``pieces``
    is read twice and should be a written table.
    """
    groups = -(-pieces.count() // group_pieces) or 1
    dealt = pieces.withColumn("group", F.expr(f"pmod(xxhash64(doc_id, piece, length), {groups}L)"))
    schema = ", ".join(f"`{c}` {t}" for c, t in pieces.dtypes) + ", sequence_id long, offset long"
    return dealt.groupBy("group").applyInArrow(_pack_group(capacity), schema)


def packed_sequences(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of all documents with their token ids and their places in the packed sequences.

    The ids travel with the pieces, so a task packs fewer of them at a time.
    """
    return pack_pieces(materialize(token_pieces(docs, tokenizer, capacity), "pieces"), capacity, GROUP_PIECES // 10)


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of every document with a checksum of its ids and its place in the packing."""
    pieces = token_pieces(read_table(spark, base_dir, "documents"), default_tokenizer())
    return pack_pieces(materialize(pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces"))
