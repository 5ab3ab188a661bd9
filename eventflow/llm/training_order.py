"""Token sequences written in training order, as binary files with records of one fixed size.

A keyed permutation gives every sequence its slot in the training order without sorting or a list of
random numbers. Files hold consecutive slots, so a reader can start at any slot by arithmetic alone and
then reads on sequentially.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from tokenizers import Tokenizer

from eventflow.llm.packing import END, default_tokenizer
from eventflow.llm.tokens import token_ids
from eventflow.llm.words import BASE, map_texts, mix, slices
from eventflow.plans.storage import materialize
from eventflow.plans.tables import read_table
from eventflow.session import new_work_dir

LENGTH = 2048  # tokens of a sequence, 16 bits each
SHARD_RECORDS = 4096
ROUNDS = 6


def permute(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Slots of ``index`` under a one-to-one mapping of 0..size-1 onto itself.

    A Feistel network permutes the next power of four; numbers that leave the range are sent through it
    again until they are back, which keeps the mapping one to one.
    """
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    slots, outside = index.astype(np.uint64), np.ones(len(index), bool)
    while outside.any():
        left, right = slots[outside] >> half, slots[outside] & mask
        for turn in range(ROUNDS):
            salt = np.uint64((key * ROUNDS + turn + 1) * int(BASE) % (1 << 64))
            left, right = right, left ^ (mix(right + salt) & mask)
        slots[outside] = (left << half) | right
        outside = slots >= np.uint64(size)
    return slots.astype(np.int64)


def _sequences(path: str, length: int, end: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, rest = TaskContext.get().partitionId(), 0, np.empty(0, np.uint16)

        def cut(tokens: np.ndarray) -> pa.RecordBatch:
            nonlocal number
            rows = tokens.reshape(-1, length)
            number += len(rows)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(rows), part)), pa.array(np.arange(number - len(rows), number)),
                 pa.array([r.tobytes() for r in rows], pa.binary())], ["part", "number", "tokens"])

        for batch in slices(batches):
            ids, at = token_ids(batch.column("text"), path)
            rest = np.concatenate([rest, np.insert(ids.astype("<u2"), at[1:], end)])
            whole = len(rest) // length * length
            yield cut(rest[:whole])
            rest = rest[whole:]
        if len(rest):
            yield cut(np.append(rest, np.full(length - len(rest), end, "<u2")))
    return run


def token_sequences(docs: DataFrame, tokenizer: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """part, number and tokens (little-endian 16-bit) of the sequences that the documents fill.

    Documents follow each other, each closed by ``end``; the last sequence of a part is filled up with it.
    A null text counts as empty. A vocabulary with more ids than 16 bits can tell apart is refused.
    """
    if Tokenizer.from_file(tokenizer).get_vocab_size() > 1 << 16:
        raise ValueError(f"{tokenizer} has more than 65,536 tokens, too many for ids of 16 bits")
    return map_texts(docs.select("text"), _sequences(tokenizer, length, end), "part long, number long, tokens binary")


def _write_shard(folder: str, records: int):
    def run(shard: pa.Table) -> pa.Table:
        """Write one file under a name of its own first, so that a repeated task leaves a whole file."""
        shard = shard.sort_by("slot")
        number = shard.column("shard")[0].as_py()
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        target = f"{root}/{number:08d}.bin"
        own = f"{target}.{TaskContext.get().taskAttemptId()}"
        with store.open_output_stream(own) as out:
            for record in shard.column("tokens"):
                out.write(record.as_buffer())
        store.move(own, target)
        size = len(shard.column("tokens")[0].as_buffer())
        slots = shard.column("slot")
        return pa.table({
            "slot": slots, "index": shard.column("index"), "file": pa.array([f"{number:08d}.bin"] * len(shard)),
            "offset": pa.array((slots.to_numpy() - number * records) * size), "tokens_crc32": shard.column("crc")})
    return run


def write_in_order(sequences: DataFrame, folder: str, key: int = 0, records: int = SHARD_RECORDS) -> DataFrame:
    """Write ``sequences`` (part, number, tokens of equal size) to ``folder`` in the order that ``key`` gives.

    Returns slot, index (place before the permutation), file, offset and tokens_crc32 of every sequence. The
    files are written when the result is computed. ``sequences`` is read twice and should be a written table.
    """
    parts = sequences.groupBy("part").agg(F.count(F.lit(1)).alias("rows"))  # one row per task that cut sequences
    before = F.sum("rows").over(Window.orderBy("part")) - F.col("rows")
    starts = materialize(parts.withColumn("before", before), "starts")
    size = starts.agg(F.sum("rows")).first()[0] or 0

    @pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), size, key))

    placed = (sequences.join(starts, "part").withColumn("index", F.col("before") + F.col("number"))
              .withColumn("slot", slot("index")))
    placed = placed.select("slot", "index", F.expr(f"slot div {records}").alias("shard"), "tokens",
                           F.crc32("tokens").alias("crc"))
    return placed.groupBy("shard").applyInArrow(
        _write_shard(folder, records), "slot long, index long, file string, offset long, tokens_crc32 long")


def read_in_order(folder: str, first: int, count: int, length: int = LENGTH,
                  records: int = SHARD_RECORDS) -> Iterator[np.ndarray]:
    """The sequences of ``count`` slots from ``first`` on, as a training job reads or resumes them."""
    store, root = fs.FileSystem.from_uri(folder)
    slot = first
    while slot < first + count:
        number, skip = divmod(slot, records)
        with store.open_input_file(f"{root}/{number:08d}.bin") as file:
            file.seek(skip * length * 2)
            for _ in range(min(records - skip, first + count - slot)):
                yield np.frombuffer(file.read(length * 2), "<u2")
                slot += 1


def documents_in_order(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as token sequences in training order; a row for every sequence tells where it lies."""
    sequences = materialize(token_sequences(read_table(spark, base_dir, "documents"), default_tokenizer()), "sequences")
    return write_in_order(sequences, new_work_dir(spark, "training-order"))
