"""Splitting and hashing the words of whole texts in bulk, for use inside Arrow tasks.

A word is a run of characters other than the six ASCII blanks (space, tab to carriage return).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SLICE_BYTES = 1_000_000
BATCH_BYTES = 4_000_000
BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of several texts: byte ranges in ``data``; text i owns words ``rows[i]:rows[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def map_texts(docs: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
              schema: str) -> DataFrame:
    """``docs.mapInArrow(run, schema)`` with batches of BATCH_BYTES, or one longer text.

    Spark's own limit lets a batch of texts grow to 64 MB, which each task then holds several times over:
    as vectors, as a message and in Python. The lower limit stays set for the session.
    """
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return docs.mapInArrow(run, schema)


def slices(batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` bytes of ``text``, or one longer text."""
    for batch in batches:
        ends = text_bytes(batch.column("text"))[1]
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(ends, ends[begin] + limit, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes, one after the other, and where each begins and the last ends."""
    texts = texts.fill_null("") if texts.null_count else texts
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, ends, data = texts.buffers()
    at = np.frombuffer(ends, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)[at[0]:at[-1]]
    return data, at - at[0]


def split_words(texts: pa.Array) -> Words:
    data, at = text_bytes(texts)
    inside = ~BLANK[data]
    filled = at[:-1] < at[1:]
    head, tail = at[:-1][filled], at[1:][filled] - 1
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    first[head], last[tail] = inside[head], inside[tail]
    starts = np.flatnonzero(first)
    return Words(data, starts, np.flatnonzero(last) + 1, np.searchsorted(starts, at))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, x)])) for x in (BASE, inverse))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


def hash_words(words: Words, heads: tuple[int, ...] = (), tails: tuple[int, ...] = ()) -> list[np.ndarray]:
    """A 64-bit hash of every word, then of its first k bytes for each k in ``heads``, then of its last.

    The hash is a polynomial in the bytes, read from running sums over the whole slice.
    """
    power, inverse = _powers(1 << max(20, int(len(words.data)).bit_length()))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[words.data] * power[:len(words.data)])])
    ranges = [(words.starts, words.ends), *((words.starts, np.minimum(words.starts + k, words.ends)) for k in heads),
              *((np.maximum(words.ends - k, words.starts), words.ends) for k in tails)]
    return [mix((sums[end] - sums[start]) * inverse[start] + np.uint64(i)) for i, (start, end) in enumerate(ranges)]


def lower_ascii(texts: pa.Array) -> pa.Array:
    """Lower-case A to Z and leave every other character as it is."""
    import pyarrow.compute as pc
    return pc.ascii_lower(texts)
