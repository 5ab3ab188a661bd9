"""Sparse linear models over hashed words: features of whole texts, and fitting on a bounded sample."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.words import hash_words, lower_ascii, map_texts, slices, split_words
from eventflow.plans.storage import materialize

BUCKETS = 1 << 20
HEADS, TAILS = (4, 5, 6, 7, 8), (1, 2, 3)
PIECE = 500  # texts
LEAST_TEXTS = 3  # texts of the sample that must have a feature, whatever the size of the sample


def text_features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words, word beginnings and word endings, and the row of the text each belongs to.

    A text has a feature or has it not; repeats in the result count once (see ``distinct``). With ``wanted``,
    a flag for each bucket, the others are left out as they come up.
    """
    words = split_words(lower_ascii(texts))
    rows = np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(words.rows))
    found = []
    for hashed in hash_words(words, HEADS, TAILS):
        buckets = (hashed >> np.uint64(44)).astype(np.int64)
        kept = slice(None) if wanted is None else wanted[buckets]
        found.append((buckets[kept], rows[kept]))
    return tuple(np.concatenate(x) for x in zip(*found))


def distinct(buckets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair of bucket and row once, in order of rows."""
    keys = np.sort(rows * BUCKETS + buckets)
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return keys % BUCKETS, keys // BUCKETS


def text_scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Sum of the weights of each text's features."""
    buckets, rows = distinct(*text_features(texts, weights != 0))
    return np.bincount(rows, weights[buckets], len(texts))


def labelled_features(docs: DataFrame, labels: DataFrame, most: int,
                      change: Callable[[str], str] | None = None) -> pa.Table:
    """label, features and changed for at most ``most`` rows of ``labels`` (doc_id, label), collected.

    The rows are chosen by a hash of their id. ``changed`` holds the features of the text after ``change``,
    or nothing where it leaves the text alone.
    """
    chosen = labels.dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").fill_null("")
            lists = [_lists(texts)]
            if change:
                other = [change(t) for t in texts.to_pylist()]
                same = [a == b for a, b in zip(other, texts.to_pylist())]
                lists.append([x[:0] if s else x for x, s in zip(_lists(pa.array(other, pa.string())), same)])
            else:
                lists.append([x[:0] for x in lists[0]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), *(pa.array(x, pa.list_(pa.int32())) for x in lists)],
                ["label", "features", "changed"])

    # the labels are few by construction, whatever the size of the table
    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    found = materialize(map_texts(joined, run, "label int, features array<int>, changed array<int>"), "features")
    used = (found.select(F.explode("features").alias("bucket")).groupBy("bucket").count()
            .where(F.col("count") >= LEAST_TEXTS).select("bucket").toArrow().column("bucket").to_numpy())

    def reduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.zeros(BUCKETS, bool)
        wanted[used] = True
        for batch in batches:
            lists = [pa.array([x[wanted[x]] for x in column.to_numpy(zero_copy_only=False)], pa.list_(pa.int32()))
                     for column in batch.columns[1:]]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], batch.schema.names)

    return found.mapInArrow(reduce, found.schema).toArrow()


def _lists(texts: pa.Array) -> list[np.ndarray]:
    buckets, rows = distinct(*text_features(texts))
    return np.split(buckets.astype(np.int32), np.searchsorted(rows, np.arange(1, len(texts))))


class Sample:
    """Feature lists of a bounded number of texts, reduced to the buckets in ``used``.

    The lists stay in pieces of ``PIECE`` texts, so that a pass over all of them needs room for one piece only.
    """

    def __init__(self, lists: pa.ChunkedArray, used: np.ndarray | None = None):
        self.size = len(lists)
        pieces = [x.slice(first, PIECE) for x in lists.chunks for first in range(0, len(x), PIECE)]
        if used is None:
            counts = sum((np.bincount(x.flatten().to_numpy(), minlength=BUCKETS) for x in pieces),
                         np.zeros(BUCKETS, np.int64))
            used = np.flatnonzero(counts >= LEAST_TEXTS)
        self.used = used
        place = np.full(BUCKETS, -1, np.int32)
        place[used] = np.arange(len(used))
        self.pieces = []  # the places of each piece's features, and how many each of its texts has
        for piece in pieces:
            own = place[piece.flatten().to_numpy()]
            rows = np.repeat(np.arange(len(piece)), piece.value_lengths().to_numpy())
            self.pieces.append((own[own >= 0], np.bincount(rows[own >= 0], minlength=len(piece))))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.concatenate([np.empty(0), *(
            np.bincount(np.repeat(np.arange(len(sizes)), sizes), weights[own], len(sizes))
            for own, sizes in self.pieces)])

    def gradient(self, slopes: np.ndarray) -> np.ndarray:
        total, first = np.zeros(len(self.used)), 0
        for own, sizes in self.pieces:
            total += np.bincount(own, np.repeat(slopes[first:first + len(sizes)], sizes), len(self.used))
            first += len(sizes)
        return total


def fit_sparse(slopes: Callable[[np.ndarray], np.ndarray], size: int, penalty: float = 2.0, rounds: int = 100,
               rate: float = 0.3) -> np.ndarray:
    """Weights that minimise a convex loss plus ``penalty`` times the sum of their absolute values.

    Proximal AdaGrad on the whole sample: every weight has its own pace, and weights that don't pay for
    the penalty are exactly 0. ``slopes`` gives the gradient of the loss.
    """
    weights, seen = np.zeros(size), np.full(size, 1e-12)
    for _ in range(rounds):
        slope = slopes(weights)
        seen += slope * slope
        pace = rate / np.sqrt(seen)
        moved = weights - pace * slope
        weights = np.sign(moved) * np.maximum(np.abs(moved) - pace * penalty, 0)
    return weights


def spread(used: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One weight for every bucket."""
    out = np.zeros(BUCKETS)
    out[used] = weights
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
