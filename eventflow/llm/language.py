"""Language of whole texts by a small convolutional network over bytes.

Filters of several widths slide over windows of fixed length; the strongest answer of each filter feeds a
softmax over the languages. A text's languages are the mean over all its windows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.words import map_texts, slices, text_bytes
from eventflow.plans.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16  # of each width
BATCH = 512  # windows that go through the network together
UNKNOWN = "und"


class Network(NamedTuple):
    languages: list[str]
    filters: list[np.ndarray]  # for each width: (width, 256, FILTERS), the answer to each byte at each place
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray


def windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, padded with 0, and the text each belongs to. An empty text has none."""
    data, at = text_bytes(texts)
    counts = -(-np.diff(at) // WINDOW)
    owners = np.repeat(np.arange(len(texts)), counts)
    numbers = np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)
    begins = at[owners] + numbers * WINDOW
    places = begins[:, None] + np.arange(WINDOW)
    cut = np.append(data, np.uint8(0))[np.minimum(places, len(data))]
    return np.where(places < at[owners + 1][:, None], cut, 0).astype(np.uint8), owners


def pooled(net: Network, batch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The strongest answer of every filter in every window, and where it was."""
    best, where = [], []
    for width, table in zip(WIDTHS, net.filters):
        answers = np.take(table[0], batch[:, :WINDOW - width + 1], axis=0)
        for k in range(1, width):
            answers += np.take(table[k], batch[:, k:WINDOW - width + 1 + k], axis=0)
        place = answers.argmax(axis=1)
        where.append(place)
        best.append(np.take_along_axis(answers, place[:, None], axis=1)[:, 0])
    return np.concatenate(best, axis=1) + net.bias, np.concatenate(where, axis=1)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def train(batches: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 4, rate: float = 0.05) -> Network:
    """Fit the network to ``batches`` (windows) and ``labels`` by AdaGrad; the same input gives the same network."""
    rng = np.random.default_rng(0)
    total = FILTERS * len(WIDTHS)
    net = Network(languages, [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS],
                  np.zeros(total, np.float32), rng.normal(0, 0.1, (total, len(languages))).astype(np.float32),
                  np.zeros(len(languages), np.float32))
    params = [*net.filters, *net[2:]]
    seen = [np.full_like(p, 1e-6) for p in params]
    for _ in range(epochs if len(batches) else 0):
        for rows in np.array_split(rng.permutation(len(batches)), max(1, len(batches) // 64)):
            batch = batches[rows]
            raw, where = pooled(net, batch)
            hidden = np.maximum(raw, 0)
            error = softmax(hidden @ net.out + net.out_bias)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error /= len(rows)
            back = (error @ net.out.T) * (raw > 0)
            slopes = [np.zeros_like(f) for f in net.filters]
            for i, width in enumerate(WIDTHS):
                own = slice(i * FILTERS, (i + 1) * FILTERS)
                for k in range(width):  # only the bytes under the strongest answer take part
                    byte = np.take_along_axis(batch, where[:, own] + k, axis=1)
                    np.add.at(slopes[i][k], (byte, np.arange(FILTERS)), back[:, own])
            slopes += [back.sum(0), hidden.T @ error, error.sum(0)]
            for p, s, g in zip(params, seen, slopes):
                s += g * g
                p -= rate * g / np.sqrt(s)
    return net


def fit_languages(docs: DataFrame, most: int = 4000, per_text: int = 4) -> Network:
    """A network from the texts and non-null ``lang`` of ``docs``: ``most`` texts, ``per_text`` windows of each.

    The texts are chosen by a hash of their id, the windows evenly over the text.
    """
    known = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    ids = known.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    chosen = known.join(F.broadcast(ids), "doc_id", "left_semi")  # few by construction

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            cut, owners = windows(batch.column("text"))
            first = np.searchsorted(owners, np.arange(batch.num_rows + 1))
            rows = [i for a, b in zip(first, first[1:]) if b > a
                    for i in np.unique(np.linspace(a, b - 1, per_text).astype(int))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(owners[rows])), pa.array([cut[i].tobytes() for i in rows], pa.binary())],
                ["lang", "bytes"])

    found = map_texts(chosen, run, "lang string, bytes binary").toArrow()
    names = found.column("lang").to_numpy()
    languages, labels = np.unique(names.astype(str), return_inverse=True)
    batches = np.frombuffer(b"".join(found.column("bytes").to_pylist()), np.uint8).reshape(-1, WINDOW)
    return train(batches, labels, languages.tolist())


def identify(docs: DataFrame, net: Network) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) for every row; texts without a letter are ``und`` with score 0."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            cut, owners = windows(batch.column("text"))
            total = np.zeros((batch.num_rows, max(1, len(net.languages))))
            for i in range(0, len(cut), BATCH) if net.languages else ():
                chance = softmax(np.maximum(pooled(net, cut[i:i + BATCH])[0], 0) @ net.out + net.out_bias)
                np.add.at(total, owners[i:i + BATCH], chance)
            counts = np.maximum(np.bincount(owners, minlength=batch.num_rows), 1)
            names = np.array(net.languages or [UNKNOWN], object)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lettered"), pa.array(names[total.argmax(1)], pa.string()),
                 pa.array(np.minimum(total.max(1) / counts, 1.0))], ["doc_id", "lettered", "lang_pred", "score"])

    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered")
    found = map_texts(
        docs.select("doc_id", "text", lettered), run, "doc_id long, lettered boolean, lang_pred string, score double")
    return found.select("doc_id", F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"))


def languages_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's language. A fifth of the ids is held out: their ``lang`` is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, base_dir, "documents")
    return identify(docs, fit_languages(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
