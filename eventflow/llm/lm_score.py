"""Language-model scores of whole texts: stupid backoff over n-grams of words, from a table of counts.

The corpus is its own model. Documents are held in blocks; each block lists its distinct n-grams of every
order once, as sorted hashes of which only the distances are kept. Each range of hashes is counted over the
corpus, and the counts go back to the blocks in the order of their lists. The texts stay where they are. An
n-gram that occurs once in the corpus is known from the scored text alone and counts as unseen, so that a text
can't vouch for itself.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.words import BASE, hash_words, map_texts, mix, slices, split_words
from eventflow.plans.storage import materialize_by
from eventflow.plans.tables import read_table

ORDER = 3
BACKOFF = 0.4
BLOCK_BYTES = 12_000_000  # the larger a block, the fewer blocks list the same n-gram
RANGE_BYTES = 24_000_000  # of text, once per order, whose n-grams one task counts
BUCKET_BYTES = 100_000_000
PLAIN = 5  # low bytes of a distance between hashes, which are random; those above are small


def word_grams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """For each length up to ``order`` the hashed n-gram that ends at each word; each word's place in its text; and
    where each text's words begin and the last end.

    An n-gram longer than the words so far doesn't exist; what stands in its place has no meaning.
    """
    words = split_words(texts)
    (single,) = hash_words(words)
    sizes = np.diff(words.rows)
    place = np.arange(len(single)) - np.repeat(words.rows[:-1], sizes)
    grams = [single]
    for length in range(2, order + 1):
        longer = single.copy()
        longer[1:] = mix(grams[-1][:-1] * BASE + single[1:] + np.uint64(length))
        grams.append(longer)
    return [g.view(np.int64) for g in grams], place, words.rows


def _block_grams(texts: pa.Array, order: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """``word_grams`` of a whole block, found a slice of its texts at a time."""
    parts = [word_grams(part.column("text"), order) for part in slices([pa.record_batch([texts], ["text"])])]
    grams, places, rows = zip(*parts)
    return ([np.concatenate(own) for own in zip(*grams)], np.concatenate(places),
            np.append(0, np.cumsum(np.concatenate([np.diff(r) for r in rows]))))


def _existing(grams: list[np.ndarray], place: np.ndarray) -> np.ndarray:
    return np.concatenate([own[place >= length] for length, own in enumerate(grams)]).view(np.uint64)


def _pack(values: np.ndarray, plain: int = 0) -> bytes:
    """64-bit values byte by byte: the lowest ``plain`` bytes as they are, the others compressed."""
    planes = values.view(np.uint8).reshape(-1, 8).T
    return planes[:plain].tobytes() + pa.compress(planes[plain:].tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, size: int, plain: int = 0) -> np.ndarray:
    high = pa.decompress(packed[plain * size:], (8 - plain) * size, "zstd", asbytes=True)
    planes = np.frombuffer(packed[:plain * size] + high, np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def block() -> pa.RecordBatch:
        docs = pa.Table.from_batches(held).combine_chunks()
        ends = pa.array([0, docs.num_rows], pa.int32())
        lists = (pa.ListArray.from_arrays(ends, docs.column(c).combine_chunks()) for c in ("doc_id", "text"))
        return pa.record_batch([pa.array([secrets.randbits(63)]), pa.array([words]), *lists],
                               ["block", "n_words", "doc_ids", "texts"])

    held, size, words = [], 0, 0
    for batch in slices(batches):
        held.append(batch)
        size += batch.column("text").nbytes
        words += len(split_words(batch.column("text")).starts)
        if size >= BLOCK_BYTES:
            yield block()
            held, size, words = [], 0, 0
    if held:
        yield block()


def _list_grams(order: int, ranges: int):
    bounds = np.arange(ranges, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // ranges)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each block and range of hashes with the block's n-grams in it and their numbers."""
        for batch in batches:
            for block, texts in zip(batch.column("block").to_pylist(), batch.column("texts")):
                grams, place, _ = _block_grams(texts.values, order)
                found, counts = np.unique(_existing(grams, place), return_counts=True)
                cuts = np.append(np.searchsorted(found, bounds), len(found))
                for i in np.flatnonzero(np.diff(cuts)):
                    own = slice(cuts[i], cuts[i + 1])
                    yield pa.RecordBatch.from_pylist([{
                        "block": block, "range": int(i), "size": int(cuts[i + 1] - cuts[i]),
                        "grams": _pack(np.diff(found[own], prepend=bounds[i]), PLAIN), "counts": _pack(counts[own])}])
    return run


def _count_range(lists: pa.Table) -> pa.Table:
    """The lists' counts over the corpus, for one range of hashes."""
    sizes = lists.column("size").to_pylist()
    grams = np.concatenate([np.cumsum(_unpack(g.as_py(), n, PLAIN)) for g, n in zip(lists.column("grams"), sizes)])
    counts = np.concatenate([_unpack(c.as_py(), n) for c, n in zip(lists.column("counts"), sizes)])
    sort = np.argsort(grams, kind="stable")
    grams = grams[sort]
    starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    counts[sort] = np.repeat(np.add.reduceat(counts[sort], starts), np.diff(np.append(starts, len(grams))))
    packed = [_pack(own) for own in np.split(counts, np.cumsum(sizes)[:-1])]
    return lists.select(["block", "range", "size"]).append_column("counts", pa.array(packed, pa.binary()))


def _sum_scores(order: int, backoff: float, total: int):
    def run(blocks: pa.Table, lists: pa.Table) -> pa.Table:
        """The summed scores of each document of one block."""
        ids, texts = (blocks.column(c).combine_chunks().flatten() for c in ("doc_ids", "texts"))
        grams, place, rows = _block_grams(texts, order)
        _, at = np.unique(_existing(grams, place), return_inverse=True)
        lists = lists.sort_by("range")
        counts = [_unpack(c.as_py(), n.as_py()) for c, n in zip(lists.column("counts"), lists.column("size"))]
        found = np.concatenate([np.empty(0, np.uint64), *counts])[at].astype(np.int64)
        each, before = np.zeros(len(place)), None
        for length in range(order):
            exists = place >= length
            n = np.ones(len(place), np.int64)
            n[exists], found = np.split(found, [np.count_nonzero(exists)])
            if before is None:
                each = np.log(n / total)
            else:
                context = np.append(1, before[:-1])[:len(n)]
                longer = np.where(n > 1, np.log(n / context), each + np.log(backoff))
                each = np.where(exists, longer, each)
            before = n
        sums = np.diff(np.append(0.0, np.cumsum(each))[rows])
        sizes = pc.binary_length(texts).fill_null(0).cast(pa.int64())
        return pa.table({"doc_id": ids, "n_bytes": sizes, "log_score": pa.array(sums)})
    return run


def score_documents(docs: DataFrame, order: int = ORDER, backoff: float = BACKOFF) -> DataFrame:
    """doc_id, n_bytes, log_score (sum over the words of the whole text) and per_byte for every row of ``docs``.

    A word scores the share it has among all words that follow the same ``order`` - 1 words, if that n-gram was seen
    at least twice; otherwise ``backoff`` times its score after one word less. Higher means likelier. A text
    without words has log_score 0, a null or empty one no per_byte.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = materialize_by(map_texts(
        docs.select("doc_id", "text"), _blocks, "block long, n_words long, doc_ids array<long>, texts array<string>"),
        "blocks", "block", size // BUCKET_BYTES)
    total = blocks.agg(F.sum("n_words")).first()[0] or 1
    lists = map_texts(blocks.select("block", "texts"), _list_grams(order, size * order // RANGE_BYTES + 1),
                      "block long, range long, size long, grams binary, counts binary")
    counts = lists.groupBy("range").applyInArrow(_count_range, "block long, range long, size long, counts binary")
    scored = blocks.select("block", "doc_ids", "texts").groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(
        _sum_scores(order, backoff, total), "doc_id long, n_bytes long, log_score double")
    return scored.withColumn("per_byte", F.try_divide("log_score", "n_bytes"))


def scores_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's likelihood under the n-grams of all documents."""
    return score_documents(read_table(spark, base_dir, "documents"))
