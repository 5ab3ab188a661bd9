"""Lining up the tokens of two tokenizers: which runs of tokens cover the same bytes, and which tokens end together.

A byte-level vocabulary (A) and a sentencepiece model (B) cut the same text at different places. Where tokens of both
end at one byte, the text can be cut for both; between two such places lies a group of tokens that belong together.

Neither tokenizer has a token that runs from a visible character into the blank after it, so each text is first cut
there, and each distinct piece is encoded and aligned once per task. Texts are handled in blocks: the token pairs of a
block are listed once, counted over all blocks, and only their counts come back to the block.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventflow.llm.words import map_texts, slices, text_bytes
from eventflow.plans.storage import materialize
from eventflow.plans.tables import read_table

BLOCK_BYTES = 3_000_000
CACHED_PIECES = 200_000
JOINED_PIECES = 2000
META = "▁"  # sentencepiece's sign for a blank
VISIBLE = np.isin(np.arange(256), np.arange(0x21, 0x7F))
AFTER_BLANK = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A])  # bytes before the last one of Unicode blanks


def shared_ends(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Index pairs (i, j) with ``a[i] == b[j]``, in order; both arrays rise and end alike.

    From the middle of an interval outwards, an end of ``a`` is looked up in ``b`` by bisection. The first common
    one cuts the interval in two; an interval without one is done. All open intervals take a step at a time.
    """
    found = [np.array([[len(a) - 1, len(b) - 1]])]
    low, high, step = np.array([0]), np.array([len(a) - 1]), np.array([0])
    while len(low):
        i = (low + high) // 2 + np.where(step % 2, (step + 1) // 2, -(step // 2))
        inside = (low <= i) & (i < high)
        end = a[np.where(inside, i, 0)]
        j = np.searchsorted(b, end)
        cut = inside & (b[np.minimum(j, len(b) - 1)] == end)
        found.append(np.column_stack([i[cut], j[cut]]))
        on = ~cut & (step < high - low)
        low, high, step = (np.concatenate([low[on], low[cut], i[cut] + 1]), np.concatenate([high[on], i[cut], high[cut]]),
                           np.concatenate([step[on] + 1, np.zeros(2 * cut.sum(), np.int64)]))
        some = low < high
        low, high, step = low[some], high[some], step[some]
    pairs = np.concatenate(found)
    return pairs[np.argsort(pairs[:, 0])]


class Aligner:
    """Both vocabularies, and the pieces of text aligned so far."""

    def __init__(self, path_a: str, path_b: str):
        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        # byte-level vocabularies write visible bytes as themselves and the others as characters from 256 on
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        signs = {chr(byte): byte for byte in shown}
        signs |= {chr(256 + i): byte for i, byte in enumerate(byte for byte in range(256) if byte not in shown)}
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            self.bytes_a[i] = bytes(signs[c] for c in token) if all(c in signs for c in token) else token.encode()
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace(META, " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, table))) for table in (self.bytes_a, self.bytes_b))
        self.known: dict[str, tuple[int, int, int, str, bytes]] = {}

    def _learn(self, pieces: list[str], a: list[int], b: list[int]) -> bool:
        """Align the tokens of ``pieces`` set one after the other; False if they can't be told apart or changed.

        Of each piece: its numbers of tokens and groups, the groups as text, and the pairs of tokens that end together.
        """
        raw = "".join(pieces).encode()
        if b"".join([self.bytes_a[i] for i in a]) != raw or b"".join([self.bytes_b[i] for i in b]) != raw:
            return False
        ids_a, ids_b = np.array(a, np.int64), np.array(b, np.int64)
        after_a = np.cumsum(self.sizes_a[ids_a])
        cuts = shared_ends(after_a, np.cumsum(self.sizes_b[ids_b]))
        text_a, text_b, groups, i0, j0 = list(map(str, a)), list(map(str, b)), [], 0, 0
        for i, j in cuts.tolist():
            own_a = text_a[i] if i == i0 else ",".join(text_a[i0:i + 1])
            groups.append(f"{own_a}|{text_b[j]}" if j == j0 else f"{own_a}|{','.join(text_b[j0:j + 1])}")
            i0, j0 = i + 1, j + 1
        last_a, last_b = cuts.T
        links = ids_a[last_a] << 32 | ids_b[last_b]
        cut_ends, ends = after_a[last_a], np.cumsum([len(p.encode()) for p in pieces])
        at = np.searchsorted(cut_ends, ends)
        if (cut_ends[at] != ends).any():
            return False
        past = np.column_stack([last_a[at], last_b[at], at]) + 1
        sizes = np.diff(past, axis=0, prepend=0).tolist()
        g0 = 0
        for piece, (n_a, n_b, n), g1 in zip(pieces, sizes, past[:, 2].tolist()):
            self.known[piece] = n_a, n_b, n, ";".join(groups[g0:g1]), links[g0:g1].tobytes()
            g0 = g1
        return True

    def _encode(self, pieces: list[str]) -> None:
        """Learn new pieces: together where they can stand in one text, and one by one where not."""
        apart = [p for p in pieces if p[-1].isspace() or META in p or len(p) > 1000]
        alone = set(apart)
        together = [p for p in pieces if p not in alone]
        for begin in range(0, len(together), JOINED_PIECES):
            part = together[begin:begin + JOINED_PIECES]
            text = "".join(part)
            (a,) = self.a.encode_batch_fast([text], add_special_tokens=False)
            if not self._learn(part, a.ids, self.b.encode(text[1:], num_threads=1)):
                apart += part
        for piece in apart:  # the model leads each text by a blank, but not an empty one
            b = self.b.encode(piece[1:], num_threads=1) if len(piece) > 1 else [self.b.piece_to_id(META)]
            if not self._learn([piece], self.a.encode(piece, add_special_tokens=False).ids, b):
                self.known[piece] = -1, 0, 0, "", b""

    def aligned(self, pieces: list[str]) -> list[tuple[int, int, int, str, bytes]]:
        new = [p for p in pieces if p not in self.known]
        if len(self.known) + len(new) > CACHED_PIECES:
            self.known.clear()
            new = pieces
        self._encode(new)
        return [self.known[p] for p in pieces]


@lru_cache(1)
def _aligner(path_a: str, path_b: str) -> Aligner:
    return Aligner(path_a, path_b)


def cut_before_blanks(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Pieces of all texts, each text led by a blank, and the number of pieces before each text and after the last.

    A piece begins with a blank that follows a visible character. Empty texts have no pieces.
    """
    led = pc.if_else(pc.equal(pc.binary_length(texts), 0), texts, pc.binary_join_element_wise(
        pa.scalar(" ", texts.type), texts, pa.scalar("", texts.type)))
    data, at = text_bytes(led)
    first = np.zeros(len(data), bool)
    last, two_back = data[:-1], np.concatenate([[0], data[:-2]]) if len(data) > 1 else data[:0]
    first[1:] = (data[1:] == 0x20) & (VISIBLE[last] | (last >= 0x80) & ~AFTER_BLANK[two_back])
    first[at[:-1][at[:-1] < at[1:]]] = True
    starts = np.flatnonzero(first)
    pieces = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data))
    return pieces.dictionary_encode(), np.searchsorted(starts, at)


def _gather(flat: np.ndarray, sizes: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The parts of ``flat``, of the given sizes, in the order of ``index``, and where each begins and the last ends."""
    lengths = sizes[index]
    after = np.concatenate([[0], np.cumsum(lengths)])
    begins = (np.cumsum(sizes) - sizes)[index]
    return flat[np.repeat(begins - after[:-1], lengths) + np.arange(after[-1])], after


def _align_blocks(path_a: str, path_b: str, with_groups: bool):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(path_a, path_b)
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, BLOCK_BYTES)):
            texts = batch.column("text").fill_null("")
            pieces, at = cut_before_blanks(texts)
            index = pieces.indices.to_numpy()
            known = aligner.aligned(pieces.dictionary.to_pylist())
            counts = np.array([k[:3] for k in known], np.int64).reshape(-1, 3)
            # a text with a piece that either tokenizer changes has no tokens at all
            broken = np.concatenate([[0], np.cumsum(counts[index, 0] < 0)])
            exact = broken[at[1:]] == broken[at[:-1]]
            totals = np.concatenate([np.zeros((1, 3), np.int64), np.cumsum(counts[index], axis=0)])
            sums = (totals[at[1:]] - totals[at[:-1]]) * exact[:, None]
            groups = pc.binary_join(pa.LargeListArray.from_arrays(
                at, pa.array([k[3] for k in known], pa.large_string()).take(pa.array(index))),
                pa.scalar(";", pa.large_string()))
            groups = pc.if_else(pa.array(exact), groups, "")
            hashes = [hashlib.sha256(g.as_buffer()).hexdigest() if g.as_buffer().size else "" for g in groups]

            # pairs are listed once per block; each text refers to them by number
            pairs, numbers = np.unique(np.frombuffer(b"".join(k[4] for k in known), np.int64), return_inverse=True)
            links, after = _gather(numbers.astype(np.int32), counts[:, 2], index)
            begins, ends = after[at[:-1]], after[at[1:]]
            uses = np.bincount(links[np.repeat(exact, ends - begins)], minlength=len(pairs))
            own = [links[b:e].tobytes() if ok else b"" for b, e, ok in zip(begins, ends, exact)]
            rest = [None] * (batch.num_rows - 1)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), *(pa.array(sums[:, i]) for i in range(3)), pa.array(hashes),
                groups.cast(pa.string()) if with_groups else pa.nulls(batch.num_rows, pa.string()),
                pa.array(np.full(batch.num_rows, task + number)), pa.array(own, pa.binary()),
                pa.array([pairs.tolist(), *rest], pa.list_(pa.int64())),
                pa.array([uses.tolist(), *rest], pa.list_(pa.int64()))],
                ["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "groups", "block", "links", "pairs", "uses"])
    return run


def _rate_block(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Add what the corpus-wide counts of a block's pairs say about each of its texts."""
    counts = counts.sort_by("at")
    count = counts.column("n").to_numpy().astype(np.int64)
    best = counts.column("best").to_numpy().astype(np.int64)
    rated = []
    for links in texts.column("links").to_pylist():
        own = np.frombuffer(links, np.int32)
        rated.append((len(own), int(best[own].sum()), int(count[own].sum())))
    for i, name in enumerate(("n_links", "n_best", "count_sum")):
        texts = texts.append_column(name, pa.array([r[i] for r in rated], pa.int64()))
    return texts.drop_columns(["block", "links"])


def align_tokens(docs: DataFrame, path_a: str, path_b: str, with_groups: bool = True) -> DataFrame:
    """For every row of ``docs`` (doc_id, text), the token groups that both tokenizers agree on and how usual they are.

    ``groups`` lists them as ``a1,a2|b1;a3|b2,b3`` (null without ``with_groups``), ``groups_sha256`` is its digest.
    n_a, n_b and n_groups count tokens and groups. A group's last tokens of both sides end together and form a
    link: n_links counts them, count_sum adds up how often each link's pair is linked in all of ``docs``, and
    n_best counts the links whose pair is the most frequent one of its B token, ties included.

    A text that is null or empty, or that a tokenizer does not give back byte for byte, has zeros and empty texts.
    Rows are never merged: repeated rows and null ids come back as they are.
    """
    aligned = materialize(map_texts(
        docs.select(F.col("doc_id").cast("long"), "text"), _align_blocks(path_a, path_b, with_groups),
        "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, groups string, block long, "
        "links binary, pairs array<long>, uses array<long>"), "aligned")
    listed = aligned.where("pairs is not null").select("block", F.posexplode(F.arrays_zip("pairs", "uses"))).select(
        "block", F.col("pos").alias("at"), F.col("col.pairs").alias("pair"), F.col("col.uses").alias("uses"))
    counts = materialize(listed.groupBy("pair").agg(F.sum("uses").alias("n")), "pair-counts")
    token_b = F.expr("pair & 4294967295")
    top = counts.groupBy(token_b.alias("b")).agg(F.max("n").alias("top"))  # one row per token of B at most
    rated = materialize(counts.join(F.broadcast(top), token_b == F.col("b"))
                        .select("pair", "n", (F.col("n") == F.col("top")).alias("best")), "pair-ranks")
    back = listed.join(rated, "pair").select(F.col("block").alias("of_block"), "at", "n", "best")
    return (aligned.drop("pairs", "uses").groupBy("block").cogroup(back.groupBy("of_block")).applyInArrow(
        _rate_block, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, groups string, "
                     "n_links long, n_best long, count_sum long"))


def default_tokenizers() -> tuple[str, str]:
    """The byte-level vocabulary and the sentencepiece model in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def alignment_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's alignment, with the digest of its groups in place of their text."""
    return align_tokens(read_table(spark, base_dir, "documents"), *default_tokenizers(), with_groups=False).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
