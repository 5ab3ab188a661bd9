"""Token ids of whole texts in bulk, for lower-casing tokenizers that treat every word on its own."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from eventflow.llm.words import BLANK, split_words, text_bytes

CACHED_WORDS = 800_000
LETTER = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
STOP = np.isin(np.arange(256), list(b".,;:!?#$%&*()+=/\"@"))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@lru_cache(2)
def _load(path: str) -> tuple[Tokenizer, dict[str, bytes]]:
    """The tokenizer and the words known so far."""
    return Tokenizer.from_file(path), {}


def _encode(words: list[str], tokenizer: Tokenizer) -> list[bytes]:
    """Ids of each word, as bytes. Words go through the tokenizer joined by a sign that none of them has, at half the cost."""
    joined = " ".join(words)
    sign = next((c for c in "~^`_=" if c not in joined), None)
    if sign is None:
        return [np.array(e.ids, np.uint32).tobytes() for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
    (mark,) = tokenizer.encode(sign, add_special_tokens=False).ids
    texts = ["".join(f"{w} {sign} " for w in words[i:i + 1000]) for i in range(0, len(words), 1000)]
    out = []
    for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False):
        ids = np.array(encoded.ids, np.uint32)
        ends = np.flatnonzero(ids == mark) * 4
        ids = ids.tobytes()
        out += [ids[begin:end] for begin, end in zip([0, *(ends + 4).tolist()], ends.tolist())]
    return out


def token_ids(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts, one after the other, and where each text's ids begin and the last end.

    Texts are cut at blanks and between a letter and a stop, where the tokenizer cuts as well. Each
    distinct piece is encoded once per call, and pieces met in earlier calls of the process not at all.
    """
    tokenizer, known = _load(path)
    data, at = text_bytes(texts)
    first = np.zeros(len(data), bool)
    first[1:] = LETTER[data[:-1]] & STOP[data[1:]]
    first[split_words(texts).starts] = True
    starts, blank = np.flatnonzero(first), BLANK[data]
    ends = np.concatenate([starts - np.cumsum(blank)[starts], [len(data) - blank.sum()]]).astype(np.int32)
    if b"<|" not in data.tobytes():  # else lower case could turn a word into a special token
        data = LOWER[data]
    pieces = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(ends), pa.py_buffer(data[~blank])).dictionary_encode()
    distinct = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()  # many times as fast as to_pylist()
    new = [w for w in distinct if w not in known]
    if len(known) + len(new) > CACHED_WORDS:
        known.clear()
        new = distinct
    known.update(zip(new, _encode(new, tokenizer)))
    ids = [known[w] for w in distinct]
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    flat = np.frombuffer(b"".join(ids), np.uint32)
    index = pieces.indices.to_numpy()
    lengths = sizes[index]
    after = np.concatenate([[0], np.cumsum(lengths)])
    begins = (np.cumsum(sizes) - sizes)[index]
    out = flat[np.repeat(begins - after[:-1], lengths) + np.arange(after[-1])]
    return out, after[np.searchsorted(starts, at)]
