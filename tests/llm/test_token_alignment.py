"""Aligned tokens against whole texts encoded one by one. The texts are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventflow.llm.token_alignment import Aligner, align_tokens, default_tokenizers, shared_ends

PARTS = [" ", " ", "a", "Bé", "é", "中文", "　", "\n", "12", ".", "'s", " ", "\xa0", "<s>", "🙂", "\x1e", "<|endoftext|>", "<0x41>",
         "word", "water"]


def align_by_hand(texts):
    tools, uses, found = Aligner(*default_tokenizers()), Counter(), []
    for key, text in texts:
        raw = f" {text}".encode()
        a = tools.a.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = tools.b.encode(text) if text else []
        if not text or b"".join(tools.bytes_a[i] for i in a) != raw or b"".join(tools.bytes_b[i] for i in b) != raw:
            found.append((key, 0, 0, [], ""))
            continue
        ends = []
        for ids, table in ((a, tools.bytes_a), (b, tools.bytes_b)):
            at, own = 0, {}
            for i, token in enumerate(ids):
                at += len(table[token])
                own[at] = i
            ends.append(own)
        groups, links, i0, j0 = [], [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            i, j = ends[0][end] + 1, ends[1][end] + 1
            groups.append(",".join(map(str, a[i0:i])) + "|" + ",".join(map(str, b[j0:j])))
            links.append((a[i - 1], b[j - 1]))
            i0, j0 = i, j
        uses.update(links)
        found.append((key, len(a), len(b), links, ";".join(groups)))
    best = defaultdict(int)
    for (_, b), n in uses.items():
        best[b] = max(best[b], n)
    return Counter((key, na, nb, len(links), len(links), sum(uses[x] == best[x[1]] for x in links),
                    sum(uses[x] for x in links), hashlib.sha256(groups.encode()).hexdigest() if groups else "", groups)
                   for key, na, nb, links, groups in found)


def test_groups_and_counts_match_whole_texts(spark):
    rng = random.Random(4)
    texts = ["", None, " ", "  ", "▁▁a b", "a" * 5000, "中文字" * 300, " " * 50 + "x", "a  b   c ", "\x00 b"]
    texts += ["".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 60))) for _ in range(300)]
    rows = [*enumerate(texts), (None, "no id"), (None, None), (3, "twice"), (3, "twice")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, block long, links long")
    got = align_tokens(docs, *default_tokenizers()).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "groups").collect()
    assert Counter(map(tuple, got)) == align_by_hand(rows)
    assert align_tokens(docs.limit(0), *default_tokenizers()).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_shared_ends_are_all_found(seed):
    rng = random.Random(seed)
    last = rng.randrange(2, 200)
    a, b = (sorted({*rng.sample(range(1, last), rng.randrange(last - 1)), last}) for _ in range(2))
    found = shared_ends(np.array(a), np.array(b)).tolist()
    assert [a[i] for i, _ in found] == sorted(set(a) & set(b))
    assert all(a[i] == b[j] for i, j in found)
