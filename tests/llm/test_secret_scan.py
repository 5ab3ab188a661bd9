"""Found secrets against a plain search with every pattern. All credentials are made up for the tests."""

import random
import re
from collections import Counter

from eventflow.llm.secret_scan import RULES, Rule, candidates, secret_spans, trigram_query

# the base rules as they are stated: whole runs first, then the short ones dropped
STATED = [RULES[0], Rule("access", r"AKIA[A-Z0-9]+", 20), Rule("hex", r"[0-9a-f]+", 24), *RULES[3:]]
PARTS = ["token", "=", "secret", " : ", "Password", "'", '"', "abc123", "AKIA" + "A1" * 9, "AKIA", "deadbeef" * 4, "f" * 23, " ", "\n",
         "é", "🙂", "api_key", "APIKEY", "=x", "-----BEGIN RSA PRIVATE KEY-----", "ghp_" + "a" * 36, "xoxb-1234567890",
         "AIza" + "B" * 35, "eyJhbGciOiJ.eyJhbGciOiJ.abcdefgh12"]


def spans_by_hand(text):
    found = [(m.start(), order, rule.kind, m.end()) for order, rule in enumerate(STATED)
             for m in re.finditer(rule.pattern, text or "", re.ASCII) if len(m.group(rule.group)) >= rule.least]
    return tuple(sorted(found))


def test_spans_match_a_plain_search(spark):
    rng = random.Random(2)
    texts = ["", None, "token=secret:abcdef", " ".join(["token=abcdefgh"] * 5000), "x" * 200_000]
    texts += ["".join(rng.choice(PARTS) for _ in range(rng.randrange(1, 30))) for _ in range(600)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "secret=abcdef"), (None, None)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, key long, kinds string")
    for block_texts in (20_000, 20):
        got = Counter((r.doc_id, tuple(map(tuple, r.spans))) for r in secret_spans(docs, block_texts=block_texts).collect())
        assert got == Counter((key, spans_by_hand(text)) for key, text in rows)
    assert secret_spans(docs.limit(0)).count() == 0


def test_queries_hold_what_every_match_holds():
    assert trigram_query("ab[cd]e+f") == ("or", ("abc", "abd"))
    assert trigram_query("(?:secret|ab).*xyz") == "xyz"
    assert trigram_query("[0-9a-f]{24,}") is None
    assert trigram_query("secre(t|cy)?") == ("and", ("cre", "ecr", "sec"))


def test_only_texts_with_the_trigrams_are_searched(spark):
    texts = spark.createDataFrame([(1, "a token"), (2, "tok oke ken"), (3, "AKIA"), (4, "nothing")], "key long, text string")
    assert {r.key: r.kinds for r in candidates(texts, RULES).collect()} == {1: ["assign"], 2: ["assign"], 3: ["access"]}
