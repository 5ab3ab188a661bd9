"""Finding secrets in texts: an index of trigrams names the few texts that each pattern has to read.

Every match of a pattern holds certain runs of three characters. They are read off the pattern as a Boolean query,
the lists of texts that hold each trigram are intersected and united by it, and only the texts left are searched. A
pattern without such runs, as a plain number in base 16, is searched for in all texts. Only DataFrame and SQL functions
touch the texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from re import _constants as sign, _parser  # the standard library's own reading of a pattern
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.plans.storage import materialize
from eventflow.plans.tables import read_table

BLOCK_TEXTS = 20_000  # distinct texts whose lists are intersected together
MOST_STRINGS = 64


class Rule(NamedTuple):
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


# The first three are the base rules; the others are the published formats of common keys.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("forge", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("signed", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

Query = str | tuple | None  # a trigram, ("and" or "or", parts), or None where anything can match


def _combine(op: str, parts: list[Query]) -> Query:
    if op == "or" and None in parts:
        return None
    parts = list(dict.fromkeys(p for p in parts if p is not None))
    return parts[0] if len(parts) == 1 else (op, tuple(parts)) if parts else None


def _held(strings: set[str]) -> Query:
    """The trigrams of a part that is one of ``strings``, without those that others already ask for."""
    sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
    least = [sorted(s) for s in sets if not any(other < s for other in sets)]
    return _combine("or", [_combine("and", grams) for grams in sorted(least)])


def _strings(tokens: Sequence) -> set[str] | None:
    """All texts that ``tokens`` can match, in lower case; None if they are too many."""
    out = {""}
    for op, value in tokens:
        if op is sign.LITERAL:
            step = {chr(value).lower()}
        elif op is sign.IN and all(o is sign.LITERAL for o, _ in value):
            step = {chr(v).lower() for _, v in value}
        elif op is sign.SUBPATTERN:
            step = _strings(value[-1])
        elif op is sign.BRANCH:
            each = [_strings(branch) for branch in value[1]]
            step = None if None in each else set().union(*each)
        elif op is sign.MAX_REPEAT and value[1] == 1:
            step = _strings(value[2])
            step = step and step | ({""} if value[0] == 0 else set())
        else:
            step = None
        if not step or len(out) * len(step) > MOST_STRINGS:
            return None
        out = {a + b for a, b in product(out, step)}
    return out


def _query(tokens: Sequence) -> Query:
    """What every match of ``tokens`` holds. Neighbouring parts are joined while their texts can be listed."""
    held, run = [], {""}
    for token in tokens:
        op, value = token
        step = _strings([token])
        if step and len(run) * len(step) <= MOST_STRINGS:
            run = {a + b for a, b in product(run, step)}
            continue
        held.append(_held(run))
        run = step or {""}
        if step is None and op is sign.SUBPATTERN:
            held.append(_query(value[-1]))
        elif step is None and op is sign.BRANCH:
            held.append(_combine("or", [_query(branch) for branch in value[1]]))
        elif step is None and op is sign.MAX_REPEAT and value[0] > 0:
            held.append(_query(value[2]))
    return _combine("and", [*held, _held(run)])


def trigram_query(pattern: str) -> Query:
    """The lower-case trigrams that each match of ``pattern`` holds; None if there is none that all must hold."""
    return _query(_parser.parse(pattern))


def _trigrams(query: Query) -> set[str]:
    return {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1])) if query else set()


def _postings(texts: DataFrame, grams: list[str], block_texts: int) -> DataFrame:
    """(block, lists): for each trigram the texts of the block that hold it. Copies of a text are one entry."""
    low = F.lower("text")
    held = texts.select("key", F.explode(F.array_compact(F.array(
        *[F.when(F.contains(low, F.lit(g)), F.lit(g)) for g in grams]))).alias("gram"))
    entries = materialize(held.distinct(), "postings")
    blocks = entries.count() // (block_texts * 4) + 1
    return (entries.groupBy(F.expr(f"pmod(key, {blocks}L)").alias("block"), "gram")
            .agg(F.collect_list("key").alias("texts"))
            .groupBy("block").agg(F.map_from_entries(F.collect_list(F.struct("gram", "texts"))).alias("lists")))


def _answer(query: Query) -> Column:
    """The texts of a block that ``query`` leaves."""
    if isinstance(query, str):
        return F.coalesce(F.col("lists")[query], F.array().cast("array<long>"))
    op, parts = query
    lists = F.array(*map(_answer, parts))
    return F.aggregate(lists, lists[0], F.array_intersect if op == "and" else F.array_union)


def candidates(texts: DataFrame, rules: Sequence[Rule], block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """(key, kinds): the rules that the text of each key has to be searched for, beside those without a query."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    grams = sorted(set().union(*map(_trigrams, queries.values())))
    if not grams:
        return texts.select("key", F.array().cast("array<string>").alias("kinds")).limit(0)
    left = F.array(*[F.struct(F.lit(kind).alias("kind"), _answer(q).alias("texts")) for kind, q in queries.items()])
    return (_postings(texts, grams, block_texts).select(F.explode(left).alias("of")).select(
        "of.kind", F.explode("of.texts").alias("key")).groupBy("key").agg(F.collect_list("kind").alias("kinds")))


def _matches(rule: Rule, order: int) -> Column:
    """All matches of a rule in ``text``, with the characters between them, so that places can be summed up."""
    between = F.split("text", rule.pattern, -1)
    whole = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
    part = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(rule.group))
    return F.transform(F.arrays_zip(between.alias("gap"), whole.alias("whole"), part.alias("part")), lambda m: F.struct(
        F.lit(order).alias("rule"), F.length(m["gap"]).alias("gap"), F.length(m["whole"]).alias("size"),
        (F.length(m["part"]) >= rule.least).alias("found")))


def secret_spans(docs: DataFrame, rules: Sequence[Rule] = RULES, block_texts: int = BLOCK_TEXTS) -> DataFrame:
    """doc_id and ``spans`` for every row of ``docs`` (doc_id, text), ordered by start and then by rule.

    A span is (start, rule, kind, end), in characters, without its end. Matches of one rule don't overlap; those of
    different rules can. A null or empty text has no spans. Repeated rows and null ids come back as they are.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    named = materialize(candidates(texts, rules, block_texts), "candidates")
    none = F.array().cast("array<struct<rule:int,gap:int,size:int,found:boolean>>")
    searched = []
    for order, rule in enumerate(rules):
        asked = F.array_contains("kinds", rule.kind) if trigram_query(rule.pattern) else F.lit(True)
        searched.append(F.when(asked & F.col("text").rlike(rule.pattern), _matches(rule, order)).otherwise(none))
    found = materialize(texts.join(named, "key", "left").select("doc_id", F.concat(*searched).alias("matches")), "matches")

    spanless = found.where("size(matches) = 0").select(
        "doc_id", F.expr("cast(array() as array<struct<start:bigint,rule:int,kind:string,end:bigint>>)").alias("spans"))
    so_far = Window.partitionBy("row", "rule").orderBy("pos")
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    placed = (found.where("size(matches) > 0").withColumn("row", F.monotonically_increasing_id())
              .select("row", "doc_id", F.posexplode("matches")).select("row", "doc_id", "pos", "col.*")
              .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far)))
    span = F.struct((F.col("end") - F.col("size")).alias("start"), "rule", kinds[F.col("rule")].alias("kind"), "end")
    spans = placed.groupBy("row", "doc_id").agg(F.array_sort(F.collect_list(F.when(F.col("found"), span))).alias("spans"))
    return spanless.unionByName(spans.drop("row"))


def secrets_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the number of base secrets and the places of all."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    spans = F.col("spans")
    return secret_spans(read_table(spark, base_dir, "documents")).select(
        "doc_id", *(number(rule.kind) for rule in RULES[:3]),
        F.sha2(listed(F.filter(spans, lambda s: s["rule"] < 3)), 256).alias("base_sha256"),
        listed(spans).alias("spans"))
