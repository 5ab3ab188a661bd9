"""Mixing sources to target weights by balanced sampling with the cube method.

Each source has a target number of words. A document of a source is expected in the mix target / size
times: as many whole times, and once more with the probability that is left. The cube method turns
these probabilities into decisions while it keeps, for every source, the number of documents and the
number of words at their expected totals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.plans.storage import materialize
from eventflow.plans.tables import read_table

WEIGHTS = (3, 1, 2)
CHUNK_ROWS = 50_000  # documents whose probabilities one task moves together
EPSILON = 1e-9


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """source, source_size and target for every source of ``sizes`` (source, size).

    Sources in code-point order, null last, take the weights in turn and share ``share`` times all words.
    No target exceeds ``most`` times its source; what is over goes to the others by weight. Sources are
    capped in order of size per weight, so the level at which the rest share evenly is found in one pass
    over running totals.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # one row per source from here on
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    totals = totals.withColumn("weight", F.array(*map(F.lit, weights))[turn].cast("double"))
    everyone = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = everyone.rowsBetween(Window.unboundedPreceding, -1)
    later = everyone.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = everyone.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(whole) - most * F.coalesce(F.sum("source_size").over(earlier), F.lit(0))
    level = left / F.sum("weight").over(later)  # words per weight if all earlier sources are capped, and no other
    fits = F.col("level") * F.col("weight") <= most * F.col("source_size")
    final = F.first(F.when(fits, F.col("level")), ignorenulls=True).over(whole)
    return (totals.withColumn("level", level).withColumn("final", final)
            .select("source", "source_size", F.least(  # least() passes over a null level: then all are capped
                most * F.col("source_size"), F.col("final") * F.col("weight")).alias("target")))


def flight(chance: np.ndarray, sizes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move probabilities to 0 or 1 until at most two are left, keeping two totals as they are.

    The totals are the sum of the probabilities and the sum of probability times size. Three open
    documents have one direction in which neither total changes; the step along it, either way, ends where
    the first of them reaches 0 or 1. The way is drawn so that each probability keeps its expectation.
    """
    chance = chance.copy()
    draws = rng.random(len(chance) + 1)
    held: list[int] = []
    for i in np.flatnonzero((chance > EPSILON) & (chance < 1 - EPSILON)).tolist():
        held.append(i)
        if len(held) < 3:
            continue
        a, b, c = held
        move = (sizes[c] - sizes[b], sizes[a] - sizes[c], sizes[b] - sizes[a])
        if not any(move):
            move = (1.0, -1.0, 0.0)
        p = (chance[a], chance[b], chance[c])
        up = min((1 - x) / m if m > 0 else x / -m for x, m in zip(p, move) if m)
        down = min(x / m if m > 0 else (1 - x) / -m for x, m in zip(p, move) if m)
        step = up if draws[i] * (up + down) < down else -down
        for k, x, m in zip(held[:], p, move):
            moved = x + step * m
            if moved <= EPSILON or moved >= 1 - EPSILON:
                moved = float(moved > 0.5)
                held.remove(k)
            chance[k] = moved
    return chance


def _move(last: bool):
    def run(part: pa.Table) -> pa.Table:
        """Move the chances of one chunk; the last chunk of a source also decides the documents left open.

        Long documents move first, so that the ones left open are short. Of all outcomes for these, the
        one closest to the expected number of words is taken.
        """
        part = part.sort_by([("size", "descending"), ("order", "ascending"), ("doc_id", "ascending")])
        sizes = part.column("size").to_numpy().astype(float)
        rng = np.random.default_rng(abs(part.column("order")[0].as_py()))
        chance = flight(part.column("chance").to_numpy(), sizes, rng)
        open_ones = np.flatnonzero((chance > 0) & (chance < 1))
        if last and len(open_ones):
            outcomes = (np.arange(2 ** len(open_ones))[:, None] >> np.arange(len(open_ones))) & 1
            miss = np.abs((outcomes - chance[open_ones]) @ sizes[open_ones])
            chance[open_ones] = outcomes[miss.argmin()]
        return part.set_column(part.column_names.index("chance"), "chance", pa.array(chance)).drop_columns("chunk")
    return run


def cube_sample(units: DataFrame, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """``units`` (source, doc_id, size, chance) with every chance moved to 0 or 1.

    Each source is cut into chunks; a chunk leaves at most two documents open, and these meet again in
    fewer chunks, until one chunk per source is left, which also decides the last two. Chunks and draws
    depend on ids only, so that a rerun decides alike.
    """
    now = materialize(units.withColumn("order", F.xxhash64(*(c for c in units.columns if c != "chance"))), "chances")
    decided, turn = [], 0
    is_open = (F.col("chance") > 0) & (F.col("chance") < 1)
    while True:
        counts = now.where(is_open).groupBy("source").count().withColumn(
            "chunks", F.ceil(F.col("count") / chunk_rows).cast("int")).drop("count")
        most = counts.agg(F.max("chunks")).first()[0]
        decided.append(now.where(~is_open))
        if most is None:
            break
        placed = (now.where(is_open).alias("a").join(counts.alias("b"), F.col("a.source").eqNullSafe(F.col("b.source")))
                  .select("a.*", F.expr(f"pmod(xxhash64(`order`, {turn}), chunks)").alias("chunk")))
        now = materialize(placed.groupBy("source", "chunk").applyInArrow(_move(most == 1), now.schema), "chances")
        turn += 1
    out = decided[0]
    for part in decided[1:]:
        out = out.unionByName(part)
    return out


def _decided(docs: DataFrame, keys: list[str], weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """``keys``, size, copies, source_size, target, least and more for every distinct row of ``keys`` and size.

    Each of the equal rows comes ``least`` times, and the first ``more`` of them once more. Together they are
    expected a certain number of times; its whole part is taken as it is, and the cube method decides on the rest.
    """
    size = F.coalesce(F.expr(r"size(filter(split(text, '[ \\t-\\r]+'), w -> w != ''))"), F.lit(0))
    size = F.when(F.col("text").isNull(), 0).otherwise(size).cast("long")
    found = docs.withColumn("_size", size).withColumn("_text_hash", F.xxhash64("text"))
    sizes = materialize(found.select(*keys, F.col("_size").alias("size"))
                        .groupBy(*keys, "size").agg(F.count(F.lit(1)).alias("copies")), "sizes")
    targets = materialize(source_targets(
        sizes.select("source", (F.col("size") * F.col("copies")).alias("size")), weights, share, most), "targets")
    joined = sizes.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    extra = (ratio - F.floor(ratio)) * F.col("copies")
    rest = extra - F.floor(extra)
    units = joined.select("s.*", F.floor(ratio).alias("least"),
                          (F.floor(extra) + (rest > 1 - EPSILON).cast("long")).alias("more"),
                          F.when((rest < EPSILON) | (rest > 1 - EPSILON), 0.0).otherwise(rest).alias("chance"))
    done = cube_sample(units).alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
    return done.select(*(f"s.{c}" for c in keys), "size", "copies", "source_size", "target", "least",
                       (F.col("more") + F.col("chance").cast("long")).alias("more"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                most: float = 2.0) -> DataFrame:
    """doc_id, size, source_size, target, taken and times for every row of ``docs``.

    ``size`` counts the words of the whole text (0 without a text), ``times`` how often the mix holds the
    document, ``taken`` the words it takes. Of rows equal in doc_id, source and size, some can come once more
    than the others.
    """
    decided = _decided(docs, ["doc_id", "source"], weights, share, most).withColumn(
        "copy", F.explode(F.expr("sequence(1, copies)")))
    times = F.col("least") + (F.col("copy") <= F.col("more")).cast("long")
    return decided.select("doc_id", "size", "source_size", "target", (F.col("size") * times).alias("taken"),
                          times.alias("times"), "source")


def take_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as the mix holds it.

    Rows equal in doc_id, source and text stand for each other: one of them comes as often as all together. A
    null or empty text has no words and comes as often as its source's other texts are expected to.
    """
    decided = _decided(docs, ["doc_id", "source", "_text_hash"], weights, share, most)
    times = materialize(decided.select(
        F.col("doc_id").alias("_id"), F.col("source").alias("_source"), F.col("_text_hash").alias("_hash"),
        (F.col("copies") > 1).alias("_repeated"), (F.col("copies") * F.col("least") + F.col("more")).alias("_times"))
        .where("_times > 0"), "times")
    same = (F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
            & (F.xxhash64("text") == F.col("_hash")))
    taken = docs.join(times.where("not _repeated"), same)
    repeated = times.where("_repeated")
    if not repeated.isEmpty():
        taken = taken.unionByName(docs.join(repeated, same).dropDuplicates(["_id", "_source", "_hash"]))
    return taken.withColumn("_copy", F.explode(F.expr("sequence(1L, _times)"))).select(*docs.columns)


def mix_of_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the words that the mix takes of it."""
    return mix_sources(read_table(spark, base_dir, "documents"))
