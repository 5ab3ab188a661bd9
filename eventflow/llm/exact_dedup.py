"""Exact de-duplication by naming blocks: equal texts end up with one integer name, different texts never do.

Each text is cut into blocks of fixed length. Equal blocks get the same integer, by their rank in
sorted order; then adjacent names are paired and the pairs named again, until one name stands for
the whole text. Texts are compared in full, so no hash collision can merge two documents. Only
DataFrame and SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.plans.storage import materialize
from eventflow.plans.tables import read_table

BLOCK_CHARS = 8192
BUCKET_ROWS = 20_000  # rows sorted together to rank one bucket of values
COMMON_ROWS = 2_000  # values with more rows than this are ranked once and joined back


def name_values(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Replace ``columns`` by ``name``: one integer per distinct combination of their values.

    Values are dealt to buckets by hash and ranked inside the bucket; bucket and rank make the name.
    A value that many rows share is named from its single distinct copy and joined back, so its
    rows never meet in one task.
    """
    spark = rows.sparkSession
    if rows.isEmpty():
        return rows.withColumn("name", F.lit(0).cast("long")).drop(*columns)
    rows = rows.withColumn("_hash", F.xxhash64(*columns))
    size = Observation()
    counts = rows.observe(size, F.count(F.lit(1)).alias("rows")).groupBy("_hash").count()
    common = materialize(counts.where(F.col("count") > COMMON_ROWS).select("_hash"), "common")
    buckets = max(spark.sparkContext.defaultParallelism, -(-size.get["rows"] // BUCKET_ROWS))

    def ranked(values: DataFrame) -> DataFrame:
        rank = F.dense_rank().over(Window.partitionBy("_bucket").orderBy(*columns)).cast("long")
        return (values.withColumn("_bucket", F.expr(f"pmod(_hash, {buckets}L)"))
                .withColumn("name", rank * F.lit(buckets) + F.col("_bucket")))

    kept = [c for c in rows.columns if c not in (*columns, "_hash")]
    rare = ranked(rows.join(common, "_hash", "left_anti")).select(*kept, "name")
    if common.isEmpty():
        return rare
    shared = rows.join(common, "_hash", "left_semi")
    # negative names keep the values of this table apart from those ranked above
    table = materialize(ranked(shared.select("_hash", *columns).distinct())
                        .select("_hash", *columns, (-F.col("name") - 1).alias("name")), "names")
    same = F.col("r._hash") == F.col("t._hash")
    for c in columns:
        same = same & F.col(f"r.{c}").eqNullSafe(F.col(f"t.{c}"))
    return rare.unionByName(shared.alias("r").join(table.alias("t"), same)
                            .select(*(f"r.{c}" for c in kept), "t.name"))


def name_texts(texts: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``level`` and ``name`` for every row of ``texts`` (doc_id, _text): equal pairs mean equal texts.

    The level is the number of pairing rounds that the text took, so names of different rounds
    never stand for the same text. Other columns of ``texts`` are kept.
    """
    rest = [c for c in texts.columns if c != "_text"]
    blocks = F.when(F.length("_text") <= block_chars, F.array("_text")).otherwise(
        F.expr(f"regexp_extract_all(_text, '(?s).{{1,{block_chars}}}', 0)"))
    rows = texts.select(*rest, F.posexplode(blocks).alias("at", "block"), F.size(blocks).alias("left"))
    named = materialize(name_values(rows, ["block"]), "names")
    done, level = [], 0
    while True:
        done.append(named.where(F.col("left") == 1).select(*rest, F.lit(level).alias("level"), "name"))
        named = named.where(F.col("left") > 1)
        if named.isEmpty():
            break
        pairs = (named.groupBy(*rest, F.expr("at div 2").cast("int").alias("at"),
                               F.ceil(F.col("left") / 2).cast("int").alias("left"))
                 .agg(F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("first"),
                      F.max(F.when(F.col("at") % 2 == 1, F.col("name"))).alias("second")))
        named = materialize(name_values(pairs, ["first", "second"]), "names")
        level += 1
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out


def exact_groups(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256 and ``row_id``.

    Texts are equal when identical as they stand; a null text counts as empty. The row with the largest
    doc_id of a group stays (null ids come last; of rows that repeat the id as well, one stays).
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row_id"), "doc_id",
                        F.coalesce("text", F.lit("")).alias("_text"))
    named = materialize(name_texts(texts.withColumn("text_sha256", F.sha2("_text", 256))), "identities")
    # written before the join, so that Spark can split the rows of a very large group
    best = materialize(named.groupBy("level", "name").agg(
        F.count(F.lit(1)).alias("group_size"), F.max(F.struct("doc_id", "row_id")).alias("best")), "groups")
    return named.join(best, ["level", "name"]).select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), "group_size",
        (F.col("row_id") == F.col("best.row_id")).alias("kept"), "text_sha256", "row_id")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged."""
    kept = materialize(
        exact_groups(docs).groupBy(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
        .agg(F.max("kept").alias("_kept"), F.count(F.lit(1)).alias("_rows")).where("_kept"), "kept")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.sha2(F.coalesce("text", F.lit("")), 256) == F.col("_sha"))
    once = docs.join(kept.where("_rows = 1"), same, "left_semi")
    again = kept.where("_rows > 1")
    if again.isEmpty():
        return once
    repeated = docs.join(again, same).dropDuplicates(["_id", "_sha"])
    return once.unionByName(repeated.select(*docs.columns))


def copies_among_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exact_groups(read_table(spark, base_dir, "documents")).drop("row_id")
