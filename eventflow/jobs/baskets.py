"""Jobs over basket entries: SQL views, lateral token joins and typed results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.udfs import register_token_table_function, token_structs
from eventflow.operators.joins import lateral_tokens
from eventflow.operators.tables import register_view
from eventflow.plans.storage import materialize
from eventflow.plans.tables import read_table

TABLE = "basket_entries"


def entries(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, TABLE)


def basket_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The basket view: buyer (from user_id), product, amount, plus entry_id."""
    register_view(entries(spark, base_dir), "basket",
                  "entry_id BIGINT, buyer BIGINT, product STRING, amount INT",
                  source_columns=["entry_id", "user_id", "product", "amount"])
    return spark.sql("SELECT * FROM basket")


# Projection with a comparison filter; a null amount fails the test.
SMALL_ENTRIES_SQL = """
SELECT entry_id, user_id, product, amount
FROM basket_entries
WHERE amount < 3000
"""


def small_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entries with amount below 3000, from SQL text."""
    entries(spark, base_dir).createOrReplaceTempView("basket_entries")
    return spark.sql(SMALL_ENTRIES_SQL)


def typed_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """The small entries as a scalar column, a pair and a named record per row."""
    df = small_entries(spark, base_dir)
    return df.select("entry_id", "amount",
                     F.struct("user_id", "amount").alias("pair"),
                     F.struct("user_id", "product", "amount").alias("record"))


def product_tokens(spark: SparkSession, base_dir: str, outer: bool = False) -> DataFrame:
    """Entries joined to the '#'-separated tokens of their product (lateral join)."""
    df = entries(spark, base_dir).select("entry_id", "user_id", "product", "amount")
    return lateral_tokens(df, token_structs("product"), outer=outer)


def product_tokens_outer(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``product_tokens``; entries with no token stay once, padded with nulls."""
    return product_tokens(spark, base_dir, outer=True)


def product_tokens_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """The registered SQL table function used under LATERAL."""
    name = register_token_table_function(spark)
    entries(spark, base_dir).createOrReplaceTempView("basket_entries")
    return spark.sql(f"SELECT b.entry_id, t.word, t.length "
                     f"FROM basket_entries b, LATERAL {name}(b.product) t")


def token_affinity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of tokens that share an entry, with their numbers of entries and how much likelier they meet than by chance.

    Pairs are counted by pair, so a common token's pairs spread over all tasks; they are written before its own
    count is joined, so that Spark can split the join where one token has very many partners.
    """
    tokens = F.array_sort(F.array_distinct(F.transform(token_structs("product"), lambda t: t["word"])))
    listed = materialize(entries(spark, base_dir).select(tokens.alias("tokens")).where(F.size("tokens") > 0), "basket-tokens")
    partners = F.transform("tokens", lambda a, i: F.transform(
        F.slice("tokens", i + 2, F.size("tokens")), lambda b: F.struct(a.alias("token_a"), b.alias("token_b"))))
    pairs = materialize(listed.select(F.explode(partners).alias("own")).select(F.inline("own"))
                        .groupBy("token_a", "token_b").agg(F.count(F.lit(1)).alias("n_both")), "token-pairs")
    counts = materialize(listed.select(F.explode("tokens").alias("token")).groupBy("token")
                         .agg(F.count(F.lit(1)).alias("n")), "token-counts")
    n = listed.count()
    return (pairs.join(counts.select(F.col("token").alias("token_a"), F.col("n").alias("n_a")), "token_a")
            .join(counts.select(F.col("token").alias("token_b"), F.col("n").alias("n_b")), "token_b")
            .select("token_a", "token_b", "n_both", "n_a", "n_b",
                    (F.col("n_both").cast("double") * n / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))
