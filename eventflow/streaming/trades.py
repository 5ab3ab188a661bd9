"""Standing jobs over the trade feed: hourly revenue, the changelog of sales per product, and spend per client.

Each job is one stream. A micro-batch keeps the trades it sees for the first time, continues from what the batch before
it stored, and stores its own results under its number. A stopped job goes on where it was; a batch that is run
again replaces its own results.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.state import sums_since_silence
from eventflow.plans.slots import SlotTable, slots_of
from eventflow.session import configure
from eventflow.streaming.jobs import first_deliveries
from eventflow.streaming.lateness import Progress, RunningSums, last_batch, store_batch

HOUR_US = 3_600_000_000
PARTS = "published long, revised long, late long, n_late long"


class HourlyRevenue:
    """Revenue per hour of trade time: published when the hour closes, revised for a while, then only reconciled.

    An hour closes when an earlier trade reached its end. Trades up to ``allowed_seconds`` later revise it; what comes
    after them goes to ``too_late``. ``publications`` holds one row per published total, with the arrival_seq of
    the trade that caused it (null where the hour closed).
    """

    def __init__(self, work_dir: str, allowed_seconds: int = 900):
        self.work_dir = work_dir
        self.allowed_us = allowed_seconds * 1_000_000
        self.progress = Progress("trade_time", "arrival_seq", f"{work_dir}/progress")
        self.totals = SlotTable(f"{work_dir}/hours", PARTS)

    def __call__(self, trades: DataFrame, batch_id: int) -> None:
        slot = F.floor(F.unix_micros("trade_time") / HOUR_US).cast("long")
        end = (F.col("slot") + 1) * HOUR_US
        kind = (F.when(F.col("hi_us").isNull() | (F.col("hi_us") < end), "on time")
                .when(F.col("hi_us") < end + self.allowed_us, "revising").otherwise("too late"))
        judged = store_batch(self.progress(trades, batch_id).withColumn("slot", slot).withColumn("kind", kind),
                        f"{self.work_dir}/judged", batch_id)
        store_batch(judged.where("kind = 'too late'").drop("slot", "kind", "hi_us"), f"{self.work_dir}/too_late", batch_id)

        def total(condition: str):
            return F.coalesce(F.sum(F.when(F.expr(condition), F.col("amount"))), F.lit(0))

        self.totals.add(judged.groupBy("slot").agg(
            total("kind = 'on time'").alias("published"), total("kind <> 'too late'").alias("revised"),
            total("kind = 'too late'").alias("late"), F.count_if(F.expr("kind = 'too late'")).alias("n_late")), batch_id)
        self._publish(judged, batch_id)

    def _publish(self, judged: DataFrame, batch_id: int) -> None:
        spark = judged.sparkSession
        before, after = self.progress.reached(spark, batch_id), self.progress.reached(spark, batch_id + 1)
        if before is None:  # the first batch can close any hour that it holds
            closed = [s for s in slots_of(judged, F.col("slot")) if s < after // HOUR_US]
        else:
            closed = range(before // HOUR_US, after // HOUR_US)
        revising = judged.where("kind = 'revising'")
        published = self.totals.read(spark, closed, batch_id + 1).groupBy("slot").agg(
            F.sum("published").alias("amount")).select("slot", F.lit(None).cast("long").alias("arrival_seq"), "amount")
        touched = slots_of(revising, F.col("slot"))
        if touched:
            # all on-time trades of an hour come before its first revising one
            earlier = self.totals.read(spark, touched, batch_id).groupBy("slot").agg(F.sum("revised").alias("base"))
            own = judged.where("kind = 'on time'").groupBy("slot").agg(F.sum("amount").alias("own"))
            steps = (revising.withColumn("so_far", F.expr(
                "sum(amount) OVER (PARTITION BY slot ORDER BY arrival_seq ROWS UNBOUNDED PRECEDING)"))
                .join(earlier, "slot", "left").join(own, "slot", "left"))
            published = published.unionByName(steps.select("slot", "arrival_seq", F.expr(
                "so_far + coalesce(base, 0) + coalesce(own, 0)").alias("amount")))
        store_batch(published.select(F.timestamp_micros(F.col("slot") * HOUR_US).alias("window_start"), "arrival_seq", "amount"),
               f"{self.work_dir}/publications", batch_id)


def hourly_revenue(spark: SparkSession, trades_dir: str, work_dir: str,
                   trigger: Mapping[str, object] | None = None) -> DataFrame:
    """Per hour: the total at its closing, the total after 15 minutes of revisions, and what came too late for both."""
    configure(spark)
    revenue = HourlyRevenue(work_dir)
    first_deliveries(spark, trades_dir, work_dir, "trade_id", then=revenue, trigger=trigger)
    return revenue.totals.read_all(spark).groupBy("slot").agg(
        F.sum("published").alias("published_amount"), F.sum("revised").alias("revised_amount"),
        F.sum("late").alias("late_amount"), F.sum("n_late").alias("n_late")).select(
        F.timestamp_micros(F.col("slot") * HOUR_US).alias("window_start"),
        "published_amount", "revised_amount", "late_amount", "n_late")


def apply_changes(current: DataFrame, changes: DataFrame, key: str, value: str, seq: str = "arrival_seq") -> DataFrame:
    """The table ``current`` (key, value, seq) after ``changes`` (also with ``op``).

    The newest inserted or updated value of a key stands, so changes that are applied again change nothing.
    """
    new = changes.where("op <> '-U'").select(key, value, seq)
    return current.select(key, value, seq).unionByName(new).groupBy(key).agg(
        F.max_by(value, seq).alias(value), F.max(seq).alias(seq))


def sales_changelog(spark: SparkSession, trades_dir: str, work_dir: str,
                    trigger: Mapping[str, object] | None = None) -> DataFrame:
    """Every change of a product's revenue: '+I' at its first trade, then '-U' and '+U' where the revenue changes.

    The table ``current`` in ``work_dir`` follows the changes, one version per micro-batch.
    """
    configure(spark)
    sums = RunningSums("product", "arrival_seq", "amount", f"{work_dir}/running", f"{work_dir}/totals",
                       keep=("product", "arrival_seq", "amount"))

    def change(op: str, value: str):
        return F.struct(F.lit(op).alias("op"), F.expr(value).alias("amount_total"))

    def step(trades: DataFrame, batch_id: int) -> None:
        rows = F.when(F.col("running_count") == 1, F.array(change("+I", "running_sum"))).when(
            F.col("amount") != 0, F.array(change("-U", "running_sum - amount"), change("+U", "running_sum")))
        changes = store_batch(sums(trades, batch_id).select("arrival_seq", "product", F.inline(rows))
                         .select("arrival_seq", "op", "product", "amount_total"), f"{work_dir}/changes", batch_id)
        before = last_batch(spark, f"{work_dir}/current", batch_id, "product string, amount_total long, arrival_seq long")
        store_batch(apply_changes(before, changes, "product", "amount_total"), f"{work_dir}/current", batch_id)

    first_deliveries(spark, trades_dir, work_dir, "trade_id", then=step, trigger=trigger)
    return spark.read.parquet(f"{work_dir}/changes").drop("batch")


def client_spend(spark: SparkSession, trades_dir: str, work_dir: str, timeout_seconds: int = 6 * 3600,
                 trigger: Mapping[str, object] | None = None) -> DataFrame:
    """Each trade with its client's spend and trades since the client was last silent for ``timeout_seconds``.

    Time is that of arrival. What is known of a client enters the next micro-batch as one row before its trades.
    Clients whose time ran out are left out of the stored state, whether they return or not.
    """
    configure(spark)
    state = "client_name string, ingest_time timestamp, amount long, n long"

    def step(trades: DataFrame, batch_id: int) -> None:
        known = last_batch(spark, f"{work_dir}/clients", batch_id, state).withColumn("arrival_seq", F.lit(-1).cast("long"))
        rows = known.unionByName(trades.select("client_name", "ingest_time", "amount", F.lit(1).cast("long").alias("n"),
                                               "arrival_seq"))
        summed = store_batch(sums_since_silence(rows, "client_name", "arrival_seq", "ingest_time", {"spend": "amount", "n_trades": "n"},
                                           timeout_seconds), f"{work_dir}/summed", batch_id)
        store_batch(summed.where("arrival_seq >= 0").select("arrival_seq", "client_name", "spend", "n_trades"),
               f"{work_dir}/spend", batch_id)
        now = summed.agg(F.max("ingest_time")).first()[0]
        last = summed.groupBy("client_name").agg(F.max_by(F.struct("ingest_time", "spend", "n_trades"), "arrival_seq").alias("s"))
        live = F.col("s.ingest_time") + F.expr(f"INTERVAL {timeout_seconds} SECONDS") > F.lit(now)
        store_batch(last.where(live).select("client_name", "s.ingest_time", F.col("s.spend").alias("amount"),
                                       F.col("s.n_trades").alias("n")), f"{work_dir}/clients", batch_id)

    first_deliveries(spark, trades_dir, work_dir, "trade_id", then=step, trigger=trigger)
    return spark.read.parquet(f"{work_dir}/spend").drop("batch")
