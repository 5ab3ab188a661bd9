"""Reports over the event feeds: revenue per page, conversion, retention, and feed quality."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.jobs.feeds import FEEDS
from eventflow.jobs.visits import trades, visits
from eventflow.plans.dedup import first_delivery
from eventflow.plans.ordering import Scan, prefix_scan
from eventflow.plans.tables import read_table
from eventflow.session import new_work_dir

CREDIT_US = 20 * 60 * 1_000_000  # a trade this long after a visit still counts as its result


def credited_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trade with the page visit that its buyer made last before it, if within 20 minutes.

    Visits and trades of a user are merged in time order and the last visit is carried
    along, so a busy user costs no pairs of visits and trades.
    """
    v = visits(spark, base_dir, named_only=True).where(F.col("url").isNotNull()).select(
        F.col("user_name").alias("user"), F.unix_micros("visit_time").alias("at"), F.lit(0).alias("side"),
        "arrival_seq", F.struct(F.unix_micros("visit_time").alias("at"), "arrival_seq", "visit_id",
                                F.substring_index("url", "?", 1).alias("page")).alias("visit"))
    t = trades(spark, base_dir).select(
        F.col("client_name").alias("user"), F.unix_micros("trade_time").alias("at"), F.lit(1).alias("side"),
        "arrival_seq", "trade_id", "amount")
    merged = prefix_scan(v.unionByName(t, allowMissingColumns=True), ["user"], ["at", "side", "arrival_seq"],
                         [Scan("last", "max", "visit")])
    recent = F.col("at") - F.col("last.at") <= CREDIT_US
    return merged.where("side = 1").select("trade_id", "amount", F.when(recent, F.col("last.visit_id")).alias("visit_id"),
                                           F.when(recent, F.col("last.page")).alias("page"))


def revenue_per_page(spark: SparkSession, base_dir: str, credited_dir: str | None = None) -> DataFrame:
    """Trades and their amount per page that led to them; the null page holds all other trades.

    The credited trades are written to ``credited_dir``, or to a new folder below the checkpoint folder.
    """
    path = credited_dir or new_work_dir(spark, "credited-trades")
    credited_trades(spark, base_dir).write.parquet(path)
    return spark.read.parquet(path).groupBy("page").agg(F.count(F.lit(1)).alias("n_trades"),
                                                        F.sum("amount").alias("amount"))


def hourly_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and hour: visits, users, and users who traded within 20 minutes after a visit.

    Time runs backwards here, so that each visit meets its user's next trade.
    """
    v = visits(spark, base_dir).select(
        F.col("user_name").alias("user"), (-F.unix_micros("visit_time")).alias("back"), F.lit(1).alias("side"),
        "arrival_seq", "feed", F.window("visit_time", "1 hour").start.alias("window_start"))
    t = trades(spark, base_dir).select(
        F.col("client_name").alias("user"), (-F.unix_micros("trade_time")).alias("back"), F.lit(0).alias("side"),
        "arrival_seq", F.unix_micros("trade_time").alias("trade_us"))
    merged = prefix_scan(v.unionByName(t, allowMissingColumns=True), ["user"], ["back", "side", "arrival_seq"],
                         [Scan("next_us", "min", "trade_us")])
    # users first: one row for each user, feed and hour is left to count
    users = merged.where("side = 1").groupBy("feed", "window_start", "user").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.col("next_us") + F.col("back") <= CREDIT_US).alias("converted"))
    return users.groupBy("feed", "window_start").agg(
        F.sum("n").alias("n_visits"), F.count("user").alias("n_users"),
        F.count_if(F.col("user").isNotNull() & F.col("converted")).alias("n_converted")).withColumn(
        "conversion_rate", F.try_divide("n_converted", "n_users"))


def weekly_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many of the users who first came in one week came again in each later week."""
    weeks = visits(spark, base_dir, named_only=True).select(
        "user_name", F.to_date(F.date_trunc("week", "visit_time")).alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("user_name"))
    active = (weeks.withColumn("cohort_week", first)
              .groupBy("cohort_week", F.floor(F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"))
              .agg(F.count(F.lit(1)).alias("n_active")))
    # everyone of a cohort is active in its first week
    cohort = F.max(F.when(F.col("week_no") == 0, F.col("n_active"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("n_cohort", cohort).select(
        "cohort_week", "week_no", "n_cohort", "n_active", (F.col("n_active") / F.col("n_cohort")).alias("retention"))


def daily_feed_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per feed and arrival day: copied rows, events sent again, new events, and faults of the new ones."""
    def report(origin: str, table: str, id_col: str, event_time: str) -> DataFrame:
        rows = read_table(spark, base_dir, table)
        by_event = Window.partitionBy(id_col).orderBy("arrival_seq")
        rows = rows.select(
            F.to_date("ingest_time").alias("arrival_day"),
            F.row_number().over(by_event).alias("place"),
            F.coalesce(F.lag("arrival_seq").over(by_event) == F.col("arrival_seq"), F.lit(False)).alias("copy"),
            reduce(or_, [F.col(c).isNull() for c in rows.columns]).alias("incomplete"),
            (F.col(event_time) > F.col("ingest_time")).alias("future"))
        new = F.col("place") == 1
        return rows.groupBy(F.lit(origin).alias("origin"), "arrival_day").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_if("copy").alias("n_copies"),
            F.count_if(~F.col("copy") & ~new).alias("n_resent"), F.count_if(new).alias("n_events"),
            F.count_if(new & F.col("incomplete")).alias("n_incomplete"),
            F.count_if(new & F.col("future")).alias("n_future"))

    return reduce(DataFrame.unionByName, [report(name, table, id_col, event_time)
                                          for name, (table, id_col, _, event_time) in FEEDS.items()])


def arrival_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long events take to arrive, per origin and per visit feed, to choose watermark delays.

    A percentile is a delay that occurs, off by at most one event in ten thousand.
    """
    def delays(origin: str, table: str, id_col: str, event_time: str) -> DataFrame:
        events = first_delivery(read_table(spark, base_dir, table), id_col).where(F.col(event_time).isNotNull())
        whole = F.lit(None).cast("string")
        groups = F.array(whole, F.col("feed")) if "feed" in events.columns else F.array(whole)
        return events.select(F.lit(origin).alias("origin"), F.explode(groups).alias("feed"),
                             (F.unix_micros("ingest_time") - F.unix_micros(event_time)).alias("delay"))

    every = reduce(DataFrame.unionByName, [delays(name, table, id_col, event_time)
                                           for name, (table, id_col, _, event_time) in FEEDS.items()])
    shares = {"p50_us": 0.5, "p90_us": 0.9, "p99_us": 0.99, "p999_us": 0.999}
    found = every.groupBy("origin", "feed").agg(
        F.count(F.lit(1)).alias("n_events"), F.min("delay").alias("min_us"), F.max("delay").alias("max_us"),
        F.percentile_approx("delay", list(shares.values()), 10_000).alias("p"))
    return found.select("origin", "feed", "n_events", "min_us",
                        *[F.col("p")[i].alias(name) for i, name in enumerate(shares)], "max_us")
