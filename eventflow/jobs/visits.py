"""Jobs over page views (``page_visits``) and purchases (``trade_fills``).

Both feeds arrive at least once. ``user_name`` and ``client_name`` name the same users
and compare exactly as stored (case and blanks matter).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.timefmt import epoch_millis, format_time, millis_between, \
    parse_datetime_strict
from eventflow.functions.udfs import register_day_function, unit_price
from eventflow.functions.values import remainder, safe_add, safe_ratio, between_exclusive
from eventflow.operators import joins, lateness, rolling, windows
from eventflow.operators.routing import partition_by_rule, prefix_rule, project_positions
from eventflow.operators.setops import co_map, union_all
from eventflow.functions.text import split_literal
from eventflow.plans.dedup import distinct_deliveries, first_delivery
from eventflow.plans.ordering import table_bounds
from eventflow.plans.tables import read_table
from eventflow.session import new_work_dir

VISITS = "page_visits"
TRADES = "trade_fills"


def visits(spark: SparkSession, base_dir: str, named_only: bool = False) -> DataFrame:
    """First delivery of each visit; optionally only those with a user name."""
    df = first_delivery(read_table(spark, base_dir, VISITS), "visit_id")
    if named_only:
        df = df.where(F.col("user_name").isNotNull())
    return df


def trades(spark: SparkSession, base_dir: str) -> DataFrame:
    """First delivery of each trade."""
    return first_delivery(read_table(spark, base_dir, TRADES), "trade_id")


def _bounds(spark: SparkSession, base_dir: str, table: str, column: str = "arrival_seq"):
    raw = read_table(spark, base_dir, table)
    return table_bounds(raw, f"{base_dir}/{table}", column)


# --- aggregates -------------------------------------------------------------------

def visits_with_url_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits with a URL per user (a null user is one group)."""
    return rolling.group_count(visits(spark, base_dir), "user_name", "url")


def visit_count_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changelog (+I, -U, +U) of each user's count of visits with a URL."""
    df = visits(spark, base_dir, named_only=True)
    out = rolling.group_changelog(df, "user_name", "arrival_seq",
                                  F.col("url").isNotNull().cast("int"),
                                  bounds=_bounds(spark, base_dir, VISITS))
    return out.select("arrival_seq", "op", "user_name", "n")


def hourly_visits_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL: visits with a URL per user per hour, with window start, row time and end."""
    visits(spark, base_dir, named_only=True).createOrReplaceTempView("visits")
    return spark.sql(HOURLY_VISITS_SQL)


# Event-time window in SQL. The row time of a window is its end minus one millisecond.
HOURLY_VISITS_SQL = """
SELECT user_name,
       window.start AS window_start,
       window.end AS window_end,
       window.end - INTERVAL 1 MILLISECOND AS window_rowtime,
       count(url) AS n
FROM visits
GROUP BY user_name, window(visit_time, '1 hour')
"""


def late_aware_hourly_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly visit counts split into on-time, late within 15 minutes, and too late."""
    classified = lateness.classify_lateness(visits(spark, base_dir), "visit_time", "arrival_seq",
                                            "1 hour", 15 * 60,
                                            bounds=_bounds(spark, base_dir, VISITS))
    return lateness.class_counts(classified)


def sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visit sessions per user, closed by 8 minutes without a visit."""
    out = windows.sessions(visits(spark, base_dir, named_only=True), "user_name", "visit_time",
                           "visit_id", 8 * 60,
                           bounds=_bounds(spark, base_dir, VISITS, "visit_time"))
    return out.select("user_name", "session_start", "session_end",
                      F.col("n_events").alias("n_visits"))


def session_trade_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per visit session, the user's trades made while it was open, with their total.

    Each session is expanded to the hours it covers and left-joined to trades on
    (user, hour) plus the exact time range, so the join stays equi-keyed and a hot user
    is split by hour; one aggregate then gives every session, with or without trades.
    """
    sess = sessions(spark, base_dir)
    sess_hours = sess.withColumn("_hour", F.explode(F.sequence(
        F.date_trunc("hour", "session_start"),
        F.date_trunc("hour", F.col("session_end") - F.expr("INTERVAL 1 MICROSECOND")),
        F.expr("INTERVAL 1 HOUR"))))
    th = trades(spark, base_dir).select(
        "client_name", "trade_time", "amount", "trade_id",
        F.date_trunc("hour", "trade_time").alias("_thour"))
    matched = sess_hours.join(
        th, (sess_hours["user_name"] == th["client_name"]) & (sess_hours["_hour"] == th["_thour"]) &
        (th["trade_time"] >= sess_hours["session_start"]) &
        (th["trade_time"] < sess_hours["session_end"]), "left")
    return (matched.groupBy("user_name", "session_start", "session_end", "n_visits")
            .agg(F.count("trade_id").alias("n_trades"),
                 F.coalesce(F.sum("amount"), F.lit(0)).cast("long").alias("trade_amount")))


def deliveries_per_ingest_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deliveries per one-hour processing-time (ingest) window; copies count once."""
    df = distinct_deliveries(read_table(spark, base_dir, VISITS))
    out = windows.window_count(df, None, "ingest_time", "1 hour", out="n_deliveries")
    return out.select("window_start", "window_end", "n_deliveries")


# --- trades -------------------------------------------------------------------------

def running_trade_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running fold per client seeded by the first trade: sums of amount and quantity."""
    out = rolling.rolling_reduce_sum(trades(spark, base_dir), "client_name", "arrival_seq",
                                     {"amount_total": "amount", "num_total": "num"},
                                     bounds=_bounds(spark, base_dir, TRADES))
    return out.select("arrival_seq", "client_name", "amount_total", "num_total")


def unit_price_per_client(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unit price per client: sum of prices over sum of quantities."""
    return trades(spark, base_dir).groupBy("client_name").agg(
        unit_price("price", "num").alias("unit_price"))


def hourly_unit_price(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client and trade hour: trade count and unit price."""
    staged = windows.with_window(trades(spark, base_dir), "trade_time", "1 hour")
    return staged.groupBy("client_name", "window_start").agg(
        F.count(F.lit(1)).alias("n_trades"), unit_price("price", "num").alias("unit_price"))


def amount_math(spark: SparkSession, base_dir: str) -> DataFrame:
    """Addition, remainder, safe division and a range test on trade amounts."""
    df = trades(spark, base_dir)
    return df.select("trade_id",
                     safe_add("amount", "num").alias("amount_plus_num"),
                     remainder("amount", 10).alias("amount_mod_10"),
                     safe_ratio("amount", "num").alias("per_unit"),
                     between_exclusive("amount", 10, 20).alias("mid_range"))


def first_and_third_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trade fields picked by position: 0 and 2."""
    return project_positions(read_table(spark, base_dir, TRADES), 0, 2)


def trades_by_account_prefix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades placed by account prefix: 185 to partition 0, 155 to 1, others to 2."""
    df = read_table(spark, base_dir, TRADES).select("trade_id", "arrival_seq", "account")
    return partition_by_rule(df, prefix_rule("account", ["185", "155"]), 3)


# --- visit times ----------------------------------------------------------------------

def visit_epoch_millis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visit time and delivery delay in epoch milliseconds, one row per delivery."""
    df = distinct_deliveries(read_table(spark, base_dir, VISITS))
    return df.select("arrival_seq", "visit_id", epoch_millis("visit_time").alias("event_ms"),
                     millis_between("ingest_time", "visit_time").alias("delay_ms"))


def parsed_client_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client clock text parsed strictly as yyyy-MM-dd HH:mm:ss, with epoch milliseconds."""
    df = visits(spark, base_dir).withColumn("client_ts", parse_datetime_strict("client_time"))
    return df.select("visit_id", "client_ts", epoch_millis("client_ts").alias("client_ms"),
                     epoch_millis("visit_time").alias("visit_ms"))


def formatted_visit_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visit times rendered as 'HH:mm:ss SSS', 'HH:mm:ss' and 'ss SSS' (UTC)."""
    df = visits(spark, base_dir)
    return df.select("visit_id", format_time("visit_time", "HH:mm:ss SSS").alias("hms_ms"),
                     format_time("visit_time", "HH:mm:ss").alias("hms"),
                     format_time("visit_time", "ss SSS").alias("s_ms"))


def client_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SQL function day_of over client clock text, in its one- and two-argument forms."""
    name = register_day_function(spark)
    visits(spark, base_dir).createOrReplaceTempView("visits_once")
    return spark.sql(f"SELECT visit_id, {name}(client_time) AS day, "
                     f"{name}(client_time, 2) AS day_minus_2 FROM visits_once")


def visit_view_with_rowtime(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits as a view with renamed columns and event time ``etime`` (watermarked)."""
    df = distinct_deliveries(read_table(spark, base_dir, VISITS))
    view = (df.select("arrival_seq", F.col("user_name").alias("visitor"), "url",
                      F.col("visit_time").alias("etime"))
            .withWatermark("etime", "0 seconds"))
    view.createOrReplaceTempView("visit_rows")
    return spark.sql("SELECT arrival_seq, visitor, url, etime FROM visit_rows")


def rule_formatted_visits(spark: SparkSession, base_dir: str, notices_dir: str | None = None) -> DataFrame:
    """Each visit time formatted with the newest date-format rule in effect.

    Visits with no rule, or whose rule pattern is null or blank, are dropped. A notice for
    every rule is appended to ``notices_dir``, or to a new folder below the checkpoint folder.
    """
    rule_notices(spark, base_dir).write.mode("append").parquet(notices_dir or new_work_dir(spark, "rule-notices"))
    rules = read_table(spark, base_dir, "format_rules")
    joined = joins.as_of_rule_join(visits(spark, base_dir), rules, "visit_time", "valid_from",
                                   "rule_id")
    usable = joined.where(F.col("pattern").isNotNull() &
                          (F.length(F.regexp_replace("pattern", r"^[\p{IsWhite_Space}]+", "")) > 0))
    return usable.select("visit_id", "rule_id",
                         format_time("visit_time", F.col("pattern")).alias("formatted"))


def rule_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """One notice row per published rule."""
    return read_table(spark, base_dir, "format_rules").select("rule_id", "pattern")


# --- two feeds ------------------------------------------------------------------------

def activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits and trades merged into one activity relation, duplicates kept."""
    v = read_table(spark, base_dir, VISITS).select(
        F.lit("visit").alias("source"), F.col("user_name").alias("subject"),
        F.col("visit_time").alias("event_time"), F.col("visit_id").alias("ref"))
    t = read_table(spark, base_dir, TRADES).select(
        F.lit("trade").alias("source"), F.col("client_name").alias("subject"),
        F.col("trade_time").alias("event_time"), F.col("trade_id").alias("ref"))
    return union_all(v, t)


def visit_trade_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits and trades, each mapped by its own function into one shape."""
    return co_map(
        read_table(spark, base_dir, VISITS), read_table(spark, base_dir, TRADES),
        lambda v: v.select(F.lit("visit").alias("side"), F.col("visit_id").alias("ref"),
                           F.col("user_name").alias("subject"), F.col("url").alias("detail"),
                           F.lit(None).cast("long").alias("amount")),
        lambda t: t.select(F.lit("trade").alias("side"), F.col("trade_id").alias("ref"),
                           F.col("client_name").alias("subject"),
                           F.col("product").alias("detail"), F.col("amount")),
        columns=["side", "ref", "subject", "detail", "amount"])


def visit_trade_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """URL path segments of visits and product words of trades, one row per token."""
    def segments(v: DataFrame) -> DataFrame:
        path = F.substring_index(F.col("url"), "?", 1)
        return v.select(F.lit("visit").alias("side"), F.col("visit_id").alias("ref"),
                        F.explode(split_literal(path, "/")).alias("token"))

    def words(t: DataFrame) -> DataFrame:
        return t.select(F.lit("trade").alias("side"), F.col("trade_id").alias("ref"),
                        F.explode(split_literal("product", " ")).alias("token"))

    out = co_map(read_table(spark, base_dir, VISITS), read_table(spark, base_dir, TRADES),
                 segments, words, columns=["side", "ref", "token"])
    return out.where(F.length("token") > 0)


def window_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each visit paired with each trade of the same user in the same hour."""
    j = joins.window_join(visits(spark, base_dir, named_only=True), trades(spark, base_dir),
                          "user_name", "client_name", "visit_time", "trade_time", "1 hour")
    return j.select("visit_id", "trade_id", "user_name", "window_start", "visit_time",
                    "trade_time", "amount")


def window_pairs_flat(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hourly pairs, each as two rows: one with both times, one with URL and product."""
    j = joins.window_join(visits(spark, base_dir, named_only=True), trades(spark, base_dir),
                          "user_name", "client_name", "visit_time", "trade_time", "1 hour")
    ts_null = F.lit(None).cast("timestamp")
    s_null = F.lit(None).cast("string")
    rows = F.array(
        F.struct(F.lit("times").alias("kind"), F.col("visit_time").alias("visit_time"),
                 F.col("trade_time").alias("trade_time"), s_null.alias("url"),
                 s_null.alias("product")),
        F.struct(F.lit("detail").alias("kind"), ts_null.alias("visit_time"),
                 ts_null.alias("trade_time"), F.col("url").alias("url"),
                 F.col("product").alias("product")))
    return j.select("visit_id", "trade_id", F.inline(rows))


def window_cogroup(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each visit, the amounts of the user's trades in the same hour (arrival order)."""
    out = joins.window_cogroup_lists(visits(spark, base_dir, named_only=True),
                                     trades(spark, base_dir), "user_name", "client_name",
                                     "visit_time", "trade_time", "1 hour", "amount",
                                     "arrival_seq", out="trade_amounts")
    return out.select("visit_id", "user_name", "window_start", "trade_amounts")


def interval_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Visits paired with the user's trades from 30 minutes before to 20 minutes after."""
    t = trades(spark, base_dir).select("trade_id", "client_name", "trade_time", "amount")
    j = joins.interval_join(visits(spark, base_dir, named_only=True), t, "user_name",
                            "client_name", "visit_time", "trade_time", 30 * 60, 20 * 60)
    return j.select("visit_id", "trade_id", "user_name", "visit_time", "trade_time", "amount")
