"""Daily traffic per page, kept as a table by day of visit and brought up to date once per day of arrival."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.plans.slots import SlotTable, slots_of
from eventflow.plans.tables import read_table
from eventflow.session import new_work_dir
from eventflow.streaming.lateness import FirstDelivery


class PageTraffic:
    """Visits and visitors per page and day of visit, from runs that each bring one day's arrivals.

    A run adds one row per day, page and user, which merge exactly with those of other runs, and rewrites only the days
    of visit it touches. Runs are numbered upwards; repeating one replaces what it added, so the table stays as it is.
    """

    def __init__(self, table_dir: str):
        self.firsts = FirstDelivery("visit_id", "arrival_seq", f"{table_dir}/visits")
        self.visitors = SlotTable(f"{table_dir}/visitors", "page string, user_name string, n long")
        self.table = SlotTable(f"{table_dir}/traffic", "page string, n_visits long, n_users long")

    def add(self, arrivals: DataFrame, run: int) -> None:
        visits = self.firsts(arrivals.select("visit_id", "user_name", "url", "visit_time", "arrival_seq"), run)
        day = F.unix_date(F.to_date("visit_time")).cast("long")
        pages = visits.where("url is not null").select(
            day.alias("slot"), F.substring_index("url", "?", 1).alias("page"), "user_name")
        self.visitors.add(pages.groupBy("slot", "page", "user_name").agg(F.count(F.lit(1)).alias("n")), run)
        days = self.visitors.read(arrivals.sparkSession, slots_of(pages, F.col("slot")))
        # one run number for all, so that a day's rows take the place of its earlier ones
        self.table.add(days.groupBy("slot", "page").agg(
            F.sum("n").alias("n_visits"), F.count_distinct("user_name").alias("n_users")), 0)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.table.read_all(spark).select(
            F.date_from_unix_date(F.col("slot").cast("int")).alias("visit_day"), "page", "n_visits", "n_users")


def daily_page_traffic(spark: SparkSession, base_dir: str, table_dir: str | None = None) -> DataFrame:
    """The traffic table after one run per day of arrival over all visits."""
    visits = read_table(spark, base_dir, "page_visits")
    traffic = PageTraffic(table_dir or new_work_dir(spark, "page-traffic"))
    day = F.unix_date(F.to_date("ingest_time"))
    for run in sorted(slots_of(visits, day)):
        begin = F.date_from_unix_date(F.lit(run).cast("int")).cast("timestamp")
        traffic.add(visits.where((F.col("ingest_time") >= begin) & (F.col("ingest_time") < begin + F.expr("INTERVAL 1 DAY"))), run)
    return traffic.read(spark)
