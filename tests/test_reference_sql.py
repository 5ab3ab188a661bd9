"""Every job with reference SQL beside it returns what the SQL returns, on the smallest tables."""

import pandas as pd
import pytest
from compare import compare, duck

from eventflow.jobs import (baskets, baskets_sql, devices, devices_sql, feeds, feeds_sql, reports, reports_sql, sql_parts,
                            texts, texts_sql, traffic, traffic_sql, visits, visits_sql)

PAIRS = [(getattr(jobs, name.lower()), sql) for jobs, module in [
    (baskets, baskets_sql), (devices, devices_sql), (feeds, feeds_sql), (reports, reports_sql), (texts, texts_sql),
    (traffic, traffic_sql), (visits, visits_sql)] for name, sql in vars(module).items()
    if name.isupper() and name not in vars(sql_parts) and callable(getattr(jobs, name.lower(), None))]


@pytest.fixture(scope="module")
def database(small):
    return duck(small)


@pytest.mark.parametrize("job, sql", PAIRS, ids=[f"{job.__module__.split('.')[-1]}-{job.__name__}" for job, _ in PAIRS])
def test_job_returns_what_its_sql_returns(spark, small, database, job, sql):
    same, message = compare(spark, job, sql, small, database)
    assert same, message


def test_delay_percentiles_are_near_their_rank(spark, small):
    trades = pd.read_parquet(f"{small}/trade_fills.parquet").sort_values("arrival_seq").drop_duplicates("trade_id")
    delays = (trades["ingest_time"] - trades["trade_time"]) // pd.Timedelta(microseconds=1)
    row = reports.arrival_delays(spark, small).where("origin = 'trades'").first()
    assert (row.n_events, row.min_us, row.max_us) == (len(delays), delays.min(), delays.max())
    for share, found in [(0.5, row.p50_us), (0.9, row.p90_us), (0.99, row.p99_us), (0.999, row.p999_us)]:
        assert (delays == found).any()
        assert (delays < found).mean() <= share + 0.0005 and (delays <= found).mean() >= share - 0.0005
