"""Standing jobs over made-up events, stopped halfway and started again, against a plain walk over the events."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventflow.jobs.traffic import PageTraffic
from eventflow.streaming import  trades

START = dt.datetime(2026, 3, 2)
TRADE = "trade_id long, client_name string, product string, amount long, trade_time timestamp, ingest_time timestamp, arrival_seq long"


def minutes(n):
    return START + dt.timedelta(minutes=n)


@pytest.fixture(scope="module")
def made_trades():
    """Trades of five clients over two days, some hours late, with copies and re-sent deliveries."""
    rng, rows, now = random.Random(8), [], 0
    for seq in range(240):
        now += rng.choice([1, 5, 20, 60])
        late = rng.choice([0, 0, 0, 10, 70, 400])
        rows.append((seq, f"client {rng.randrange(5) if seq < 120 else 0}", rng.choice("xyz"), rng.choice([0, 5, 30]),
                     minutes(now - late), minutes(now), seq))
    resent = [(*rows[i][:5], minutes(now), 240 + i) for i in range(0, 240, 9)]
    return rows, rows + rows[::7] + resent


def in_two_runs(spark, rows, schema, folder, run):
    """Deliver half of the rows, run, deliver the rest and run again on the same folders."""
    half = sorted(r[-1] for r in rows)[len(rows) // 2]
    for part in ([r for r in rows if r[-1] <= half], [r for r in rows if r[-1] > half]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        out = run(f"{folder}/in", f"{folder}/work")
    return out


def test_revenue_is_published_revised_and_reconciled(spark, made_trades, tmp_path):
    firsts, delivered = made_trades
    got = in_two_runs(spark, delivered, TRADE, str(tmp_path), lambda src, work: trades.hourly_revenue(spark, src, work))
    want, reached, published = defaultdict(lambda: [0, 0, 0, 0]), None, []
    for *_, amount, time, _, seq in firsts:
        hour = time.replace(minute=0)
        end, own = hour + dt.timedelta(hours=1), want[hour]
        if reached is None or reached < end:
            own[0] += amount
            own[1] += amount
        elif reached < end + dt.timedelta(minutes=15):
            own[1] += amount
            published.append((hour, seq, own[1]))
        else:
            own[2] += amount
            own[3] += 1
        reached = max(reached or time, time)
    assert {r.window_start: list(r)[1:] for r in got.collect()} == want
    rows = spark.read.parquet(f"{tmp_path}/work/publications").select("window_start", "arrival_seq", "amount").collect()
    assert sorted(tuple(r) for r in rows if r.arrival_seq is not None) == sorted(published)
    closed = {r.window_start: r.amount for r in rows if r.arrival_seq is None}
    assert len(closed) == sum(r.arrival_seq is None for r in rows)  # each hour closes once
    assert closed == {h: v[0] for h, v in want.items() if h + dt.timedelta(hours=1) <= reached}
    assert spark.read.parquet(f"{tmp_path}/work/too_late").count() == sum(v[3] for v in want.values())


def test_changes_keep_the_sales_table_in_step(spark, made_trades, tmp_path):
    firsts, delivered = made_trades
    got = in_two_runs(spark, delivered, TRADE, str(tmp_path), lambda src, work: trades.sales_changelog(spark, src, work))
    want, total = [], {}
    for *_, product, amount, _, _, seq in firsts:
        old, total[product] = total.get(product), total.get(product, 0) + amount
        if old is None:
            want.append((seq, "+I", product, total[product]))
        elif amount:
            want += [(seq, "-U", product, old), (seq, "+U", product, total[product])]
    assert sorted(map(tuple, got.collect())) == sorted(want)
    current = spark.read.parquet(f"{tmp_path}/work/current").where("batch = 1").drop("batch")
    assert {r["product"]: r.amount_total for r in current.collect()} == total
    again = trades.apply_changes(current, got, "product", "amount_total")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, current.select(again.columns).collect()))


def test_spend_is_forgotten_and_removed(spark, made_trades, tmp_path):
    firsts, delivered = made_trades
    got = in_two_runs(spark, delivered, TRADE, str(tmp_path), lambda src, work: trades.client_spend(spark, src, work, 3600))
    want, known = [], {}
    for _, client, _, amount, _, now, seq in firsts:
        last, spend, n = known.get(client, (now, 0, 0))
        if now - last >= dt.timedelta(hours=1):
            spend = n = 0
        known[client] = now, spend + amount, n + 1
        want.append((seq, client, spend + amount, n + 1))
    assert sorted(map(tuple, got.collect())) == want
    # only the first client trades in the second half, so nothing of the others is left
    stored = spark.read.parquet(f"{tmp_path}/work/clients").where("batch = 1")
    assert [r.client_name for r in stored.collect()] == ["client 0"]


def test_repeating_a_run_leaves_the_traffic_table_unchanged(spark, tmp_path):
    day = dt.timedelta(days=1)
    visits = spark.createDataFrame([
        (1, "ann", "/a?x=1", START, 1, 0), (2, "ann", "/a", START, 2, 0), (3, None, "/a", START, 3, 0), (4, "bob", None, START, 4, 0),
        (1, "ann", "/a?x=1", START, 5, 1), (5, "bob", "/a?", START, 6, 1), (6, "bob", "/b", START + day, 7, 1)],
        "visit_id long, user_name string, url string, visit_time timestamp, arrival_seq long, run int")
    traffic = PageTraffic(str(tmp_path))
    for run in (0, 1, 0, 1):
        traffic.add(visits.where(F.col("run") == run), run)
        if run:
            assert sorted(map(tuple, traffic.read(spark).collect())) == [
                (START.date(), "/a", 4, 2), ((START + day).date(), "/b", 1, 1)]
