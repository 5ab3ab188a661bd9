"""Jobs on the smallest tables against brute-force pandas computations."""

import pandas as pd
import pytest

from eventflow.jobs import devices, texts, visits


def first_deliveries(pdf, id_col):
    return pdf.sort_values("arrival_seq").drop_duplicates(id_col, keep="first")


@pytest.fixture(scope="module")
def readings_pdf(small):
    return first_deliveries(pd.read_parquet(f"{small}/device_readings.parquet"), "reading_id")


@pytest.fixture(scope="module")
def visits_pdf(small):
    return first_deliveries(pd.read_parquet(f"{small}/page_visits.parquet"), "visit_id")


def test_rolling_sum_matches_cumsum(spark, small, readings_pdf):
    d = readings_pdf[readings_pdf["reading"].notna()].sort_values("arrival_seq")
    want = dict(zip(d["arrival_seq"], d.groupby("device")["reading"].cumsum().astype("int64")))
    got = {r["arrival_seq"]: r["running_sum"] for r in devices.rolling_sum(spark, small).collect()}
    assert got == want


def test_sessions_match_a_loop(spark, small, visits_pdf):
    v = visits_pdf[visits_pdf["user_name"].notna()].sort_values(["user_name", "visit_time", "visit_id"])
    want = []
    for user, g in v.groupby("user_name", sort=False):
        start = prev = None
        n = 0
        for t in g["visit_time"]:
            if prev is not None and (t - prev).total_seconds() > 480:
                want.append((user, start, n))
                start, n = None, 0
            start = t if start is None else start
            prev, n = t, n + 1
        want.append((user, start, n))
    got = {(r["user_name"], pd.Timestamp(r["session_start"], tz="UTC"), r["n_visits"])
           for r in visits.sessions(spark, small).collect()}
    assert got == {(u, pd.Timestamp(s).tz_convert("UTC"), n) for u, s, n in want}


def test_interval_join_matches_brute_force(spark, small, visits_pdf):
    trades = first_deliveries(pd.read_parquet(f"{small}/trade_fills.parquet"), "trade_id")
    v = visits_pdf[visits_pdf["user_name"].notna()]
    m = v.merge(trades, left_on="user_name", right_on="client_name")
    lo = m["visit_time"] - pd.Timedelta(minutes=30)
    hi = m["visit_time"] + pd.Timedelta(minutes=20)
    want = set(zip(m.loc[(m["trade_time"] >= lo) & (m["trade_time"] <= hi), "visit_id"],
                   m.loc[(m["trade_time"] >= lo) & (m["trade_time"] <= hi), "trade_id"]))
    got = {(r["visit_id"], r["trade_id"]) for r in visits.interval_pairs(spark, small).collect()}
    assert got == want


def test_word_count_law(spark, small):
    final = {r["word"]: r["n"] for r in texts.word_count(spark, small).collect()}
    rolling = {}
    for r in texts.word_count_rolling(spark, small).collect():
        rolling[r["word"]] = max(rolling.get(r["word"], 0), r["n"])
    assert rolling == final


def test_changelog_law(spark, small):
    counts = {r["user_name"]: r["n"] for r in visits.visits_with_url_per_user(spark, small).collect()
              if r["user_name"] is not None}
    last = {}
    for r in visits.visit_count_changelog(spark, small).orderBy("arrival_seq", "op").collect():
        if r["op"] in ("+I", "+U"):
            last[r["user_name"]] = r["n"]
    assert last == counts


def test_measures_per_task_equal_builtin(spark, small):
    a = sorted(map(tuple, texts.measured_per_task(spark, small).collect()))
    b = sorted(map(tuple, texts.measured_builtin(spark, small).collect()))
    assert a == b


def test_late_side_output_is_exactly_too_late(spark, small, tmp_path, readings_pdf):
    rows = readings_pdf.dropna(subset=["reading", "read_time"]).sort_values("arrival_seq")
    want, reached = set(), None
    for key, time in zip(rows["reading_id"], rows["read_time"]):
        if reached is not None and reached >= time.floor("30min") + pd.Timedelta(minutes=45):
            want.add(key)
        reached = time if reached is None else max(reached, time)
    side = devices.too_late_readings(spark, small, out_dir=str(tmp_path / "late"))
    assert {r.reading_id for r in side.collect()} == want != set()
    assert spark.read.parquet(str(tmp_path / "late" / "main")).count() > 0


def test_error_bursts_match_a_loop(spark, small, readings_pdf):
    d = readings_pdf[readings_pdf["reading"].notna()].sort_values("arrival_seq")
    want = set()
    for dev, g in d.groupby("device"):
        run = []
        for seq, v in zip(g["arrival_seq"], g["reading"]):
            if v == -1:
                run.append(seq)
            elif run:
                want.add((dev, run[0], run[-1], len(run)))
                run = []
        if run:
            want.add((dev, run[0], run[-1], len(run)))
    got = {(r["device"], r["first_arrival_seq"], r["last_arrival_seq"], r["n_errors"])
           for r in devices.error_bursts(spark, small).collect()}
    assert got == want
