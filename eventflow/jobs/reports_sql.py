"""What the jobs of ``reports`` return, as SQL over the same tables; a constant is named for its job."""

from eventflow.jobs.sql_parts import TRADES, VISITS, bucket

REVENUE_PER_PAGE = f"""
    WITH v AS (SELECT user_name, visit_time, arg_max(split_part(url, '?', 1), arrival_seq) AS page
               FROM {VISITS} WHERE user_name IS NOT NULL AND url IS NOT NULL GROUP BY 1, 2)
    SELECT CASE WHEN t.trade_time <= v.visit_time + INTERVAL 20 MINUTE THEN v.page END AS page,
           count(*) AS n_trades, sum(t.amount)::BIGINT AS amount
    FROM {TRADES} t ASOF LEFT JOIN v ON t.client_name = v.user_name AND t.trade_time >= v.visit_time
    GROUP BY 1"""
HOURLY_FUNNEL = f"""
    WITH c AS (SELECT DISTINCT v.visit_id FROM {VISITS} v JOIN {TRADES} t ON v.user_name = t.client_name
                AND t.trade_time BETWEEN v.visit_time AND v.visit_time + INTERVAL 20 MINUTE)
    SELECT feed, {bucket('visit_time', 3600)} AS window_start, count(*) AS n_visits,
           count(DISTINCT user_name) AS n_users,
           count(DISTINCT user_name) FILTER (c.visit_id IS NOT NULL) AS n_converted,
           CASE WHEN count(DISTINCT user_name) > 0 THEN
                count(DISTINCT user_name) FILTER (c.visit_id IS NOT NULL) / count(DISTINCT user_name) END AS conversion_rate
    FROM {VISITS} v LEFT JOIN c ON v.visit_id = c.visit_id GROUP BY 1, 2"""
WEEKLY_RETENTION = f"""
    WITH w AS (SELECT DISTINCT user_name, date_trunc('week', make_timestamp(epoch_us(visit_time)))::DATE AS week
               FROM {VISITS} WHERE user_name IS NOT NULL),
         f AS (SELECT user_name, min(week) AS cohort_week FROM w GROUP BY 1),
         n AS (SELECT cohort_week, count(*) AS n_cohort FROM f GROUP BY 1)
    SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_no, n_cohort, count(*) AS n_active,
           count(*) / n_cohort AS retention
    FROM w JOIN f USING (user_name) JOIN n USING (cohort_week) GROUP BY 1, 2, 3"""


def _quality(origin: str, table: str, event_id: str, event_time: str, columns: str) -> str:
    incomplete = " OR ".join(f"{c} IS NULL" for c in columns.split())
    return f"""
    SELECT '{origin}' AS origin, make_timestamp(epoch_us(ingest_time))::DATE AS arrival_day, count(*) AS n_rows,
           count(*) FILTER (copy > 1) AS n_copies, count(*) FILTER (copy = 1 AND arrival_seq > first_seq) AS n_resent,
           count(*) FILTER (copy = 1 AND arrival_seq = first_seq) AS n_events,
           count(*) FILTER (copy = 1 AND arrival_seq = first_seq AND ({incomplete})) AS n_incomplete,
           count(*) FILTER (copy = 1 AND arrival_seq = first_seq AND {event_time} > ingest_time) AS n_future
    FROM (SELECT *, row_number() OVER (PARTITION BY arrival_seq) AS copy,
                 min(arrival_seq) OVER (PARTITION BY {event_id}) AS first_seq FROM {table}) GROUP BY 1, 2"""


DAILY_FEED_QUALITY = " UNION ALL ".join([
    _quality("visits", "page_visits", "visit_id", "visit_time", "user_name url client_time"),
    _quality("trades", "trade_fills", "trade_id", "trade_time", "price num account"),
    _quality("devices", "device_readings", "reading_id", "read_time", "reading labels read_time")])
