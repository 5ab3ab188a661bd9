"""What the jobs of ``traffic`` return, as SQL over the same tables; a constant is named for its job."""

from eventflow.jobs.sql_parts import VISITS

DAILY_PAGE_TRAFFIC = f"""
    SELECT make_timestamp(epoch_us(visit_time))::DATE AS visit_day, string_split(url, '?')[1] AS page,
           count(*) AS n_visits, count(DISTINCT user_name) AS n_users
    FROM {VISITS} WHERE url IS NOT NULL GROUP BY 1, 2"""
