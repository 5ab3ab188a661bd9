"""What the jobs of ``visits`` return, as SQL over the same tables; a constant is named for its job."""

from eventflow.jobs.sql_parts import VISITS, TRADES, OUTER_BLANKS, ts, bucket, run_over, rendered

RUNNING_TRADE_TOTALS = f"""
        SELECT arrival_seq, client_name, sum(amount) {run_over('client_name')}::BIGINT AS amount_total,
               sum(coalesce(num, 0)) {run_over('client_name')}::BIGINT AS num_total
        FROM {TRADES}"""
VISITS_WITH_URL_PER_USER = f"SELECT user_name, count(url) AS n FROM {VISITS} GROUP BY user_name"
UNIT_PRICE_PER_CLIENT = f"""
        SELECT client_name, CASE WHEN sum(num) = 0 THEN NULL
               ELSE sum(price) / sum(num) END AS unit_price FROM {TRADES} GROUP BY client_name"""
HOURLY_VISITS_SQL = f"""
        SELECT user_name, w AS window_start, w + INTERVAL 1 HOUR AS window_end,
               w + INTERVAL 1 HOUR - INTERVAL 1 MILLISECOND AS window_rowtime, count(url) AS n
        FROM (SELECT *, {bucket('visit_time', 3600)} AS w FROM {VISITS} WHERE user_name IS NOT NULL)
        GROUP BY user_name, w"""
HOURLY_UNIT_PRICE = f"""
        SELECT client_name, w AS window_start, count(*) AS n_trades,
               CASE WHEN sum(num) = 0 THEN NULL ELSE sum(price) / sum(num) END AS unit_price
        FROM (SELECT *, {bucket('trade_time', 3600)} AS w FROM {TRADES}) GROUP BY client_name, w"""
LATE_AWARE_HOURLY_VISITS = f"""
        WITH r AS (SELECT {bucket('visit_time', 3600)} AS w, epoch_us(visit_time) AS t,
                          max(epoch_us(visit_time)) OVER (ORDER BY arrival_seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi FROM {VISITS}),
             c AS (SELECT w, CASE WHEN hi IS NULL OR hi < epoch_us(w) + 3600000000 THEN 'on'
                                  WHEN hi < epoch_us(w) + 3600000000 + 900000000 THEN 'late'
                                  ELSE 'too' END AS k FROM r)
        SELECT w AS window_start, count(*) FILTER (k = 'on') AS n_on_time,
               count(*) FILTER (k = 'late') AS n_late_allowed,
               count(*) FILTER (k = 'too') AS n_too_late FROM c GROUP BY w"""
PARSED_CLIENT_TIMES = f"""
        SELECT visit_id, c AS client_ts, epoch_ms(c) AS client_ms,
               epoch_us(visit_time) // 1000 AS visit_ms
        FROM (SELECT *, CASE WHEN regexp_full_match(client_time,
                 '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                 THEN try_strptime(client_time, '%Y-%m-%d %H:%M:%S') END AS c FROM {VISITS})"""
FORMATTED_VISIT_TIMES = f"""
        SELECT visit_id, strftime(t, '%H:%M:%S ') || lpad(((epoch_us(visit_time) // 1000) % 1000)::VARCHAR, 3, '0') AS hms_ms,
               strftime(t, '%H:%M:%S') AS hms,
               strftime(t, '%S ') || lpad(((epoch_us(visit_time) // 1000) % 1000)::VARCHAR, 3, '0') AS s_ms
        FROM (SELECT *, {ts('visit_time')} AS t FROM {VISITS})"""
AMOUNT_MATH = f"""
        SELECT trade_id, amount + num AS amount_plus_num, amount % 10 AS amount_mod_10,
               CASE WHEN num = 0 THEN NULL ELSE amount::DOUBLE / num END AS per_unit,
               amount > 10 AND amount < 20 AS mid_range FROM {TRADES}"""
ACTIVITY = f"""
        SELECT 'visit' AS source, user_name AS subject, {ts('visit_time')} AS event_time, visit_id AS ref FROM page_visits
        UNION ALL
        SELECT 'trade', client_name, {ts('trade_time')}, trade_id FROM trade_fills"""
VISIT_TRADE_MAP = """
        SELECT 'visit' AS side, visit_id AS ref, user_name AS subject, url AS detail, NULL::BIGINT AS amount FROM page_visits
        UNION ALL
        SELECT 'trade', trade_id, client_name, product, amount FROM trade_fills"""
VISIT_TRADE_TOKENS = """
        SELECT side, ref, token FROM (
          SELECT 'visit' AS side, visit_id AS ref, unnest(string_split(split_part(url, '?', 1), '/')) AS token
          FROM page_visits WHERE url IS NOT NULL
          UNION ALL
          SELECT 'trade', trade_id, unnest(string_split(product, ' ')) FROM trade_fills)
        WHERE length(token) > 0"""
WINDOW_PAIRS = f"""
        SELECT v.visit_id, t.trade_id, v.user_name, {bucket('v.visit_time', 3600)} AS window_start,
               {ts('v.visit_time')} AS visit_time, {ts('t.trade_time')} AS trade_time, t.amount
        FROM {VISITS} v JOIN {TRADES} t ON v.user_name = t.client_name
         AND epoch_us(v.visit_time) // 3600000000 = epoch_us(t.trade_time) // 3600000000"""
INTERVAL_PAIRS = f"""
        SELECT v.visit_id, t.trade_id, v.user_name, {ts('v.visit_time')} AS visit_time,
               {ts('t.trade_time')} AS trade_time, t.amount
        FROM {VISITS} v JOIN {TRADES} t ON v.user_name = t.client_name
         AND t.trade_time BETWEEN v.visit_time - INTERVAL 30 MINUTE AND v.visit_time + INTERVAL 20 MINUTE"""
WINDOW_COGROUP = f"""
        WITH l AS (SELECT client_name, epoch_us(trade_time) // 3600000000 AS h,
                          list(amount ORDER BY arrival_seq) AS a FROM {TRADES} GROUP BY ALL)
        SELECT v.visit_id, v.user_name, {bucket('v.visit_time', 3600)} AS window_start,
               coalesce(l.a, []::BIGINT[]) AS trade_amounts
        FROM {VISITS} v LEFT JOIN l ON v.user_name = l.client_name
         AND epoch_us(v.visit_time) // 3600000000 = l.h WHERE v.user_name IS NOT NULL"""
DELIVERIES_PER_INGEST_HOUR = f"""
        SELECT {bucket('ingest_time', 3600)} AS window_start,
               {bucket('ingest_time', 3600)} + INTERVAL 1 HOUR AS window_end, count(*) AS n_deliveries
        FROM (SELECT DISTINCT ON (arrival_seq) * FROM page_visits) GROUP BY 1, 2"""
VISIT_EPOCH_MILLIS = """
        SELECT arrival_seq, visit_id, epoch_us(visit_time) // 1000 AS event_ms,
               floor((epoch_us(ingest_time) - epoch_us(visit_time)) / 1000)::BIGINT AS delay_ms
        FROM (SELECT DISTINCT ON (arrival_seq) * FROM page_visits)"""
FIRST_AND_THIRD_FIELDS = "SELECT trade_id, product FROM trade_fills"
TRADES_BY_ACCOUNT_PREFIX = """
        SELECT trade_id, arrival_seq, account, CASE WHEN starts_with(account, '185') THEN 0
               WHEN starts_with(account, '155') THEN 1 ELSE 2 END AS partition_id FROM trade_fills"""
VISIT_VIEW_WITH_ROWTIME = f"""SELECT arrival_seq, user_name AS visitor, url, {ts('visit_time')} AS etime
                         FROM (SELECT DISTINCT ON (arrival_seq) * FROM page_visits)"""
CLIENT_DAYS = f"""
        SELECT visit_id, strftime(c, '%Y-%m-%d') AS day, strftime(c - INTERVAL 2 DAY, '%Y-%m-%d') AS day_minus_2
        FROM (SELECT *, CASE WHEN regexp_full_match(client_time,
                 '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                 THEN try_strptime(client_time, '%Y-%m-%d %H:%M:%S') END AS c FROM {VISITS})"""
SESSIONS = f"""
        WITH p AS (SELECT *, lag(visit_time) OVER (PARTITION BY user_name ORDER BY visit_time, visit_id) AS pv
                   FROM {VISITS} WHERE user_name IS NOT NULL),
             s AS (SELECT *, sum(CASE WHEN pv IS NULL OR epoch_us(visit_time) - epoch_us(pv) > 480000000
                                 THEN 1 ELSE 0 END) OVER (PARTITION BY user_name ORDER BY visit_time, visit_id
                                 ROWS UNBOUNDED PRECEDING) AS sid FROM p)
        SELECT user_name, {ts('min(visit_time)')} AS session_start,
               {ts('max(visit_time)')} + INTERVAL 8 MINUTE AS session_end, count(*) AS n_visits
        FROM s GROUP BY user_name, sid"""
WINDOW_PAIRS_FLAT = f"""
    WITH p AS (SELECT v.visit_id, t.trade_id, v.visit_time, t.trade_time, v.url, t.product
               FROM {VISITS} v JOIN {TRADES} t ON v.user_name = t.client_name
                AND epoch_us(v.visit_time) // 3600000000 = epoch_us(t.trade_time) // 3600000000)
    SELECT visit_id, trade_id, 'times' AS kind, {ts('visit_time')} AS visit_time, {ts('trade_time')} AS trade_time,
           NULL::VARCHAR AS url, NULL::VARCHAR AS product FROM p
    UNION ALL
    SELECT visit_id, trade_id, 'detail', NULL::TIMESTAMP, NULL::TIMESTAMP, url, product FROM p"""
VISIT_COUNT_CHANGELOG = f"""
    WITH c AS (SELECT arrival_seq, user_name, url IS NOT NULL AS inc,
                      sum(CASE WHEN url IS NOT NULL THEN 1 ELSE 0 END) OVER w AS n,
                      row_number() OVER w AS rn
               FROM {VISITS} WHERE user_name IS NOT NULL
               WINDOW w AS (PARTITION BY user_name ORDER BY arrival_seq ROWS UNBOUNDED PRECEDING))
    SELECT arrival_seq, '+I' AS op, user_name, n::BIGINT AS n FROM c WHERE rn = 1
    UNION ALL SELECT arrival_seq, '-U', user_name, (n - 1)::BIGINT FROM c WHERE rn > 1 AND inc
    UNION ALL SELECT arrival_seq, '+U', user_name, n::BIGINT FROM c WHERE rn > 1 AND inc"""
RULE_FORMATTED_VISITS = f"""
    WITH r AS (SELECT valid_from, arg_max(rule_id, rule_id) AS rule_id, arg_max(pattern, rule_id) AS pattern
               FROM format_rules GROUP BY valid_from),
         j AS (SELECT v.visit_id, make_timestamp(epoch_us(v.visit_time)) AS t, r.rule_id, r.pattern
               FROM {VISITS} v ASOF JOIN r ON v.visit_time >= r.valid_from)
    SELECT visit_id, rule_id,
           {rendered('pattern', 't')} AS formatted
    FROM j WHERE pattern IS NOT NULL AND regexp_replace(pattern, {OUTER_BLANKS}, '', 'g') <> ''"""
SESSION_TRADE_CONVERSION = f"""
    WITH ss AS ({SESSIONS})
    SELECT ss.user_name, ss.session_start, ss.session_end, ss.n_visits,
           count(t.trade_id) AS n_trades, coalesce(sum(t.amount), 0)::BIGINT AS trade_amount
    FROM ss LEFT JOIN {TRADES} t ON t.client_name = ss.user_name
     AND make_timestamp(epoch_us(t.trade_time)) >= ss.session_start
     AND make_timestamp(epoch_us(t.trade_time)) < ss.session_end
    GROUP BY ss.user_name, ss.session_start, ss.session_end, ss.n_visits"""
