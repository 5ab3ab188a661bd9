"""What the jobs of ``devices`` return, as SQL over the same tables; a constant is named for its job."""

from eventflow.jobs.sql_parts import READINGS, READINGS_WITH_VALUE, READINGS_WITH_BOTH, READINGS_WITH_TIME, ts, bucket, run_over

# Lateness of device readings: 30-minute windows, 15 minutes allowed.
LATENESS = f"""
    WITH r AS (SELECT *, epoch_us(read_time) // 1800000000 * 1800000000 AS ws,
                      max(epoch_us(read_time)) OVER (ORDER BY arrival_seq
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hi FROM {READINGS_WITH_TIME}),
         c AS (SELECT *, CASE WHEN hi IS NULL OR hi < ws + 1800000000 THEN 'on'
                              WHEN hi < ws + 1800000000 + 900000000 THEN 'late' ELSE 'too' END AS k FROM r)
"""

ROLLING_SUM = f"""
        SELECT arrival_seq, device, sum(reading) {run_over('device')}::BIGINT AS running_sum,
               {ts(f"first_value(read_time) {run_over('device')}")} AS first_read_time
        FROM {READINGS_WITH_VALUE}"""
ROLLING_MIN = f"""
        SELECT arrival_seq, device, min(reading) {run_over('device')} AS running_min,
               {ts(f"first_value(read_time) {run_over('device')}")} AS first_read_time
        FROM {READINGS_WITH_VALUE}"""
ROLLING_MIN_BY = f"""
        SELECT arrival_seq, device, m.i AS min_reading_id, m.r AS min_reading,
               {ts('m.t')} AS min_read_time
        FROM (SELECT arrival_seq, device,
                     min({{'r': reading, 's': arrival_seq, 'i': reading_id, 't': read_time}})
                       {run_over('device')} AS m FROM {READINGS_WITH_VALUE})"""
RENDERED = f"""
        SELECT reading_id, device || ':' || coalesce(reading::VARCHAR, 'null') || ':' ||
               coalesce(array_to_string(list_filter(labels, lambda x: x IS NOT NULL), ','), '') AS text
        FROM {READINGS}"""
LIST_OPS = f"""
        SELECT reading_id, [reading] AS wrapped,
               list_concat(coalesce(labels, []::VARCHAR[]), [device]) AS tags,
               labels[1] AS first_label FROM {READINGS}"""
WINDOW_READINGS = f"""
        SELECT device, {bucket('read_time', 5 * 3600)} AS window_start,
               list(reading ORDER BY arrival_seq) AS readings FROM {READINGS_WITH_BOTH} GROUP BY 1, 2"""
WINDOW_LAST_THREE = f"""
        SELECT device, window_start, list(reading ORDER BY arrival_seq) AS readings FROM (
          SELECT *, {bucket('read_time', 5 * 3600)} AS window_start FROM {READINGS_WITH_BOTH}
          QUALIFY row_number() OVER (PARTITION BY device, window_start ORDER BY arrival_seq DESC) <= 3)
        GROUP BY 1, 2"""
WINDOW_PAIRS = f"""
        SELECT device, window_start, (((rn - 1) // 2) + 1)::INT AS chunk,
               list(reading ORDER BY arrival_seq) AS readings FROM (
          SELECT *, row_number() OVER (PARTITION BY device, window_start ORDER BY arrival_seq) AS rn
          FROM (SELECT *, {bucket('read_time', 5 * 3600)} AS window_start FROM {READINGS_WITH_BOTH}))
        GROUP BY 1, 2, 3 HAVING count(*) = 2"""
BOUNDED_WATERMARK = f"""
        SELECT reading_id, arrival_seq, {ts('read_time')} AS read_time,
               {ts("max(read_time) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")} AS watermark
        FROM {READINGS_WITH_TIME}"""
MARKED_WATERMARK = f"""
        SELECT reading_id, arrival_seq, m AS is_marker,
               {ts("max(CASE WHEN m THEN read_time END) OVER (ORDER BY arrival_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)")} AS progress
        FROM (SELECT *, labels IS NOT NULL AND NOT coalesce(list_contains(labels, 'late'), false) AS m FROM {READINGS_WITH_TIME})"""
EVEN_READINGS = f"SELECT reading_id, device, reading, {ts('read_time')} AS read_time FROM {READINGS_WITH_VALUE} WHERE reading % 2 = 0"
ROUTED_COPIES = f"""
        SELECT reading_id, 'main' AS route, reading FROM {READINGS_WITH_VALUE}
        UNION ALL SELECT reading_id, 'even', reading FROM {READINGS_WITH_VALUE} WHERE reading % 2 = 0
        UNION ALL SELECT reading_id, 'triple', reading FROM {READINGS_WITH_VALUE} WHERE reading % 3 = 0"""
FAN_OUT = f"""
        SELECT 'all' AS branch, reading_id, device, reading FROM {READINGS}
        UNION ALL SELECT 'errors', reading_id, device, reading FROM {READINGS} WHERE reading = -1"""
BATCHES_OF_THREE = f"""
        SELECT device, g AS group_no, list(reading ORDER BY arrival_seq) AS readings,
               max(arrival_seq) AS last_arrival_seq FROM (
          SELECT *, (row_number() OVER (PARTITION BY device ORDER BY arrival_seq) - 1) // 3 + 1 AS g FROM {READINGS_WITH_VALUE})
        GROUP BY 1, 2 HAVING count(*) = 3"""
PREVIOUS_READING = f"""
        SELECT device, arrival_seq, p AS previous_reading FROM (
          SELECT *, lag(reading) OVER (PARTITION BY device ORDER BY arrival_seq) AS p,
                 row_number() OVER (PARTITION BY device ORDER BY arrival_seq) AS rn FROM {READINGS_WITH_VALUE}) WHERE rn > 1"""
RUNNING_SUMS = f"SELECT device, arrival_seq, sum(reading) {run_over('device')}::BIGINT AS running_sum FROM {READINGS_WITH_VALUE}"
RUNNING_TOTALS = f"SELECT device, arrival_seq, sum(reading) {run_over('device')}::BIGINT AS total FROM {READINGS_WITH_VALUE}"
EXPIRING_SUMS = f"""
        WITH k AS (SELECT * FROM {READINGS_WITH_VALUE} WHERE NOT (reading > 10 AND reading < 20)),
             p AS (SELECT *, lag(ingest_time) OVER (PARTITION BY device ORDER BY arrival_seq) AS pv FROM k),
             s AS (SELECT *, sum(CASE WHEN pv IS NOT NULL AND epoch_us(ingest_time) - epoch_us(pv) >= 21600000000
                                 THEN 1 ELSE 0 END) {run_over('device')} AS seg FROM p)
        SELECT device, arrival_seq, sum(reading) {run_over('device, seg')}::BIGINT AS value, false AS bypass FROM s
        UNION ALL
        SELECT device, arrival_seq, reading::BIGINT, true FROM {READINGS_WITH_VALUE} WHERE reading > 10 AND reading < 20"""
INACTIVITY_ALERTS = f"""
        SELECT device, {ts('read_time')} + INTERVAL 10 HOUR AS alert_time, n FROM (
          SELECT *, lead(read_time) OVER w AS nx, row_number() OVER w AS n FROM {READINGS_WITH_TIME}
          WINDOW w AS (PARTITION BY device ORDER BY read_time, arrival_seq))
        WHERE nx IS NULL OR epoch_us(nx) - epoch_us(read_time) > 36000000000"""
TRAILING_TEN = f"""
        SELECT device, arrival_seq,
               first_value(reading) OVER (PARTITION BY device ORDER BY arrival_seq ROWS 9 PRECEDING) AS first_reading,
               reading AS last_reading,
               count(*) OVER (PARTITION BY device ORDER BY arrival_seq ROWS 9 PRECEDING)::INT AS size FROM {READINGS_WITH_VALUE}"""
TUMBLING_SUMS = f"""
        SELECT device, {bucket('read_time', 3 * 3600)} AS window_start,
               {bucket('read_time', 3 * 3600)} + INTERVAL 3 HOUR AS window_end,
               sum(reading)::BIGINT AS reading_sum FROM {READINGS_WITH_BOTH} GROUP BY 1, 2, 3"""
SLIDING_SUMS = f"""
        SELECT device, make_timestamp(s) AS window_start, make_timestamp(s + 18000000000) AS window_end,
               sum(reading)::BIGINT AS reading_sum FROM (
          SELECT device, reading, unnest([(epoch_us(read_time) // 10800000000) * 10800000000,
                                          (epoch_us(read_time) // 10800000000 - 1) * 10800000000]) AS s,
                 epoch_us(read_time) AS t FROM {READINGS_WITH_BOTH})
        WHERE s <= t AND t < s + 18000000000 GROUP BY 1, 2, 3"""
EVERY_THIRD_SUM = f"""
        SELECT device, arrival_seq, position, reading_sum FROM (
          SELECT device, arrival_seq, row_number() OVER w AS position, sum(reading) OVER w::BIGINT AS reading_sum
          FROM {READINGS_WITH_VALUE} WINDOW w AS (PARTITION BY device ORDER BY arrival_seq ROWS UNBOUNDED PRECEDING))
        WHERE position % 3 = 0"""
EVERY_THIRD_SUM_ALL = f"""
        SELECT arrival_seq, position, reading_sum FROM (
          SELECT arrival_seq, row_number() OVER w AS position, sum(reading) OVER w::BIGINT AS reading_sum
          FROM {READINGS_WITH_VALUE} WINDOW w AS (ORDER BY arrival_seq ROWS UNBOUNDED PRECEDING))
        WHERE position % 3 = 0"""
LABELS_PER_HALF_HOUR = f"""
        SELECT {bucket('read_time', 1800)} AS window_start, {bucket('read_time', 1800)} + INTERVAL 30 MINUTE AS window_end,
               {ts('arg_min(read_time, arrival_seq)')} AS first_read_time,
               flatten(list(coalesce(labels, []::VARCHAR[]) ORDER BY arrival_seq)) AS labels
        FROM {READINGS_WITH_TIME} GROUP BY 1, 2"""
SMALLEST_PER_WINDOW = f"""
        SELECT device, window_start, m.i AS reading_id, m.r AS reading, {ts('m.t')} AS read_time FROM (
          SELECT device, {bucket('read_time', 18000)} AS window_start,
                 min({{'r': reading, 's': arrival_seq, 'i': reading_id, 't': read_time}}) AS m
          FROM {READINGS_WITH_BOTH} GROUP BY 1, 2)"""
SMALLEST_PER_WINDOW_MS = f"""
        SELECT device, epoch_us(window_start) // 1000 AS window_start_ms, m.i AS reading_id, m.r AS reading FROM (
          SELECT device, {bucket('read_time', 18000)} AS window_start,
                 min({{'r': reading, 's': arrival_seq, 'i': reading_id}}) AS m
          FROM {READINGS_WITH_BOTH} GROUP BY 1, 2)"""
WINDOW_SUMMARY = f"""
        SELECT device, {bucket('read_time', 18000)} AS window_start, sum(reading)::BIGINT AS reading_sum,
               count(*) AS n_rows, string_agg('_' || reading::VARCHAR, '' ORDER BY arrival_seq) AS trail
        FROM {READINGS_WITH_BOTH} GROUP BY 1, 2"""
WINDOW_ROW_COUNTS = f"""
        SELECT device, {bucket('read_time', 18000)} AS window_start,
               {bucket('read_time', 18000)} + INTERVAL 5 HOUR AS window_end, count(*) AS n_rows
        FROM {READINGS_WITH_BOTH} GROUP BY 1, 2, 3"""
ON_TIME_TOTALS = LATENESS + """
    SELECT make_timestamp(ws) AS window_start, make_timestamp(ws + 1800000000) AS window_end,
           count(*) AS n_rows, sum(reading)::BIGINT AS reading_sum FROM c WHERE k = 'on' GROUP BY ws"""
TOO_LATE_READINGS = LATENESS + """
    SELECT reading_id, device, make_timestamp(epoch_us(read_time)) AS read_time, arrival_seq,
           make_timestamp(ws) AS window_start FROM c WHERE k = 'too'"""
LATE_REVISIONS = LATENESS + """
    , b AS (SELECT ws, count(*) AS n, sum(reading) AS s FROM c WHERE k = 'on' GROUP BY ws),
      l AS (SELECT ws, row_number() OVER w AS rev, sum(reading) OVER w AS ls
            FROM c WHERE k = 'late' WINDOW w AS (PARTITION BY ws ORDER BY arrival_seq ROWS UNBOUNDED PRECEDING))
    SELECT make_timestamp(ws) AS window_start, 0 AS revision, n AS n_rows, s::BIGINT AS reading_sum FROM b
    UNION ALL
    SELECT make_timestamp(l.ws), l.rev::INT, coalesce(b.n, 0) + l.rev,
           (CASE WHEN b.s IS NULL THEN l.ls WHEN l.ls IS NULL THEN b.s ELSE b.s + l.ls END)::BIGINT
    FROM l LEFT JOIN b ON l.ws = b.ws"""
BY_DEVICE = f"""
    SELECT reading_id, device, reading, labels, {ts('read_time')} AS read_time,
           {ts('ingest_time')} AS ingest_time, arrival_seq FROM device_readings"""
ACCUMULATE_RESET = f"""
    WITH RECURSIVE r AS (SELECT device, arrival_seq, reading::BIGINT AS reading,
                                row_number() OVER (PARTITION BY device ORDER BY arrival_seq) AS rn FROM {READINGS_WITH_VALUE}),
    s AS (SELECT device, rn, arrival_seq, reading AS total, reading % 10 >= 6 AS emit FROM r WHERE rn = 1
          UNION ALL
          SELECT r.device, r.rn, r.arrival_seq,
                 CASE WHEN s.emit THEN 0 ELSE s.total END + r.reading,
                 (CASE WHEN s.emit THEN 0 ELSE s.total END + r.reading) % 10 >= 6
          FROM s JOIN r ON r.device = s.device AND r.rn = s.rn + 1)
    SELECT device, arrival_seq, total AS emitted_sum FROM s WHERE emit"""
ERROR_BURSTS = f"""
    WITH n AS (SELECT *, sum(CASE WHEN reading <> -1 THEN 1 ELSE 0 END) {run_over('device')} AS island FROM {READINGS_WITH_VALUE})
    SELECT device, min(arrival_seq) AS first_arrival_seq, max(arrival_seq) AS last_arrival_seq,
           count(*) AS n_errors, {ts('arg_min(read_time, arrival_seq)')} AS first_read_time,
           {ts('arg_max(read_time, arrival_seq)')} AS last_read_time
    FROM n WHERE reading = -1 GROUP BY device, island"""
