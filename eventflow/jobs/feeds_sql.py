"""What the jobs of ``feeds`` return, as SQL over the same tables; a constant is named for its job."""

from eventflow.jobs.sql_parts import ts

SEQUENCE_TO_VISIT_COUNT = "SELECT range AS value FROM range(1, (SELECT count(*) FROM page_visits) + 1)"
ALL_FEEDS = f"""
    SELECT 'visits' AS origin, visit_id AS event_id, user_name AS subject, {ts('visit_time')} AS event_time,
           {ts('ingest_time')} AS ingest_time, arrival_seq FROM page_visits
    UNION ALL SELECT 'trades', trade_id, client_name, {ts('trade_time')}, {ts('ingest_time')}, arrival_seq FROM trade_fills
    UNION ALL SELECT 'devices', reading_id, device, {ts('read_time')}, {ts('ingest_time')}, arrival_seq FROM device_readings"""
TRADES_THROUGH_WRITER = f"""
    SELECT trade_id, client_name, amount, {ts('trade_time')} AS trade_time, arrival_seq FROM trade_fills"""
READINGS_AS_TEXT = """
    SELECT coalesce(device, '') || '|' || coalesce(reading::VARCHAR, '') || '|' ||
           coalesce(strftime(make_timestamp(epoch_us(read_time)), '%Y-%m-%d %H:%M:%S.%f'), '') || '|' ||
           coalesce(arrival_seq::VARCHAR, '') AS line FROM device_readings"""
TRADES_ON_CONSOLE = "SELECT 'trades' AS label, trade_id, client_name, amount FROM trade_fills"
