"""Pieces of the reference SQL beside the jobs (``*_sql.py``), in DuckDB's dialect.

Times are handled as epoch microseconds, so results do not depend on the database's zone.
"""

# First delivery of each event (least arrival_seq).
VISITS = ("(SELECT * FROM page_visits QUALIFY row_number() OVER "
     "(PARTITION BY visit_id ORDER BY arrival_seq) = 1)")
TRADES = ("(SELECT * FROM trade_fills QUALIFY row_number() OVER "
     "(PARTITION BY trade_id ORDER BY arrival_seq) = 1)")
READINGS = ("(SELECT * FROM device_readings QUALIFY row_number() OVER "
     "(PARTITION BY reading_id ORDER BY arrival_seq) = 1)")
READINGS_WITH_VALUE = f"(SELECT * FROM {READINGS} WHERE reading IS NOT NULL)"
READINGS_WITH_BOTH = f"(SELECT * FROM {READINGS} WHERE reading IS NOT NULL AND read_time IS NOT NULL)"
READINGS_WITH_TIME = f"(SELECT * FROM {READINGS} WHERE read_time IS NOT NULL)"
# Unicode white space at either end of a text.
OUTER_BLANKS = r"'^[\t\n\x{0B}\f\r\x{85}\p{Z}]+|[\t\n\x{0B}\f\r\x{85}\p{Z}]+$'"


def ts(expr: str) -> str:
    return f"make_timestamp(epoch_us({expr}))"


def bucket(expr: str, seconds: int) -> str:
    us = seconds * 1_000_000
    return f"make_timestamp((epoch_us({expr}) // {us}) * {us})"


def run_over(part: str) -> str:
    return f"OVER (PARTITION BY {part} ORDER BY arrival_seq ROWS UNBOUNDED PRECEDING)"


def rendered(pattern: str, time: str) -> str:
    """``time`` rendered with a column of datetime patterns."""
    for letters, code in [("yyyy", "%Y"), ("MM", "%m"), ("dd", "%d"), ("HH", "%H"), ("mm", "%M"), ("ss", "%S"), ("EEE", "%a")]:
        pattern = f"replace({pattern}, '{letters}', strftime({time}, '{code}'))"
    return pattern
