"""What the jobs of ``texts`` return, as SQL over the same tables; a constant is named for its job."""

from eventflow.jobs.sql_parts import OUTER_BLANKS

WORD_COUNT = f"""
        SELECT lower(regexp_replace(w, {OUTER_BLANKS}, '', 'g')) AS word, count(*) AS n
        FROM (SELECT unnest(string_split(line, '.')) AS w FROM text_lines) GROUP BY 1"""
WORD_COUNT_ROLLING = f"""
        WITH t AS (SELECT line_id, generate_subscripts(p, 1) AS pos, unnest(p) AS w
                   FROM (SELECT line_id, string_split(line, '.') AS p FROM text_lines)),
             u AS (SELECT line_id, pos, lower(regexp_replace(w, {OUTER_BLANKS}, '', 'g')) AS word FROM t)
        SELECT line_id, pos::INT AS pos, word,
               count(*) OVER (PARTITION BY word ORDER BY line_id, pos ROWS UNBOUNDED PRECEDING) AS n
        FROM u"""
TOKENS_PER_LINE = f"""
        SELECT line_id, list_filter(list_transform(string_split(line, '.'),
                 lambda x: lower(regexp_replace(x, {OUTER_BLANKS}, '', 'g'))), lambda x: length(x) > 0) AS tokens
        FROM text_lines"""
MEASURES = """
        SELECT line_id, length(line)::INT AS n_chars, len(string_split(line, ' '))::INT AS n_words,
               starts_with(line, 'ka') AS has_prefix, contains(line, 'lo') AS has_part
        FROM text_lines"""
INTEGERS_ABOVE_THREE = """
        SELECT line_id, pos::INT AS pos, tok::INT AS value FROM (
          SELECT line_id, generate_subscripts(p, 1) AS pos, unnest(p) AS tok
          FROM (SELECT line_id, string_split(line, ' ') AS p FROM text_lines))
        WHERE regexp_full_match(tok, '-?[0-9]+') AND try_cast(tok AS INT) IS NOT NULL AND try_cast(tok AS INT) > 3"""
SENTENCE_ROUTING = """
        SELECT line_id, CASE WHEN length(line) < 20 THEN 'rejected' ELSE 'main' END AS route,
               CASE WHEN length(line) < 20 THEN NULL ELSE len(string_split(line, ' ')) END::INT AS n_words
        FROM text_lines"""
BANNER_PREFIXED = """
        SELECT line_id, (SELECT regexp_replace(string_agg(text, '' ORDER BY line_no), '[\\r\\n]', '', 'g')
                         FROM banner_lines) || ' ' || line AS line FROM text_lines"""
WITH_JOB_PARAMS = "SELECT line_id, 'aaa s ' || line AS line FROM text_lines"
MEASURED_PER_TASK = "SELECT line_id, length(line)::INT AS n_chars, octet_length(encode(line))::INT AS n_bytes FROM text_lines"
