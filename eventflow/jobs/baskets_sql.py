"""What the jobs of ``baskets`` return, as SQL over the same tables; a constant is named for its job."""

from eventflow.jobs.sql_parts import OUTER_BLANKS

TOKEN_LIST = f"""list_filter(list_transform(string_split(product, '#'),
             lambda x: regexp_replace(x, {OUTER_BLANKS}, '', 'g')), lambda x: length(x) > 0)"""

PRODUCT_TOKENS = f"""
        SELECT entry_id, user_id, product, amount, word, length(word)::INT AS length FROM (
          SELECT *, unnest(list_filter(list_transform(string_split(product, '#'),
                   lambda x: regexp_replace(x, {OUTER_BLANKS}, '', 'g')), lambda x: length(x) > 0)) AS word
          FROM basket_entries WHERE product IS NOT NULL AND NOT contains(product, 'recall'))"""
PRODUCT_TOKENS_SQL = f"""
        SELECT entry_id, word, length(word)::INT AS length FROM (
          SELECT *, unnest(list_filter(list_transform(string_split(product, '#'),
                   lambda x: regexp_replace(x, {OUTER_BLANKS}, '', 'g')), lambda x: length(x) > 0)) AS word
          FROM basket_entries WHERE product IS NOT NULL AND NOT contains(product, 'recall'))"""
BASKET_VIEW = "SELECT entry_id, user_id AS buyer, product, amount FROM basket_entries"
SMALL_ENTRIES = "SELECT entry_id, user_id, product, amount FROM basket_entries WHERE amount < 3000"
PRODUCT_TOKENS_OUTER = f"""
    WITH t AS (SELECT *, CASE WHEN product IS NULL OR contains(product, 'recall') THEN []::VARCHAR[]
                              ELSE {TOKEN_LIST} END AS toks FROM basket_entries)
    SELECT entry_id, user_id, product, amount, word, length(word)::INT AS length
    FROM (SELECT *, unnest(toks) AS word FROM t WHERE len(toks) > 0)
    UNION ALL
    SELECT entry_id, user_id, product, amount, NULL, NULL FROM t WHERE len(toks) = 0"""
TYPED_RESULTS = """
    SELECT entry_id, amount, {'user_id': user_id, 'amount': amount} AS pair,
           {'user_id': user_id, 'product': product, 'amount': amount} AS record
    FROM basket_entries WHERE amount < 3000"""
TOKEN_AFFINITY = f"""
    WITH e AS (SELECT entry_id, unnest(list_distinct({TOKEN_LIST})) AS token FROM basket_entries
               WHERE product IS NOT NULL AND NOT contains(product, 'recall')),
         c AS (SELECT token, count(*) AS n FROM e GROUP BY 1),
         p AS (SELECT a.token AS token_a, b.token AS token_b, count(*) AS n_both
               FROM e a JOIN e b ON a.entry_id = b.entry_id AND a.token < b.token GROUP BY 1, 2)
    SELECT token_a, token_b, n_both, ca.n AS n_a, cb.n AS n_b,
           n_both::DOUBLE * (SELECT count(DISTINCT entry_id) FROM e) / (ca.n::DOUBLE * cb.n) AS lift
    FROM p JOIN c ca ON ca.token = token_a JOIN c cb ON cb.token = token_b"""
