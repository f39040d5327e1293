"""DuckDB reference queries for the text jobs."""

from refinery.plans.cleaning_sql import REVIEW_CLEAN, TIP_CLEAN


def _tokenize_sql(source_sql: str, columns: str) -> str:
    return rf"""
SELECT {columns}, list_filter(
           CASE WHEN regexp_full_match(letters, ' +') THEN [] ELSE string_split(rtrim(letters, ' '), ' ') END,
           lambda token: NOT list_contains(stop_list, token)
       ) AS text
FROM (SELECT *, regexp_replace(regexp_replace(lower(text), '[\s\v]', ' ', 'g'), '[^a-z ]', '', 'g') AS letters,
             (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list
      FROM ({source_sql}))"""


REVIEW_TEXT_TOKENS = _tokenize_sql(REVIEW_CLEAN, "review_id, business_id")
TIP_TEXT_TOKENS = _tokenize_sql(TIP_CLEAN, "user_id, business_id, tip_date")

REVIEW_TFIDF = f"""
WITH documents AS (FROM ({REVIEW_TEXT_TOKENS}) WHERE review_id <> '')
SELECT review_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
       tf * ln(((SELECT count(DISTINCT review_id) FROM documents) + 1) / (df + 1)) AS tfidf
FROM (SELECT review_id, unnest(text) AS term FROM documents) WHERE term <> '' GROUP BY review_id, term"""

BUSINESS_KEYWORDS = f"""
WITH counts AS (
    SELECT business_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT business_id, unnest(text) AS term FROM ({REVIEW_TEXT_TOKENS})
          UNION ALL SELECT business_id, unnest(text) FROM ({TIP_TEXT_TOKENS}))
    WHERE business_id <> '' AND term <> '' GROUP BY business_id, term
), scored AS (
    SELECT *, tf * ln(((SELECT count(DISTINCT business_id) FROM counts) + 1) / (df + 1)) AS score FROM counts
)
SELECT business_id, row_number() OVER (PARTITION BY business_id ORDER BY round(score, 6) DESC, term)::INT AS place,
       term, tf, score
FROM scored QUALIFY place <= 10"""
