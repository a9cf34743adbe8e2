"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
),
words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
),
windows AS (
    SELECT *, CASE WHEN place + 49 <= n_words THEN sha256(string_agg(word, ' ') OVER ahead) END AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
),
earliest AS (SELECT passage, min(doc_id) AS first_id FROM windows GROUP BY passage),
judged AS (
    SELECT doc_id, place, word, bool_or(coalesce(first_id < doc_id, false)) OVER behind AS removed
    FROM windows LEFT JOIN earliest USING (passage)
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
