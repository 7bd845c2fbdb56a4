"""DuckDB reference SQL for the results of ``queries``, or for their model-independent parts."""

import string

_LOWER_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NORMALIZED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

EXACT_DEDUP_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256({_LOWER_TEXT_SQL}) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY {_LOWER_TEXT_SQL})
"""

SUBSTRING_DEDUP_SQL = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{_WORD_PATTERN}') AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS size, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) AS passage
    FROM placed
),
judged AS (SELECT *, place + 35 <= size AND count(*) OVER (PARTITION BY passage) > 1 AS repeated FROM windows),
marked AS (
    SELECT doc_id, word, place,
           bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

COMMON_LICENSE_MATCHES_SQL = f"""
WITH split AS (SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '{_NORMALIZED_WORD_PATTERN}') AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split),
named AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER onwards = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER onwards = 'public' AND lead(word, 2) OVER onwards = 'license'
        THEN 'gpl'
    END AS label
    FROM placed
    WINDOW onwards AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY label IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN named USING (doc_id)
GROUP BY doc_id
"""

SOURCE_SIZES_SQL = f"""
SELECT doc_id, size, (sum(size) OVER (PARTITION BY source))::BIGINT AS source_size
FROM (SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '{_WORD_PATTERN}')) AS size FROM documents)
"""
