"""DuckDB reference queries for some of the corpus jobs, used in tests to verify their output."""

import string

_WORDS_EXPR = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_EXPR} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_EXPR} AS words FROM benchmark),
windows AS (
    SELECT item_id, least(len(words), 10) AS size,
        unnest([array_to_string(words[n + 1 : n + 10], ' ')
                FOR n IN range(greatest(len(words) - 9, 1))]) AS phrase
    FROM items WHERE len(words) > 0),
stretches AS (
    SELECT row_no, unnest(range(len(words) - size + 1)) AS start,
        unnest([array_to_string(words[n + 1 : n + size], ' ')
                FOR n IN range(len(words) - size + 1)]) AS phrase
    FROM docs, (SELECT DISTINCT size FROM windows)),
hits AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM (
        SELECT row_no, item_id, unnest(range(start, start + size)) AS place
        FROM stretches JOIN windows USING (phrase))
    GROUP BY row_no)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row_no)"""

EXACT_COPIES = r"""
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size, row_number() OVER ranked = 1 AS kept,
    sha256(content) AS text_sha256
FROM (
    SELECT doc_id, length(coalesce(text, '')) AS length,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents)
WINDOW ranked AS (PARTITION BY content ORDER BY length DESC, doc_id NULLS LAST)"""
