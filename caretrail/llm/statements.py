"""DuckDB queries over a ``documents`` view, for results that can be expressed in plain SQL."""

BASE_LICENSE_PHRASES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), grams AS (
    SELECT doc_id, place,
        concat_ws(' ', word, lead(word, 1) OVER along, lead(word, 2) OVER along) AS three,
        three || ' ' || lead(word, 3) OVER along AS four
    FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place)
), found AS (
    SELECT doc_id, place, CASE WHEN four = 'under the mit license' THEN 'mit'
        WHEN four = 'apache license version 2' THEN 'apache-2'
        WHEN three = 'cc by nc' THEN 'cc-by-nc' END AS name
    FROM grams WHERE name IS NOT NULL
)
SELECT doc_id, any_value(len(words)) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT name, ',' ORDER BY name), '') AS base_labels
FROM split LEFT JOIN found USING (doc_id) GROUP BY doc_id
"""
