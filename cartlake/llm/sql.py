"""DuckDB SQL reference implementations of the two deduplication reports, over the ``documents`` table."""

from string import ascii_lowercase, ascii_uppercase

NEAR_COPY_GROUPS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onward, lead(word, 2) OVER onward) AS shingle
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n_words - 3, 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    FROM shingles JOIN sizes USING (doc_id)
), links AS MATERIALIZED (
    SELECT own.doc_id, other.doc_id AS partner
    FROM sized own JOIN sized other ON own.shingle = other.shingle AND own.doc_id != other.doc_id
    GROUP BY 1, 2 HAVING 100 * count(*) >= 90 * (min(own.n_shingles + other.n_shingles) - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION
    SELECT reach.doc_id, partner FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, n_shingles,
       (SELECT min(reached) FROM reach WHERE reach.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

REPEATED_PASSAGES = """
WITH encoded AS (
    SELECT doc_id, encode(text) AS data, unnest(range(1, strlen(text) + 1)) AS place FROM documents
), windows AS (
    SELECT doc_id, place, data[place:place + 49] AS bytes FROM encoded
), judged AS (
    SELECT doc_id, place, hex(bytes[1:1]) AS byte,
           octet_length(bytes) = 50 AND doc_id > min(doc_id) OVER (PARTITION BY bytes) AS opens_repeat
    FROM windows
), covered AS (
    SELECT *, bool_or(opens_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
), runs AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens_span
    FROM covered
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens_span) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id) GROUP BY doc_id
"""
