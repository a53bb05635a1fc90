"""DuckDB reference SQL for the exact queries in :mod:`scorekit.llm.queries`."""

WARC_ROUNDTRIP = """
WITH records AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digits,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + (('0x' || substr(digits, 1 + i // 4 * 5, 5))::BIGINT >> (15 - i % 4 * 5)) % 32
        ] FOR i IN range(32)
    ], '') AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to, NULL::VARCHAR AS problem
FROM records
"""

SUFFIX_DEDUP = """
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents),
windows AS (
    SELECT doc_id, unnest(range(octet_length(data))) AS place,
        unnest([data[i + 1 : i + 100] FOR i IN range(octet_length(data))]) AS string
    FROM texts
),
repeats AS (
    SELECT doc_id, place, hex(string[1:1]) AS byte, octet_length(string) = 100
        AND row_number() OVER (PARTITION BY string ORDER BY doc_id, place) > 1 AS is_repeat
    FROM windows
),
bytes AS (
    SELECT *, bool_or(is_repeat) OVER (own ROWS 99 PRECEDING) AS is_removed,
        bool_or(is_repeat) OVER (own ROWS BETWEEN 100 PRECEDING AND 1 PRECEDING) AS follows_removed
    FROM repeats
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (is_removed) AS n_removed,
    count(*) FILTER (is_removed AND follows_removed IS NOT TRUE) AS n_spans,
    sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT is_removed), '')))
        AS kept_sha256
FROM documents LEFT JOIN bytes USING (doc_id)
GROUP BY doc_id
"""

JACCARD_JOIN = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM worded
),
shingles AS (
    SELECT DISTINCT doc_id,
        concat_ws(' ', word, lead(word) OVER own, lead(word, 2) OVER own) AS text
    FROM placed
    WINDOW own AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place = 0 OR place + 3 <= n_words
),
sizes AS (
    SELECT doc_id, count(shingles.text) AS n
    FROM documents LEFT JOIN shingles USING (doc_id)
    GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (text)
    GROUP BY one, other
),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 90 * (a.n + b.n - shared.n)
),
reached AS (
    SELECT doc_id, doc_id AS target FROM documents
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, n AS n_shingles, min(target) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n
"""
