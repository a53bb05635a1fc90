"""DuckDB reference SQL for the queries in :mod:`scorekit.plans.features`."""

from scorekit.plans.common_sql import (
    ATTACK_LABEL,
    FINITE_CONNECTION,
    NUMERIC_FEATURES,
    READINGS,
    TITLE_LABEL,
    VALID_SPARSE,
    unpivot_fields,
    is_valid_dense,
)

_DICTIONARY_CTES = f"""
category_values AS (
    SELECT 'elements' AS source, dataset, field, value
    FROM {unpivot_fields("page_elements", ["tag", "tag_code", "x", "y"], "VARCHAR")}
    UNION ALL
    SELECT 'connections', dataset, field, value
    FROM {unpivot_fields("net_connections", ["protocol", "service", "flag"], "VARCHAR")}
),
dictionary AS (
    SELECT *, (row_number() OVER (PARTITION BY field ORDER BY value) - 1)::INTEGER AS code
    FROM (
        SELECT DISTINCT source, field, value
        FROM category_values
        WHERE dataset = 'training' AND value IS NOT NULL
    )
)
"""


def _code(field: str) -> str:
    return f"""coalesce(
        (SELECT code FROM dictionary WHERE field = '{field}' AND value = {field}::VARCHAR),
        (SELECT count(*) FROM dictionary WHERE field = '{field}'))"""


TITLE_CANDIDATES = """
SELECT element_id, page_id, row_number() OVER (PARTITION BY page_id ORDER BY element_id) - 1 AS id,
    tag, concat_ws(' ', tag_code, offset_x, offset_y) AS feature_text
FROM page_elements
WHERE dataset = 'testing' AND text_length > 0 AND (offset_x > 0 OR offset_y > 0)
"""

OVERHEATING_EXAMPLES = f"""
WITH {READINGS}
SELECT reading_id, building_id, system_id || ' ' || system_age AS system_info,
    (excess > 0)::DOUBLE AS label,
    (actual_temp::VARCHAR > target_temp::VARCHAR)::DOUBLE AS label_as_text
FROM system_readings
"""

CATEGORY_DICTIONARIES = f"WITH {_DICTIONARY_CTES} SELECT * FROM dictionary"

UNSEEN_CATEGORIES = f"""
WITH {_DICTIONARY_CTES},
fields AS (
    SELECT 'elements' AS source, unnest(['tag', 'tag_code', 'x', 'y']) AS field
    UNION ALL
    SELECT 'connections', unnest(['protocol', 'service', 'flag'])
),
testing AS (
    SELECT dataset, field, value, code
    FROM category_values LEFT JOIN dictionary USING (field, value)
    WHERE dataset = 'testing'
),
counts AS (
    SELECT source, field, count(dataset) AS n_testing, count(dataset) - count(value) AS n_null,
        count(value) FILTER (code IS NULL) AS n_unseen,
        count(DISTINCT value) FILTER (code IS NULL) AS n_unseen_values
    FROM fields LEFT JOIN testing USING (field)
    GROUP BY ALL
)
SELECT source, field,
    (SELECT count(*) FROM dictionary WHERE dictionary.field = counts.field) AS dictionary_size,
    n_testing, n_null, n_unseen, n_unseen_values,
    (n_null + n_unseen) / nullif(n_testing, 0) AS unseen_share
FROM counts
"""

ENCODE_ELEMENTS = f"""
WITH {_DICTIONARY_CTES}
SELECT element_id, dataset, {TITLE_LABEL} AS label,
    [{_code("tag")}, {_code("tag_code")}, {_code("x")}, {_code("y")},
        offset_x, offset_y, width, height, text_length]::DOUBLE[] AS features
FROM page_elements
WHERE list_count([offset_x, offset_y, width, height, text_length]) = 5
"""

ENCODE_CONNECTIONS = f"""
WITH {_DICTIONARY_CTES}
SELECT connection_id, dataset, {ATTACK_LABEL} AS label,
    (outcome <> 'normal.')::DOUBLE AS known_label,
    [f0, {_code("protocol")}, {_code("service")}, {_code("flag")},
        {", ".join(NUMERIC_FEATURES[1:])}] AS features
FROM net_connections
WHERE {FINITE_CONNECTION}
"""

SPARSE_VECTORS = f"""
SELECT point_id, label, vector_size,
    [p.i FOR p IN pairs] AS indices, [p.e FOR p IN pairs] AS entries
FROM (
    SELECT *, list_sort([{{'i': indices[k], 'e': entries[k]}}
        FOR k IN generate_series(1, len(indices)) IF entries[k] <> 0]) AS pairs
    FROM sparse_points
    WHERE {VALID_SPARSE}
)
"""

UNIFY_VECTORS = f"""
SELECT 'dense' AS storage, point_id, dataset, label, features
FROM labeled_points
WHERE {is_valid_dense(16)}
UNION ALL
SELECT 'sparse', point_id, dataset, label,
    [coalesce(entries[list_position(indices, i)], 0) FOR i IN range(16)]
FROM sparse_points
WHERE vector_size = 16 AND {VALID_SPARSE}
"""

TOKENIZE_TEXT = r"""
SELECT request_id,
    CASE WHEN system_info <> '' AND trimmed = '' THEN []
        ELSE regexp_split_to_array(trimmed, '[\t-\r ]') END AS words,
    len(words)::INTEGER AS n_tokens
FROM (
    SELECT *, regexp_replace(lower(system_info), '[\t-\r ]+$', '') AS trimmed FROM system_requests
)
"""
