"""DuckDB reference SQL for the non-approximate queries in :mod:`scorekit.plans.profiling`."""

from scorekit.plans.common_sql import (
    ATTACK_LABEL,
    COMPLETE_CONNECTION,
    COMPLETE_ELEMENT,
    NUMERIC_FEATURES,
    READINGS,
    unpivot_fields,
)

_CONNECTION_VALUES = unpivot_fields("net_connections", NUMERIC_FEATURES, "DOUBLE")

PREVIEW_ELEMENTS = """
SELECT dataset,
    (row_number() OVER (PARTITION BY dataset ORDER BY page_id, element_id) - 1)::INTEGER
        AS position,
    page_id, element_id, tag, tag_code, offset_x, offset_y, kind
FROM page_elements
QUALIFY position < 20
"""

ELEMENT_AUDIT = f"""
WITH elements AS (
    SELECT *, count(*) FILTER (kind = 'title') OVER (PARTITION BY site_id, page_id) AS titles,
        if(tag = '', 0, list_sum([unicode(c) FOR c IN regexp_extract_all(tag, '(?s).')])) AS code
    FROM page_elements
)
SELECT site_id, count(*) AS n_elements,
    count(*) FILTER (NOT ({COMPLETE_ELEMENT})) AS n_incomplete,
    count(*) FILTER (tag_code <> code) AS n_wrong_code,
    count(*) FILTER (width < 0 OR height < 0) AS n_negative_size,
    count(*) FILTER (offset_x <= 0 AND offset_y <= 0) AS n_hidden,
    count(*) FILTER (text_length <= 0) AS n_no_text,
    count(DISTINCT page_id) AS n_pages,
    count(DISTINCT page_id) FILTER (titles = 0) AS n_pages_no_title,
    count(DISTINCT page_id) FILTER (titles > 1) AS n_pages_many_titles
FROM elements
GROUP BY site_id
"""

TITLE_LABEL_CONFLICTS = """
SELECT tag_code || ' ' || offset_x || ' ' || offset_y AS feature_text,
    count(*) FILTER (kind = 'title') AS n_titles, count(*) - n_titles AS n_others,
    count(DISTINCT page_id) AS n_pages, least(n_titles, n_others) AS least_errors
FROM page_elements
WHERE dataset = 'training' AND feature_text IS NOT NULL
GROUP BY feature_text
HAVING n_titles > 0 AND n_others > 0
"""

CONNECTION_FEATURE_SUMMARY = f"""
WITH finite AS (
    SELECT {ATTACK_LABEL} AS label, field, if(isfinite(value), value, NULL) AS value
    FROM {_CONNECTION_VALUES}
    WHERE dataset = 'training'
)
SELECT label, field, count(value) AS n_values, count(*) - count(value) AS n_missing,
    count(*) FILTER (value = 0) AS n_zero, min(value) AS min_value, max(value) AS max_value,
    avg(value) AS mean, stddev_samp(value) AS stddev
FROM finite
GROUP BY label, field
"""

OVERHEATING_RATES = f"""
WITH {READINGS}
SELECT system_id, system_age, count(*) AS n_readings, count(*) FILTER (excess > 0) AS n_hot,
    count(DISTINCT building_id) AS n_buildings, n_hot / n_readings AS hot_share,
    avg(excess) FILTER (excess > 0) AS mean_excess
FROM system_readings
GROUP BY system_id, system_age
"""

RANK_CONNECTION_FEATURES = f"""
WITH levels AS (
    SELECT field, value AS threshold, count(*) AS k, sum({ATTACK_LABEL}) AS hits
    FROM {_CONNECTION_VALUES}
    WHERE dataset = 'training' AND {COMPLETE_CONNECTION}
    GROUP BY ALL
),
sides AS (
    SELECT field, threshold, sum(k) OVER below AS l, sum(hits) OVER below AS la,
        sum(k) OVER whole AS n, sum(hits) OVER whole AS a
    FROM levels
    WINDOW whole AS (PARTITION BY field), below AS (PARTITION BY field ORDER BY threshold)
),
best AS (
    SELECT *, 2 * (a * (1 - a / n) - la * (1 - la / l) - (a - la) * (1 - (a - la) / (n - l))) / n
        AS gain
    FROM sides
    WHERE l < n
    QUALIFY gain >= max(gain) OVER (PARTITION BY field) - 1e-12
)
SELECT DISTINCT ON (field) field, threshold, gain, l::BIGINT AS n_left, la::BIGINT AS n_left_attacks
FROM best
ORDER BY field, threshold
"""

CONNECTION_FEATURE_SHIFT = f"""
WITH widest AS (
    SELECT field, count(*) FILTER (dataset = 'training') OVER whole AS n_training,
        count(*) FILTER (dataset = 'testing') OVER whole AS n_testing, value AS threshold,
        count(*) FILTER (dataset = 'training') OVER below / nullif(n_training, 0) AS training_share,
        count(*) FILTER (dataset = 'testing') OVER below / nullif(n_testing, 0) AS testing_share,
        abs(training_share - testing_share) AS distance
    FROM {_CONNECTION_VALUES}
    WHERE isfinite(value)
    WINDOW whole AS (PARTITION BY field), below AS (PARTITION BY field ORDER BY value)
)
SELECT DISTINCT ON (field) *
FROM widest
QUALIFY distance >= max(distance) OVER (PARTITION BY field) - 1e-12
ORDER BY field, threshold
"""

CONNECTION_FEATURE_CORRELATIONS = f"""
WITH fields AS (SELECT unnest({NUMERIC_FEATURES}) AS field),
finite AS (
    SELECT connection_id, field, value FROM {_CONNECTION_VALUES}
    WHERE dataset = 'training' AND isfinite(value)
),
measured AS (
    SELECT a.field AS field_a, b.field AS field_b, count(*) AS n,
        CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN corr(a.value, b.value) END AS correlation
    FROM finite a JOIN finite b USING (connection_id)
    GROUP BY field_a, field_b
)
SELECT a.field AS field_a, b.field AS field_b, coalesce(n, 0) AS n_rows, correlation
FROM fields a JOIN fields b ON a.field[2:]::INTEGER < b.field[2:]::INTEGER
LEFT JOIN measured ON (measured.field_a, measured.field_b) = (a.field, b.field)
"""
