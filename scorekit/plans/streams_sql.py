"""DuckDB reference SQL for the final results of the queries in :mod:`scorekit.plans.streams`."""

from scorekit.plans.common_sql import (
    CHECKED_LINES,
    COMPLETE_ELEMENT,
    CONFUSION_COUNTS,
    ELEMENT_FEATURES,
    READINGS,
    SUCCESSFUL_SCORE,
    TITLE_LABEL,
    TREE_VISITS,
    unpivot_fields,
)

STREAM_ELEMENT_INGEST = f"""
WITH {CHECKED_LINES}
SELECT page_id, count(*) - count(reason) AS n_loaded, count(reason) AS n_rejected,
    count(*) FILTER (reason IS NULL AND text_length > 0 AND (offset_x > 0 OR offset_y > 0))
        AS n_candidates
FROM element_rows
GROUP BY page_id
"""

STREAM_INTRUSION_ALERTS = f"""
WITH RECURSIVE {TREE_VISITS}
SELECT model_id, sensor_id, date_trunc('hour', seen_at) AS hour_start, count(*) AS n_connections,
    count(*) FILTER (prediction = 1) AS n_flagged,
    min(seen_at) FILTER (prediction = 1) AS first_flagged_at
FROM leaves JOIN net_connections USING (connection_id)
WHERE sensor_id IS NOT NULL AND seen_at IS NOT NULL
GROUP BY ALL
HAVING n_flagged > 0
"""

STREAM_ATTACK_BURSTS = """
WITH attacks AS (
    SELECT sensor_id, seen_at,
        seen_at > lag(seen_at) OVER (PARTITION BY sensor_id ORDER BY seen_at) + INTERVAL 10 MINUTES
            AS after_gap
    FROM net_connections
    WHERE sensor_id IS NOT NULL AND seen_at IS NOT NULL AND outcome <> 'normal.'
)
SELECT sensor_id, min(seen_at) AS first_at, max(seen_at) AS last_at, count(*) AS n_connections
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY sensor_id ORDER BY seen_at) AS burst
    FROM attacks
)
GROUP BY sensor_id, burst
"""

STREAM_OVERHEATING_DAILY = f"""
WITH {READINGS}
SELECT building_id, try_strptime(reading_date, '%m/%d/%Y')::DATE AS day, count(*) AS n_readings,
    count(*) FILTER (excess > 0) AS n_hot, max(excess) AS max_excess
FROM readings
WHERE building_id IS NOT NULL AND year(day) > 0
    AND regexp_full_match(reading_date, '[0-9][0-9]?/[0-9][0-9]?/[0-9][0-9][0-9][0-9]')
GROUP BY ALL
"""

STREAM_MODEL_ACCURACY = f"""
WITH scored AS (
    SELECT model, scored_at::DATE AS day, {TITLE_LABEL} AS label,
        (probability > 0.5)::DOUBLE AS prediction
    FROM (SELECT DISTINCT * FROM score_log) JOIN page_elements USING (element_id)
    WHERE {SUCCESSFUL_SCORE}
)
SELECT model, day, {CONFUSION_COUNTS}, (tp + tn) / count(*) AS accuracy FROM scored GROUP BY model, day
"""

STREAM_NAIVE_BAYES = f"""
WITH examples AS (
    SELECT *, {TITLE_LABEL} AS label
    FROM page_elements
    WHERE dataset = 'training' AND {COMPLETE_ELEMENT}
),
counts AS (
    SELECT label, value AS term, count(*) AS n
    FROM {unpivot_fields("examples", ELEMENT_FEATURES, "VARCHAR")}
    GROUP BY ALL
),
vocabulary AS (SELECT term, count(*) OVER () AS n_terms FROM counts GROUP BY term),
classes AS (
    SELECT label, count(*) AS n_rows, ln((count(*) + 1) / sum(count(*) + 1) OVER ()) AS log_prior
    FROM examples
    GROUP BY label
)
SELECT label, term, coalesce(n, 0) AS term_count,
    ln((term_count + 1) / (9 * n_rows + n_terms)) AS log_likelihood, log_prior
FROM (SELECT * FROM classes, vocabulary) LEFT JOIN counts USING (label, term)
"""
