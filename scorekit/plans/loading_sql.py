"""DuckDB reference SQL for the queries in :mod:`scorekit.plans.loading`."""

from scorekit.plans.common_sql import (
    CHECKED_LINES,
    ELEMENT_FEATURES,
    ELEMENT_TEXTS,
    SUCCESSFUL_SCORE,
)

_ELEMENT_FIELDS = ", ".join([*ELEMENT_FEATURES, "kind"])

DATASET_SIZES = f"""
WITH {CHECKED_LINES}
SELECT feed, dataset, count(DISTINCT file_name) AS n_files, count(*) AS n_lines,
    count(*) FILTER (line = '') AS n_empty
FROM all_lines
GROUP BY ALL
"""

READ_ELEMENTS = f"""
WITH {CHECKED_LINES}
SELECT line_id, page_id, line_no, dataset, {_ELEMENT_FIELDS} FROM element_rows WHERE reason IS NULL
"""

READ_READINGS = f"""
WITH {CHECKED_LINES}
SELECT line_id, file_name, parts[1] AS reading_date, parts[2] AS reading_time,
    ints[3] AS target_temp, ints[4] AS actual_temp, longs[5] AS system_id, ints[6] AS system_age,
    longs[7] AS building_id
FROM checked_lines
WHERE feed = 'readings' AND reason IS NULL
"""

READ_CONNECTIONS = f"""
WITH {CHECKED_LINES}
SELECT line_id, dataset, numbers[1] AS f0, parts[2] AS protocol, parts[3] AS service,
    parts[4] AS flag, {", ".join(f"numbers[{i + 1}] AS f{i}" for i in range(4, 41))},
    parts[42] AS outcome
FROM checked_lines
WHERE feed = 'connections' AND reason IS NULL
"""

READ_LABELED_POINTS = f"""
WITH {CHECKED_LINES}
SELECT line_id, numbers[1] AS label, numbers[2:] AS features
FROM checked_lines
WHERE feed = 'labeled_points' AND reason IS NULL
"""

READ_POINTS = f"""
WITH {CHECKED_LINES}
SELECT line_id, numbers AS features FROM checked_lines WHERE feed = 'points' AND reason IS NULL
"""

READ_ELEMENT_TEXT = f"WITH {ELEMENT_TEXTS} SELECT * FROM element_texts"

QUARANTINE_LINES = f"""
WITH {CHECKED_LINES}
SELECT feed, line_id, dataset, reason, line FROM checked_lines WHERE reason IS NOT NULL
"""

MERGE_ELEMENT_FILES = f"""
WITH {CHECKED_LINES},
delivered AS (SELECT * FROM element_rows WHERE reason IS NULL),
merged AS (
    SELECT page_id, element_id AS id, 'kept' AS origin, dataset, {_ELEMENT_FIELDS}
    FROM page_elements ANTI JOIN delivered USING (page_id)
    UNION ALL
    SELECT page_id, line_id,
        if(page_id IN (SELECT page_id FROM page_elements), 'replaced', 'added'),
        dataset, {_ELEMENT_FIELDS}
    FROM delivered
)
SELECT page_id, row_number() OVER (PARTITION BY page_id ORDER BY id) - 1 AS position,
    origin, dataset, {_ELEMENT_FIELDS}
FROM merged
"""

WRITE_PREDICTIONS = f"""
SELECT model, element_id, scored_at, probability, (probability > 0.5)::DOUBLE AS prediction
FROM score_log
WHERE {SUCCESSFUL_SCORE}
QUALIFY row_number() OVER (
    PARTITION BY model, element_id ORDER BY scored_at DESC, probability DESC) = 1
"""
