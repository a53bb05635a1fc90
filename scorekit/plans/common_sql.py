"""SQL fragments shared by the DuckDB reference queries.

They share no code with the Spark implementation, so that comparing the two is an independent
check.
"""

NUMERIC_FEATURES = ["f0", *(f"f{position}" for position in range(4, 41))]
ELEMENT_INTEGERS = [
    "tag_code",
    "x",
    "y",
    "offset_x",
    "offset_y",
    "width",
    "height",
    "text_length",
]
ELEMENT_FEATURES = ["tag", *ELEMENT_INTEGERS]

TITLE_LABEL = "coalesce(kind = 'title', false)::DOUBLE"
ATTACK_LABEL = "(outcome IS DISTINCT FROM 'normal.')::DOUBLE"
COMPLETE_ELEMENT = " AND ".join(f"{name} IS NOT NULL" for name in ELEMENT_FEATURES)
FINITE_CONNECTION = " AND ".join(f"isfinite({name})" for name in NUMERIC_FEATURES)
COMPLETE_CONNECTION = f"protocol || service || flag IS NOT NULL AND {FINITE_CONNECTION}"
# Parquet statistics exclude NaN, so DuckDB may skip a range predicate that looks always true.
SUCCESSFUL_SCORE = "isfinite(probability) AND probability BETWEEN 0 AND 1"
VALID_SPARSE = """
    vector_size > 0 AND len(indices) = len(entries)
    AND len(list_distinct([i FOR i IN indices IF i >= 0 AND i < vector_size])) = len(indices)
    AND len([e FOR e IN entries IF isfinite(e)]) = len(entries)
"""


def is_valid_dense(size: int) -> str:
    """Return a SQL predicate checking that ``features`` is exactly ``size`` finite numbers."""
    return (
        f"len(features) = {size} AND len([v FOR v IN features IF isfinite(v)]) = {size}"
    )


def try_cast_integer(text: str, data_type: str = "INTEGER") -> str:
    """Return SQL that parses ``text`` as an integer, yielding null if it is invalid."""
    return (
        f"CASE WHEN regexp_full_match({text}, ' *[+-]?[0-9]+ *') "
        f"THEN try_cast({text} AS {data_type}) END"
    )


def number(text: str) -> str:
    """Return SQL that parses ``text`` as a finite double, yielding null if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


def unpivot_fields(table: str, fields: list[str], data_type: str) -> str:
    """Return a subquery that unpivots ``fields``, adding ``field`` and ``value`` columns."""
    values = ", ".join(f"{field}::{data_type}" for field in fields)
    return f"(SELECT *, unnest({fields}) AS field, unnest([{values}]) AS value FROM {table})"


CHECKED_LINES = f"""
all_lines AS (
    SELECT 'elements' AS feed, line_id, dataset, page_id::VARCHAR AS file_name, page_id, line
    FROM element_lines
    UNION ALL
    SELECT feed, line_id, dataset, file_name, NULL, line FROM feed_lines
),
split_lines AS (
    SELECT *, string_split(line, CASE
        WHEN feed = 'elements' THEN ', '
        WHEN feed IN ('readings', 'connections') THEN ','
        ELSE ' ' END) AS parts
    FROM all_lines
    WHERE NOT (feed = 'readings' AND contains(line, 'Date'))
),
cast_lines AS (
    SELECT *,
        [{try_cast_integer("p")} FOR p IN parts] AS ints,
        [{try_cast_integer("p", "BIGINT")} FOR p IN parts] AS longs,
        [{number("p")} FOR p IN parts] AS numbers
    FROM split_lines
),
checked_lines AS (
    SELECT *, CASE
        WHEN line = '' THEN 'empty'
        WHEN feed = 'elements' AND len(parts) <> 10
            OR feed = 'readings' AND len(parts) <> 7
            OR feed = 'connections' AND len(parts) NOT IN (41, 42)
            OR feed = 'labeled_points' AND len(parts) <> 17
            OR feed = 'points' AND len(parts) <> 6 THEN 'field_count'
        WHEN feed = 'elements' AND list_count(ints[2:9]) < 8
            OR feed = 'readings' AND list_count([ints[3], ints[4], longs[5], ints[6], longs[7]]) < 5
            OR feed = 'connections' AND list_count(numbers[1:1] || numbers[5:41]) < 38
            OR feed IN ('labeled_points', 'points') AND list_count(numbers) < len(parts)
            THEN 'bad_number'
        WHEN feed = 'labeled_points' AND numbers[1] NOT IN (0, 1) THEN 'bad_label'
    END AS reason
    FROM cast_lines
),
element_rows AS (
    SELECT line_id, page_id, dataset, reason,
        row_number() OVER (PARTITION BY page_id ORDER BY line_id) - 1 AS line_no,
        parts[1] AS tag,
        {", ".join(f"ints[{i}] AS {name}" for i, name in enumerate(ELEMENT_INTEGERS, start=2))},
        parts[10] AS kind
    FROM checked_lines
    WHERE feed = 'elements'
)
"""

ELEMENT_TEXTS = f"""
json_bodies AS (
    SELECT page_id, body, CASE WHEN json_valid(body) THEN body::JSON END AS parsed FROM page_texts
),
checked_bodies AS (
    SELECT *, coalesce(
        json_type(parsed) = 'ARRAY'
        AND len([t FOR t IN json_type(parsed, '$[*]') IF t <> 'OBJECT']) = 0, false) AS readable
    FROM json_bodies
),
element_texts AS (
    SELECT page_id, item ->> 'tag' AS tag,
        {number("(item ->> 'offset_x')")} AS offset_x,
        {number("(item ->> 'offset_y')")} AS offset_y,
        item ->> 'text' AS text
    FROM (SELECT page_id, unnest(parsed -> '$[*]') AS item FROM checked_bodies WHERE readable)
)
"""

READINGS = """
readings AS (
    SELECT DISTINCT *, actual_temp::BIGINT - target_temp AS excess
    FROM hvac_readings
    WHERE target_temp IS NOT NULL AND actual_temp IS NOT NULL
),
system_readings AS (SELECT * FROM readings WHERE system_id IS NOT NULL AND system_age IS NOT NULL)
"""

TREE_VISITS = f"""
tree_nodes AS (
    SELECT model_id, unnest(nodes, max_depth := 2) FROM saved_models WHERE kind = 'tree'
),
visits AS (
    SELECT model_id, connection_id, node_id FROM tree_nodes, net_connections WHERE node_id = 0
    UNION ALL
    SELECT model_id, connection_id, CASE
        WHEN CASE field {" ".join(f"WHEN '{name}' THEN {name}" for name in NUMERIC_FEATURES)} END
            <= threshold THEN left_id
        WHEN list_contains(categories, CASE field
            WHEN 'protocol' THEN protocol WHEN 'service' THEN service WHEN 'flag' THEN flag END)
            THEN left_id
        ELSE right_id END
    FROM visits JOIN tree_nodes USING (model_id, node_id) JOIN net_connections USING (connection_id)
    WHERE left_id IS NOT NULL
),
leaves AS (
    SELECT model_id, connection_id, node_id AS leaf_id, leaf_class AS prediction
    FROM visits JOIN tree_nodes USING (model_id, node_id)
    WHERE left_id IS NULL
)
"""

POINTS_AND_CENTRES = f"""
points AS (SELECT * FROM plain_points WHERE {is_valid_dense(6)}),
centres AS (
    SELECT model_id, (generate_subscripts(centres, 1) - 1)::INTEGER AS cluster,
        unnest(centres) AS centre
    FROM saved_models
    WHERE kind = 'kmeans'
)
"""


def squared_distance(left: str, right: str) -> str:
    """Return SQL for the squared Euclidean distance between two six-element lists."""
    return " + ".join(f"pow({left}[{i}] - {right}[{i}], 2)" for i in range(1, 7))


def nearest_centre_query(centres_table: str) -> str:
    """Return a query that assigns each row of ``points`` to its nearest centre for each model."""
    return f"""
    SELECT *, {squared_distance("features", "centre")} AS squared, sqrt(squared) AS distance
    FROM points, {centres_table}
    QUALIFY row_number() OVER (PARTITION BY model_id, point_id ORDER BY squared, cluster) = 1
    """


CONFUSION_COUNTS = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn
"""
