"""DuckDB reference SQL for the exactly reproducible queries in :mod:`scorekit.plans.scoring`."""

from scorekit.plans.common_sql import (
    POINTS_AND_CENTRES,
    TREE_VISITS,
    VALID_SPARSE,
    nearest_centre_query,
    squared_distance,
    is_valid_dense,
)

_MARGINS_CTE = f"""
margins AS (
    SELECT *, list_sum([weights[i] * features[i] FOR i IN range(1, 17)]) + intercept AS margin
    FROM labeled_points, saved_models
    WHERE kind IN ('logistic', 'svm') AND len(weights) = 16 AND {is_valid_dense(16)}
)
"""
_PREDICTION_COLUMNS = """
    margin, if(kind = 'logistic', 1 / (1 + exp(-margin)), NULL) AS probability,
    (margin > 0)::DOUBLE AS prediction
"""
_ASSIGNED_CTES = (
    f"{POINTS_AND_CENTRES}, assigned AS ({nearest_centre_query('centres')})"
)

SCORE_LINEAR = f"WITH {_MARGINS_CTE} SELECT model_id, point_id, label, {_PREDICTION_COLUMNS} FROM margins"

SCORE_SPARSE_LINEAR = f"""
WITH points AS (SELECT * FROM sparse_points WHERE {VALID_SPARSE}),
models AS (SELECT * FROM saved_models WHERE kind IN ('logistic', 'svm')),
products AS (
    SELECT model_id, point_id, sum(entry * weight) AS product
    FROM (SELECT point_id, unnest(indices) + 1 AS i, unnest(entries) AS entry FROM points)
    JOIN (
        SELECT model_id, generate_subscripts(weights, 1) AS i, unnest(weights) AS weight FROM models
    ) USING (i)
    GROUP BY ALL
),
margins AS (
    SELECT model_id, point_id, kind, intercept + coalesce(product, 0) AS margin
    FROM points
    JOIN (SELECT model_id, kind, intercept, len(weights) AS vector_size FROM models)
        USING (vector_size)
    LEFT JOIN products USING (model_id, point_id)
)
SELECT model_id, point_id, {_PREDICTION_COLUMNS} FROM margins
"""

LINEAR_MODEL_LOSS = f"""
WITH {_MARGINS_CTE}
SELECT model_id, dataset, count(*) AS n_points,
    count(*) FILTER ((margin > 0) <> (label = 1)) AS n_wrong, n_wrong / n_points AS error_rate,
    avg(CASE WHEN kind = 'svm' THEN greatest(0, 1 - z) WHEN z < -50 THEN -z
        ELSE ln(1 + exp(-z)) END) AS mean_loss,
    mean_loss + 0.01 * any_value(list_sum([w * w FOR w IN weights])) / 2 AS objective
FROM (SELECT *, (2 * label - 1) * margin AS z FROM margins WHERE label IN (0, 1))
GROUP BY model_id, dataset
"""

SCORE_TREE = f"WITH RECURSIVE {TREE_VISITS} SELECT * FROM leaves"

ATTACK_DETECTION_RATES = f"""
WITH RECURSIVE {TREE_VISITS}
SELECT model_id, outcome, count(*) AS n_connections, count(*) FILTER (prediction = 1) AS n_flagged,
    avg(prediction) AS flagged_share
FROM leaves JOIN net_connections USING (connection_id)
WHERE outcome IS NOT NULL
GROUP BY ALL
"""

TREE_NODE_TRAFFIC = f"""
WITH RECURSIVE {TREE_VISITS},
depths AS (
    SELECT model_id, node_id, 0 AS depth FROM tree_nodes WHERE node_id = 0
    UNION ALL
    SELECT model_id, unnest([left_id, right_id]), depth + 1
    FROM depths JOIN tree_nodes USING (model_id, node_id)
    WHERE left_id IS NOT NULL
)
SELECT model_id, node_id, depth, left_id IS NULL AS is_leaf, count(outcome) AS n_rows,
    count(*) FILTER (outcome <> 'normal.') AS n_attacks,
    2 * n_attacks * (n_rows - n_attacks) / nullif(n_rows * n_rows, 0) AS gini
FROM depths
JOIN tree_nodes USING (model_id, node_id)
LEFT JOIN visits USING (model_id, node_id)
LEFT JOIN net_connections USING (connection_id)
GROUP BY model_id, node_id, depth, is_leaf
"""

TREE_FEATURE_IMPORTANCE = f"""
WITH traffic AS (SELECT *, coalesce(n_rows * gini, 0) AS impurity FROM ({TREE_NODE_TRAFFIC})),
nodes AS (SELECT model_id, unnest(nodes, max_depth := 2) FROM saved_models),
gains AS (
    SELECT nodes.model_id, field, count(*) AS n_splits,
        sum(own.impurity - l.impurity - r.impurity) AS gain
    FROM nodes
    JOIN traffic own USING (model_id, node_id)
    JOIN traffic l ON l.model_id = nodes.model_id AND l.node_id = left_id
    JOIN traffic r ON r.model_id = nodes.model_id AND r.node_id = right_id
    GROUP BY ALL
)
SELECT *, gain / nullif(sum(gain) OVER (PARTITION BY model_id), 0) AS importance FROM gains
"""

ASSIGN_CLUSTERS = f"""
WITH {_ASSIGNED_CTES} SELECT model_id, point_id, cluster, centre, distance FROM assigned
"""

CLUSTER_COST = f"""
WITH {_ASSIGNED_CTES}
SELECT model_id, cluster, count(point_id) AS n_points, coalesce(sum(distance), 0) AS sum_distance,
    coalesce(sum(squared), 0) AS sum_squared_distance
FROM centres LEFT JOIN assigned USING (model_id, cluster)
GROUP BY ALL
"""

CLUSTER_OUTLIERS = f"""
WITH {_ASSIGNED_CTES}
SELECT model_id, cluster,
    (row_number() OVER (PARTITION BY model_id, cluster ORDER BY distance DESC, point_id))::INTEGER
        AS rank,
    point_id, distance
FROM assigned
QUALIFY rank <= 10
"""

CLUSTER_SILHOUETTE = f"""
WITH {_ASSIGNED_CTES},
to_clusters AS (
    SELECT p.model_id, p.point_id, p.cluster, q.cluster AS other,
        avg({squared_distance("p.features", "q.features")}) FILTER (p.point_id <> q.point_id)
            AS mean
    FROM assigned p JOIN assigned q USING (model_id)
    GROUP BY ALL
),
sides AS (
    SELECT model_id, point_id, cluster, min(mean) FILTER (other = cluster) AS a,
        min(mean) FILTER (other <> cluster) AS b
    FROM to_clusters
    GROUP BY ALL
)
SELECT model_id, count(*) AS n_points, count(DISTINCT cluster)::INTEGER AS n_clusters,
    if(n_clusters > 1, avg(if(a IS NULL OR a = b, 0, (b - a) / greatest(a, b))), NULL) AS silhouette
FROM sides
GROUP BY model_id
"""

EXPLAIN_ALERTS = f"""
WITH RECURSIVE {TREE_VISITS},
shares AS (
    SELECT model_id, node_id, avg((outcome <> 'normal.')::INTEGER) AS share
    FROM visits JOIN net_connections USING (connection_id)
    WHERE dataset = 'training'
    GROUP BY model_id, node_id
),
branches AS (
    SELECT model_id, node_id AS parent_id, field, unnest([left_id, right_id]) AS node_id
    FROM tree_nodes
    WHERE left_id IS NOT NULL
),
rates AS (
    SELECT model_id, node_id, NULL::VARCHAR AS field, 0::DOUBLE AS change,
        coalesce(share, 0) AS base_rate, coalesce(share, 0) AS rate
    FROM tree_nodes LEFT JOIN shares USING (model_id, node_id)
    WHERE node_id = 0
    UNION ALL
    SELECT b.model_id, b.node_id, b.field, coalesce(share - rate, 0), base_rate,
        coalesce(share, rate)
    FROM branches b LEFT JOIN shares USING (model_id, node_id)
    JOIN rates ON rates.model_id = b.model_id AND rates.node_id = parent_id
),
alerts AS (
    SELECT model_id, connection_id, rate AS leaf_rate
    FROM leaves JOIN net_connections USING (connection_id) JOIN rates USING (model_id)
    WHERE node_id = leaf_id AND prediction = 1 AND dataset = 'testing'
)
SELECT model_id, connection_id, field, sum(change) AS contribution, base_rate, leaf_rate
FROM alerts JOIN visits USING (model_id, connection_id) JOIN rates USING (model_id, node_id)
WHERE field IS NOT NULL
GROUP BY model_id, connection_id, field, base_rate, leaf_rate
"""
