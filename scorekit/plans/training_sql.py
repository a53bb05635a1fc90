"""DuckDB reference SQL for the exactly reproducible queries in :mod:`scorekit.plans.training`."""

from scorekit.plans.common_sql import (
    POINTS_AND_CENTRES,
    VALID_SPARSE,
    nearest_centre_query,
)

_NAIVE_BAYES_CTES = f"""
usable AS (
    SELECT * FROM sparse_points
    WHERE vector_size = 10000 AND {VALID_SPARSE} AND len([e FOR e IN entries IF e < 0]) = 0
),
terms AS (
    SELECT point_id, dataset, label, unnest(indices) AS position, unnest(entries) AS entry
    FROM usable
),
priors AS (
    SELECT label, ln((count(*) + 1) / sum(count(*) + 1) OVER ()) AS log_prior
    FROM usable
    WHERE dataset = 'training' AND label IN (0, 1)
    GROUP BY label
),
counts AS (
    SELECT label, position, coalesce(sum(entry), 0) AS term_count
    FROM (SELECT label, unnest(range(10000))::INTEGER AS position FROM priors)
    LEFT JOIN (SELECT * FROM terms WHERE dataset = 'training') USING (label, position)
    GROUP BY ALL
),
likelihoods AS (
    SELECT *, ln((term_count + 1) / sum(term_count + 1) OVER (PARTITION BY label)) AS log_likelihood
    FROM counts
)
"""

FIT_NAIVE_BAYES = (
    f"WITH {_NAIVE_BAYES_CTES} SELECT * FROM likelihoods JOIN priors USING (label)"
)

SCORE_NAIVE_BAYES = f"""
WITH {_NAIVE_BAYES_CTES},
evidence AS (
    SELECT point_id,
        sum(entry * log_likelihood) FILTER (likelihoods.label = 0) AS for_0,
        sum(entry * log_likelihood) FILTER (likelihoods.label = 1) AS for_1
    FROM terms JOIN likelihoods USING (position)
    GROUP BY point_id
),
scores AS (
    SELECT point_id, label,
        (SELECT log_prior FROM priors WHERE priors.label = 0) + coalesce(for_0, 0) AS score_0,
        (SELECT log_prior FROM priors WHERE priors.label = 1) + coalesce(for_1, 0) AS score_1
    FROM usable LEFT JOIN evidence USING (point_id)
    WHERE dataset = 'testing'
)
SELECT *, (CASE greatest(score_0, score_1) WHEN score_0 THEN 0 WHEN score_1 THEN 1 END)::DOUBLE
    AS prediction
FROM scores
"""


def _build_centre_update_sql(centres_table: str) -> str:
    mean_exprs = ", ".join(f"avg(features[{i}])" for i in range(1, 7))
    return f"""
    SELECT model_id, cluster, coalesce(mean, centre) AS centre
    FROM {centres_table}
    LEFT JOIN (SELECT model_id, cluster, [{mean_exprs}] AS mean FROM ({nearest_centre_query(centres_table)}) GROUP BY ALL)
        USING (model_id, cluster)
    """


_KMEANS_ITERATION_CTES = ", ".join(
    f"step_{i + 1} AS MATERIALIZED ({_build_centre_update_sql(f'step_{i}')})"
    for i in range(10)
)

REFINE_CENTRES = f"""
WITH {POINTS_AND_CENTRES}, step_0 AS (SELECT * FROM centres), {_KMEANS_ITERATION_CTES}
SELECT model_id, cluster, step_10.centre, count(point_id) AS n_points,
    coalesce(sum(squared), 0) AS sum_squared_distance
FROM step_10 LEFT JOIN ({nearest_centre_query("step_10")}) USING (model_id, cluster)
GROUP BY ALL
"""

SITE_TITLE_RULES = """
WITH rules AS (
    SELECT site_id, tag, offset_x, offset_y, count(DISTINCT page_id) AS n_pages
    FROM page_elements
    WHERE dataset = 'training' AND kind = 'title'
        AND tag IS NOT NULL AND offset_x IS NOT NULL AND offset_y IS NOT NULL
    GROUP BY site_id, tag, offset_x, offset_y
    QUALIFY row_number()
        OVER (PARTITION BY site_id ORDER BY n_pages DESC, offset_y, offset_x, tag) = 1
),
judged AS (
    SELECT site_id, r.tag, r.offset_x, r.offset_y, coalesce(n_pages, 0) AS n_pages,
        CASE WHEN dataset = 'testing' THEN coalesce(kind = 'title', false) END AS is_title,
        coalesce(e.tag = r.tag AND e.offset_x = r.offset_x AND e.offset_y = r.offset_y, false)
            AS predicted
    FROM page_elements e LEFT JOIN rules r USING (site_id)
    WHERE site_id IS NOT NULL
)
SELECT site_id, tag, offset_x, offset_y, n_pages,
    count(*) FILTER (is_title AND predicted) AS tp,
    count(*) FILTER (NOT is_title AND predicted) AS fp,
    count(*) FILTER (is_title AND NOT predicted) AS fn,
    count(*) FILTER (NOT is_title AND NOT predicted) AS tn
FROM judged
GROUP BY site_id, tag, offset_x, offset_y, n_pages
"""
