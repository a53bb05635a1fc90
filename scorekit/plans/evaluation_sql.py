"""DuckDB reference SQL for the queries in :mod:`scorekit.plans.evaluation`."""

from scorekit.plans.common_sql import (
    CONFUSION_COUNTS,
    ELEMENT_TEXTS,
    SUCCESSFUL_SCORE,
    TITLE_LABEL,
)
from scorekit.plans.loading_sql import WRITE_PREDICTIONS

_SCORED_CTES = f"""
current_scores AS ({WRITE_PREDICTIONS}),
labelled AS (SELECT *, {TITLE_LABEL} AS label FROM page_elements),
scored AS (
    SELECT *, row_number() OVER (PARTITION BY model, page_id ORDER BY probability DESC, element_id)
        AS place
    FROM current_scores JOIN labelled USING (element_id)
)
"""
_RATES = """
    tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
"""
_BIN = "least(9, floor(10 * probability))::INTEGER"

ATTACH_TEXT = f"""
WITH {_SCORED_CTES}, {ELEMENT_TEXTS}
SELECT model, element_id, page_id, tag, text, probability
FROM scored JOIN element_texts USING (page_id, tag, offset_x, offset_y)
WHERE prediction = 1
"""

PAIR_LABELS = f"""
WITH {_SCORED_CTES}
SELECT model, element_id, probability, prediction, label, prediction = label AS correct
FROM current_scores LEFT JOIN labelled USING (element_id)
"""

PREDICTION_COUNTS = f"""
WITH {_SCORED_CTES}
SELECT model, count(*) FILTER (prediction = 1) AS n_positive,
    count(*) FILTER (prediction = 0) AS n_negative, count(*) AS n_total
FROM current_scores
GROUP BY model
"""

BEST_TITLE_PER_PAGE = f"""
WITH {_SCORED_CTES}
SELECT model, page_id, element_id, tag, probability,
    lead(probability) OVER (PARTITION BY model, page_id ORDER BY place) AS next_probability,
    count(*) FILTER (prediction = 1) OVER (PARTITION BY model, page_id) AS n_predicted
FROM scored
QUALIFY place = 1
"""

WORST_MISTAKES = f"""
WITH {_SCORED_CTES}
SELECT model, if(label = 1, 'missed_title', 'false_title') AS mistake,
    (row_number() OVER (
        PARTITION BY model, label ORDER BY (2 * label - 1) * probability, element_id))::INTEGER
        AS rank,
    element_id, page_id, tag, kind, probability
FROM scored
WHERE label <> prediction
QUALIFY rank <= 50
"""

SCORE_DRIFT = f"""
WITH scores AS (
    SELECT DISTINCT *, date_trunc('week', scored_at)::DATE AS week, {_BIN} AS bin
    FROM score_log
    WHERE {SUCCESSFUL_SCORE}
),
shares AS (
    SELECT model, week, b, count(*) AS n_scores, avg((probability > 0.5)::DOUBLE) AS positive_share,
        (count(*) FILTER (bin = b) + 1) / (count(*) + 10) AS share
    FROM scores, range(10) bins(b)
    GROUP BY ALL
)
SELECT model, week, n_scores, positive_share, sum((share - base) * ln(share / base)) AS drift
FROM (SELECT *, arg_min(share, week) OVER (PARTITION BY model, b) AS base FROM shares)
GROUP BY ALL
"""

MODEL_METRICS = f"""
WITH {_SCORED_CTES}
SELECT model, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_titles,
    count(*) FILTER (label = prediction) AS n_correct, n_correct / n_rows AS accuracy,
    100 * accuracy AS accuracy_pct,
    ((100000 * n_correct // n_rows + 5) // 10) / 10000 AS accuracy_rounded,
    1 - accuracy AS error_rate, avg(pow(label - prediction, 2)) AS mse
FROM scored
GROUP BY model
"""

SITE_CONFUSION = f"""
WITH {_SCORED_CTES} SELECT model, site_id, {CONFUSION_COUNTS}, {_RATES} FROM scored GROUP BY model, site_id
"""

THRESHOLD_SWEEP = f"""
WITH {_SCORED_CTES}
SELECT model, threshold_pct, {CONFUSION_COUNTS}, {_RATES}
FROM (
    SELECT model, label, t::INTEGER AS threshold_pct, (probability > t / 100)::DOUBLE AS prediction
    FROM scored, range(101) thresholds(t)
)
GROUP BY model, threshold_pct
"""

BEST_THRESHOLDS = f"""
WITH {_SCORED_CTES}
SELECT DISTINCT ON (model) model, probability AS min_probability,
    count(*) FILTER (label = 1) OVER falling AS tp,
    count(*) FILTER (label = 0) OVER falling AS fp,
    count(*) FILTER (label = 1) OVER (PARTITION BY model) - tp AS fn, {_RATES}
FROM scored
WINDOW falling AS (PARTITION BY model ORDER BY probability DESC)
ORDER BY model, f1 DESC, probability DESC
"""

ROC_AND_AVERAGE_PRECISION = f"""
WITH {_SCORED_CTES},
ranked AS (
    SELECT model, label, avg(label) OVER (PARTITION BY model ORDER BY probability DESC) AS share,
        (rank() OVER rising + count(*) OVER rising) / 2 AS middle_rank
    FROM scored
    WINDOW rising AS (PARTITION BY model ORDER BY probability)
)
SELECT model, count(*) FILTER (label = 1) AS n_titles, count(*) FILTER (label = 0) AS n_others,
    (sum(label * middle_rank) - n_titles * (n_titles + 1) / 2) / nullif(n_titles * n_others, 0)
        AS roc_area,
    avg(share) FILTER (label = 1) AS average_precision
FROM ranked
GROUP BY model
"""

SCORE_CALIBRATION = f"""
WITH {_SCORED_CTES}
SELECT model, {_BIN} AS bin, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_titles,
    n_titles / n_rows AS title_share, avg(probability) AS mean_probability,
    avg(pow(label - probability, 2)) AS brier
FROM scored
GROUP BY model, bin
"""

TITLE_RANK_METRICS = f"""
WITH {_SCORED_CTES}
SELECT model, count(*) AS n_pages, avg((best = 1)::DOUBLE) AS top1_share,
    avg((best <= 3)::DOUBLE) AS top3_share, avg(1 / best) AS mean_reciprocal_rank
FROM (SELECT model, page_id, min(place) AS best FROM scored WHERE label = 1 GROUP BY ALL)
GROUP BY model
"""

MODEL_DISAGREEMENT = f"""
WITH {_SCORED_CTES},
verdicts AS (SELECT model, element_id, label = prediction AS ok FROM scored)
SELECT a.model AS model_a, b.model AS model_b, count(*) AS n_shared,
    count(*) FILTER (a.ok AND b.ok) AS both_right,
    count(*) FILTER (a.ok AND NOT b.ok) AS only_a_right,
    count(*) FILTER (b.ok AND NOT a.ok) AS only_b_right,
    count(*) FILTER (NOT a.ok AND NOT b.ok) AS both_wrong,
    avg((a.ok <> b.ok)::DOUBLE) AS disagreement
FROM verdicts a JOIN verdicts b ON a.element_id = b.element_id AND a.model < b.model
GROUP BY ALL
"""
