"""Per-group logistic regression for a large number of small models.

The input is pre-aggregated to one row per group and token combination, with ``n_rows`` and
``n_positive``. A group's size therefore depends on its distinct tokens, not on its raw row count.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scorekit.models.kernels import token_logistic_probabilities

PENALTY = 0.01


def fit_and_score_groups(
    counts: DataFrame,
    group_col: str,
    token_cols: Sequence[str],
    penalty: float = PENALTY,
) -> DataFrame:
    """Fit a separate model for each group and add each row's predicted ``probability``.

    Features are token counts across ``token_cols``, regardless of source column. Weights are
    L2-regularised and unscaled. All groups are fitted in a single stage by the same sparse solver.
    """

    def fit_and_score_group(rows: pa.Table) -> pa.Table:
        tokens = np.column_stack(
            [rows[token_col].to_numpy() for token_col in token_cols]
        )
        n_rows = rows["n_rows"].to_numpy()
        n_positive = rows["n_positive"].to_numpy()
        probability = token_logistic_probabilities(tokens, n_rows, n_positive, penalty)
        return rows.append_column("probability", pa.array(probability))

    schema = f"{counts.schema.toDDL()}, probability double"
    return counts.groupBy(group_col).applyInArrow(fit_and_score_group, schema)
