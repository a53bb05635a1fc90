"""Column expressions for the losses, ratios and bins used in model evaluation metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    exp,
    floor,
    greatest,
    least,
    lit,
    log1p,
    nullif,
    try_divide,
)


def sigmoid(margin: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-margin))


def log_loss(label: Column, margin: Column) -> Column:
    """Compute log loss (base e) for a 0/1 label; numerically stable for large margins."""
    signed_margin = (2 * label - 1) * margin
    return greatest(-signed_margin, lit(0.0)) + log1p(exp(-F.abs(signed_margin)))


def hinge_loss(label: Column, margin: Column) -> Column:
    """Compute hinge loss for a 0/1 label."""
    return greatest(1 - (2 * label - 1) * margin, lit(0.0))


def gini(n_positive: Column, n_rows: Column) -> Column:
    """Compute binary Gini impurity, or null if ``n_rows`` is 0."""
    positive_rate = try_divide(n_positive, n_rows)
    return 2 * positive_rate * (1 - positive_rate)


def probability_bin(probability: Column, bins: int) -> Column:
    """Return the zero-based equal-width bin index of a probability; 1.0 falls in the last bin."""
    return least(floor(bins * probability), lit(bins - 1)).cast("int")


def rounded_ratio(count: Column, total: Column, digits: int = 4) -> Column:
    """Return ``count / total`` rounded half up to ``digits`` decimals, or null if ``total`` is 0.

    Uses integer arithmetic because a double cannot exactly represent a tie such as 0.00015.
    """
    scale = 10**digits
    scaled_ratio = call_function(
        "div", 2 * scale * count + total, nullif(2 * total, lit(0))
    )
    return scaled_ratio / scale
