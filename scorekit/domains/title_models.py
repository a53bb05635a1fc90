"""Training and validation of the four models that classify page elements as titles."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    col,
    count_distinct,
    desc,
    explode,
    lit,
    struct,
    when,
)

from scorekit.domains.elements import (
    CATEGORICAL,
    CONTINUOUS_FEATURES,
    FEATURES,
    POSITION_COLUMNS,
    TOKEN_FIELDS,
    with_label,
)
from scorekit.functions.times import week_start
from scorekit.models.bayes import BayesModel, fit_naive_bayes
from scorekit.models.text import (
    MAX_ITERATIONS,
    PENALTY,
    FieldClassifier,
    count_examples,
    fit_field_classifier,
)
from scorekit.models.tree_fitting import TreeSpec, fit_tree
from scorekit.models.validation import cross_validate, walk_forward_validate
from scorekit.operators.datasets import (
    TESTING,
    filter_not_null,
    held_out_rows,
    training_rows,
    with_fold,
)
from scorekit.operators.hashing import (
    FIELD_BUCKETS,
    field_buckets,
    with_integer_buckets,
)
from scorekit.operators.joins import lookup, measure_table_bytes
from scorekit.operators.metrics import confusion_counts, with_confusion_rates
from scorekit.operators.ordering import top_n_per_group
from scorekit.operators.partitioning import repartition_small_input
from scorekit.runtime import checkpoint_dataframe, run_concurrently
from scorekit.sources.tables import create_dataframe

FULL_TREE_SPEC = TreeSpec(CATEGORICAL, CONTINUOUS_FEATURES, max_depth=5, max_bins=1000)
GEOMETRY_TREE_SPEC = TreeSpec(["tag_code"], FEATURES[1:], max_depth=4, max_bins=100)


def _count_token_examples(
    elements: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    return count_examples(
        with_label(filter_not_null(elements, TOKEN_FIELDS)),
        [*group_columns, *TOKEN_FIELDS],
    )


def _build_hashed_examples(elements: DataFrame, split_column: str) -> DataFrame:
    return with_integer_buckets(
        _count_token_examples(elements, [split_column]), TOKEN_FIELDS
    )


def fit_token_model(
    elements: DataFrame, penalty: float = PENALTY, max_iterations: int = MAX_ITERATIONS
) -> FieldClassifier:
    """Fit logistic regression on tag code and offset tokens, skipping rows where any is null."""
    return fit_field_classifier(
        _count_token_examples(elements), TOKEN_FIELDS, penalty, max_iterations
    )


def with_hashed_features(elements: DataFrame) -> DataFrame:
    """Hash the nine features into bucket ``indices``, each with a count of 1 in ``entries``."""
    ones = array_repeat(lit(1.0), len(FEATURES))
    return elements.withColumns({"indices": field_buckets(FEATURES), "entries": ones})


def fit_field_bayes(labelled: DataFrame) -> BayesModel:
    """Fit naive Bayes on hashed features. Apply :func:`with_hashed_features` before scoring."""
    return fit_naive_bayes(with_hashed_features(labelled), FIELD_BUCKETS)


def fit_token_weights(elements: DataFrame) -> DataFrame:
    """Fit the token model and return each token's row count, title count and weight."""
    examples = _count_token_examples(elements)
    token_counts = (
        examples.withColumn("token", explode(array_distinct(array(*TOKEN_FIELDS))))
        .groupBy("token")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.sum(col("copies") * col("label").cast("int")).alias("n_titles"),
        )
    )
    token_weights = fit_field_classifier(examples, TOKEN_FIELDS).explain(
        token_counts, "token"
    )
    return token_weights.withColumn("token", col("token").cast("string"))


def compare_models(elements: DataFrame) -> DataFrame:
    """Fit all four models on complete training rows and evaluate them in one test set scan."""
    labelled_df = with_label(filter_not_null(elements, FEATURES))
    train_df = training_rows(labelled_df)
    token_model, tree, geometry_tree, bayes_model = run_concurrently(
        elements.sparkSession,
        [
            partial(fit_token_model, train_df),
            partial(fit_tree, train_df, FULL_TREE_SPEC),
            partial(fit_tree, train_df, GEOMETRY_TREE_SPEC),
            partial(fit_field_bayes, train_df),
        ],
    )
    scored_df = token_model.score(repartition_small_input(held_out_rows(labelled_df)))
    scored_df = bayes_model.score(
        with_hashed_features(scored_df.withColumnRenamed("prediction", "logistic"))
    )
    predictions = scored_df.select(
        "label",
        "logistic",
        tree.prediction().alias("tree"),
        geometry_tree.prediction().alias("geometry_tree"),
        col("prediction").alias("naive_bayes"),
    )
    # A null-label row is not counted, but keeps every model in the output if the test set is empty.
    placeholder_df = create_dataframe(elements.sparkSession, [[None]], "label double")
    predictions = predictions.unionByName(placeholder_df, allowMissingColumns=True)
    predictions = predictions.unpivot("label", None, "model", "prediction")
    return with_confusion_rates(_with_totals(confusion_counts(predictions, ["model"])))


def cross_validate_by_site(elements: DataFrame, n_folds: int = 5) -> DataFrame:
    """Cross-validate the token model with folds grouped by site."""
    elements_with_fold = with_fold(
        filter_not_null(elements, TOKEN_FIELDS), "site_id", n_folds
    )
    scored_df = cross_validate(
        _build_hashed_examples(elements_with_fold, "fold"), "fold"
    )
    site_counts = elements_with_fold.groupBy("fold").agg(
        count_distinct("site_id").alias("n_sites")
    )
    return _with_totals(confusion_counts(scored_df, ["fold"], "copies")).join(
        site_counts, "fold"
    )


def backtest_by_week(elements: DataFrame) -> DataFrame:
    """Backtest the token model on each week after the first, training on all earlier weeks."""
    elements_with_week = filter_not_null(elements, ["captured_at"]).withColumn(
        "week", week_start(col("captured_at"))
    )
    scored_df = walk_forward_validate(
        _build_hashed_examples(elements_with_week, "week"), "week"
    )
    return _with_totals(confusion_counts(scored_df, ["week", "n_fit_rows"], "copies"))


def evaluate_site_rules(elements: DataFrame) -> DataFrame:
    """Evaluate a per-site rule that predicts the title position seen on the most training pages.

    Metrics use the test rows. Ties are broken by topmost position, then leftmost, then tag.
    """
    labelled_df = with_label(filter_not_null(elements, ["site_id"]))
    titles = filter_not_null(
        training_rows(labelled_df).filter("label = 1"), POSITION_COLUMNS
    )
    position_counts = titles.groupBy("site_id", *POSITION_COLUMNS).agg(
        count_distinct("page_id").alias("n_pages")
    )
    top_positions = top_n_per_group(
        position_counts,
        ["site_id"],
        [desc("n_pages"), "offset_y", "offset_x", "tag"],
        1,
    )
    rules = checkpoint_dataframe(top_positions.drop("rank"))
    rule_lookup = rules.select(
        "site_id", struct(*POSITION_COLUMNS).alias("rule"), "n_pages"
    )
    scored_df = lookup(
        labelled_df, rule_lookup, ["site_id"], measure_table_bytes(rules), "element_id"
    ).withColumns(
        {
            "label": when(col("dataset") == TESTING, col("label")),
            "prediction": struct(*POSITION_COLUMNS).eqNullSafe(col("rule")).cast("int"),
        }
    )
    counts = confusion_counts(scored_df, ["site_id", "rule", "n_pages"]).fillna(
        {"n_pages": 0}
    )
    return counts.select("site_id", "rule.*", *counts.columns[2:])


def _with_totals(counts: DataFrame) -> DataFrame:
    return counts.selectExpr("*", "tp + fp + fn + tn AS n_rows", "tp + fn AS n_titles")
