"""Feature preparation and intrusion detection models for network connection records."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit

from scorekit.functions.labels import label_with_metadata, label_not_equals
from scorekit.functions.vectors import assemble_features, columns_are_finite
from scorekit.models.clusters import assign_clusters
from scorekit.models.kmeans import fit_kmeans
from scorekit.models.tree_fitting import TreeSpec, assemble_feature_vector, fit_tree
from scorekit.models.trees import score_trees
from scorekit.operators.categories import build_category_dictionary, encode_categories
from scorekit.operators.datasets import (
    filter_not_null,
    held_out_rows,
    training_rows,
    with_fold,
)
from scorekit.operators.metrics import classification_metrics
from scorekit.operators.partitioning import repartition_deterministically
from scorekit.operators.predictions import with_prediction
from scorekit.operators.profiling import feature_summary
from scorekit.runtime import checkpoint_dataframe, run_concurrently
from scorekit.sources.schemas import CONNECTION
from scorekit.sources.tables import create_dataframe

FEATURES = tuple(name for name in CONNECTION.names if name != "outcome")
CATEGORICAL_FEATURES = ("protocol", "service", "flag")
NUMERIC_FEATURES = tuple(name for name in FEATURES if name not in CATEGORICAL_FEATURES)

# Outcome of a benign connection. The trailing period is part of the value.
NORMAL_OUTCOME = "normal."

INTRUSION_TREE_SPEC = TreeSpec(
    CATEGORICAL_FEATURES, NUMERIC_FEATURES, max_depth=4, max_bins=100
)
ATTACK_TYPE_TREE_SPEC = replace(INTRUSION_TREE_SPEC, max_depth=5)


def with_label(connections: DataFrame) -> DataFrame:
    """Add ``label``: 0 for normal traffic and 1 for any other outcome, including null."""
    return connections.withColumn(
        "label", label_not_equals(col("outcome"), NORMAL_OUTCOME)
    )


def filter_known_outcomes(connections: DataFrame) -> DataFrame:
    """Keep connections with a non-null outcome."""
    return filter_not_null(connections, ["outcome"])


def filter_complete_rows(connections: DataFrame) -> DataFrame:
    """Keep connections with non-null categorical features and finite numeric features."""
    return filter_not_null(connections, CATEGORICAL_FEATURES).filter(
        columns_are_finite(NUMERIC_FEATURES)
    )


def encode(connections: DataFrame) -> DataFrame:
    """Add ``features``, ``label`` and ``known_label``, fitting category codes on training rows.

    The labels differ only for a null outcome: ``label`` is 1 (attack) and ``known_label`` is null.
    """
    dictionary = build_category_dictionary(
        training_rows(connections), CATEGORICAL_FEATURES
    )
    finite_df = connections.filter(columns_are_finite(NUMERIC_FEATURES))
    encoded_df = encode_categories(
        finite_df, dictionary, CATEGORICAL_FEATURES, "connection_id"
    )
    return with_label(encoded_df).withColumns(
        {
            "known_label": label_not_equals(
                col("outcome"), NORMAL_OUTCOME, missing=None
            ),
            "features": assemble_features(FEATURES),
        }
    )


def classify_attack_types(connections: DataFrame) -> DataFrame:
    """Fit a multiclass tree on ``outcome`` and add ``predicted_outcome`` to complete test rows."""
    valid_df = filter_complete_rows(connections)
    tree = fit_tree(
        filter_known_outcomes(training_rows(valid_df)),
        ATTACK_TYPE_TREE_SPEC,
        label="outcome",
    )
    return tree.score(
        held_out_rows(valid_df), "predicted_outcome", tree.predicted_class()
    )


def score_with_random_forest(
    connections: DataFrame, n_trees: int = 50, max_depth: int = 8, seed: int = 0
) -> DataFrame:
    """Fit a random forest and add ``probability`` and ``prediction`` to the test rows.

    Incomplete rows are dropped, and categorical columns are returned encoded. Both new columns
    are null if the training set is empty.
    """
    valid_df = with_label(filter_complete_rows(connections))
    dictionary = checkpoint_dataframe(
        build_category_dictionary(training_rows(valid_df), CATEGORICAL_FEATURES)
    )
    encoded_df = encode_categories(
        valid_df, dictionary, CATEGORICAL_FEATURES, "connection_id"
    )
    n_rows, attack_rate = training_rows(valid_df).agg(count("*"), avg("label")).first()
    if attack_rate in (None, 0, 1):
        constant_probability = lit(attack_rate).cast("double")
        return with_prediction(
            held_out_rows(encoded_df).withColumn("probability", constant_probability)
        )
    cardinalities = dict(dictionary.groupBy("field").count().collect())
    # Unseen values get the code after the last known one. Spark routes it like any unlisted code.
    arities = [min(cardinalities[field] + 1, n_rows) for field in CATEGORICAL_FEATURES]
    features = assemble_feature_vector(
        [*CATEGORICAL_FEATURES, *NUMERIC_FEATURES], arities
    )
    train_df = repartition_deterministically(
        training_rows(encoded_df).select("connection_id", "label", *FEATURES), n_rows
    )
    estimator = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, maxBins=max(32, *arities), seed=seed
    )
    forest = estimator.fit(train_df.select(features, label_with_metadata("label")))
    scored_df = forest.transform(held_out_rows(encoded_df).select("*", features))
    probability = vector_to_array(col("probability"))[1].alias("probability")
    return with_prediction(scored_df.select(*encoded_df.columns, probability))


def tune_tree_depth(
    connections: DataFrame, depths: Sequence[int] = (2, 4, 6), n_folds: int = 3
) -> DataFrame:
    """Cross-validate the intrusion tree at each depth, preferring the smallest depth on ties.

    Trees grow level by level, so each fold is fit once at the maximum depth and then truncated.
    """
    spark = connections.sparkSession
    valid_df = filter_known_outcomes(filter_complete_rows(connections))
    labelled_df = with_label(with_fold(valid_df, "connection_id", n_folds))
    max_depth_spec = replace(INTRUSION_TREE_SPEC, max_depth=max(depths))

    def score_fold(fold: int) -> DataFrame:
        in_fold = col("fold") == fold
        tree = fit_tree(labelled_df.filter(~in_fold), max_depth_spec)
        return score_trees(
            labelled_df.filter(in_fold), {d: tree.cut_off(d) for d in depths}
        )

    predictions = run_concurrently(
        spark, [partial(score_fold, fold) for fold in range(n_folds)]
    )
    results = {depth: (0, 0, None) for depth in sorted(depths)}
    for row in classification_metrics(
        reduce(DataFrame.union, predictions), ["model_id"]
    ).collect():
        results[row.model_id] = (row.n_rows, row.n_correct, row.accuracy)
    best_depth = max(results, key=lambda depth: results[depth][1])
    return create_dataframe(
        spark,
        [(depth, *result, depth == best_depth) for depth, result in results.items()],
        "max_depth int, n_rows bigint, n_correct bigint, accuracy double, best boolean",
    )


def compute_anomaly_scores(
    connections: DataFrame, n_clusters: int = 8, n_starts: int = 3
) -> DataFrame:
    """Cluster normal training traffic and add ``cluster`` and ``distance`` to the test rows.

    Distances use features standardised against that baseline, excluding those with zero variance.
    Both columns are null if the baseline is empty.
    """
    valid_df = filter_complete_rows(connections)
    is_normal = col("outcome") == NORMAL_OUTCOME
    summary = feature_summary(
        training_rows(valid_df).filter(is_normal), NUMERIC_FEATURES
    )
    nonconstant_stats = sorted(
        summary.filter("min_value < max_value AND stddev > 0").collect()
    )
    z_score_exprs = [
        f"({row.field} - {row.mean!r}D) / {row.stddev!r}D" for row in nonconstant_stats
    ]
    points = valid_df.withColumn(
        "features", expr(f"array({', '.join(z_score_exprs) or '0D'})")
    )
    baseline = training_rows(points).filter(is_normal)
    models = fit_kmeans(baseline, [n_clusters], starts=n_starts, spread_starts=True)
    if not models:
        return held_out_rows(valid_df).selectExpr(
            "*", "int(NULL) AS cluster", "double(NULL) AS distance"
        )
    return assign_clusters(held_out_rows(points), models).drop(
        "model_id", "centre", "features"
    )
