"""Queries that fit, explain, compare and tune models on the typed tables."""

from pyspark.sql import DataFrame, SparkSession

from scorekit.domains import connections, elements, points, readings, title_models
from scorekit.models import bayes, kmeans, trees
from scorekit.models.clusters import ClusterModel, describe_clusters
from scorekit.models.storage import apply_saved_models, saved_cluster_models
from scorekit.models.text import fit_text_classifier
from scorekit.models.tree_fitting import TreeSpec, fit_tree
from scorekit.operators.datasets import filter_not_null, held_out_rows, training_rows
from scorekit.operators.metrics import CONFUSION_CELLS
from scorekit.operators.partitioning import repartition_small_input
from scorekit.sources.schemas import LABELED_POINT_SIZE, POINT_SIZE, TERM_VECTOR_SIZE
from scorekit.sources.tables import read_table

CLUSTER_COUNTS = range(2, 9)

_TITLE_COUNTS = ("n_rows", "n_titles", *CONFUSION_CELLS)


def classify_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the hashed-token classifier to the labelled documents and score all documents."""
    documents_df = repartition_small_input(
        filter_not_null(read_table(spark, data_dir, "documents"), ["text"])
    )
    raw_labels_df = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "double(quality) AS label"
    )
    labels_df = points.filter_binary_labels(raw_labels_df)
    model = fit_text_classifier(documents_df.join(labels_df, "doc_id"), "text")
    scored_df = model.score(documents_df).join(labels_df, "doc_id", "left")
    return scored_df.select("doc_id", "label", "probability", "prediction")


def explain_title_token_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the title model and return each training token's counts and learned weight."""
    return title_models.fit_token_weights(
        training_rows(read_table(spark, data_dir, "page_elements"))
    )


def fit_sparse_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression to high-dimensional sparse training points and return its weights."""
    train_df = training_rows(read_table(spark, data_dir, "sparse_points"))
    return points.fit_sparse_logistic_weights(train_df, TERM_VECTOR_SIZE)


def _read_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return points.term_counts(
        read_table(spark, data_dir, "sparse_points"), TERM_VECTOR_SIZE
    )


def _fit_term_model(spark: SparkSession, data_dir: str) -> bayes.BayesModel:
    train_df = points.filter_binary_labels(
        training_rows(_read_term_counts(spark, data_dir))
    )
    return bayes.fit_naive_bayes(train_df, TERM_VECTOR_SIZE)


def fit_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit multinomial naive Bayes to sparse term counts and return its priors and likelihoods."""
    return _fit_term_model(spark, data_dir).describe(spark)


def score_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit naive Bayes to the training term counts and score the test set."""
    scored_df = _fit_term_model(spark, data_dir).score(
        held_out_rows(_read_term_counts(spark, data_dir))
    )
    return scored_df.select("point_id", "label", "score_0", "score_1", "prediction")


def _build_tree_node_table(
    labelled: DataFrame, spec: TreeSpec, positives: str
) -> DataFrame:
    return trees.describe_tree(fit_tree(labelled, spec), labelled).selectExpr(
        "node_id",
        "depth",
        "field",
        "threshold",
        "categories",
        "left_id",
        "right_id",
        "n_rows",
        f"n_positive AS {positives}",
        "leaf_class AS prediction",
    )


def describe_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the intrusion tree and return its splits, class counts and leaves as a table."""
    train_df = training_rows(read_table(spark, data_dir, "net_connections"))
    labelled_df = connections.with_label(connections.filter_complete_rows(train_df))
    return _build_tree_node_table(
        labelled_df, connections.INTRUSION_TREE_SPEC, "n_attacks"
    )


def describe_title_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the depth-5 title tree and return its splits, class counts and leaves as a table."""
    train_df = training_rows(read_table(spark, data_dir, "page_elements"))
    labelled_df = elements.with_label(filter_not_null(train_df, elements.FEATURES))
    return _build_tree_node_table(labelled_df, title_models.FULL_TREE_SPEC, "n_titles")


def classify_attack_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test connection's attack type with a multiclass decision tree."""
    scored_df = connections.classify_attack_types(
        read_table(spark, data_dir, "net_connections")
    )
    return scored_df.select("connection_id", "outcome", "predicted_outcome")


def intrusion_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test connection's attack probability with a random forest, to rank alerts."""
    scored_df = connections.score_with_random_forest(
        read_table(spark, data_dir, "net_connections")
    )
    return scored_df.select("connection_id", "outcome", "probability", "prediction")


def fit_overheating_models_per_building(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Fit one overheating model per building and score that building's HVAC systems."""
    deduplicated_df = readings.deduplicate_readings(
        read_table(spark, data_dir, "hvac_readings")
    )
    return readings.score_with_building_models(deduplicated_df)


def cross_validate_overheating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the overheating model to estimate performance on unseen buildings."""
    deduplicated_df = readings.deduplicate_readings(
        read_table(spark, data_dir, "hvac_readings")
    )
    return readings.cross_validate_by_building(deduplicated_df)


def refine_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on the current points, warm-started from each saved model's centres."""
    valid_df = points.filter_valid_dense(
        read_table(spark, data_dir, "plain_points"), POINT_SIZE
    )

    def refine_models(models: dict[int, ClusterModel]) -> DataFrame:
        return describe_clusters(spark, kmeans.refine_centres(valid_df, models)).drop(
            "sum_distance"
        )

    return apply_saved_models(
        read_table(spark, data_dir, "saved_models"), saved_cluster_models, refine_models
    )


def connection_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the test connections by their distance to clusters of normal traffic."""
    scored_df = connections.compute_anomaly_scores(
        read_table(spark, data_dir, "net_connections")
    )
    return scored_df.select("connection_id", "outcome", "cluster", "distance")


def compare_title_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all four title models using the same training and evaluation data."""
    metrics_df = title_models.compare_models(
        read_table(spark, data_dir, "page_elements")
    )
    return metrics_df.select("model", *_TITLE_COUNTS, "f1")


def site_title_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's most common title position and evaluate that baseline on its test pages."""
    return title_models.evaluate_site_rules(
        read_table(spark, data_dir, "page_elements")
    )


def title_site_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the title model by site to estimate performance on unseen sites."""
    train_df = training_rows(read_table(spark, data_dir, "page_elements"))
    return title_models.cross_validate_by_site(train_df).select(
        "fold", "n_sites", *_TITLE_COUNTS
    )


def title_weekly_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the title model on each week's pages after refitting on all earlier pages."""
    weekly_metrics_df = title_models.backtest_by_week(
        read_table(spark, data_dir, "page_elements")
    )
    return weekly_metrics_df.select("week", "n_fit_rows", *_TITLE_COUNTS)


def tune_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the intrusion tree's depth with three-fold cross-validation."""
    train_df = training_rows(read_table(spark, data_dir, "net_connections"))
    return connections.tune_tree_depth(train_df)


def tune_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression and a linear SVM at three regularization strengths."""
    labelled_df = read_table(spark, data_dir, "labeled_points")
    return points.tune_linear_models(labelled_df, LABELED_POINT_SIZE)


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means for k from 2 to 8 and return the cost of each model."""
    valid_df = points.filter_valid_dense(
        read_table(spark, data_dir, "plain_points"), POINT_SIZE
    )
    return points.compute_kmeans_costs(valid_df, CLUSTER_COUNTS)
