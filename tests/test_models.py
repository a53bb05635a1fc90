"""Tests for fitting, saving and loading models on small tables, especially degenerate ones."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from scorekit.functions.fields import feature_text
from scorekit.functions.vectors import sparse_ml_vector
from scorekit.models import storage, tree_fitting
from scorekit.models.bayes import BayesModel, fit_naive_bayes
from scorekit.models.clusters import ClusterModel, evaluate_clusters
from scorekit.models.kmeans import fit_kmeans
from scorekit.models.linear import LinearModel, fit_linear_models
from scorekit.models.optimality import (
    OptimizerState,
    make_mean_aggregator,
    run_optimizers,
)
from scorekit.models.per_group import fit_and_score_groups
from scorekit.models.text import (
    FieldClassifier,
    count_examples,
    fit_field_classifier,
    fit_text_classifier,
)
from scorekit.models.tree_fitting import TreeSpec, fit_tree
from scorekit.models.trees import Node, TreeModel, describe_tree
from scorekit.operators.hashing import hash_tokens, with_token_vector
from scorekit.plans import scoring, scoring_sql
from scorekit.runtime import SizeLimitError
from scorekit.sources.tables import create_dataframe, read_table
from tests.optimum import compute_min_objective, fit_logistic_weights, objective
from tests.support import assert_same_rows, run_duckdb_query, collect_sorted_tuples

SPEC = TreeSpec(["colour"], ["size"], max_depth=4, max_bins=64)
SHAPES_SCHEMA = "colour string, size double, label double"


@pytest.fixture(scope="module")
def shapes(spark) -> DataFrame:
    """Return noisy training data in which many colours never occur with label 1."""
    rng = np.random.default_rng(3)
    colours = rng.integers(30, size=3000)
    sizes = rng.integers(20, size=3000)
    labels = (colours < 12) & (rng.random(3000) < (colours + sizes) / 30)
    rows = zip([f"c{c}" for c in colours], sizes * 1.0, labels * 1.0, strict=True)
    return create_dataframe(spark, rows, SHAPES_SCHEMA)


def predictions(rows: DataFrame, tree: TreeModel) -> list[tuple]:
    return collect_sorted_tuples(rows.select("colour", "size", tree.prediction()))


def test_pooling_negative_only_categories_preserves_tree_predictions(shapes):
    stages = [
        StringIndexer(
            inputCol="colour", outputCol="code", stringOrderType="alphabetAsc"
        ),
        VectorAssembler(inputCols=["code", "size"], outputCol="features"),
        DecisionTreeClassifier(maxDepth=SPEC.max_depth, maxBins=SPEC.max_bins),
    ]
    expected_df = Pipeline(stages=stages).fit(shapes).transform(shapes)
    tree = fit_tree(shapes, SPEC)
    assert len(tree.dictionaries["colour"]) == 12
    assert predictions(shapes, tree) == collect_sorted_tuples(
        expected_df, "colour", "size", "prediction"
    )


def test_truncated_tree_matches_shallower_tree(shapes):
    shallow_tree = fit_tree(shapes, replace(SPEC, max_depth=2))
    assert predictions(shapes, fit_tree(shapes, SPEC).cut_off(2)) == predictions(
        shapes, shallow_tree
    )


def test_tree_is_independent_of_partitioning_and_size_estimate(spark):
    df = spark.range(40_000).selectExpr(
        "id",
        "hash(id) / 1e9 AS size",
        "double(sin(3 * size) > hash(-id) / 4e9) AS label",
    )
    spec = TreeSpec([], ["size"], max_depth=3, max_bins=32)
    # The join inflates Spark's size estimate for the same rows.
    overestimated_df = df.join(spark.range(10**6), "id")
    assert (
        fit_tree(df, spec)
        == fit_tree(df.repartition(3), spec)
        == fit_tree(overestimated_df, spec)
    )


def test_list_and_table_dictionaries_produce_same_tree(shapes, monkeypatch):
    shapes = shapes.union(
        shapes.filter("label = 1").withColumn("colour", expr("'only' || size"))
    )
    list_tree = fit_tree(shapes, SPEC)
    monkeypatch.setattr(tree_fitting, "MAX_LISTED_VALUES", 5)
    table_tree = fit_tree(shapes, SPEC)
    assert table_tree.nodes == [
        replace(node, categories=None) for node in list_tree.nodes
    ]
    counts = [
        collect_sorted_tuples(describe_tree(tree, shapes).drop("categories"))
        for tree in (list_tree, table_tree)
    ]
    assert counts[0] == counts[1]


def test_high_cardinality_dictionary_is_fitted_saved_and_applied_as_table(
    spark, tmp_path
):
    df = spark.range(315_000).selectExpr(
        "'c' || id AS colour", "0D AS size", "double(id % 3 > 0) AS label"
    )
    storage.save_model(
        spark, fit_tree(df, replace(SPEC, max_depth=1)), str(tmp_path / "tree")
    )
    tree = storage.load_model(spark, str(tmp_path / "tree"))
    assert tree.dictionaries == {} and tree.nodes[0].categories is None
    assert tree.category_table.count() == 210_000
    unseen_df = create_dataframe(spark, [(None, 0, 0), ("new", 0, 0)], SHAPES_SCHEMA)
    assert (
        tree.score(df.union(unseen_df)).filter("prediction = label").count() == 315_002
    )


def test_tree_handles_unseen_categories_and_more_categories_than_bins(spark):
    rows = [(f"c{i:03}", 0.0, float(i % 2)) for i in range(200)]
    tree = fit_tree(create_dataframe(spark, rows, SHAPES_SCHEMA), SPEC)
    rows_with_unseen = [(None, 0.0, 0.0), *rows, ("new", 0.0, 0.0)]
    assert (
        predictions(create_dataframe(spark, rows_with_unseen, SHAPES_SCHEMA), tree)
        == rows_with_unseen
    )


@pytest.mark.parametrize("labels", [[], [0], [1, 1], [0, 1]])
def test_tree_fits_empty_tiny_and_single_class_inputs(spark, labels):
    rows = [(f"c{i}", 0.0, label) for i, label in enumerate(labels)]
    df = create_dataframe(spark, rows, SHAPES_SCHEMA)
    assert predictions(df, fit_tree(df, SPEC)) == rows


def test_tree_learns_string_labels_from_one_row_per_class(spark):
    rows = [("red", 0.0, "b"), ("green", 0.0, ""), ("blue", 0.0, "a")]
    df = create_dataframe(spark, rows, "colour string, size double, name string")
    tree = fit_tree(df, SPEC, label="name")
    assert collect_sorted_tuples(
        df.select("colour", "size", tree.predicted_class())
    ) == sorted(rows)


def test_tree_rejects_cyclic_nodes():
    nodes = [Node(0, "size", 1.0, left_id=1, right_id=0), Node(1, leaf_class=0.0)]
    with pytest.raises(ValueError, match="Not a tree"):
        TreeModel(nodes).leaf()


@pytest.mark.parametrize("case", ["constant_feature", "one_class", "one_row"])
def test_linear_models_converge_on_degenerate_data(spark, case):
    x = np.random.default_rng(0).normal(1, size=(1 if case == "one_row" else 60, 2))
    y = (x[:, 0] > 1.5) * float(case == "constant_feature")
    if case == "constant_feature":
        x[:, 1] = 1
    df = create_dataframe(
        spark, zip(y, x.tolist()), "label double, features array<double>"
    )
    for model in fit_linear_models(
        df.coalesce(1), 2, [("logistic", 0.01), ("svm", 0.01)]
    ):
        actual_objective = objective(model.kind, x, y, np.array(model.weights), 0.01)
        assert actual_objective <= 1.01 * compute_min_objective(model.kind, x, y, 0.01)


def test_linear_models_converge_with_outliers(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 3))
    y = (x @ [2, -1, 1] > rng.normal(size=300)) * 1.0
    x[:2], y[:2] = [[1e9, 0, 0], [0, 1e6, 0]], [1, 0]
    df = create_dataframe(
        spark, zip(y, x.tolist()), "label double, features array<double>"
    )
    for model in fit_linear_models(df, 3, [("logistic", 0.01), ("svm", 0.01)]):
        # Both outliers are on the correct side of the boundary, so they add no loss at the optimum.
        min_without_outliers = compute_min_objective(model.kind, x[2:], y[2:], 0.01)
        assert (
            objective(model.kind, x, y, np.array(model.weights), 0.01)
            <= 1.01 * min_without_outliers
        )


@pytest.mark.parametrize("width", [128, 129, 400])
def test_svm_converges_across_feature_counts(spark, width):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1000, 128))
    weights = rng.normal(size=128)
    y = (x @ (weights - weights.mean()) > 12 * rng.normal(size=len(x))) * 1.0
    # The offset and outlier below add no loss: the optimal weights cancel along the offset,
    # and the outlier is on the correct side of the boundary.
    min_objective = compute_min_objective(
        "svm", x - x.mean(axis=1, keepdims=True), y, 0.01
    )
    x = np.pad(x + 10, ((0, 0), (0, width - 128)))
    x[0, weights.argmax()], y[0] = 1e6, 1
    df = create_dataframe(
        spark, zip(y, x.tolist()), "label double, features array<double>"
    )
    (model,) = fit_linear_models(df, width, [("svm", 0.01)])
    assert objective("svm", x, y, np.array(model.weights), 0.01) <= 1.03 * min_objective


def test_sparse_fit_converges_with_extreme_values(spark):
    rng = np.random.default_rng(4)
    x, weights = rng.poisson(0.1, size=(800, 300)) * 1.0, rng.normal(size=300)
    y = (x @ weights > 3 * rng.normal(size=len(x))) * 1.0
    # Five outlier rows contradict the strongest features, forcing their weights to be at most 0.
    suppressed_indices = np.argsort(weights)[-5:]
    min_objective = compute_min_objective(
        "logistic", np.delete(x, suppressed_indices, axis=1), y, 0.01
    )
    x, y = np.vstack([x, 1e9 * np.eye(300)[suppressed_indices]]), np.append(
        y, np.zeros(5)
    )
    rows = [
        (label, 30 * np.flatnonzero(row), row[row != 0]) for label, row in zip(y, x)
    ]
    df = create_dataframe(
        spark, rows, "label double, indices array<int>, entries array<double>"
    )
    features = sparse_ml_vector(10_000, col("indices"), col("entries"))
    (model,) = fit_linear_models(
        df.withColumn("features", features), 10_000, [("logistic", 0.01)]
    )
    assert (
        objective("logistic", x, y, np.array(model.weights)[:9000:30], 0.01)
        <= 1.01 * min_objective
    )


def test_optimizers_reach_certified_optimum_from_poor_initial_weights(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(2, size=(200, 3))
    y = (x @ [1, -1, 0] > rng.normal(size=200)) * 1.0
    df = create_dataframe(
        spark, zip(y, x.tolist()), "label double, features array<double>"
    )
    states = {
        kind: OptimizerState(np.full(3, 5.0), 0.1, kind == "svm")
        for kind in ("logistic", "svm")
    }
    vectors_df = df.coalesce(2).withColumn("features", array_to_vector("features"))
    run_optimizers(
        make_mean_aggregator(vectors_df, 200), list(states.values()), max_steps=60
    )
    for kind, state in states.items():
        min_objective = compute_min_objective(kind, x, y, 0.1)
        assert state.is_done and state.lower_bound <= 1.001 * min_objective
        assert objective(kind, x, y, state.best, 0.1) <= 1.006 * min_objective


def test_count_weighted_examples_produce_same_model_as_duplicate_rows(spark):
    rows = (
        [("0 0", 0)] * 400 + [("1 0", 1)] * 7 + [("1 2", 1), ("1 2", 0), ("2 2", 0)] * 3
    )
    df = create_dataframe(spark, rows, "text string, label double").coalesce(1)
    unweighted_model = fit_text_classifier(df, "text", max_iterations=50)
    examples_df = count_examples(df, ["text"])
    weighted_model = fit_text_classifier(examples_df, "text", max_iterations=50)
    actual, expected = (
        collect_sorted_tuples(model.score(examples_df))
        for model in (weighted_model, unweighted_model)
    )
    assert actual == [pytest.approx(row, abs=1e-4) for row in expected]


@pytest.mark.parametrize(("labels", "probability"), [([], 0), ([0, 0], 0), ([1], 1)])
def test_text_classifier_is_constant_with_fewer_than_two_classes(
    spark, tmp_path, labels, probability
):
    df = create_dataframe(
        spark, [("a", label) for label in labels], "text string, label double"
    )
    model = fit_text_classifier(count_examples(df, ["text"]), "text")
    storage.save_model(spark, model, str(tmp_path / "model"))
    loaded_model = storage.load_model(spark, str(tmp_path / "model"))
    scored_df = loaded_model.score(create_dataframe(spark, [("a b",)], "text string"))
    assert collect_sorted_tuples(scored_df) == [("a b", probability, probability)]


def test_text_classifier_uses_only_non_empty_hash_buckets(spark):
    df = create_dataframe(
        spark, [("a b", 0), ("b c c", 1), (" ", 0)], "text string, label double"
    )
    assert fit_text_classifier(df, "text").regression.stages[-1].numFeatures == 4


def test_field_classifier_matches_text_classifier(spark):
    df = spark.range(400, numPartitions=1).selectExpr(
        "int(id % 7 - 2) AS a",
        "id % 5 * 3 AS b",
        "double(hash(id) % 9 > a - b) AS label",
    )
    unseen_df = create_dataframe(
        spark, [(None, 3, 0), (3, None, 0), (99, 2**40, 0)], df.schema
    )
    train_df, test_df = (
        source_df.withColumn("text", feature_text("a", "b"))
        for source_df in (df, df.union(unseen_df))
    )
    text_scores = collect_sorted_tuples(
        fit_text_classifier(train_df, "text").score(test_df)
    )
    field_scores = collect_sorted_tuples(
        fit_field_classifier(df, ["a", "b"]).score(test_df)
    )
    assert field_scores == [pytest.approx(row) for row in text_scores]


def test_naive_bayes_matches_spark_ml(shapes):
    texts_df = shapes.selectExpr("concat_ws(' ', colour, size) AS text", "label")
    vectors_df = with_token_vector(texts_df, "text", buckets=40)
    arrays_df = hash_tokens(texts_df, "text", buckets=40).toDF(
        "text", "label", "indices", "entries"
    )
    model = fit_naive_bayes(arrays_df, 40)
    expected = NaiveBayes().fit(vectors_df)
    assert [model.log_prior(label) for label in (0, 1)] == pytest.approx(
        expected.pi.toArray()
    )
    assert model.log_likelihoods(1) == pytest.approx(expected.theta.toArray()[1])
    columns = "text", "prediction"
    assert collect_sorted_tuples(
        model.score(arrays_df), *columns
    ) == collect_sorted_tuples(expected.transform(vectors_df), *columns)


def test_naive_bayes_handles_ties_single_class_and_empty_input(spark):
    schema = "label double, indices array<int>, entries array<double>"
    for labels, prediction in [([0, 1], 0), ([1], 1), ([], None)]:
        model = fit_naive_bayes(
            create_dataframe(spark, [(y, [0], [2]) for y in labels], schema), 3
        )
        scored_df = model.score(create_dataframe(spark, [(None, [1], [1])], schema))
        assert scored_df.first().prediction == prediction
    with pytest.raises(PySparkException, match="non-negative"):
        fit_naive_bayes(create_dataframe(spark, [(0, [0], [-1])], schema), 3)


def test_cluster_cost_includes_euclidean_and_squared_distances(spark):
    points_df = create_dataframe(
        spark, [([3, 0],), ([0, 4],)], "features array<double>"
    )
    (stats,) = evaluate_clusters(
        points_df, {0: ClusterModel([[0, 0], [6, 0]])}
    ).values()
    sums = stats.n_points, stats.sum_distance, stats.sum_squared_distance
    assert np.array(sums).tolist() == [[2, 0], [7, 0], [25, 0]]


@pytest.mark.parametrize("spread_starts", [False, True])
def test_kmeans_finds_distinct_points_among_duplicates(spark, spread_starts):
    points_df = spark.range(30_000).selectExpr("array(double(id % 3)) AS features")
    models = fit_kmeans(points_df, [3, 5], starts=2, spread_starts=spread_starts)
    assert models == dict.fromkeys([3, 5], ClusterModel([[0], [1], [2]]))


def test_kmeans_does_not_depend_on_partitioning(spark):
    points_df = spark.range(5000).selectExpr(
        "array(double(id % 97), double(id % 89)) AS features"
    )
    single_partition, multi_partition = (
        fit_kmeans(points_df.repartition(n), [4], max_iterations=2) for n in (1, 7)
    )
    assert single_partition == multi_partition


def test_per_group_models_converge_independently(spark):
    rows = [(1, a, b, 10 + a, (a * b) % 7) for a in range(6) for b in range(5)]
    x = np.array([[*np.bincount([a, b], minlength=6), 1] for _, a, b, *_ in rows])
    labels = np.array(
        [i < n_positive for *_, n_rows, n_positive in rows for i in range(n_rows)]
    )
    weights = fit_logistic_weights(
        x.repeat([row[3] for row in rows], 0), labels, np.append([0.01] * 6, 0)
    )
    rows += [(2, a, 1, 5, 5) for a in range(6)] + [
        (3, 1, 2, 10**12, 1),
        (3, 1, 1, 4, 4),
    ]
    counts_df = create_dataframe(
        spark, rows, "site long, a long, b int, n_rows long, n_positive long"
    )
    actual = [
        row[-1]
        for row in collect_sorted_tuples(
            fit_and_score_groups(counts_df, "site", ["a", "b"])
        )
    ]
    assert actual == pytest.approx(
        [*1 / (1 + np.exp(-x @ weights)), *[1] * 6, 0, 0], abs=1e-6
    )


def test_high_cardinality_groups_are_fitted_in_single_stage(spark):
    counts_df = spark.range(200_000).selectExpr(
        "id % 2 AS site",
        "id AS a",
        "-1 - id % 3 AS b",
        "4L AS n_rows",
        "1 + id % 3 AS n_positive",
    )
    means_df = (
        fit_and_score_groups(counts_df, "site", ["a", "b"])
        .groupBy("site")
        .avg("probability")
    )
    assert collect_sorted_tuples(means_df) == [
        (0, pytest.approx(0.5, abs=1e-4)),
        (1, pytest.approx(0.5, abs=1e-4)),
    ]
    assert "Union" not in means_df._jdf.queryExecution().executedPlan().toString()


def test_models_round_trip_through_directory(spark, shapes, tmp_path):
    models = [
        fit_tree(shapes, SPEC),
        LinearModel("svm", [0.1 + 0.2, -1e-300], 3.0),
        ClusterModel([[0.0, 1 / 3]]),
        FieldClassifier(["a"], [7], [0.5], -np.inf),
        BayesModel([2, 0], [[1.0, 0.5], [0.0, 0.0]]),
    ]
    for model_id, model in enumerate(models):
        storage.save_model(spark, model, str(tmp_path / str(model_id)))
        assert storage.load_model(spark, str(tmp_path / str(model_id))) == model


def test_models_round_trip_through_table(spark, shapes):
    tree = fit_tree(shapes, SPEC)
    svm = LinearModel("svm", [0.5])
    cluster_model = ClusterModel([[1.0]])
    models_df = storage.build_saved_model_table(
        spark, {1: tree, 2: svm, 3: cluster_model}
    )
    assert storage.saved_trees(models_df) == {1: TreeModel(tree.nodes)}
    assert storage.saved_linear_models(models_df) == {2: svm}
    assert storage.saved_cluster_models(models_df) == {3: cluster_model}


def test_replacing_saved_model_requires_overwrite(spark, tmp_path):
    path = str(tmp_path / "model")
    first = ClusterModel([[1.0]])
    second = ClusterModel([[2.0]])
    with pytest.raises(FileNotFoundError):
        storage.load_model(spark, path)
    storage.save_model(spark, first, path)
    with pytest.raises(FileExistsError):
        storage.save_model(spark, second, path)
    assert storage.load_model(spark, path) == first
    storage.save_model(spark, second, path, overwrite=True)
    assert storage.load_model(spark, path) == second


def test_saved_models_enforce_total_size_limit(spark):
    models = {model_id: ClusterModel([[0.0]]) for model_id in range(300)}
    with pytest.raises(SizeLimitError):
        storage.saved_cluster_models(storage.build_saved_model_table(spark, models))


def test_models_exceeding_plan_size_limit_are_applied_in_batches(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_MODEL_BYTES", 100_000)
    with pytest.raises(SizeLimitError):
        storage.saved_cluster_models(read_table(spark, awkward_dir, "saved_models"))
    expected = run_duckdb_query(awkward_dir, scoring_sql.ASSIGN_CLUSTERS).fetchall()
    assert_same_rows(scoring.assign_clusters(spark, awkward_dir).collect(), expected)


def test_weights_exceeding_plan_size_limit_fall_back_to_join(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_MODEL_BYTES", 1000)
    expected = run_duckdb_query(awkward_dir, scoring_sql.SCORE_SPARSE_LINEAR).fetchall()
    assert_same_rows(
        scoring.score_sparse_linear(spark, awkward_dir).collect(), expected
    )
