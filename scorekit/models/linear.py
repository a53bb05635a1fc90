"""Logistic regression and linear support vector machines on numeric vectors."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.classification import LinearSVC, LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    bool_or,
    col,
    count,
    count_if,
    first,
    inline,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from scorekit.functions.labels import label_with_metadata, predict_from_margin
from scorekit.functions.literals import nested_literal
from scorekit.functions.metrics import hinge_loss, log_loss, sigmoid
from scorekit.functions.vectors import dot, n_stored_values, sparse_dot
from scorekit.models.optimality import (
    OptimizerState,
    make_mean_aggregator,
    run_optimizers,
)
from scorekit.operators.joins import broadcast_if_small
from scorekit.operators.partitioning import coalesce_for_iterative_fit
from scorekit.runtime import cached, run_concurrently

LOGISTIC = "logistic"
SVM = "svm"
PENALTY = 0.01
MAX_ITERATIONS = 100

_ESTIMATORS = {LOGISTIC: LogisticRegression, SVM: LinearSVC}
# Fraction of the iteration budget for Spark ML. It may stop early, as convergence is checked later.
_SPARK_SHARE = 0.4
_SPARK_TOLERANCE = 1e-3


@dataclass(frozen=True)
class LinearModel:
    """A ``logistic`` or ``svm`` model whose margin is ``weights . features + intercept``."""

    kind: str
    weights: list[float]
    intercept: float = 0.0

    @property
    def squared_norm(self) -> float:
        """Squared L2 norm of the weights. The objective includes ``penalty * squared_norm / 2``."""
        return sum(weight * weight for weight in self.weights)


def fit_linear_models(
    examples: DataFrame,
    size: int,
    settings: Sequence[tuple[str, float]],
    max_iterations: int = MAX_ITERATIONS,
) -> list[LinearModel]:
    """Fit one model per ``(kind, penalty)`` to a 0/1 ``label`` and ``features`` of length ``size``.

    Each minimises mean loss + penalty * |weights|^2 / 2, with no intercept or feature scaling.
    ``features`` may be an array or a ``pyspark.ml`` vector. Empty input gives all-zero weights.
    Each fit is checked for convergence and optimised further if needed.
    """
    if any(penalty <= 0 for _, penalty in settings):
        raise ValueError("The penalty must be positive")
    is_array = isinstance(examples.schema["features"].dataType, ArrayType)
    features = array_to_vector(col("features")) if is_array else col("features")
    with cached(examples.select("label", features.alias("features"))) as vectors:
        n_rows, n_values = vectors.agg(
            count("*"), F.sum(n_stored_values("features"))
        ).first()
        if not n_rows:
            return [LinearModel(kind, [0.0] * size) for kind, _ in settings]
        rows = coalesce_for_iterative_fit(vectors, n_values)
        spark_iters = int(_SPARK_SHARE * max_iterations)
        fit_tasks = [
            partial(_fit, rows, kind, penalty, spark_iters)
            for kind, penalty in settings
        ]
        # Each fit caches its own copy of the data, so only run concurrently to use idle cores.
        spark = examples.sparkSession
        concurrency = max(
            spark.sparkContext.defaultParallelism // rows.rdd.getNumPartitions(), 1
        )
        states = run_concurrently(spark, fit_tasks, concurrency)
        run_optimizers(
            make_mean_aggregator(rows, n_rows), states, max_iterations - spark_iters
        )
    return [
        LinearModel(SVM if state.hinge else LOGISTIC, state.best.tolist())
        for state in states
    ]


def fit_logistic(
    examples: DataFrame,
    size: int,
    penalty: float = PENALTY,
    max_iterations: int = MAX_ITERATIONS,
) -> LinearModel:
    """Fit one logistic regression; see :func:`fit_linear_models`."""
    return fit_linear_models(examples, size, [(LOGISTIC, penalty)], max_iterations)[0]


def fit_svm(
    examples: DataFrame,
    size: int,
    penalty: float = PENALTY,
    max_iterations: int = MAX_ITERATIONS,
) -> LinearModel:
    """Fit one linear support vector machine; see :func:`fit_linear_models`."""
    return fit_linear_models(examples, size, [(SVM, penalty)], max_iterations)[0]


def _fit(
    rows: DataFrame, kind: str, penalty: float, max_iterations: int
) -> OptimizerState:
    estimator = _ESTIMATORS[kind](
        regParam=penalty,
        fitIntercept=False,
        standardization=False,
        maxIter=max_iterations,
        tol=_SPARK_TOLERANCE,
    )
    model = estimator.fit(rows.select(label_with_metadata("label"), "features"))
    return OptimizerState(model.coefficients.toArray(), penalty, hinge=kind == SVM)


def score_linear(
    points: DataFrame, models: Mapping[int, LinearModel], size: int
) -> DataFrame:
    """Score ``features`` of length ``size`` with every model of that dimension in a single scan.

    Adds ``model_id``, ``kind``, ``squared_norm``, ``margin``, ``probability`` and ``prediction``.
    """
    parameters = nested_literal(
        [
            {"model_id": model_id, "squared_norm": model.squared_norm, **vars(model)}
            for model_id, model in models.items()
            if len(model.weights) == size
        ],
        "array<struct<model_id: bigint, kind: string, squared_norm: double, "
        "weights: array<double>, intercept: double>>",
    )
    margins = points.select("*", inline(parameters)).withColumn(
        "margin", dot("weights", "features", size) + col("intercept")
    )
    return _with_predictions(margins).drop("weights", "intercept")


def score_sparse_linear(
    points: DataFrame, models: Mapping[int, LinearModel]
) -> DataFrame:
    """Score valid sparse vectors with every model whose dimension matches their ``vector_size``.

    Weights are literals in the query plan, so they need no join and are not copied per row.
    Adds ``model_id``, ``kind``, ``margin``, ``probability`` and ``prediction``.
    """
    scores = []
    for model_id, model in models.items():
        weights = nested_literal(model.weights, "array<double>")
        margin = sparse_dot(col("indices"), col("entries"), weights) + model.intercept
        size_matches = col("vector_size") == len(model.weights)
        scores.append(
            struct(lit(model_id), lit(model.kind), when(size_matches, margin))
        )
    structs = array(*scores).cast(
        "array<struct<model_id: bigint, kind: string, margin: double>>"
    )
    return _with_predictions(
        points.select("*", inline(structs)).filter(col("margin").isNotNull())
    )


def score_sparse_by_join(points: DataFrame, models: DataFrame) -> DataFrame:
    """Score like :func:`score_sparse_linear`, joining models too large to embed as literals.

    Returns ``point_id`` and the score columns. The aggregation keys differ from the join keys, so
    Spark can split the skewed partition of a feature index that most points use.
    """
    sized_models = models.withColumn("vector_size", F.size("weights"))
    weights = sized_models.select(
        "model_id", "vector_size", posexplode("weights").alias("position", "weight")
    )
    terms = (
        points.select(
            "point_id", "vector_size", inline(arrays_zip("indices", "entries"))
        )
        .toDF("point_id", "vector_size", "position", "entry")
        .join(weights.hint("merge"), ["vector_size", "position"])
        .selectExpr("model_id", "point_id", "entry * weight AS term")
    )
    metadata = broadcast_if_small(
        sized_models.select("model_id", "kind", "intercept", "vector_size")
    )
    pairs = (
        points.select("point_id", "vector_size")
        .join(metadata, "vector_size")
        .drop("vector_size")
    )
    margin = zeroifnull(F.sum("term")) + F.max("intercept")
    return _with_predictions(
        pairs.unionByName(terms, allowMissingColumns=True)
        .groupBy("model_id", "point_id")
        .agg(bool_or(col("kind") == SVM).alias("is_svm"), margin.alias("margin"))
        .withColumn("kind", when(col("is_svm"), SVM).otherwise(LOGISTIC))
        .drop("is_svm")
    )


def _with_predictions(margins: DataFrame) -> DataFrame:
    margin = col("margin")
    return margins.withColumns(
        {
            "probability": when(col("kind") == LOGISTIC, sigmoid(margin)),
            "prediction": predict_from_margin(margin),
        }
    )


def compute_linear_losses(
    scored: DataFrame, by: Sequence[str] = (), penalty: float = PENALTY
) -> DataFrame:
    """Evaluate :func:`score_linear` output against a 0/1 ``label``, per model and group."""
    label, margin = col("label"), col("margin")
    is_misclassified = col("prediction") != label
    loss = when(col("kind") == LOGISTIC, log_loss(label, margin))
    mean_loss = avg(loss.otherwise(hinge_loss(label, margin)))
    return scored.groupBy("model_id", *by).agg(
        count("*").alias("n_points"),
        count_if(label == 1).alias("n_positive"),
        count_if(is_misclassified).alias("n_wrong"),
        (count_if(is_misclassified) / count("*")).alias("error_rate"),
        mean_loss.alias("mean_loss"),
        (mean_loss + penalty * first("squared_norm") / 2).alias("objective"),
    )
