"""Model persistence: one model per directory, or multiple models as rows of a table."""

from collections.abc import Callable, Mapping
from dataclasses import asdict, replace
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, to_json

from scorekit.models.bayes import BayesModel
from scorekit.models.clusters import ClusterModel
from scorekit.models.linear import LOGISTIC, SVM, LinearModel
from scorekit.models.text import FieldClassifier, TextClassifier
from scorekit.models.trees import Node, TreeModel
from scorekit.runtime import SizeLimitError, checkpoint_dataframe
from scorekit.sources import filesystem
from scorekit.sources.schemas import TABLES
from scorekit.sources.tables import create_dataframe
from scorekit.sources.versioned import VersionLog

Model = (
    BayesModel
    | ClusterModel
    | FieldClassifier
    | LinearModel
    | TextClassifier
    | TreeModel
)

# Models are embedded as literals in a query plan sent to every executor, so cap their total size.
MAX_MODEL_BYTES = 16 * 2**20
# Per-model overhead in the query plan and generated code, excluding parameters.
_BYTES_PER_MODEL = 2**16

_KMEANS = "kmeans"
_TREE = "tree"
_PLAIN_MODELS = {
    cls.__name__: cls
    for cls in (BayesModel, ClusterModel, FieldClassifier, LinearModel)
}


def save_model(
    spark: SparkSession,
    model: Model,
    path: str,
    overwrite: bool = False,
    settings: Mapping[str, Any] | None = None,
) -> None:
    """Save a model with its training ``settings`` and everything needed to score raw rows.

    Raises ``FileExistsError`` if ``path`` exists and ``overwrite`` is not set. Overwriting
    publishes a new version, so a failed save leaves the previous model loadable.
    """
    if not overwrite and filesystem.exists(spark, path):
        raise FileExistsError(
            f"{path} exists; pass overwrite=True to replace the model there"
        )
    log = VersionLog(spark, path)
    if isinstance(model, TextClassifier):
        parameters = {"text": model.text, "folder": log.new_data_folder()}
        model.regression.save(f"{path}/{parameters['folder']}")
    elif isinstance(model, TreeModel) and model.category_table is not None:
        parameters = asdict(replace(model, category_table=None)) | {
            "folder": log.new_data_folder()
        }
        model.category_table.write.parquet(f"{path}/{parameters['folder']}")
    else:
        parameters = asdict(model)
    log.publish(
        {
            "model": type(model).__name__,
            "parameters": parameters,
            "settings": settings or {},
        }
    )


def model_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a fully saved model exists at ``path``."""
    return "model" in VersionLog(spark, path).latest


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the latest version of the model at ``path``."""
    metadata = _read_latest_save(spark, path)
    parameters = metadata["parameters"]
    folder = parameters.pop("folder", None)
    if metadata["model"] == TextClassifier.__name__:
        return TextClassifier(
            parameters["text"], PipelineModel.load(f"{path}/{folder}")
        )
    if metadata["model"] == TreeModel.__name__:
        parameters["nodes"] = [Node(**node) for node in parameters["nodes"]]
        parameters["category_table"] = folder and spark.read.parquet(f"{path}/{folder}")
        return TreeModel(**parameters)
    return _PLAIN_MODELS[metadata["model"]](**parameters)


def load_settings(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load the settings that were saved with the model at ``path``."""
    return _read_latest_save(spark, path).get("settings", {})


def _read_latest_save(spark: SparkSession, path: str) -> dict[str, Any]:
    metadata = VersionLog(spark, path).latest
    if "model" not in metadata:
        raise FileNotFoundError(f"No model has been saved at {path}")
    return metadata


def build_saved_model_table(
    spark: SparkSession, models: Mapping[int, ClusterModel | LinearModel | TreeModel]
) -> DataFrame:
    """Build a ``saved_models`` table with one row per model ID, for use in scoring queries."""
    rows = []
    for model_id, model in models.items():
        if isinstance(model, LinearModel):
            rows.append((model_id, model.kind, model.intercept, model.weights, [], []))
        elif isinstance(model, ClusterModel):
            rows.append((model_id, _KMEANS, 0.0, [], model.centres, []))
        else:
            rows.append(
                (model_id, _TREE, 0.0, [], [], [asdict(node) for node in model.nodes])
            )
    return create_dataframe(spark, rows, TABLES["saved_models"])


def filter_linear_models(saved_models: DataFrame) -> DataFrame:
    """Filter a ``saved_models`` table to logistic regression and SVM models."""
    return saved_models.filter(col("kind").isin(LOGISTIC, SVM))


def saved_linear_models(saved_models: DataFrame) -> dict[int, LinearModel]:
    """Load the logistic regression and SVM models from a ``saved_models`` table, keyed by ID."""
    rows = _collect_model_rows(filter_linear_models(saved_models), "weights")
    return {
        row.model_id: LinearModel(row.kind, row.weights, row.intercept) for row in rows
    }


def saved_cluster_models(saved_models: DataFrame) -> dict[int, ClusterModel]:
    """Load the k-means models from a ``saved_models`` table, keyed by ID."""
    rows = _collect_model_rows(saved_models.filter(col("kind") == _KMEANS), "centres")
    return {row.model_id: ClusterModel(row.centres) for row in rows}


def saved_trees(saved_models: DataFrame) -> dict[int, TreeModel]:
    """Load the decision trees from a ``saved_models`` table, keyed by ID."""
    rows = _collect_model_rows(saved_models.filter(col("kind") == _TREE), "nodes")
    return {
        row.model_id: TreeModel([Node(**node.asDict()) for node in row.nodes])
        for row in rows
    }


def apply_saved_models(
    saved_models: DataFrame,
    load: Callable[[DataFrame], dict[int, Model]],
    apply: Callable[[dict[int, Model]], DataFrame],
) -> DataFrame:
    """Load and apply models, recursively bisecting by ID if they exceed the plan size limit."""
    try:
        models = load(saved_models)
    except SizeLimitError:
        min_id, max_id = saved_models.agg(F.min("model_id"), F.max("model_id")).first()
        if min_id == max_id:
            raise
        in_lower_half = col("model_id") <= (min_id + max_id) // 2
        halves = saved_models.filter(in_lower_half), saved_models.filter(~in_lower_half)
        return DataFrame.union(
            *[
                checkpoint_dataframe(apply_saved_models(half, load, apply))
                for half in halves
            ]
        )
    return apply(models)


def _collect_model_rows(models: DataFrame, parameters: str) -> list[Row]:
    (n_bytes,) = models.agg(
        F.sum(octet_length(to_json(parameters)) + _BYTES_PER_MODEL)
    ).first()
    if n_bytes and n_bytes > MAX_MODEL_BYTES:
        raise SizeLimitError(f"Models of {n_bytes:,} bytes are too large for one plan")
    return sorted(models.select("model_id", "kind", "intercept", parameters).collect())
