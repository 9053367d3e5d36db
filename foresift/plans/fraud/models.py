"""Fraud models used by scoring jobs, and the bundle format used to persist a trained model.

A bundle is a single-row Parquet table with the ``deployed_models`` columns, plus the ensemble type, the
amount scaling, the test ROC-AUC and the training timestamp. Loading a bundle executes no serialized code and
requires neither MLlib nor the training data.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, raise_error, size, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from foresift.operators.classifiers import Classifier
from foresift.operators.linear import LinearModel
from foresift.operators.scaling import Scaling
from foresift.operators.trees import TreeEnsemble
from foresift.session import MODEL_LIMIT_SETTING, get_model_limit
from foresift.sources.tables import SCHEMAS, read_table
from foresift.sources.workspace import Workspace

log = logging.getLogger(__name__)

LOGISTIC, TREE, FOREST, BOOSTED = MODEL_NAMES = (
    "logistic",
    "tree",
    "forest",
    "boosted",
)

# Deployed models do not include a scaler and expect (amount - 50) / 100.
DEPLOYED_AMOUNT_SCALING = Scaling(50.0, 100.0)

_NODE_BYTES = 50

BUNDLE = "bundle"
BUNDLE_SCHEMA = (
    f"{SCHEMAS['deployed_models']}, boosted boolean, amount_center double, amount_scale double, "
    "roc_auc double, trained_at timestamp"
)


@dataclass(frozen=True)
class FraudModel:
    name: str
    classifier: Classifier
    threshold: float
    amount_scaling: Scaling = DEPLOYED_AMOUNT_SCALING
    roc_auc: float | None = None
    trained_at: datetime | None = None


def parse_models(models_df: DataFrame) -> list[FraudModel]:
    """Parse a ``deployed_models`` table or a bundle into models, sorted by ``list_order``."""
    within_limit = (
        size("nodes") <= get_model_limit(models_df.sparkSession) // _NODE_BYTES
    )
    size_error = raise_error(
        concat("model_name", lit(f" is larger than {MODEL_LIMIT_SETTING} allows"))
    )
    validated = models_df.withColumn(
        "nodes", when(within_limit, col("nodes")).otherwise(size_error)
    )
    rows = validated.toArrow().sort_by("list_order")
    return [
        _parse_model(row, nodes.values)
        for row, nodes in zip(rows.drop_columns("nodes").to_pylist(), rows["nodes"])
    ]


def _parse_model(row: dict, nodes: pa.StructArray) -> FraudModel:
    name = row["model_name"]
    features = tuple(row["features"])
    if len(nodes):
        boosted = row.get("boosted", name == BOOSTED)
        classifier = TreeEnsemble.from_nodes(
            pa.Table.from_struct_array(nodes), features, boosted, row["intercept"]
        )
    else:
        classifier = LinearModel(features, row["intercept"], tuple(row["weights"]))
    scaling = (
        Scaling(row["amount_center"], row["amount_scale"])
        if "amount_center" in row
        else DEPLOYED_AMOUNT_SCALING
    )
    return FraudModel(
        name,
        classifier,
        row["threshold"],
        scaling,
        row.get("roc_auc"),
        row.get("trained_at"),
    )


def deployed_models(spark: SparkSession, data_dir: str) -> list[FraudModel]:
    return parse_models(read_table(spark, data_dir, "deployed_models"))


def load_scoring_model(
    spark: SparkSession,
    data_dir: str,
    name: str = FOREST,
    bundle: str | None = None,
    threshold: float | None = None,
) -> FraudModel | None:
    """Load the model from the ``bundle`` directory if given, otherwise the deployed model ``name``.

    ``threshold`` overrides the model's decision threshold. Logs a warning and returns ``None`` if the model is missing.
    """
    if threshold is not None and not 0 <= threshold <= 1:
        raise ValueError(f"a threshold is a probability, not {threshold}")
    if bundle is None:
        model_df = read_table(spark, data_dir, "deployed_models").where(
            col("model_name") == name
        )
        model = next(iter(parse_models(model_df)), None)
    else:
        model = load_bundle(Workspace(spark, bundle))
    if model is None:
        log.warning(
            "the fraud model %s is absent, so nothing is scored", bundle or name
        )
        return None
    return model if threshold is None else replace(model, threshold=threshold)


def save_bundle(workspace: Workspace, model: FraudModel) -> None:
    """Save the model as the workspace's bundle. The previous bundle stays active until the write completes."""
    classifier = model.classifier
    schema = StructType.fromDDL(BUNDLE_SCHEMA)
    row = {
        "model_name": [model.name],
        "list_order": [1],
        "threshold": [model.threshold],
        "features": [classifier.features],
        "intercept": [classifier.intercept],
        "weights": [()],
        "nodes": [()],
        "boosted": [False],
        "amount_center": [model.amount_scaling.center],
        "amount_scale": [model.amount_scaling.scale],
        "roc_auc": [model.roc_auc],
        "trained_at": [model.trained_at],
    }
    if isinstance(classifier, LinearModel):
        row["weights"] = [classifier.weights]
    else:
        nodes = classifier.to_nodes().to_struct_array().combine_chunks()
        row["nodes"] = pa.ListArray.from_arrays([0, len(nodes)], nodes)
        row["boosted"] = [classifier.boosted]
    workspace.save(
        BUNDLE,
        workspace.spark.createDataFrame(pa.table(row, to_arrow_schema(schema)), schema),
    )


def load_bundle(workspace: Workspace) -> FraudModel | None:
    """Load the model saved in the workspace, or return ``None`` if there is none."""
    return next(
        iter(
            parse_models(
                workspace.load_or_empty(BUNDLE, StructType.fromDDL(BUNDLE_SCHEMA))
            )
        ),
        None,
    )
