"""Class-balanced binary classifiers, mostly backed by MLlib, exportable as plain weights or node tables."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from foresift.functions.numeric import DEFAULT_SEED, array_of
from foresift.operators.boosting import Boosting
from foresift.operators.forest import Forest
from foresift.operators.linear import LinearModel
from foresift.operators.sampling import count_rows_per_class, class_weight
from foresift.operators.trees import TreeEnsemble
from foresift.session import get_model_limit
from foresift.sources.storage import materialize, new_checkpoint_path

Classifier = LinearModel | TreeEnsemble

# Fitting can run thousands of short jobs, so each task needs enough rows to justify its scheduling overhead.
_MIN_ROWS_PER_TASK = 1_200
_MAX_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class TrainingSet:
    """Materialized rows of ``features`` (a vector), ``label`` and ``weight``, shared by all candidate models."""

    rows: DataFrame
    size: int
    features: tuple[str, ...]

    def means(self) -> list[float]:
        (means,) = self.rows.select(
            vector_to_array(Summarizer.mean(col("features"), col("weight")))
        ).first()
        return means


def build_training_set(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    class_counts: tuple[int, int] | None = None,
) -> TrainingSet:
    """Add balanced class weights, and partition and sort by row hash so that seeded sampling is reproducible.

    All columns are hashed, so including a key column prevents skew from rows with identical features. MLlib seeds
    its sampling per partition, so the partition count depends only on the row count, not on the cluster size.
    """
    class_counts = class_counts or count_rows_per_class(df, label)
    num_rows = sum(class_counts)
    num_partitions = max(
        math.isqrt(num_rows // _MIN_ROWS_PER_TASK),
        math.ceil(num_rows / _MAX_ROWS_PER_TASK),
        1,
    )
    hashed = df.select(
        array_of(features).alias("values"), label, expr("xxhash64(*) AS content")
    )
    partitioned = hashed.repartition(num_partitions, "content").sortWithinPartitions(
        "content"
    )
    rows = partitioned.select(
        array_to_vector(col("values")), label, class_weight(label, class_counts)
    )
    return TrainingSet(
        materialize(rows.toDF("features", "label", "weight")), num_rows, tuple(features)
    )


def build_logistic_regression(rows: int, max_iterations: int = 1000) -> Estimator:
    """Build a logistic regression that minimizes the summed log loss plus half the squared L2 norm of the weights.

    MLlib averages the loss, so the regularization parameter is ``1 / rows``.
    """
    return LogisticRegression(
        weightCol="weight",
        regParam=1 / rows,
        standardization=False,
        maxIter=max_iterations,
        tol=1e-9,
    )


def build_decision_tree(max_depth: int = 8, seed: int = DEFAULT_SEED) -> Estimator:
    return DecisionTreeClassifier(
        weightCol="weight", impurity="gini", maxDepth=max_depth, maxBins=128, seed=seed
    )


def build_random_forest(
    trees: int = 200, max_depth: int = 12, seed: int = DEFAULT_SEED
) -> Estimator:
    return Forest(trees, max_depth, seed).on_mllib()


def boosted_trees(trees: int = 300, max_depth: int = 6, rate: float = 0.05) -> Boosting:
    return Boosting(trees, max_depth, rate)


@dataclass(frozen=True)
class FittedTrees:
    """A fitted histogram-based tree ensemble with the same interface as :class:`FittedClassifier`."""

    trees: TreeEnsemble
    gains: np.ndarray

    def score(self, df: DataFrame, name: str) -> DataFrame:
        return df.withColumn(name, self.trees.probability())

    def importances(self) -> dict[str, float]:
        return dict(
            zip(self.trees.features, (self.gains / (self.gains.sum() or 1)).tolist())
        )

    def export(self, spark: SparkSession) -> Classifier:
        return self.trees


@dataclass(frozen=True)
class FittedClassifier:
    """A fitted MLlib model and its feature names."""

    model: Model
    features: tuple[str, ...]

    @classmethod
    def fit(
        cls, estimator: Estimator | Boosting, training: TrainingSet
    ) -> FittedClassifier | FittedTrees:
        """Fit boosted trees or any probabilistic MLlib classifier.

        An estimator from :func:`build_random_forest` falls back to histogram-based training when MLlib's per-row,
        per-tree state would exceed the model size limit.
        """
        forest = Forest.like(estimator)
        if forest and forest.mllib_state_bytes(training.size) > get_model_limit(
            training.rows.sparkSession
        ):
            estimator = forest
        if isinstance(estimator, Boosting | Forest):
            rows = training.rows.select(
                vector_to_array(col("features")).alias("values"), "label", "weight"
            )
            return FittedTrees(*estimator.fit(rows, training.features))
        return cls(estimator.fit(training.rows), training.features)

    def score(self, df: DataFrame, name: str) -> DataFrame:
        """Add the positive-class probability as column ``name``."""
        scored = self.model.transform(
            df.withColumn("features", array_to_vector(array_of(self.features)))
        )
        return scored.select(
            *df.columns, vector_to_array(col("probability"))[1].alias(name)
        )

    def importances(self) -> dict[str, float]:
        """Return the model's built-in feature importances, or an empty dict for a linear model."""
        importances = getattr(self.model, "featureImportances", None)
        return (
            {}
            if importances is None
            else dict(zip(self.features, importances.toArray().tolist()))
        )

    def export(self, spark: SparkSession) -> Classifier:
        """Export the model as weights or a node table that can be stored, scored and explained without MLlib."""
        if isinstance(self.model, LogisticRegressionModel):
            return LinearModel(
                self.features,
                self.model.intercept,
                tuple(self.model.coefficients.toArray().tolist()),
            )

        # PySpark only exposes tree nodes through the saved model.
        model_path = new_checkpoint_path(spark, "trees")
        self.model.write().save(model_path)
        raw_df = spark.read.parquet(f"{model_path}/data")
        is_single_tree = isinstance(self.model, DecisionTreeClassificationModel)
        raw_df = (
            raw_df.withColumn("treeID", lit(0))
            if is_single_tree
            else raw_df.select("treeID", "nodeData.*")
        )
        stats = col("impurityStats")
        is_split = col("leftChild") >= 0
        probability = stats[1] / (stats[0] + stats[1])
        nodes = raw_df.select(
            col("treeID").alias("tree_no"),
            col("id").alias("node_no"),
            when(is_split, lit(list(self.features))[col("split.featureIndex")]).alias(
                "feature"
            ),
            when(is_split, col("split.leftCategoriesOrThreshold")[0]).alias("split_at"),
            when(is_split, col("leftChild")).alias("left_no"),
            when(is_split, col("rightChild")).alias("right_no"),
            col("rawCount").alias("cover"),
            probability.alias("node_value"),
        )
        return TreeEnsemble.from_nodes(nodes.toArrow(), self.features, boosted=False)
