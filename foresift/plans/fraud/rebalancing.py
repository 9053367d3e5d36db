"""Build training sets from imbalanced payment data using stratified splits, class weights and SMOTE."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from foresift.functions.numeric import array_of
from foresift.operators import sampling
from foresift.operators.cleaning import filter_labelled
from foresift.operators.smote import euclidean_neighbors, oversample
from foresift.plans.fraud.features import (
    FEATURES,
    LABEL,
    filter_complete_payments,
    build_examples,
)
from foresift.sources.storage import materialize
from foresift.sources.tables import read_table
from foresift.sources.workspace import Workspace


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the complete payments into 80% training and 20% test rows, stratified by label."""
    payments = filter_complete_payments(
        read_table(spark, data_dir, "card_transactions")
    )
    return sampling.stratified_split(
        materialize(payments.select("row_id", LABEL)), "row_id", LABEL
    )


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each labelled payment so that both classes have the same total weight."""
    payments = filter_labelled(read_table(spark, data_dir, "card_transactions"), LABEL)
    weight = sampling.class_weight(
        LABEL, sampling.count_rows_per_class(payments, LABEL)
    )
    return payments.select("row_id", LABEL, weight.alias("class_weight"))


def _write_balanced(
    spark: SparkSession, data_dir: str, output: str | None, approximate: bool
) -> DataFrame:
    examples = build_examples(read_table(spark, data_dir, "card_transactions"))
    balanced = oversample(
        materialize(examples), "row_id", FEATURES, LABEL, approximate=approximate
    )
    saved = Workspace.at(spark, output).save("balanced_training_set", balanced)
    return saved.filter("row_id IS NULL").select(
        "parent_row_id", "neighbor_row_id", "gap", *FEATURES, LABEL
    )


def smote_oversample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Balance the classes with SMOTE using exact nearest neighbours, and return the synthetic rows.

    Writes the synthetic and original rows to ``balanced_training_set``.
    """
    return _write_balanced(spark, data_dir, output, approximate=False)


def smote_oversample_approx(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Balance the classes with SMOTE in near-linear time using approximate nearest neighbours.

    The total neighbour distance is at most 10% greater than with an exact search.
    Returns the synthetic rows, and writes them with the original rows to ``balanced_training_set``.
    """
    return _write_balanced(spark, data_dir, output, approximate=True)


def fraud_neighbors_approx(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find each fraud row's approximate nearest neighbours, with exact distances, avoiding an all-pairs comparison."""
    frauds = build_examples(read_table(spark, data_dir, "card_transactions")).filter(
        col(LABEL) == 1
    )
    points = frauds.select(
        col("row_id").alias("id"),
        col("row_id").alias("tie"),
        array_of(FEATURES).alias("vector"),
    )
    neighbors = euclidean_neighbors(
        materialize(points), len(FEATURES), k, approximate=True
    )
    return neighbors.selectExpr(
        "id AS row_id",
        "neighbor_rank",
        "neighbor_id AS neighbor_row_id",
        "score AS distance",
    )
