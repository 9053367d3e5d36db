"""Payment scoring. Rows are scored independently, so tables, uploads and streams share the same projection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from foresift.functions.numeric import comparable, nan_to_null, percent, threshold_label
from foresift.operators.cleaning import fill_defaults
from foresift.operators.ordering import with_row_numbers
from foresift.operators.scaling import Scaling
from foresift.plans.fraud.features import FEATURES, with_features
from foresift.plans.fraud.models import (
    DEPLOYED_AMOUNT_SCALING,
    FraudModel,
    load_scoring_model,
)
from foresift.sources.storage import materialize
from foresift.sources.tables import read_table
from foresift.sources.workspace import Workspace

HIGH_RISK_ABOVE, MEDIUM_RISK_ABOVE = 0.7, 0.3
PREDICTION_COLUMNS = ("fraud_probability", "prediction", "risk_label")


def risk_band(probability: Column | str) -> Column:
    """Map a probability to HIGH, MEDIUM or LOW, independently of the model's decision threshold."""
    p = nan_to_null(probability)
    return (
        when(p > HIGH_RISK_ABOVE, "HIGH")
        .when(p > MEDIUM_RISK_ABOVE, "MEDIUM")
        .when(p.isNotNull(), "LOW")
    )


def prepare_model_inputs(
    payments: DataFrame, amount_scaling: Scaling = DEPLOYED_AMOUNT_SCALING
) -> DataFrame:
    """Add the derived features and fill missing feature values with 0 after scaling."""
    return fill_defaults(
        with_features(payments, amount_scaling), dict.fromkeys(FEATURES, 0.0)
    )


def predict_probability(model: FraudModel) -> Column:
    """Return the fraud probability for rows from :func:`prepare_model_inputs`, rounded to 9 decimal places."""
    return comparable(model.classifier.probability())


def score_payments(payments: DataFrame, model: FraudModel | None) -> DataFrame:
    """Add the two derived features, probability, prediction and risk band. Returns no rows if ``model`` is ``None``."""
    if model is None:
        payments = payments.limit(0)
        scaling = DEPLOYED_AMOUNT_SCALING
        probability = lit(0.0)
        threshold = 1.0
    else:
        scaling = model.amount_scaling
        probability = predict_probability(model)
        threshold = model.threshold
    # Preserve the original row in a struct, because preparing the model inputs overwrites missing values.
    with_original = with_features(payments, scaling).withColumn("_row", struct("*"))
    scored = prepare_model_inputs(with_original, scaling).select(
        "_row.*", probability.alias("fraud_probability")
    )
    return scored.withColumns(
        {
            "prediction": threshold_label("fraud_probability", threshold),
            "risk_label": risk_band("fraud_probability"),
        }
    )


def summarize_scores(scored: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Aggregate the payment count, flagged count and percentage, and total flagged amount per group."""
    is_flagged = col("prediction") == 1
    return scored.groupBy(*group_cols).agg(
        count("*").alias("txn_count"),
        count_if(is_flagged).alias("flagged_count"),
        percent(count_if(is_flagged), count("*")).alias("flagged_pct"),
        coalesce(F.sum(when(is_flagged, nan_to_null("amount"))), lit(0.0)).alias(
            "amount_at_risk"
        ),
    )


def _score_incoming(
    spark: SparkSession, data_dir: str, bundle: str | None, threshold: float | None
) -> DataFrame:
    model = load_scoring_model(spark, data_dir, bundle=bundle, threshold=threshold)
    scored = score_payments(read_table(spark, data_dir, "incoming_transactions"), model)
    return scored.select(
        "txn_id",
        nan_to_null("amount").alias("amount"),
        "amount_scaled",
        "hour_of_day",
        *PREDICTION_COLUMNS,
    )


def fraud_batch_score(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    bundle: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Score the incoming payments with the deployed forest, or with a saved bundle, and write ``scored_payments``."""
    return Workspace.at(spark, output).save(
        "scored_payments", _score_incoming(spark, data_dir, bundle, threshold)
    )


def risk_band_summary(
    spark: SparkSession,
    data_dir: str,
    bundle: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Summarize incoming payments by risk band: payment count, flagged payments and amount at risk."""
    return summarize_scores(
        _score_incoming(spark, data_dir, bundle, threshold), "risk_label"
    )


def fraud_review_queue(
    spark: SparkSession,
    data_dir: str,
    bundle: str | None = None,
    threshold: float | None = None,
) -> DataFrame:
    """Rank all scored payments by descending fraud probability."""
    scored = _score_incoming(spark, data_dir, bundle, threshold).select(
        "txn_id", "amount", *PREDICTION_COLUMNS
    )
    # The unique ID avoids skew by letting a heavily duplicated payment span several range partitions.
    materialized = materialize(
        scored.withColumn("_serial", monotonically_increasing_id())
    )
    queue = with_row_numbers(
        materialized, [desc("fraud_probability"), "txn_id", "_serial"], "queue_rank"
    )
    return queue.select("queue_rank", *scored.columns)
