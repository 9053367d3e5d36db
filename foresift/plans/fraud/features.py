"""Payment feature engineering shared by training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import log1p

from foresift.functions.numeric import nan_to_null
from foresift.functions.time import hour_of_day
from foresift.operators.cleaning import drop_incomplete, filter_labelled
from foresift.operators.scaling import Scaling, fit_robust
from foresift.sources.storage import create_small_dataframe
from foresift.sources.tables import COMPONENTS, read_table
from foresift.sources.workspace import Workspace

LABEL = "is_fraud"
FEATURES = (*COMPONENTS, "amount_scaled", "hour_of_day")


def fit_amount_scaling(payments: DataFrame) -> Scaling:
    """Fit a robust scaler (median and interquartile range) on the non-missing amounts."""
    return fit_robust(payments, "amount") or Scaling(0.0, 1.0)


def with_features(payments: DataFrame, amount_scaling: Scaling) -> DataFrame:
    """Add ``amount_scaled`` and ``hour_of_day``; each is null where its source is missing."""
    return payments.withColumns(
        {
            "amount_scaled": amount_scaling("amount"),
            "hour_of_day": hour_of_day("elapsed_s"),
        }
    )


def filter_complete_payments(payments: DataFrame) -> DataFrame:
    """Keep the payments usable for training: those labelled 0 or 1, with no missing values."""
    return filter_labelled(drop_incomplete(payments), LABEL)


def build_examples(payments: DataFrame) -> DataFrame:
    """Return ``row_id``, the features and the label for each complete payment."""
    return with_features(
        filter_complete_payments(payments), fit_amount_scaling(payments)
    ).select("row_id", *FEATURES, LABEL)


def fraud_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Derive hour of day, log amount and robustly scaled amount for every payment.

    Writes ``features``, with columns in model input order, and the fitted ``amount_scaling``.
    """
    payments = read_table(spark, data_dir, "card_transactions")
    workspace = Workspace.at(spark, output)
    scaling = fit_amount_scaling(payments)
    workspace.save_json(
        "amount_scaling",
        create_small_dataframe(
            spark, [(scaling.center, scaling.scale)], "median double, iqr double"
        ),
    )
    features = with_features(payments, scaling).withColumn(
        "amount_log", log1p(nan_to_null("amount"))
    )
    saved_features = workspace.save(
        "features", features.select("row_id", *FEATURES, "amount_log", LABEL)
    )
    return saved_features.select(
        "row_id", "hour_of_day", "amount_log", "amount_scaled", LABEL
    )
