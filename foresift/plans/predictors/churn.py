"""Subscriber churn prediction using logistic regression (500 epochs of gradient descent on standardised features)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from foresift.functions.numeric import rounded, threshold_label
from foresift.operators import metrics
from foresift.operators.cleaning import drop_incomplete, filter_labelled, round_columns
from foresift.operators.linear import GradientDescentResult, fit_logistic_descent
from foresift.operators.sampling import SPLIT_COLUMN, count_rows_per_class
from foresift.operators.scaling import apply_scaler, fit_standard
from foresift.plans.predictors.dataset import ScaledSplit
from foresift.session import run_concurrently
from foresift.sources.storage import create_small_dataframe
from foresift.sources.tables import read_table
from foresift.sources.workspace import Workspace

FEATURES = ("tenure", "monthly_charges", "support_calls", "contract_len")
LABEL = "churn"
REPORT = "classification_report"
PLACES, LOSS_PLACES = 4, 6

_REPORT_SCHEMA = """
    metrics struct<accuracy double, precision_score double, recall_score double, f1_score double, grid_auc double>,
    confusion struct<tp bigint, fp bigint, tn bigint, fn bigint>,
    roc struct<fpr array<double>, tpr array<double>>,
    weights array<struct<feature string, weight double>>,
    loss_history array<struct<epoch int, log_loss double>>,
    class_distribution struct<churn bigint, no_churn bigint>
"""


def _split_and_scale(subscribers: DataFrame) -> ScaledSplit:
    return ScaledSplit.of(
        filter_labelled(drop_incomplete(subscribers), LABEL), FEATURES, fit_standard
    )


@dataclass(frozen=True)
class ChurnFit:
    """Preprocessed subscriber data and the gradient descent result (``None`` if the training set is empty)."""

    data: ScaledSplit
    descent: GradientDescentResult | None

    @classmethod
    def of(cls, subscribers: DataFrame) -> ChurnFit:
        data = _split_and_scale(subscribers)
        return cls(
            data,
            fit_logistic_descent(data.train, FEATURES, LABEL) if data.scaler else None,
        )

    def probability(self) -> Column:
        """Return the churn probability expression. Features must already be standardised."""
        return (
            self.descent.model.probability()
            if self.descent
            else lit(None).cast("double")
        )

    def weights(self) -> list[tuple[str, float]]:
        return self.descent.model.coefficients() if self.descent else []

    def losses(self) -> list[tuple[int, float]]:
        loss_by_epoch = self.descent.losses if self.descent else {}
        return [
            (epoch, round(loss, LOSS_PLACES)) for epoch, loss in loss_by_epoch.items()
        ]

    def test_tallies(self) -> DataFrame:
        return metrics.to_score_counts(
            self.data.test.withColumn("score", self.probability()), [], "score", LABEL
        )

    def predict(self, subscribers: DataFrame) -> DataFrame:
        """Return each subscriber's churn probability and predicted label.

        The label is based on the unrounded probability. Both are null if a feature is missing.
        """
        scored = apply_scaler(subscribers, self.data.scaler or {}).withColumn(
            "p", self.probability()
        )
        return scored.select(
            "row_id",
            rounded("p", PLACES).alias("churn_probability"),
            threshold_label("p", positive="Churn", negative="No Churn").alias(
                "churn_label"
            ),
        )


def _build_report_row(fit: ChurnFit) -> tuple:
    score_counts = fit.test_tallies()
    confusion, roc, (no_churn_count, churn_count) = run_concurrently(
        score_counts.sparkSession,
        lambda: round_columns(metrics.confusion_matrix(score_counts, []), PLACES)
        .first()
        .asDict(),
        lambda: metrics.roc_grid_summary(metrics.roc_grid(score_counts))
        .first()
        .asDict(),
        lambda: count_rows_per_class(fit.data.rows, LABEL),
    )
    weights = [(name, round(weight, PLACES)) for name, weight in fit.weights()]
    return (
        confusion | roc,
        confusion,
        roc,
        weights,
        fit.losses(),
        (churn_count, no_churn_count),
    )


def churn_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the first 80% of subscribers, evaluate on the rest, and write ``classification_report``."""
    fit = ChurnFit.of(read_table(spark, data_dir, "subscribers"))
    report = create_small_dataframe(
        spark, [_build_report_row(fit)] if fit.descent else [], _REPORT_SCHEMA
    )
    saved_report = Workspace.at(spark, output).save_json(REPORT, report)
    return saved_report.selectExpr(
        "confusion.*",
        "metrics.*",
        "class_distribution.churn AS churn_rows",
        "class_distribution.no_churn AS no_churn_rows",
    )


def churn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a churn probability and label for every subscriber, including unlabelled ones."""
    subscribers = read_table(spark, data_dir, "subscribers")
    return ChurnFit.of(subscribers).predict(subscribers)


def churn_standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split complete subscriber rows in file order and standardise their features using training set statistics."""
    scaled = _split_and_scale(read_table(spark, data_dir, "subscribers")).rows.select(
        "row_id", SPLIT_COLUMN, *FEATURES
    )
    return scaled.toDF(
        "row_id", SPLIT_COLUMN, "tenure_z", "charges_z", "calls_z", "contract_z"
    )


def churn_gd_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn model's intercept and weights, in standardised units."""
    fit = ChurnFit.of(read_table(spark, data_dir, "subscribers"))
    return create_small_dataframe(spark, fit.weights(), "feature string, weight double")


def churn_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training loss recorded before every tenth epoch."""
    return create_small_dataframe(
        spark,
        ChurnFit.of(read_table(spark, data_dir, "subscribers")).losses(),
        "epoch int, log_loss double",
    )


def churn_roc_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn model's ROC curve on the test set at 50 evenly spaced thresholds."""
    return metrics.roc_grid(
        ChurnFit.of(read_table(spark, data_dir, "subscribers")).test_tallies()
    )
