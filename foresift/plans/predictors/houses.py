"""House price prediction using least squares regression on min-max scaled features."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from foresift.functions.numeric import nan_to_null, rounded
from foresift.operators.cleaning import drop_incomplete, round_columns
from foresift.operators.linear import INTERCEPT, LinearModel, fit_least_squares
from foresift.operators.metrics import regression_metrics
from foresift.operators.sampling import SPLIT_COLUMN
from foresift.operators.scaling import apply_scaler, fit_minmax
from foresift.plans.predictors.dataset import ScaledSplit
from foresift.session import run_concurrently
from foresift.sources.storage import create_small_dataframe
from foresift.sources.tables import read_table
from foresift.sources.workspace import Workspace

FEATURES = ("size_sqft", "bedrooms", "age_years")
REPORT = "regression_report"
SCATTER = "regression_scatter"
PRICE_PLACES, FINE_PLACES = 2, 4


def _split_and_scale(houses: DataFrame) -> ScaledSplit:
    return ScaledSplit.of(drop_incomplete(houses), FEATURES, fit_minmax)


@dataclass(frozen=True)
class PriceFit:
    """Preprocessed house data and the model fitted on scaled features (``None`` if the training set is empty)."""

    data: ScaledSplit
    model: LinearModel | None

    @classmethod
    def of(cls, houses: DataFrame) -> PriceFit:
        data = _split_and_scale(houses)
        return cls(
            data,
            fit_least_squares(data.train, FEATURES, "price") if data.scaler else None,
        )

    def price(self) -> Column:
        """Return the predicted price expression. Features must already be scaled."""
        return self.model.output() if self.model else lit(None).cast("double")

    def predict(self, houses: DataFrame) -> DataFrame:
        """Return each house's ``row_id``, ``price`` and ``predicted_price`` (null if a feature is missing)."""
        return apply_scaler(houses, self.data.scaler or {}).select(
            "row_id",
            nan_to_null("price").alias("price"),
            rounded(self.price(), PRICE_PLACES).alias("predicted_price"),
        )


def write_report(fit: PriceFit, workspace: Workspace) -> DataFrame:
    """Write the regression report and test predictions, and return the saved report.

    Predictions are written separately as JSON Lines because their size grows with the input.
    """
    predictions = fit.data.test.select(
        "row_id", col("price").alias("actual"), fit.price().alias("predicted")
    )
    metrics = regression_metrics(predictions, "actual", "predicted").filter("rows > 0")
    metrics = round_columns(
        round_columns(metrics, PRICE_PLACES, ["mse", "rmse", "mae"]),
        FINE_PLACES,
        ["r2"],
    )
    model = fit.model or LinearModel(FEATURES, 0.0, (0.0,) * len(FEATURES))
    weights = (
        lit(round(weight, FINE_PLACES)).alias(name)
        for name, weight in zip(FEATURES, model.weights)
    )
    report = metrics.select(
        expr(f"struct({fit.data.train.count()}L AS train, rows AS test) AS rows"),
        struct("mse", "rmse", "mae", "r2").alias("metrics"),
        lit(round(model.intercept, PRICE_PLACES)).alias("intercept"),
        struct(*weights).alias("weights"),
    )
    saved_report, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.save_json(REPORT, report),
        lambda: workspace.save_json(SCATTER, round_columns(predictions, PRICE_PLACES)),
    )
    return saved_report


def house_price_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train on the first 80% of house sales, evaluate on the rest, and write ``regression_report``."""
    report = write_report(
        PriceFit.of(read_table(spark, data_dir, "houses")), Workspace.at(spark, output)
    )
    weights = (f"weights.{name} AS w_{name}" for name in FEATURES)
    return report.selectExpr(
        "rows.train AS train_rows",
        "rows.test AS test_rows",
        "metrics.*",
        "intercept",
        *weights,
    )


def house_price_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a price for every house, including unsold ones."""
    houses = read_table(spark, data_dir, "houses")
    return PriceFit.of(houses).predict(houses)


def house_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split complete house rows in file order and min-max scale their features using the training set range."""
    scaled = _split_and_scale(read_table(spark, data_dir, "houses")).rows.select(
        "row_id", SPLIT_COLUMN, *FEATURES
    )
    return scaled.toDF(
        "row_id", SPLIT_COLUMN, "size_scaled", "bedrooms_scaled", "age_scaled"
    )


def house_ols_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intercept and each scaled feature's signed weight and scaling parameters."""
    fit = PriceFit.of(read_table(spark, data_dir, "houses"))
    rows = []
    if fit.model:
        rows.append((INTERCEPT, fit.model.intercept, None, None))
        for (name, scaling), weight in zip(fit.data.scaler.items(), fit.model.weights):
            rows.append((name, weight, scaling.center, scaling.scale))
    return create_small_dataframe(
        spark,
        rows,
        "feature string, weight double, scale_min double, scale_range double",
    )
