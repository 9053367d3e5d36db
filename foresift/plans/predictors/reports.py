"""Entry point for running all three predictor models."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from foresift.plans.predictors import churn, grid, houses
from foresift.session import run_concurrently
from foresift.sources.workspace import Workspace

HEADLINE_METRICS = {
    "regression": ["r2", "rmse"],
    "classification": ["accuracy", "f1_score", "grid_auc"],
    "recommendation": ["n_viewers", "n_movies", "sparsity"],
}


def predictors_run_all(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train the price, churn and recommendation models, write their JSON reports, and return their key metrics."""
    workspace = Workspace.at(spark, output)
    reports = run_concurrently(
        spark,
        lambda: houses.house_price_report(spark, data_dir, workspace.folder),
        lambda: churn.churn_report(spark, data_dir, workspace.folder),
        lambda: grid.write_report(spark, data_dir, workspace)[1],
    )
    metric_dfs = (
        report.withColumn("report", lit(report_name)).unpivot(
            "report", metric_names, "metric", "metric_value"
        )
        for report, (report_name, metric_names) in zip(
            reports, HEADLINE_METRICS.items()
        )
    )
    return reduce(DataFrame.unionByName, metric_dfs)
