"""Three small models with JSON reports: house prices, subscriber churn and a dense rating matrix."""

from foresift.plans.predictors.churn import (
    churn_gd_weights,
    churn_loss_history,
    churn_predict,
    churn_report,
    churn_roc_grid,
    churn_standard_scale,
)
from foresift.plans.predictors.houses import (
    house_minmax_scale,
    house_ols_coefficients,
    house_price_predict,
    house_price_report,
)
from foresift.plans.predictors.reports import predictors_run_all

__all__ = [
    "churn_gd_weights",
    "churn_loss_history",
    "churn_predict",
    "churn_report",
    "churn_roc_grid",
    "churn_standard_scale",
    "house_minmax_scale",
    "house_ols_coefficients",
    "house_price_predict",
    "house_price_report",
    "predictors_run_all",
]
