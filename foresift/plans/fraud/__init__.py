"""Card fraud: explore labelled payments, train and compare classifiers, then score and explain new payments."""

from foresift.plans.fraud.exploration import (
    amount_boxplot,
    amount_stats_by_class,
    feature_correlations,
    feature_quantiles_approx,
    fraud_eda_report,
    fraud_histograms,
    hourly_fraud_rate,
    tail_risk_lift,
    transaction_column_profile,
)
from foresift.plans.fraud.features import fraud_features
from foresift.plans.fraud.rebalancing import (
    balanced_class_weights,
    fraud_neighbors_approx,
    smote_oversample,
    smote_oversample_approx,
    stratified_split,
)
from foresift.plans.fraud.scoring import (
    fraud_batch_score,
    fraud_review_queue,
    risk_band_summary,
)
from foresift.plans.fraud.uploads import (
    fraud_upload_scoring,
    upload_score_summary,
    upload_scored_export,
    upload_validation,
)

__all__ = [
    "amount_boxplot",
    "amount_stats_by_class",
    "balanced_class_weights",
    "feature_correlations",
    "feature_quantiles_approx",
    "fraud_batch_score",
    "fraud_eda_report",
    "fraud_features",
    "fraud_histograms",
    "fraud_neighbors_approx",
    "fraud_review_queue",
    "fraud_upload_scoring",
    "hourly_fraud_rate",
    "risk_band_summary",
    "smote_oversample",
    "smote_oversample_approx",
    "stratified_split",
    "tail_risk_lift",
    "transaction_column_profile",
    "upload_score_summary",
    "upload_scored_export",
    "upload_validation",
]
