"""Tests for training, persisting and explaining fraud models."""

import logging
from dataclasses import replace

import numpy as np
import pyarrow.compute as pc
import pytest
from foresift.operators.sampling import get_held_out_rows, get_train_rows
from foresift.operators.scaling import Scaling
from foresift.plans import fraud
from foresift.plans.fraud.features import FEATURES
from foresift.plans.fraud.models import load_bundle, save_bundle, load_scoring_model
from foresift.plans.fraud.sql import FRAUD_BATCH_SCORE_SQL
from foresift.session import MODEL_LIMIT_SETTING
from foresift.sources.tables import read_table
from foresift.sources.workspace import Workspace
from tests.support import roc_auc, stored


def test_failed_save_preserves_previous_bundle(spark, tiny, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    model = load_scoring_model(spark, tiny, "logistic")
    save_bundle(workspace, model)
    with pytest.raises(Exception, match="power cut"):
        workspace.save(
            "bundle",
            spark.range(1).selectExpr("string(raise_error('power cut')) AS model_name"),
        )
    assert load_bundle(workspace) == model
    save_bundle(workspace, replace(model, threshold=0.25))
    assert load_bundle(workspace).threshold == 0.25


def test_rejects_model_exceeding_configured_size_limit(spark, tiny):
    spark.conf.set(MODEL_LIMIT_SETTING, 1000)
    try:
        with pytest.raises(Exception, match=MODEL_LIMIT_SETTING):
            load_scoring_model(spark, tiny, "forest")
    finally:
        spark.conf.unset(MODEL_LIMIT_SETTING)


def test_save_replaces_existing_bundle(spark, odd, tmp_path):
    workspace = Workspace(spark, str(tmp_path))
    assert load_bundle(workspace) is None
    save_bundle(
        workspace, replace(load_scoring_model(spark, odd, "boosted"), name="renamed")
    )
    assert load_bundle(workspace).classifier.boosted
    save_bundle(workspace, load_scoring_model(spark, odd, "logistic"))
    assert load_bundle(workspace) == load_scoring_model(spark, odd, "logistic")


def test_oversampling_job_writes_balanced_training_set(spark, odd, tmp_path):
    synthetic_df = fraud.smote_oversample(spark, odd, str(tmp_path))
    balanced_pdf = (
        Workspace(spark, str(tmp_path)).load("balanced_training_set").toPandas()
    )
    assert balanced_pdf.is_fraud.mean() == 0.5 and not balanced_pdf[
        list(FEATURES)
    ].isna().any(axis=None)
    neighbors_df = fraud.fraud_neighbors_approx(spark, odd).select(
        "row_id", "neighbor_row_id"
    )
    assert set(
        synthetic_df.select("parent_row_id", "neighbor_row_id").collect()
    ) <= set(neighbors_df.collect())
