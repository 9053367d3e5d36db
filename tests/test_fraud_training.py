"""End-to-end tests for the training jobs, using synthetic payments with a known fraud pattern."""

import math
from functools import partial

import numpy as np
import pytest

from foresift.operators import classifiers
from foresift.plans import fraud
from foresift.sources.tables import COMPONENTS, read_table
from tests.support import NAN, roc_auc, stored, write_tables

COMPLETE_ROW_COUNT = 1003


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write synthetic payments labelled as fraud when v1 + v2 > 1.6, including duplicate components and invalid rows."""
    rng = np.random.default_rng(0)
    components = rng.normal(size=(COMPLETE_ROW_COUNT, len(COMPONENTS)))
    components[:, 4:] = 0
    components[-20:] = components[:20]
    rows = [
        (float(n % 7), *v, float(n % 5), int(v[0] + v[1] > 1.6))
        for n, v in enumerate(components.tolist())
    ]
    rows += [
        (None, *rows[0][1:]),
        (*rows[0][:-2], NAN, 1),
        (*rows[0][:-1], None),
        (*rows[0][:-1], 2),
    ]
    rows_with_ids = [(3 * index, *row) for index, row in enumerate(rows)]
    return write_tables(
        tmp_path_factory.mktemp("planted"), card_transactions=rows_with_ids
    )


@pytest.fixture
def short_boosting(monkeypatch):
    """Limit boosting to 8 trees, since the default 300 require 300 scans regardless of row count."""
    monkeypatch.setattr(
        classifiers, "boosted_trees", partial(classifiers.boosted_trees, trees=8)
    )


@pytest.fixture(scope="module")
def split(spark, planted):
    return fraud.stratified_split(spark, planted).toPandas()


def test_stratified_split_preserves_fraud_rate(split):
    test_pdf = split[split.split_name == "test"]
    assert sorted(split.row_id) == list(range(0, 3 * COMPLETE_ROW_COUNT, 3))
    assert len(test_pdf) == math.ceil(COMPLETE_ROW_COUNT / 5)
    assert test_pdf.is_fraud.sum() == math.floor(
        len(test_pdf) * split.is_fraud.mean() + 0.5
    )


def test_approximate_quantiles_are_within_rank_error_bound(spark, planted):
    payments_pdf = stored(planted, "card_transactions").to_pandas()
    estimates = fraud.feature_quantiles_approx(spark, planted).collect()
    assert len(estimates) == 4 * (len(COMPONENTS) + 1)
    for feature, percentile, count, estimate in estimates:
        values = np.sort(payments_pdf[feature].dropna())
        assert count == len(values)
        assert (
            np.abs(
                np.flatnonzero(values == estimate) + 1 - count * percentile / 100
            ).min()
            <= 0.001 * count + 1
        )
