"""Test the random forest implementation for large training sets against MLlib."""

import numpy as np
import pyarrow as pa
import pytest

from foresift.operators import classifiers
from foresift.session import MODEL_LIMIT_SETTING
from tests.support import roc_auc


@pytest.fixture
def no_room_per_row_and_tree(spark):
    spark.conf.set(MODEL_LIMIT_SETTING, "1000")
    yield
    spark.conf.unset(MODEL_LIMIT_SETTING)


def make_training_df(spark, x, y):
    return spark.createDataFrame(pa.table({**dict(zip("abcd", x.T.copy())), "y": y}))


@pytest.mark.usefixtures("no_room_per_row_and_tree")
def test_low_memory_forest_matches_mllib_auc_and_importances(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(4000, 4))
    y = (x[:, 0] ** 2 + x[:, 1] + rng.normal(0, 0.5, 4000) > 2).astype(int)
    training_set = classifiers.build_training_set(
        make_training_df(spark, x[:3000], y[:3000]), list("abcd"), "y"
    )
    estimator = classifiers.build_random_forest(trees=40, max_depth=5)
    test_df = make_training_df(spark, x[3000:], y[3000:])
    mllib_estimator = estimator.copy().setCacheNodeIds(False)
    low_memory_forest, mllib_forest = (
        classifiers.FittedClassifier.fit(est, training_set)
        for est in (estimator, mllib_estimator)
    )
    assert mllib_forest.model.getNumTrees == 40
    assert (len(low_memory_forest.trees.roots), low_memory_forest.trees.depth) == (
        40,
        5,
    )
    aucs = [
        roc_auc(*model.score(test_df, "p").select("y", "p").toPandas().to_numpy().T)
        for model in (low_memory_forest, mllib_forest)
    ]
    assert aucs[0] == pytest.approx(aucs[1], abs=0.01)
    assert low_memory_forest.importances() == pytest.approx(
        mllib_forest.importances(), abs=0.06
    )
