"""Test that jobs match their reference SQL on edge-case data."""

import inspect

import pytest

from foresift.cli import get_available_jobs
from foresift.plans.fraud import sql as fraud_sql
from foresift.plans.movies import sql as movie_sql
from foresift.plans.predictors import sql as predictor_sql
from foresift.streaming import sql as stream_sql
from tests.support import assert_tables_equal, run_sql

STATEMENTS = {
    name.removesuffix("_SQL").lower(): statement
    for module in (fraud_sql, movie_sql, predictor_sql, stream_sql)
    for name, statement in vars(module).items()
    if name.endswith("_SQL")
}

# An interpolated quartile can fall on an exact half cent, which may be rounded either way.
TOLERANCES = {"amount_stats_by_class": 0.0100001}


@pytest.mark.parametrize(
    "name",
    [
        "fraud_eda_report",
        "transaction_column_profile",
        "tail_risk_lift",
        "fraud_review_queue",
        "ratings_cleaning_report",
        "content_similarity_classes",
        "user_cf_recommend",
        "churn_report",
    ],
)
def test_job_matches_reference_sql_on_empty_tables(spark, empty, name):
    assert_tables_equal(
        get_available_jobs()[name](spark, empty), run_sql(STATEMENTS[name], empty)
    )


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize(
    "name", ["amount_boxplot", "rating_matrix_index", "user_cf_recommend"]
)
def test_job_matches_reference_sql_without_broadcasts(spark, odd, name):
    assert_tables_equal(
        get_available_jobs()[name](spark, odd), run_sql(STATEMENTS[name], odd)
    )
