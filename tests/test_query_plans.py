"""Test physical plan properties that results on small datasets cannot reveal."""

import re

from foresift.plans import fraud, movies
from foresift.plans.fraud.models import load_scoring_model
from foresift.plans.fraud.scoring import score_payments
from foresift.sources.tables import read_table


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def count_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}", plan, re.MULTILINE))


def test_scan_uses_column_pruning_and_predicate_pushdown(spark, tiny, capsys):
    plan = get_query_plan(fraud.hourly_fraud_rate(spark, tiny), capsys)
    assert "ReadSchema: struct<elapsed_s:double,is_fraud:int>" in plan
    assert "In(is_fraud, [0,1])" in plan


def test_filtered_scoring_avoids_shuffle_and_evaluates_udf_once(spark, tiny, capsys):
    scored_df = score_payments(
        read_table(spark, tiny, "incoming_transactions"),
        load_scoring_model(spark, tiny),
    )
    plan = get_query_plan(scored_df.filter("prediction = 1"), capsys)
    assert (
        count_operators(plan, "Exchange"),
        count_operators(plan, "ArrowEvalPython"),
    ) == (0, 1)


def test_rating_deduplication_uses_hash_aggregate(spark, tiny, capsys):
    plan = get_query_plan(movies.movie_rating_stats(spark, tiny), capsys)
    assert (count_operators(plan, "Exchange"), count_operators(plan, "Sort")) == (2, 0)
    assert "partial_min_by(rating" in plan and "min_by(rated_at" not in plan
