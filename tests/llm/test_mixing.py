from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import explode, lit, xxhash64

from foresift.llm import jobs
from foresift.llm.mixing import UNKNOWN, Level, allocate_leaf_budgets, mix_sources
from foresift.sources.storage import create_small_dataframe
from tests.llm.corpora import make_documents_df, make_edge_case_rows
from tests.support import collect_sorted_rows

SCHEMA = "doc_id bigint, text string, source string"


def collect_budgets(spark, supply, levels, total_tokens, epochs=1):
    rows = [(leaf.split("/"), tokens) for leaf, tokens in supply.items()]
    supply_df = create_small_dataframe(spark, rows, "leaf array<string>, supply bigint")
    return {
        "/".join(row.leaf): row.budget
        for row in allocate_leaf_budgets(
            supply_df, levels, total_tokens, epochs
        ).collect()
    }


@pytest.mark.parametrize(
    ("sibling", "cousin", "expected"),
    [
        (900, 900, (10, 290, 300, 400)),
        (40, 900, (10, 40, 550, 400)),
        (40, 50, (10, 40, 50, 900)),
    ],
    ids=["to-the-sibling", "then-to-the-parents-sibling", "then-to-another-domain"],
)
def test_shortfall_is_reallocated_to_nearest_leaves(spark, sibling, cousin, expected):
    supply = {
        "web/en/a": 10,
        "web/en/b": sibling,
        "web/de/c": cousin,
        "books/en/d": 5000,
    }
    levels = [
        Level("domain", {"web": 0.6, "books": 0.4}),
        Level("lang"),
        Level("source"),
    ]
    assert collect_budgets(spark, supply, levels, 1000) == dict(zip(supply, expected))


def test_budgets_match_greedy_per_token_allocation(spark):
    rng = Random(0)
    supply = {f"s{n}": rng.randrange(1, 400) for n in range(30)}
    weights = {name: rng.choice([0.1, 1, 3.7]) for name in supply}
    allocated = Counter()
    for _ in range(7001):
        available_sources = (
            name for name in supply if allocated[name] < 2 * supply[name]
        )
        allocated[
            min(
                available_sources,
                key=lambda name: (allocated[name] + 0.5) / weights[name],
            )
        ] += 1
    actual = collect_budgets(spark, supply, [Level("source", weights)], 7001, epochs=2)
    assert sum(actual.values()) == 7001 and all(
        abs(actual[name] - allocated[name]) <= 1 for name in supply
    )


def test_excluded_leaf_adds_no_capacity_and_budget_is_capped_at_capacity(spark):
    levels = [Level("domain"), Level("source", {"spam": 0})]
    assert collect_budgets(
        spark, {"a/spam": 900, "a/x": 10, "b/y": 70}, levels, 10**15, epochs=3
    ) == {"a/x": 30, "b/y": 210}


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_each_leaf_samples_prefix_of_shuffled_epochs(spark):
    rows = [
        (n, "word " * (n % 17), "rare" if n % 10 == 0 else "hot") for n in range(400)
    ]
    options = {"levels": [Level("source")], "total_tokens": 1800, "max_epochs": 4}
    mixed_df = mix_sources(make_documents_df(spark, rows, SCHEMA), **options)
    assert collect_sorted_rows(mixed_df) == collect_sorted_rows(
        mix_sources(make_documents_df(spark, rows[::-1] + rows[:9], SCHEMA), **options)
    )

    epochs_df = create_small_dataframe(spark, rows, SCHEMA).withColumn(
        "epoch", explode(lit([0, 1, 2, 3]))
    )
    remaining_budget = {"rare": 900, "hot": 900}
    expected = []
    for row in epochs_df.orderBy(
        "epoch", xxhash64(lit(42), "epoch", "doc_id")
    ).collect():
        if tokens_taken := min(len(row.text.split()) + 1, remaining_budget[row.source]):
            remaining_budget[row.source] -= tokens_taken
            expected.append((row.doc_id, row.epoch, tokens_taken))
    assert collect_sorted_rows(
        mixed_df.select("doc_id", "epoch", "tokens_taken")
    ) == sorted(expected)
    assert max(epoch for _, epoch, _ in expected) == 2


def test_counts_tokens_in_edge_case_rows_and_maps_null_source_to_unknown_leaf(spark):
    mixed_df = mix_sources(
        make_documents_df(
            spark, [(*row, None) for row in make_edge_case_rows()], SCHEMA
        ),
        [Level("source")],
    )
    expected = [
        (doc_id, [UNKNOWN], len((text or "").encode().split()) + 1)
        for doc_id, text in make_edge_case_rows()
    ]
    assert (
        collect_sorted_rows(mixed_df.select("doc_id", "leaf", "tokens_taken"))
        == expected
    )


def test_empty_table(spark):
    assert mix_sources(
        make_documents_df(spark, [], SCHEMA), [Level("source")]
    ).isEmpty()


def test_job_matches_domain_weights(spark, small):
    tokens_by_domain = (
        jobs.source_mixing(spark, small).toPandas().groupby("domain").tokens_taken.sum()
    )
    assert (tokens_by_domain / tokens_by_domain.sum()).to_dict() == pytest.approx(
        jobs.DOMAIN_WEIGHTS, abs=1e-5
    )
