import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from foresift.llm import jobs
from foresift.llm.common.arrays import argsort_rows
from foresift.llm.common.staging import Staging
from foresift.llm.language_model import NgramModel, train_and_score, train_ngram_model
from foresift.llm.language_model.courier import FAN_OUT, ShardExchange
from foresift.llm.language_model.elias_fano import EliasFano, encode
from foresift.llm.language_model.parcels import pack, unpack, value_offsets
from foresift.llm.language_model.trie import PROBABILITY_OF, Smoothing, quantise
from foresift.llm.sql import UNIGRAM_SCORES_SQL
from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    run_sql,
)
from tests.support import assert_tables_equal, collect_sorted_rows

END = b"\n"
NUMBERS = st.lists(
    st.integers(0, 300) | st.integers(0, 2**62), min_size=1, max_size=300
)


@settings(deadline=None, database=None)
@given(NUMBERS, NUMBERS)
def test_elias_fano_access_and_successor(values, targets):
    values, targets = np.sort(values), np.array(targets + values)
    sequence = EliasFano(encode(values))
    indices, is_exact_match = sequence.successor(targets)
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_exact_match.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_handles_small_and_large_lookup_batches():
    rng = np.random.default_rng(1)
    values = np.cumsum((rng.zipf(1.5, 20_000) - 1) % 10**6)
    sequence = EliasFano(encode(values))
    for num_lookups in (0, 20, 50_000):
        indices = rng.integers(len(values), size=num_lookups)
        targets = values[indices] + rng.integers(2, size=num_lookups)
        assert (sequence[indices] == values[indices]).all()
        assert (
            sequence.successor(targets)[0] == np.searchsorted(values, targets)
        ).all()
        assert (sequence.successor(targets)[1] == np.isin(targets, values)).all()


def test_elias_fano_size_is_near_information_theoretic_bound():
    values = np.sort(np.random.default_rng(0).integers(0, 2**26, 2**16))
    assert 8 * encode(values).nbytes / len(values) < 10 + 2.1


@settings(deadline=None, database=None)
@given(NUMBERS)
def test_packed_integers_round_trip_and_argsort_rows_matches_lexsort(values):
    values = np.array(values)
    assert (
        unpack(pack(values, np.array([0, 0, len(values) // 2, len(values)]))).tolist()
        == values.tolist()
    )
    for columns in (
        [values % 3, values % 2**40, values[::-1] % 2**40],
        [values % 2, values],
    ):
        assert argsort_rows(*columns).tolist() == np.lexsort(columns[::-1]).tolist()


class ReferenceModel:
    """Reference implementation of the n-gram model using in-memory counts."""

    def __init__(
        self,
        texts,
        order,
        quantiser=lambda p: PROBABILITY_OF[quantise(p)] if p else 0.0,
    ):
        self.order = order
        self.rounded = quantiser
        self.grams = Counter()
        self.contexts = Counter()
        for text in texts:
            for context, word in self.events(text):
                for start in range(len(context) + 1):
                    self.grams[*context[start:], word] += 1
                    self.contexts[context[start:]] += 1
        self.words = [ngram[0] for ngram in self.grams if len(ngram) == 1]

    def events(self, text):
        tokens = (END, *(text or "").encode().lower().split(), END)
        return [
            (tokens[max(n - self.order + 1, 0) : n], tokens[n])
            for n in range(1, len(tokens))
        ]

    def probability(self, context, word):
        estimate = (self.grams[word,] + 0.5) / (
            self.contexts[()] + 0.5 * (len(self.words) + 1)
        )
        estimate = self.rounded(estimate) if self.grams[word,] else estimate
        for start in reversed(range(len(context))):
            if context_count := self.contexts[context[start:]]:
                backoff_mass = Smoothing().reserve(context_count)
                discounted_prob = self.grams[*context[start:], word] / (
                    context_count + backoff_mass
                )
                estimate = (
                    self.rounded(discounted_prob)
                    + self.rounded(backoff_mass / (context_count + backoff_mass))
                    * estimate
                )
        return estimate

    def score(self, text):
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


def make_skewed_rows(start_id, count):
    """Generate documents in which a single bigram accounts for about a third of the words."""
    phrases = ["Of the", *(f"w{n}" for n in range(60))]
    return [
        (n, " ".join(Random(n).choices(phrases, [15] + [1] * 60, k=n % 50)))
        for n in range(start_id, start_id + count)
    ]


def test_smoothed_probabilities_sum_to_one():
    texts = [text for _, text in make_skewed_rows(0, 100)]
    for model, tolerance in (
        (ReferenceModel(texts, 3, float), 1e-12),
        (ReferenceModel(texts, 3), 0.03),
    ):
        for context in [(END,), (b"of", b"the"), (b"w1", b"w2"), (b"new", b"of")]:
            total = sum(
                model.probability(context, word) for word in [*model.words, b"unseen"]
            )
            assert total == pytest.approx(1, abs=tolerance)


def test_shard_exchange_batches_rows_splits_hot_range_and_returns_all_replies(spark):
    num_blocks, num_shards = 120, 400
    item_counts = np.append(num_shards // 2, np.ones(num_shards - 1, int))

    def split_by_shard(block):
        values = block["block"][0].as_py() * 1000 + np.arange(item_counts.sum())
        packed_values = pack(values, np.append(0, item_counts.cumsum()))
        block_ids = pa.repeat(block["block"][0], num_shards)
        return pa.record_batch(
            {
                "shard": np.arange(num_shards),
                "block": block_ids,
                "items": item_counts,
                "numbers": packed_values,
            }
        )

    with Staging(spark) as staging:
        sent = ShardExchange(staging, 8000, fan_out=50).send(
            spark.range(num_blocks).toDF("block"),
            split_by_shard,
            ["numbers"],
            num_shards,
        )
        requests = sent.parcels.toArrow().to_pandas()
        replies_df = sent.parcels.selectExpr("block", "shard", "numbers AS replies")
        replies = (
            sent.handed_back(replies_df, value_offsets)
            .orderBy("block", "shard")
            .toArrow()
        )
    assert (
        requests.groupby("shard")["items"].sum().tolist()
        == (num_blocks * item_counts).tolist()
    )
    assert len(requests) + len(replies) < num_blocks * num_shards / 10
    assert requests["items"].max() < num_blocks * item_counts[0] / 4
    assert (
        unpack(replies["replies"])
        == np.add.outer(
            np.arange(num_blocks) * 1000, np.arange(item_counts.sum())
        ).ravel()
    ).all()


@pytest.mark.parametrize(
    ("order", "fan_out"), [(2, FAN_OUT), (3, FAN_OUT), (4, FAN_OUT), (3, 2)]
)
def test_sharded_scores_match_reference_model(spark, tmp_path, order, fan_out):
    rows = [
        *make_edge_case_rows()[:-1],
        *make_skewed_rows(0, 200),
        *make_skewed_rows(20, 2),
        (1001, make_random_text(0, 4000, 80)),
    ]
    options = {
        "order": order,
        "shard_tokens": 600,
        "block_bytes": 9000,
        "fan_out": fan_out,
    }
    scores_df = train_and_score(
        make_documents_df(spark, rows),
        expr("pmod(doc_id, 4) != 1"),
        str(tmp_path),
        **options,
    )
    reference = ReferenceModel(
        [text for doc_id, text in rows if doc_id % 4 != 1], order
    )
    expected = sorted((doc_id, reference.score(text)) for doc_id, text in rows)
    assert collect_sorted_rows(scores_df.select("doc_id", "score")) == [
        (doc_id, pytest.approx(score)) for doc_id, score in expected
    ]
    shard_sizes = [file.stat().st_size for file in tmp_path.glob("*.trie")]
    assert len(shard_sizes) > 5 and max(shard_sizes) < 1.5 * np.mean(shard_sizes)
    assert len(NgramModel.load(spark, str(tmp_path)).routing.crowded) >= order


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize("fan_out", [FAN_OUT, 2])
def test_saved_model_scores_unseen_documents(spark, tmp_path, fan_out):
    training_rows = make_skewed_rows(0, 60)
    unseen_rows = [*make_skewed_rows(500, 9), *make_edge_case_rows()]
    train_ngram_model(
        make_documents_df(spark, training_rows), str(tmp_path), shard_tokens=30
    )
    scores_df = NgramModel.load(spark, str(tmp_path)).score(
        make_documents_df(spark, unseen_rows), fan_out=fan_out
    )
    reference = ReferenceModel([text for _, text in training_rows], 3)
    expected = {doc_id: reference.score(text) for doc_id, text in unseen_rows}
    assert dict(scores_df.select("doc_id", "score").collect()) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "never trained")]], ids=["no-rows", "no-training-rows"]
)
@pytest.mark.parametrize("fan_out", [FAN_OUT, 0])
def test_empty_training_set(spark, tmp_path, rows, fan_out):
    scores_df = train_and_score(
        make_documents_df(spark, rows), lit(False), str(tmp_path), fan_out=fan_out
    )
    assert collect_sorted_rows(scores_df) == [
        (doc_id, 3, 0, 0, 0.0, 0.0, 1.0) for doc_id, _ in rows
    ]


def test_job_baseline_matches_sql_and_model_outperforms_it_on_held_out_documents(
    spark, small
):
    scores_df = jobs.lm_scoring(spark, small)
    assert_tables_equal(
        scores_df.drop("score", "perplexity"), run_sql(UNIGRAM_SCORES_SQL, small)
    )
    model_score, baseline_score = (
        scores_df.where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert baseline_score < 1.05 * model_score < 0
