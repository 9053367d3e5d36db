"""Train an n-gram language model and score documents with it.

A model is a folder with the tables ``vocabulary``, ``manifest`` and ``settings``, and one file per trie shard.
No training n-grams are pruned. The model is never broadcast: n-grams are shuffled to the task that memory-maps their
shard, and only a few bytes per n-gram are shuffled back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from foresift.llm.common.arrays import (
    binary_column,
    rebatch_by_bytes,
    flatten_bytes,
    segment_sums,
    lengths_to_offsets,
    concat_ranges,
)
from foresift.llm.common.files import map_arrays, write_arrays
from foresift.llm.common.staging import Staging, write_table
from foresift.llm.language_model.courier import (
    FAN_OUT,
    RESPONSE_SCHEMA,
    ShardExchange,
    ShardRequests,
)
from foresift.llm.language_model.parcels import group_by_shard, pack, unpack
from foresift.llm.language_model.routing import (
    Routing,
    extract_block_ngrams,
    plan_routing,
)
from foresift.llm.language_model.trie import (
    IMPOSSIBLE,
    PROBABILITY_OF,
    SIGNATURE,
    Smoothing,
    TrieShard,
    build_levels,
    quantise,
)
from foresift.llm.language_model.vocabulary import (
    Unigrams,
    count_words,
    build_id_blocks,
    get_document_values,
    build_word_blocks,
)
from foresift.operators.joins import join_lookup
from foresift.sources.storage import (
    as_uri,
    materialize,
    get_shuffle_partitions,
    create_small_dataframe,
)

BLOCK_BYTES = 2**22
_SETTINGS_SCHEMA = (
    "tokens bigint, distinct_tokens bigint, strength double, growth double, ngram_order int, shards bigint, "
    "crowded binary, crowded_counts binary"
)
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class NgramModel:
    """A sharded n-gram model. Tokenisation splits on ASCII whitespace, lowercases A-Z and appends an end token."""

    folder: str
    unigrams: Unigrams
    smoothing: Smoothing
    routing: Routing

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> NgramModel:
        settings = spark.read.parquet(f"{folder}/settings").first()
        hot_prefix_arrays = (
            np.frombuffer(settings[name], "<i8")
            for name in ("crowded", "crowded_counts")
        )
        unigrams = Unigrams(settings.tokens, settings.distinct_tokens)
        smoothing = Smoothing(settings.strength, settings.growth)
        return cls(
            folder,
            unigrams,
            smoothing,
            Routing(settings.ngram_order, settings.shards, *hot_prefix_arrays),
        )

    def score(
        self,
        documents: DataFrame,
        *,
        block_bytes: int = BLOCK_BYTES,
        fan_out: int = FAN_OUT,
    ) -> DataFrame:
        """Compute the log probability and perplexity of each document.

        Returns ``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score`` and ``perplexity``.
        ``score`` is the model's log10 probability of the whole text, and ``base_score`` that of the unquantised
        add-half unigram model alone. ``n_known`` counts the in-vocabulary tokens.

        A null or empty text is scored as a single end token. Duplicate rows are scored separately. Rows with a null id
        and extra columns are ignored, and empty input gives an empty result. Long texts are not truncated.
        """
        with Staging(documents.sparkSession) as staging:
            exchange = ShardExchange(staging, block_bytes, fan_out)
            word_blocks = staging.store(
                build_word_blocks(documents, lit(False), block_bytes)
            )
            vocabulary = staging.spark.read.parquet(f"{self.folder}/vocabulary")
            blocks = staging.store(
                build_id_blocks(word_blocks, vocabulary, self.unigrams, exchange)
            )
            staging.discard(word_blocks)
            return _score_blocks(self, blocks, exchange)


def train_ngram_model(documents: DataFrame, folder: str, **options) -> NgramModel:
    """Train on all rows and save the model to a new ``folder``.

    The options are ``order`` (default 3); ``smoothing``; ``shard_tokens`` and ``block_bytes``, which control memory
    per task; and ``fan_out``, the maximum shard count for using one shuffle instead of two. Duplicate rows are each
    counted. A model trained on empty input assigns probability 1 to every text.
    """
    with Staging(documents.sparkSession) as staging:
        return _train(documents, lit(True), folder, staging, **options)[0]


def train_and_score(
    documents: DataFrame, training: Column, folder: str, **options
) -> DataFrame:
    """Run ``train_ngram_model`` on rows matching ``training``, then ``score`` on all rows, reading each text once."""
    with Staging(documents.sparkSession) as staging:
        return _score_blocks(*_train(documents, training, folder, staging, **options))


def _train(
    documents: DataFrame,
    training: Column,
    folder: str,
    staging: Staging,
    *,
    order: int = 3,
    smoothing: Smoothing = Smoothing(),
    shard_tokens: int = 2**19,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> tuple[NgramModel, DataFrame, ShardExchange]:
    if order < 2:
        raise ValueError("the order must be at least 2")
    spark = staging.spark
    word_blocks = staging.store(build_word_blocks(documents, training, block_bytes))
    exchange = ShardExchange(staging, block_bytes, fan_out)
    vocabulary = write_table(count_words(word_blocks, exchange), f"{folder}/vocabulary")
    unigrams = Unigrams(
        *vocabulary.selectExpr("coalesce(sum(count), 0)", "count(*)").first()
    )
    blocks = staging.store(build_id_blocks(word_blocks, vocabulary, unigrams, exchange))
    staging.discard(word_blocks)
    routing = plan_routing(blocks, vocabulary, unigrams.tokens, order, shard_tokens)
    uri = as_uri(spark, folder)

    def write_shard(requests: pa.Table) -> pa.Table:
        shard = requests["shard"][0].as_py()
        records = unpack(requests["grams"]).reshape(-1, order + 1).T
        levels = build_levels(
            records[:-1],
            records[-1],
            smoothing,
            unigrams.probability,
            routing.corpus_counts,
        )
        return pa.table(
            {
                "shard": [shard],
                "file": [
                    write_arrays(uri, f"shard-{shard:08d}.trie", SIGNATURE, levels)
                ],
            }
        )

    ngram_counts = _send_ngrams(blocks, routing, exchange, for_training=True).parcels
    # Shards are equally sized, so round-robin assignment by id balances the tasks; hash partitioning would not.
    ngram_counts = ngram_counts.withColumn(
        "shard", col("shard").cast("int")
    ).repartitionById(get_shuffle_partitions(spark), "shard")
    write_table(
        ngram_counts.groupBy("shard").applyInArrow(
            write_shard, "shard bigint, file string"
        ),
        f"{folder}/manifest",
    )
    hot_prefix_bytes = (
        array.astype("<i8").tobytes()
        for array in (routing.crowded, routing.crowded_counts)
    )
    settings = (
        *astuple(unigrams),
        *astuple(smoothing),
        order,
        routing.shards,
        *hot_prefix_bytes,
    )
    write_table(
        create_small_dataframe(spark, [settings], _SETTINGS_SCHEMA),
        f"{folder}/settings",
    )
    return NgramModel(folder, unigrams, smoothing, routing), blocks, exchange


def _send_ngrams(
    blocks: DataFrame, routing: Routing, exchange: ShardExchange, *, for_training: bool
) -> ShardRequests:
    """Send each block's deduplicated n-grams to their shards. For training, use only training texts and add counts."""

    def partition_block(block: pa.RecordBatch) -> pa.RecordBatch:
        ngrams, shard_ids, inverse = routing.arrange(
            extract_block_ngrams(block, routing.order, training_only=for_training)
        )
        records = np.column_stack(
            [*ngrams, np.bincount(inverse)] if for_training else ngrams
        )
        unique_shards, offsets = group_by_shard(shard_ids)
        return pa.record_batch(
            {
                "shard": unique_shards,
                "block": pa.repeat(block["block"][0], len(unique_shards)),
                "items": np.diff(offsets),
                "grams": pack(records.ravel(), offsets * records.shape[1]),
            }
        )

    return exchange.send(
        blocks.select("block", "tokens", "n_tokens", "training"),
        partition_block,
        ["grams"],
        routing.shards,
    )


def _score_blocks(
    model: NgramModel, blocks: DataFrame, exchange: ShardExchange
) -> DataFrame:
    routing = model.routing
    staging = exchange.staging
    codes_per_ngram = 2 * model.routing.order - 1
    uri = as_uri(staging.spark, model.folder)
    oov_probability = model.unigrams.probability(0)

    def look_up_ngrams(batches: Batches) -> Batches:
        @lru_cache(maxsize=1)
        def open_shard(file: str | None) -> TrieShard:
            return TrieShard(
                map_arrays(uri, file, SIGNATURE) if file else {}, routing.order
            )

        for batch in rebatch_by_bytes(batches, "grams"):
            for start, end in pairwise(
                group_by_shard(batch["shard"].to_numpy())[1].tolist()
            ):
                shard_batch = batch.slice(start, end - start)
                ngrams = unpack(shard_batch["grams"]).reshape(-1, routing.order).T
                codes = open_shard(shard_batch["file"][0].as_py()).look_up(ngrams)
                _fill_hot_prefixes(model, ngrams, codes)
                payloads = binary_column(
                    codes.ravel(),
                    codes_per_ngram
                    * lengths_to_offsets(shard_batch["items"].to_numpy()),
                )
                yield pa.record_batch(
                    {
                        "block": shard_batch["block"],
                        "shard": shard_batch["shard"],
                        "replies": payloads,
                    }
                )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        inverse = routing.arrange(
            extract_block_ngrams(block, routing.order, training_only=False)
        )[2]
        codes = flatten_bytes(responses.sort_by("shard")["replies"])[0].reshape(
            -1, codes_per_ngram
        )
        scores = _log_probabilities(
            codes.take(inverse, axis=0),
            get_document_values(block, "n_tokens"),
            oov_probability,
        )
        doc_columns = {
            name: get_document_values(block, name)
            for name in ("doc_id", "n_tokens", "n_known", "base_score")
        }
        return pa.table({**doc_columns, "score": scores})

    manifest = staging.spark.read.parquet(f"{model.folder}/manifest")
    shard_requests = _send_ngrams(blocks, routing, exchange, for_training=False)
    requests = join_lookup(shard_requests.parcels, manifest, "shard", "left")
    # Lookups are independent, so a shard with far more lookups than training n-grams can be split across tasks.
    rebalanced = requests.hint("rebalance", "shard").sortWithinPartitions("shard")
    shard_responses = rebalanced.mapInArrow(look_up_ngrams, RESPONSE_SCHEMA)
    responses = staging.store(
        shard_requests.handed_back(
            shard_responses, lambda codes: np.arange(0, len(codes) + 1, codes_per_ngram)
        )
    )
    scores = staging.store(
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(score_block, _SCORE_SCHEMA)
    )
    train_tokens = lit(model.unigrams.tokens).cast("bigint").alias("train_tokens")
    perplexity = F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity")
    return materialize(
        scores.select(
            "doc_id",
            "n_tokens",
            "n_known",
            train_tokens,
            "base_score",
            "score",
            perplexity,
        )
    )


def _fill_hot_prefixes(
    model: NgramModel, ngrams: np.ndarray, codes: np.ndarray
) -> None:
    """Fill in ``codes`` for hot prefixes missing from the shard, using the corpus counts in the routing table.

    A hot prefix is missing from a shard if none of its continuations were routed there.
    """
    for level in range(len(ngrams) - 1):
        rows = np.flatnonzero(codes[:, 2 * level] == IMPOSSIBLE)
        counts = model.routing.corpus_counts(
            ngrams[: level + 1, rows], np.zeros_like(rows)
        )
        rows = rows[counts > 0]
        counts = counts[counts > 0]
        if level:
            probability = model.smoothing.own(
                counts, model.routing.corpus_counts(ngrams[:level, rows], counts)
            )
        else:
            probability = model.unigrams.probability(counts)
        codes[rows, 2 * level], codes[rows, 2 * level + 1] = quantise(
            probability
        ), quantise(model.smoothing.rest(counts))


def _log_probabilities(
    codes: np.ndarray, lengths: np.ndarray, oov_probability: float
) -> np.ndarray:
    """Interpolate from the shortest context to the longest, and sum the log10 probabilities per document.

    Row i of ``codes`` belongs to the n-gram that starts one token before token i, so the token's unigram is in
    row i + 1 and its k-word context is in row i - (k - 1).
    """
    offsets = lengths_to_offsets(lengths)
    positions = concat_ranges(0, lengths)
    unigram_codes = np.roll(codes[:, 0], -1)
    unigram_codes[offsets[1:] - 1] = codes[offsets[:-1], 0]
    probability = np.where(
        unigram_codes == IMPOSSIBLE, oov_probability, PROBABILITY_OF[unigram_codes]
    )
    for lag in range(codes.shape[1] // 2):
        backoff, discounted = (
            PROBABILITY_OF[np.roll(codes[:, column], lag)]
            for column in (2 * lag + 1, 2 * lag + 2)
        )
        probability = np.where(
            positions >= lag, discounted + backoff * probability, probability
        )
    return segment_sums(np.log10(probability), offsets)
