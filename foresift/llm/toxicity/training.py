"""Fit the insult lexicon, grammar rule weights and score calibration from labelled documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    left,
    lit,
    octet_length,
    posexplode,
    xxhash64,
)

from foresift.llm.common.arrays import (
    rebatch_by_bytes,
    flatten_bytes,
    list_column,
    owners,
    run_start_mask,
)
from foresift.llm.common.documents import select_with_id
from foresift.llm.common.shingles import min_hashes, shingle_sets
from foresift.llm.common.staging import Staging
from foresift.llm.toxicity.grammar import PRIOR_WEIGHTS, RULE_SETS, rule_set_weights
from foresift.llm.toxicity.lexicon import STEM_LENGTHS, Lexicon
from foresift.llm.toxicity.scoring import (
    EVIDENCE_FLOOR,
    PRIOR_COEFFICIENTS,
    THRESHOLD,
    ToxicityModel,
    calibration_features,
    split_words,
    valid_text,
)
from foresift.session import MODEL_LIMIT_SETTING, get_model_limit

_MINHASH_BANDS = 8
_MINHASH_SHINGLE_WORDS = 4
_STANDARD_ERRORS = 3.0
_MIN_SEVERITY = 0.35
_COEFFICIENT_PRIOR, _WEIGHT_PRIOR = 1.0, 4.0
_MIN_SLOPE = 0.5
_ENTRY_BYTES = 200

Batches = Iterator[pa.RecordBatch]


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_labelled: int = 100_000,
    seed: int = 42,
) -> ToxicityModel:
    """Fit a toxicity model using ``labels`` (``doc_id``, ``toxic``) for a subset of the documents.

    At most ``max_labelled`` labels are sampled by a seeded hash. Words and stems that are significantly
    overrepresented in toxic texts are added to the lexicon. The rule weights are then fitted jointly with a logistic
    calibration that maps the weight of a text's matched clauses to a probability. Exact and near duplicates are
    removed first; otherwise every rare word in a frequently duplicated toxic text would look like an insult. The
    lexicon size is checked before collecting to the driver, and exceeding the model size limit raises ``ValueError``.

    Null labels are ignored, and a document is toxic if any of its labels is toxic. Returns the default model if
    there are no labels.
    """
    valid_labels_df = select_with_id(
        labels, (col("toxic").cast("int") > 0).alias("toxic")
    ).filter("toxic IS NOT NULL")
    sample_df = valid_labels_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample_df = sample_df.orderBy(xxhash64(lit(seed), "doc_id"), "doc_id").limit(
        max_labelled
    )
    with Staging(documents.sparkSession) as staging:
        labelled_df = staging.store(
            select_with_id(documents, valid_text().alias("text")).join(
                broadcast(sample_df), "doc_id"
            )
        )
        train_df = labelled_df.join(
            broadcast(staging.store(_select_representative_ids(labelled_df, seed))),
            "doc_id",
        )
        lexicon = _learn_lexicon(train_df, staging)
        matches_df = train_df.select(
            "toxic", ToxicityModel(lexicon).matches().alias("found")
        )
        log_length = calibration_features(col("found"))[-1].alias("length")
        examples = (
            matches_df.groupBy(
                col("toxic").cast("double").alias("toxic"), log_length, "found.phrases"
            )
            .count()
            .toArrow()
        )
    return (
        ToxicityModel(lexicon, *_fit_weights(examples))
        if len(examples)
        else ToxicityModel(lexicon)
    )


def _select_representative_ids(labelled_df: DataFrame, seed: int) -> DataFrame:
    """Deduplicate with MinHash LSH, returning each ``doc_id`` that is the smallest in all of its buckets."""

    def compute_bands(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "text"):
            band_keys = min_hashes(
                *shingle_sets(batch["text"], _MINHASH_SHINGLE_WORDS),
                2 * _MINHASH_BANDS,
                seed,
            ).view(np.int64)
            bands = list_column(
                band_keys.ravel(), np.arange(len(batch) + 1) * _MINHASH_BANDS
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "bands": bands})

    bands_df = labelled_df.mapInArrow(
        compute_bands, "doc_id bigint, bands array<bigint>"
    ).select("doc_id", posexplode("bands"))
    min_ids_df = bands_df.groupBy("pos", "col").agg(F.min("doc_id").alias("doc_id"))
    return (
        min_ids_df.groupBy("doc_id")
        .count()
        .filter(col("count") >= _MINHASH_BANDS)
        .select("doc_id")
    )


def _document_frequencies(batches: Batches) -> Batches:
    for batch in rebatch_by_bytes(batches, "text", 2**22):
        data, offsets = flatten_bytes(batch["text"])
        word_starts, vocab, word_ids = split_words(data, offsets)
        text_word_keys = np.sort(
            owners(np.diff(np.searchsorted(word_starts, offsets))) << 32 | word_ids
        )
        text_idx, vocab_idx = np.divmod(
            text_word_keys[run_start_mask(text_word_keys)], 2**32
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_idx]
        counts = (
            np.bincount(indices, minlength=len(vocab))
            for indices in (vocab_idx[is_toxic], vocab_idx)
        )
        yield pa.record_batch([vocab, *counts], ["word", "toxic", "total"])


def _severity(
    n_toxic: Column | float, n_total: Column | float, base_rate: float
) -> Column | float:
    """Return the Wilson lower bound on an entry's toxic rate, rescaled from [``base_rate``, 1] to [0, 1]."""
    z_squared = _STANDARD_ERRORS**2
    margin = (
        _STANDARD_ERRORS
        * (n_toxic / n_total * (n_total - n_toxic) + z_squared / 4) ** 0.5
    )
    return ((n_toxic + z_squared / 2 - margin) / (n_total + z_squared) - base_rate) / (
        1 - base_rate
    )


def _learn_lexicon(train_df: DataFrame, staging: Staging) -> Lexicon:
    sum_exprs = [F.sum("toxic").alias("toxic"), F.sum("total").alias("total")]
    partial_counts_df = train_df.mapInArrow(
        _document_frequencies, "word string, toxic bigint, total bigint"
    )
    words_df = staging.store(partial_counts_df.groupBy("word").agg(*sum_exprs))
    n_toxic, n_total = words_df.agg(*sum_exprs).first()
    if not n_toxic or n_toxic == n_total:
        return Lexicon()
    base_rate = n_toxic / n_total
    stem_lengths_df = words_df.withColumn(
        "letters", explode(lit(list(STEM_LENGTHS)))
    ).filter("letters <= length(word)")
    stems_df = stem_lengths_df.groupBy(left("word", "letters").alias("word")).agg(
        *sum_exprs
    )
    entries_df = words_df.withColumn("is_stem", lit(False)).union(
        stems_df.withColumn("is_stem", lit(True))
    )
    candidates_df = entries_df.filter(
        _severity(col("toxic"), col("total"), base_rate) >= _MIN_SEVERITY
    )
    (size_bytes,) = candidates_df.agg(
        F.sum(octet_length("word") + _ENTRY_BYTES)
    ).first()
    if (size_bytes or 0) > get_model_limit(staging.spark):
        raise ValueError(
            f"the lexicon would take {size_bytes} bytes; raise {MODEL_LIMIT_SETTING} or lower max_labelled"
        )

    # Score each stem only on counts not covered by a more specific entry, to avoid false positives on benign words.
    learned_words = dict(Lexicon().words)
    learned_stems = {}
    covered_counts = defaultdict(lambda: np.zeros(2))
    for entry in sorted(
        candidates_df.collect(),
        key=lambda entry: (entry.is_stem, -len(entry.word), entry.word),
    ):
        counts = np.array([entry.toxic, entry.total]) - (
            covered_counts[entry.word] if entry.is_stem else 0
        )
        if (
            counts[1]
            and (severity := float(_severity(*counts, base_rate))) >= _MIN_SEVERITY
        ):
            table = learned_stems if entry.is_stem else learned_words
            table[entry.word] = max(severity, table.get(entry.word, 0.0))
            for stem in {entry.word[:length] for length in STEM_LENGTHS}:
                covered_counts[stem] += counts
    return Lexicon(learned_words, learned_stems)


def _fit_weights(examples: pa.Table) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """Fit MAP coefficients and rule weights under Gaussian priors, using alternating damped Newton steps."""
    labels, log_length, counts = (
        examples[name].to_numpy() for name in ("toxic", "length", "count")
    )
    phrases = examples["phrases"].combine_chunks()
    example_idx, (rule_set, severity) = phrases.value_parent_indices().to_numpy(), map(
        np.array, phrases.flatten().flatten()
    )
    coefficients, weights = np.array(PRIOR_COEFFICIENTS), np.array(PRIOR_WEIGHTS)

    def sum_evidence(mask: np.ndarray | float = 1.0) -> np.ndarray:
        return np.bincount(
            example_idx,
            severity * rule_set_weights(weights)[rule_set] * mask,
            len(examples),
        )

    def build_features() -> np.ndarray:
        return np.column_stack(
            [
                np.ones(len(examples)),
                np.log(sum_evidence() + EVIDENCE_FLOOR),
                log_length,
            ]
        )

    def newton_step(
        jacobian: np.ndarray, prior_delta: np.ndarray, prior_precision: float
    ) -> np.ndarray:
        probs = (1 + np.tanh(build_features() @ coefficients / 2)) / 2
        gradient = (
            jacobian.T @ (counts * (probs - labels)) + prior_precision * prior_delta
        )
        hessian = (
            jacobian.T * counts * probs * (1 - probs)
        ) @ jacobian + prior_precision * np.eye(len(prior_delta))
        step = np.linalg.solve(hessian, gradient)
        return step / max(1.0, 2 * np.abs(step).max())

    for _ in range(200):
        prev_params = np.append(coefficients, weights)
        coefficients = coefficients - newton_step(
            build_features(), coefficients - PRIOR_COEFFICIENTS, _COEFFICIENT_PRIOR
        )
        coefficients[1] = max(coefficients[1], _MIN_SLOPE)
        evidence_fractions = np.array(
            [sum_evidence(mask) for mask in RULE_SETS[rule_set].T]
        ) / (sum_evidence() + EVIDENCE_FLOOR)
        step = newton_step(
            coefficients[1] * evidence_fractions.T,
            np.log(weights / PRIOR_WEIGHTS),
            _WEIGHT_PRIOR,
        )
        weights = _constrain_weights(weights * np.exp(-step), coefficients)
        if np.abs(np.append(coefficients, weights) - prev_params).max() < 1e-10:
            break
    return tuple(coefficients.round(6).tolist()), tuple(weights.round(6).tolist())


def _constrain_weights(weights: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    """Clip the weights to preserve each rule's intended effect, even for cases missing from the training data.

    A single insult or declared threat against a person exceeds the threshold. A negated, reported or untargeted
    phrase contributes at most half the evidence needed to reach it.
    """
    stacked, declared, bare, negated, reported, unaimed, targeted = weights
    evidence_threshold = (
        np.exp(
            (np.log(THRESHOLD / (1 - THRESHOLD)) - coefficients[0]) / coefficients[1]
        )
        - EVIDENCE_FLOOR
    )
    stacked, declared, targeted = (
        max(stacked, 1),
        max(declared, 1),
        max(targeted, 1, 1.25 * evidence_threshold),
    )
    weight_cap = max(evidence_threshold, 0.01) / 2 / targeted
    negated, reported = (
        min(weight, weight_cap / max(stacked, declared))
        for weight in (negated, reported)
    )
    return np.array(
        [
            stacked,
            declared,
            min(bare, declared),
            negated,
            reported,
            min(unaimed, weight_cap),
            targeted,
        ]
    )
