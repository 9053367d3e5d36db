"""Score documents by running the grammar over their clauses, without a shuffle."""

from __future__ import annotations

import string
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, log, log1p, make_valid_utf8

from foresift.functions.numeric import sigmoid
from foresift.llm.common.arrays import (
    rebatch_by_bytes,
    flatten_bytes,
    list_column,
    concat_ranges,
)
from foresift.llm.common.documents import select_with_id, text_bytes
from foresift.llm.common.words import lower_ascii, marked_spans, substrings
from foresift.llm.toxicity.grammar import (
    INSULTS,
    PHRASES,
    PRIOR_WEIGHTS,
    TRIGGERS,
    CompiledTransducer,
    Tag,
    abuse_grammar,
    rule_set_weights,
)
from foresift.llm.toxicity.lexicon import Lexicon

# Default coefficients for `calibration_features`: one plain insult in a short text scores just above the threshold.
PRIOR_COEFFICIENTS = (0.5, 2.5, -0.5)
THRESHOLD = 0.7
# Added to the evidence to avoid log(0) for texts with no matches.
EVIDENCE_FLOOR = 0.25

_NO_TOKEN = 255
_IN_WORD = np.isin(
    np.arange(256), [*(string.ascii_letters + string.digits).encode(), *range(128, 256)]
)
_ENDS_CLAUSE = np.isin(np.arange(256), list(b".!?;\n"))
_EVIDENCE_SCHEMA = "evidence double, n_clauses bigint, n_words bigint, phrases array<struct<rules: bigint, severity: double>>"


def calibration_features(matches: Column) -> list[Column]:
    """Return the logistic calibration features: intercept, log evidence and log-scaled word count."""
    return [
        lit(1.0),
        log(matches["evidence"] + EVIDENCE_FLOOR),
        log1p(matches["n_words"] / 100),
    ]


@dataclass(frozen=True)
class ToxicityModel:
    """Scores text toxicity from 0 to 1. The default model covers a few common insults; ``fit_toxicity`` learns more."""

    lexicon: Lexicon = field(default_factory=Lexicon)
    coefficients: tuple[float, ...] = PRIOR_COEFFICIENTS
    weights: tuple[float, ...] = PRIOR_WEIGHTS
    threshold: float = THRESHOLD

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score``, ``predicted``, ``n_clauses`` and ``evidence`` for each row.

        ``n_clauses`` is the number of matched clauses and ``evidence`` is their total weight. The score depends only
        on the text, which is never truncated. Scores at or above the threshold are classified as toxic.

        Null or empty text matches no clauses and is scored as clean. Duplicate rows are scored individually. Rows with
        a null ``doc_id`` and extra columns are ignored. Empty input produces an empty result.
        """
        matches = col("found")
        score = self._probability(matches)
        return select_with_id(documents, self.matches().alias("found")).select(
            "doc_id",
            score.alias("score"),
            (score >= self.threshold).cast("int").alias("predicted"),
            "found.n_clauses",
            "found.evidence",
        )

    def keep_clean(self, documents: DataFrame) -> DataFrame:
        """Filter to rows with a non-null ``doc_id`` and a score below the threshold, leaving them unchanged."""
        return documents.filter("doc_id IS NOT NULL").filter(
            self._probability(self.matches()) < self.threshold
        )

    def matches(self) -> Column:
        """Return a struct of ``evidence``, ``n_clauses``, ``n_words`` and ``phrases`` for the ``text`` column.

        ``phrases`` holds the unweighted evidence: the total ``severity`` for each ``rules`` bitmask.
        """
        lexicon = self.lexicon
        grammar = abuse_grammar()
        weights = rule_set_weights(self.weights)

        def match(texts: pa.Array) -> pa.Array:
            batches = rebatch_by_bytes([pa.record_batch({"text": texts})], "text")
            return pa.concat_arrays(
                [
                    _match_clauses(batch["text"], lexicon, grammar, weights)
                    for batch in batches
                ]
            )

        return arrow_udf(match, _EVIDENCE_SCHEMA)(valid_text())

    def _probability(self, matches: Column) -> Column:
        terms = zip(self.coefficients, calibration_features(matches), strict=True)
        return sigmoid(sum(coefficient * feature for coefficient, feature in terms))


def valid_text() -> Column:
    return make_valid_utf8(text_bytes().cast("string"))


def split_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Split text into alphanumeric words; return start offsets, the lowercased vocabulary and indices into it."""
    in_word = _IN_WORD[data]
    latin1_symbols = np.flatnonzero(data == 0xC2)
    general_punctuation = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    in_word[latin1_symbols[:, None] + np.arange(2)] = False
    in_word[general_punctuation[:, None] + np.arange(3)] = False
    starts, ends, _ = marked_spans(in_word, offsets)
    words = substrings(lower_ascii(data), starts, ends).dictionary_encode()
    return (
        starts,
        pc.utf8_lower(words.dictionary.cast(pa.string())),
        words.indices.to_numpy(),
    )


def _quote_ends(data: np.ndarray) -> np.ndarray:
    """Return the offset of the last byte of each straight double quote, curly double quote and guillemet."""
    positions = []
    for quote_char in '"“”„«»':
        *leading_bytes, last_byte = quote_char.encode()
        ends = np.flatnonzero(data == last_byte)
        for lookback, byte in enumerate(reversed(leading_bytes), 1):
            ends = ends[data[ends - lookback] == byte]
        positions.append(ends)
    return np.concatenate(positions)


def _match_clauses(
    texts: pa.Array, lexicon: Lexicon, grammar: CompiledTransducer, weights: np.ndarray
) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    data = np.insert(data, offsets[1:], ord("\n"))
    offsets = offsets + np.arange(len(offsets))
    word_starts, vocab, word_ids = split_words(data, offsets)
    word_tags, severities = lexicon.classify(vocab)

    byte_tags = np.full(len(data), _NO_TOKEN, np.uint8)
    byte_tags[word_starts] = word_tags[word_ids]
    quote_ends = _quote_ends(data)
    clause_ends = np.flatnonzero(_ENDS_CLAUSE[data])
    byte_tags[quote_ends] = np.where(
        byte_tags[quote_ends + 1] == _NO_TOKEN, Tag.UNQUOTE, Tag.QUOTE
    )
    byte_tags[data == ord(",")], byte_tags[clause_ends] = Tag.PAUSE, Tag.END

    candidate_clauses = np.unique(
        np.searchsorted(
            clause_ends, word_starts[np.isin(word_tags, TRIGGERS)[word_ids]]
        )
    )
    clause_starts = np.concatenate([[0], clause_ends + 1])[candidate_clauses]
    token_offsets = concat_ranges(
        clause_starts, clause_ends[candidate_clauses] + 1 - clause_starts
    )
    token_offsets = token_offsets[byte_tags[token_offsets] != _NO_TOKEN]
    tags = byte_tags[token_offsets]
    # Tag "her" as a possessive determiner if the next word could be a noun or an adjective, otherwise as a target.
    ambiguous_idx = np.flatnonzero(tags == Tag.OBJECT_OR_DETERMINER)
    tags[ambiguous_idx] = np.where(
        np.isin(tags[ambiguous_idx + 1], (Tag.OTHER, *INSULTS)),
        Tag.DETERMINER,
        Tag.TARGET,
    )
    output, rules = grammar.run(tags)

    phrase_idx = np.flatnonzero(np.isin(output, PHRASES))
    end_idx = np.flatnonzero(output == Tag.END)
    clause_idx = np.searchsorted(end_idx, phrase_idx)
    clause_to_text = np.searchsorted(offsets, clause_starts, "right") - 1
    applied_rules = rules[phrase_idx] | rules[end_idx[clause_idx]]
    group_keys, group_idx = np.unique(
        clause_to_text[clause_idx] * len(weights) + applied_rules, return_inverse=True
    )
    severity = np.bincount(
        group_idx,
        severities[word_ids[np.searchsorted(word_starts, token_offsets[phrase_idx])]],
    ).astype(float)
    text_idx, rule_set = np.divmod(group_keys, len(weights))
    totals = pa.record_batch(
        {"rules": rule_set, "severity": severity}
    ).to_struct_array()
    columns = {
        "evidence": np.bincount(
            text_idx, severity * weights[rule_set], len(texts)
        ).astype(float),
        "n_clauses": np.bincount(
            clause_to_text[np.unique(clause_idx)], minlength=len(texts)
        ),
        "n_words": np.diff(np.searchsorted(word_starts, offsets)),
        "phrases": list_column(
            totals, np.searchsorted(text_idx, np.arange(len(offsets)))
        ),
    }
    return pa.record_batch(columns).to_struct_array()
