"""Tests for toxicity scoring. All insults and threats are synthetic test data."""

import math
import re
from pathlib import Path
from random import Random

import numpy as np
import pytest

from foresift.llm import jobs
from foresift.llm.toxicity import ToxicityModel, fit_toxicity, grammar, lexicon
from foresift.llm.toxicity.grammar import INSULTS, Rule, Tag
from foresift.sources.storage import create_small_dataframe
from tests.llm.corpora import (
    make_documents_df,
    huge_text,
    make_edge_case_rows,
    make_random_text,
)
from tests.support import roc_auc, collect_sorted_rows, stored, write_tables

LABELS_SCHEMA = "doc_id bigint, toxic int"
ABUSIVE = [
    "You are an idiot.",
    "YOU STUPID, pathetic clown!",
    "I will kill you",
    "You should just die.",
    "That is not true. You moron!",
    'She wrote "hello" to that “friend”, you idiot',
    "¡Eres un IDIOTA!",
    "I will kill all of you.",
    "No, you idiot!",
    "I will shoot her tomorrow.",
    "We are going to hurt your whole family",
    "You all deserve to suffer.",
]
HARMLESS = [
    "You are not an idiot.",
    "You aren’t stupid",
    "I will never hurt you.",
    "He said you are an idiot.",
    'The word "moron" is rude.',
    "I will kill the process.",
    "Die Katze, die du magst, will die Milch.",
    "Take out the trash. You are kind.",
    "Take out your trash.",
    "Could you take out her trash?",
    "I will shoot her portrait.",
    "I will not hurt any one of you.",
]


def run_transducers_sequentially(tags):
    """Run the five transducers in sequence and return the output symbols and applied rules."""
    symbols = list(tags)
    rules = [grammar.PLAIN] * len(tags)
    for transducer in (
        grammar.insults,
        grammar.threats,
        grammar.negations,
        grammar.reported_speech,
        grammar.targets,
    ):
        state = 0
        for i, tag in enumerate(tags):
            state, symbols[i], applied = transducer(state, symbols[i])
            rules[i] |= applied
            state = 0 if tag == Tag.END else state
    return symbols, rules


def score_clause(clause, model):
    """Score a clause token by token. Supports only lowercase words, commas and straight quotes."""
    tag_by_token = {
        word: tag
        for tag, words in lexicon.FUNCTION_WORDS.items()
        for word in words.split()
    }
    tag_by_token |= dict.fromkeys(
        lexicon.MILD_INSULTS.split(), Tag.MILD
    ) | dict.fromkeys(model.lexicon.words, Tag.INSULT)
    tag_by_token |= {",": Tag.PAUSE, "<": Tag.QUOTE, '"': Tag.UNQUOTE, ".": Tag.END}
    tags = [
        tag_by_token.get(token, Tag.OTHER)
        for token in re.findall(r"\w+|\S", re.sub(r'"(?=\w)', "<", clause) + ".")
    ]
    for i in (i for i, tag in enumerate(tags) if tag == Tag.OBJECT_OR_DETERMINER):
        tags[i] = Tag.DETERMINER if tags[i + 1] in (Tag.OTHER, *INSULTS) else Tag.TARGET
    symbols, rules = run_transducers_sequentially(tags)
    weights = [
        math.prod(
            weight for rule, weight in zip(Rule, model.weights) if rule in applied
        )
        for applied in rules
    ]
    phrase_indices = (
        i for i, symbol in enumerate(symbols) if symbol in grammar.PHRASES
    )
    return weights[-1] * sum(
        weights[i] * (0.6 if tags[i] == Tag.MILD else 1) for i in phrase_indices
    )


def test_composed_transducer_matches_sequential_execution():
    tags = Random(0).choices(list(Tag)[: Tag.END + 1], k=20_000)
    output, rules = grammar.abuse_grammar().run(np.array(tags))
    assert (output.tolist(), rules.tolist()) == run_transducers_sequentially(tags)


def test_evidence_matches_reference_clause_scores(spark):
    words = 'you her your will kill die all of not said idiot trash and cat , , . ! "moron" "'.split()
    texts = [" ".join(Random(seed).choices(words, k=seed % 40)) for seed in range(600)]
    model = ToxicityModel(weights=(1.3, 1.7, 0.5, 0.11, 0.19, 0.23, 2.9))
    actual = (
        model.score(make_documents_df(spark, list(enumerate(texts))))
        .toPandas()
        .sort_values("doc_id")
    )
    clause_scores = [
        [score_clause(clause, model) for clause in re.split("[.!]", text)]
        for text in texts
    ]
    np.testing.assert_allclose(actual.evidence, list(map(sum, clause_scores)))
    assert actual.n_clauses.tolist() == list(map(np.count_nonzero, clause_scores))


@pytest.mark.parametrize("fitted_to", [None, "sf0.01", "sf0.1"])
def test_predictions_depend_on_clause_context(spark, small, record_property, fitted_to):
    model = ToxicityModel()
    if fitted_to:
        data_dir = str(Path(small).with_name(fitted_to))
        corpus_df = jobs.read_corpus_table(spark, data_dir, "documents")
        model = jobs.fit_toxicity_model(corpus_df, data_dir)
        held_out = model.score(
            corpus_df.where(jobs.held_out(jobs.TOXICITY_FOLDS))
        ).toPandas()
        held_out = held_out.merge(stored(data_dir, "labels").to_pandas())
        record_property(
            "held_out_auc",
            auc := roc_auc(held_out.toxic.to_numpy(), held_out.score.to_numpy()),
        )
        assert auc >= 0.96
    scores_df = model.score(
        make_documents_df(spark, list(enumerate(ABUSIVE + HARMLESS)))
    )
    assert [
        row[1] for row in collect_sorted_rows(scores_df.select("doc_id", "predicted"))
    ] == [1] * len(ABUSIVE) + [0] * len(HARMLESS)


def test_edge_case_rows_are_clean_and_long_text_is_not_truncated(spark):
    rows = [
        *make_edge_case_rows(),
        (1, "you idiot"),
        (1, "you idiot"),
        (2, f"{huge_text()}. I will hurt you"),
    ]
    documents_df = make_documents_df(spark, rows)
    scores = ToxicityModel().score(documents_df).toPandas()
    assert len(scores) == len(rows) and scores.score.between(0, 1).all()
    assert sorted(scores.doc_id[scores.n_clauses > 0]) == [1, 1, 2]
    clean_df = ToxicityModel().keep_clean(documents_df)
    assert clean_df.columns == documents_df.columns
    assert sorted(row.doc_id for row in clean_df.collect()) == sorted(
        scores.doc_id[scores.predicted == 0]
    )


def test_learns_insults_without_overfitting_to_near_duplicates(spark):
    def make_text(seed, is_toxic):
        slurs = [
            f"zorg{Random(seed + n).choice('abcdefghijklmnopqrstuvwxyz')}{seed}"
            for n in range(2)
        ]
        return " ".join(
            [make_random_text(seed, 40, 300), *(["blarg", *slurs] if is_toxic else [])]
        )

    rows = [(n, make_text(n, n % 8 == 0), int(n % 8 == 0)) for n in range(400)]
    rows += [
        (
            1000 + n,
            f"{make_text(0, True)} harmless {make_random_text(1, 200, 300)} copy{n}",
            1,
        )
        for n in range(150)
    ]
    labels = [
        *((doc_id, toxic) for doc_id, _, toxic in rows),
        (0, 0),
        (1, None),
        (None, 1),
        (9999, 1),
    ]
    model = fit_toxicity(
        make_documents_df(spark, [row[:2] for row in rows] + make_edge_case_rows()),
        create_small_dataframe(spark, labels, LABELS_SCHEMA),
    )
    assert model.lexicon.words.keys() - ToxicityModel().lexicon.words.keys() == {
        "blarg"
    }
    assert all(stem.startswith("zorg") for stem in model.lexicon.stems)
    unseen_df = make_documents_df(
        spark, [(1, make_text(5001, True)), (2, make_text(5002, False) + " harmless")]
    )
    assert collect_sorted_rows(
        model.score(unseen_df).select("doc_id", "predicted")
    ) == [(1, 1), (2, 0)]


def test_learns_all_insults_in_large_vocabulary(spark):
    harmless, insults = ([f"{prefix}{i}" for i in range(21_000)] for prefix in "hz")
    rows = [
        (n, " ".join(Random(n).sample(insults if n % 2 else harmless, len(insults))))
        for n in range(50)
    ]
    model = fit_toxicity(
        make_documents_df(spark, rows),
        create_small_dataframe(spark, [(n, n % 2) for n in range(50)], LABELS_SCHEMA),
    )
    learned = model.lexicon.words.keys() - ToxicityModel().lexicon.words.keys()
    assert (
        len(learned) == len(insults)
        and learned == set(insults)
        and not model.lexicon.stems
    )
    documents_df = make_documents_df(
        spark, [(1, ". ".join(f"you {word}" for word in insults + harmless))]
    )
    assert model.score(documents_df).first().n_clauses == len(insults)


def test_learns_rule_weight_from_labels(spark):
    def fit_and_predict(bare_threats_are_toxic):
        endings = ["hurt them", "you idiot", "fine", "good"]
        rows = [
            (
                n,
                f"{make_random_text(n, 30, 300)}. {endings[n % 4]}. It did hurt; we saw them",
            )
            for n in range(240)
        ]
        labels = [
            (n, int(n % 4 == 1 or (n % 4 == 0 and bare_threats_are_toxic)))
            for n in range(240)
        ]
        model = fit_toxicity(
            make_documents_df(spark, rows),
            create_small_dataframe(spark, labels, LABELS_SCHEMA),
        )
        return (
            dict(zip(Rule, model.weights))[Rule.BARE],
            model.score(make_documents_df(spark, rows[:1])).first().predicted,
        )

    (strict_weight, strict_pred), (lenient_weight, lenient_pred) = fit_and_predict(
        True
    ), fit_and_predict(False)
    assert (strict_pred, lenient_pred) == (1, 0) and lenient_weight < dict(
        zip(Rule, grammar.PRIOR_WEIGHTS)
    )[Rule.BARE] < strict_weight


def test_fit_on_empty_tables_returns_default_model(spark):
    model = fit_toxicity(
        make_documents_df(spark, []), create_small_dataframe(spark, [], LABELS_SCHEMA)
    )
    assert (
        model == ToxicityModel() and model.score(make_documents_df(spark, [])).isEmpty()
    )


def test_job_is_accurate_on_held_out_set_without_label_leakage(spark, small, tmp_path):
    scores = jobs.toxicity(spark, small).toPandas()
    labels = stored(small, "labels")
    held_out = scores[scores.held_out].merge(labels.to_pandas())
    assert roc_auc(held_out.toxic.to_numpy(), held_out.score.to_numpy()) > 0.9
    assert (held_out.predicted == held_out.toxic).mean() > 0.95
    train_labels = labels.filter(~np.isin(labels["doc_id"], held_out.doc_id))
    data_dir = write_tables(
        tmp_path, documents=stored(small, "documents"), labels=train_labels
    )
    assert jobs.toxicity(spark, data_dir).toPandas().equals(scores)
