"""Five weighted finite-state transducers over a clause's word tags, and their composition.

Each transducer is deterministic, starts in state 0 and emits one symbol per input symbol. It is defined by a
transition function that maps a state and an input to the next state, the output and the rules applied on that arc.
Each rule has one weight, and weights multiply along the cascade. The cascade emits ``ABUSE``, ``SLIGHT`` or
``THREAT`` with a context-dependent weight for each abusive phrase, and ``END`` with the clause-level multiplier.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Sequence
from dataclasses import dataclass
from enum import IntEnum, IntFlag, auto
from itertools import accumulate

import numpy as np

Tag = IntEnum(
    "Tag",
    "OTHER INSULT AMBIGUOUS MILD VIOLENCE DOOM INTENT TARGET DETERMINER OBJECT_OR_DETERMINER QUANTIFIER LINK NEGATION "
    "REPORT QUOTE UNQUOTE PAUSE END ABUSE SLIGHT THREAT",
    start=0,
)


class Rule(IntFlag):
    STACKED = auto()
    DECLARED = auto()
    BARE = auto()
    NEGATED = auto()
    REPORTED = auto()
    UNAIMED = auto()
    TARGETED = auto()


PLAIN = Rule(0)
# Rule weights before training, in `Rule` definition order.
PRIOR_WEIGHTS = (1.25, 2.0, 0.4, 0.1, 0.1, 0.2, 2.0)
# Indicator matrix with one row per rule bitmask and one column per rule.
RULE_SETS = np.arange(2 ** len(Rule))[:, None] >> np.arange(len(Rule)) & 1

Arc = tuple[Hashable, Tag, Rule]
Transducer = Callable[[Hashable, Tag], Arc]

# Words that also have benign uses are AMBIGUOUS if the labels identify them as insults, and MILD otherwise.
INSULTS = (Tag.INSULT, Tag.AMBIGUOUS, Tag.MILD)
# A clause must contain at least one of these tags to match.
TRIGGERS = (*INSULTS, Tag.VIOLENCE, Tag.DOOM)
PHRASES = (Tag.ABUSE, Tag.SLIGHT, Tag.THREAT)
# Tags allowed between a verb and its target, as in "kill all of you" or "hurt your family".
GAP = (Tag.QUANTIFIER, Tag.DETERMINER)
# Number of following words that an intent marker or a negation applies to.
SCOPE = 3


def rule_set_weights(weights: Sequence[float]) -> np.ndarray:
    """Return the product of the rule weights for every rule bitmask."""
    return np.prod(np.power(weights, RULE_SETS), axis=1)


def insults(previous: Tag, tag: Tag) -> Arc:
    """Tag insults as abusive phrases and upweight consecutive ones.

    Mild or ambiguous insults after a determiner ("the trash", "your trash") are treated as literal and downweighted.
    """
    if tag not in INSULTS:
        return (
            {Tag.DETERMINER: tag, Tag.PAUSE: previous}.get(tag, Tag.OTHER),
            tag,
            PLAIN,
        )
    if previous == Tag.INSULT:
        return Tag.INSULT, Tag.ABUSE, Rule.STACKED
    if previous == Tag.DETERMINER and tag != Tag.INSULT:
        return Tag.INSULT, Tag.ABUSE, Rule.UNAIMED
    return Tag.INSULT, Tag.SLIGHT if tag == Tag.MILD else Tag.ABUSE, PLAIN


def threats(state: Hashable, tag: Tag) -> Arc:
    """Match ``[INTENT ...] VIOLENCE GAP* TARGET`` (I'll hurt you) and ``TARGET INTENT ... DOOM`` (you must die)."""
    pending_rule, after_target, intent_scope, target_is_subject = state or (
        PLAIN,
        False,
        0,
        False,
    )
    if pending_rule and tag in GAP:
        return state, tag, PLAIN
    if pending_rule and tag == Tag.TARGET:
        return 0, Tag.THREAT, pending_rule
    if tag == Tag.DOOM and target_is_subject:
        return 0, Tag.THREAT, Rule.DECLARED
    if tag == Tag.INTENT:
        return (PLAIN, False, SCOPE, target_is_subject or after_target), tag, PLAIN
    if tag == Tag.VIOLENCE:
        return (
            (Rule.DECLARED if intent_scope else Rule.BARE, False, intent_scope, False),
            tag,
            PLAIN,
        )
    after_target = tag == Tag.TARGET or (after_target and tag == Tag.QUANTIFIER)
    return (
        (
            PLAIN,
            after_target,
            max(intent_scope - 1, 0),
            target_is_subject and intent_scope > 1,
        ),
        tag,
        PLAIN,
    )


def negations(words_left: int, tag: Tag) -> Arc:
    """Downweight phrases in a negation's scope. A comma ends the scope, and phrase words do not count toward it."""
    if tag in (Tag.NEGATION, Tag.PAUSE):
        return SCOPE if tag == Tag.NEGATION else 0, tag, PLAIN
    if tag in (*PHRASES, *GAP, Tag.VIOLENCE):
        return words_left, tag, Rule.NEGATED if words_left and tag in PHRASES else PLAIN
    return max(words_left - 1, 0), tag, PLAIN


def reported_speech(reported: int, tag: Tag) -> Arc:
    """Downweight phrases after a reporting verb or an opening quote, up to a closing quote."""
    if tag in (Tag.REPORT, Tag.QUOTE, Tag.UNQUOTE):
        return int(tag != Tag.UNQUOTE), tag, PLAIN
    return reported, tag, Rule.REPORTED if reported and tag in PHRASES else PLAIN


def targets(addressed: int, tag: Tag) -> Arc:
    """Upweight clauses that mention a person, and downweight a ``SLIGHT`` with no preceding target."""
    if tag == Tag.END:
        return 0, tag, Rule.TARGETED if addressed else PLAIN
    rules = Rule.UNAIMED if tag == Tag.SLIGHT and not addressed else PLAIN
    return int(addressed or tag in (Tag.TARGET, Tag.THREAT)), tag, rules


@dataclass(frozen=True)
class CompiledTransducer:
    """A transducer stored as transition tables indexed by state and input tag."""

    next_state: list[list[int]]
    output: np.ndarray
    rules: np.ndarray

    def run(self, tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the output symbol and the applied rules for each input tag."""
        transitions = self.next_state
        visited = accumulate(
            tags.tolist(), lambda state, tag: transitions[state][tag], initial=0
        )
        states = np.fromiter(visited, np.intp, len(tags))
        return self.output[states, tags], self.rules[states, tags]


def compose(*transducers: Transducer) -> CompiledTransducer:
    """Compose transducers so that each reads the previous one's output, resetting after every ``END``.

    Only reachable state combinations are built.
    """
    start = (0,) * len(transducers)
    state_ids, queue, arcs = {start: 0}, [start], []
    for states in queue:
        for tag in Tag:
            symbol, rules, dest_states = tag, PLAIN, ()
            for transducer, state in zip(transducers, states, strict=True):
                dest_state, symbol, applied_rules = transducer(state, symbol)
                rules = rules | applied_rules
                dest_states = (*dest_states, dest_state)
            dest_states = start if tag == Tag.END else dest_states
            if dest_states not in state_ids:
                state_ids[dest_states] = len(state_ids)
                queue.append(dest_states)
            arcs.append((state_ids[dest_states], symbol, rules))
    next_state, output, rules = (
        np.reshape(column, (-1, len(Tag))) for column in zip(*arcs, strict=True)
    )
    return CompiledTransducer(next_state.tolist(), output, rules)


def abuse_grammar() -> CompiledTransducer:
    return compose(insults, threats, negations, reported_speech, targets)
