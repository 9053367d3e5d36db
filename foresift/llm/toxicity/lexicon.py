"""Lexicon that maps words to the grammar's input tags."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from foresift.llm.toxicity.grammar import INSULTS, Tag

STEM_LENGTHS = range(4, 9)

# Closed-class words in English, German, French and Spanish. Words are split at apostrophes, hence "t" and "ll".
FUNCTION_WORDS = {
    Tag.TARGET: (
        "you yourself he him she they them du dich dir euch tu toi vous tú usted eres "
        "family wife husband mother father son daughter kids children"
    ),
    Tag.DETERMINER: "the your his their my our dein deine deinen votre vos",
    Tag.OBJECT_OR_DETERMINER: "her",
    Tag.QUANTIFIER: "all both each every any single last one of whole entire",
    Tag.LINK: "a an and or but if when because with for in on at to too now again today tonight tomorrow",
    Tag.INTENT: "will ll gonna going shall should must deserve deserves werde sollst vais voy",
    Tag.VIOLENCE: "kill murder hurt stab shoot strangle punch torture töte töten tuer matar",
    Tag.DOOM: "die suffer rot burn bleed sterben verrecken crever mourir morir",
    Tag.NEGATION: "not t never no nobody neither nor hardly nicht kein keine nie pas jamais nunca",
    Tag.REPORT: "said says wrote writes called quoted claimed reported shouted sagte nannte dit dijo llamó",
}
# Built-in insults, available without training. The mild ones also have benign uses.
SEED_INSULTS = "idiot idiots moron morons imbecile scum scumbag asshole bastard dumbass trottel arschloch connard idiota"
MILD_INSULTS = "stupid dumb loser losers jerk pathetic worthless disgusting trash clown dumm stupide estúpido"
MILD_SEVERITY = 0.6


@dataclass(frozen=True)
class Lexicon:
    """Insult severities, looked up by exact match (``words``) or prefix match (``stems``)."""

    words: Mapping[str, float] = field(
        default_factory=lambda: dict.fromkeys(SEED_INSULTS.split(), 1.0)
    )
    stems: Mapping[str, float] = field(default_factory=dict)

    def classify(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the tag and severity of each lowercase word.

        The most specific entry takes precedence. Words that are not insults get a severity of 1.
        """
        severity = np.zeros(len(words))
        for length in sorted(set(map(len, self.stems))):
            _look_up(pc.utf8_slice_codeunits(words, 0, length), self.stems, severity)
        _look_up(words, self.words, severity)
        is_mild = pc.is_in(words, pa.array(MILD_INSULTS.split())).to_numpy(
            zero_copy_only=False
        )
        tags = np.array([Tag.OTHER, Tag.INSULT, Tag.MILD, Tag.AMBIGUOUS], np.uint8)[
            (severity > 0) + 2 * is_mild
        ]
        _look_up(
            words,
            {
                word: tag
                for tag, tag_words in FUNCTION_WORDS.items()
                for word in tag_words.split()
            },
            tags,
        )
        return tags, np.where(
            np.isin(tags, INSULTS), np.maximum(severity, is_mild * MILD_SEVERITY), 1.0
        )


def _look_up(words: pa.Array, table: Mapping[str, float], out: np.ndarray) -> None:
    indices = (
        pc.index_in(words, pa.array(list(table), pa.string())).fill_null(-1).to_numpy()
    )
    out[indices >= 0] = np.fromiter(table.values(), out.dtype, len(table))[
        indices[indices >= 0]
    ]
