"""Fuzzy-match lexicon terms in a text and score each match as abuse or quotation based on its context."""

import re
from bisect import bisect
from collections.abc import Mapping, Sequence, Set
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from txnrisk.llm.fuzzy_lexicon import FuzzyLexicon, Match

# Letters and digits, plus symbols used as letter substitutes within a word.
_WORD_PATTERN = re.compile(r"[^\W_]+(?:[*@$]+[^\W_]+)*")

# A single-line span in quotation marks, or an email-style quoted line.
_QUOTATION_PATTERN = re.compile(
    r'"[^"\n]*"|„[^„“\n]*“|“[^“”\n]*”|«[^«»\n]*»|^>.*', re.MULTILINE
)

# Context window size, in words on each side of a term.
CONTEXT_WORDS = 5

# Reported-speech cues and second-person pronouns in English, German, French and Spanish.
_REPORTED_SPEECH_WORDS = frozenset(
    "said says called calling wrote quoted shouted word words term insult slur "
    "sagte nannte schrieb wort begriff dit traité écrit mot terme insulte dijo llamó escribió palabra insulto".split()
)
_SECOND_PERSON_WORDS = frozenset(
    "you your yourself du dich dir dein deine tu toi vous tú eres usted".split()
)

# Abuse score discounts for quoted and reported terms (mentioned, not used), and the multiplier for direct address.
_QUOTATION_MARKS_SHOW = 0.8
_REPORTING_SHOWS = 0.6
_ADDRESSED_FACTOR = 1.5


class Hit(NamedTuple):
    """A word that matches a lexicon term. Context determines how its weight is split into `abuse` and `quotation`."""

    start: int
    end: int
    term: str
    edits: int
    abuse: float
    quotation: float


HIT_TYPE = "struct<start: int, end: int, term: string, edits: int, abuse: double, quotation: double>"


def lower_case(text: bytes) -> str:
    """Decode and lowercase UTF-8 text, preserving offsets. Only dotted capital I would expand to two code points."""
    return text.decode(errors="replace").replace("İ", "i").lower()


def split_words(text: str) -> list[str]:
    """Split text into words for lexicon matching."""
    return _WORD_PATTERN.findall(text)


@dataclass(frozen=True)
class Lexicon:
    """Lowercase terms with weights from 0 to 1, and a `harmless` allowlist of fuzzy-match false positives."""

    weights: Mapping[str, float]
    harmless: Set[str] = frozenset()

    @cached_property
    def _automaton(self) -> FuzzyLexicon:
        return FuzzyLexicon(self.weights)

    def __reduce__(self) -> tuple:
        """Pickle without the cached automaton, which each worker rebuilds."""
        return Lexicon, (self.weights, self.harmless)

    def match(self, word: str) -> Match | None:
        """Return the closest exact or fuzzy match for a word, or None if it is allowlisted or unmatched."""
        return None if word in self.harmless else self._automaton.nearest(word)

    def find(self, text: str, words: Sequence[str]) -> list[Hit]:
        """Find all lexicon hits in a lowercase text, given its words from `split_words`."""
        matches = {word: match for word in set(words) if (match := self.match(word))}
        if not matches:
            return []
        quotation_bounds = [
            bound
            for quotation in _QUOTATION_PATTERN.finditer(text)
            for bound in quotation.span()
        ]
        hits = []
        for word_index, word in enumerate(_WORD_PATTERN.finditer(text)):
            if match := matches.get(words[word_index]):
                context = words[
                    max(0, word_index - CONTEXT_WORDS) : word_index + CONTEXT_WORDS + 1
                ]
                abuse, quotation = _score_context(
                    context, bisect(quotation_bounds, word.start()) % 2 == 1
                )
                weight = self.weights[match.term]
                hits.append(
                    Hit(
                        *word.span(),
                        match.term,
                        match.edits,
                        weight * abuse,
                        weight * quotation,
                    )
                )
        return hits


def _score_context(context: Sequence[str], is_quoted: bool) -> tuple[float, float]:
    """Return the (abuse, quotation) weight multipliers for a term in the given context."""
    if not is_quoted and not _SECOND_PERSON_WORDS.isdisjoint(context):
        return _ADDRESSED_FACTOR, 0.0
    is_reported = not _REPORTED_SPEECH_WORDS.isdisjoint(context)
    abuse = (1 - _QUOTATION_MARKS_SHOW * is_quoted) * (
        1 - _REPORTING_SHOWS * is_reported
    )
    return abuse, 1 - abuse
