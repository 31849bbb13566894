"""Toxicity scoring with a weighted lexicon.

Each text is normalized with ``fold``, then a single Aho-Corasick pass finds all terms and exception phrases.
The weights of terms not covered by an exception are summed, scaled by text length and converted to
a probability. Scoring reads each text once, without truncation, and requires no shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice, product

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from coplay.llm.batches import limit_arrow_batch_size
from coplay.llm.folding import fold, strip_accents

THRESHOLD = 0.5

# Log-odds for a text with no matching terms.
BIAS = -4.0

_MAX_SPELLINGS = 256


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, and exception phrases within which term matches are ignored.

    Entries match whole words, or word prefixes if they end in ``*``. A weight of 52 flags a 10-word text
    as toxic, and a weight of 145 flags a 100-word text. Matching is accent-insensitive, except for
    terms listed in ``literal``.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    literal: frozenset[str] = frozenset()


# Common English insults and abuse, with exceptions for benign phrases that contain an insulting word.
ENGLISH_LEXICON = Lexicon(
    weights={
        **dict.fromkeys(
            [
                "bastard*",
                "cretin*",
                "dimwit*",
                "idiot*",
                "imbecile*",
                "moron*",
                "scumbag*",
            ],
            60.0,
        ),
        **dict.fromkeys(
            ["asshole*", "bitch*", "dickhead*", "dumbass*", "fuck*", "piece of shit"],
            100.0,
        ),
        **dict.fromkeys(["hope you die", "kill yourself", "motherfuck*"], 200.0),
    },
    exceptions=(
        "circus clown*",
        "clown fish",
        "idiot light*",
        "idiot proof",
        "idiot savant*",
        "pond scum",
        "soap scum",
        "take out the trash",
        "trash bag*",
        "trash bin*",
        "trash can",
        "trash cans",
    ),
)


def length_scale(normalized: str) -> float:
    """Return the length normalization factor. It decays more slowly than 1/length, so abuse is harder to dilute."""
    return (normalized.count(" ") + 1 + 20) ** -0.75


def _spelling_variants(term: str) -> Iterator[str]:
    """Generate a term's normalized, space-delimited match patterns, including leetspeak variants with 1 for i or l."""
    if not (normalized := fold(term)):
        raise ValueError(f"a term needs a letter or a digit, got {term!r}")
    spellings = product(
        *(letter + "1" if letter in "il" else letter for letter in normalized)
    )
    suffix = "" if term.endswith("*") else " "
    return (
        f" {''.join(spelling)}{suffix}"
        for spelling in islice(spellings, _MAX_SPELLINGS)
    )


class LexiconMatcher:
    """Matches all terms and exception phrases with a single Aho-Corasick automaton."""

    def __init__(
        self,
        terms: Sequence[str],
        exceptions: Sequence[str],
        literal: Collection[str] = (),
    ) -> None:
        self._automaton = ahocorasick.Automaton()
        for term_index, term in [
            *enumerate(terms),
            *((None, phrase) for phrase in exceptions),
        ]:
            for pattern in _spelling_variants(term):
                key = strip_accents(pattern)
                self._automaton.add_word(
                    key,
                    [
                        *self._automaton.get(key, ()),
                        (term_index, pattern, term in literal),
                    ],
                )
        self._automaton.make_automaton()

    def count(self, normalized: str) -> Counter:
        """Count matches in normalized text by term index, excluding those fully covered by exception phrases."""
        text = f" {normalized} "
        hits, exception_mask = [], bytearray(len(text))
        for end_index, matches in (
            self._automaton.iter(strip_accents(text)) if len(self._automaton) else ()
        ):
            for term_index, pattern, is_literal in matches:
                start, length = end_index + 2 - len(pattern), len(pattern.strip())
                if term_index is None:
                    exception_mask[start : start + length] = b"\1" * length
                elif not is_literal or text.startswith(pattern, start - 1):
                    hits.append((term_index, start, start + length))
        return Counter(
            term_index
            for term_index, start, end in hits
            if 0 in exception_mask[start:end]
        )


def toxicity(lexicon: Lexicon, text: Column | str = "text") -> Column:
    """Compute a toxicity score from 0 to 1. Text that is null, empty or has no matching terms scores about 0.02."""
    matcher = LexiconMatcher(list(lexicon.weights), lexicon.exceptions, lexicon.literal)
    weights = list(lexicon.weights.values())

    def score_text(normalized: str) -> float:
        total_weight = sum(
            weights[term_index] * hits
            for term_index, hits in matcher.count(normalized).items()
        )
        return (1 + math.tanh((BIAS + total_weight * length_scale(normalized)) / 2)) / 2

    def score_batch(texts):
        return pa.array(
            [score_text(fold(value.as_py())) for value in texts], pa.float64()
        )

    return arrow_udf(score_batch, "double")(make_valid_utf8(text))


def drop_toxic(
    docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows scoring below ``threshold``, with their original columns. Each text is scored independently."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.filter(toxicity(lexicon) < threshold)
