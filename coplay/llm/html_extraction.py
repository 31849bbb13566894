"""Main text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, WWW 2009).

Words have positive scores and tags have negative scores. A token's score is the sum of its feature
weights, each the log-odds on labelled pages that a token with that feature is part of the main text.
A linear scan then finds the maximum-sum span. Each page is processed whole, with no shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, when, xxhash64

from coplay.llm.html_tokens import Token, tokenize
from coplay.settings import RANDOM_SEED

MAX_TRAINING_PAGES = 5000

# Prior feature weights. Tags that are common in body text get only a small penalty.
_TEXT_TAGS = "inline br p h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd table thead tbody tr td th".split()
_PRIORS = {
    "word": 1.0,
    "word in a": 0.1,
    "tag": -5.0,
    "tag a": -1.5,
    "marked": 5.0,
    "unmarked": -5.0,
}
_PRIORS |= {f"tag {name}": -0.2 for name in _TEXT_TAGS}
_PRIOR_TOKENS = 5

# Scores are clipped to enforce their sign and to stop a feature seen in only one class from dominating.
_LEAST_SCORE = 0.02
_BEST_WORD = 1.0
_WORST_TAG = -25.0


def _prior_weight(feature: str) -> float:
    return _PRIORS.get(feature, _PRIORS.get(feature.partition(" ")[0], 0.0))


def _score_token(token: Token, weights: Mapping[str, float]) -> float:
    weight = sum(
        weights[feature] if feature in weights else _prior_weight(feature)
        for feature in token.features
    )
    if token.text is None:
        return max(min(weight, -_LEAST_SCORE), _WORST_TAG)
    return len(token.text.split()) * min(max(weight, _LEAST_SCORE), _BEST_WORD)


def max_sum_subarray(scores: Sequence[float]) -> slice:
    """Return the maximum-sum slice (Kadane's algorithm): the first on ties, or an empty one if no sum is positive."""
    best_span = slice(0, 0)
    best_sum = 0.0
    start = 0
    total = 0.0
    for position, score in enumerate(scores):
        if total <= 0:
            start, total = position, 0.0
        total += score
        if total > best_sum:
            best_span = slice(start, position + 1)
            best_sum = total
    return best_span


def _iter_blocks(tokens: Sequence[Token]) -> Iterator[tuple[str, int, int]]:
    """Yield each block's whitespace-normalized text with the positions of its first and last text runs."""
    for _, group in groupby(enumerate(tokens), key=lambda item: item[1].ends_block):
        runs = [(position, token.text) for position, token in group if token.text]
        if text := " ".join("".join(run for _, run in runs).split()):
            yield text, runs[0][0], runs[-1][0]


def _text_column(
    select_tokens: Callable[[list[Token]], Sequence[Token]], html_col: Column | str
) -> Column:
    def extract_text(pages):
        selected = (select_tokens(tokenize(page.as_py())) for page in pages)
        return pa.array(
            [
                "\n".join(text for text, _, _ in _iter_blocks(tokens))
                for tokens in selected
            ],
            pa.string(),
        )

    return arrow_udf(extract_text, "string")(make_valid_utf8(html_col))


def main_text(weights: Mapping[str, float], html_col: Column | str = "html") -> Column:
    """Extract a page's main text, one block per line in document order.

    Whitespace is normalized and character references are decoded. Returns an empty string for null input
    or a page with only boilerplate. Malformed markup is parsed on a best-effort basis. Rows are processed
    independently, so duplicate rows produce the same text.
    """
    return _text_column(
        lambda tokens: tokens[
            max_sum_subarray([_score_token(token, weights) for token in tokens])
        ],
        html_col,
    )


def label_by_markup(
    pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES, seed: int = RANDOM_SEED
) -> DataFrame:
    """Return ``html, main_text`` for a sample of pages, using their ``<article>`` or ``<main>`` text as the label.

    Samples the ``max_pages`` values of ``page_id`` with the smallest hashes. A page with neither
    element gets an empty label.
    """
    sample_hash = xxhash64(lit(seed), "page_id")
    cutoff = (
        pages.select(sample_hash.alias("draw"))
        .orderBy("draw")
        .limit(max_pages)
        .agg(F.max("draw"))
        .first()[0]
    )
    label = _text_column(
        lambda tokens: [token for token in tokens if "marked" in token.features], "html"
    )
    return pages.filter(sample_hash <= lit(cutoff)).select(
        "html", label.alias("main_text")
    )


def _count_features(page: str | None, label: str | None, counts: Counter) -> None:
    tokens = tokenize(page)
    lines = [
        line
        for line in (" ".join(line.split()) for line in (label or "").split("\n"))
        if line
    ]
    blocks = list(_iter_blocks(tokens))
    # Label lines may also appear elsewhere on the page, so align the label to the span where they are densest.
    label_lines = set(lines)
    region = blocks[
        max_sum_subarray(
            [len(text) if text in label_lines else -len(text) for text, _, _ in blocks]
        )
    ]
    for position, token in enumerate(tokens if region else ()):
        in_main_text = region[0][1] <= position <= region[-1][2]
        for feature in token.features:
            counts[feature, in_main_text] += (
                1 if token.text is None else len(token.text.split())
            )


def fit_weights(labelled_pages: DataFrame) -> dict[str, float]:
    """Fit feature weights from rows with ``html`` and ``main_text`` (one block per line).

    Rows whose label is null, empty or not found in the page are ignored. Unseen features keep their
    prior weight, so empty input leaves all priors in effect. There are about a hundred features.
    """

    def count_partition(batches):
        counts: Counter = Counter()
        for batch in batches:
            for page, label in zip(batch["html"], batch["main_text"]):
                _count_features(page.as_py(), label.as_py(), counts)
        if counts:
            yield pa.record_batch(
                [*map(list, zip(*counts)), list(counts.values())],
                ["feature", "inside", "tokens"],
            )

    pages = labelled_pages.select(
        *(make_valid_utf8(name).alias(name) for name in ("html", "main_text"))
    )
    partial_counts = pages.mapInArrow(
        count_partition, "feature string, inside boolean, tokens long"
    )
    class_totals = (
        F.sum(when(col("inside") == flag, col("tokens")).otherwise(0))
        for flag in (True, False)
    )
    weights = {}
    for feature, n_inside, n_outside in (
        partial_counts.groupBy("feature").agg(*class_totals).collect()
    ):
        prior_factor = math.exp(_prior_weight(feature) / 2)
        weights[feature] = math.log(
            (n_inside + _PRIOR_TOKENS * prior_factor)
            / (n_outside + _PRIOR_TOKENS / prior_factor)
        )
    return weights
