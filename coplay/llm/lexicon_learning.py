"""Learn toxicity lexicon terms and their weights from labelled documents.

Spark counts every word and word prefix in a bounded sample, and shortlists those associated with toxic
documents. Greedy forward selection then adds the terms that most increase the likelihood of the labels.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    least,
    left,
    lit,
    log,
    make_valid_utf8,
    regexp_extract_all,
    rtrim,
    sequence,
    transform,
    when,
    xxhash64,
)

from coplay.llm.batches import limit_arrow_batch_size
from coplay.llm.folding import fold
from coplay.llm.toxicity import (
    BIAS,
    ENGLISH_LEXICON,
    Lexicon,
    LexiconMatcher,
    length_scale,
)
from coplay.settings import RANDOM_SEED
from coplay.sources.scratch import materialize, scratch_scope

MAX_LABELS = 30_000

_SHORTEST_STEM, _LONGEST_STEM = 3, 12
_SHORTLIST_SIZE = 3000
_MIN_ODDS_RATIO = 4
_WEIGHT_GRID = 20 * np.sqrt(2) ** np.arange(14)

# In log-likelihood units: the per-term (L0) penalty, the weight (L1) penalty and the significance threshold.
_TERM_PRICE = 7.0
_WEIGHT_PRICE = 0.01
_CONVINCING = 15.0
_NUM_PASSES = 4


class _CandidateTerm(NamedTuple):
    """A term with the indices, labels (1 or -1) and scaled counts of the sampled documents that contain it."""

    term: str
    evidence: float
    documents: np.ndarray
    signs: np.ndarray
    counts: np.ndarray

    def losses(self, logits: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the log loss over this term's documents if it were added to the model at each of ``weights``."""
        return np.logaddexp(
            0, -self.signs * (logits[self.documents] + np.outer(weights, self.counts))
        ).sum(axis=1)


def _min_shingle_hashes(folded: str) -> list[int]:
    """Return the two smallest word-trigram hashes. Near-duplicates almost always share at least one."""
    words = folded.encode().split()
    return heapq.nsmallest(
        2, set(map(zlib.crc32, map(b" ".join, zip(words, words[1:], words[2:]))))
    )


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_labels: int, seed: int
) -> DataFrame:
    """Sample up to ``max_labels`` documents as ``name, toxic, folded``, dropping exact and near-duplicates.

    Without deduplication, every word of a frequently duplicated toxic document would look toxic.
    """

    def preprocess(texts):
        return pa.array(
            [
                {
                    "folded": (folded := fold(text.as_py())),
                    "marks": _min_shingle_hashes(folded),
                }
                for text in texts
            ]
        )

    valid_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    sampled_labels = materialize(
        valid_labels.orderBy(xxhash64(lit(seed), "doc_id"), "toxic").limit(max_labels)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("toxic", "text")
        .distinct()
    )
    prepared = arrow_udf(preprocess, "folded string, marks array<long>")(
        make_valid_utf8("text")
    ).alias("prepared")
    keyed = texts.select(xxhash64("text", "toxic").alias("name"), "toxic", prepared)
    sample = materialize(keyed.select("name", "toxic", "prepared.*"))
    hashes = sample.select("name", "toxic", explode("marks").alias("mark"))
    shared_hashes = (
        hashes.groupBy("toxic", "mark")
        .agg(F.min("name").alias("first"), count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates = hashes.join(broadcast(shared_hashes), ["toxic", "mark"]).filter(
        "name != first"
    )
    return sample.drop("marks").join(
        broadcast(materialize(duplicates.select("name"))), "name", "left_anti"
    )


def _shortlist_terms(sample: DataFrame) -> dict[str, float]:
    """Return terms associated with toxic documents, each with its log-likelihood ratio against the base rate."""
    n_docs, n_toxic = sample.agg(count("*"), count_if("toxic")).first()
    if not 0 < n_toxic < n_docs:
        return {}
    base_rate = n_toxic / n_docs

    def get_prefixes(word: Column) -> Column:
        max_length = greatest(
            least(F.length(word), lit(_LONGEST_STEM)), lit(_SHORTEST_STEM)
        )
        return transform(
            sequence(lit(_SHORTEST_STEM), max_length), lambda length: left(word, length)
        )

    # Keep each word's trailing space, so a prefix ending in a space represents a whole word.
    words = array_distinct(
        regexp_extract_all(concat("folded", lit(" ")), lit("[^ ]+ "), 0)
    )
    stems = sample.select(
        "toxic",
        explode(array_distinct(flatten(transform(words, get_prefixes)))).alias("stem"),
    )
    counts = stems.groupBy("stem").agg(
        count_if("toxic").alias("bad"), count_if(~col("toxic")).alias("good")
    )
    n_pos = col("bad")
    n_neg = col("good")
    stem = col("stem")
    toxic_stems = counts.filter(
        (n_pos >= 2) & (n_pos * (1 - base_rate) >= _MIN_ODDS_RATIO * base_rate * n_neg)
    )
    llr = sum(
        coalesce(k * log(k / (n_pos + n_neg) / p), lit(0))
        for k, p in ((n_pos, base_rate), (n_neg, 1 - base_rate))
    )
    term = when(stem.endswith(" "), rtrim(stem)).otherwise(concat(stem, lit("*")))
    top_stems = toxic_stems.orderBy(llr.desc(), F.length(stem).desc(), stem).limit(
        _SHORTLIST_SIZE
    )
    return dict(top_stems.select(term, llr).collect())


def _build_candidates(
    sample: DataFrame, shortlist: dict[str, float], exceptions: Sequence[str]
) -> list[_CandidateTerm]:
    """Count terms with the matcher used for scoring, keeping the first (longest) of terms with identical counts."""
    terms = list(shortlist)
    matcher = LexiconMatcher(terms, exceptions, literal=shortlist)

    def get_scaled_counts(folded: str) -> list[tuple[int, float]]:
        scale = length_scale(folded)
        return [
            (term_id, hits * scale) for term_id, hits in matcher.count(folded).items()
        ]

    def count_matches(texts):
        return pa.array(
            [get_scaled_counts(text.as_py()) for text in texts],
            pa.map_(pa.int32(), pa.float64()),
        )

    term_counts = explode(arrow_udf(count_matches, "map<int, double>")("folded"))
    hits = sample.select("name", "toxic", term_counts).toArrow()
    hits = hits.sort_by([("key", "ascending"), ("name", "ascending")])
    doc_hashes, toxic, term_ids, counts = (column.to_numpy() for column in hits.columns)
    columns = (
        np.unique(doc_hashes, return_inverse=True)[1],
        np.where(toxic, 1.0, -1.0),
        counts,
    )
    offsets = np.searchsorted(term_ids, np.arange(1, len(terms)))
    unique_candidates: dict[bytes, _CandidateTerm] = {}
    for candidate in map(
        _CandidateTerm,
        terms,
        shortlist.values(),
        *(np.split(column, offsets) for column in columns),
    ):
        unique_candidates.setdefault(
            candidate.documents.tobytes() + candidate.counts.tobytes(), candidate
        )
    return list(unique_candidates.values())


def _initial_logits(candidates: list[_CandidateTerm]) -> np.ndarray:
    return np.full(
        1
        + max(
            (candidate.documents.max(initial=0) for candidate in candidates), default=0
        ),
        BIAS,
    )


def _forward_select(
    candidates: list[_CandidateTerm],
) -> list[tuple[_CandidateTerm, float]]:
    """Run lazy forward selection for a logistic model. Gains rarely increase, so only the top candidate is rescored."""
    logits = _initial_logits(candidates)
    heap = [(-math.inf, index) for index in range(len(candidates))]
    selected = []
    while heap:
        _, index = heapq.heappop(heap)
        candidate = candidates[index]
        penalty = _TERM_PRICE + _WEIGHT_PRICE * _WEIGHT_GRID
        gains = (
            candidate.losses(logits, np.zeros(1))
            - candidate.losses(logits, _WEIGHT_GRID)
            - penalty
        )
        if gains.max() <= 0:
            continue
        if heap and -gains.max() > heap[0][0]:
            heapq.heappush(heap, (-gains.max(), index))
        else:
            selected.append((candidate, _WEIGHT_GRID[gains.argmax()]))
            logits[candidate.documents] += selected[-1][1] * candidate.counts
    return selected


def _merge_and_shrink_weights(
    selected: list[tuple[_CandidateTerm, float]],
) -> dict[str, float]:
    """Merge the terms from all passes into one model, shrinking weights that mainly add loss on non-toxic documents."""
    logits = _initial_logits([candidate for candidate, _ in selected])
    weights = {}
    for candidate, weight in selected:
        logits[candidate.documents] += weight * candidate.counts
    for candidate, weight in reversed(selected):
        trial_weights = _WEIGHT_GRID[_WEIGHT_GRID <= weight]
        costs = (
            candidate.losses(logits, trial_weights - weight)
            + np.log(trial_weights / weight) ** 2
        )
        weights[candidate.term] = float(trial_weights[costs.argmin()])
        logits[candidate.documents] += (
            weights[candidate.term] - weight
        ) * candidate.counts
    return weights


def _is_prefix_match(first: str, second: str) -> bool:
    first = first.rstrip("*")
    second = second.rstrip("*")
    return first.startswith(second) or second.startswith(first)


@scratch_scope()
def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon = ENGLISH_LEXICON,
    max_labels: int = MAX_LABELS,
    seed: int = RANDOM_SEED,
) -> Lexicon:
    """Return ``base`` extended with the words and prefixes that predict toxic documents, in any language.

    Labels with null values or no matching document are ignored, and near-duplicate texts count once.
    No terms are added unless both classes are present.

    Args:
        docs: Rows with ``doc_id`` and ``text``.
        labels: Rows with ``doc_id`` and ``toxic``.
        max_labels: Maximum number of labels to sample. Also bounds all broadcast and collected data.
    """
    limit_arrow_batch_size(docs.sparkSession)
    sample = _sample_labelled_docs(docs, labels, max_labels, seed)
    shortlist = _shortlist_terms(sample)
    candidates = (
        _build_candidates(sample, shortlist, base.exceptions) if shortlist else []
    )
    # Toxic terms co-occur, so one pass finds only some. Later passes exclude those and require significance.
    selected = []
    for _ in range(_NUM_PASSES):
        selected += _forward_select(candidates)
        significant = (c for c in candidates if c.evidence >= _CONVINCING)
        candidates = [
            c
            for c in significant
            if not any(_is_prefix_match(c.term, chosen.term) for chosen, _ in selected)
        ]
    learned_weights = _merge_and_shrink_weights(selected)
    literal_terms = base.literal.union(learned_weights.keys() - base.weights.keys())
    return Lexicon({**base.weights, **learned_weights}, base.exceptions, literal_terms)
