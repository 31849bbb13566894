"""The probability-ratio (NB) model.

A pair is scored if its count ``c`` exceeds a fraction of the driver item's row count. With ``n`` users of
the also item and ``N`` users in total, its score is ``adjust_p = (c / n) / ((N - c) / N)``. This
favours items whose users mostly have the driver item too, whereas CF favours popular items.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from coplay.functions.numbers import safe_divide
from coplay.operators.cooccurrence import CO_COUNT, PlayMatrix
from coplay.operators.joins import (
    hash_bucket_count,
    join_by_hash,
    mark_possible_matches,
    union_all,
)
from coplay.operators.pairs import PAIR_KEY, Selection
from coplay.operators.ranking import top_k_per_group, top_neighbors
from coplay.operators.stats import driver_thresholds, nb_threshold
from coplay.settings import DEFAULT_TOP_K, THRESHOLD_FACTOR
from coplay.sources.scratch import materialize_compact

SCORE_COLUMNS = [
    *PAIR_KEY,
    "co_count",
    "item_users",
    "total_users",
    "p_y",
    "p_n",
    "adjust_p",
]


def exceeds_threshold(threshold: Column) -> Column:
    """Return whether ``co_count`` is strictly above a threshold, compared as 32-bit floats."""
    return col("co_count").cast("float") > threshold


def filter_above_threshold(pairs: DataFrame) -> DataFrame:
    """Return the pairs whose ``co_count`` is above their ``threshold``."""
    return pairs.filter(exceeds_threshold(col("threshold")))


def attach_item_stats(
    pairs: DataFrame,
    audiences: DataFrame,
    thresholds: DataFrame,
    num_buckets: int | None = None,
) -> DataFrame:
    """Add the driver item's ``threshold`` and the also item's ``item_users`` to materialized pair counts.

    The threshold is joined first, so that a filter on it runs before the second join. If ``num_buckets``
    is the :func:`hash_bucket_count` of all items, neither join shuffles the pairs.
    """
    cutoffs = thresholds.select(col("item_id").alias("driver_item_id"), "threshold")
    user_counts = audiences.select(col("item_id").alias("also_item_id"), "item_users")
    joined = join_by_hash(
        join_by_hash(pairs, cutoffs, "driver_item_id", num_buckets),
        user_counts,
        "also_item_id",
        num_buckets,
    )
    return joined.select(*pairs.columns, "item_users", "threshold")


def probability_ratios(pairs: DataFrame) -> DataFrame:
    """Add ``p_y``, ``p_n`` and ``adjust_p`` to pairs with ``co_count``, ``item_users`` and ``total_users``.

    No smoothing is applied: the score is null if the count equals the user total and negative if
    duplicate rows push it higher. The order of the divisions matters, because rounding affects ties.
    """
    probabilities = {
        "p_y": safe_divide("co_count", "item_users"),
        "p_n": safe_divide(col("total_users") - col("co_count"), "total_users"),
    }
    return pairs.withColumns(probabilities).withColumn(
        "adjust_p", safe_divide("p_y", "p_n")
    )


def score_pair_sums(sums: DataFrame, matrix: PlayMatrix) -> DataFrame:
    """Compute :func:`probability_ratios` for the output of ``matrix.pair_sums``."""
    totals = {
        "item_users": col("also_users").cast("long"),
        "total_users": lit(matrix.shape.users).cast("long"),
    }
    return probability_ratios(sums.withColumns(totals))


def _prefilter_by_threshold(pairs: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return a superset of the pairs above their threshold, without shuffling the pairs.

    Most pairs have a count of 1, which only passes a threshold below 1.
    """
    low_threshold_items = thresholds.filter(col("threshold") < 1).select(
        col("item_id").alias("driver_item_id")
    )
    return (
        mark_possible_matches(pairs, low_threshold_items, "driver_item_id")
        .filter("co_count > 1 OR _possible")
        .drop("_possible")
    )


def score_pair_counts(
    pairs: DataFrame, items: DataFrame, total_users: int, factor: float
) -> DataFrame:
    """Compute :func:`nb_scores` from materialized pair counts and each item's ``item_users`` and ``row_count``."""
    thresholds = driver_thresholds(items, factor)
    num_buckets = hash_bucket_count(items, "item_id")
    candidates = _prefilter_by_threshold(pairs, thresholds)
    if num_buckets is None:
        candidates = materialize_compact(candidates)
    filtered = filter_above_threshold(
        attach_item_stats(candidates, items, thresholds, num_buckets)
    )
    return probability_ratios(
        filtered.withColumn("total_users", lit(total_users).cast("long"))
    ).select(*SCORE_COLUMNS)


def ratio_leaders(matrix: PlayMatrix, k: int) -> Selection:
    """Build a selector for the items that can reach an NB top-k list through a single history.

    Among items with the same count in a history, those with the fewest users score highest, and a
    greater count only raises a score while it stays below the user total. By Cauchy-Schwarz, that is
    guaranteed for two items whose ``squared_copies`` are each below the total, so all other items are always selected.
    """

    def select_leaders(cells: DataFrame) -> DataFrame:
        may_reach_total = col("squared_copies") >= matrix.shape.users
        rarest = top_k_per_group(
            cells.filter(~may_reach_total),
            ["user_id", "counted"],
            -col("item_users"),
            "item_id",
            k + 1,
        )
        return union_all([cells.filter(may_reach_total), rarest])

    return select_leaders


def score_matrix(
    matrix: PlayMatrix,
    factor: float,
    drivers: DataFrame | None = None,
    leaders: Selection | None = None,
    rank: Selection = lambda scores: scores,
) -> DataFrame:
    """Score the pairs above their threshold, including the driver item's ``row_count`` and ``threshold``.

    Pairs are filtered, scored and passed through ``rank`` in the partition that aggregates them. See
    :meth:`Histories.pair_sums` for ``drivers``, and for the ``leaders`` of top-k lists.
    """

    def default_leaders(cells: DataFrame) -> DataFrame:
        return cells.filter(
            (col("copies") > 1) | (nb_threshold("row_count", factor) < 1)
        )

    return matrix.pair_sums(
        CO_COUNT,
        drivers=drivers,
        carry={"row_count": col("row_count")},
        leaders=leaders or default_leaders,
        top_k=leaders is not None,
        audiences=True,
        keep=lambda sums: rank(
            score_pair_sums(
                filter_above_threshold(driver_thresholds(sums, factor)), matrix
            )
        ),
    )


def nb_scores(
    plays: DataFrame,
    factor: float = THRESHOLD_FACTOR,
    keep: Selection = lambda scores: scores,
) -> DataFrame:
    """Return every pair above its driver item's threshold, with its score and the underlying counts and ratios.

    ``keep`` filters the scores in the partition that computes them, on encoded ids. Grouping by pair needs no shuffle there.
    """
    matrix = PlayMatrix(plays)
    # Decoding shuffles the pairs if the id lookup is too large to broadcast, so drop the ratios and recompute them after.
    counts = score_matrix(
        matrix, factor, rank=lambda scores: keep(scores).select(*PAIR_KEY, "co_count")
    )
    return score_pair_sums(counts, matrix).select(*SCORE_COLUMNS)


def rank_by_ratio(scores: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Rank precomputed scores into NB top-k lists: ``driver_item_id, also_item_id, co_count, adjust_p, rank``."""
    return top_neighbors(
        scores.select(*PAIR_KEY, "co_count", "adjust_p"), "adjust_p", k
    )


def nb_top_k(
    plays: DataFrame,
    k: int = DEFAULT_TOP_K,
    factor: float = THRESHOLD_FACTOR,
    drivers: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``k`` :func:`nb_scores` for every item, or only for those in ``drivers``."""
    matrix = PlayMatrix(plays)
    neighbors = score_matrix(
        matrix,
        factor,
        drivers,
        ratio_leaders(matrix, k),
        lambda scores: rank_by_ratio(scores, k),
    )
    return neighbors.select(*PAIR_KEY, "co_count", "adjust_p", "rank")


def dedupe_scores(scores: DataFrame) -> DataFrame:
    """Deduplicate scores by pair and counts, for tables combined from overlapping runs."""
    return scores.dropDuplicates([*PAIR_KEY, "co_count", "item_users", "total_users"])
