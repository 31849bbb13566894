"""Item co-occurrence counts, and the collaborative-filtering (CF) model that ranks by them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from coplay.operators.joins import join_lookup
from coplay.operators.pairs import (
    CELL_KEY,
    PAIR_KEY,
    Histories,
    Selection,
    leaders_by_weight,
    can_reach_top_k,
)
from coplay.operators.plays import baskets
from coplay.operators.ranking import top_neighbors
from coplay.operators.stats import distinct_users
from coplay.operators.tallies import sum_counts_by_key
from coplay.settings import DEFAULT_TOP_K
from coplay.sources.scratch import materialize

# Every row of the driver item pairs with every row of the also item that has a non-null play count.
CO_COUNT = {"co_count": ("copies", "counted")}


def count_copies(plays: DataFrame) -> DataFrame:
    """Count the rows (``copies``) and non-null play counts (``counted``) per ``user_id, item_id``."""
    return plays.groupBy(*CELL_KEY).agg(
        count("*").alias("copies"), count("play_count").alias("counted")
    )


def to_cells(plays: DataFrame, sign: int = 1) -> DataFrame:
    """Project rows to the :func:`count_copies` schema without aggregating; use ``sign=-1`` for deletions."""
    counted = col("play_count").isNotNull().cast("long") * sign
    return plays.select(
        *CELL_KEY, lit(sign).cast("long").alias("copies"), counted.alias("counted")
    )


class PlayMatrix(Histories):
    """A user-item matrix with duplicate keys aggregated into the weights from :func:`count_copies`.

    Its :attr:`items` also include ``row_count`` (rows with a non-null play count) and ``squared_copies``.
    """

    def __init__(self, plays: DataFrame, other_items: DataFrame | None = None) -> None:
        item_aggs = [
            F.sum("counted").alias("row_count"),
            F.sum(F.pow("copies", 2)).alias("squared_copies"),
        ]
        super().__init__(plays, item_aggs, count_copies, other_items)


def drop_self_pairs(pairs: DataFrame) -> DataFrame:
    """Drop self-pairs and pairs with a null item id."""
    return pairs.filter(col("driver_item_id") != col("also_item_id"))


def filter_min_cooccurrence(pairs: DataFrame, min_count: int = 1) -> DataFrame:
    """Keep the pairs whose ``co_count`` is at least ``min_count``."""
    if min_count < 1:
        raise ValueError(f"min_count must be at least 1, got {min_count}")
    return pairs.filter(col("co_count") >= min_count)


def pair_counts(matrix: PlayMatrix, min_count: int = 1) -> DataFrame:
    """Compute :func:`cooccurrence` from an existing :class:`PlayMatrix`."""
    # A single user can contribute more than 1 to a pair's count only through duplicate rows.
    leaders = (lambda cells: cells.filter("copies > 1")) if min_count > 1 else None
    sums = matrix.pair_sums(
        CO_COUNT,
        leaders=leaders,
        keep=lambda pairs: filter_min_cooccurrence(pairs, min_count),
    )
    return sums.select(*PAIR_KEY, "co_count")


def cooccurrence(plays: DataFrame, min_count: int = 1) -> DataFrame:
    """Return ``driver_item_id, also_item_id, co_count`` for every ordered pair of items with a user in common.

    Row pairs are counted, so duplicate rows multiply the count. The also item's row must have a
    non-null play count, but its value is ignored.
    """
    return pair_counts(PlayMatrix(plays), min_count)


def rank_by_count(pairs: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Rank precomputed pair counts into CF lists: ``driver_item_id, also_item_id, co_count, rank``."""
    return top_neighbors(pairs.select(*PAIR_KEY, "co_count"), "co_count", k)


def top_k_selector(sum_col: str, k: int, min_sum: int = 1) -> Selection:
    """Build a ``keep`` filter for :meth:`Histories.pair_sums`: the top ``k`` pairs per driver item by ``sum_col``."""
    return lambda pairs: top_neighbors(
        pairs.filter(can_reach_top_k(k) & (col(sum_col) >= min_sum)), sum_col, k
    )


def top_k_pair_counts(
    matrix: PlayMatrix, k: int, min_count: int = 1, drivers: DataFrame | None = None
) -> DataFrame:
    """Compute :func:`cf_top_k` from an existing :class:`PlayMatrix`, keeping all :meth:`Histories.pair_sums` columns."""
    keep = top_k_selector("co_count", k, max(1, min_count))
    return matrix.pair_sums(
        CO_COUNT,
        drivers=drivers,
        leaders=leaders_by_weight(k, "counted"),
        top_k=True,
        keep=keep,
    )


def cf_top_k(
    plays: DataFrame,
    k: int = DEFAULT_TOP_K,
    min_count: int = 1,
    drivers: DataFrame | None = None,
) -> DataFrame:
    """Return the top ``k`` neighbours by :func:`cooccurrence` for every item, or each ``item_id`` in ``drivers``."""
    return top_k_pair_counts(PlayMatrix(plays), k, min_count, drivers).select(
        *PAIR_KEY, "co_count", "rank"
    )


def shared_user_top_k(interactions: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Build CF lists from any ``user_id, item_id`` table, ranked by distinct ``shared_users``."""
    keep = top_k_selector("shared_users", k)
    lists = Histories(interactions, fold=baskets).pair_sums(
        leaders=leaders_by_weight(k), top_k=True, keep=keep
    )
    return lists.select(*PAIR_KEY, "shared_users", "rank")


def cooccurrence_delta(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``driver_item_id, also_item_id, delta`` for the pair counts affected by changes to user histories.

    Both arguments use the :func:`count_copies` schema and may have several rows per user and item.
    ``cells`` is the previous state; the materialized ``changes`` are added to it, negative for deletions.
    Unaffected users are filtered out first and two unchanged cells are never paired, so one new play
    costs two passes over its user's history.
    """
    previous = join_lookup(
        cells, materialize(distinct_users(changes)), "user_id", "left_semi"
    )
    previous = previous.withColumns(
        {"old_copies": col("copies"), "old_counted": col("counted")}
    )
    weights = sum_counts_by_key(
        [previous, changes],
        CELL_KEY,
        ["copies", "counted", "old_copies", "old_counted"],
    )
    sums = Histories(weights).pair_sums(
        {**CO_COUNT, "old_count": ("old_copies", "old_counted")},
        involving=(col("copies") != col("old_copies"))
        | (col("counted") != col("old_counted")),
    )
    return sums.select(
        *PAIR_KEY, (col("co_count") - col("old_count")).alias("delta")
    ).filter(col("delta") != 0)
