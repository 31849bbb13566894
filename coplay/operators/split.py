"""User-level holdout splits, and seed/target splits of the held-out histories."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit, when

from coplay.functions.hashing import HASH_RANGE, draw, seeded_hash_int
from coplay.operators.joins import (
    fits_broadcast,
    join_lookup,
    mark_possible_matches,
    split_hot_keys,
    union_all,
)
from coplay.operators.plays import greatest_counts, drop_null_ids
from coplay.operators.ranking import number_by_ranges, number_by_window, number_rows
from coplay.operators.stats import distinct_users
from coplay.settings import HOLDOUT_FRACTION, MAX_HOLDOUT_USERS, RANDOM_SEED, SEED_RATIO
from coplay.sources.scratch import materialize

OrderBy = Sequence[Column | str] | None
Deduplicator = Callable[[DataFrame], DataFrame]


def sample_users(
    users: DataFrame, fraction: float = HOLDOUT_FRACTION, seed: int = RANDOM_SEED
) -> DataFrame:
    """Return the rows of about ``fraction`` of the users. Selection depends only on the seed and the user id."""
    return users.filter(seeded_hash_int(seed, "user_id") < fraction * HASH_RANGE)


def limit_users(
    users: DataFrame, n: int = MAX_HOLDOUT_USERS, seed: int = RANDOM_SEED
) -> DataFrame:
    """Sample ``n`` rows uniformly from a table with one row per user, or return all rows if there are fewer."""
    return users.orderBy(draw(seed, "user_id"), "user_id").limit(n)


def sample_holdout_users(
    plays: DataFrame,
    fraction: float = HOLDOUT_FRACTION,
    n: int = MAX_HOLDOUT_USERS,
    seed: int = RANDOM_SEED,
) -> DataFrame:
    """Sample about ``fraction`` of the users, capped at ``n``. Only the sampled rows are shuffled."""
    return limit_users(distinct_users(sample_users(plays, fraction, seed)), n, seed)


def sample_panel(
    plays: DataFrame, n: int = MAX_HOLDOUT_USERS, seed: int = RANDOM_SEED
) -> DataFrame:
    """Sample ``n`` users uniformly, regardless of activity, and return them with their ``row_count``."""
    users = (
        plays.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(count("*").alias("row_count"))
    )
    return limit_users(users, n, seed)


def _match_users(plays: DataFrame, user_ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join plays to distinct users. If there are too many to broadcast, shuffle only possible matches."""
    if fits_broadcast(user_ids):
        return join_lookup(plays, user_ids, "user_id", how).select(*plays.columns)
    marked = mark_possible_matches(plays, user_ids, "user_id")
    # Use an outer join: Spark would push a semi or anti join below the bitmap join, and so shuffle every row.
    joined = join_lookup(
        marked.filter("_possible"),
        user_ids.withColumn("_listed", lit(True)),
        "user_id",
        "left",
    )
    filtered = joined.filter(
        "_listed" if how == "left_semi" else "_listed IS NULL"
    ).select(*plays.columns)
    return (
        filtered
        if how == "left_semi"
        else marked.filter("_possible IS NOT TRUE").drop("_possible").union(filtered)
    )


def holdout_rows(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Return all rows of the given users. Nulls and duplicates in ``users`` are ignored."""
    return _match_users(plays, materialize(distinct_users(users)), "left_semi")


def training_rows_anti(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Return all rows except :func:`holdout_rows`, keeping those with a null user."""
    return _match_users(plays, materialize(distinct_users(users)), "left_anti")


def training_rows_not_in(plays: DataFrame, users: DataFrame) -> DataFrame:
    """Return the rows whose user is not in ``users``, with SQL ``NOT IN`` null semantics.

    An empty list keeps every row and a null in the list keeps none. Spark's own ``NOT IN`` always
    broadcasts the list, so those two cases are handled first and the rest is an anti join.
    """
    user_ids = materialize(users.select("user_id").distinct())
    total_count, non_null_count = user_ids.agg(count("*"), count("user_id")).first()
    if total_count == 0:
        return plays
    if non_null_count < total_count:
        return plays.filter(lit(False))
    return _match_users(plays.filter(col("user_id").isNotNull()), user_ids, "left_anti")


def user_holdout_split(
    plays: DataFrame,
    fraction: float = HOLDOUT_FRACTION,
    n: int = MAX_HOLDOUT_USERS,
    seed: int = RANDOM_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Split plays into ``(training, holdout)``, keeping all of a user's rows in the same split."""
    split = HoldoutSplit(plays, sample_holdout_users(plays, fraction, n, seed))
    return split.training, split.holdout


def number_history(
    plays: DataFrame,
    order_by: OrderBy = None,
    seed: int = RANDOM_SEED,
    number_fn: Callable[..., DataFrame] = number_rows,
) -> DataFrame:
    """Add each row's ``position`` in its user's history, and the user's row count as ``n_items``.

    The default is a seeded random order. Ordering by item would put the small ids, which win all
    tie-breaks in the models, among the seeds, and so bias every evaluation.
    """
    order = order_by or [draw(seed, "user_id", "item_id"), "item_id", "play_count"]
    numbered = number_fn(plays, "user_id", order)
    return numbered.select(
        *plays.columns, col("position").cast("int"), col("group_size").alias("n_items")
    )


def attach_history_position(
    plays: DataFrame,
    order_by: OrderBy = None,
    seed: int = RANDOM_SEED,
    fold: Deduplicator = greatest_counts,
) -> DataFrame:
    """Deduplicate plays and apply :func:`number_history`, so that an item has one position per user.

    ``fold`` groups the rows by user and item. Both steps share one shuffle, except for very long histories.
    """
    regular_rows, hot_rows, num_partitions = split_hot_keys(
        drop_null_ids(plays), "user_id"
    )
    cells = fold(regular_rows.repartition(num_partitions, "user_id"))
    order = order_by or [draw(seed, "user_id", "item_id"), "item_id"]
    parts = [number_history(cells, order, seed, number_by_window)]
    if hot_rows is not None:
        parts.append(
            number_history(materialize(fold(hot_rows)), order, seed, number_by_ranges)
        )
    value_cols = cells.drop("user_id", "item_id").columns
    return union_all(parts).select(
        "user_id", "item_id", "n_items", *value_cols, "position"
    )


def split_seed_target(
    holdout: DataFrame,
    ratio: float = SEED_RATIO,
    order_by: OrderBy = None,
    seed: int = RANDOM_SEED,
    fold: Deduplicator = greatest_counts,
) -> DataFrame:
    """Label the first ``ratio`` of each user's items as ``seed`` and the rest as ``target``, in a ``half`` column."""
    half = when(col("position") <= col("n_items") * ratio, "seed").otherwise("target")
    return attach_history_position(holdout, order_by, seed, fold).withColumn(
        "half", half
    )


def select_half(halves: DataFrame, half: str) -> DataFrame:
    """Select the ``seed`` or ``target`` rows from the output of :func:`split_seed_target`."""
    return halves.filter(col("half") == half).drop("half")


def seed_half(
    holdout: DataFrame,
    ratio: float = SEED_RATIO,
    order_by: OrderBy = None,
    seed: int = RANDOM_SEED,
) -> DataFrame:
    """Return the seed items used as model input. A user with only one item has no seeds."""
    return select_half(split_seed_target(holdout, ratio, order_by, seed), "seed")


def target_half(
    holdout: DataFrame,
    ratio: float = SEED_RATIO,
    order_by: OrderBy = None,
    seed: int = RANDOM_SEED,
) -> DataFrame:
    """Return the target items used as ground truth."""
    return select_half(split_seed_target(holdout, ratio, order_by, seed), "target")


class HoldoutSplit:
    """A training/holdout split of plays for evaluation, defined by a panel of held-out users.

    Attributes:
        training: The rows of users outside the panel, and those with a null user.
        holdout: The rows of users in the panel.
    """

    def __init__(self, plays: DataFrame, panel: DataFrame) -> None:
        user_ids = materialize(distinct_users(panel))
        self.training = _match_users(plays, user_ids, "left_anti")
        self.holdout = _match_users(plays, user_ids, "left_semi")

    @cached_property
    def halves(self) -> DataFrame:
        """The materialized :func:`split_seed_target` output for the holdout rows."""
        return materialize(split_seed_target(self.holdout))

    @property
    def seeds(self) -> DataFrame:
        """The seed items used as model input."""
        return select_half(self.halves, "seed")

    @property
    def targets(self) -> DataFrame:
        """The target items used as ground truth."""
        return select_half(self.halves, "target")
