"""Generate recommendations from seed items and label each as a hit or a miss.

Each labelled row represents a user, one of their seeds and one entry in that seed's neighbour list.
Lists are not merged per user, and the user's other seeds are not filtered out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, isnull, lit

from coplay.operators.cooccurrence import PlayMatrix, top_k_selector, top_k_pair_counts
from coplay.operators.joins import colocation_task_count, join_lookup, union_all
from coplay.operators.models import ENTRY_COLUMNS, train_models
from coplay.operators.pairs import CELL_KEY, PAIR_KEY, leaders_by_weight
from coplay.operators.ratios import score_matrix, nb_top_k, score_pair_sums
from coplay.operators.rules import ar_top_k
from coplay.operators.split import HoldoutSplit
from coplay.settings import DEFAULT_TOP_K, THRESHOLD_FACTOR, ModelSettings
from coplay.sources.scratch import materialize, materialize_compact


def recommend_for_seeds(lists: DataFrame, seeds: DataFrame) -> DataFrame:
    """Join seeds to the materialized ``lists``, returning ``user_id`` and the list columns per seed and entry."""
    user_drivers = seeds.select("user_id", col("item_id").alias("driver_item_id"))
    return join_lookup(user_drivers, lists, "driver_item_id").select(
        "user_id", *lists.columns
    )


def match_targets(
    recommendations: DataFrame, targets: DataFrame, item_col: str = "also_item_id"
) -> DataFrame:
    """Add ``target_item_id``: the value of ``item_col`` if it is one of the user's targets, otherwise null."""
    lookup = targets.select(
        "user_id",
        col("item_id").alias(item_col),
        col("item_id").alias("target_item_id"),
    )
    return recommendations.join(lookup, ["user_id", item_col], "left").select(
        *recommendations.columns, "target_item_id"
    )


def count_hits(matched: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`match_targets` to one row per recommendation, with its number of ``hits``."""
    group_cols = [name for name in matched.columns if name != "target_item_id"]
    return matched.groupBy(*group_cols).agg(count("target_item_id").alias("hits"))


def _look_up(df: DataFrame, cells: DataFrame, item_col: str, tasks: int) -> DataFrame:
    """Partition ``df`` by user and add ``_found``: whether the row's user and ``item_col`` occur in ``cells``.

    A join would scatter a user's rows across partitions. Keeping them adjacent lets their repeated ids compress.
    """
    lookup = (
        cells.select("user_id", col("item_id").alias(item_col))
        .dropna()
        .withColumn("_known", lit(True))
    )
    combined = union_all([df, lookup]).repartition(tasks, "user_id")
    has_match = count("_known").over(Window.partitionBy("user_id", item_col)) > 0
    return (
        combined.withColumn("_found", has_match).filter(isnull("_known")).drop("_known")
    )


def labelling_tasks(
    seeds: DataFrame, targets: DataFrame, k: int = DEFAULT_TOP_K
) -> int | None:
    """Return the ``tasks`` argument for :func:`mark_hits`, assuming about ``k`` entries per seed."""
    return colocation_task_count(
        seeds.select("user_id").union(targets.select("user_id")), "user_id", k
    )


def mark_hits(
    recommendations: DataFrame,
    targets: DataFrame,
    item_col: str = "also_item_id",
    tasks: int | None = None,
) -> DataFrame:
    """Add ``hits`` like :func:`count_hits`, but without aggregating; ``targets`` must be unique per user and item.

    If ``tasks`` is given (the recommendations' :func:`colocation_task_count`), the result is partitioned by user.
    """
    if tasks is not None:
        flagged = _look_up(recommendations, targets, item_col, tasks)
        return flagged.withColumn("hits", col("_found").cast("long")).drop("_found")
    matched = match_targets(recommendations, targets, item_col)
    return matched.withColumn(
        "hits", col("target_item_id").isNotNull().cast("long")
    ).drop("target_item_id")


def exclude_seeds(
    candidates: DataFrame, seeds: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Drop the ``user_id, item_id`` candidates that are already among the user's seeds.

    If ``tasks`` is given (the candidates' :func:`colocation_task_count`), the result is partitioned by user.
    """
    if tasks is not None:
        return (
            _look_up(candidates, seeds, "item_id", tasks)
            .filter("NOT _found")
            .drop("_found")
        )
    return candidates.join(seeds.select(*CELL_KEY), CELL_KEY, "left_anti")


def label_lists(lists: DataFrame, seeds: DataFrame, targets: DataFrame) -> DataFrame:
    """Generate recommendations from the materialized ``lists`` and label them against ``targets``."""
    return mark_hits(
        recommend_for_seeds(lists, seeds),
        targets,
        tasks=labelling_tasks(seeds, targets),
    )


def seed_items(seeds: DataFrame) -> DataFrame:
    """Return the distinct seed items, the only items whose lists are evaluated."""
    return seeds.select("item_id").distinct()


def scored_cf_lists(
    training: DataFrame,
    k: int = DEFAULT_TOP_K,
    factor: float | None = None,
    drivers: DataFrame | None = None,
) -> DataFrame:
    """Build CF lists with each entry's NB score. If ``factor`` is given, rank only pairs above the NB threshold."""
    matrix = PlayMatrix(training)
    if factor is None:
        lists = score_pair_sums(top_k_pair_counts(matrix, k, drivers=drivers), matrix)
    else:
        lists = score_matrix(
            matrix,
            factor,
            drivers,
            leaders_by_weight(k, "counted"),
            top_k_selector("co_count", k),
        )
    return lists.select(*PAIR_KEY, "co_count", "adjust_p", "rank")


def evaluate_cf(
    training: DataFrame,
    seeds: DataFrame,
    targets: DataFrame,
    k: int = DEFAULT_TOP_K,
    factor: float | None = None,
) -> DataFrame:
    """Train :func:`scored_cf_lists` for the seed items and label them."""
    return label_lists(
        materialize(scored_cf_lists(training, k, factor, seed_items(seeds))),
        seeds,
        targets,
    )


def evaluate_nb(
    training: DataFrame,
    seeds: DataFrame,
    targets: DataFrame,
    k: int = DEFAULT_TOP_K,
    factor: float = THRESHOLD_FACTOR,
) -> DataFrame:
    """Train the NB lists for the seed items and label them."""
    return label_lists(
        materialize(nb_top_k(training, k, factor, seed_items(seeds))), seeds, targets
    )


def evaluate_ar(
    rules: DataFrame, seeds: DataFrame, targets: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Rank association rules that were mined without the held-out users, and label them."""
    return label_lists(materialize(ar_top_k(rules, k)), seeds, targets)


class HoldoutEvaluation(HoldoutSplit):
    """Evaluation of all three models, trained without the held-out users in ``panel`` and labelled on them.

    Attributes:
        matrix: The :class:`PlayMatrix` of the training data.
        labelled: ``user_id, model, driver_item_id, also_item_id, score, rank, hits``, plus each
            entry's ``shared_users``, ``driver_users`` and ``also_users`` counts.
    """

    def __init__(
        self,
        plays: DataFrame,
        panel: DataFrame,
        settings: ModelSettings = ModelSettings(),
    ) -> None:
        super().__init__(plays, panel)
        self.matrix = PlayMatrix(self.training)
        entries = train_models(self.matrix, settings, seed_items(self.seeds))
        lists = materialize_compact(
            entries.select(*ENTRY_COLUMNS, "shared_users", "driver_users", "also_users")
        )
        self.labelled = materialize_compact(
            label_lists(lists, self.seeds, self.targets)
        )
