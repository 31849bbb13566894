"""Train the CF, NB and AR models in one pass, blend their recommendations and diff list versions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, stack, when

from coplay.functions.numbers import (
    min_count_for_share,
    min_count_for_share_col,
    safe_divide,
)
from coplay.operators.cooccurrence import CO_COUNT, PlayMatrix, drop_self_pairs
from coplay.operators.joins import union_with_source, union_all
from coplay.operators.pairs import PAIR_KEY, leaders_by_weight, can_reach_top_k
from coplay.operators.ranking import top_k_per_group, top_neighbors
from coplay.operators.ratios import exceeds_threshold, ratio_leaders, score_pair_sums
from coplay.operators.stats import nb_threshold
from coplay.settings import DEFAULT_TOP_K, ModelSettings
from coplay.sources.scratch import materialize

# Supported models, with the ranking column and output columns of each.
MODELS = ("cf", "nb", "ar")
_SCORE_COLUMN_BY_MODEL = {"cf": "co_count", "nb": "adjust_p", "ar": "confidence"}
_OUTPUT_COLUMNS_BY_MODEL = {
    "cf": ["co_count", "adjust_p"],
    "nb": ["co_count", "adjust_p"],
    "ar": ["confidence"],
}

ENTRY_COLUMNS = ["model", *PAIR_KEY, "score", "rank"]


def train_models(
    matrix: PlayMatrix,
    settings: ModelSettings = ModelSettings(),
    drivers: DataFrame | None = None,
    models: Sequence[str] = MODELS,
    coded: bool = False,
) -> DataFrame:
    """Compute each model's top-k lists for all items, or those in ``drivers``, in a single pass over the pairs.

    Each row has ``model, driver_item_id, also_item_id, score, rank`` and the pair's metrics: those from
    :meth:`Histories.pair_sums`, ``adjust_p`` and ``confidence`` (a 32-bit float, to match the rule files).
    With ``coded``, call :meth:`Histories.decode` on the result to get item ids and per-item user counts.
    """
    k = settings.k
    min_support_count = lit(
        min_count_for_share(matrix.shape.baskets, settings.min_support)
    )
    driver_columns = {
        "threshold": nb_threshold("row_count", settings.factor),
        "needed": greatest(
            min_support_count,
            min_count_for_share_col("item_users", settings.min_confidence),
        ),
        "audience": col("item_users"),
    }
    filters = {
        "cf": (col("co_count") > 0) & can_reach_top_k(k),
        "nb": exceeds_threshold(col("threshold")),
        "ar": col("shared_users") >= col("needed"),
    }
    leaders = {
        "cf": leaders_by_weight(k, "counted"),
        "nb": ratio_leaders(matrix, k),
        "ar": leaders_by_weight(k),
    }

    def rank_per_model(pair_sums: DataFrame) -> DataFrame:
        pairs = score_pair_sums(
            pair_sums.filter(reduce(or_, (filters[model] for model in models))), matrix
        )
        pairs = pairs.withColumn(
            "confidence", safe_divide("shared_users", "audience").cast("float")
        )
        stack_args = [
            arg
            for m in models
            for arg in (
                lit(m),
                col(_SCORE_COLUMN_BY_MODEL[m]).cast("double"),
                filters[m],
            )
        ]
        entries = pairs.select(
            "*",
            stack(lit(len(models)), *stack_args).alias("model", "score", "competes"),
        )
        return top_k_per_group(
            entries.filter("competes"),
            ["driver_item_id", "model"],
            "score",
            "also_item_id",
            k,
        )

    ranked = matrix.pair_sums(
        CO_COUNT,
        drivers=drivers,
        carry=driver_columns,
        leaders=lambda cells: union_all(leaders[model](cells) for model in models),
        top_k=True,
        audiences=True,
        keep=rank_per_model,
        coded=coded,
    )
    user_count_columns = [] if coded else ["driver_users", "also_users"]
    return ranked.select(
        *ENTRY_COLUMNS,
        "co_count",
        "adjust_p",
        "confidence",
        "shared_users",
        *user_count_columns,
    )


def select_model_lists(entries: DataFrame, model: str) -> DataFrame:
    """Select one model's lists and score columns from the output of :func:`train_models`."""
    return entries.filter(col("model") == model).select(
        *PAIR_KEY, *_OUTPUT_COLUMNS_BY_MODEL[model], "rank"
    )


def union_model_lists(lists_by_model: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-model lists into one table: ``model, driver_item_id, also_item_id, score, rank``."""
    return union_with_source(
        {
            model: df.select(
                *PAIR_KEY,
                col(_SCORE_COLUMN_BY_MODEL[model]).cast("double").alias("score"),
                "rank",
            )
            for model, df in lists_by_model.items()
        }
    )


def blend_lists(entries: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Blend the models' lists into one per driver item by Borda count: ``k`` points for rank 1, one for rank ``k``."""
    # A driver item has at most k entries per model, so both aggregations and the ranking can share one shuffle on it.
    candidates = drop_self_pairs(entries).repartition("driver_item_id")
    votes = candidates.groupBy(*PAIR_KEY, "model").agg(
        (k + 1 - F.min("rank")).alias("points")
    )
    totals = votes.groupBy(*PAIR_KEY).agg(
        F.sum("points").alias("points"), count("*").alias("n_models")
    )
    return top_neighbors(totals, "points", k)


def split_affected_lists(
    stored: DataFrame, changes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split stored entries into ``(affected, unaffected)`` by whether their driver item appears in ``changes``."""
    drivers = materialize(changes.select("driver_item_id").distinct())
    return stored.join(drivers, "driver_item_id", "left_semi"), stored.join(
        drivers, "driver_item_id", "left_anti"
    )


def diff_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the entries that were ``added``, ``removed`` or ``changed`` between two versions of the CF lists."""
    before = old.select(
        *PAIR_KEY, col("rank").alias("old_rank"), col("co_count").alias("old_count")
    )
    after = new.select(
        *PAIR_KEY, col("rank").alias("new_rank"), col("co_count").alias("new_count")
    )
    change_kind = (
        when(col("old_rank").isNull(), "added")
        .when(col("new_rank").isNull(), "removed")
        .when(
            (col("old_rank") != col("new_rank"))
            | (col("old_count") != col("new_count")),
            "changed",
        )
    )
    compared = before.join(after, PAIR_KEY, "full").withColumn(
        "change_kind", change_kind
    )
    changes = compared.filter(col("change_kind").isNotNull())
    return changes.select(
        *PAIR_KEY, "change_kind", "old_rank", "new_rank", "old_count", "new_count"
    )
