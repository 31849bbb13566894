"""Per-user top-k recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    posexplode,
    sequence,
    struct,
    when,
)

from coplay.operators.joins import join_lookup, union_all
from coplay.operators.labels import exclude_seeds
from coplay.operators.pairs import CELL_KEY, PAIR_KEY, Histories
from coplay.operators.ranking import (
    number_by_ranges,
    top_k_per_group,
    with_ordered_codes,
)
from coplay.settings import DEFAULT_TOP_K
from coplay.sources.scratch import materialize, materialize_compact


def merge_history_lists(
    histories: Histories, neighbors: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's top ``k`` unseen items by merging the CF lists of the items in their history.

    ``score`` is the sum of an item's ``co_count`` over the ``n_drivers`` lists that contain it.
    """
    neighbors = materialize_compact(neighbors.select(*PAIR_KEY, "co_count"))
    codes = with_ordered_codes(
        neighbors.select(explode(array(*PAIR_KEY)).alias("item_id")).distinct(),
        "item_id",
    )

    # Pack each list into arrays of codes and counts, and append its driver item without a count.
    # The missing count flags items the user already has, which avoids an anti join on the much larger candidate table.
    encoded = join_lookup(neighbors, codes.toDF("also_item_id", "code"), "also_item_id")
    entries = collect_list(struct("code", "co_count")).alias("entries")
    packed = codes.join(
        encoded.groupBy(col("driver_item_id").alias("item_id")).agg(entries),
        "item_id",
        "left",
    )
    code_array = coalesce(array_append("entries.code", col("code")), array("code"))
    packed = materialize_compact(
        packed.select(
            "item_id", code_array.alias("codes"), expr("entries.co_count AS counts")
        )
    )

    def join_neighbor_lists(cells: DataFrame) -> DataFrame:
        return join_lookup(cells.select(*CELL_KEY), packed, "item_id").drop("item_id")

    def rank_unseen_items(user_lists: DataFrame) -> DataFrame:
        exploded = user_lists.select(
            "user_id", "counts", posexplode("codes").alias("place", "item_id")
        )
        candidates = exploded.withColumn("co_count", get("counts", "place")).groupBy(
            *CELL_KEY
        )
        totals = candidates.agg(
            F.sum("co_count").alias("score"),
            count("co_count").alias("n_drivers"),
            count("*").alias("mentions"),
        )
        unseen = totals.filter(col("mentions") == col("n_drivers")).drop("mentions")
        return top_k_per_group(unseen, "user_id", "score", "item_id", k)

    # Repartition short histories by user before exploding their lists; long ones stay spread across partitions.
    short_history_lists = join_neighbor_lists(
        histories.coded_cells.filter(~histories.is_long)
    )
    parts = [
        short_history_lists.repartition(
            histories.tasks(histories.shape.cells * k), "user_id"
        ).sortWithinPartitions("user_id")
    ]
    if histories.long_cells is not None:
        parts.append(join_neighbor_lists(histories.long_cells))
    ranked = materialize_compact(union_all(map(rank_unseen_items, parts))).toDF(
        "user_code", "code", "score", "n_drivers", "rank"
    )
    return (
        join_lookup(ranked, codes, "code")
        .join(histories.users, "user_code")
        .select(*CELL_KEY, *ranked.columns[2:])
    )


def most_popular_unseen(
    audiences: DataFrame, seeds: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` non-seed items by ``item_users`` for each user with at least one seed.

    A user with ``n`` seeds needs the ``k + n`` most popular items. Their first seed looks up the top ``k``
    ranks and every seed adds one more, which avoids cross joining users with the full ranking.
    """
    order = [desc("item_users"), "item_id"]
    ranked_items = number_by_ranges(
        audiences.withColumn("chart", lit(0)), "chart", order
    )
    max_rank = k + seeds.agg(F.max("position")).scalar()
    top_items = materialize(
        ranked_items.filter(col("position") <= max_rank).select(
            "position", "item_id", "item_users"
        )
    )

    last_rank = col("position").cast("long") + k
    ranks = sequence(when(col("position") == 1, 1).otherwise(last_rank), last_rank)
    candidates = join_lookup(
        seeds.select("user_id", explode(ranks).alias("position")), top_items, "position"
    )
    return top_k_per_group(
        exclude_seeds(candidates.drop("position"), seeds),
        "user_id",
        "item_users",
        "item_id",
        k,
    )
