"""Level-wise (Apriori) frequent itemset mining (Agrawal and Srikant, VLDB 1994).

A basket is one user's set of items. ``pyspark.ml.fpm.FPGrowth`` is not used because it has no
length limit: a few users with the same long history make all its subsets frequent.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    array_size,
    col,
    collect_list,
    count,
    element_at,
    explode,
    greatest,
    lit,
    posexplode,
    sort_array,
)

from coplay.functions.numbers import (
    min_count_for_share,
    min_count_for_share_col,
    safe_divide,
)
from coplay.operators.joins import join_lookup, union_all
from coplay.operators.pairs import PAIR_KEY, Histories, Selection, ascending, no_leaders
from coplay.operators.plays import baskets
from coplay.settings import MIN_SUPPORT
from coplay.sources.scratch import materialize


@dataclass(frozen=True)
class FrequentBaskets:
    """User baskets and the minimum support threshold for mining them.

    Attributes:
        histories: The baskets.
        total: The number of non-empty baskets.
        min_count: The minimum number of baskets that must contain an itemset for it to be frequent.
    """

    histories: Histories
    total: int
    min_count: int

    @classmethod
    def of(cls, plays: DataFrame, min_support: float) -> FrequentBaskets:
        """Build baskets from a plays table."""
        histories = Histories(plays, fold=baskets)
        return cls(
            histories,
            histories.shape.baskets,
            max(1, min_count_for_share(histories.shape.baskets, min_support)),
        )

    @property
    def items(self) -> DataFrame:
        """The frequent items, as ``item_id, item_users``."""
        return self.histories.audiences.filter(col("item_users") >= self.min_count)

    def pairs(
        self, min_confidence: float = 0.0, keep: Selection | None = None
    ) -> DataFrame:
        """Return :meth:`Histories.pair_sums` for frequent pairs that meet ``min_confidence`` given the driver item.

        Only frequent items are paired, since a frequent itemset cannot contain an infrequent item.
        """
        threshold = greatest(
            min_count_for_share_col("item_users", min_confidence), lit(self.min_count)
        )
        leaders = no_leaders if self.min_count > 1 else None
        sums = self.histories.pair_sums(
            min_users=self.min_count,
            carry={"needed": threshold},
            leaders=leaders,
            keep=keep,
        )
        return sums.filter(col("shared_users") >= col("needed")).drop("needed")

    def levels(self, max_length: int) -> list[DataFrame]:
        """Return frequent itemsets as ``items, freq``: one DataFrame per length, items in ascending order."""
        if max_length < 1:
            raise ValueError(f"max_length must be at least 1, got {max_length}")
        levels = [
            self.items.select(
                array("item_id").alias("items"), col("item_users").alias("freq")
            )
        ]
        if max_length >= 2:
            pairs = self.pairs(keep=ascending)
            levels.append(
                pairs.select(
                    array(*PAIR_KEY).alias("items"), col("shared_users").alias("freq")
                )
            )
        if max_length >= 3:
            levels[-1] = materialize(levels[-1])
            levels += self._longer_levels(levels[-1], max_length)
        return levels

    def _longer_levels(self, frequent: DataFrame, max_length: int) -> list[DataFrame]:
        """Mine longer itemsets from the frequent pairs, extending only frequent prefixes within each basket.

        Each projected row holds a ``prefix`` found in ``weight`` baskets and the remaining items
        (``rest``) that may extend it. The arrays hold only frequent items, so their size is at most the
        mean basket size divided by the minimum support, regardless of history length or table size.
        """
        paired_items = materialize(
            frequent.select(explode("items").alias("item_id")).distinct()
        )
        cells = join_lookup(self.histories.cells, paired_items, "item_id", "left_semi")
        user_baskets = cells.groupBy("user_id").agg(
            sort_array(collect_list("item_id")).alias("rest")
        )
        unique_baskets = (
            user_baskets.filter(array_size("rest") >= 3)
            .groupBy("rest")
            .agg(count("*").alias("weight"))
        )
        projected = _extend_prefixes(
            unique_baskets.withColumn("prefix", F.slice("rest", 1, 0))
        )

        levels = []
        for _ in range(3, max_length + 1):
            projected = materialize(_prune_extensions(projected, frequent))
            projected = _extend_prefixes(projected)
            candidates = projected.select(
                "prefix", "weight", explode("rest").alias("last")
            )
            counts = candidates.groupBy(
                array_append("prefix", col("last")).alias("items")
            ).agg(F.sum("weight").alias("freq"))
            frequent = materialize(counts.filter(col("freq") >= self.min_count))
            levels.append(frequent)
            if frequent.isEmpty():
                break
        return levels


def _extend_prefixes(projected: DataFrame) -> DataFrame:
    """Emit one row per item in ``rest``, appending it to the prefix and keeping only the items after it."""
    exploded = projected.select("*", posexplode("rest").alias("index", "next"))
    return exploded.select(
        array_append("prefix", col("next")).alias("prefix"),
        F.slice("rest", col("index") + 2, array_size("rest")).alias("rest"),
        "weight",
    )


def _prune_extensions(projected: DataFrame, frequent: DataFrame) -> DataFrame:
    """Prune ``rest`` to items that form a frequent itemset with the prefix, dropping rows with fewer than two."""
    prefix = F.slice("items", 1, array_size("items") - 1).alias("prefix")
    extensions = materialize(
        frequent.groupBy(prefix).agg(
            collect_list(element_at("items", -1)).alias("allowed")
        )
    )
    pruned = join_lookup(projected, extensions, "prefix").withColumn(
        "rest", array_intersect("rest", "allowed")
    )
    return (
        pruned.filter(array_size("rest") >= 2)
        .groupBy("prefix", "rest")
        .agg(F.sum("weight").alias("weight"))
    )


def format_itemset(items: Column | str) -> Column:
    """Format an itemset as its ids joined by ``&``."""
    column = col(items) if isinstance(items, str) else items
    return array_join(column.cast("array<string>"), "&")


def frequent_itemsets(
    plays: DataFrame, min_support: float = MIN_SUPPORT, max_length: int = 2
) -> DataFrame:
    """Return ``items, freq, support`` for every itemset of up to ``max_length`` items that meets ``min_support``."""
    frequent = FrequentBaskets.of(plays, min_support)
    return union_all(frequent.levels(max_length)).withColumn(
        "support", safe_divide("freq", lit(frequent.total))
    )
