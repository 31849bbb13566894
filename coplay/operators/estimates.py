"""Cheaper approximations of exact counts, all reproducible and with known error bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from coplay.operators.itemsets import FrequentBaskets
from coplay.operators.joins import union_with_source
from coplay.operators.pairs import PAIR_KEY, ascending
from coplay.operators.plays import baskets, drop_null_ids

QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99, 0.999)


def estimate_audiences(plays: DataFrame, precision_bits: int = 14) -> DataFrame:
    """Estimate distinct users per item (``est_users``) and overall (``est_total_users``), with exact ``row_count``.

    Only HyperLogLog sketches are shuffled, never user ids. Their standard error is
    ``1.04 / sqrt(2 ** precision_bits)``, 0.8% by default, and low cardinalities are nearly exact.
    """
    # Hashing first lets the sketch accept any id type and count empty strings, which it would otherwise skip.
    user_hash = when(col("user_id").isNotNull(), xxhash64("user_id"))
    approx_users = hll_sketch_estimate(hll_sketch_agg(user_hash, precision_bits))
    by_item = plays.filter(col("item_id").isNotNull()).groupBy("item_id")
    estimates = by_item.agg(
        count("*").alias("row_count"), approx_users.alias("est_users")
    )
    return estimates.withColumn("est_total_users", plays.agg(approx_users).scalar())


def estimate_size_quantiles(
    plays: DataFrame, quantiles: Sequence[float] = QUANTILES, accuracy: int = 20_000
) -> DataFrame:
    """Estimate quantiles of items per user (``history``), users per item (``audience``) and ``plays`` per row.

    Each ``estimate`` is an observed value with a rank error of at most ``n_values / accuracy``.
    """
    cells = baskets(plays)
    measures = {
        "history": cells.groupBy("user_id").agg(count("*").alias("value")),
        "audience": cells.groupBy("item_id").agg(count("*").alias("value")),
        "plays": drop_null_ids(plays).select(
            col("play_count").cast("long").alias("value")
        ),
    }
    agg_exprs = [
        count("value").alias("n_values"),
        percentile_approx("value", list(quantiles), accuracy).alias("values"),
    ]
    summaries = union_with_source(
        {name: df.agg(*agg_exprs) for name, df in measures.items()}, "measure"
    )
    exploded = summaries.select(
        "*", posexplode(lit(list(quantiles))).alias("index", "quantile")
    )
    return exploded.select(
        "measure", "quantile", "n_values", get("values", "index").alias("estimate")
    )


def frequent_pairs(plays: DataFrame, min_support: float = 0.003) -> DataFrame:
    """Return ``item_a, item_b, est_count`` for the pairs that meet ``min_support``, counted over all baskets.

    Only items that meet the support threshold are paired, and their number is at most the mean basket
    size divided by ``min_support``. This leaves few candidate pairs, and their counts are exact.
    """
    pairs = FrequentBaskets.of(plays, min_support).pairs(keep=ascending)
    return pairs.select(*PAIR_KEY, "shared_users").toDF("item_a", "item_b", "est_count")
