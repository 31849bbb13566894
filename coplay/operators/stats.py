"""Counts per user, per item and per table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    when,
)

from coplay.functions.numbers import floor_power_of_two, safe_divide
from coplay.operators.plays import drop_null_ids
from coplay.settings import THRESHOLD_FACTOR


def distinct_users(plays: DataFrame) -> DataFrame:
    """Return one row per non-null ``user_id``."""
    return plays.select("user_id").filter(col("user_id").isNotNull()).distinct()


def total_users(plays: DataFrame) -> DataFrame:
    """Return a single row with the number of distinct non-null users."""
    return plays.agg(count_distinct("user_id").alias("total_users"))


def attach_total_users(df: DataFrame, plays: DataFrame) -> DataFrame:
    """Add the ``total_users`` of ``plays`` to ``df`` using a scalar subquery."""
    return df.withColumn("total_users", total_users(plays).scalar())


def item_user_counts(plays: DataFrame) -> DataFrame:
    """Count distinct non-null users per item, returning ``item_id, item_users``."""
    return plays.groupBy("item_id").agg(count_distinct("user_id").alias("item_users"))


def item_row_counts(plays: DataFrame) -> DataFrame:
    """Count each item's rows with a non-null play count as ``row_count``, including duplicates and null users."""
    return plays.groupBy("item_id").agg(count("play_count").alias("row_count"))


def user_item_counts(plays: DataFrame) -> DataFrame:
    """Count distinct non-null items per user, returning ``user_id, n_items``."""
    return plays.groupBy("user_id").agg(count_distinct("item_id").alias("n_items"))


def nb_threshold(row_count_col: str, factor: float) -> Column:
    """Return the count that a pair must exceed to be scored by the NB model.

    It is defined in 32-bit floats, which affects borderline pairs: 90 rows at factor 0.7 give
    exactly 63, whereas doubles give slightly less.
    """
    return (col(row_count_col).cast("float").cast("double") * float(factor)).cast(
        "float"
    )


def driver_thresholds(
    row_counts: DataFrame, factor: float = THRESHOLD_FACTOR
) -> DataFrame:
    """Add the NB ``threshold`` to a table that has each item's ``row_count``."""
    return row_counts.withColumn("threshold", nb_threshold("row_count", factor))


def item_audience_stats(
    plays: DataFrame, factor: float = THRESHOLD_FACTOR
) -> DataFrame:
    """Compute each item's ``item_users``, ``row_count``, NB ``threshold`` and ``audience_share`` of all users."""
    counts = plays.groupBy("item_id").agg(
        count_distinct("user_id").alias("item_users"),
        count("play_count").alias("row_count"),
    )
    stats = attach_total_users(driver_thresholds(counts, factor), plays)
    return stats.withColumn(
        "audience_share", safe_divide("item_users", "total_users")
    ).drop("total_users")


def user_history_sizes(plays: DataFrame) -> DataFrame:
    """Compute each user's distinct item count (``n_items``), ``row_count`` and ``total_plays``."""
    return plays.groupBy("user_id").agg(
        count_distinct("item_id").alias("n_items"),
        count("*").alias("row_count"),
        F.sum("play_count").alias("total_plays"),
    )


def quality_summary(plays: DataFrame) -> DataFrame:
    """Return a one-row data quality summary: totals, and the nulls and duplicates that would distort pair counts."""
    user = col("user_id")
    item = col("item_id")
    play_count = col("play_count")
    key_counts = plays.groupBy(user, item).agg(
        count("*").alias("rows"),
        count_if(play_count.isNull()).alias("null_plays"),
        count_if(play_count <= 0).alias("nonpositive_plays"),
    )
    has_valid_key = user.isNotNull() & item.isNotNull()

    def sum_or_zero(column: Column | str) -> Column:
        return coalesce(F.sum(column), lit(0))

    summary = key_counts.agg(
        sum_or_zero("rows").alias("total_rows"),
        count_distinct(user).alias("total_users"),
        count_distinct(item).alias("total_items"),
        sum_or_zero(when(user.isNull(), col("rows"))).alias("null_users"),
        sum_or_zero(when(item.isNull(), col("rows"))).alias("null_items"),
        sum_or_zero("null_plays").alias("null_plays"),
        sum_or_zero("nonpositive_plays").alias("nonpositive_plays"),
        count_if(has_valid_key).alias("cells"),
        count_if(has_valid_key & (col("rows") > 1)).alias("repeated_cells"),
    )
    return summary.withColumn(
        "density",
        safe_divide("cells", col("total_users").cast("double") * col("total_items")),
    )


def pair_fanout(plays: DataFrame) -> DataFrame:
    """Compute the self-join fan-out per history size bucket, without generating the row pairs."""
    key_counts = (
        drop_null_ids(plays)
        .groupBy("user_id", "item_id")
        .agg(count("*").alias("copies"))
    )
    user_stats = key_counts.groupBy("user_id").agg(
        F.sum("copies").alias("rows"),
        F.sum(col("copies") * col("copies")).alias("same_item_pairs"),
    )
    size_buckets = user_stats.groupBy(
        floor_power_of_two("rows").alias("size_band")
    ).agg(
        count("*").alias("n_users"),
        F.sum("rows").alias("row_count"),
        F.sum(col("rows") * col("rows") - col("same_item_pairs")).alias("pair_rows"),
    )
    # There are at most 63 buckets, so an unpartitioned window is safe.
    return size_buckets.withColumn(
        "pair_share",
        safe_divide("pair_rows", F.sum("pair_rows").over(Window.partitionBy())),
    )
