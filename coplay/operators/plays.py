"""Transformations for a play table (``user_id, item_id, play_count``) that may have duplicate keys and nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower

from coplay.operators.ranking import top_k_per_group
from coplay.settings import DEFAULT_TOP_K


def drop_null_ids(plays: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id`` or ``item_id``."""
    return plays.filter(col("user_id").isNotNull() & col("item_id").isNotNull())


def basket_projection(plays: DataFrame) -> DataFrame:
    """Select ``user_id, item_id``, keeping duplicates and nulls."""
    return plays.select("user_id", "item_id")


def baskets(plays: DataFrame) -> DataFrame:
    """Return each user's set of items, as distinct non-null ``user_id, item_id`` rows."""
    return basket_projection(drop_null_ids(plays)).distinct()


def greatest_counts(plays: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by user and item, keeping the maximum ``play_count``."""
    return (
        drop_null_ids(plays)
        .groupBy("user_id", "item_id")
        .agg(F.max("play_count").alias("play_count"))
    )


def lowercase_ids(rows: DataFrame, column: str = "user_id") -> DataFrame:
    """Lowercase the given id column."""
    return rows.withColumn(column, lower(column))


def normalize_user_ids(plays: DataFrame) -> DataFrame:
    """Lowercase user ids and deduplicate like :func:`greatest_counts`, counting the merged rows in ``source_rows``."""
    grouped = lowercase_ids(drop_null_ids(plays)).groupBy("user_id", "item_id")
    return grouped.agg(
        F.max("play_count").alias("play_count"), count("*").alias("source_rows")
    )


def most_played(plays: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each user's ``k`` most played items, with their ``rank``."""
    return top_k_per_group(
        greatest_counts(plays), "user_id", "play_count", "item_id", k
    )
