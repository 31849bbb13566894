"""Approximate queries for when exact computation is too expensive. Results are validated against error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coplay.operators import estimates
from coplay.operators.cooccurrence import shared_user_top_k
from coplay.operators.similarity import find_similar_audiences
from coplay.sources.dataset import Dataset


def approx_item_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user counts per song and overall using sketches."""
    return estimates.estimate_audiences(Dataset(spark, data_dir).plays)


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of history length, listeners per song and play count, to set thresholds and detect skew."""
    return estimates.estimate_size_quantiles(Dataset(spark, data_dir).plays)


def approx_frequent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent song pairs, including all with at least 0.4% support and none below 0.2%."""
    return estimates.frequent_pairs(Dataset(spark, data_dir).plays)


def approx_cf_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the CF lists using exact distinct listener counts, skipping the weighting of duplicate rows."""
    return shared_user_top_k(Dataset(spark, data_dir).plays).withColumnRenamed(
        "shared_users", "est_count"
    )


def approx_similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find song pairs with high listener overlap. Reported values are exact, but about 1% of pairs may be missed."""
    return find_similar_audiences(Dataset(spark, data_dir).plays)
