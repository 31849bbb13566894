"""Helpers for aggregating counts from multiple tables without joining them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, lit

from coplay.operators.joins import union_all


def explode_literals(values: Iterable) -> Column:
    """Return a generator expression that emits one row per value in a small list of literals."""
    return explode(array(*(lit(value) for value in values)))


def build_value_grid(spark: SparkSession, **columns: Iterable) -> DataFrame:
    """Build the Cartesian product of small lists of literals, so a report has all its rows even without data."""
    grid = spark.range(1, numPartitions=1)
    for name, values in columns.items():
        grid = grid.withColumn(name, explode_literals(values))
    return grid.drop("id")


def sum_counts_by_key(
    dfs: Iterable[DataFrame], keys: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Union ``dfs`` and sum ``count_cols`` by ``keys``. An input may omit count columns; missing counts are 0."""
    sums = [coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols]
    return union_all(dfs).groupBy(*keys).agg(*sums)
