"""Upsert a batch of changes into a table. Changes are deduplicated by key, keeping the highest ``line_id``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, struct, when

from coplay.operators.joins import join_lookup
from coplay.operators.pairs import CELL_KEY
from coplay.sources.scratch import materialize


def get_latest_changes(
    changes: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the change with the highest ``line_id`` for each key."""
    latest = changes.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), "line_id").alias("latest")
    )
    return latest.select(*key_cols, "latest.*")


def merge_play_counts(target: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert play counts into a table with unique keys; ``action`` is ``inserted``, ``updated`` or ``kept``."""
    existing = target.select(
        *CELL_KEY, col("play_count").alias("old_count"), lit(True).alias("known")
    )
    merged = existing.join(
        get_latest_changes(changes, CELL_KEY, ["play_count"]), CELL_KEY, "full"
    )
    merged_count = coalesce("play_count", "old_count")
    is_unchanged = merged_count.eqNullSafe(col("old_count"))
    action = (
        when(isnull("known"), "inserted")
        .when(is_unchanged, "kept")
        .otherwise("updated")
    )
    return merged.select(
        *CELL_KEY, merged_count.alias("play_count"), action.alias("action")
    )


def merge_catalog(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert catalogue changes, replacing all rows for a changed ID with its latest change.

    ``action`` is ``inserted``, ``replaced`` or ``kept``.
    """
    value_cols = [name for name in catalog.columns if name != "item_id"]
    latest = materialize(get_latest_changes(changes, ["item_id"], value_cols))
    unchanged = join_lookup(
        catalog, latest.select("item_id"), "item_id", "left_anti"
    ).withColumn("action", lit("kept"))
    existing_ids = (
        catalog.select("item_id").distinct().withColumn("action", lit("replaced"))
    )
    return unchanged.unionByName(
        latest.join(existing_ids, "item_id", "left").fillna("inserted", ["action"])
    )
