"""Deduplication, lateness checks and distinct user counting for the listen event stream."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    timestamp_micros,
    when,
)

from coplay.functions.times import epoch_micros

MAX_DELAY = timedelta(hours=48)


def is_on_time(max_delay: timedelta = MAX_DELAY) -> Column:
    """Check that ``received_at`` is between ``played_at`` and ``played_at + max_delay``. Nulls yield false."""
    delay = col("received_at") - col("played_at")
    return coalesce(delay.between(timedelta(0), max_delay), lit(False))


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], horizon: timedelta | None
) -> DataFrame:
    """Keep the first row for each key, across micro-batches and restarts.

    Without a ``horizon``, state is retained indefinitely and arrival order does not matter.
    With one, a watermark bounds the state, but rows must be out of ``received_at`` order by no
    more than the horizon, and duplicates must be received within the horizon of each other.
    """
    if horizon is None:
        return stream_df.dropDuplicates(list(keys))
    timestamped_df = stream_df.withColumn(
        "_clock", timestamp_micros(epoch_micros("received_at"))
    )
    watermarked_df = timestamped_df.withWatermark(
        "_clock", f"{horizon // timedelta(seconds=1)} seconds"
    )
    return watermarked_df.dropDuplicatesWithinWatermark(list(keys)).drop("_clock")


def deduplicate_events_and_users(
    events_df: DataFrame,
    group_keys: Sequence[str],
    horizon: timedelta | None,
    counts_user: Column | None = None,
) -> DataFrame:
    """Deduplicate events and emit an extra row with a null ``event_id`` for each new user per ``group_keys``.

    This lets one stateful operator support both play counts and exact distinct user counts. Its state
    is keyed by event or user, which spreads popular songs across all partitions and avoids skew.
    """
    should_count_user = (
        col("user_id").isNotNull()
        if counts_user is None
        else col("user_id").isNotNull() & counts_user
    )
    event_ids = when(should_count_user, array("event_id", lit(None))).otherwise(
        array("event_id")
    )
    return deduplicate_stream(
        events_df.withColumn("event_id", explode(event_ids)),
        [*group_keys, "user_id", "event_id"],
        horizon,
    )


def count_users_and_plays(
    deduplicated_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Aggregate a batch from :func:`deduplicate_events_and_users` into ``item_users`` and ``plays`` increments."""
    return deduplicated_df.groupBy(*group_keys).agg(
        count_if(isnull("event_id")).alias("item_users"),
        count("event_id").alias("plays"),
    )


def collect_play_days(on_time_df: DataFrame) -> list[date]:
    """Collect the distinct ``play_day`` values for partition pruning. A batch of on-time events has only a few."""
    return [row.play_day for row in on_time_df.select("play_day").distinct().collect()]
