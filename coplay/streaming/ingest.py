"""Streaming ingestion jobs for the play tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.types import StructType

from coplay.operators.pairs import CELL_KEY
from coplay.operators.plays import greatest_counts, drop_null_ids
from coplay.operators.tallies import sum_counts_by_key
from coplay.sources import schemas
from coplay.sources.loader import (
    MALFORMED,
    PLAYS_FEED,
    TOO_LONG,
    accepted,
    rejected,
    validate_lines,
)
from coplay.sources.warehouse import BatchTable, Warehouse
from coplay.streaming.job import StreamJob
from coplay.streaming.listens import deduplicate_stream
from coplay.streaming.totals import RunningTotals


class PlayLoader(StreamJob):
    """Validates a ``file_name, raw_line`` stream and routes rows to ``streamed_plays`` or ``streamed_play_errors``."""

    name = "play_loader"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.plays = BatchTable(warehouse, "streamed_plays", schemas.DELIVERED_PLAYS)
        self.errors = BatchTable(warehouse, "streamed_play_errors", schemas.ERROR_LOG)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        raw_line_if_rejected = when(col("reason").isNotNull(), col("raw_line"))
        return validate_lines(stream_df, PLAYS_FEED).withColumn(
            "raw_line", raw_line_if_rejected
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.errors.append(batch_id, rejected(batch_df))
        self.plays.append(batch_id, accepted(batch_df))

    def result(self) -> DataFrame:
        """Return the ``accepted``, ``malformed`` and ``too_long`` line counts and ``total_plays`` per file."""
        reasons = [MALFORMED, TOO_LONG]
        accepted_df = self.plays.read().withColumns(
            {"accepted": lit(1), "total_plays": col("play_count")}
        )
        rejected_df = self.errors.read().withColumns(
            {reason: (col("reason") == reason).cast("int") for reason in reasons}
        )
        return sum_counts_by_key(
            [accepted_df, rejected_df],
            ["file_name"],
            ["accepted", *reasons, "total_plays"],
        )


class PlayCounter(StreamJob):
    """Maintains running play counts per user and song in ``live_play_counts``.

    A new table is seeded with the maximum counts in ``plays``. See :func:`deduplicate_stream` for ``horizon``.
    """

    name = "play_counter"

    def __init__(
        self, warehouse: Warehouse, plays: DataFrame, horizon: timedelta | None = None
    ) -> None:
        super().__init__(warehouse)
        self.horizon = horizon
        schema = StructType.fromDDL(
            "user_id STRING, item_id STRING, play_count BIGINT, new_plays BIGINT"
        )
        initial_df = greatest_counts(plays).withColumn("new_plays", lit(0))
        self.counts = RunningTotals(
            warehouse, "live_play_counts", schema, CELL_KEY, initial_df
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(
            drop_null_ids(stream_df), ["event_id"], self.horizon
        ).select(*CELL_KEY)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        increments_df = batch_df.groupBy(*CELL_KEY).agg(
            count("*").alias("play_count"), count("*").alias("new_plays")
        )
        self.counts.add(batch_id, increments_df)

    def result(self) -> DataFrame:
        """Return the total ``play_count`` and its streamed portion, ``new_plays``, per user and song."""
        return self.counts.read()
