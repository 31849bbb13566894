"""Streaming jobs that count distinct listeners and plays per song."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, to_date
from pyspark.sql.types import StructType

from coplay.operators.ranking import top_k_per_group
from coplay.operators.tallies import sum_counts_by_key
from coplay.settings import DEFAULT_TOP_K
from coplay.sources import schemas
from coplay.sources.warehouse import BatchTable, PartitionedTable, Warehouse
from coplay.streaming.job import StreamJob
from coplay.streaming.listens import (
    MAX_DELAY,
    count_users_and_plays,
    collect_play_days,
    is_on_time,
    deduplicate_events_and_users,
)
from coplay.streaming.totals import RunningTotals

_COUNTS_SCHEMA = "item_id STRING, item_users BIGINT, plays BIGINT"


class AudienceCounter(StreamJob):
    """Maintains exact listener and play counts per song in ``live_audience``, including arbitrarily late events."""

    name = "audience_counter"

    def __init__(self, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self.counts = RunningTotals(
            warehouse, "live_audience", StructType.fromDDL(_COUNTS_SCHEMA), ["item_id"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(col("item_id").isNotNull())
        return deduplicate_events_and_users(valid_df, ["item_id"], horizon=None).select(
            "item_id", "event_id"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.add(batch_id, count_users_and_plays(batch_df, ["item_id"]))

    def result(self) -> DataFrame:
        """Return the running totals as ``item_id, item_users, plays``."""
        return self.counts.read()


class DailyChart(StreamJob):
    """Maintains the daily top ``k`` songs by listener count in ``daily_chart``. Expects ``received_at`` order.

    Events that fail :func:`is_on_time` are routed to ``chart_untimely``. A day is therefore final
    ``max_delay`` after it ends, which bounds both the streaming state and the days ranked per batch.
    """

    name = "daily_chart"
    _SCOPE = ["play_day", "item_id"]

    def __init__(
        self,
        warehouse: Warehouse,
        k: int = DEFAULT_TOP_K,
        max_delay: timedelta = MAX_DELAY,
    ) -> None:
        super().__init__(warehouse)
        self.k, self.max_delay = k, max_delay
        self.untimely = BatchTable(warehouse, "chart_untimely", schemas.LISTENS)
        increments_schema = StructType.fromDDL(
            f"{_COUNTS_SCHEMA}, play_day DATE, batch BIGINT"
        )
        self.increments = PartitionedTable(
            warehouse, "chart_increments", increments_schema, ["play_day", "batch"]
        )
        chart_schema = StructType.fromDDL(f"{_COUNTS_SCHEMA}, rank INT, play_day DATE")
        self.chart = PartitionedTable(
            warehouse, "daily_chart", chart_schema, ["play_day"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        events_df = stream_df.withColumns(
            {"play_day": to_date("played_at"), "timely": is_on_time(self.max_delay)}
        )
        return deduplicate_events_and_users(
            events_df,
            self._SCOPE,
            self.max_delay + timedelta(days=1),
            counts_user=col("timely"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.untimely.append(batch_id, batch_df.filter("NOT timely"))
        valid_df = batch_df.filter("timely AND item_id IS NOT NULL")
        self.increments.replace_partitions(
            count_users_and_plays(valid_df, self._SCOPE).withColumn(
                "batch", lit(batch_id)
            )
        )

        affected_increments_df = self.increments.read().filter(
            col("play_day").isin(collect_play_days(valid_df))
        )
        totals_df = sum_counts_by_key(
            [affected_increments_df], self._SCOPE, ["item_users", "plays"]
        )
        self.chart.replace_partitions(
            top_k_per_group(totals_df, "play_day", "item_users", "item_id", self.k)
        )

    def result(self) -> DataFrame:
        """Return ``play_day, item_id, item_users, plays, rank``, including days that are not yet final."""
        return self.chart.read().select(
            "play_day", "item_id", "item_users", "plays", "rank"
        )
