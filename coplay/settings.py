"""Model parameters, and execution limits that can be tuned per cluster."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

# Default model parameters: top-k size, NB threshold factor, and minimum support and confidence for rule mining.
DEFAULT_TOP_K = 10
THRESHOLD_FACTOR = 0.1
MIN_SUPPORT = 0.00001
MIN_CONFIDENCE = 0.2

# Holdout defaults: fraction of users sampled, maximum user count, and fraction of each history used as seed items.
HOLDOUT_FRACTION = 0.001
MAX_HOLDOUT_USERS = 1000
SEED_RATIO = 0.5

RANDOM_SEED = 42


@dataclass(frozen=True)
class ModelSettings:
    """Parameters of the CF, NB and AR models."""

    k: int = DEFAULT_TOP_K
    factor: float = THRESHOLD_FACTOR
    min_support: float = MIN_SUPPORT
    min_confidence: float = MIN_CONFIDENCE

    def __post_init__(self) -> None:
        if self.k < 1:
            raise ValueError(f"k must be at least 1, got {self.k}")
        if self.factor < 0:
            raise ValueError(f"factor must not be negative, got {self.factor}")
        if not (0 <= self.min_support <= 1 and 0 <= self.min_confidence <= 1):
            raise ValueError("min_support and min_confidence must lie between 0 and 1")


@dataclass(frozen=True)
class ExecutionLimits:
    """Size thresholds for partitioning and broadcasting. They affect the execution plan, never the result.

    Each can be set in the session config as ``spark.coplay.<name>``.

    Attributes:
        history_block: Maximum number of items from one user's history packed into a single array.
        hot_item_users: User count above which an item's pair aggregation is split across tasks.
        hot_item_pairs: The equivalent threshold for the total history length of an item's users.
        pairs_per_task: Target number of item pairs aggregated per task.
        rows_per_key: Row count per key above which a join is salted or row numbering is split.
        rows_per_wave: Row count above which a stored table is shuffled in sequential batches.
        broadcast_bytes: Maximum on-disk size in bytes of a lookup table that is broadcast instead of salted.
        probed_cells: Maximum number of user-item entries from long histories to broadcast.
            A negative ``broadcast_bytes`` disables the broadcast.
        broadcast_audiences: The equivalent limit for items whose user counts are broadcast, at four bytes each.
        broadcast_hashes: The equivalent limit for ids whose hashes are broadcast, each with one or two numeric values.
        broadcast_id_bytes: The equivalent limit for the total bytes of all item ids, where broadcasting them
            avoids shuffling the pairs.
    """

    history_block: int = 4096
    hot_item_users: int = 100_000
    hot_item_pairs: int = 5_000_000
    pairs_per_task: int = 400_000
    rows_per_key: int = 1_000_000
    rows_per_wave: int = 100_000_000
    broadcast_bytes: int = 10 * 1024 * 1024
    probed_cells: int = 1_500_000
    broadcast_audiences: int = 25_000_000
    broadcast_hashes: int = 20_000_000
    broadcast_id_bytes: int = 192 * 1024 * 1024

    @classmethod
    def of(cls, spark: SparkSession) -> ExecutionLimits:
        """Read the limits from the session config, falling back to the defaults."""
        return cls(
            **{
                f.name: int(spark.conf.get(f"spark.coplay.{f.name}", str(f.default)))
                for f in fields(cls)
            }
        )
