"""Top-k ranking and row numbering for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    get,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from coplay.operators.joins import find_hot_keys
from coplay.settings import DEFAULT_TOP_K
from coplay.sources.scratch import materialize, materialize_compact


def top_k_per_group(
    rows: DataFrame,
    group: str | Sequence[str],
    score: Column | str,
    tie_breaker: str,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank``.

    Rows are ordered by ``score`` descending, then ``tie_breaker`` ascending, nulls last in both. Spark
    limits each partition to ``k`` rows per group before the shuffle, so no task receives all of a
    skewed group. This applies for ``k`` up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    keys = [group] if isinstance(group, str) else list(group)
    window = Window.partitionBy(*keys).orderBy(
        desc_nulls_last(score), asc_nulls_last(tie_breaker)
    )
    return rows.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)


def top_neighbors(
    pairs: DataFrame, score: Column | str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the top ``k`` pairs per ``driver_item_id``, breaking ties by ascending ``also_item_id``."""
    return top_k_per_group(pairs, "driver_item_id", score, "also_item_id", k)


def number_rows(
    rows: DataFrame, group: str, order: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    A window sorts each group in a single task, so it is used only if there are no hot keys.
    """
    if not find_hot_keys(rows, group).isEmpty():
        return number_by_ranges(rows, group, order)
    return number_by_window(rows, group, order)


def number_by_window(
    rows: DataFrame, group: str, order: Sequence[Column | str]
) -> DataFrame:
    """Number rows like :func:`number_rows` using a window, for groups known to be small."""
    window = Window.partitionBy(group).orderBy(*order)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return rows.withColumns(
        {
            "position": row_number().over(window).cast("long"),
            "group_size": F.count("*").over(unbounded_window),
        }
    )


def number_by_ranges(
    rows: DataFrame, group: str, order: Sequence[Column | str]
) -> DataFrame:
    """Number rows like :func:`number_rows` using range partitioning, for groups known to be large.

    After a global sort, each partition's row numbers are offset by the group's row count in earlier partitions.
    """
    index_columns = {
        "_range": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    ordered = materialize(rows.orderBy(group, *order).withColumns(index_columns))
    partition_stats = ordered.groupBy(
        col(group).alias("_group"), col("_range").alias("_span")
    ).agg(F.max("_serial").alias("_last"), F.count("*").alias("_rows"))
    group_window = Window.partitionBy("_group")
    offsets = partition_stats.select(
        "_group",
        "_span",
        (F.sum("_rows").over(group_window.orderBy("_span")) - col("_last")).alias(
            "_shift"
        ),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    joined = ordered.join(
        offsets, col(group).eqNullSafe(col("_group")) & (col("_range") == col("_span"))
    )
    return joined.select(
        *rows.columns, (col("_serial") + col("_shift")).alias("position"), "group_size"
    )


def with_ordered_codes(rows: DataFrame, key: str) -> DataFrame:
    """Materialize a table with a unique ``key`` and add an order-preserving integer ``code``, 32-bit if it fits.

    Only one row per partition is collected, to compute the offsets that make the codes consecutive.
    """
    index_columns = {
        "_range": spark_partition_id(),
        "code": monotonically_increasing_id(),
    }
    ordered = materialize_compact(rows.orderBy(key).withColumns(index_columns))
    offsets, total = [0], 0
    for partition_id, min_code, count in sorted(
        ordered.groupBy("_range").agg(F.min("code"), F.count("*")).collect()
    ):
        offsets += [0] * (partition_id + 1 - len(offsets))
        offsets[partition_id], total = total - min_code, total + count
    offset = get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), "_range"
    )
    return ordered.withColumn(
        "code", (col("code") + offset).cast("int" if total < 2**31 else "long")
    ).drop("_range")
