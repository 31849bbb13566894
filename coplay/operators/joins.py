"""Skew-aware join, partitioning and union helpers shared by the other operators."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from coplay.functions.hashing import bucket
from coplay.settings import RANDOM_SEED, ExecutionLimits

# Caps the broadcast list of hot keys. Any key beyond the cap holds under 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key right at the hot-key threshold.
_SAMPLES_PER_HOT_KEY = 100

# Caps the task count of fan-out stages, as a multiple of the session's shuffle partitions.
_MAX_TASKS_PER_PARTITION = 32

# Each pass may need a full table scan, so the number of passes must not grow with table size.
_MAX_SHUFFLE_PASSES = 16

# Approximate number of hashes per broadcast bucket. Each row searches one bucket.
_HASH_BUCKET_SIZE = 32

# Number of 64-bit words in a broadcast key bitmap.
_BITMAP_WORDS = 2**19


def task_count(spark: SparkSession, n_rows: float) -> int:
    """Return the number of tasks needed for each to aggregate its share of ``n_rows`` in memory."""
    max_tasks = _MAX_TASKS_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    return min(
        max_tasks,
        max(
            spark.sparkContext.defaultParallelism,
            math.ceil(n_rows / ExecutionLimits.of(spark).pairs_per_task),
        ),
    )


def shuffle_pass_count(df: DataFrame, width: int = 1) -> int:
    """Return how many passes to shuffle a materialized ``df`` in, so the disk holds only one pass's shuffle files.

    Each row counts ``width`` times, to account for shuffled rows that are much wider than a pair of ids.
    """
    return min(
        _MAX_SHUFFLE_PASSES,
        max(
            1,
            math.ceil(
                df.count() * width / ExecutionLimits.of(df.sparkSession).rows_per_wave
            ),
        ),
    )


def _estimate_key_sizes(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return ``hot_key, size`` per sampled key, where ``size`` is its estimated row count divided by ``limit``."""
    sample = df.select(col(key).alias("hot_key")).sample(
        min(1.0, _SAMPLES_PER_HOT_KEY / limit), RANDOM_SEED
    )
    return sample.groupBy("hot_key").agg(
        (count("*") / min(limit, _SAMPLES_PER_HOT_KEY)).alias("size")
    )


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return ``hot_key, pieces``: the keys (including null) too large for one task, and how many tasks each needs.

    Sizes are estimated from a sample to avoid shuffling all keys. They only affect the choice of
    plan, so an inaccurate estimate cannot change a result.
    """
    sizes = _estimate_key_sizes(
        df, key, ExecutionLimits.of(df.sparkSession).rows_per_key
    )
    hot_keys = sizes.filter(col("size") > 1).select(
        "hot_key", ceil("size").alias("pieces")
    )
    return hot_keys.orderBy(desc("pieces")).limit(_MAX_HOT_KEYS)


class HotKeySplit(NamedTuple):
    """Rows split by whether their key fits in a single task.

    Attributes:
        ordinary: The rows whose key fits in a single task.
        hot: The rows with a key from :func:`find_hot_keys`, or ``None`` if there are none.
        tasks: The :func:`task_count` for all rows.
    """

    ordinary: DataFrame
    hot: DataFrame | None
    tasks: int


def split_hot_keys(df: DataFrame, key: str) -> HotKeySplit:
    """Split off the rows with hot keys so that the rest can be repartitioned by ``key``."""
    spark = df.sparkSession
    limit = ExecutionLimits.of(spark).rows_per_key
    total_size, max_size = (
        _estimate_key_sizes(df, key, limit)
        .agg(F.sum("size"), F.max("size"))
        .collect()[0]
    )
    tasks = task_count(spark, (total_size or 0) * limit)
    if (max_size or 0) <= 1:
        return HotKeySplit(df, None, tasks)
    hot_keys = find_hot_keys(df, key).toDF("_hot_key", "_pieces")
    broadcast_keys = broadcast(
        spark.createDataFrame(hot_keys.toArrow(), hot_keys.schema)
    )
    is_hot = col(key).eqNullSafe(col("_hot_key"))
    return HotKeySplit(
        df.join(broadcast_keys, is_hot, "left_anti"),
        df.join(broadcast_keys, is_hot, "left_semi"),
        tasks,
    )


def colocate_parts_by_key(df: DataFrame, key: str) -> list[DataFrame]:
    """Split ``df`` into DataFrames with disjoint keys, ready to be grouped by ``key`` and further columns.

    Adjacent rows with the same key stay adjacent, which improves compression. Hot keys are not repartitioned.
    """
    non_hot, hot, tasks = split_hot_keys(df, key)
    return [non_hot.repartition(tasks, key), *([] if hot is None else [hot])]


def colocation_task_count(df: DataFrame, key: str, fan_out: int = 1) -> int | None:
    """Return the task count for partitioning by ``key``, or ``None`` if any key is hot.

    Assumes that each row of the materialized ``df`` expands to ``fan_out`` rows.
    """
    limit = math.ceil(ExecutionLimits.of(df.sparkSession).rows_per_key / fan_out)
    total_size, max_size = (
        _estimate_key_sizes(df, key, limit).agg(F.sum("size"), F.max("size")).first()
    )
    return (
        task_count(df.sparkSession, (total_size or 0) * limit * fan_out)
        if (max_size or 0) <= 1
        else None
    )


def colocate_unless_skewed(df: DataFrame, key: str) -> DataFrame:
    """Repartition a materialized ``df`` by ``key``, or return it unchanged if any key is hot.

    This is the single-DataFrame variant of :func:`colocate_parts_by_key`.
    """
    tasks = colocation_task_count(df, key)
    return df if tasks is None else df.repartition(tasks, key)


def fits_broadcast(df: DataFrame) -> bool:
    """Check that the planner's size estimate is within ``broadcast_bytes`` and the session's broadcast threshold."""
    spark = df.sparkSession
    limit = min(
        ExecutionLimits.of(spark).broadcast_bytes,
        spark._jconf.autoBroadcastJoinThreshold(),
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= limit
    )


def join_lookup(
    facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``facts``, which may be skewed on the join key, to a lookup table with few rows per key.

    The lookup is broadcast if it passes :func:`fits_broadcast`. Otherwise the hot keys in ``facts``
    (see :func:`find_hot_keys`) are salted, and only their lookup rows are replicated. That reads
    ``facts`` twice, so both sides should be materialized.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be of type {how!r}")
    if fits_broadcast(lookup):
        return facts.join(broadcast(lookup), key, how)
    return join_salted(facts, lookup, key, find_hot_keys(facts, key), how)


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: DataFrame,
    how: str = "inner",
    strategy: str | None = None,
) -> DataFrame:
    """Shuffle-join ``facts`` to ``lookup``, salting a small set of ``hot_keys`` in the :func:`find_hot_keys` schema.

    ``strategy`` is a join hint for the lookup.
    """

    def apply_hint(df: DataFrame) -> DataFrame:
        return df.hint(strategy) if strategy else df

    salt_counts = hot_keys.toDF("_hot_key", "_salts")
    arrow_table = salt_counts.toArrow()
    if not arrow_table.num_rows:
        return facts.join(apply_hint(lookup), key, how)
    local_salt_counts = facts.sparkSession.createDataFrame(
        arrow_table, salt_counts.schema
    )

    def add_salt(df: DataFrame, salt) -> DataFrame:
        joined = df.join(
            broadcast(local_salt_counts), col(key).eqNullSafe(col("_hot_key")), "left"
        )
        return joined.withColumn("_salt", salt).drop("_hot_key", "_salts")

    # Salting by partition id distributes even identical rows, and gives the same salt when a task is retried.
    n_salts = coalesce("_salts", lit(1))
    salted_facts = add_salt(facts, pmod(spark_partition_id(), n_salts))
    replicated_lookup = add_salt(lookup, explode(sequence(lit(0), n_salts - 1)))
    return salted_facts.join(apply_hint(replicated_lookup), [key, "_salt"], how).drop(
        "_salt"
    )


def hash_bucket_count(lookup: DataFrame, key: str) -> int | None:
    """Return ``n_buckets`` for :func:`join_by_hash`, or ``None`` if ``lookup`` is too large or has a hash collision."""
    limits = ExecutionLimits.of(lookup.sparkSession)
    if limits.broadcast_bytes < 0:
        return None
    n_rows, n_hashes = lookup.agg(count("*"), count_distinct(xxhash64(key))).first()
    return (
        n_rows // _HASH_BUCKET_SIZE + 1
        if n_hashes == n_rows <= limits.broadcast_hashes
        else None
    )


def join_by_hash(
    facts: DataFrame, lookup: DataFrame, key: str, n_buckets: int | None
) -> DataFrame:
    """Inner-join a lookup with a few numeric values per key, like :func:`join_lookup` but without shuffling ``facts``.

    Keys are replaced by hashes to make the lookup small enough to broadcast. The result is exact if all keys
    on both sides occur in the table for which :func:`hash_bucket_count` returned ``n_buckets``.
    """
    if n_buckets is None or fits_broadcast(lookup):
        return join_lookup(facts, lookup, key)
    value_cols = lookup.drop(key).columns
    key_hash = xxhash64(key)
    bucket_id = bucket(n_buckets, key)
    entries = collect_list(struct(key_hash.alias(key), *value_cols))
    arrays = (entries[name].alias(f"_shelved_{name}") for name in lookup.columns)
    buckets = (
        lookup.filter(isnotnull(key)).groupBy(bucket_id.alias("_shelf")).agg(*arrays)
    )
    slot = (array_position(f"_shelved_{key}", key_hash) - 1).cast("int")
    matched = (
        facts.join(broadcast(buckets), bucket_id == col("_shelf"))
        .withColumn("_slot", slot)
        .filter("_slot >= 0")
    )
    return matched.select(
        *facts.columns,
        *(get(f"_shelved_{name}", "_slot").alias(name) for name in value_cols),
    )


def mark_possible_matches(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Add a ``_possible`` flag that is true for every row whose ``key`` occurs in ``keys``, allowing false positives.

    Uses a broadcast bitmap of bounded size (a single-hash Bloom filter), so ``df`` is not shuffled.
    """
    word_index = bucket(_BITMAP_WORDS, key)
    bit_mask = expr(f"shiftleft(1L, int(shiftrightunsigned(xxhash64({key}), 58)))")
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = df.join(broadcast(bitmap), word_index == col("_word"), "left")
    return joined.select(
        *df.columns, (col("_bits").bitwiseAND(bit_mask) != 0).alias("_possible")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(
    dfs: Mapping[str, DataFrame], source_col: str = "model"
) -> DataFrame:
    """Apply :func:`union_all`, adding a leading column that names each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )
