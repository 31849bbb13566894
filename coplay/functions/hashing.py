"""Deterministic hashing for sampling and bucketing.

Pseudo-random values are hashes of a seed and ids, so they do not depend on partitioning, row order or
task retries. MD5 is used wherever another engine must be able to reproduce the result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)

HASH_RANGE = 2**32


def draw(seed: int, *id_cols: str) -> Column:
    """Return the hex MD5 of ``<seed>:<id>[:<id>...]``, or null if any id is null."""
    parts = [part for name in id_cols for part in (lit(":"), col(name).cast("string"))]
    return md5(concat(lit(str(seed)), *parts))


def seeded_hash_int(seed: int, *id_cols: str) -> Column:
    """Return the first eight hex digits of :func:`draw` as an integer below ``HASH_RANGE``."""
    return conv(substring(draw(seed, *id_cols), 1, 8), 16, 10).cast("long")


def hash_uniform(seed: int, *cols: Column | str) -> Column:
    """Return a cheap uniform hash in [0, 1), for sampling that only needs to be reproducible in Spark."""
    return shiftrightunsigned(xxhash64(lit(seed), *cols), 11) / float(2**53)


def bucket(num_buckets: Column | int, *cols: Column | str) -> Column:
    """Return a hash bucket from 0 to ``num_buckets - 1``. Equal values get the same bucket."""
    return pmod(xxhash64(*cols), lit(num_buckets)).cast("int")
