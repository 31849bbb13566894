"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names.

Writing an intermediate result there cuts its lineage, lets it outlive any executor and tells the
planner its true size. Only folders that this module has made are ever removed: at the end of the
enclosing :func:`scratch_scope`, or else when the application exits.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from coplay.sources import files

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Unlike Parquet's default codec, zstd also compresses unique IDs drawn from a small character set.
COMPACT_CODEC = "zstd"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="coplay-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/coplay-{purpose}-{uuid.uuid4().hex}"


def _write_scratch_table(
    df: DataFrame,
    spark: SparkSession,
    scope: ExitStack | None,
    codec: str | None = None,
) -> DataFrame:
    path = new_scratch_path(spark, "scratch")
    df.write.parquet(path, compression=codec)
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    if scope is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scope.callback(fs.delete, hadoop_path, True)
    return spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and read it back with ``spark``, which defaults to its own session."""
    return _write_scratch_table(df, spark or df.sparkSession, _scope.get())


@contextmanager
def scratch_scope() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch tables created inside the block or decorated function on exit.

    Results needed afterwards must be persisted elsewhere first. For that, the context manager
    yields a function that behaves like :func:`materialize` called in the parent scope.
    """
    parent_scope = _scope.get()
    with ExitStack() as cleanup_stack:
        token = _scope.set(cleanup_stack)
        try:
            yield lambda df: _write_scratch_table(df, df.sparkSession, parent_scope)
        finally:
            _scope.reset(token)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in the block finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def materialize_compact(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but with stronger compression and immediate shuffle cleanup for large tables."""
    with releasing_shuffles(df.sparkSession):
        return _write_scratch_table(df, df.sparkSession, _scope.get(), COMPACT_CODEC)
