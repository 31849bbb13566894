"""Storage for job outputs: Parquet tables under one root directory and in one Spark database.

Data is always written to a new directory, and the catalog is updated to point at it only after the
write commits. Readers therefore see either the old or the new version, never a mix; a failed job
leaves its tables unchanged; and a table can be overwritten by a query that reads from it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from enum import Enum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from coplay.functions.parsing import sql_string_literal
from coplay.sources import files
from coplay.sources.scratch import COMPACT_CODEC, releasing_shuffles, new_scratch_path

_SCHEMA_FILE_NAME = "_schema.ddl"


class SaveMode(Enum):
    """Save behavior when the target table already exists."""

    REBUILD = "rebuild"
    KEEP = "keep"
    FAIL = "fail"


class TableExistsError(RuntimeError):
    """Raised when saving to an existing table with ``SaveMode.FAIL``."""


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9_]+", name):
        raise ValueError(f"{name!r} may only hold letters, digits and underscores")
    return name


def define_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace a temporary view of ``df`` and return the view as a DataFrame."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


class Warehouse:
    """Versioned tables stored under ``root``, available to any session that opens the same root.

    Each version is a directory ``tables/<name>/<number>[-<label>]``, and the latest committed one
    is current. Older versions are retained for active readers; see :meth:`superseded`. Concurrent
    writes to the same table are not supported.
    """

    def __init__(
        self, spark: SparkSession, root: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.root = files.qualify_path(spark, root)
        self.database = _validate_name(
            database or f"coplay_{files.fingerprint(spark, root)}"
        )
        self._own_versions: set[str] = set()
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {sql_string_literal(self.path('tables'))}"
        )

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse under the shared scratch root."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root, such as an export directory."""
        return "/".join((self.root, *parts))

    def sql_name(self, name: str) -> str:
        """Return the database-qualified table name."""
        return f"{self.database}.{_validate_name(name)}"

    def versions(self, name: str) -> list[str]:
        """List the directories of a table's committed versions, oldest first."""
        table_dir = self.path("tables", _validate_name(name))
        return [
            f"{table_dir}/{subdir}"
            for subdir in files.list_committed_subdirs(self.spark, table_dir)
        ]

    def labels(self, name: str) -> list[str]:
        """List the labels of a table's committed versions, oldest first, with an empty string if unlabelled."""
        return [
            version_dir.rpartition("/")[2].partition("-")[2]
            for version_dir in self.versions(name)
        ]

    def superseded(self, name: str) -> list[str]:
        """List the old version directories that a retention job may delete once their readers have finished."""
        return self.versions(name)[:-1]

    def remove_superseded(self, name: str, keep: int = 0) -> list[str]:
        """Delete all but the latest ``keep`` :meth:`superseded` versions and return the deleted paths.

        Only versions saved by this instance are deleted. Labelled versions are kept, as they record applied changes.
        """
        stale_versions = list(zip(self.superseded(name), self.labels(name)))[
            : -keep or None
        ]
        dirs_to_delete = [
            version_dir
            for version_dir, label in stale_versions
            if version_dir in self._own_versions and not label
        ]
        for version_dir in dirs_to_delete:
            fs, hadoop_path = files.get_fs_and_path(self.spark, version_dir)
            fs.delete(hadoop_path, True)
        return dirs_to_delete

    def exists(self, name: str) -> bool:
        """Return whether the table has at least one committed version."""
        return bool(self.versions(name))

    def table(self, name: str, label: str = "") -> DataFrame:
        """Read the current version of a table, or the version with the given ``label``.

        Reading the current version adds a missing catalog entry. Only the writer updates an existing one.
        """
        versions = self._finished(name)
        version_dir = (
            dict(zip(self.labels(name), versions))[label] if label else versions[-1]
        )
        df = self.spark.read.parquet(files.literal(version_dir))
        if not (label or self.spark.catalog.tableExists(self.sql_name(name))):
            self._register(name, version_dir, df.schema)
        return df

    def save(
        self,
        name: str,
        df: DataFrame,
        mode: SaveMode = SaveMode.REBUILD,
        label: str = "",
    ) -> DataFrame:
        """Save ``df`` as a table and return the table's current contents.

        ``label`` identifies the change and acts as an idempotency key: the write is skipped if a
        version with that label is already committed, so a job that updates a table is safe to rerun.
        """
        if mode is SaveMode.FAIL and self.exists(name):
            raise TableExistsError(f"table {name} exists in {self.root}")
        if (mode is SaveMode.KEEP and self.exists(name)) or (
            label and label in self.labels(name)
        ):
            return self._republish(name)
        version_dir = self.next_folder(name, label)
        with releasing_shuffles(df.sparkSession):
            files.writer_with_success_marker(df).parquet(
                version_dir, compression=COMPACT_CODEC
            )
        self._own_versions.add(version_dir)
        return self._publish(name, version_dir, df.schema)

    def create(self, name: str, schema: StructType) -> DataFrame:
        """Create an empty table with ``schema``, replacing any existing one. Inserts enforce ``varchar`` lengths."""
        version_dir = self.next_folder(name)
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        files.write_text(
            self.spark,
            f"{version_dir}/{_SCHEMA_FILE_NAME}",
            schema.toNullable().toDDL(),
        )
        files.writer_with_success_marker(
            self.spark.range(0).select(*null_columns)
        ).mode("append").parquet(version_dir)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name(name)}")
        return self._publish(name, version_dir, schema)

    def insert(self, name: str, df: DataFrame) -> DataFrame:
        """Append ``df``, matching columns by name and casting them to the declared types.

        Not idempotent: retrying an insert duplicates its rows. For restart-safe appends, use a
        :class:`BatchTable`.
        """
        df.select(*self._republish(name).columns).write.insertInto(self.sql_name(name))
        return self.spark.table(self.sql_name(name))

    def replace_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a catalog view for ``query`` and return it as a DataFrame."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.sql_name(name)} AS {query}")
        return self.spark.table(self.sql_name(name))

    def next_folder(self, name: str, label: str = "") -> str:
        """Return the directory for a table's next version, numbered after all earlier writes, committed or not."""
        table_dir = self.path("tables", _validate_name(name))
        next_version = 1 + max(
            (
                int(subdir.partition("-")[0])
                for subdir in files.list_directory(self.spark, table_dir)
            ),
            default=0,
        )
        return f"{table_dir}/{next_version:08d}" + (
            f"-{_validate_name(label)}" if label else ""
        )

    def _finished(self, name: str) -> list[str]:
        versions = self.versions(name)
        if not versions:
            raise LookupError(f"there is no finished table {name} in {self.root}")
        return versions

    def _register(self, name: str, version_dir: str, schema: StructType) -> None:
        schema_path = f"{version_dir}/{_SCHEMA_FILE_NAME}"
        has_schema_file = files.exists(self.spark, schema_path)
        schema_ddl = (
            files.read_text(self.spark, schema_path)
            if has_schema_file
            else schema.toNullable().toDDL()
        )
        self.spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {self.sql_name(name)} ({schema_ddl}) USING parquet
            OPTIONS ('__globPaths__' 'false') LOCATION {sql_string_literal(version_dir)}"""
        )

    def _republish(self, name: str) -> DataFrame:
        """Publish the latest committed version, in case its writer failed before updating the catalog."""
        version_dir = self._finished(name)[-1]
        return self._publish(
            name,
            version_dir,
            self.spark.read.parquet(files.literal(version_dir)).schema,
        )

    def _publish(self, name: str, version_dir: str, schema: StructType) -> DataFrame:
        """Point the catalog at a version. The table stays registered throughout unless existing columns change."""
        table = self.sql_name(name)
        current_schema = (
            self.spark.table(table).schema
            if self.spark.catalog.tableExists(table)
            else None
        )
        if (
            current_schema
            and schema[: len(current_schema)].simpleString()
            == current_schema.simpleString()
        ):
            if new_fields := schema[len(current_schema) :]:
                self.spark.sql(
                    f"ALTER TABLE {table} ADD COLUMNS ({new_fields.toNullable().toDDL()})"
                )
            self.spark.sql(
                f"ALTER TABLE {table} SET LOCATION {sql_string_literal(version_dir)}"
            )
        else:
            if current_schema:
                self.spark.sql(f"DROP TABLE {table}")
            self._register(name, version_dir, schema)
        return self.spark.table(table)


class BatchTable:
    """An append-only table partitioned by batch ID.

    Appends are atomic and idempotent: appending an already committed batch ID is a no-op.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: StructType) -> None:
        self.spark = warehouse.spark
        self.sql_name = warehouse.sql_name(name)
        self.schema = schema
        self._folder = files.ensure_directory(
            self.spark, warehouse.path("batches", name)
        )
        self.spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {self.sql_name} ({schema.toNullable().toDDL()}, batch BIGINT)
            USING parquet PARTITIONED BY (batch) LOCATION {sql_string_literal(self._folder)}"""
        )
        committed_subdirs = files.list_committed_subdirs(self.spark, self._folder)
        self.batches = {
            int(subdir.removeprefix("batch=")) for subdir in committed_subdirs
        }
        self._publish(self.batches)

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch unless it is already committed, overwriting partial output from a failed attempt."""
        if batch_id not in self.batches:
            with releasing_shuffles(df.sparkSession):
                writer = files.writer_with_success_marker(df.to(self.schema)).mode(
                    "overwrite"
                )
                writer.parquet(self.folder(batch_id), compression=COMPACT_CODEC)
            self._publish({batch_id})
            self.batches.add(batch_id)

    def folder(self, batch_id: int) -> str:
        """Return the partition directory for a batch."""
        return f"{self._folder}/batch={batch_id}"

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read all committed batches, or only ``batch_id`` if given."""
        df = self.spark.table(self.sql_name)
        return (df if batch_id is None else df.filter(col("batch") == batch_id)).drop(
            "batch"
        )

    def _publish(self, batch_ids: set[int]) -> None:
        if batch_ids:
            partition_specs = " ".join(
                f"PARTITION (batch = {batch_id})" for batch_id in sorted(batch_ids)
            )
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} ADD IF NOT EXISTS {partition_specs}"
            )


class PartitionedTable:
    """A table updated by dynamic partition overwrite. Writes are idempotent."""

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        partition_by: Sequence[str],
    ) -> None:
        self.spark = warehouse.spark
        self.sql_name = warehouse.sql_name(name)
        self._partition_by = partition_by
        table_dir = files.ensure_directory(
            self.spark, warehouse.path("partitions", name)
        )
        if not self.spark.catalog.tableExists(self.sql_name):
            self.spark.sql(
                f"""
                CREATE TABLE {self.sql_name} ({schema.toNullable().toDDL()}) USING parquet
                OPTIONS (partitionOverwriteMode 'dynamic')
                PARTITIONED BY ({", ".join(partition_by)}) LOCATION {sql_string_literal(table_dir)}"""
            )
            if files.list_directory(self.spark, table_dir):
                self.spark.catalog.recoverPartitions(self.sql_name)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        rebalanced_df = df.select(*self.read().columns).hint(
            "rebalance", *self._partition_by
        )
        rebalanced_df.write.insertInto(self.sql_name, overwrite=True)

    def read(self) -> DataFrame:
        """Read the table. Filtering on a partition column enables partition pruning."""
        return self.spark.table(self.sql_name)
