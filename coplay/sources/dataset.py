"""Access to a directory of Parquet tables containing listening data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from coplay.sources import schemas
from coplay.sources.scratch import new_scratch_path
from coplay.sources.text import write_delivery


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table from a user-supplied path and conform it to ``schema``. Raise if a column is missing."""
    return spark.read.parquet(path).select(*schema.names).to(schema)


@dataclass(frozen=True)
class Dataset:
    """Reader for tables stored at ``<folder>/<name>.parquet``, each a single file or a directory of files."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read the named table, inferring the schema from the files if ``schema`` is omitted."""
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    @property
    def plays(self) -> DataFrame:
        """Play counts by user and song. Keys may be duplicated and all columns are nullable."""
        return self.table("play_triplets", schemas.PLAYS)

    @property
    def catalog(self) -> DataFrame:
        """Song metadata. An item id may have multiple rows."""
        return self.table("song_catalog", schemas.CATALOG)

    @property
    def panel(self) -> DataFrame:
        """Holdout users, whose plays are excluded from training."""
        return self.table("holdout_users", schemas.USERS)

    @property
    def listens(self) -> DataFrame:
        """Individual listen events, with at-least-once delivery."""
        return self.table("listen_events", schemas.LISTENS)

    @property
    def play_lines(self) -> DataFrame:
        """Archived raw lines of the plays feed."""
        return self.table("triplet_lines", schemas.ARCHIVED_LINES)

    @property
    def catalog_lines(self) -> DataFrame:
        """Archived raw lines of the song catalog feed."""
        return self.table("catalog_lines", schemas.ARCHIVED_LINES)

    @property
    def rule_lines(self) -> DataFrame:
        """Archived raw lines of externally mined rule files."""
        return self.table("rule_lines", schemas.ARCHIVED_LINES)

    def play_files(self) -> str:
        """Restore the plays feed as text files in shared scratch storage and return the path."""
        return self._restore(self.play_lines)

    def catalog_files(self) -> str:
        """Restore the song catalog feed as text files in shared scratch storage and return the path."""
        return self._restore(self.catalog_lines)

    def rule_files(self) -> str:
        """Restore the rule files in shared scratch storage and return the path."""
        return self._restore(self.rule_lines)

    def _restore(self, lines: DataFrame) -> str:
        return write_delivery(lines, new_scratch_path(self.spark, "delivery"))
