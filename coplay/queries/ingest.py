"""Queries that read, load and merge source files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from coplay.operators.plays import greatest_counts
from coplay.plans import ingest
from coplay.queries.sql import WITH_DELIVERIES
from coplay.sources import schemas
from coplay.sources.dataset import Dataset
from coplay.sources.exports import merge_part_files
from coplay.sources.loader import CATALOG_FEED, PLAYS_FEED
from coplay.sources.scratch import new_scratch_path
from coplay.sources.text import read_lines, register_external_table
from coplay.sources.warehouse import Warehouse


def scan_triplet_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source play files through an external table. Invalid values become nulls."""
    table_name = Warehouse.fresh(spark).sql_name("play_files")
    return register_external_table(
        spark, table_name, Dataset(spark, data_dir).play_files(), schemas.PLAYS, "\t"
    )


SCAN_TRIPLET_FILES_SQL = f"{WITH_DELIVERIES} FROM scanned_plays"


def load_triplets_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source play files into a typed table; malformed and over-length lines go to an error log."""
    return ingest.load_feed(
        Warehouse.fresh(spark),
        PLAYS_FEED,
        Dataset(spark, data_dir).play_files(),
        "plays",
    )


LOAD_TRIPLETS_VALIDATED_SQL = f"{WITH_DELIVERIES} FROM delivered"


def load_song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source song files into a catalogue table; invalid lines go to an error log."""
    return ingest.load_feed(
        Warehouse.fresh(spark),
        CATALOG_FEED,
        Dataset(spark, data_dir).catalog_files(),
        "catalog",
    )


LOAD_SONG_CATALOG_SQL = f"""{WITH_DELIVERIES}
    SELECT item_id, title, artist_name, release_date FROM checked_songs WHERE reason IS NULL"""


def load_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected lines from both feeds, with file name and reason, so they can be fixed upstream."""
    data = Dataset(spark, data_dir)
    feed_sources = [
        (PLAYS_FEED, data.play_files()),
        (CATALOG_FEED, data.catalog_files()),
    ]
    return ingest.store_error_log(Warehouse.fresh(spark), feed_sources)


LOAD_ERROR_LOG_SQL = f"""{WITH_DELIVERIES}
    SELECT 'triplets' AS feed, file_name, raw_line, reason FROM checked_plays WHERE reason IS NOT NULL
    UNION ALL SELECT 'catalog', file_name, raw_line, reason FROM checked_songs WHERE reason IS NOT NULL"""


def append_delivery_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each source file to the play table exactly once and return the table.

    Runs three times to exercise idempotency: a partial load of two files, an incremental load of
    the remaining files, and a no-op rerun.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    source = data.play_files()
    for max_files in (2, None, None):
        appender = ingest.PlayAppender(warehouse)
        appender.start_from(data.plays)
        appender.append(source, max_files)
    return appender.plays.read()


APPEND_DELIVERY_FILES_SQL = f"""{WITH_DELIVERIES}
    SELECT user_id, item_id, play_count, file_name FROM checked_plays WHERE reason IS NULL
    UNION ALL SELECT *, NULL FROM play_triplets"""


def compact_part_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the rule files into one file and return each distinct line with its count as ``copies``.

    Compaction runs twice; the second run overwrites the output of the first.
    """
    source = Dataset(spark, data_dir).rule_files()
    destination = new_scratch_path(spark, "merged")
    for _ in range(2):
        merge_part_files(spark, source, destination, n_files=1)
    return (
        read_lines(spark.read, destination)
        .groupBy("raw_line")
        .agg(count("*").alias("copies"))
    )


COMPACT_PART_FILES_SQL = (
    "SELECT raw_line, count(*) AS copies FROM rule_lines GROUP BY ALL"
)


def upsert_triplet_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming play counts by user and song, and return each row with its merge ``action``."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    warehouse.save("play_counts", greatest_counts(data.plays))
    return ingest.upsert_plays(warehouse, data.play_lines, "play_counts")


UPSERT_TRIPLET_DELIVERY_SQL = f"""{WITH_DELIVERIES},
    stored AS (
        SELECT user_id, item_id, max(play_count) AS play_count FROM play_triplets
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL),
    changes AS (
        SELECT user_id, item_id, arg_max(play_count, line_id) AS play_count FROM checked_plays
        WHERE reason IS NULL AND user_id IS NOT NULL AND item_id IS NOT NULL AND play_count IS NOT NULL GROUP BY ALL)
    SELECT user_id, item_id, coalesce(c.play_count, s.play_count) AS play_count,
           CASE WHEN s.user_id IS NULL THEN 'inserted'
                WHEN c.user_id IS NOT NULL AND c.play_count IS DISTINCT FROM s.play_count THEN 'updated'
                ELSE 'kept' END AS action
    FROM stored s FULL JOIN changes c USING (user_id, item_id)"""


def upsert_song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrections and new songs into the catalogue, and return each row with its merge ``action``."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    warehouse.save("catalog", data.catalog)
    return ingest.upsert_catalog(warehouse, data.catalog_lines, "catalog")


UPSERT_SONG_CATALOG_SQL = f"""{WITH_DELIVERIES},
    changes AS (
        SELECT item_id, title, artist_name, release_date FROM checked_songs WHERE reason IS NULL AND item_id IS NOT NULL
        QUALIFY line_id = max(line_id) OVER (PARTITION BY item_id))
    SELECT *, 'kept' AS action FROM song_catalog ANTI JOIN changes USING (item_id)
    UNION ALL SELECT *, 'replaced' FROM changes SEMI JOIN song_catalog USING (item_id)
    UNION ALL SELECT *, 'inserted' FROM changes ANTI JOIN song_catalog USING (item_id)"""
