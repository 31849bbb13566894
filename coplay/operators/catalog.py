"""Song catalogue operators: title and artist enrichment, and reconciliation against the plays table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnull,
    lower,
    struct,
    trim,
    when,
)

from coplay.operators.cooccurrence import shared_user_top_k
from coplay.operators.joins import join_lookup
from coplay.operators.pairs import PAIR_KEY
from coplay.operators.plays import drop_null_ids
from coplay.operators.ranking import top_k_per_group
from coplay.operators.stats import item_user_counts
from coplay.settings import DEFAULT_TOP_K
from coplay.sources.scratch import materialize, materialize_compact


def deduplicate_catalog(catalog: DataFrame) -> DataFrame:
    """Return the first ``item_id, title, artist_name`` row per id, ordered by title, then artist, nulls last."""
    sort_key = struct(isnull("title"), "title", isnull("artist_name"), "artist_name")
    first_entries = (
        catalog.filter(col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.min(sort_key).alias("entry"))
    )
    return first_entries.select("item_id", "entry.title", "entry.artist_name")


def item_artists(catalog: DataFrame) -> DataFrame:
    """Return ``item_id, artist`` with each id's minimum trimmed, lowercased artist name, omitting ids with none."""
    normalized = catalog.select("item_id", lower(trim("artist_name")).alias("artist"))
    valid = normalized.filter(col("item_id").isNotNull() & (col("artist") != ""))
    return valid.groupBy("item_id").agg(F.min("artist").alias("artist"))


def attach_titles(lists: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add both items' title and artist to materialized neighbour lists, with nulls for ids not in the catalogue."""
    entries = materialize_compact(deduplicate_catalog(catalog))

    def lookup(side: str) -> DataFrame:
        return entries.toDF(f"{side}_item_id", f"{side}_title", f"{side}_artist")

    # Only also_item_id can be skewed. Checking driver_item_id for hot keys too would run the first join twice.
    joined = join_lookup(lists, lookup("also"), "also_item_id", "left").join(
        lookup("driver"), "driver_item_id", "left"
    )
    return joined.select(
        *lists.columns, "driver_title", "driver_artist", "also_title", "also_artist"
    )


def artist_neighbors(
    plays: DataFrame, catalog: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each artist's top ``k`` neighbours, ranked by the number of shared listeners."""
    artist_plays = join_lookup(
        drop_null_ids(plays), materialize(item_artists(catalog)), "item_id"
    )
    lists = shared_user_top_k(
        artist_plays.select("user_id", col("artist").alias("item_id")), k
    )
    return lists.withColumnsRenamed(
        {"driver_item_id": "driver_artist", "also_item_id": "also_artist"}
    )


def cold_start_lists(
    plays: DataFrame, catalog: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """For each unplayed song, return its artist's top ``k`` songs by user count."""
    songs = materialize(
        item_artists(catalog).join(
            item_user_counts(drop_null_ids(plays)), "item_id", "left"
        )
    )
    has_plays = col("item_users").isNotNull()
    top_songs = top_k_per_group(
        songs.filter(has_plays), "artist", "item_users", "item_id", k
    )
    unplayed = songs.filter(~has_plays).select(
        col("item_id").alias("driver_item_id"), "artist"
    )
    lists = join_lookup(
        unplayed,
        materialize(top_songs.withColumnRenamed("item_id", "also_item_id")),
        "artist",
    )
    return lists.select(*PAIR_KEY, "artist", "item_users", "rank")


def audit_catalog_matches(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Classify each id in either table as ``missing`` from the catalogue, ``unplayed``, ``ambiguous`` or ``matched``."""
    has_item_id = col("item_id").isNotNull()
    play_stats = plays.filter(has_item_id).groupBy("item_id")
    play_stats = play_stats.agg(
        count("*").alias("play_rows"), count_distinct("user_id").alias("item_users")
    )
    catalog_stats = (
        catalog.filter(has_item_id)
        .distinct()
        .groupBy("item_id")
        .agg(count("*").alias("catalog_versions"))
    )
    status = (
        when(col("catalog_versions") == 0, "missing")
        .when(col("play_rows") == 0, "unplayed")
        .when(col("catalog_versions") > 1, "ambiguous")
        .otherwise("matched")
    )
    counts = play_stats.join(catalog_stats, "item_id", "full").fillna(
        0, ["play_rows", "item_users", "catalog_versions"]
    )
    return counts.withColumn("status", status)
