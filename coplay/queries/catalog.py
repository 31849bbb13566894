"""Queries that join against the song catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coplay.operators import catalog
from coplay.operators.ratios import nb_top_k
from coplay.queries import sql
from coplay.sources.dataset import Dataset
from coplay.sources.scratch import materialize_compact


def neighbors_with_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the NB lists enriched with each song's title and artist."""
    data = Dataset(spark, data_dir)
    return catalog.attach_titles(
        materialize_compact(nb_top_k(data.plays).drop("co_count")), data.catalog
    )


NEIGHBORS_WITH_TITLES_SQL = f"""{sql.WITH_MODELS},
    songs AS (
        FROM song_catalog
        QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY title NULLS LAST, artist_name NULLS LAST) = 1)
    SELECT nb.* EXCLUDE (co_count), a.title AS driver_title, a.artist_name AS driver_artist,
           b.title AS also_title, b.artist_name AS also_artist
    FROM nb LEFT JOIN songs a ON a.item_id = driver_item_id LEFT JOIN songs b ON b.item_id = also_item_id"""


def artist_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each artist's top 10 related artists by shared listener count."""
    data = Dataset(spark, data_dir)
    return catalog.artist_neighbors(data.plays, data.catalog)


ARTIST_NEIGHBORS_SQL = f"""{sql.WITH_MODELS}
    SELECT driver_item_id AS driver_artist, also_item_id AS also_artist, co_count AS shared_users, rank
    FROM ({sql.shared_user_lists("SELECT user_id, artist AS item_id FROM baskets JOIN artists USING (item_id)")})"""


def cold_song_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the same artist's most popular songs as a cold-start fallback for songs with no plays."""
    data = Dataset(spark, data_dir)
    return catalog.cold_start_lists(data.plays, data.catalog)


COLD_SONG_FALLBACK_SQL = sql.WITH_MODELS + sql.top_ten_per_group(
    """SELECT cold.item_id AS driver_item_id, heard.item_id AS also_item_id, artist, item_users
       FROM (FROM artists ANTI JOIN baskets USING (item_id)) cold
       JOIN (FROM artists JOIN items USING (item_id) WHERE item_users > 0) heard USING (artist)""",
    "item_users DESC, also_item_id",
)


def catalog_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile plays with the catalogue, marking each song as matched, missing, ambiguous or unplayed."""
    data = Dataset(spark, data_dir)
    return catalog.audit_catalog_matches(data.plays, data.catalog)


CATALOG_MATCH_AUDIT_SQL = """
    SELECT *, CASE WHEN catalog_versions = 0 THEN 'missing' WHEN play_rows = 0 THEN 'unplayed'
                   WHEN catalog_versions > 1 THEN 'ambiguous' ELSE 'matched' END AS status
    FROM (SELECT item_id,
                 (SELECT count(*) FROM play_triplets p WHERE p.item_id = i.item_id) AS play_rows,
                 (SELECT count(DISTINCT user_id) FROM play_triplets p WHERE p.item_id = i.item_id) AS item_users,
                 (SELECT count(DISTINCT c) FROM song_catalog c WHERE c.item_id = i.item_id) AS catalog_versions
          FROM (SELECT item_id FROM play_triplets UNION SELECT item_id FROM song_catalog) i
          WHERE item_id IS NOT NULL)"""
