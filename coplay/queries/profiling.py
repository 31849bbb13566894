"""Queries for profiling the plays table before modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coplay.operators import plays, stats
from coplay.queries import sql
from coplay.sources.dataset import Dataset


def item_audience_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's distinct user count, number of rows with a non-null play count, and NB threshold."""
    return stats.item_audience_stats(Dataset(spark, data_dir).plays)


ITEM_AUDIENCE_STATS_SQL = f"""{sql.WITH_MODELS}
    SELECT *, {sql.threshold("row_count")} AS threshold,
           item_users / nullif((SELECT count(DISTINCT user_id) FROM play_triplets), 0) AS audience_share
    FROM items"""


def user_history_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct song count, row count and total plays per user."""
    return stats.user_history_sizes(Dataset(spark, data_dir).plays)


USER_HISTORY_SIZES_SQL = """
    SELECT user_id, count(DISTINCT item_id) AS n_items, count(*) AS row_count,
           CAST(sum(play_count) AS BIGINT) AS total_plays
    FROM play_triplets GROUP BY ALL"""


def triplet_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return user and song totals, plus counts of the nulls and duplicate keys that would distort pair counts."""
    return stats.quality_summary(Dataset(spark, data_dir).plays)


TRIPLET_QUALITY_SUMMARY_SQL = """
    WITH filled AS (
        SELECT count(*) AS copies FROM play_triplets WHERE user_id IS NOT NULL AND item_id IS NOT NULL
        GROUP BY user_id, item_id)
    SELECT *, cells / nullif(total_users * total_items, 0) AS density
    FROM (SELECT count(*) AS total_rows, count(DISTINCT user_id) AS total_users, count(DISTINCT item_id) AS total_items,
                 count(*) - count(user_id) AS null_users, count(*) - count(item_id) AS null_items,
                 count(*) - count(play_count) AS null_plays, count(*) FILTER (play_count <= 0) AS nonpositive_plays,
                 (SELECT count(*) FROM filled) AS cells,
                 (SELECT count(*) FROM filled WHERE copies > 1) AS repeated_cells
          FROM play_triplets)"""


def pair_fanout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row pairs generated per history-length bucket, to size a co-occurrence job before running it."""
    return stats.pair_fanout(Dataset(spark, data_dir).plays)


PAIR_FANOUT_REPORT_SQL = """
    WITH known AS (FROM play_triplets WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
    sizes AS (SELECT user_id, count(*) AS size FROM known GROUP BY ALL),
    caused AS (
        SELECT user_id, count(*) FILTER (a.item_id <> b.item_id) AS n FROM known a JOIN known b USING (user_id)
        GROUP BY ALL)
    SELECT *, pair_rows / nullif(sum(pair_rows) OVER (), 0) AS pair_share
    FROM (SELECT CAST(2 ** floor(log2(size)) AS BIGINT) AS size_band, count(*) AS n_users,
                 CAST(sum(size) AS BIGINT) AS row_count, CAST(sum(n) AS BIGINT) AS pair_rows
          FROM sizes JOIN caused USING (user_id) GROUP BY ALL)"""


def normalize_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase user ids and deduplicate plays by user and song, so that counts reflect distinct users."""
    return plays.normalize_user_ids(Dataset(spark, data_dir).plays)


NORMALIZE_USER_IDS_SQL = """
    SELECT lower(user_id) AS user_id, item_id, max(play_count) AS play_count, count(*) AS source_rows
    FROM play_triplets WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY 1, 2"""


def top_songs_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's ten most played songs."""
    return plays.most_played(Dataset(spark, data_dir).plays)


TOP_SONGS_PER_USER_SQL = sql.top_ten_per_group(
    """SELECT user_id, item_id, max(play_count) AS play_count FROM play_triplets
       WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL""",
    "play_count DESC NULLS LAST, item_id",
    "user_id",
)
