"""Alternative song similarity measures and graph queries over the recommendation lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coplay.operators import graph, similarity
from coplay.operators.cooccurrence import cf_top_k
from coplay.operators.split import HoldoutSplit
from coplay.queries import sql
from coplay.sources.dataset import Dataset


def cosine_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 matches per song by cosine similarity of log-scaled play counts, discounting popularity."""
    return similarity.cosine_neighbors(Dataset(spark, data_dir).plays)


COSINE_NEIGHBORS_SQL = """
    WITH weights AS (
        SELECT user_id, item_id, ln(1 + CAST(max(play_count) AS DOUBLE)) AS w FROM play_triplets
        WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND play_count >= 1 GROUP BY ALL),
    vectors AS (SELECT *, sqrt(sum(w * w) OVER (PARTITION BY item_id)) AS norm FROM weights)""" + sql.top_ten_per_group(
    """SELECT a.item_id AS driver_item_id, b.item_id AS also_item_id,
              sum(a.w * b.w) / any_value(a.norm * b.norm) AS similarity
       FROM vectors a JOIN vectors b USING (user_id) WHERE a.item_id <> b.item_id GROUP BY ALL""",
    "round(similarity, 9) DESC, also_item_id",
)


def session_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build co-occurrence lists from listening sessions instead of full user histories."""
    return similarity.session_neighbors(Dataset(spark, data_dir).listens)


SESSION_NEIGHBORS_SQL = f"""
    WITH steps AS (
        SELECT *,
               played_at > lag(played_at) OVER (PARTITION BY user_id ORDER BY played_at) + INTERVAL 30 MINUTE AS opens
        FROM listen_events WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND played_at IS NOT NULL),
    sessions AS (
        SELECT (user_id, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY played_at)) AS session, item_id
        FROM steps)
    SELECT * RENAME (co_count AS n_sessions)
    FROM ({sql.shared_user_lists("SELECT session AS user_id, item_id FROM sessions")})"""


def song_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of songs linked by association rules that hold in both directions."""
    return graph.connected_components(
        graph.mutual_links(Dataset(spark, data_dir).plays)
    )


SONG_COMPONENTS_SQL = f"""{sql.WITH_MODELS},
    links AS MATERIALIZED (SELECT a, b FROM basket_pairs WHERE c >= 2 AND c >= 0.2 * greatest(n_a, n_b)),
    reached(origin, item_id) AS (
        SELECT a, a FROM links GROUP BY a HAVING a < min(b)
        UNION SELECT origin, b FROM reached JOIN links ON a = item_id WHERE origin < b)
    SELECT item_id, min(origin) AS component_id, count(*) OVER (PARTITION BY min(origin)) AS component_size
    FROM reached GROUP BY item_id"""


def song_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's PageRank in the graph formed by the CF lists."""
    return graph.page_rank(cf_top_k(Dataset(spark, data_dir).plays))


def multi_hop_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend 10 songs per holdout user with a three-hop random walk from their seeds on the trained CF graph."""
    data = Dataset(spark, data_dir)
    split = HoldoutSplit(data.plays, data.panel)
    return graph.walk_from_seeds(cf_top_k(split.training), split.seeds)


def _hop_cte(hop: int) -> str:
    return f"""
        step{hop} AS (
            SELECT user_id, also_item_id AS item_id, sum(p * chance) AS p
            FROM step{hop - 1} s JOIN moves ON s.item_id = driver_item_id GROUP BY 1, 2)"""


MULTI_HOP_RECOMMENDATIONS_SQL = f"""{sql.WITH_TRIAL},
    moves AS (SELECT *, co_count / sum(co_count) OVER (PARTITION BY driver_item_id) AS chance FROM cf),
    step0 AS (SELECT user_id, item_id, 1 / count(*) OVER (PARTITION BY user_id) AS p FROM seeds),
    {_hop_cte(1)}, {_hop_cte(2)}, {_hop_cte(3)}""" + sql.top_ten_per_group(
    """SELECT user_id, item_id, sum(p) AS score
       FROM (FROM step1 UNION ALL FROM step2 UNION ALL FROM step3) ANTI JOIN seeds USING (user_id, item_id)
       GROUP BY ALL""",
    "round(score, 9) DESC, item_id",
    "user_id",
)
