"""Queries that expose the intermediate result of each pipeline step for inspection or reuse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coplay.operators import (
    cooccurrence,
    labels,
    plays,
    ranking,
    ratios,
    rules,
    split,
    stats,
)
from coplay.operators.joins import hash_bucket_count, union_with_source
from coplay.operators.pairs import PAIR_KEY
from coplay.queries import sql
from coplay.queries.storage import read_rules_csv
from coplay.settings import DEFAULT_TOP_K, THRESHOLD_FACTOR
from coplay.sources.dataset import Dataset
from coplay.sources.scratch import materialize, materialize_compact


def basket_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the user id and item id of every play."""
    return plays.basket_projection(Dataset(spark, data_dir).plays)


BASKET_PROJECTION_SQL = "SELECT user_id, item_id FROM play_triplets"


def lower_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays with lowercased user ids."""
    return plays.lowercase_ids(Dataset(spark, data_dir).plays)


LOWER_IDS_SQL = "SELECT * REPLACE (lower(user_id) AS user_id) FROM play_triplets"


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct non-null user ids."""
    return stats.distinct_users(Dataset(spark, data_dir).plays)


DISTINCT_USERS_SQL = (
    "SELECT DISTINCT user_id FROM play_triplets WHERE user_id IS NOT NULL"
)


def total_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct non-null user ids."""
    return stats.total_users(Dataset(spark, data_dir).plays)


TOTAL_USERS_SQL = "SELECT count(DISTINCT user_id) AS total_users FROM play_triplets"


def user_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct songs per user."""
    return stats.user_item_counts(Dataset(spark, data_dir).plays)


USER_ITEM_COUNTS_SQL = (
    "SELECT user_id, count(DISTINCT item_id) AS n_items FROM play_triplets GROUP BY ALL"
)


def item_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per song."""
    return stats.item_user_counts(Dataset(spark, data_dir).plays)


ITEM_USER_COUNTS_SQL = "SELECT item_id, count(DISTINCT user_id) AS item_users FROM play_triplets GROUP BY ALL"


def attach_total_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's distinct user count alongside the total user count."""
    return stats.attach_total_users(
        item_user_counts(spark, data_dir), Dataset(spark, data_dir).plays
    )


ATTACH_TOTAL_USERS_SQL = (
    f"SELECT *, ({TOTAL_USERS_SQL}) AS total_users FROM ({ITEM_USER_COUNTS_SQL})"
)


def item_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows with a non-null play count per song."""
    return stats.item_row_counts(Dataset(spark, data_dir).plays)


ITEM_ROW_COUNTS_SQL = (
    "SELECT item_id, count(play_count) AS row_count FROM play_triplets GROUP BY ALL"
)


def driver_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's NB threshold."""
    return stats.driver_thresholds(item_row_counts(spark, data_dir))


DRIVER_THRESHOLDS_SQL = (
    f"SELECT *, {sql.threshold('row_count')} AS threshold FROM ({ITEM_ROW_COUNTS_SQL})"
)


def min_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song pairs that co-occur at least twice."""
    return cooccurrence.cooccurrence(Dataset(spark, data_dir).plays, min_count=2)


MIN_COOCCURRENCE_SQL = f"{sql.WITH_MODELS} FROM pairs WHERE co_count >= 2"


def _entries_with_stats(matrix: cooccurrence.PlayMatrix) -> DataFrame:
    top_pairs = cooccurrence.top_k_pair_counts(matrix, DEFAULT_TOP_K).select(
        *PAIR_KEY, "co_count"
    )
    num_buckets = hash_bucket_count(matrix.items, "item_id")
    if num_buckets is None:
        # Materialize only for shuffle joins, which read the pairs more than once.
        top_pairs = materialize_compact(top_pairs)
    return ratios.attach_item_stats(
        top_pairs, matrix.audiences, stats.driver_thresholds(matrix.items), num_buckets
    )


def attach_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CF top-k pairs with the driver item's threshold and the recommended item's user count."""
    return _entries_with_stats(cooccurrence.PlayMatrix(Dataset(spark, data_dir).plays))


_PAIR_STATS = [*PAIR_KEY, "co_count", "item_users", "threshold"]
_SCORED_CF_ENTRIES = "scored SEMI JOIN cf USING (driver_item_id, also_item_id)"
ATTACH_ITEM_STATS_SQL = (
    f"{sql.WITH_MODELS} SELECT {', '.join(_PAIR_STATS)} FROM {_SCORED_CF_ENTRIES}"
)


def relative_threshold_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pair counts above the driver item's threshold, with the recommended item's user count."""
    matrix = cooccurrence.PlayMatrix(Dataset(spark, data_dir).plays)
    return ratios.score_matrix(matrix, THRESHOLD_FACTOR).select(*_PAIR_STATS)


RELATIVE_THRESHOLD_FILTER_SQL = (
    f"{sql.WITH_MODELS} SELECT {', '.join(_PAIR_STATS)} FROM kept"
)


def probability_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NB probability ratios for the CF top-k pairs, without applying the threshold filter."""
    matrix = cooccurrence.PlayMatrix(Dataset(spark, data_dir).plays)
    pairs = _entries_with_stats(matrix).drop("threshold")
    return ratios.probability_ratios(
        stats.attach_total_users(pairs, matrix.coded_users)
    )


PROBABILITY_RATIOS_SQL = f"{sql.WITH_MODELS} SELECT * EXCLUDE (row_count, threshold) FROM {_SCORED_CF_ENTRIES}"


def dedupe_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the NB scores, deduplicated to one row per pair."""
    return ratios.nb_scores(Dataset(spark, data_dir).plays, keep=ratios.dedupe_scores)


DEDUPE_SCORES_SQL = (
    f"{sql.WITH_MODELS} SELECT DISTINCT * EXCLUDE (row_count, threshold) FROM kept"
)


def top_k_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each song's top ten users by play count."""
    max_play_counts = plays.greatest_counts(Dataset(spark, data_dir).plays)
    return ranking.top_k_per_group(max_play_counts, "item_id", "play_count", "user_id")


TOP_K_PER_GROUP_SQL = sql.top_ten_per_group(
    """SELECT user_id, item_id, max(play_count) AS play_count FROM play_triplets
       WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL""",
    "play_count DESC NULLS LAST, user_id",
    "item_id",
)


def cf_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CF top-k lists without saving them."""
    return cooccurrence.cf_top_k(Dataset(spark, data_dir).plays)


CF_TOP_K_SQL = f"{sql.WITH_MODELS} FROM cf"


def nb_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the NB top-k lists without saving them."""
    return ratios.nb_top_k(Dataset(spark, data_dir).plays)


NB_TOP_K_SQL = f"{sql.WITH_MODELS} FROM nb"


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine song-to-song association rules from all plays."""
    return rules.association_rules(Dataset(spark, data_dir).plays)


ASSOCIATION_RULES_SQL = sql.WITH_MODELS + sql.rules()


def format_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the output of :func:`association_rules` as text."""
    return rules.format_rules(association_rules(spark, data_dir))


FORMAT_RULES_SQL = f"""{sql.WITH_MODELS}
    SELECT antecedent || ' => ' || consequent AS rule, support, confidence, lift FROM ({sql.rules()})"""


def rules_as_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the imported rules to song pairs scored by confidence."""
    return rules.rules_as_neighbors(read_rules_csv(spark, data_dir))


RULES_AS_NEIGHBORS_SQL = f"""{sql.WITH_DELIVERIES}
    SELECT antecedent AS driver_item_id, consequent AS also_item_id, confidence FROM imported_rules"""


def drop_self_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the imported rules as song pairs, excluding self-pairs and null ids."""
    return cooccurrence.drop_self_pairs(rules_as_neighbors(spark, data_dir))


DROP_SELF_PAIRS_SQL = f"{RULES_AS_NEIGHBORS_SQL} WHERE antecedent <> consequent"


def ar_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AR top-k lists from the imported rules without saving them."""
    return rules.ar_top_k(read_rules_csv(spark, data_dir))


AR_TOP_K_SQL = f"{sql.WITH_DELIVERIES} {sql.ar_lists('FROM imported_rules')}"


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 0.1% sample of the users."""
    return stats.distinct_users(split.sample_users(Dataset(spark, data_dir).plays))


SAMPLE_USERS_SQL = f"{DISTINCT_USERS_SQL} AND CAST('0x' || md5('42:' || user_id)[:8] AS BIGINT) < 0.001 * 4294967296"


def limit_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 1,000 users."""
    return split.limit_users(distinct_users(spark, data_dir))


LIMIT_USERS_SQL = (
    f"FROM ({DISTINCT_USERS_SQL}) ORDER BY md5('42:' || user_id) LIMIT 1000"
)


def user_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each play with its split in ``side``, holding out 0.1% of users (at most 1,000) without normalizing ids."""
    training, holdout = split.user_holdout_split(Dataset(spark, data_dir).plays)
    return union_with_source({"training": training, "holdout": holdout}, "side")


USER_HOLDOUT_SPLIT_SQL = f"""
    WITH drawn AS (FROM ({SAMPLE_USERS_SQL}) ORDER BY md5('42:' || user_id) LIMIT 1000)
    SELECT CASE WHEN user_id IN (FROM drawn) THEN 'holdout' ELSE 'training' END AS side, * FROM play_triplets"""


def holdout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout users' plays."""
    dataset = Dataset(spark, data_dir)
    return split.holdout_rows(dataset.plays, dataset.panel)


HOLDOUT_ROWS_SQL = f"{sql.WITH_TRIAL} FROM holdout"


def training_rows_anti(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all plays except those of the holdout users."""
    dataset = Dataset(spark, data_dir)
    return split.training_rows_anti(dataset.plays, dataset.panel)


TRAINING_ROWS_ANTI_SQL = f"{sql.WITH_TRIAL} FROM training"


def number_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop plays with null ids and assign row numbers per user, ordered by a seeded hash."""
    return split.number_history(plays.drop_null_ids(Dataset(spark, data_dir).plays))


NUMBER_HISTORY_SQL = """
    SELECT *, CAST(row_number() OVER (PARTITION BY user_id
                   ORDER BY md5('42:' || user_id || ':' || item_id), play_count NULLS FIRST) AS INT) AS position,
           count(*) OVER (PARTITION BY user_id) AS n_items
    FROM play_triplets WHERE user_id IS NOT NULL AND item_id IS NOT NULL"""


def attach_history_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's distinct songs with their position and the history length."""
    return split.attach_history_position(Dataset(spark, data_dir).plays)


ATTACH_HISTORY_POSITION_SQL = (
    f"SELECT * EXCLUDE (half) FROM ({sql.halves('play_triplets')})"
)


def seed_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout users' seed items."""
    return split.seed_half(holdout_rows(spark, data_dir))


SEED_HALF_SQL = f"{sql.WITH_TRIAL} FROM seeds"


def target_half(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout users' target items."""
    return split.target_half(holdout_rows(spark, data_dir))


TARGET_HALF_SQL = f"{sql.WITH_TRIAL} FROM targets"


def _imported_recommendations(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    holdout = split.HoldoutSplit(dataset.plays, dataset.panel)
    return (
        labels.recommend_for_seeds(
            materialize(ar_top_k(spark, data_dir)), holdout.seeds
        ),
        holdout.targets,
    )


def recommend_for_seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate recommendations for the holdout users' seed items using the imported rules."""
    return _imported_recommendations(spark, data_dir)[0]


_IMPORTED_LABELS = sql.labelled(sql.ar_lists("FROM imported_rules"))
RECOMMEND_FOR_SEEDS_SQL = (
    f"{sql.WITH_TRIAL} SELECT * EXCLUDE (hits) FROM ({_IMPORTED_LABELS})"
)


def match_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each row of :func:`recommend_for_seeds` to its matching target item, if any."""
    return labels.match_targets(*_imported_recommendations(spark, data_dir))


MATCH_TARGETS_SQL = f"""{sql.WITH_TRIAL}
    SELECT * EXCLUDE (hits), CASE WHEN hits > 0 THEN also_item_id END AS target_item_id FROM ({_IMPORTED_LABELS})"""


def count_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the imported rules by labelling each row of :func:`recommend_for_seeds` as a hit or a miss."""
    return labels.count_hits(match_targets(spark, data_dir))


COUNT_HITS_SQL = sql.WITH_TRIAL + _IMPORTED_LABELS
