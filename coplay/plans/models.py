"""Jobs that build and store the production models."""

from __future__ import annotations

from pyspark.sql import DataFrame

from coplay.operators.cooccurrence import (
    PlayMatrix,
    cf_top_k,
    pair_counts,
    rank_by_count,
    top_k_pair_counts,
)
from coplay.operators.models import union_model_lists
from coplay.operators.ratios import nb_top_k, rank_by_ratio, score_pair_counts
from coplay.operators.recommend import merge_history_lists
from coplay.operators.rules import (
    RULE_METRICS,
    RULE_SIDES,
    ar_top_k,
    association_rules,
    rule_text,
)
from coplay.settings import DEFAULT_TOP_K, MIN_CONFIDENCE, MIN_SUPPORT, THRESHOLD_FACTOR
from coplay.sources import files, schemas
from coplay.sources.dataset import read_table
from coplay.sources.exports import export_table_csv
from coplay.sources.scratch import scratch_scope
from coplay.sources.text import register_external_table
from coplay.sources.warehouse import Warehouse


@scratch_scope()
def build_cf_model(
    warehouse: Warehouse, plays: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Rebuild ``cf_lists``."""
    return warehouse.save("cf_lists", cf_top_k(plays, k))


@scratch_scope()
def build_nb_model(
    warehouse: Warehouse,
    plays: DataFrame,
    k: int = DEFAULT_TOP_K,
    factor: float = THRESHOLD_FACTOR,
) -> DataFrame:
    """Rebuild ``nb_lists``."""
    return warehouse.save("nb_lists", nb_top_k(plays, k, factor))


def build_ar_model(
    warehouse: Warehouse, rules_folder: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Rebuild ``ar_lists`` from rule files mined upstream, registering them as an external table."""
    table_name = warehouse.sql_name(
        f"rule_files_{files.fingerprint(warehouse.spark, rules_folder)}"
    )
    rules = register_external_table(
        warehouse.spark, table_name, rules_folder, schemas.RULES, ","
    )
    return warehouse.save("ar_lists", ar_top_k(rules, k))


@scratch_scope()
def build_all_models(
    warehouse: Warehouse,
    plays_path: str,
    rules_folder: str,
    k: int = DEFAULT_TOP_K,
    factor: float = THRESHOLD_FACTOR,
) -> DataFrame:
    """Rebuild all three models from a Parquet play table and a folder of rule files, and return their union.

    Also writes the intermediate tables ``pair_counts``, ``item_audience`` and ``nb_scores``. Pair counts
    are computed once and shared by CF and NB.
    """
    plays = read_table(warehouse.spark, plays_path, schemas.PLAYS)
    # Build the cheapest model first to fail fast on invalid arguments, before counting pairs.
    ar_lists = build_ar_model(warehouse, rules_folder, k)

    matrix = PlayMatrix(plays)
    pairs = warehouse.save("pair_counts", pair_counts(matrix))
    audience = warehouse.save(
        "item_audience", matrix.items.select("item_id", "item_users", "row_count")
    )
    scores = warehouse.save(
        "nb_scores", score_pair_counts(pairs, audience, matrix.shape.users, factor)
    )
    return union_model_lists(
        {
            "cf": warehouse.save("cf_lists", rank_by_count(pairs, k)),
            "nb": warehouse.save("nb_lists", rank_by_ratio(scores, k)),
            "ar": ar_lists,
        }
    )


@scratch_scope()
def publish_rules(
    warehouse: Warehouse,
    plays: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine pairwise rules and publish the ``rules`` table, ``rule_display`` view and ``exports/rules`` CSV files."""
    mined_rules = association_rules(plays, min_support, min_confidence)
    rules = warehouse.save(
        "rules",
        mined_rules.select(*RULE_SIDES, rule_text().alias("rule"), *RULE_METRICS),
    )
    warehouse.replace_view(
        "rule_display",
        f"SELECT rule, {', '.join(RULE_METRICS)} FROM {warehouse.sql_name('rules')}",
    )
    export_table_csv(rules.drop("rule"), warehouse.path("exports", "rules"))
    return rules


@scratch_scope()
def recommend_for_users(
    warehouse: Warehouse, plays: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Rebuild ``user_recommendations`` with each user's top ``k`` unseen items from their history's CF lists."""
    matrix = PlayMatrix(plays)
    return warehouse.save(
        "user_recommendations",
        merge_history_lists(matrix, top_k_pair_counts(matrix, k), k),
    )
