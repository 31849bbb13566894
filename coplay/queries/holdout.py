"""Queries that sample test users and hold out their plays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coplay.operators.joins import union_with_source
from coplay.operators.split import sample_panel
from coplay.plans import holdout
from coplay.queries.sql import WITH_TRIAL, sample_holdout_users_sql
from coplay.settings import MAX_HOLDOUT_USERS, RANDOM_SEED
from coplay.sources.dataset import Dataset
from coplay.sources.scratch import new_scratch_path
from coplay.sources.warehouse import Warehouse


def split_users_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 0.1% of users (at most 1,000) and tag each play with its ``side``, dropping null user IDs."""
    training, held_out = holdout.split_users(
        Warehouse.fresh(spark), Dataset(spark, data_dir).plays
    )
    return union_with_source(
        {"training": training, "holdout": held_out}, "side"
    ).select(*training.columns, "side")


SPLIT_USERS_HOLDOUT_SQL = f"""
    WITH drawn AS ({sample_holdout_users_sql("play_triplets")})
    SELECT *, CASE WHEN user_id IN (FROM drawn) THEN 'holdout' ELSE 'training' END AS side
    FROM play_triplets WHERE user_id IS NOT NULL"""


def sample_test_users(
    spark: SparkSession,
    data_dir: str,
    n: int = MAX_HOLDOUT_USERS,
    seed: int = RANDOM_SEED,
) -> DataFrame:
    """Return a reproducible uniform sample of users (1,000 by default) with their row counts."""
    return sample_panel(Dataset(spark, data_dir).plays, n, seed)


SAMPLE_TEST_USERS_SQL = """
    SELECT user_id, count(*) AS row_count FROM play_triplets WHERE user_id IS NOT NULL
    GROUP BY user_id ORDER BY md5('42:' || user_id) LIMIT 1000"""


def export_holdout_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the holdout users' plays to CSV and read them back."""
    data = Dataset(spark, data_dir)
    return holdout.export_holdout(
        data.plays, data.panel, new_scratch_path(spark, "holdout")
    )


EXPORT_HOLDOUT_CSV_SQL = "FROM play_triplets SEMI JOIN holdout_users USING (user_id)"


def halve_holdout_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each holdout user's songs into seeds (model input) and targets (ground truth)."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    exported = holdout.export_holdout(
        data.plays, data.panel, warehouse.path("exports", "holdout")
    )
    seeds, targets = holdout.store_halves(warehouse, exported)
    return union_with_source({"seed": seeds, "target": targets}, "half").select(
        *seeds.columns, "half"
    )


HALVE_HOLDOUT_HISTORIES_SQL = f"{WITH_TRIAL} FROM halves"


def training_rows_not_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rule-mining training set, excluding holdout users with SQL ``NOT IN`` null semantics."""
    data = Dataset(spark, data_dir)
    return holdout.store_mining_set(Warehouse.fresh(spark), data.plays, data.panel)


TRAINING_ROWS_NOT_IN_SQL = (
    "FROM play_triplets WHERE user_id <> ALL (FROM holdout_users)"
)
