"""Jobs that write the training set, the holdout set and its seed/target split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from coplay.operators.joins import union_with_source
from coplay.operators.pairs import CELL_KEY
from coplay.operators.plays import lowercase_ids
from coplay.operators.split import (
    HoldoutSplit,
    sample_holdout_users,
    split_seed_target,
    holdout_rows,
    select_half,
    training_rows_anti,
    training_rows_not_in,
)
from coplay.settings import HOLDOUT_FRACTION, MAX_HOLDOUT_USERS, RANDOM_SEED, SEED_RATIO
from coplay.sources import schemas
from coplay.sources.exports import export_table_csv, read_exported_csv
from coplay.sources.scratch import materialize, scratch_scope
from coplay.sources.text import register_external_table
from coplay.sources.warehouse import SaveMode, Warehouse


@scratch_scope()
def split_users(
    warehouse: Warehouse,
    plays: DataFrame,
    fraction: float = HOLDOUT_FRACTION,
    n: int = MAX_HOLDOUT_USERS,
    seed: int = RANDOM_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Sample users into ``panel``, rebuild and return ``training`` and ``holdout``, and export the holdout.

    Sampled IDs are lowercased but matched case-sensitively, so an ID with uppercase letters stays in
    training; normalise the plays first to avoid that. Rows with a null user ID are excluded from both sets.
    """
    panel = warehouse.save(
        "panel", lowercase_ids(sample_holdout_users(plays, fraction, n, seed))
    )
    split = HoldoutSplit(plays.filter(col("user_id").isNotNull()), panel)
    training = warehouse.save("training", split.training)
    holdout = warehouse.save("holdout", split.holdout)
    export_table_csv(holdout, warehouse.path("exports", "holdout"))
    return training, holdout


@scratch_scope()
def export_holdout(plays: DataFrame, panel: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with the holdout users' plays as CSV, then read the export back."""
    export_table_csv(holdout_rows(plays, panel), folder)
    return read_exported_csv(plays.sparkSession, folder, schemas.PLAYS)


@scratch_scope()
def store_halves(
    warehouse: Warehouse,
    holdout: DataFrame,
    ratio: float = SEED_RATIO,
    seed: int = RANDOM_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Split a holdout into ``seeds`` and ``targets`` tables, reusing existing ones so all models share a split."""
    if warehouse.exists("seeds") and warehouse.exists("targets"):
        return warehouse.table("seeds"), warehouse.table("targets")
    halves = materialize(split_seed_target(holdout, ratio, seed=seed))
    return (
        warehouse.save("seeds", select_half(halves, "seed"), SaveMode.KEEP),
        warehouse.save("targets", select_half(halves, "target"), SaveMode.KEEP),
    )


def prepare_delivered_holdout(
    warehouse: Warehouse,
    folder: str,
    ratio: float = SEED_RATIO,
    seed: int = RANDOM_SEED,
) -> DataFrame:
    """Ingest a holdout from an upstream system's CSV files, tolerating malformed records.

    Registers the files as the external table ``delivered_holdout`` and splits it with :func:`store_halves`.
    Returns an audit of all non-blank lines, grouped by user and item: the maximum ``play_count``,
    ``n_lines``, and ``n_items, position, half``. The last three are null if either ID is null.
    """
    table_name = warehouse.sql_name("delivered_holdout")
    raw_holdout = register_external_table(
        warehouse.spark, table_name, folder, schemas.PLAYS, ","
    )
    seeds, targets = store_halves(warehouse, raw_holdout, ratio, seed)
    halves = union_with_source({"seed": seeds, "target": targets}, "half").select(
        *CELL_KEY, "n_items", "position", "half"
    )
    key_stats = raw_holdout.groupBy(*CELL_KEY).agg(
        F.max("play_count").alias("play_count"), count("*").alias("n_lines")
    )
    return key_stats.join(halves, CELL_KEY, "left")


@scratch_scope()
def store_training_set(
    warehouse: Warehouse,
    plays: DataFrame,
    panel: DataFrame,
    mode: SaveMode = SaveMode.REBUILD,
) -> DataFrame:
    """Write the plays to ``training``, excluding the holdout users in ``panel``."""
    return warehouse.save("training", training_rows_anti(plays, panel), mode)


@scratch_scope()
def store_mining_set(
    warehouse: Warehouse, plays: DataFrame, panel: DataFrame
) -> DataFrame:
    """Recreate ``mining_set`` with the plays of users not in ``panel``, using SQL ``NOT IN`` null semantics."""
    warehouse.create("mining_set", schemas.PLAYS)
    return warehouse.insert("mining_set", training_rows_not_in(plays, panel))
