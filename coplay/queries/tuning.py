"""Queries for parameter sweeps, cross-validation and confidence intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coplay.operators import tuning
from coplay.operators.labels import HoldoutEvaluation
from coplay.operators.models import MODELS
from coplay.operators.split import HoldoutSplit
from coplay.queries import sql
from coplay.sources.dataset import Dataset

THRESHOLD_FACTOR_GRID = (0.01, 0.05, 0.1, 0.2, 0.4, 0.7)
MIN_SUPPORT_GRID = (0.00001, 0.0001, 0.001)
MIN_CONFIDENCE_GRID = (0.1, 0.2, 0.4, 0.6)
NUM_FOLDS = 5

_METRIC_COLUMNS = 'recommended, hit_pairs, "precision", recall'


def nb_factor_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the NB model's size, precision and recall at six threshold factors."""
    dataset = Dataset(spark, data_dir)
    return tuning.nb_factor_sweep(
        HoldoutSplit(dataset.plays, dataset.panel), THRESHOLD_FACTOR_GRID
    )


NB_FACTOR_SWEEP_SQL = sql.WITH_TRIAL + " UNION ALL ".join(
    f"""SELECT CAST({factor} AS DOUBLE) AS factor,
               (SELECT count(*) FROM ({sql.nb_lists(factor)})) AS list_rows, {_METRIC_COLUMNS}
        FROM ({sql.evaluation_metrics(sql.labelled(sql.nb_lists(factor)))})"""
    for factor in THRESHOLD_FACTOR_GRID
)


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rule count, precision and recall over a grid of minimum support and confidence."""
    dataset = Dataset(spark, data_dir)
    return tuning.rule_threshold_sweep(
        HoldoutSplit(dataset.plays, dataset.panel),
        MIN_SUPPORT_GRID,
        MIN_CONFIDENCE_GRID,
    )


def _rule_metrics_sql(min_support: float, min_confidence: float) -> str:
    rules_sql = sql.rules(f"{min_support:f}", f"{min_confidence:f}")
    return f"""
        SELECT CAST({min_support} AS DOUBLE) AS min_support, CAST({min_confidence} AS DOUBLE) AS min_confidence,
               (SELECT count(*) FROM ({rules_sql})) AS n_rules, {_METRIC_COLUMNS}
        FROM ({sql.evaluation_metrics(sql.labelled(sql.ar_lists(rules_sql)))})"""


RULE_THRESHOLD_SWEEP_SQL = sql.WITH_TRIAL + " UNION ALL ".join(
    _rule_metrics_sql(support, confidence)
    for support in MIN_SUPPORT_GRID
    for confidence in MIN_CONFIDENCE_GRID
)


def cross_validate_cf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the CF model with five-fold cross-validation, split by user."""
    return tuning.cross_validate_cf(Dataset(spark, data_dir).plays, NUM_FOLDS)


def _fold_metrics_sql(fold: int) -> str:
    return f"""(
        WITH halves AS ({sql.halves(f"(FROM dealt WHERE fold = {fold})")}),
        seeds AS (FROM halves WHERE half = 'seed'), targets AS (FROM halves WHERE half = 'target')
        SELECT {fold} AS fold, (SELECT count(DISTINCT user_id) FROM targets) AS n_users, o.targets, {_METRIC_COLUMNS}
        FROM ({sql.evaluation_metrics(sql.labelled(sql.cf_lists(f"(FROM dealt WHERE fold <> {fold})")))}) o)"""


CROSS_VALIDATE_CF_SQL = f"""
    WITH dealt AS (SELECT *, CAST('0x' || md5('42:' || user_id)[:8] AS BIGINT) % {NUM_FOLDS} AS fold FROM play_triplets)
    {" UNION ALL ".join(_fold_metrics_sql(fold) for fold in range(NUM_FOLDS))}"""


def metric_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for each model's precision and recall.

    The intervals show whether the holdout set is large enough to distinguish the models.
    """
    dataset = Dataset(spark, data_dir)
    evaluation = HoldoutEvaluation(dataset.plays, dataset.panel)
    return tuning.confidence_intervals(evaluation.labelled, evaluation.targets, MODELS)
