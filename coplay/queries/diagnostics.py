"""Diagnostic queries for the three models on the holdout split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coplay.operators import diagnostics
from coplay.operators.cooccurrence import PlayMatrix
from coplay.operators.labels import HoldoutEvaluation, label_lists, seed_items
from coplay.operators.models import ENTRY_COLUMNS, MODELS, train_models
from coplay.operators.split import HoldoutSplit, training_rows_anti
from coplay.queries import sql
from coplay.sources.dataset import Dataset
from coplay.sources.scratch import materialize

_PRECISION_RECALL_COLUMNS = 'hit_pairs / nullif(recommended, 0) AS "precision", hit_pairs / nullif(targets, 0) AS recall'


def _build_trial(spark: SparkSession, data_dir: str) -> HoldoutEvaluation:
    data = Dataset(spark, data_dir)
    return HoldoutEvaluation(data.plays, data.panel)


def metrics_by_history_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall, bucketed by user history size."""
    evaluation = _build_trial(spark, data_dir)
    return diagnostics.metrics_by_history_size(
        evaluation.labelled, evaluation.targets, MODELS
    )


METRICS_BY_HISTORY_SIZE_SQL = f"""{sql.WITH_TRIAL},
    users AS (
        SELECT model, user_id, CAST(2 ** floor(log2(n_items)) AS BIGINT) AS size_band, count(*) AS n
        FROM (SELECT *, unnest(['cf', 'nb', 'ar']) AS model FROM targets) GROUP BY ALL),
    served AS (SELECT model, user_id, count(*) AS offered, sum(hits) AS hits FROM offers GROUP BY ALL)
    SELECT *, {_PRECISION_RECALL_COLUMNS}
    FROM (SELECT model, size_band, count(*) AS n_users, CAST(sum(n) AS BIGINT) AS targets,
                 CAST(coalesce(sum(offered), 0) AS BIGINT) AS recommended,
                 CAST(coalesce(sum(hits), 0) AS BIGINT) AS hit_pairs
          FROM users LEFT JOIN served USING (model, user_id) GROUP BY ALL)"""


def recall_by_song_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall by popularity bucket, to compare popular and long-tail songs."""
    evaluation = _build_trial(spark, data_dir)
    return diagnostics.metrics_by_popularity(
        evaluation.labelled, evaluation.targets, evaluation.matrix.audiences, MODELS
    )


RECALL_BY_SONG_POPULARITY_SQL = f"""{sql.WITH_TRIAL},
    counted AS (
        SELECT unnest(['cf', 'nb', 'ar']) AS model, item_id, NULL AS hits FROM targets
        UNION ALL SELECT model, item_id, hits FROM offers)
    SELECT *, {_PRECISION_RECALL_COLUMNS}
    FROM (SELECT model, CAST(coalesce(10 ** floor(log10(nullif(item_users, 0))), 0) AS BIGINT) AS audience_band,
                 count(*) - count(hits) AS targets, count(hits) AS recommended, count(*) FILTER (hits > 0) AS hit_pairs
          FROM counted LEFT JOIN items USING (item_id) GROUP BY ALL)"""


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rule confidence with the observed hit rate in each confidence bucket."""
    data = Dataset(spark, data_dir)
    split = HoldoutSplit(data.plays, data.panel)
    lists = materialize(
        train_models(
            PlayMatrix(split.training), drivers=seed_items(split.seeds), models=["ar"]
        )
    )
    return diagnostics.confidence_calibration(
        label_lists(lists, split.seeds, split.targets)
    )


CONFIDENCE_CALIBRATION_SQL = f"""{sql.WITH_TRIAL}
    SELECT CAST(10 * c // n_a AS INT) AS confidence_band, count(*) AS labelled_rows,
           count(*) FILTER (hits > 0) AS hit_rows, count(DISTINCT (a, b)) AS n_rules,
           avg(score) AS mean_confidence, avg(hits) AS hit_share
    FROM labels JOIN basket_pairs ON a = driver_item_id AND b = also_item_id WHERE model = 'ar' GROUP BY ALL"""


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's MRR, MAP and NDCG on one merged top-10 list per holdout user."""
    evaluation = _build_trial(spark, data_dir)
    return diagnostics.ranking_quality(evaluation.labelled, evaluation.seeds, MODELS)


_MERGED_LISTS = sql.top_ten_per_group(
    """FROM (SELECT model, user_id, also_item_id AS item_id, sum(11 - rank) AS points, max(hits) AS hits
             FROM labels GROUP BY ALL)
       ANTI JOIN seeds USING (user_id, item_id)""",
    "points DESC, item_id",
    "model, user_id",
)
RANKING_QUALITY_SQL = f"""{sql.WITH_TRIAL},
    found AS (
        SELECT model, user_id, list(rank ORDER BY rank) AS places FROM ({_MERGED_LISTS}) WHERE hits > 0 GROUP BY ALL),
    users AS (
        SELECT user_id, m, unnest(['cf', 'nb', 'ar']) AS model
        FROM (SELECT user_id, least(10, count(*)) AS m FROM targets SEMI JOIN seeds USING (user_id) GROUP BY ALL)),
    judged AS (
        SELECT model, user_id, coalesce(1 / places[1], 0) AS rr,
               coalesce(list_sum([i / p FOR p, i IN places]) / m, 0) AS ap,
               coalesce(list_sum([1 / log2(p + 1) FOR p IN places])
                        / list_sum([1 / log2(p + 2) FOR p IN range(m)]), 0) AS gain
        FROM users LEFT JOIN found USING (model, user_id))
    SELECT model, count(user_id) AS n_users, avg(rr) AS mrr, avg(ap) AS mean_ap, avg(gain) AS ndcg
    FROM models LEFT JOIN judged USING (model) GROUP BY ALL"""


def model_list_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the pairwise overlap between the three trained models' recommendation lists."""
    data = Dataset(spark, data_dir)
    matrix = PlayMatrix(training_rows_anti(data.plays, data.panel))
    return diagnostics.list_overlap(train_models(matrix), MODELS)


MODEL_LIST_OVERLAP_SQL = f"""{sql.WITH_TRIAL},
    lists AS (SELECT model, driver_item_id, list(also_item_id ORDER BY rank) AS songs FROM entries GROUP BY ALL),
    compared AS (
        SELECT a.model AS model_a, b.model AS model_b, len(list_intersect(a.songs, b.songs)) AS shared,
               len(a.songs) + len(b.songs) AS lengths, a.songs[1] = b.songs[1] AS same
        FROM lists a JOIN lists b USING (driver_item_id))
    SELECT model_a, model_b, count(shared) AS shared_drivers,
           CAST(coalesce(sum(shared), 0) AS BIGINT) AS shared_entries,
           count(*) FILTER (same) AS same_first, avg(shared / (lengths - shared)) AS mean_jaccard
    FROM (VALUES ('ar', 'cf'), ('ar', 'nb'), ('cf', 'nb')) couples(model_a, model_b)
    LEFT JOIN compared USING (model_a, model_b) GROUP BY ALL"""


def model_catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each trained model's catalogue coverage and popularity bias."""
    data = Dataset(spark, data_dir)
    matrix = PlayMatrix(training_rows_anti(data.plays, data.panel))
    entries = materialize(train_models(matrix).select(*ENTRY_COLUMNS))
    return diagnostics.catalog_coverage(entries, data.catalog, matrix.audiences, MODELS)


MODEL_CATALOG_COVERAGE_SQL = f"""{sql.WITH_TRIAL},
    songs AS (SELECT DISTINCT item_id FROM song_catalog WHERE item_id IS NOT NULL),
    size AS (SELECT count(*) FROM songs),
    seen AS (
        SELECT *, driver_item_id IN (FROM songs) AS known_start, also_item_id IN (FROM songs) AS known_entry,
               count(*) OVER (PARTITION BY model, also_item_id) AS mentions
        FROM entries JOIN items ON item_id = also_item_id)
    SELECT model, count(rank) AS list_rows, (FROM size) AS catalog_items,
           count(DISTINCT driver_item_id) FILTER (known_start) / nullif((FROM size), 0) AS driver_coverage,
           count(DISTINCT also_item_id) FILTER (known_entry) / nullif((FROM size), 0) AS item_coverage,
           avg(item_users) AS mean_audience, max(mentions) / count(rank) AS top_item_share
    FROM models LEFT JOIN seen USING (model) GROUP BY model"""
