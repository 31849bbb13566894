"""Logistic regression reranker that combines the three models' outputs into a hit probability."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    log1p,
    when,
)

from coplay.functions.hashing import bucket
from coplay.operators.joins import colocation_task_count, join_lookup
from coplay.operators.labels import exclude_seeds
from coplay.operators.pairs import CELL_KEY
from coplay.settings import RANDOM_SEED
from coplay.sources.scratch import materialize, materialize_compact

_PRIOR_USERS = 5


def candidate_features(
    labelled: DataFrame, seeds: DataFrame, models: Sequence[str]
) -> DataFrame:
    """Build one row per user and recommended non-seed item, with ``n_models``, ``hits`` and ``feature_*`` columns.

    ``labelled`` comes from a :class:`~coplay.operators.labels.HoldoutEvaluation`. To avoid leakage, no feature uses targets.
    """
    features = []
    for model in models:
        is_model = col("model") == model
        model_aggs = {
            "lists": log1p(count_if(is_model)),
            "rank": F.max(when(is_model, 1 / col("rank"))),
            "score": log1p(F.max(when(is_model, greatest("score", lit(0.0))))),
        }
        features += [
            coalesce(value, lit(0.0)).alias(f"feature_{model}_{name}")
            for name, value in model_aggs.items()
        ]

    # Shrink confidence towards zero for rare seeds, since 1 in 1 is weaker evidence than 8 in 10.
    smoothed_confidence = col("shared_users") / (col("driver_users") + _PRIOR_USERS)
    num_partitions = colocation_task_count(labelled, "user_id")
    unseen = exclude_seeds(
        labelled.withColumnRenamed("also_item_id", "item_id"), seeds, num_partitions
    )
    candidates = unseen.groupBy(*CELL_KEY).agg(
        sum(F.max((col("model") == model).cast("long")) for model in models).alias(
            "n_models"
        ),
        F.max("hits").alias("hits"),
        log(F.max(smoothed_confidence)).alias("feature_evidence"),
        log(F.max("shared_users")).alias("feature_shared"),
        log(F.max("also_users")).alias("feature_audience"),
        *features,
    )
    user_features = materialize(
        seeds.groupBy("user_id").agg(log(count("*")).alias("feature_seeds"))
    )
    if num_partitions is None:
        joined = join_lookup(materialize_compact(candidates), user_features, "user_id")
    else:
        joined = candidates.join(user_features.hint("shuffle_hash"), "user_id")
    return joined.withColumn("feature_fame", F.pow("feature_audience", 2))


def _fit_log_odds(
    examples: DataFrame, feature_cols: Sequence[str], num_rows: int, num_hits: int
) -> Column:
    """Fit the log-odds of a hit as a column expression, using the smoothed base rate unless both classes are present."""
    if num_hits in (0, num_rows):
        return lit(math.log((num_hits + 1) / (num_rows - num_hits + 1)))
    training = examples.select(
        array_to_vector(array(*feature_cols)).alias("features"),
        col("hits").alias("label"),
    )
    # With so few features, Newton steps need far fewer passes over the data than a gradient method.
    model = GeneralizedLinearRegression(family="binomial", regParam=1e-4, tol=0.02).fit(
        training
    )
    return sum(
        (col(name) * float(w) for name, w in zip(feature_cols, model.coefficients)),
        lit(model.intercept),
    )


def hit_probabilities(
    candidates: DataFrame, num_folds: int = 3, seed: int = RANDOM_SEED
) -> DataFrame:
    """Score :func:`candidate_features` out of fold, returning ``user_id, item_id, n_models, hits, probability``.

    Users are hashed into ``num_folds`` folds, and each fold is scored by a logistic regression fitted
    on the others, so a user's own targets never leak into their probabilities.
    """
    feature_cols = [name for name in candidates.columns if name.startswith("feature_")]
    examples = materialize_compact(
        candidates.withColumn("fold", bucket(num_folds, lit(seed), "user_id"))
    )
    fold_stats = (
        examples.groupBy("fold")
        .agg(count("*").alias("rows"), F.sum("hits").alias("hits"))
        .collect()
    )

    log_odds = lit(None).cast("double")
    for held_out in fold_stats:
        num_rows, num_hits = (
            sum(row[name] for row in fold_stats) - held_out[name]
            for name in ("rows", "hits")
        )
        fold_log_odds = _fit_log_odds(
            examples.filter(col("fold") != held_out.fold),
            feature_cols,
            num_rows,
            num_hits,
        )
        log_odds = when(col("fold") == held_out.fold, fold_log_odds).otherwise(log_odds)
    return examples.select(
        *CELL_KEY, "n_models", "hits", (1 / (1 + exp(-log_odds))).alias("probability")
    )
