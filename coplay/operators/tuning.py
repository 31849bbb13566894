"""Hyperparameter tuning, cross-validation and confidence intervals.

Each job evaluates many variants, but aggregates the item pairs only once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    expr,
    get,
    lit,
    percentile,
    posexplode,
    sequence,
    sort_array,
    struct,
    substr,
    when,
)

from coplay.functions.hashing import bucket, seeded_hash_int, hash_uniform
from coplay.functions.numbers import (
    min_count_for_share,
    min_count_for_share_col,
    safe_divide,
)
from coplay.operators.cooccurrence import PlayMatrix, count_copies
from coplay.operators.itemsets import FrequentBaskets
from coplay.operators.joins import join_lookup
from coplay.operators.labels import label_lists, labelling_tasks, mark_hits
from coplay.operators.metrics import recommended_pairs, with_precision_and_recall
from coplay.operators.pairs import (
    CELL_KEY,
    PAIR_KEY,
    Histories,
    leaders_by_weight,
    can_reach_top_k,
)
from coplay.operators.plays import drop_null_ids
from coplay.operators.ranking import top_k_per_group
from coplay.operators.ratios import exceeds_threshold, score_matrix, ratio_leaders
from coplay.operators.split import HoldoutSplit, split_seed_target, select_half
from coplay.operators.stats import nb_threshold
from coplay.operators.tallies import (
    sum_counts_by_key,
    explode_literals,
    build_value_grid,
)
from coplay.settings import DEFAULT_TOP_K, RANDOM_SEED
from coplay.sources.scratch import materialize, materialize_compact

_OUTCOME_COLUMNS = ["recommended", "hit_pairs"]


def _top_candidates(
    candidates: DataFrame, passes: Sequence[Column], score: str, k: int
) -> DataFrame:
    """Return the top ``k`` candidates per driver item and ``passed`` bit string (one bit per variant filter)."""
    flagged = candidates.select(
        *PAIR_KEY,
        score,
        concat(*(p.cast("int").cast("string") for p in passes)).alias("passed"),
    )
    return top_k_per_group(
        flagged, ["driver_item_id", "passed"], score, "also_item_id", k
    )


def _evaluate_variants(
    candidates: DataFrame, n_variants: int, score: str, split: HoldoutSplit, k: int
) -> DataFrame:
    """Compute precision and recall per ``variant`` from the :func:`_top_candidates` rows that pass its filter."""
    per_variant = candidates.withColumn("variant", explode_literals(range(n_variants)))
    per_variant = per_variant.filter(
        substr("passed", col("variant") + 1, lit(1)) == "1"
    )
    ranked = top_k_per_group(
        per_variant, ["driver_item_id", "variant"], score, "also_item_id", k
    )
    lists = materialize_compact(ranked.select("variant", *PAIR_KEY, "rank"))

    partial_counts = [
        split.targets.agg(F.count("*").alias("targets")).withColumn(
            "variant", explode_literals(range(n_variants))
        ),
        lists.select("variant", lit(1).alias("list_rows")),
        recommended_pairs(label_lists(lists, split.seeds, split.targets), "variant"),
    ]
    return with_precision_and_recall(
        sum_counts_by_key(
            partial_counts, ["variant"], ["targets", "list_rows", *_OUTCOME_COLUMNS]
        )
    )


def _variant_value(values: Sequence[float]) -> Column:
    return get(lit([float(value) for value in values]), "variant")


def nb_factor_sweep(
    split: HoldoutSplit, factors: Sequence[float], k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute the NB model's size, precision and recall at each threshold factor."""
    matrix = PlayMatrix(split.training)
    variant_filters = [
        exceeds_threshold(nb_threshold("row_count", factor)) for factor in factors
    ]
    prune_candidates = partial(
        _top_candidates, passes=variant_filters, score="adjust_p", k=k
    )
    candidates = materialize_compact(
        score_matrix(
            matrix,
            min(factors),
            leaders=ratio_leaders(matrix, k),
            rank=prune_candidates,
        )
    )
    metrics = _evaluate_variants(
        candidates.repartition("driver_item_id"),
        len(variant_filters),
        "adjust_p",
        split,
        k,
    )
    return metrics.select(
        _variant_value(factors).alias("factor"),
        "list_rows",
        *_OUTCOME_COLUMNS,
        "precision",
        "recall",
    )


def rule_threshold_sweep(
    split: HoldoutSplit,
    supports: Sequence[float],
    confidences: Sequence[float],
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Compute the rule count, precision and recall for each combination of minimum support and confidence."""
    baskets = FrequentBaskets.of(split.training, min(supports))
    min_counts = {
        f"needed_{i}": min_count_for_share_col("item_users", min_conf)
        for i, min_conf in enumerate(confidences)
    }
    shared_users = col("shared_users")
    variant_filters = [
        (shared_users >= min_count_for_share(baskets.total, support))
        & (shared_users >= col(column))
        for support, column in product(supports, min_counts)
    ]

    pairs = materialize(baskets.pairs(min(confidences)).select(*PAIR_KEY, shared_users))
    antecedents = baskets.items.withColumns(min_counts).withColumnRenamed(
        "item_id", "driver_item_id"
    )
    confidence = safe_divide(shared_users, "item_users").cast("float")
    rules = join_lookup(pairs, antecedents, "driver_item_id").withColumn(
        "confidence", confidence
    )

    totals = rules.agg(
        array(*(count_if(condition) for condition in variant_filters)).alias("totals")
    )
    rule_counts = totals.select(posexplode("totals").alias("variant", "n_rules"))
    grid_supports, grid_confidences = zip(*product(supports, confidences))
    return (
        _evaluate_variants(
            _top_candidates(rules, variant_filters, "confidence", k),
            len(variant_filters),
            "confidence",
            split,
            k,
        )
        .join(rule_counts, "variant")
        .select(
            _variant_value(grid_supports).alias("min_support"),
            _variant_value(grid_confidences).alias("min_confidence"),
            "n_rules",
            *_OUTCOME_COLUMNS,
            "precision",
            "recall",
        )
    )


def cross_validate_cf(
    plays: DataFrame, folds: int = 5, k: int = DEFAULT_TOP_K, seed: int = RANDOM_SEED
) -> DataFrame:
    """Cross-validate the CF model over ``folds`` groups of users and return precision and recall per fold."""
    if not 2 <= folds <= 64:
        raise ValueError(f"folds must lie between 2 and 64, got {folds}")
    fold = (seeded_hash_int(seed, "user_id") % folds).cast("int")

    # A user-item cell has zero weight in its own fold, so one pass computes the training counts for all folds.
    training_weights = {
        f"outside_{f}": when(col("fold") != f, col("copies")).otherwise(0)
        for f in range(folds)
    }

    def to_cells(df: DataFrame) -> DataFrame:
        cells = (
            split_seed_target(df, fold=count_copies)
            .withColumn("fold", fold)
            .withColumns(training_weights)
        )
        return cells.select(*CELL_KEY, "fold", "half", "counted", *training_weights)

    # Every user is held out once, and only counts are reported, so the remaining steps use integer-encoded IDs.
    histories = Histories(drop_null_ids(plays), fold=to_cells)
    halves = materialize_compact(
        histories.encode(histories.coded_cells.select(*CELL_KEY, "fold", "half"))
    )
    seeds = select_half(halves, "seed")
    targets = select_half(halves, "target")
    fold_bit = expr("shiftleft(1L, fold)")
    count_specs = {
        f"count_{f}": (weight_col, "counted")
        for f, weight_col in enumerate(training_weights)
    }

    def rank_per_fold(pairs: DataFrame) -> DataFrame:
        per_fold = pairs.filter(can_reach_top_k(k)).select(
            "*", posexplode(array(*count_specs)).alias("fold", "co_count")
        )
        candidates = per_fold.filter(
            (col("co_count") > 0) & (col("seed_in").bitwiseAND(fold_bit) != 0)
        )
        ranked = top_k_per_group(
            candidates, ["driver_item_id", "fold"], "co_count", "also_item_id", k
        )
        sorted_items = sort_array(collect_list(struct("rank", "also_item_id")))[
            "also_item_id"
        ]
        return ranked.groupBy("driver_item_id", "fold").agg(
            sorted_items.alias("entries")
        )

    fold_lists = histories.pair_sums(
        count_specs,
        drivers=select_half(histories.cells, "seed")
        .groupBy("item_id")
        .agg(bit_or(fold_bit).alias("seed_in")),
        leaders=leaders_by_weight(k, "counted"),
        top_k=True,
        keep=rank_per_fold,
        coded=True,
    )

    def build_join_key(item_col: str) -> Column:
        return (col(item_col).cast("long") * folds + col("fold")).alias("list_key")

    lists = materialize_compact(
        fold_lists.select(build_join_key("driver_item_id"), "entries")
    )
    user_lists = join_lookup(
        seeds.select("fold", "user_id", build_join_key("item_id")), lists, "list_key"
    )
    entries = user_lists.select(
        "fold", "user_id", posexplode("entries").alias("rank", "also_item_id")
    )
    recommendations = entries.withColumn("rank", col("rank") + 1)
    partial_counts = [
        build_value_grid(plays.sparkSession, fold=range(folds)),
        targets.groupBy("fold", "user_id").agg(
            lit(1).alias("n_users"), F.count("*").alias("targets")
        ),
        recommended_pairs(
            mark_hits(
                recommendations, targets, tasks=labelling_tasks(seeds, targets, k)
            ),
            "fold",
        ),
    ]
    return with_precision_and_recall(
        sum_counts_by_key(
            partial_counts, ["fold"], ["n_users", "targets", *_OUTCOME_COLUMNS]
        )
    )


def _poisson_from_uniform(uniform: Column) -> Column:
    """Convert a uniform variate to a Poisson(1) variate by inverse transform sampling."""
    cdf = accumulate(math.exp(-1) / math.factorial(count) for count in range(12))
    return sum((uniform >= threshold).cast("int") for threshold in cdf)


def confidence_intervals(
    labelled: DataFrame,
    targets: DataFrame,
    models: Sequence[str],
    level: float = 0.95,
    resamples: int = 2000,
    buckets: int = 4096,
    seed: int = RANDOM_SEED,
) -> DataFrame:
    """Compute user-level bootstrap confidence intervals for each model's precision and recall.

    Users are hashed into ``buckets``, and a resample gives each bucket a Poisson weight (Chamandy et
    al., "Estimating Uncertainty for Massive Data Streams", 2012). The cost of resampling therefore
    does not grow with the number of holdout users. All models share the weights.
    """
    user_bucket = bucket(buckets, lit(seed), "user_id").alias("bucket")
    partial_counts = [
        build_value_grid(labelled.sparkSession, model=models, bucket=[0]),
        targets.groupBy(user_bucket)
        .agg(F.count("*").alias("targets"))
        .withColumn("model", explode_literals(models)),
        recommended_pairs(labelled, "model").select(
            "model", user_bucket, *_OUTCOME_COLUMNS
        ),
    ]
    count_cols = ["targets", *_OUTCOME_COLUMNS]
    n_partitions = min(labelled.sparkSession.sparkContext.defaultParallelism, 64)
    per_bucket = sum_counts_by_key(
        partial_counts, ["model", "bucket"], count_cols
    ).repartition(n_partitions)

    # Resample 0 is the original, unweighted sample and provides the point estimate.
    resample = col("resample")
    weight = when(resample == 0, 1).otherwise(_poisson_from_uniform(col("draw")))
    replicates = per_bucket.withColumn(
        "resample", explode(sequence(lit(0), lit(resamples)))
    )
    replicates = replicates.withColumn(
        "draw", hash_uniform(seed, "bucket", "resample")
    ).withColumn("weight", weight)
    totals = replicates.groupBy("model", "resample").agg(
        *(F.sum(col(c) * col("weight")).alias(c) for c in count_cols)
    )
    metrics = with_precision_and_recall(totals)
    metric_values = metrics.unpivot(
        ["model", "resample"], ["precision", "recall"], "metric", "value"
    )

    resampled_value = when(resample > 0, col("value"))
    tail_prob = (1 - level) / 2
    return metric_values.groupBy("model", "metric").agg(
        F.max(when(resample == 0, col("value"))).alias("estimate"),
        percentile(resampled_value, tail_prob).alias("lower_bound"),
        percentile(resampled_value, 1 - tail_prob).alias("upper_bound"),
    )
