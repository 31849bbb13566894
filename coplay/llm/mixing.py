"""Weighted source mixing using deterministic hash-based sampling.

Each document's id is hashed to a pseudorandom ``draw``. A source is repeated for as many full passes as fit
in its token target, and documents whose draw is below a threshold are sampled once more. The threshold comes
from a histogram of token counts by source and hash prefix, in which only the boundary bucket is refined.
Documents are never sorted, and map-side aggregation handles skewed sources.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from coplay.llm.text import word_count
from coplay.operators.joins import join_lookup, union_all
from coplay.operators.ranking import number_rows
from coplay.settings import RANDOM_SEED
from coplay.sources.scratch import materialize

# Adds a ``weight`` column to a DataFrame of ``source, source_size`` with one row per source.
Weighting = Callable[[DataFrame], DataFrame]

_HASH_BITS = 60
_BUCKET_BITS = 10


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Return a weighting that looks up each source by name, falling back to ``default``."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn(
        "weight", coalesce(*cases, lit(float(default)))
    )


def cyclic_weights(pattern: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``pattern`` round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(
            sources.withColumn("corpus", lit(0)), "corpus", [asc_nulls_last("source")]
        )
        index = ((col("position") - 1) % len(pattern)).cast("int")
        return numbered.select(
            *sources.columns,
            lit([float(weight) for weight in pattern])[index].alias("weight"),
        )

    return assign_weights


def _target_tokens(sources: DataFrame, budget: float, max_repeats: float) -> Column:
    """Compute each source's token target, redistributing the excess until no source exceeds its cap."""
    cap = col("source_size") * float(max_repeats)
    weight = col("weight")
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * scale
        remaining = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        n_capped, new_scale = sources.agg(
            count_if(is_capped), try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()
        if n_capped == prev_n_capped or new_scale is None:
            return least(cap, weight * scale)
        scale = max(scale, new_scale)
        prev_n_capped = n_capped


def _sampling_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Return ``stratum, budget, threshold`` such that rows below the threshold best approximate ``wanted`` tokens."""
    ranges = targets.withColumns({"low": lit(0), "high": lit(2**_HASH_BITS)})
    cumulative_window = Window.partitionBy("stratum", "budget").orderBy("bucket")
    resolved = []
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        candidates = join_lookup(sizes.filter("size > 0"), ranges, "stratum").filter(
            "draw BETWEEN low AND high"
        )
        histogram = candidates.groupBy(
            "stratum", "budget", "wanted", shiftright("draw", shift).alias("bucket")
        ).agg(
            F.sum("size").alias("tokens"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        remaining = col("wanted") - (
            F.sum("tokens").over(cumulative_window) - col("tokens")
        )
        boundaries = materialize(
            histogram.withColumn("wanted", remaining).filter(
                "wanted >= 0 AND wanted < tokens"
            )
        )
        resolved.append(boundaries.filter("low = high"))
        ranges = boundaries.filter("low < high").select(
            "stratum", "budget", "wanted", "low", "high"
        )
        if ranges.isEmpty():
            break
    include_boundary = expr("2 * wanted >= tokens").cast("int")
    return union_all(resolved).select(
        "stratum", "budget", (col("low") + include_boundary).alias("threshold")
    )


class Mixture:
    """Weighted samples of a corpus at one or more token budgets. A smaller mixture is always a subset of a larger one.

    Documents are never split, so a source deviates from its target by at most half a document; duplicate
    rows share a hash and count as one document for this bound. Results are deterministic for a given seed,
    regardless of partitioning. Null sources form their own stratum, null text has size 0, and rows with a
    null id are hashed by text. Sources with no tokens or zero weight produce no rows, as does empty input.

    Args:
        docs: DataFrame with ``doc_id``, ``source`` and ``text`` columns.
        weighting: Assigns a weight to each source. Null and negative weights are treated as 0.
        budgets: Mixture sizes, as multiples of the corpus size.
        max_repeats: Cap on each source's target, as a multiple of its size.
        size: Token count per document. Defaults to the word count.
    """

    def __init__(
        self,
        docs: DataFrame,
        weighting: Weighting,
        budgets: Sequence[float],
        max_repeats: float = 1,
        size: Column | None = None,
        seed: int = RANDOM_SEED,
    ) -> None:
        if not (
            budgets and all(0 <= value < math.inf for value in (*budgets, max_repeats))
        ):
            raise ValueError(
                f"need finite budgets and max_repeats of at least 0, got {budgets} and {max_repeats}"
            )
        self._docs = docs
        self._budgets = sorted(set(map(float, budgets)))
        doc_hash = xxhash64(
            lit(seed), "doc_id", when(col("doc_id").isNull(), col("text"))
        )
        # Wrap the source in a struct to make the join key null-safe.
        self._place = struct("source").alias("stratum"), shiftrightunsigned(
            doc_hash, 64 - _HASH_BITS
        ).alias("draw")
        size = word_count() if size is None else greatest(size.cast("long"), lit(0))
        self._sizes = materialize(
            docs.select("doc_id", size.alias("size"), *self._place)
        )

        totals = materialize(
            self._sizes.groupBy("stratum.source").agg(
                F.sum("size").alias("source_size")
            )
        )
        sources = materialize(
            weighting(totals).withColumn("weight", greatest("weight", lit(0.0)))
        )
        targets = union_all(
            sources.select(
                self._place[0],
                "source_size",
                lit(budget),
                _target_tokens(sources, budget, max_repeats),
            ).toDF("stratum", "source_size", "budget", "target")
            for budget in self._budgets
        ).withColumn(
            "passes", coalesce(floor(try_divide("target", "source_size")), lit(0))
        )
        remainders = targets.selectExpr(
            "stratum", "budget", "target - passes * source_size AS wanted"
        ).filter("wanted > 0")
        self._plan = materialize(
            targets.join(
                _sampling_thresholds(self._sizes, remainders),
                ["stratum", "budget"],
                "left",
            )
        )

    def shares(self, budget: float) -> DataFrame:
        """Return ``doc_id, source, size, source_size, target, copies`` per row; ``copies`` is 0 for unsampled rows."""
        planned = self._with_copies(self._sizes, budget)
        return planned.select(
            "doc_id", "stratum.source", "size", "source_size", "target", "copies"
        )

    def documents(self, budget: float) -> DataFrame:
        """Return the sampled rows with their original columns, each repeated ``copies`` times."""
        planned = self._with_copies(
            self._docs.select(*self._place, struct("*").alias("row")), budget
        )
        return planned.select(
            "row", explode(array_repeat(lit(0), col("copies").cast("int")))
        ).select("row.*")

    def _with_copies(self, hashed_docs: DataFrame, budget: float) -> DataFrame:
        if budget not in self._budgets:
            raise ValueError(f"budget {budget} is not among {self._budgets}")
        has_extra_copy = col("draw") < coalesce("threshold", lit(0))
        planned = join_lookup(
            hashed_docs, self._plan.filter(col("budget") == budget), "stratum"
        )
        return planned.withColumn("copies", col("passes") + has_extra_copy.cast("int"))
