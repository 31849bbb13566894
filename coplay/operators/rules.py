"""Association rules, and the model (AR) that ranks them by confidence.

Of ``N`` baskets, ``n(x)`` contain ``x`` and ``c`` contain both sides of a rule ``a => b``. Its support is
``c / N``, its confidence ``c / n(a)`` and its lift ``confidence / (n(b) / N)``. Minimum support and
confidence are inclusive and compared as exact fractions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, array_size, col, concat, explode, lit

from coplay.functions.numbers import min_count_for_share_col, safe_divide
from coplay.operators.itemsets import FrequentBaskets, format_itemset
from coplay.operators.joins import join_lookup, union_all
from coplay.operators.pairs import PAIR_KEY, Histories
from coplay.operators.plays import baskets
from coplay.operators.ranking import top_neighbors
from coplay.operators.similarity import measure_overlap
from coplay.settings import DEFAULT_TOP_K, MIN_CONFIDENCE, MIN_SUPPORT
from coplay.sources.scratch import materialize

RULE_SIDES = ["antecedent", "consequent"]
RULE_METRICS = ["support", "confidence", "lift"]


def _with_rule_metrics(counts: DataFrame, num_baskets: int) -> DataFrame:
    """Compute each rule's support, confidence and lift from ``shared_users``, ``driver_users`` and ``also_users``."""
    confidence = safe_divide("shared_users", "driver_users")
    return counts.select(
        *RULE_SIDES,
        safe_divide("shared_users", lit(num_baskets)).alias("support"),
        confidence.alias("confidence"),
        safe_divide(confidence, safe_divide("also_users", lit(num_baskets))).alias(
            "lift"
        ),
    )


def association_rules(
    plays: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    max_length: int = 2,
    min_length: int = 2,
) -> DataFrame:
    """Mine single-consequent rules, returning ``antecedent, consequent, support, confidence, lift``.

    Rule length counts the items on both sides. If ``max_length`` is 2 the antecedent is an item id;
    otherwise it is a string of the ids in ascending order, joined by ``&``.
    """
    if not 2 <= min_length <= max_length:
        raise ValueError(
            f"need 2 <= min_length <= max_length, got {min_length} and {max_length}"
        )
    frequent = FrequentBaskets.of(plays, min_support)
    if max_length > 2:
        return _multi_antecedent_rules(frequent, min_confidence, min_length, max_length)
    return _with_rule_metrics(
        frequent.pairs(min_confidence).withColumnsRenamed(
            dict(zip(PAIR_KEY, RULE_SIDES))
        ),
        frequent.total,
    )


def _multi_antecedent_rules(
    frequent: FrequentBaskets, min_confidence: float, min_length: int, max_length: int
) -> DataFrame:
    itemsets = union_all(frequent.levels(max_length))
    candidate_rules = (
        itemsets.filter(array_size("items") >= min_length)
        .withColumn("consequent", explode("items"))
        .select(
            array_remove("items", col("consequent")).alias("antecedent"),
            "consequent",
            "freq",
        )
    )
    counts = join_lookup(
        candidate_rules, itemsets.toDF("antecedent", "driver_users"), "antecedent"
    )
    confident_rules = materialize(
        counts.filter(
            col("freq") >= min_count_for_share_col("driver_users", min_confidence)
        )
    )
    rules = join_lookup(
        confident_rules, frequent.items.toDF("consequent", "also_users"), "consequent"
    )
    formatted = rules.withColumns(
        {"antecedent": format_itemset("antecedent"), "shared_users": col("freq")}
    )
    return _with_rule_metrics(formatted, frequent.total)


def rule_text() -> Column:
    """Format a rule as ``antecedent => consequent``, or null if either side is null."""
    return concat(
        col("antecedent").cast("string"), lit(" => "), col("consequent").cast("string")
    )


def format_rules(rules: DataFrame) -> DataFrame:
    """Format rules for display as ``rule, support, confidence, lift``."""
    return rules.select(rule_text().alias("rule"), *RULE_METRICS)


def rules_as_neighbors(rules: DataFrame) -> DataFrame:
    """Convert rules to the other models' neighbour schema: ``driver_item_id, also_item_id, confidence``."""
    return rules.select(
        col("antecedent").alias("driver_item_id"),
        col("consequent").alias("also_item_id"),
        "confidence",
    )


def ar_top_k(rules: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each antecedent's top ``k`` rules by confidence. Duplicate rules are ranked separately."""
    return top_neighbors(rules_as_neighbors(rules), "confidence", k)


def audit_rules(
    rules: DataFrame, plays: DataFrame, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Report each distinct external rule's claimed and measured confidence, and whether it ``holds`` in ``plays``."""
    distinct_rules = (
        rules.dropna(subset=RULE_SIDES).groupBy(*RULE_SIDES).agg(F.max("confidence"))
    )
    rule_pairs = materialize(
        distinct_rules.toDF("item_a", "item_b", "claimed_confidence")
    )
    holds = (col("users_a") > 0) & (
        col("shared_users") >= min_count_for_share_col("users_a", min_confidence)
    )
    return measure_overlap(rule_pairs, Histories(plays, fold=baskets)).select(
        col("item_a").alias("antecedent"),
        col("item_b").alias("consequent"),
        "claimed_confidence",
        col("users_a").alias("antecedent_users"),
        col("shared_users").alias("both_users"),
        safe_divide("shared_users", "users_a").alias("measured_confidence"),
        holds.alias("holds"),
    )
