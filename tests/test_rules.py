"""Frequent itemsets and association rules."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from pyspark.ml.fpm import FPGrowth

from coplay.functions.numbers import min_count_for_share, min_count_for_share_col
from coplay.operators.itemsets import frequent_itemsets
from coplay.operators.rules import (
    RULE_SIDES,
    ar_top_k,
    association_rules,
    audit_rules,
    format_rules,
)
from coplay.sources import schemas
from tests import by_hand
from tests.helpers import (
    assert_same_rows,
    row_multiset,
    make_df,
    play_rows,
    make_plays_df,
    collect_ranked_lists,
    skewed_rows,
)


def random_baskets(seed: int) -> dict:
    rng = random.Random(seed)
    return {f"u{i}": rng.sample("ABCDEFGHIJ", rng.randint(1, 7)) for i in range(64)}


def test_itemsets_up_to_length_four_match_brute_force_counts(spark, any_limits):
    histories = {
        **random_baskets(1),
        "giant": [*"ABCDEFGHIJ", *(f"x{i}" for i in range(15))],
    }
    rows = play_rows(histories) + [
        ("u1", histories["u1"][0], None),
        (None, "A", 1),
        ("idle", None, 1),
    ]
    counts = Counter(
        itemset
        for basket in histories.values()
        for n in range(1, 5)
        for itemset in combinations(sorted(basket), n)
    )
    actual = frequent_itemsets(
        make_plays_df(spark, rows), min_support=0.05, max_length=4
    ).collect()
    assert len(actual) == sum(count >= 4 for count in counts.values())
    assert {tuple(row["items"]): row.freq for row in actual} == {
        itemset: count for itemset, count in counts.items() if count >= 4
    }


def test_itemsets_from_identical_long_baskets_respect_max_length(spark):
    songs = [f"s{i:02d}" for i in range(40)]
    itemsets = frequent_itemsets(
        make_plays_df(spark, {f"u{i}": songs for i in range(5)}), 0.5, max_length=3
    )
    assert itemsets.count() == 40 + 780 + 9880


def test_rules_match_fp_growth(spark):
    histories = random_baskets(2)
    baskets = make_df(
        spark, [(items,) for items in histories.values()], "items array<string>"
    )
    expected = [
        (
            "&".join(sorted(rule.antecedent)),
            rule.consequent[0],
            rule.support,
            rule.confidence,
            rule.lift,
        )
        for rule in FPGrowth(minSupport=0.125, minConfidence=0.5)
        .fit(baskets)
        .associationRules.collect()
    ]
    assert any("&" in rule[0] for rule in expected)
    assert_same_rows(
        association_rules(
            make_plays_df(spark, histories), 0.125, 0.5, max_length=10
        ).collect(),
        expected,
    )


def test_pair_rules_are_pruned_by_min_support(spark, any_limits):
    rows = skewed_rows(seed=4)
    expected = [
        (*pair, confidence)
        for pair, confidence in by_hand.rule_confidences(rows, "0.02", "0.3").items()
    ]
    assert_same_rows(
        row_multiset(
            association_rules(make_plays_df(spark, rows), 0.02, 0.3),
            *RULE_SIDES,
            "confidence",
        ),
        expected,
    )


def test_min_support_and_min_confidence_are_inclusive_and_exact(spark):
    assert 100 * 0.07 > 7
    plays = make_plays_df(spark, {f"u{n}": "AB" if n < 7 else "A" for n in range(100)})
    assert set(
        row_multiset(
            association_rules(plays, min_support=0.07, min_confidence=0.07), *RULE_SIDES
        )
    ) == {("A", "B"), ("B", "A")}


def test_min_counts_match_between_python_and_spark(spark):
    totals = [0, 1, 5, 30, 99_999, 100_000, 100_001, 10**12]
    shares = [0, 0.00001, 0.1, 0.2, 1 / 3, 1]
    columns = [
        min_count_for_share_col("n", share).alias(f"c{index}")
        for index, share in enumerate(shares)
    ]
    actual = make_df(spark, [(n,) for n in totals], "n long").select("n", *columns)
    assert set(row_multiset(actual)) == {
        (n, *(min_count_for_share(n, share) for share in shares)) for n in totals
    }


def test_imported_rules_rank_nulls_last_and_keep_duplicates(spark):
    rule_rows = [
        ("A", "B", 0.5),
        ("A", "B", 0.5),
        ("A", None, 0.5),
        ("A", "C", None),
        ("A", "D", 0.75),
        (None, "A", 1.0),
    ]
    rules = make_df(
        spark,
        [(a, b, None, confidence, None) for a, b, confidence in rule_rows],
        schemas.RULES,
    )
    assert collect_ranked_lists(ar_top_k(rules)) == {
        "A": ["D", "B", "B", None, "C"],
        None: ["A"],
    }
    assert row_multiset(format_rules(rules), "rule") == {
        ("A => B",): 2,
        ("A => C",): 1,
        ("A => D",): 1,
        (None,): 2,
    }


def test_audit_computes_metrics_for_each_distinct_rule(spark, any_limits):
    rule_rows = [
        ("A", "B", 0.25),
        ("A", "B", 0.5),
        ("B", "A", None),
        ("A", "A", 1.0),
        ("A", "?", 1.0),
        ("?", "A", 1.0),
    ]
    rules = make_df(
        spark,
        [(a, b, None, c, None) for a, b, c in [*rule_rows, (None, "A", 1.0)]],
        schemas.RULES,
    )
    plays = make_plays_df(spark, {f"u{n}": "AAB" if n < 3 else "A" for n in range(15)})
    assert set(row_multiset(audit_rules(rules, plays))) == {
        ("A", "B", 0.5, 15, 3, 0.2, True),
        ("B", "A", None, 3, 3, 1.0, True),
        ("A", "A", 1.0, 15, 15, 1.0, True),
        ("A", "?", 1.0, 15, 0, 0.0, False),
        ("?", "A", 1.0, 0, 0, None, False),
    }
