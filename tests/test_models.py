"""Tests for the three models and their metrics against hand-computed results."""

from __future__ import annotations

import pytest

from coplay.operators import stats
from coplay.operators.cooccurrence import cf_top_k, cooccurrence, drop_self_pairs
from coplay.operators.labels import count_hits, match_targets
from coplay.operators.models import blend_lists
from coplay.operators.pairs import PAIR_KEY
from coplay.operators.ratios import dedupe_scores, nb_scores, nb_top_k
from coplay.operators.rules import ar_top_k, association_rules
from coplay.operators.split import seed_half, target_half
from coplay.settings import ModelSettings
from coplay.sources.scratch import materialize
from tests.helpers import (
    assert_same_rows,
    row_multiset,
    make_df,
    make_plays_df,
    collect_ranked_lists,
)

TRAINING = {"u1": "ABC", "u2": "AB", "u3": "ACD", "u4": "BC", "u5": "ABD", "u6": "E"}
HOLDOUT = {"t1": "ABCD", "t2": "ADE", "t3": "C", "t4": "FG"}
DIRTY_ROWS = [
    ("u1", "A", 1),
    ("u1", "A", 2),
    ("u1", "B", 1),
    ("u2", "A", 1),
    ("u2", "C", None),
    (None, "A", 1),
    (None, "B", 1),
    ("u3", None, 1),
]
LABELLED_SCHEMA = "model string, user_id string, driver_item_id string, also_item_id string, rank int, hits long"


def as_lists(**recommendations):
    return {
        item_id: list(ranked_ids) for item_id, ranked_ids in recommendations.items()
    }


@pytest.fixture(scope="module")
def halves(spark):
    holdout_df = make_plays_df(spark, HOLDOUT)
    return tuple(
        materialize(half(holdout_df, order_by=["item_id"]))
        for half in (seed_half, target_half)
    )


def test_cf_nb_and_ar_return_expected_top_k(spark):
    plays_df = make_plays_df(spark, TRAINING)
    assert collect_ranked_lists(cf_top_k(plays_df, k=2)) == as_lists(
        A="BC", B="AC", C="AB", D="AB"
    )
    assert collect_ranked_lists(nb_top_k(plays_df, k=2)) == as_lists(
        A="BD", B="AC", C="AB", D="AC"
    )
    assert collect_ranked_lists(
        ar_top_k(association_rules(plays_df, min_confidence=0.6), k=2)
    ) == as_lists(A="B", B="A", C="AB", D="A")


def test_nb_scores_match_expected_ratios(spark):
    scores_df = nb_scores(make_plays_df(spark, TRAINING)).filter("driver_item_id = 'D'")
    expected = [
        ("D", "A", 2, 4, 6, 1 / 2, 2 / 3, 3 / 4),
        ("D", "B", 1, 4, 6, 1 / 4, 5 / 6, 3 / 10),
        ("D", "C", 1, 3, 6, 1 / 3, 5 / 6, 2 / 5),
    ]
    assert_same_rows(scores_df.collect(), expected)
    assert_same_rows(dedupe_scores(scores_df.union(scores_df)).collect(), expected)


def test_duplicate_plays_multiply_pair_counts_and_null_play_counts_break_symmetry(
    spark,
):
    plays_df = make_plays_df(spark, DIRTY_ROWS)
    assert set(row_multiset(cooccurrence(plays_df))) == {
        ("A", "B", 2),
        ("B", "A", 2),
        ("C", "A", 1),
    }
    assert set(row_multiset(cooccurrence(plays_df, min_count=2), *PAIR_KEY)) == {
        ("A", "B"),
        ("B", "A"),
    }
    assert_same_rows(
        row_multiset(nb_scores(plays_df), *PAIR_KEY, "adjust_p"),
        [("A", "B", 6.0), ("B", "A", 3.0), ("C", "A", 0.75)],
    )


def test_stats_handle_duplicates_and_nulls(spark):
    plays_df = make_plays_df(spark, DIRTY_ROWS)
    assert dict(stats.item_user_counts(plays_df).collect()) == {
        "A": 2,
        "B": 1,
        "C": 1,
        None: 1,
    }
    assert dict(stats.item_row_counts(plays_df).collect()) == {
        "A": 4,
        "B": 2,
        "C": 0,
        None: 1,
    }
    assert dict(stats.user_item_counts(plays_df).collect()) == {
        "u1": 2,
        "u2": 2,
        "u3": 0,
        None: 2,
    }
    assert_same_rows(
        stats.quality_summary(plays_df).collect(), [(8, 3, 3, 2, 1, 1, 0, 4, 1, 4 / 9)]
    )


@pytest.mark.parametrize(
    ("with_a", "with_both", "factor"), [(10, 1, 0.1), (90, 63, 0.7)]
)
def test_nb_threshold_is_exclusive_and_uses_float32(spark, with_a, with_both, factor):
    plays_df = make_plays_df(
        spark, {f"u{i}": "AB" if i < with_both else "A" for i in range(with_a)}
    )
    assert set(row_multiset(nb_scores(plays_df, factor), *PAIR_KEY)) == {("B", "A")}


def test_pair_played_by_all_users_has_null_score_and_ranks_last(spark):
    top_k_df = nb_top_k(make_plays_df(spark, {"u1": "ABC", "u2": "AB"})).filter(
        "driver_item_id = 'A'"
    )
    assert set(row_multiset(top_k_df, "also_item_id", "adjust_p", "rank")) == {
        ("C", 2.0, 1),
        ("B", None, 2),
    }


def test_top_k_breaks_ties_by_ascending_item_id(spark):
    ranked_lists = collect_ranked_lists(
        cf_top_k(make_plays_df(spark, {"u": "ABCDEFGHIJKL"}))
    )
    assert (ranked_lists["A"], ranked_lists["L"]) == (
        list("BCDEFGHIJK"),
        list("ABCDEFGHIJ"),
    )


def test_drops_self_pairs_and_pairs_with_null_ids(spark):
    rows = [("A", "A"), ("A", "a"), ("A", None), (None, None)]
    pairs_df = make_df(spark, rows, "driver_item_id string, also_item_id string")
    assert set(row_multiset(drop_self_pairs(pairs_df))) == {("A", "a")}


def test_hits_count_every_matching_target_row(spark):
    recommendations_df = make_df(
        spark,
        [("u", "A"), ("u", "B"), ("v", "A")],
        "user_id string, also_item_id string",
    )
    targets_df = make_plays_df(spark, {"u": "AA"})
    assert set(
        row_multiset(count_hits(match_targets(recommendations_df, targets_df)))
    ) == {("u", "A", 2), ("u", "B", 0), ("v", "A", 0)}


def test_blend_lists_deduplicates_rules_and_drops_invalid_pairs(spark):
    rows = [
        ("cf", "A", "B", 1),
        ("ar", "A", "B", 2),
        ("ar", "A", "B", 3),
        ("ar", "A", "A", 1),
        ("ar", None, "B", 1),
    ]
    rows.append(("nb", "A", "C", 10))
    recommendations_df = make_df(
        spark,
        rows,
        "model string, driver_item_id string, also_item_id string, rank int",
    )
    assert set(row_multiset(blend_lists(recommendations_df))) == {
        ("A", "B", 19, 2, 1),
        ("A", "C", 1, 1, 2),
    }


@pytest.mark.parametrize(
    "wrong", [{"k": 0}, {"factor": -1}, {"min_support": 2}, {"min_confidence": -0.1}]
)
def test_invalid_model_settings_raise_value_error(wrong):
    with pytest.raises(ValueError):
        ModelSettings(**wrong)
