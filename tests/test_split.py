"""Sampling holdout users and splitting their histories into seed and target halves."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

from coplay.operators import split
from coplay.operators.plays import normalize_user_ids
from coplay.plans.holdout import export_holdout, split_users, store_halves
from tests import by_hand
from tests.helpers import (
    row_multiset,
    play_rows,
    make_plays_df,
    skewed_rows,
    make_users_df,
)

ROWS = [
    ("u1", "A", 1),
    ("u1", "A", 1),
    ("u2", "B", None),
    ("U1", "C", 1),
    (None, "A", 1),
]


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("listed", "not_in", "anti"),
    [
        ([], ROWS, ROWS),
        (["u1", "u1", "nobody"], ROWS[2:4], ROWS[2:]),
        (["u1", None], [], ROWS[2:]),
    ],
)
def test_not_in_and_anti_join_differ_on_nulls(spark, listed, not_in, anti):
    plays = make_plays_df(spark, ROWS)
    users = make_users_df(spark, listed)
    assert row_multiset(split.training_rows_not_in(plays, users)) == Counter(not_in)
    assert row_multiset(split.training_rows_anti(plays, users)) == Counter(anti)
    assert row_multiset(split.holdout_rows(plays, users)) == Counter(ROWS) - Counter(
        anti
    )


def test_sampling_is_reproducible_without_spark_and_independent_of_partitioning(
    spark, any_limits
):
    rows = skewed_rows(seed=5)
    users = sorted(
        {user for user, _, _ in rows if user}, key=lambda user: md5(f"7:{user}")
    )
    sampled = [user for user in users if int(md5(f"7:{user}")[:8], 16) < 0.3 * 2**32]
    assert len(sampled) > 20
    training, holdout = split.user_holdout_split(
        make_plays_df(spark, rows).repartition(5), fraction=0.3, n=20, seed=7
    )
    assert row_multiset(holdout) == Counter(
        row for row in rows if row[0] in sampled[:20]
    )
    assert row_multiset(training) + row_multiset(holdout) == Counter(rows)


def test_seed_target_split_follows_seeded_order_and_covers_all_items(spark, any_limits):
    rows = skewed_rows(seed=6)
    expected = {
        (
            user,
            item,
            len(items),
            position,
            "seed" if position <= len(items) // 2 else "target",
        )
        for user, items in by_hand.baskets(rows).items()
        for position, item in enumerate(
            sorted(items, key=lambda item, user=user: md5(f"42:{user}:{item}")), 1
        )
    }
    actual = row_multiset(
        split.split_seed_target(make_plays_df(spark, rows)),
        "user_id",
        "item_id",
        "n_items",
        "position",
        "half",
    )
    assert actual == Counter(expected)


def test_panel_sampling_is_not_biased_toward_heavy_listeners(spark):
    plays = make_plays_df(
        spark, {f"u{i}": "ABCDEFGHIJ" if i % 2 else "A" for i in range(2000)}
    )
    panel = row_multiset(split.sample_panel(plays, n=500))
    assert len(panel) == 500
    assert sum(row_count == 10 for _, row_count in panel) == pytest.approx(250, abs=35)
    assert panel != row_multiset(split.sample_panel(plays, n=500, seed=1))


def test_sampled_user_with_uppercase_id_stays_in_training(spark, warehouse):
    rows = [("low", "A", 1), ("UP", "B", 1), (None, "C", 1)]
    training, holdout = split_users(warehouse, make_plays_df(spark, rows), fraction=1.0)
    assert (list(row_multiset(training)), list(row_multiset(holdout))) == (
        [rows[1]],
        [rows[0]],
    )
    assert set(row_multiset(warehouse.table("panel"))) == {("low",), ("up",)}


def test_normalize_user_ids_lowercases_by_unicode_rules(spark):
    rows = [
        ("ÄB", "X", 1),
        ("äb", "X", 5),
        ("äB", "x", None),
        ("ΟΔΟΣ", "X", 1),
        ("İ ", "X", 1),
        (None, "X", 1),
    ]
    assert set(row_multiset(normalize_user_ids(make_plays_df(spark, rows)))) == {
        ("äb", "X", 5, 2),
        ("äb", "x", None, 1),
        ("ΟΔΟΣ".lower(), "X", 1, 1),
        ("İ ".lower(), "X", 1, 1),
    }


def test_stored_split_is_preserved_when_export_changes(spark, warehouse):
    export_dir = warehouse.path("exports", "holdout")
    original_export = export_holdout(
        make_plays_df(spark, {"u": "ABCD"}), make_users_df(spark, ["u"]), export_dir
    )
    original_halves = [
        row_multiset(half) for half in store_halves(warehouse, original_export)
    ]
    new_export = export_holdout(
        make_plays_df(spark, {"v": "XY"}), make_users_df(spark, ["v"]), export_dir
    )
    assert row_multiset(new_export) == Counter(play_rows({"v": "XY"}))
    assert [
        row_multiset(half) for half in store_halves(warehouse, new_export)
    ] == original_halves
    assert [half.total() for half in original_halves] == [2, 2]
