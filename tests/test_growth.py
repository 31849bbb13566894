"""Per-task input size and per-pair shuffle cost stay small as the catalogue grows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from coplay.operators import cooccurrence, labels, ratios
from coplay.operators.split import HoldoutSplit
from coplay.queries import steps
from tests import by_hand
from tests.costs import random_rows, shuffled, materialize_plays
from tests.helpers import row_multiset, make_df, session_conf

ROWS = random_rows(users=600, items=1500, length=12)
EXPECTED_PAIR_COUNTS = by_hand.pair_counts(ROWS)
SONG = ROWS[0][1]
RULES = [
    (SONG, "", 0.9),
    (SONG, "0 unplayed", 0.8),
    (SONG, SONG, 0.7),
    (SONG, "0 unplayed", 0.6),
    ("unheard", SONG, 1),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    materialize_plays(spark, ROWS).write.parquet(str(path / "play_triplets.parquet"))
    lines = [
        (line_id, "rules.csv", f"{a},{b},0.1,{confidence},1")
        for line_id, (a, b, confidence) in enumerate(RULES)
    ]
    rule_lines = make_df(
        spark, lines, "line_id long, file_name string, raw_line string"
    )
    rule_lines.write.parquet(str(path / "rule_lines.parquet"))
    return str(path)


def test_entries_referencing_hot_item_are_spread_across_tasks(spark):
    rows = [(f"user{i}", song, 1) for i in range(800) for song in ("hit", f"song{i}")]
    conf = {
        "spark.coplay.rows_per_key": "100",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_conf(spark, conf), shuffled(spark):
        lists = cooccurrence.cf_top_k(materialize_plays(spark, rows), k=1)
        entries = lists.withColumn("task", spark_partition_id()).collect()
    expected_lists = by_hand.top_k(by_hand.pair_counts(rows), 1)
    assert Counter(row[:4] for row in entries) == Counter(
        (song, expected_lists[song][0], 1, 1) for song in expected_lists
    )
    assert max(Counter(row.task for row in entries).values()) < 600


def test_hot_item_partial_sums_shuffle_little_more_than_encoded_ids(spark):
    rows = random_rows(users=600, items=1500, length=30)
    with session_conf(
        spark,
        {"spark.coplay.hot_item_pairs": "1", "spark.coplay.pairs_per_task": "2500"},
    ):
        rows += [(user, f"hit{i % 7}", 1) for i, (user, _, _) in enumerate(rows[::5])]
        matrix = cooccurrence.PlayMatrix(materialize_plays(spark, rows))
        hot_items = make_df(spark, [(f"hit{i}",) for i in range(7)], "item_id string")
        with shuffled(spark) as metrics:
            actual = ratios.score_matrix(matrix, 0.02, hot_items).collect()
    expected = {
        pair: score
        for pair, score in by_hand.nb_scores(rows, 0.02).items()
        if pair[0].startswith("hit")
    }
    assert {row[:2]: row.adjust_p for row in actual} == expected
    assert metrics.heaviest < 10.5 * metrics.largest


def test_probability_ratios_count_users_without_reshuffling_ids(spark, tmp_path):
    single_play_rows = random_rows(users=5000, items=10, length=1)
    rows = [
        *single_play_rows,
        ("fan", "a", 1),
        ("fan", "b", 1),
        ("silent", None, 1),
        (None, "a", 1),
    ]
    materialize_plays(spark, rows).write.parquet(
        str(tmp_path / "play_triplets.parquet")
    )
    with shuffled(spark) as metrics:
        actual = steps.probability_ratios(spark, str(tmp_path)).collect()
    assert sorted(row[:5] for row in actual) == [
        ("a", "b", 1, 1, 5002),
        ("b", "a", 1, 1, 5002),
    ]
    assert metrics.bytes < 75 * len(rows)


def test_items_with_small_play_share_are_not_marked_hot_as_task_count_grows(spark):
    rows = ROWS + [
        (user, f"hit{i % 30}", 1) for i, (user, _, _) in enumerate(ROWS[::2])
    ]
    conf = {"spark.coplay.hot_item_users": "50", "spark.coplay.pairs_per_task": "1500"}
    with session_conf(spark, conf):
        matrix = cooccurrence.PlayMatrix(materialize_plays(spark, rows))
        expected_counts = by_hand.pair_counts(rows)
    with session_conf(spark, conf), shuffled(spark) as metrics:
        actual = row_multiset(cooccurrence.pair_counts(matrix, min_count=2))
    assert actual == Counter(
        (*pair, count) for pair, count in expected_counts.items() if count > 1
    )
    assert metrics.largest <= len(rows)
