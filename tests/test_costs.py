"""Jobs return complete results while keeping shuffle volume close to the minimum."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from coplay.operators import (
    cooccurrence,
    graph,
    ratios,
    recommend,
    similarity,
    split,
    tuning,
)
from coplay.queries import steps
from coplay.sources.scratch import materialize
from tests import by_hand
from tests.costs import random_rows, shuffled, materialize_plays
from tests.helpers import (
    row_multiset,
    make_df,
    physical_plan,
    make_plays_df,
    collect_ranked_lists,
    session_conf,
    make_users_df,
)

ROWS = random_rows(users=2000, items=1500, length=8)
EXPECTED_PAIR_COUNTS = by_hand.pair_counts(ROWS)
PAIRS_SCHEMA = "driver_item_id string, also_item_id string, co_count long"


@pytest.fixture(scope="module")
def plays(spark):
    return materialize_plays(spark, ROWS)


def test_nb_top_k_shuffles_each_user_id_once(spark, plays):
    with shuffled(spark) as metrics:
        lists = collect_ranked_lists(ratios.nb_top_k(plays, k=2))
    assert lists == by_hand.top_k(by_hand.nb_scores(ROWS), 2)
    assert metrics.bytes < 160 * len(ROWS)


def test_partial_signatures_are_not_shuffled(spark, plays):
    same_audience_plays = make_plays_df(
        spark, {f"fan{i}": ["twin a", "twin b"] for i in range(5)}
    )
    with shuffled(spark) as metrics:
        actual = row_multiset(
            similarity.find_similar_audiences(plays.union(same_audience_plays))
        )
    assert actual["twin a", "twin b", 5, 1.0] == 1
    assert metrics.bytes < 330 * len(ROWS)


def test_cooccurrence_counts_and_decodes_pairs_without_shuffling_them(spark):
    rows = random_rows(users=50, items=1500, length=40)
    with shuffled(spark) as metrics:
        counts = {
            (a, b): count
            for a, b, count in cooccurrence.cooccurrence(
                make_plays_df(spark, rows)
            ).collect()
        }
    assert counts == by_hand.pair_counts(rows)
    assert metrics.rows < len(counts) / 2


def test_materialized_pairs_below_threshold_are_not_shuffled(spark, plays):
    matrix = cooccurrence.PlayMatrix(plays)
    pairs = materialize(cooccurrence.pair_counts(matrix))
    with shuffled(spark) as metrics:
        scores = ratios.score_pair_counts(
            pairs, matrix.items, matrix.shape.users, 0.2
        ).collect()
    assert {row[:2]: row.adjust_p for row in scores} == by_hand.nb_scores(ROWS, 0.2)
    assert metrics.rows < len(EXPECTED_PAIR_COUNTS) / 2


def test_merge_history_lists_shuffles_encoded_ids(spark, plays):
    lists = by_hand.top_k(EXPECTED_PAIR_COUNTS, 10)
    scores = Counter()
    for user, history in by_hand.baskets(ROWS).items():
        for a in history:
            scores.update(
                {
                    (user, b): EXPECTED_PAIR_COUNTS[a, b]
                    for b in lists[a]
                    if b not in history
                }
            )
    entries = make_df(
        spark,
        [(a, b, EXPECTED_PAIR_COUNTS[a, b]) for a in lists for b in lists[a]],
        PAIRS_SCHEMA,
    )
    matrix = cooccurrence.PlayMatrix(plays)
    with session_conf(spark, {"spark.coplay.pairs_per_task": "2500"}), shuffled(
        spark
    ) as metrics:
        merged = collect_ranked_lists(
            recommend.merge_history_lists(matrix, entries), "user_id", "item_id"
        )
    assert merged == by_hand.top_k(scores, 10)
    assert metrics.bytes < 220 * len(ROWS)


def test_played_song_without_list_is_not_recommended(spark):
    matrix = cooccurrence.PlayMatrix(make_plays_df(spark, {"u": ["a", "b"]}))
    entries = make_df(spark, [("a", "b", 2), ("a", "c", 1)], PAIRS_SCHEMA)
    assert collect_ranked_lists(
        recommend.merge_history_lists(matrix, entries), "user_id", "item_id"
    ) == {"u": ["c"]}


def test_factor_sweep_prunes_pairs_before_shuffle(spark):
    rows = random_rows(users=30, items=600, length=120)
    with shuffled(spark) as metrics:
        holdout_split = split.HoldoutSplit(
            make_plays_df(spark, rows), make_users_df(spark, ["nobody"])
        )
        row_counts = {
            row.factor: row.list_rows
            for row in tuning.nb_factor_sweep(holdout_split, [0.01, 0.7], k=2).collect()
        }
    assert row_counts == {
        f: sum(map(len, by_hand.top_k(by_hand.nb_scores(rows, f), 2).values()))
        for f in (0.01, 0.7)
    }
    assert metrics.rows < len(by_hand.pair_counts(rows)) / 2


def test_computed_scores_are_deduplicated_without_extra_shuffle(spark, plays, tmp_path):
    plays.write.parquet(str(tmp_path / "play_triplets.parquet"))
    with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = physical_plan(steps.dedupe_scores(spark, str(tmp_path)))
    assert not [
        line
        for line in plan.splitlines()
        if "Exchange hashpartitioning" in line and "co_count" in line
    ]


def test_saving_table_leaves_no_shuffle_files(spark, warehouse):
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files() -> set[str]:
        return {
            name
            for name in disk_block_manager.getAllBlocks().mkString(" ").split()
            if name.startswith("shuffle")
        }

    files_before = list_shuffle_files()
    warehouse.save("dealt", spark.range(1000).repartition(4, "id"))
    assert list_shuffle_files() <= files_before


def test_page_rank_does_not_iterate_over_nodes_without_incoming_edges(spark):
    num_leaves = 2000
    edges = [
        ("a", "b", 1),
        ("b", "a", 1),
        *((f"leaf{i}", "a", 1) for i in range(num_leaves)),
    ]
    with shuffled(spark) as metrics:
        scores = {
            row.item_id: row.score
            for row in graph.page_rank(
                make_df(spark, edges, PAIRS_SCHEMA), 0.25
            ).collect()
        }
    assert scores["leaf0"] == pytest.approx(0.75 / (num_leaves + 2), rel=1e-9)
    assert scores["b"] == pytest.approx(scores["leaf0"] + 0.25 * scores["a"], rel=1e-9)
    assert metrics.rows < 25 * num_leaves


def test_random_walk_does_not_shuffle_path_endpoints(spark):
    lists = by_hand.top_k(EXPECTED_PAIR_COUNTS, 10)
    edges = [(a, f"{b}'", 1) for a in lists for b in lists[a]]
    edges += [(f"{a}'", f"{a}'{i}", 1) for a in lists for i in range(10)]
    with shuffled(spark) as metrics:
        actual = graph.walk_from_seeds(
            make_df(spark, edges, PAIRS_SCHEMA),
            make_plays_df(spark, ROWS),
            steps=2,
            k=1,
        ).collect()
    expected = {}
    for user, songs in by_hand.baskets(ROWS).items():
        probabilities = (
            Counter(dict.fromkeys(lists[a], 1 / len(songs) / len(lists[a])))
            for a in songs
        )
        expected[user] = max(sum(probabilities, Counter()).values())
    assert {row.user_id: row.score for row in actual} == pytest.approx(expected)
    assert metrics.rows < 40 * len(ROWS)
