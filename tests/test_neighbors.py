"""Sessionization, catalogue lookups, per-user recommendations and item graph algorithms."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest

from coplay.operators import catalog, graph
from coplay.operators.cooccurrence import PlayMatrix
from coplay.operators.recommend import merge_history_lists, most_popular_unseen
from coplay.operators.similarity import assign_sessions
from coplay.queries.neighbors import song_centrality
from coplay.sources import schemas
from tests import by_hand
from tests.helpers import (
    assert_same_rows,
    row_multiset,
    connect_duckdb,
    make_df,
    make_plays_df,
    collect_ranked_lists,
    skewed_rows,
)

LISTS_SCHEMA = "driver_item_id string, also_item_id string, co_count long"
SEEDS_SCHEMA = "user_id string, item_id string, position int"


def reference_page_rank(edges) -> dict:
    """Compute the PageRank stationary distribution by solving the linear system directly."""
    index = {
        item: i
        for i, item in enumerate(sorted({item for edge in edges for item in edge[:2]}))
    }
    weights = np.zeros((len(index), len(index)))
    for src, dst, count, *_ in edges:
        weights[index[src], index[dst]] = count
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    teleport_vector = np.full(len(index), 0.15 / len(index))
    return dict(
        zip(
            index,
            np.linalg.solve(
                np.eye(len(index)) - 0.85 * transition_matrix.T, teleport_vector
            ),
        )
    )


def test_inactivity_equal_to_session_gap_does_not_split_session(spark, any_limits):
    start = datetime(1969, 12, 31, 23, 10)
    gap = timedelta(minutes=30)
    epsilon = timedelta(microseconds=1)
    event_times = {
        "A": start,
        "B": start + gap,
        "C": start + 2 * gap,
        "D": start + 3 * gap + epsilon,
        "E": start + 4 * gap,
    }
    rows = [
        (n, "u", item, event_time, start)
        for n, (item, event_time) in enumerate(event_times.items())
    ] * 12
    rows += [
        (10, "v", "F", start, start),
        (11, "u", "G", None, start),
        (12, "u", None, start + 3 * gap, start),
    ]
    sessions = {}
    for session_id, item in row_multiset(
        assign_sessions(make_df(spark, rows, schemas.LISTENS)), "session_id", "item_id"
    ):
        sessions[session_id] = "".join(sorted(sessions.get(session_id, "") + item))
    assert sorted(sessions.values()) == ["ABC", "DE", "F"]


def test_song_with_duplicate_catalog_rows_takes_title_and_artist_from_same_row(spark):
    songs = [
        ("A", None, "a", None),
        ("A", "t", None, None),
        ("A", "t", "z", None),
        ("A", "u", "b", None),
    ]
    enriched = catalog.attach_titles(
        make_df(spark, [("A", "B", 1)], LISTS_SCHEMA),
        make_df(spark, songs, schemas.CATALOG),
    )
    assert row_multiset(enriched) == {("A", "B", 1, "t", "z", None, None): 1}


def test_cold_start_falls_back_to_most_popular_songs_by_same_artist(spark):
    artists = [
        ("cold", " Band "),
        ("cold", "  "),
        ("A", "BAND"),
        ("B", "band"),
        ("anonymous", "band"),
        ("lone", "x"),
    ]
    songs = make_df(
        spark, [(item, None, artist, None) for item, artist in artists], schemas.CATALOG
    )
    plays = make_plays_df(
        spark,
        [
            ("u", "A", 1),
            ("u", "A", 1),
            ("u", "B", None),
            ("v", "B", 1),
            (None, "anonymous", 1),
        ],
    )
    assert collect_ranked_lists(catalog.cold_start_lists(plays, songs)) == {
        "cold": ["B", "A"],
        "anonymous": ["B", "A"],
    }


def test_merge_history_lists_excludes_played_items(spark, any_limits):
    rows = skewed_rows(seed=9)
    counts = by_hand.pair_counts(rows)
    entries = [
        (a, b, counts[a, b])
        for a, items in by_hand.top_k(counts, 3).items()
        for b in items
    ]
    scores = Counter()
    for user, history in by_hand.baskets(rows).items():
        for a, b, count in entries:
            if a in history and b not in history:
                scores[user, b] += count
    merged = merge_history_lists(
        PlayMatrix(make_plays_df(spark, rows)),
        make_df(spark, entries, LISTS_SCHEMA),
        k=3,
    )
    assert collect_ranked_lists(merged, "user_id", "item_id") == by_hand.top_k(
        scores, 3
    )


def test_most_popular_unseen_handles_users_who_played_most_items(spark, any_limits):
    songs = [f"s{i:02d}" for i in range(40)]
    item_user_counts = make_df(
        spark,
        [(song, 50 - n // 2) for n, song in enumerate(songs)],
        "item_id string, item_users long",
    )
    histories = {"light": ["s01"], "heavy": songs[:30], "sated": songs[1:]}
    seeds = make_df(
        spark,
        [
            (user, s, n)
            for user, history in histories.items()
            for n, s in enumerate(history, 1)
        ],
        SEEDS_SCHEMA,
    )
    assert collect_ranked_lists(
        most_popular_unseen(item_user_counts, seeds, k=3), "user_id", "item_id"
    ) == {
        "light": ["s00", "s02", "s03"],
        "heavy": ["s30", "s31", "s32"],
        "sated": ["s00"],
    }


def test_connected_components_of_long_chain_star_and_pair(spark):
    chain = [f"c{i:03d}" for i in range(300)]
    leaves = [f"l{i:03d}" for i in range(200)]
    edges = [*pairwise(chain), *(("star", leaf) for leaf in leaves), ("x", "y")]
    edges_df = make_df(spark, [*edges, ("y", "x")], "item_id string, linked_id string")
    expected = [
        (item, min(component), len(component))
        for component in (chain, [*leaves, "star"], "xy")
        for item in component
    ]
    assert row_multiset(graph.connected_components(edges_df)) == Counter(expected)


def test_page_rank_with_cycle_and_dangling_node(spark):
    edges = [
        ("A", "B", 1),
        ("B", "A", 3),
        ("B", "C", 1),
        ("D", "A", 2),
        ("D", "E", 5),
        ("C", "A", 1),
    ]
    actual = graph.page_rank(make_df(spark, edges, LISTS_SCHEMA)).collect()
    assert {row.item_id: row.score for row in actual} == pytest.approx(
        reference_page_rank(edges), rel=1e-9
    )
    assert {row.item_id: row.in_lists for row in actual} == {
        "A": 3,
        "B": 1,
        "C": 1,
        "D": 0,
        "E": 1,
    }


def test_random_walks_pass_through_seeds_and_stop_at_dangling_nodes(spark, any_limits):
    lists = make_df(spark, [("A", "B", 1), ("A", "C", 3), ("B", "A", 1)], LISTS_SCHEMA)
    seeds = make_df(spark, [("u", "A", 1), ("u", "unknown", 2)], SEEDS_SCHEMA)
    expected = [
        ("u", "C", (3 / 4 + 3 / 16) / 2, 1),
        ("u", "B", (1 / 4 + 1 / 16) / 2, 2),
    ]
    assert_same_rows(graph.walk_from_seeds(lists, seeds).collect(), expected)
