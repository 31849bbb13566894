"""Tests for computing connected components with union-find."""

from __future__ import annotations

import random
from itertools import pairwise

from coplay.llm.groups import union_find
from tests.helpers import make_df
from tests.llm.corpora import reference_components


def test_union_find_merges_chains_stars_and_incremental_edges(spark, any_limits):
    rng = random.Random(1)
    nodes = rng.sample(range(-500, 500), 120)
    initial_edges = [
        *pairwise(nodes[:20]),
        *pairwise(sorted(nodes[20:30])),
        *((999, node) for node in nodes[30:90]),
        (7, 7),
    ]
    new_edges = [
        (nodes[0], nodes[25]),
        (nodes[100], nodes[101]),
        (nodes[101], nodes[100]),
    ]

    forest_df = union_find(
        make_df(spark, new_edges, "a long, b long"),
        union_find(make_df(spark, initial_edges * 2, "a long, b long")),
    )
    expected = reference_components([*nodes, 999, 7], initial_edges + new_edges)
    assert sorted(forest_df.collect()) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )
