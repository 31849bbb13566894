"""Every built-in query that can be expressed in SQL matches its reference SQL."""

from __future__ import annotations

import inspect

import pytest

from coplay.cli import discover_queries
from coplay.sources.scratch import scratch_scope
from tests.helpers import assert_matches_sql, connect_duckdb

QUERIES = discover_queries()

# These are tested by their error bounds, by held-out accuracy or against a direct solution.
WITHOUT_SQL = {
    "approx_cf_model",
    "approx_frequent_pairs",
    "approx_item_audience",
    "approx_similar_songs",
    "approx_size_quantiles",
    "metric_confidence_intervals",
    "song_centrality",
}


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - WITHOUT_SQL))
def test_query_matches_reference_sql(spark, data_root, name):
    data_dir = data_root / "sf0.001"
    query = QUERIES[name]
    sql = getattr(inspect.getmodule(query), f"{name.upper()}_SQL")
    with scratch_scope():
        assert_matches_sql(query(spark, str(data_dir)), connect_duckdb(data_dir), sql)
