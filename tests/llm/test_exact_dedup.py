"""Tests for fuse filters, snapshots and exact deduplication."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length, lit, replace

from coplay.llm import queries
from coplay.llm.exact_dedup import (
    Snapshot,
    drop_exact_duplicates,
    find_exact_duplicates,
    match_batch,
    sha256,
)
from coplay.llm.fuse_filter import FuseFilter
from tests.helpers import assert_matches_sql, row_multiset, connect_duckdb
from tests.llm.corpora import make_docs_df

LONG_TEXT = "many words " * 100_000
EDGE_CASE_ROWS = [
    (1, "a b"),
    (2, " a b"),
    (3, None),
    (4, "A b"),
    (5, LONG_TEXT),
    (6, "a\t\r\n b"),
    (7, ""),
    (8, LONG_TEXT + "x"),
]
EDGE_CASE_ROWS += [
    (9, "a\N{NO-BREAK SPACE}b"),
    (10, "twice"),
    (10, "twice"),
    (10, "other"),
    (11, LONG_TEXT),
]
EDGE_CASE_ROWS += [(None, "a  b"), (None, "z")]


@pytest.mark.parametrize("n_keys", [0, 1, 2, 3, 17, 1000, 300_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(n_keys):
    keys = np.arange(n_keys) - 5
    fuse_filter = FuseFilter.build(np.concatenate([keys, keys[:3]]))
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(np.arange(10**6, 10**6 + 100_000)).mean() < 0.005
    assert n_keys < 100_000 or 8 * len(fuse_filter.table) / n_keys < 9.5


def test_query_matches_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.01"
    result_df = queries.group_exact_duplicates(spark, str(data_dir))
    assert_matches_sql(
        result_df, connect_duckdb(data_dir), queries.GROUP_EXACT_DUPLICATES_SQL
    )


def test_byte_comparison_resolves_hash_collisions(spark, tiny_limits):
    groups_df = find_exact_duplicates(
        make_docs_df(spark, EDGE_CASE_ROWS),
        3,
        lambda text: (length(text) % 2).cast("string").cast("binary"),
    )
    unique_rows = [(doc_id, doc_id, 1, True) for doc_id in (2, 4, 8, 9, 10, None)]
    canonical_rows = [
        (1, 1, 3, True),
        (3, 3, 2, True),
        (5, 5, 2, True),
        (10, 10, 2, True),
    ]
    duplicate_rows = [
        (6, 1, 3, False),
        (None, 1, 3, False),
        (7, 3, 2, False),
        (11, 5, 2, False),
        (10, 10, 2, False),
    ]
    assert row_multiset(
        groups_df, "doc_id", "keep_id", "group_size", "kept"
    ) == Counter(unique_rows + canonical_rows + duplicate_rows)


def test_keeps_one_unmodified_row_per_normalized_text(spark):
    docs_df = make_docs_df(spark, EDGE_CASE_ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert row_multiset(deduped_df, "doc_id", "text") == Counter(
        set(EDGE_CASE_ROWS)
        - {(6, "a\t\r\n b"), (7, ""), (11, LONG_TEXT), (None, "a  b")}
    )


def test_saved_snapshot_prefilters_new_batch_and_keeps_existing_docs_canonical(
    spark, tmp_path
):
    existing_df = make_docs_df(spark, [(100 + n, f"text {n}") for n in range(500)])
    Snapshot.seal(existing_df, match_batch(existing_df)).save(
        str(tmp_path / "snapshot")
    )
    snapshot = Snapshot.load(existing_df, str(tmp_path / "snapshot"))

    new_df = make_docs_df(
        spark,
        [(n - 498, f"text  {n}") for n in range(498, 3000)] + [(9000, "text 500")],
    )
    candidates_df = snapshot.screen(
        new_df.select(sha256(replace("text", lit("  "), lit(" "))).alias("digest"))
    )
    assert 2 <= candidates_df.count() < 30
    matched_df = match_batch(new_df, [snapshot]).filter("key != original")
    expected = [(0, 598, True), (1, 599, True), (9000, 2, False)]
    assert row_multiset(
        matched_df, "key.doc_id", "original.doc_id", "known"
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_docs_df(spark, [])).isEmpty()
