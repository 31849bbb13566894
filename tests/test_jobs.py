"""Batch jobs write the expected outputs and can be safely interrupted and rerun."""

from __future__ import annotations

from collections import Counter

import pytest

from coplay.operators.cooccurrence import cooccurrence
from coplay.operators.split import HoldoutSplit
from coplay.plans import holdout
from coplay.queries.steps import COUNT_HITS_SQL
from coplay.sources import schemas
from tests.helpers import (
    row_multiset,
    connect_duckdb,
    make_df,
    write_file,
)

HISTORIES = {"u1": "ABC", "u2": "AB", "u3": "ACD", "u4": "BC", "t1": "ABCD"}


def make_archived_lines_df(spark, *lines):
    return make_df(
        spark,
        [(line_id, "file", line) for line_id, line in enumerate(lines)][::-1],
        schemas.ARCHIVED_LINES,
    )


def test_holdout_accounts_for_malformed_lines_and_preserves_split_on_rerun(
    warehouse, tmp_path
):
    # The malformed lines are synthetic.
    lines = ["u,A,1", "u,A,7,extra", "u,B,many", " ", "\\N,A,2", ",A,3", '"v"', ""]
    input_dir = write_file(tmp_path / "in", "a.csv", lines)
    assert row_multiset(
        holdout.prepare_delivered_holdout(warehouse, input_dir).drop("position", "half")
    ) == Counter(
        [
            ("u", "A", 7, 2, 2),
            ("u", "B", None, 1, 2),
            (None, "A", 3, 2, None),
            ('"v"', None, None, 1, None),
        ]
    )
    write_file(tmp_path / "in", "b.csv", ["w,C,1", "w,D,1"])
    holdout.prepare_delivered_holdout(warehouse, input_dir)
    assert [
        row_multiset(warehouse.table(half), "user_id") for half in ("seeds", "targets")
    ] == [{("u",): 1}] * 2
