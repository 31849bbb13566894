"""Tests for reading, validating and exporting delimited text. All malformed lines are synthetic."""

from __future__ import annotations

from collections import Counter

import pytest

from coplay.sources import schemas, text
from tests.helpers import (
    assert_same_rows,
    row_multiset,
    make_df,
    session_conf,
    write_file,
)

# Each case is (raw line, expected permissive read result, expected validated row or rejection reason).
PLAY_LINES = [
    ("u1\tA\t3", ("u1", "A", 3), ("u1", "A", 3)),
    ('"u2"\t"B"\t"1"', ('"u2"', '"B"', None), ("u2", "B", 1)),
    ("u3\tC\tmany", ("u3", "C", None), "malformed"),
    ("u4\tD", ("u4", "D", None), "malformed"),
    ("u5\tE\t2\textra", ("u5", "E", 2), "malformed"),
    ("u5\tE\t2\t", ("u5", "E", 2), "malformed"),
    ("u6\tF\t\\N", ("u6", "F", None), "malformed"),
    ("u6\t\\N\t+007", ("u6", None, 7), ("u6", "\\N", 7)),
    (f"u7\t{'x' * 21}\t1", ("u7", "x" * 21, 1), "too_long"),
    (f"{'u' * 51}\tA\tx", ("u" * 51, "A", None), "malformed"),
    (
        f"u8\t{'😀' * 20}\t-2147483648",
        ("u8", "😀" * 20, -(2**31)),
        ("u8", "😀" * 20, -(2**31)),
    ),
    ("u9\tA\t2147483648", ("u9", "A", None), "malformed"),
    ("u9\tA\t٣", ("u9", "A", None), "malformed"),
    ("u9\tA\t 3", ("u9", "A", None), "malformed"),
    ("u9\tA\t3.0", ("u9", "A", None), "malformed"),
    ("u9\tA\t3\u2028", ("u9", "A", None), "malformed"),
    ('"a\tb"\t"say ""hi"""\t', ('"a', 'b"', None), ("a\tb", 'say "hi"', None)),
    (' a"b\t""\t1', (' a"b', '""', 1), (' a"b', None, 1)),
    ('""""\t"\\"\t""', ('""""', '"\\"', None), ('"', "\\", None)),
    ('u\t"open\t1', ("u", '"open', 1), "malformed"),
    ('u\t"a"b\t1', ("u", '"a"b', 1), "malformed"),
    ('u\t"a""\t1', ("u", '"a""', 1), "malformed"),
    ("#u\tA\t1", ("#u", "A", 1), ("#u", "A", 1)),
    ("\t\t", None, (None, None, None)),
    ("  ", None, "malformed"),
    ("", None, "malformed"),
]


@pytest.fixture
def play_folder(tmp_path):
    return write_file(
        tmp_path / "plays", "plays.tsv", [line for line, _, _ in PLAY_LINES]
    )


def test_permissive_read_keeps_malformed_lines_with_nulls(spark, play_folder):
    assert row_multiset(text.read_interactions_tsv(spark, play_folder)) == Counter(
        row for _, row, _ in PLAY_LINES if row
    )


def test_invalid_rule_metric_does_not_affect_other_fields(spark, tmp_path):
    input_dir = write_file(
        tmp_path,
        "rules.csv",
        ['"a", b,5E-1,.25,2.,old', "a,\\N,?,NaN,1f", ",b,-1,0x1p3, 1", " "],
    )
    expected = [
        ('"a"', " b", 0.5, 0.25, 2.0),
        ("a", None, None, None, None),
        (None, "b", -1.0, None, None),
    ]
    assert_same_rows(text.read_rules_csv(spark, input_dir).collect(), expected)


def test_external_table_reads_files_in_place(spark, warehouse, play_folder, tmp_path):
    table_name = warehouse.sql_name("files")
    rows = row_multiset(
        text.register_external_table(
            spark, table_name, play_folder, schemas.PLAYS, "\t"
        )
    )
    assert rows == row_multiset(text.read_interactions_tsv(spark, play_folder))

    write_file(tmp_path / "plays", "later.tsv", ["new\tZ\t1"])
    reregistered_df = text.register_external_table(
        spark, table_name, str(tmp_path / "elsewhere"), schemas.RULES, ","
    )
    assert row_multiset(reregistered_df) == rows + Counter([("new", "Z", 1)])

    text.drop_external_table(spark, table_name)
    assert not spark.catalog.tableExists(table_name)
    assert (tmp_path / "plays" / "plays.tsv").exists()


def test_file_names_with_special_characters_round_trip(spark, tmp_path):
    plain = ["a b+c.tsv", "100%.tsv", "x=1.tsv"]
    for name in plain:
        write_file(tmp_path, name, [name])
    partitioned = ["_hidden.gz", "a b+c%20:[1].tsv", "007"]
    archived_df = make_df(
        spark,
        [(name, name) for name in partitioned],
        "file_name string, raw_line string",
    )
    text.write_delivery(archived_df, str(tmp_path))
    assert set(row_multiset(text.read_lines(spark.read, str(tmp_path)))) == {
        (name, name) for name in plain + partitioned
    }
    assert set(row_multiset(text.list_delivery_files(spark, str(tmp_path)))) == {
        (name,) for name in plain + partitioned
    }


def test_external_holdout_keeps_malformed_lines_and_is_read_in_parallel(
    spark, tmp_path
):
    input_dir = write_file(
        tmp_path, "a.csv", ["u,A,1", "u,B,many", "u", '"u,C,2', "u,D,3,extra"] * 1000
    )
    expected = [
        ("u", "A", 1),
        ("u", "B", None),
        ("u", None, None),
        ('"u', "C", 2),
        ("u", "D", 3),
    ]
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        holdout_df = text.read_holdout_csv(spark, input_dir)
        assert row_multiset(holdout_df) == Counter(expected * 1000)
        assert holdout_df.selectExpr("spark_partition_id()").distinct().count() > 3
