"""Tests for the command-line interface."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from coplay.cli import main
from coplay.sources.warehouse import Warehouse
from tests.helpers import row_multiset, make_plays_df, make_users_df, write_file

HISTORIES = {"u1": "ABC", "u2": "AB", "t1": "AB"}


def test_query_writes_to_output_directory(spark, tmp_path):
    make_plays_df(spark, HISTORIES).write.parquet(
        str(tmp_path / "play_triplets.parquet")
    )
    main(
        [
            "query",
            "total_users",
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path / "out"),
        ]
    )
    assert list(row_multiset(spark.read.parquet(str(tmp_path / "out")))) == [(3,)]


def test_study_writes_all_tables_and_prints_comparison(spark, tmp_path, capsys):
    make_plays_df(spark, HISTORIES).write.parquet(str(tmp_path / "plays"))
    make_users_df(spark, ["t1"]).write.parquet(str(tmp_path / "panel"))
    write_file(tmp_path / "delivery", "plays.tsv", ["u2\tD\t1", "broken"])
    path_args = [
        f"--{name}={tmp_path / name}"
        for name in ("warehouse", "plays", "panel", "delivery")
    ]
    main(["study", "--database", "trial", *path_args])

    assert "seed_coverage" in capsys.readouterr().out
    expected_counts = {
        "delivery_errors": 1,
        "training": 6,
        "seeds": 1,
        "targets": 1,
        "trained_cf_lists": 10,
        "comparison": 3,
    }
    assert {
        name: spark.table(f"trial.{name}").count() for name in expected_counts
    } == expected_counts
    for model in ("cf", "nb", "ar"):
        assert (
            spark.read.text(
                str(tmp_path / "warehouse" / "exports" / f"{model}_labels")
            ).count()
            == 3
        )


def test_study_runs_from_raw_files(spark, tmp_path, capsys):
    lines = [f"u{user}\t{song}\t1" for user in range(10) for song in "AB"]
    input_dir = write_file(tmp_path / "raw", "plays.tsv", [*lines, "\tA\t1", "broken"])
    main(
        [
            "study-files",
            f"--warehouse={tmp_path / 'w'}",
            f"--files={input_dir}",
            "--fraction=1",
            "--max-users=3",
        ]
    )

    assert "seed_coverage" in capsys.readouterr().out
    warehouse = Warehouse(spark, str(tmp_path / "w"))
    expected_counts = {
        "plays": 21,
        "plays_errors": 1,
        "panel": 3,
        "holdout": 6,
        "training": 15,
        "seeds": 3,
        "targets": 3,
    }
    assert {
        name: warehouse.table(name).count() for name in expected_counts
    } == expected_counts
    perfect_metrics = (1, 3, 6, 15, 2, 3, 3, 3, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0)
    assert set(row_multiset(warehouse.table("comparison"))) == {
        (model, *perfect_metrics) for model in ("cf", "nb", "ar")
    }


def test_invalid_inputs_fail_before_any_table_is_written(spark, tmp_path):
    make_plays_df(spark, HISTORIES).write.parquet(str(tmp_path / "plays"))
    spark.range(1).write.parquet(str(tmp_path / "no_panel"))
    rules_dir = write_file(tmp_path / "rules", "rules.csv", ["A,B,0.1,0.5,1"])
    common_args = [
        "--warehouse",
        str(tmp_path / "w"),
        "--plays",
        str(tmp_path / "plays"),
    ]
    with pytest.raises(FileNotFoundError):
        main(["build", *common_args, "--rules", f"{rules_dir}_mistyped"])
    with pytest.raises(ValueError, match="k must be"):
        main(["build", *common_args, "--rules", rules_dir, "-k", "0"])
    with pytest.raises(AnalysisException, match="user_id"):
        main(["study", *common_args, "--panel", str(tmp_path / "no_panel")])
    assert not any((tmp_path / "w" / "tables").iterdir())
