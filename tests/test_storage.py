"""Tests for warehouse tables and scratch storage."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import StructType
from coplay.sources.scratch import materialize, scratch_scope, get_scratch_root
from coplay.sources.warehouse import (
    BatchTable,
    PartitionedTable,
    SaveMode,
    TableExistsError,
    Warehouse,
    define_view,
)
from tests.helpers import row_multiset, make_df, reopen_warehouse


def make_failing_df(spark):
    """Return a DataFrame that raises an error when its last partition is evaluated."""
    value = when(col("id") < 35, col("id")).otherwise(raise_error("lost"))
    return spark.range(40, numPartitions=4).select(value.alias("id"))


def test_save_modes(spark, warehouse):
    assert warehouse.save("t", spark.range(1), SaveMode.FAIL).count() == 1
    assert warehouse.save("t", spark.range(2), SaveMode.REBUILD).count() == 2
    assert warehouse.save("t", spark.range(3), SaveMode.KEEP).count() == 2
    with pytest.raises(TableExistsError):
        warehouse.save("t", spark.range(4), SaveMode.FAIL)
    assert spark.table(warehouse.sql_name("t")).count() == 2


def test_reader_keeps_snapshot_when_table_is_rebuilt_from_itself(spark, warehouse):
    old_df = warehouse.save("t", spark.range(2))
    new_df = warehouse.save("t", old_df.select((col("id") + 10).alias("other")))
    assert (set(row_multiset(old_df)), set(row_multiset(new_df, "other"))) == (
        {(0,), (1,)},
        {(10,), (11,)},
    )
    assert len(warehouse.superseded("t")) == 1


def test_failed_write_is_not_committed_and_preserves_existing_table(spark, warehouse):
    warehouse.save("old", spark.range(2))
    for name in ("old", "new"):
        with pytest.raises(Exception, match="lost"):
            warehouse.save(name, make_failing_df(spark))
    assert spark.table(warehouse.sql_name("old")).count() == 2
    assert not warehouse.exists("new")
    assert warehouse.save("new", spark.range(3), SaveMode.KEEP).count() == 3


def test_labelled_save_is_idempotent(spark, warehouse):
    for label, row_count in (("monday", 1), ("tuesday", 2), ("monday", 3)):
        warehouse.save("t", spark.range(row_count), label=label)
    assert (warehouse.table("t").count(), warehouse.table("t", "monday").count()) == (
        2,
        1,
    )


def test_all_table_types_are_readable_after_reopening_warehouse(spark, warehouse):
    schema = StructType.fromDDL("id long, day int")
    warehouse.save("whole", spark.range(2))
    for batch_id, row_count in ((0, 1), (1, 2), (1, 5)):
        BatchTable(warehouse, "log", spark.range(0).schema).append(
            batch_id, spark.range(row_count)
        )
    for rows in ([(1, 1), (2, 2)], [(3, 2)], []):
        PartitionedTable(warehouse, "days", schema, ["day"]).replace_partitions(
            make_df(spark, rows, schema)
        )

    reopened = reopen_warehouse(warehouse)
    assert reopened.table("whole").count() == 2
    assert BatchTable(reopened, "log", spark.range(0).schema).read().count() == 3
    assert set(
        row_multiset(PartitionedTable(reopened, "days", schema, ["day"]).read())
    ) == {(1, 1), (3, 2)}


def test_failed_batch_is_not_visible_and_can_be_retried(spark, warehouse):
    batch_table = BatchTable(warehouse, "log", spark.range(0).schema.toNullable())
    with pytest.raises(Exception, match="lost"):
        batch_table.append(0, make_failing_df(spark))
    assert batch_table.read().isEmpty()
    batch_table.append(0, spark.range(3))
    assert batch_table.read().count() == 3


def test_insert_resolves_columns_by_name_and_enforces_varchar_length(spark, warehouse):
    warehouse.create("t", StructType.fromDDL("name varchar(3), n long"))
    for _ in range(2):
        table_df = warehouse.insert(
            "t", make_df(spark, [(1, "abc")], "n int, name string")
        )
    assert row_multiset(table_df) == {("abc", 1): 2}
    too_long_df = make_df(spark, [("abcd", 1)], "name string, n long")
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        warehouse.insert("t", too_long_df)
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        reopen_warehouse(warehouse).insert("t", too_long_df)


def test_stale_reader_does_not_roll_back_catalog(spark, warehouse):
    for row_count in (1, 2):
        warehouse.save("t", spark.range(row_count))
    with patch.object(Warehouse, "versions", return_value=warehouse.superseded("t")):
        assert warehouse.table("t").count() == 1
    assert spark.table(warehouse.sql_name("t")).count() == 2


def test_adding_column_does_not_drop_catalog_entry(spark, warehouse):
    warehouse.save("t", spark.range(1))
    with patch.object(spark, "sql", wraps=spark.sql) as sql_spy:
        assert row_multiset(
            warehouse.save("t", spark.range(1).withColumn("action", lit("kept")))
        ) == {(0, "kept"): 1}
    assert not any("DROP" in call.args[0] for call in sql_spy.call_args_list)


def test_remove_superseded_deletes_only_unlabelled_versions_from_same_instance(
    spark, warehouse
):
    warehouse.save("t", spark.range(1))
    reopened = reopen_warehouse(warehouse)
    for row_count, label in ((2, ""), (3, "monday"), (4, ""), (5, "")):
        reopened.save("t", spark.range(row_count), label=label)
    versions = reopened.versions("t")
    assert (
        reopened.remove_superseded("t", keep=1),
        reopened.remove_superseded("t"),
    ) == ([versions[1]], [versions[3]])
    assert (reopened.versions("t"), reopened.table("t").count()) == (versions[::2], 5)


def test_define_view_replaces_existing_view(spark):
    define_view(spark.range(1), "latest")
    assert define_view(spark.range(2), "latest").count() == 2


def test_rejects_path_traversal_sql_injection_and_unknown_tables(
    spark, warehouse, tmp_path
):
    with pytest.raises(ValueError):
        warehouse.save("../outside", spark.range(1))
    with pytest.raises(ValueError):
        Warehouse(spark, str(tmp_path), database="a; b")
    with pytest.raises(LookupError):
        warehouse.table("missing")


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    outer = get_first_input_file(materialize(spark.range(1)))
    with scratch_scope() as keep:
        inner = get_first_input_file(materialize(spark.range(1)))
        retained = get_first_input_file(keep(spark.range(1)))
        assert inner.exists()
    assert outer.exists() and retained.exists() and not inner.exists()
    assert outer.is_relative_to(urlparse(get_scratch_root(spark)).path)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        get_scratch_root(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_cluster_session({}))
