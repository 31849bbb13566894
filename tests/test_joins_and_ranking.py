"""Skew-aware joins and row numbering match their standard Spark equivalents."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, count, desc, row_number, spark_partition_id, when

from coplay.operators.joins import fits_broadcast, find_hot_keys, join_lookup
from coplay.operators.ranking import number_rows, top_k_per_group
from coplay.sources.scratch import materialize
from tests.helpers import (
    row_multiset,
    make_df,
    physical_plan,
    collect_ranked_lists,
    session_conf,
)

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def facts(spark):
    """Return a skewed fact table: a third of the rows share one key and a third have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id"))
    return spark.range(300, numPartitions=8).select(key.alias("key"))


@pytest.fixture
def lookup(spark):
    return materialize(
        make_df(
            spark,
            [(0, "a"), (0, "b"), (1, "c"), (2, "d"), (None, "e")],
            "key long, value string",
        )
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_standard_join(tiny_limits, facts, lookup, how):
    assert row_multiset(join_lookup(facts, lookup, "key", how)) == row_multiset(
        facts.join(lookup, "key", how)
    )


def test_join_spreads_hot_keys_across_partitions(spark, tiny_limits, facts, lookup):
    with session_conf(spark, SHUFFLE_JOIN_CONF):
        key_partitions = row_multiset(
            join_lookup(facts, lookup, "key", "left"), "key", spark_partition_id()
        )
    for hot_key in (0, None):
        assert sum(key == hot_key for key, _ in key_partitions) >= 3


def test_lookup_is_salted_unless_broadcast_is_guaranteed(spark, facts, lookup):
    assert fits_broadcast(lookup) and not fits_broadcast(spark.range(10**12))
    with session_conf(spark, {**SHUFFLE_JOIN_CONF, "spark.coplay.rows_per_key": "10"}):
        assert "_salt" in physical_plan(join_lookup(facts, lookup, "key"))


def test_hot_keys_are_detected_from_sample(spark):
    df = spark.range(3_000_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    )
    with session_conf(spark, {"spark.coplay.rows_per_key": "50000"}):
        assert dict(find_hot_keys(df, "key").collect()) == {
            -1: pytest.approx(20, abs=2)
        }


def test_small_lookup_is_broadcast_without_salting(facts, lookup):
    plan = physical_plan(join_lookup(facts, lookup, "key"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_rejects_join_types_incompatible_with_salting(facts, lookup):
    with pytest.raises(ValueError):
        join_lookup(facts, lookup, "key", "full")


def test_number_rows_matches_window_functions_on_skewed_groups(spark, tiny_limits):
    group = when(col("id") < 200, "huge").when(
        col("id") < 280, (col("id") % 7).cast("string")
    )
    df = spark.range(300).withColumn("group", group)
    order_by = [desc(col("id") % 10), "id"]
    window = Window.partitionBy("group")
    expected = df.select(
        "*", row_number().over(window.orderBy(*order_by)), count("*").over(window)
    )
    with session_conf(spark, SHUFFLE_JOIN_CONF):
        numbered = number_rows(df, "group", order_by)
        assert row_multiset(numbered) == row_multiset(expected)
        assert "row_number" not in physical_plan(numbered)


def test_top_k_sorts_nulls_last_and_limits_before_shuffle(spark):
    scored_rows = [("g", None, "a"), ("g", 1, None), ("g", 1, "c"), ("g", 2, "d")]
    df = make_df(spark, scored_rows, "g string, score int, id string")
    top_k = top_k_per_group(df, "g", "score", "id", k=3)
    assert collect_ranked_lists(top_k, "g", "id") == {"g": ["d", "c", None]}
    assert "Partial" in physical_plan(top_k)
