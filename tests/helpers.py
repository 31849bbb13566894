"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coplay.sources import schemas
from coplay.sources.warehouse import Warehouse

TINY_LIMITS = {
    "spark.coplay.history_block": "16",
    "spark.coplay.hot_item_users": "10",
    "spark.coplay.rows_per_key": "10",
    "spark.coplay.broadcast_bytes": "-1",
}


@contextmanager
def session_conf(spark, values):
    """Temporarily override Spark SQL settings, restoring them on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def make_df(spark, rows, schema) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to keep Python workers out of the plan."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def play_rows(histories) -> list[tuple]:
    """Return one play row per user and item in a mapping such as ``{"u1": "ABC"}``."""
    return [(user, item, 1) for user, items in histories.items() for item in items]


def make_plays_df(spark, rows) -> DataFrame:
    """Create a plays DataFrame from (user, item, count) tuples or a mapping of user histories."""
    return make_df(
        spark, play_rows(rows) if isinstance(rows, dict) else rows, schemas.PLAYS
    )


def make_users_df(spark, user_ids) -> DataFrame:
    return make_df(spark, [(user,) for user in user_ids], schemas.USERS)


def row_multiset(df: DataFrame, *columns) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def collect_ranked_lists(
    ranked_df: DataFrame, group_col="driver_item_id", item_col="also_item_id"
) -> dict:
    """Return each group's items in rank order, asserting that ranks are consecutive from 1."""
    items_by_group = defaultdict(list)
    for row in sorted(ranked_df.collect(), key=lambda row: row["rank"]):
        items_by_group[row[group_col]].append(row[item_col])
        assert row["rank"] == len(items_by_group[row[group_col]])
    return dict(items_by_group)


def skewed_rows(seed: int) -> list[tuple]:
    """Generate plays with a hot item, two very large overlapping histories, many duplicates and nulls."""
    rng = random.Random(seed)
    songs = [f"s{i:03d}" for i in range(120)]
    rows = []
    for user in range(90):
        history = rng.sample(songs[:70], rng.randint(1, 4)) + ["hit"] * (
            rng.random() < 0.8
        )
        rows += [
            (f"u{user}", song, rng.choice([1, 1, 2, 7, 0, -1, None]))
            for song in history
        ]
    rows += [("giant", song, rng.choice([1, 1, 1, 3, None])) for song in songs]
    rows += [("second", song, 2) for song in rng.sample(songs, 50)]
    rows += rng.choices(rows, k=60) + [("giant", "hit", 1)] * 100
    return rows + [
        (None, "hit", 1),
        (None, "orphan", 1),
        ("u1", None, 1),
        ("idle", None, None),
    ]


def clustered_rows(n_groups: int, users_per_group: int, seed: int = 0) -> list[tuple]:
    """Generate plays where user ``u<g>_<n>`` mostly plays songs ``s<g>_<n>`` and a shared hot item.

    Includes a few duplicates and rows with nulls.
    """
    rng = random.Random(seed)
    rows = []
    for group in range(n_groups):
        for user_index in range(users_per_group):
            songs = [f"s{group}_{song}" for song in rng.sample(range(15), 6)] + ["hit"]
            if rng.random() < 0.2:
                songs.append(f"s{rng.randrange(n_groups)}_{rng.randrange(15)}")
            rows += [(f"u{group}_{user_index}", song, 1) for song in songs]
    return (
        rows
        + rows[:3] * 5
        + [
            (None, "s0_0", 1),
            ("u0_0", None, 1),
            ("u0_1", "hit", None),
            ("idle", None, None),
        ]
    )


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in a directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def assert_same_rows(actual, expected) -> None:
    """Assert that two collections of tuples match in any order, with a relative tolerance of 1e-9 for floats."""

    def sort_key(row):
        floats = [value for value in row if isinstance(value, float)]
        return (
            repr([None if isinstance(value, float) else value for value in row]),
            floats,
        )

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        for x, y in zip(actual_row, expected_row, strict=True):
            is_close = (
                isinstance(x, float)
                and y is not None
                and math.isclose(x, y, rel_tol=1e-9)
            )
            assert (
                x == y or is_close
            ), f"{tuple(actual_row)} instead of {tuple(expected_row)}"


def assert_matches_sql(
    result_df: DataFrame, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the DuckDB query result."""
    actual = connection.from_arrow(result_df.toArrow())
    expected = connection.sql(sql)
    assert (actual.columns, actual.types) == (
        expected.columns,
        expected.types,
    ), f"{actual.types} {expected.types}"
    assert_same_rows(actual.fetchall(), expected.fetchall())


def physical_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    """Drop the warehouse's catalog entries and reopen it, simulating a session with no persistent catalog."""
    for table in warehouse.spark.catalog.listTables(warehouse.database):
        if not table.isTemporary:
            object_type = "VIEW" if table.tableType == "VIEW" else "TABLE"
            warehouse.spark.sql(f"DROP {object_type} {warehouse.sql_name(table.name)}")
    return Warehouse(warehouse.spark, warehouse.root)


def write_file(directory: Path, name: str, lines) -> str:
    """Write lines to a text file in a directory and return the directory path."""
    directory.mkdir(exist_ok=True)
    (directory / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(directory)


@contextmanager
def crash_before(owner: type, method: str, when):
    """Inject a failure before the first call whose positional arguments satisfy ``when``; expect the block to raise."""
    original = getattr(owner, method)

    def failing_method(*args, **kwargs):
        if when(*args):
            raise RuntimeError("simulated crash")
        return original(*args, **kwargs)

    with patch.object(owner, method, failing_method), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield


@contextmanager
def crash_after(owner: type, method: str):
    """Inject a failure right after the first call to a method; expect the block to raise."""
    original = getattr(owner, method)

    def failing_method(*args, **kwargs):
        original(*args, **kwargs)
        raise RuntimeError("simulated crash")

    with patch.object(owner, method, failing_method), pytest.raises(
        Exception, match="simulated crash"
    ):
        yield
