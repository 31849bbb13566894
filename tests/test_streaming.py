"""Tests that streaming jobs match batch results regardless of micro-batch boundaries or crash points."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from coplay.sources import schemas
from coplay.sources.scratch import materialize
from coplay.sources.text import read_lines
from coplay.sources.warehouse import BatchTable
from coplay.streaming.ingest import PlayCounter, PlayLoader
from tests.helpers import (
    row_multiset,
    connect_duckdb,
    crash_after,
    crash_before,
    make_df,
    make_plays_df,
    reopen_warehouse,
    write_file,
)

NOON = datetime(2024, 3, 9, 12)
HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)


def run_with_restarts(warehouse, make_job, batches, schema=schemas.LISTENS):
    """Process each batch with a new job instance and return the final instance.

    The last batch crashes after its writes but before Spark commits it, and is then replayed.
    """
    spark = warehouse.spark
    input_dir = warehouse.path("inbox")
    for batch_number, rows in enumerate(batches, 1):
        make_df(spark, rows, schema).coalesce(1).write.mode("append").parquet(input_dir)
        stream_df = spark.readStream.schema(schema).parquet(input_dir)
        job = make_job(warehouse)
        if batch_number == len(batches):
            with crash_after(type(job), "apply"):
                job.catch_up(stream_df)
            job = make_job(reopen_warehouse(warehouse))
        job.catch_up(stream_df)
    return job


def random_listens(seed: int) -> list[tuple]:
    """Generate about twelve days of listen events in arrival order, with duplicates, nulls and clock skew."""
    rng, rows = random.Random(seed), []
    delays = [
        timedelta(0),
        HOUR,
        5 * HOUR,
        30 * HOUR,
        48 * HOUR,
        48 * HOUR + TICK,
        -TICK,
        200 * HOUR,
        None,
    ]
    for event_id in range(600):
        received_at = NOON + event_id * HOUR / 2
        delay = rng.choice(delays)
        played_at = None if delay is None else received_at - delay
        user = rng.choice([None, *"uvwU"])
        item = rng.choice([None, *"AAAABCDEFGHIJKLM"])
        rows += [(event_id, user, item, played_at, received_at)] * rng.choice(
            [1, 1, 2, 3]
        )
    return rows


@pytest.fixture
def lists(spark):
    rows = [("A", "B", 1), ("A", "C", 2)]
    return materialize(
        make_df(spark, rows, "driver_item_id string, also_item_id string, rank int")
    )


def test_play_counter_adds_events_to_initial_counts_exactly_once(spark, warehouse):
    plays = make_plays_df(
        spark,
        [
            ("u", "A", 2**31 - 1),
            ("u", "A", 1),
            ("u", "B", None),
            ("u", "C", None),
            (None, "A", 1),
        ],
    )
    events = [
        (n, user, item, None, NOON)
        for n, (user, item) in enumerate(["uA", "uA", "uB", "vA", (None, "A")])
    ]
    job = run_with_restarts(
        warehouse, lambda wh: PlayCounter(wh, plays), [events[:2], events[1:]]
    )
    assert set(row_multiset(job.result())) == {
        ("u", "A", 2**31 + 1, 2),
        ("u", "B", 1, 1),
        ("u", "C", None, 0),
        ("v", "A", 1, 1),
    }


def test_files_are_loaded_exactly_once_after_crash_between_table_writes(
    spark, warehouse, tmp_path
):
    input_dir = write_file(
        tmp_path / "in",
        "a.tsv",
        ["u\tA\t2", "u\tA\t2", "u\tB\t", "", f"u\t{'x' * 21}\t1"],
    )
    with crash_before(
        BatchTable,
        "append",
        lambda table, *_: table.sql_name.endswith("streamed_plays"),
    ):
        PlayLoader(warehouse).catch_up(read_lines(spark.readStream, input_dir))
    write_file(tmp_path / "in", "b.tsv", ["broken"])
    job = PlayLoader(reopen_warehouse(warehouse))
    job.catch_up(read_lines(spark.readStream, input_dir))
    assert set(row_multiset(job.result())) == {
        ("a.tsv", 3, 1, 1, 4),
        ("b.tsv", 0, 1, 0, 0),
    }
