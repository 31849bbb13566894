"""Helpers for measuring the cost of Spark jobs from the session's task metrics."""

from __future__ import annotations

import hashlib
import random
import uuid
from contextlib import contextmanager
from types import SimpleNamespace

from coplay.sources.scratch import materialize
from tests.helpers import make_plays_df, session_conf


def _get_stage_attempts(spark) -> dict:
    scala_sc = spark.sparkContext._jsc.sc()
    scala_sc.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    status_store = scala_sc.statusStore()
    job_ids = tracker.getJobIdsForGroup(
        spark.sparkContext.getLocalProperty("spark.jobGroup.id")
    )
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return {
        stage_id: status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    }


@contextmanager
def shuffled(spark):
    """Collect shuffle metrics for the block, with automatic broadcast joins disabled.

    ``bytes`` and ``rows`` are shuffle write totals; ``heaviest`` and ``largest`` are their respective per-stage maxima.
    ``alone`` is the maximum number of bytes read by a single-task stage.
    """
    metrics = SimpleNamespace()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", uuid.uuid4().hex)
    try:
        with session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            yield metrics
        stages = _get_stage_attempts(spark).values()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    metrics.bytes = sum(stage.shuffleWriteBytes() for stage in stages)
    metrics.rows = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.largest = max(stage.shuffleWriteRecords() for stage in stages)
    metrics.heaviest = max(stage.shuffleWriteBytes() for stage in stages)
    metrics.alone = max(
        (s.inputBytes() + s.shuffleReadBytes() for s in stages if s.numTasks() == 1),
        default=0,
    )
    assert metrics.rows > 0


def random_rows(users: int, items: int, length: int) -> list[tuple]:
    """Generate ``length`` play rows per user, with synthetic IDs that are as hard to compress as real ones."""
    rng = random.Random(0)
    item_ids = [hashlib.sha1(b"song %d" % i).hexdigest()[:18] for i in range(items)]
    user_ids = [hashlib.sha1(b"user %d" % i).hexdigest() for i in range(users)]
    return [
        (user_id, item_id, 1)
        for user_id in user_ids
        for item_id in rng.sample(item_ids, length)
    ]


def materialize_plays(spark, rows):
    """Materialize ``rows`` as a play table with eight partitions, hashed by ``user_id``."""
    return materialize(make_plays_df(spark, rows).repartition(8, "user_id"))
