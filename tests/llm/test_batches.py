"""Tests for the Arrow batch size limit that bounds Python worker memory."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql.functions import col, lit, repeat, when

from coplay.llm.batches import (
    BATCH_BYTES,
    ARROW_BATCH_BYTES_KEY,
    limit_arrow_batch_size,
)


def test_limits_batch_size_without_splitting_texts(spark):
    def get_text_lengths(batches):
        for batch in batches:
            yield pa.record_batch(
                {"lengths": [list(map(len, batch["text"].to_pylist()))]}
            )

    session = spark.newSession()
    limit_arrow_batch_size(session)
    length = when(col("id") == 99, 2 * BATCH_BYTES).otherwise(100_000)
    texts_df = session.range(100, numPartitions=1).select(
        repeat(lit("x"), length).alias("text")
    )
    batch_lengths = [
        row.lengths
        for row in texts_df.mapInArrow(
            get_text_lengths, "lengths array<long>"
        ).collect()
    ]
    assert sum(batch_lengths, []) == [100_000] * 99 + [2 * BATCH_BYTES]
    assert all(sum(lengths[:-1]) <= BATCH_BYTES for lengths in batch_lengths)


def test_preserves_existing_session_limit(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "1000")
    limit_arrow_batch_size(session)
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "1000"
