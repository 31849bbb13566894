"""Arrow batch size limit for passing full documents to Python workers."""

from __future__ import annotations

from pyspark.sql import SparkSession

BATCH_BYTES = 4 * 2**20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to :data:`BATCH_BYTES`, unless the session already sets a limit.

    By default Spark allows 10,000 documents per batch, and each task holds several off-heap copies of the
    batch. A text over the limit is never split. The setting is not restored, because evaluation is lazy.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, BATCH_BYTES)
