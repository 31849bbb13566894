"""Incremental exact deduplication of a corpus, one batch at a time.

Each processed batch is sealed as an immutable :class:`Snapshot` with static binary fuse filters over its
digests. Those filters prefilter the next batch's digests; only the positives are joined to the
snapshot's exact index, and only documents that share a digest are fetched and compared byte by
byte. Duplicates within the new batch are grouped separately.

Two texts are equal if they are identical after collapsing each whitespace run to a single space. Null is
treated as empty, texts of any length are compared in full, and empty input returns an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    percentile_approx,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from coplay.functions.hashing import bucket
from coplay.llm.fuse_filter import FuseFilter
from coplay.llm.groups import (
    select_representatives,
    keep_representatives,
    prefilter_by_key,
)
from coplay.llm.text import document_key, collapse_whitespace
from coplay.operators.joins import join_lookup, union_all
from coplay.settings import ExecutionLimits
from coplay.sources.scratch import materialize, releasing_shuffles

DigestFunction = Callable[[Column], Column]


def sha256(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the UTF-8 encoded text."""
    return unhex(sha2(text, 256))


def _build_filter(entries):
    fuse_filter = FuseFilter.build(entries["probe"].to_numpy())
    fields = {
        "seed": fuse_filter.seed,
        "segment_length": fuse_filter.segment_length,
        "table": fuse_filter.table.tobytes(),
    }
    return pa.Table.from_pylist(
        [entries.select(["shard", "shards"]).slice(0, 1).to_pylist()[0] | fields]
    )


def _probe_filter(incoming, filters):
    if not (incoming.num_rows and filters.num_rows):
        return pa.table({"digest": pa.array([], pa.binary())})
    filter_row = filters.to_pylist()[0]
    fuse_filter = FuseFilter(
        filter_row["seed"],
        filter_row["segment_length"],
        np.frombuffer(filter_row["table"], np.uint8),
    )
    return incoming.select(["digest"]).filter(
        fuse_filter.may_contain(incoming["probe"].to_numpy())
    )


def _shard_digests(digests: DataFrame, num_shards: int) -> DataFrame:
    return digests.select(
        "digest",
        bucket(num_shards, "digest").alias("shard"),
        xxhash64("digest").alias("probe"),
    )


def _fetch_content(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``key, content`` for each ``key, digest`` candidate. ``content`` holds the digest and text bytes."""
    joined = prefilter_by_key(
        docs.select(document_key().alias("key"), "text"), candidates, "key"
    ).join(candidates, "key")
    return joined.select(
        "key",
        struct("digest", collapse_whitespace().cast("binary").alias("bytes")).alias(
            "content"
        ),
    )


@dataclass(frozen=True)
class Snapshot:
    """An immutable, indexed batch of documents.

    Attributes:
        docs: The batch's documents, reread only for byte comparisons.
        buckets: ``digest, key`` of the first document for each distinct text the batch added to the corpus.
        filters: One fuse filter per shard of those digests.
    """

    docs: DataFrame
    buckets: DataFrame
    filters: DataFrame

    @classmethod
    def seal(cls, docs: DataFrame, matches: DataFrame) -> Snapshot:
        """Build a snapshot from a batch and its :func:`match_batch` result."""
        spark = docs.sparkSession
        buckets = materialize(
            matches.filter("NOT known AND key = original")
            .select("digest", "key")
            .distinct()
        )
        min_shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_shards = max(
            min_shards,
            math.ceil(buckets.count() / ExecutionLimits.of(spark).rows_per_key),
        )
        entries = (
            _shard_digests(buckets, num_shards)
            .drop("digest")
            .withColumn("shards", lit(num_shards))
            .groupBy("shard")
        )
        schema = "shard long, shards long, seed long, segment_length long, table binary"
        return cls(
            docs, buckets, materialize(entries.applyInArrow(_build_filter, schema))
        )

    def save(self, path: str) -> None:
        """Write the buckets and filters to a new directory for use by later jobs."""
        self.buckets.write.parquet(f"{path}/buckets")
        self.filters.write.parquet(f"{path}/filters")

    @classmethod
    def load(cls, docs: DataFrame, path: str) -> Snapshot:
        """Load the snapshot previously saved for ``docs``."""
        return cls(
            docs,
            *(
                docs.sparkSession.read.parquet(f"{path}/{subdir}")
                for subdir in ("buckets", "filters")
            ),
        )

    def screen(self, digests: DataFrame) -> DataFrame:
        """Filter materialized, distinct digests to possible members (no false negatives, 0.4% false positives)."""
        metadata = self.filters.select("shards").first()
        if metadata is None:
            return digests.select("digest").limit(0)
        # If the batch is much larger than the snapshot, salt each shard and replicate its filter per salt.
        num_salts = 1 + digests.count() // (
            metadata.shards * ExecutionLimits.of(digests.sparkSession).rows_per_key
        )
        incoming = _shard_digests(digests, metadata.shards).withColumn(
            "piece", bucket(num_salts, "probe")
        )
        all_salts = explode(sequence(lit(0), lit(num_salts - 1)))
        filters = self.filters.withColumn("shard", col("shard").cast("int")).withColumn(
            "piece", all_salts
        )
        cogrouped = incoming.groupBy("shard", "piece").cogroup(
            filters.groupBy("shard", "piece")
        )
        return cogrouped.applyInArrow(_probe_filter, "digest binary")


def match_batch(
    batch: DataFrame,
    snapshots: Sequence[Snapshot] = (),
    digest_fn: DigestFunction = sha256,
) -> DataFrame:
    """Match a new batch against itself and the snapshots, returning ``key, digest, original, known`` per row.

    ``original`` is the key of the first document with the same text: a snapshot key if ``known``,
    otherwise the smallest key in the batch. ``digest_fn`` must be the function used to build the snapshots.
    Hash collisions cost time, but never merge different texts.
    """
    digests = materialize(
        batch.select(
            document_key().alias("key"),
            digest_fn(collapse_whitespace()).alias("digest"),
        )
    )
    digest_counts = materialize(digests.groupBy("digest").count())
    snapshot_hits = [
        materialize(snapshot.screen(digest_counts).join(snapshot.buckets, "digest"))
        for snapshot in snapshots
    ]

    duplicate_digests = materialize(
        union_all([digest_counts.filter("count > 1"), *snapshot_hits]).select("digest")
    )
    candidates = materialize(
        join_lookup(digests, duplicate_digests, "digest", "left_semi").distinct()
    )
    contents = materialize(_fetch_content(batch, candidates))
    first_occurrences = [
        contents.groupBy("content").agg(
            F.min("key").alias("key"), lit(False).alias("known")
        )
    ]
    first_occurrences += [
        _fetch_content(snapshot.docs, hits).withColumn("known", lit(True))
        for snapshot, hits in zip(snapshots, snapshot_hits)
    ]
    original_key = F.min(struct(~col("known"), "key"))["key"]
    originals = (
        union_all(first_occurrences)
        .groupBy("content")
        .agg(original_key.alias("original"), F.max("known").alias("known"))
    )

    verified = join_lookup(contents, materialize(originals), "content")
    unique = join_lookup(digests, duplicate_digests, "digest", "left_anti").select(
        "key", "digest", "key", lit(False)
    )
    return materialize(
        verified.select("key", "content.digest", "original", "known").union(unique)
    )


def _split_by_id_range(docs: DataFrame, batches: int) -> list[DataFrame]:
    """Split the documents into ascending id ranges of roughly equal size, with null ids in the last range."""
    if batches < 1:
        raise ValueError(f"batches must be at least 1, got {batches}")
    quantiles = [(i + 1) / batches for i in range(batches)]
    boundaries = docs.agg(percentile_approx("doc_id", quantiles, 100)).first()[0] or []
    splits = []
    for boundary in sorted(set(boundaries[:-1])):
        splits.append(docs.filter(col("doc_id") <= boundary))
        docs = docs.filter((col("doc_id") > boundary) | col("doc_id").isNull())
    return [*splits, docs]


def find_exact_duplicates(
    docs: DataFrame, batches: int = 2, digest_fn: DigestFunction = sha256
) -> DataFrame:
    """Find exact duplicates, returning ``doc_id, key, digest, keep_id, group_size, kept`` for every row.

    Ids must be numeric. The input is processed in ``batches`` id ranges, each matched against the snapshots
    of the earlier ones; the result does not depend on the batch count. Exactly one row is kept per group
    of equal texts, even among identical rows: one with the smallest id, nulls last.
    """
    with releasing_shuffles(docs.sparkSession):
        *earlier_batches, last_batch = _split_by_id_range(docs, batches)
        snapshots, matches = [], []
        for batch in earlier_batches:
            matches.append(match_batch(batch, snapshots, digest_fn))
            snapshots.append(Snapshot.seal(batch, matches[-1]))
        matches.append(match_batch(last_batch, snapshots, digest_fn))
        labeled = select_representatives(
            union_all(matches).select("key", "digest", col("original").alias("group"))
        )
    return labeled.select("key.doc_id", "*")


def drop_exact_duplicates(docs: DataFrame, batches: int = 2) -> DataFrame:
    """Return the rows kept by :func:`find_exact_duplicates`, with all columns unchanged."""
    return keep_representatives(docs, find_exact_duplicates(docs, batches))
