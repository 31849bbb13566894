"""Duplicate groups: build connected components from links, select a representative for each and drop the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from coplay.llm.text import document_key
from coplay.operators.joins import join_lookup
from coplay.settings import ExecutionLimits
from coplay.sources.scratch import materialize

# Memory footprint of one bitmap word in a broadcast table.
_BYTES_PER_WORD = 64


def prefilter_by_key(
    df: DataFrame, keys_df: DataFrame, key: str, how: str = "left_semi"
) -> DataFrame:
    """Return rows whose ``key`` may be in ``keys_df``, or with ``left_anti`` those whose key is definitely absent.

    Apply this before an exact join to avoid shuffling most of the text. Keys are hashed into a single-hash
    Bloom filter that fits ``broadcast_bytes``, with one bit per byte of that limit. More keys only raise
    the false positive rate.
    """
    n_words = max(
        1, ExecutionLimits.of(df.sparkSession).broadcast_bytes // _BYTES_PER_WORD
    )
    word_index = shiftrightunsigned(xxhash64(key), 6) % n_words
    bit_mask = expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return df.join(
        broadcast(bitmap),
        (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0),
        how,
    )


def find_roots(
    df: DataFrame, forest: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the root of ``node_col`` in ``forest``. A node missing from the forest is its own root."""
    joined = join_lookup(df, forest.toDF(node_col, "_root"), node_col, "left")
    return joined.withColumn(output_col, coalesce("_root", node_col)).drop("_root")


def _compress_paths(forest: DataFrame) -> DataFrame:
    """Point every node directly at its root by pointer jumping. Each iteration halves the longest path."""
    while True:
        jumped = materialize(find_roots(forest, forest, "root", "next"))
        forest = jumped.select("node", col("next").alias("root"))
        if jumped.filter("next != root").isEmpty():
            return forest


def union_find(links: DataFrame, forest: DataFrame | None = None) -> DataFrame:
    """Return ``node, root`` for every linked non-root node. A component's root is its smallest node.

    Each iteration attaches every root to its smallest neighbour, compresses paths and keeps the links that
    still connect two trees. Every tree merges at least every other iteration, and the link count never grows.

    Args:
        links: Undirected links between the non-null nodes in columns ``a`` and ``b``.
        forest: A previous result to update incrementally with the links.
    """

    def contract_links(pairs: DataFrame, roots: DataFrame | None) -> DataFrame:
        if roots is not None:
            pairs = find_roots(find_roots(pairs, roots, "a", "a"), roots, "b", "b")
        ordered_pairs = pairs.filter("a != b").select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        )
        return materialize(ordered_pairs.distinct())

    links = contract_links(links, forest)
    while not links.isEmpty():
        merges = _compress_paths(
            materialize(links.groupBy("a").agg(F.min("b")).toDF("node", "root"))
        )
        links = contract_links(links, merges)
        forest = (
            merges
            if forest is None
            else materialize(
                merges.unionByName(find_roots(forest, merges, "root", "root"))
            )
        )
    return links.toDF("node", "root") if forest is None else forest


def select_representatives(members: DataFrame) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to rows with a document ``key`` and a non-null ``group``.

    Exactly one row of each group is kept: one with the smallest key.
    """
    numbered = materialize(
        members.withColumn(
            "ticket", struct("key", monotonically_increasing_id().alias("row"))
        )
    )
    group_stats = numbered.groupBy("group").agg(
        F.min("ticket").alias("head"), count("*").alias("group_size")
    )
    joined = join_lookup(
        numbered, materialize(group_stats.filter("group_size > 1")), "group", "left"
    )
    representative = coalesce("head", "ticket")
    return joined.select(
        *members.drop("group").columns,
        representative["key"]["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (representative == col("ticket")).alias("kept"),
    )


def keep_representatives(docs: DataFrame, selection: DataFrame) -> DataFrame:
    """Filter ``docs`` to the rows kept by :func:`select_representatives`.

    All columns are preserved, and rows with the same document key are deduplicated.
    """
    keep_flags = selection.groupBy("key").agg(
        F.max("kept").alias("once"), F.min("kept").alias("always")
    )
    duplicates = materialize(keep_flags.filter("NOT always").drop("always"))
    keyed = docs.select(document_key().alias("key"), struct("*").alias("row"))
    candidates = prefilter_by_key(keyed, duplicates, "key")
    deduped = prefilter_by_key(keyed, duplicates, "key", "left_anti").union(
        candidates.join(duplicates, "key", "left_anti")
    )
    if not duplicates.filter("once").isEmpty():
        deduped = deduped.union(
            join_lookup(
                candidates, duplicates.filter("once"), "key", "left_semi"
            ).dropDuplicates(["key"])
        )
    return deduped.select("row.*")
