"""Hamming-distance similarity join on 64-bit fingerprints, using a hierarchical index in Gray code order.

Adjacent fingerprints in Gray order share many bits. Each index node stores the bits common to all
fingerprints in its subtree, excluding those stored by its parent. A search accumulates the Hamming
distance as it descends, and prunes a subtree as soon as the threshold is exceeded (Tang, Yu, Aref,
Malluhi and Ouzzani, EDBT 2015).

Fingerprints within ``d`` bits match on at least one of ``d + 1`` blocks, so they are sorted once per
block, with that block as the prefix, and each search stays under a single root. The lower levels form
*pages* of bounded size, which a task searches with numpy. The levels above a page exist only for
oversized roots, and are searched with joins. The search has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
)

from coplay.operators.joins import join_lookup, union_all
from coplay.sources.scratch import materialize

PAGE_SIZE = 8192

_FAN_OUT = 4
_BITS_PER_SPLIT = 4
_VISIT_BATCH_SIZE = 2**18


def gray_rank(code: Column) -> Column:
    """Return the rank of a 64-bit code in the reflected Gray sequence, computed as the prefix XOR of its bits."""
    shifts = array(*(lit(2**power) for power in range(6)))
    return aggregate(
        shifts,
        code,
        lambda acc, shift: acc.bitwiseXOR(
            call_function("shiftrightunsigned", acc, shift)
        ),
    )


def _concat_ranges(
    starts: np.ndarray, lengths: np.ndarray, step: int = 1
) -> np.ndarray:
    """Concatenate the ranges with the given starts, lengths and step into one array."""
    return np.repeat(
        starts - step * (np.cumsum(lengths) - lengths), lengths
    ) + step * np.arange(lengths.sum())


@dataclass
class _TreeLevel:
    """One tree level: each node's bit mask, bit pattern and range of children."""

    mask: np.ndarray
    pattern: np.ndarray
    first_child: np.ndarray | None = None
    n_children: np.ndarray | None = None


class PageIndex:
    """Search trees for a batch of pages, built from their concatenated Gray-ordered fingerprints and their sizes."""

    def __init__(self, codes: np.ndarray, sizes: np.ndarray) -> None:
        self._levels = [_TreeLevel(np.full(len(codes), 2**64 - 1, np.uint64), codes)]
        and_bits = or_bits = codes
        while sizes.max() > 1:
            n_parents = -(-sizes // _FAN_OUT)
            offsets = _concat_ranges(np.cumsum(sizes) - sizes, n_parents, _FAN_OUT)
            n_children = np.diff(offsets, append=len(and_bits))
            and_bits = np.bitwise_and.reduceat(and_bits, offsets)
            or_bits = np.bitwise_or.reduceat(or_bits, offsets)
            shared_mask = ~(and_bits ^ or_bits)
            self._levels[-1].mask &= ~np.repeat(shared_mask, n_children)
            self._levels.append(_TreeLevel(shared_mask, and_bits, offsets, n_children))
            sizes = n_parents

    def search(
        self, queries: np.ndarray, page_ids: np.ndarray, max_distance: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of query-fingerprint pairs within ``max_distance``, searching each query's page."""
        stack = [
            (len(self._levels) - 1, queries, page_ids, np.zeros(len(queries), np.uint8))
        ]
        while stack:
            height, *visits = stack.pop()
            if len(visits[0]) > _VISIT_BATCH_SIZE:
                stack.append((height, *(part[_VISIT_BATCH_SIZE:] for part in visits)))
            query, node, distance = (part[:_VISIT_BATCH_SIZE] for part in visits)
            level = self._levels[height]
            distance = distance + np.bitwise_count(
                (query ^ level.pattern[node]) & level.mask[node]
            )
            in_range = distance <= max_distance
            query = query[in_range]
            node = node[in_range]
            distance = distance[in_range]
            if height == 0:
                yield query, level.pattern[node]
            elif len(node):
                n = level.n_children[node]
                stack.append(
                    (
                        height - 1,
                        query.repeat(n),
                        _concat_ranges(level.first_child[node], n),
                        distance.repeat(n),
                    )
                )


def _union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union each pair of nodes from ``a`` and ``b``, and return the path-compressed ``roots``."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _spanning_links(batch: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Search each page and reduce the matches to a spanning forest, so there are fewer links than codes."""
    codes, queries = (
        batch[name].flatten().to_numpy().view(np.uint64)
        for name in ("codes", "queries")
    )
    sizes, n_queries = (
        batch[name].value_lengths().to_numpy().astype(np.int64)
        for name in ("codes", "queries")
    )
    nodes = np.union1d(codes, queries)
    roots = np.arange(len(nodes))
    for matches in PageIndex(codes, sizes).search(
        queries, np.arange(len(sizes)).repeat(n_queries), max_distance
    ):
        roots = _union_roots(roots, *(np.searchsorted(nodes, side) for side in matches))
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch(
        {
            "a": nodes[non_roots].view(np.int64),
            "b": nodes[roots[non_roots]].view(np.int64),
        }
    )


def _prefix_node(depth: int) -> Column:
    """Return an entry's upper-level node: the Gray-order range whose codes share a ``depth``-bit prefix."""
    mask = lit(-(2 ** max(64 - depth, 0))).cast("long")
    return struct(
        "block", col("turned").bitwiseAND(mask).alias("pattern"), mask.alias("mask")
    )


def _paginate(
    entries: DataFrame, root_bits: int, page_size: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split entries into pages (``node, codes``), also returning ``node, child`` edges per level of oversized nodes."""
    assigned, levels = [], []
    for depth in count(root_bits, _BITS_PER_SPLIT):
        entries = entries.withColumn("node", _prefix_node(depth))
        oversized = materialize(
            entries.groupBy("node").count().filter(col("count") > page_size)
        )
        if oversized.isEmpty():
            break
        assigned.append(join_lookup(entries, oversized, "node", "left_anti"))
        entries = materialize(join_lookup(entries, oversized, "node", "left_semi"))
        levels.append(
            materialize(
                entries.select(
                    "node", _prefix_node(depth + _BITS_PER_SPLIT).alias("child")
                ).distinct()
            )
        )
    ranked = union_all([*assigned, entries]).select(
        "node", gray_rank(col("turned")).alias("rank"), "fingerprint"
    )
    sorted_codes = sort_array(collect_list(struct("rank", "fingerprint")))[
        "fingerprint"
    ]
    return ranked.groupBy("node").agg(sorted_codes.alias("codes")), levels


def _candidate_page_pairs(levels: list[DataFrame], max_distance: int) -> DataFrame:
    """Return ``left, right`` pairs of pages under the same root whose prefixes are within ``max_distance``."""
    prefix_distance = bit_count(
        expr("(left.pattern ^ right.pattern) & left.mask & right.mask")
    )
    pairs = levels[0].select("node", "node").toDF("left", "right").distinct()
    for children in levels:
        for side in ("left", "right"):
            pairs = pairs.join(children.toDF(side, "child"), side, "left")
            pairs = pairs.withColumn(side, coalesce("child", side)).drop("child")
        pairs = materialize(
            pairs.filter(
                (col("left") <= col("right")) & (prefix_distance <= max_distance)
            )
        )
    return pairs


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return links ``a, b`` with the same connected components as all fingerprint pairs within ``max_distance``.

    Args:
        fingerprints: Materialized DataFrame of distinct ``fingerprint`` values.
        max_distance: Maximum Hamming distance at which two fingerprints match.
        page_size: Maximum fingerprints per page. Affects the execution plan only, never the components.
    """
    if not (0 <= max_distance < 64 and page_size >= 1):
        raise ValueError(
            f"need 0 <= distance < 64 and page_size >= 1, got {max_distance} and {page_size}"
        )
    block_bits = 64 // (max_distance + 1)
    rotations = [
        shiftleft("fingerprint", shift).bitwiseOR(
            shiftrightunsigned("fingerprint", (64 - shift) % 64)
        )
        for shift in range(0, block_bits * (max_distance + 1), block_bits)
    ]
    entries = fingerprints.select(
        "fingerprint", posexplode(array(*rotations)).alias("block", "turned")
    )
    pages, levels = _paginate(entries, block_bits, page_size)
    if levels:
        pages = materialize(pages)
    searches = pages.filter(size("codes") > 1).select(
        "codes", col("codes").alias("queries")
    )
    if levels:
        page_pairs = _candidate_page_pairs(levels, max_distance).join(
            pages.toDF("left", "codes"), "left"
        )
        searches = searches.union(
            page_pairs.join(pages.toDF("right", "queries"), "right").select(
                "codes", "queries"
            )
        )

    def search_partition(batches):
        return (
            _spanning_links(batch, max_distance) for batch in batches if batch.num_rows
        )

    return searches.mapInArrow(search_partition, "a long, b long")
