"""Tests for SimHash fingerprints, the Gray-order index and near-duplicate groups against brute-force references."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import col

from coplay.llm import queries
from coplay.llm.gray_index import gray_rank, find_hamming_links
from coplay.llm.simhash import drop_near_duplicates, simhash
from tests.helpers import row_multiset, make_df
from tests.llm.corpora import (
    reference_components,
    make_docs_df,
    random_text,
    read_table_rows,
    split_words,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(
        "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def signed(code: int) -> int:
    return (code + 2**63) % 2**64 - 2**63


def reference_hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_simhash_matches_reference_on_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t",
        "One",
        "two\x0bWords",
        "É é\x1c\x85x Y z",
        "a a a a b",
        random_text(random.Random(0), 70_000),
    ]
    result_df = make_docs_df(spark, enumerate(texts)).select("doc_id", simhash())
    assert dict(result_df.collect()) == {
        doc_id: signed(reference_simhash(text)) for doc_id, text in enumerate(texts)
    }


def test_gray_rank_inverts_the_gray_code(spark):
    ranks = [0, 1, 2, 3, 12345, 2**63, 2**64 - 1]
    codes_df = make_df(
        spark, [(signed(rank ^ rank >> 1),) for rank in ranks], "code long"
    )
    assert [
        row[0] for row in codes_df.select(gray_rank(col("code"))).collect()
    ] == list(map(signed, ranks))


@pytest.mark.parametrize(("distance", "page_size"), [(3, 8192), (3, 25), (6, 8192)])
def test_index_connected_components_match_brute_force(spark, distance, page_size):
    rng = random.Random(distance)
    codes = {0, -1, *(signed(rng.getrandbits(64)) for _ in range(100))}
    for centre in (0, rng.getrandbits(64), 2**63 | rng.getrandbits(63)):
        bit_flips = (
            rng.sample(range(64), rng.randint(distance - 1, distance + 2))
            for _ in range(250)
        )
        codes |= {signed(centre ^ sum(1 << bit for bit in bits)) for bits in bit_flips}
    pairs = [
        (a, b)
        for a, b in combinations(codes, 2)
        if reference_hamming_distance(a, b) <= distance
    ]

    edges = find_hamming_links(
        make_df(spark, [(code,) for code in codes], "fingerprint long"),
        distance,
        page_size,
    ).collect()
    assert reference_components(codes, edges) == reference_components(codes, pairs)
    assert 100 < len(set(reference_components(codes, pairs).values())) < len(codes) - 10


def test_dense_cluster_produces_far_fewer_edges_than_pairs(spark):
    codes = [(signed(1 << a | 1 << b),) for a, b in combinations(range(64), 2)]
    assert find_hamming_links(
        make_df(spark, codes, "fingerprint long"), 3
    ).count() < 4 * len(codes)


def test_query_matches_brute_force(spark, data_root):
    fingerprints = {
        row["doc_id"]: reference_simhash(row["text"])
        for row in read_table_rows(data_root / "sf0.001", "documents")
    }
    components = reference_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if reference_hamming_distance(fingerprints[a], fingerprints[b]) <= 3
        ],
    )
    expected = [
        (doc_id, f"{code:016x}", components[doc_id])
        for doc_id, code in fingerprints.items()
    ]
    assert row_multiset(
        queries.group_near_duplicates(spark, str(data_root / "sf0.001"))
    ) == Counter(expected)


def test_keeps_one_unmodified_row_per_group(spark):
    text = random_text(random.Random(1), 5000)
    expected = [(1, None), (3, text + " end"), (5, "twice over"), (None, "no id")]
    docs_df = make_docs_df(
        spark, [*expected, (2, " "), (4, text.upper()), (5, "twice over"), (None, text)]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert (deduped_df.columns, row_multiset(deduped_df, "doc_id", "text")) == (
        docs_df.columns,
        Counter(expected),
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).isEmpty()
