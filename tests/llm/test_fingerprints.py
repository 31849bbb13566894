"""Tests that consistent weighted sampling estimates the generalised Jaccard similarity."""

from __future__ import annotations

import random
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from coplay.llm.fingerprints import (
    fingerprint_to_hex,
    fingerprint_documents,
    estimate_similarity,
    weighted_minhash,
)
from tests.helpers import make_df
from tests.llm.corpora import assert_no_python_udfs, make_docs_df, random_text


def jaccard(a: Counter, b: Counter) -> float:
    return (a & b).total() / (a | b).total()


def signature_similarity(a: list[int], b: list[int]) -> float:
    return mean(x == y for x, y in zip(a, b, strict=True))


def test_fingerprint_similarity_accounts_for_term_frequency(spark):
    cases = [
        ({"a": 9, "b": 1}, {"a": 1, "b": 9}),
        ({"a": 40, "b": 3}, {"a": 25, "b": 3, "c": 2}),
        ("abcd", "cdef"),
    ]
    pairs = [(Counter(a), Counter(b)) for a, b in cases for _ in range(100)]
    texts = [
        " ".join(f"{word}{n}" for word in counts.elements())
        for n, pair in enumerate(pairs)
        for counts in pair
    ]
    fingerprints = dict(
        fingerprint_documents(make_docs_df(spark, enumerate(texts))).collect()
    )
    for start in (0, 100, 200):
        collision_rate = mean(
            signature_similarity(fingerprints[2 * n], fingerprints[2 * n + 1])
            for n in range(start, start + 100)
        )
        assert collision_rate == pytest.approx(jaccard(*pairs[start]), abs=0.02)


def test_fractional_weights_estimate_jaccard_with_and_without_fast_path(spark):
    rng = random.Random(0)
    weights = [
        Counter({term: rng.lognormvariate(0, 1.2) for term in range(80)})
        for _ in range(2)
    ]
    rows = [
        (n, s, t, w, weights[s].total())
        for n in range(500)
        for s in (0, 1)
        for t, w in weights[s].items()
    ]
    terms_df = make_df(
        spark, rows, "n int, side int, term int, weight double, total double"
    )
    minhash_cols = [
        weighted_minhash(xxhash64("n", "term"), col("weight"), total, 8)
        for total in (col("total"), lit(0.0))
    ]
    signatures = {
        (n, side): pair
        for n, side, *pair in terms_df.groupBy("n", "side").agg(*minhash_cols).collect()
    }
    assert all(optimized == baseline for optimized, baseline in signatures.values())
    collision_rate = mean(
        signature_similarity(signatures[n, 0][0], signatures[n, 1][0])
        for n in range(500)
    )
    assert collision_rate == pytest.approx(jaccard(*weights), abs=0.025)


def test_handles_edge_case_rows(spark):
    long_text = random_text(random.Random(0), 60_000)
    same_prefix_text = long_text[: len(long_text) // 2] + " unlike" * 30_000
    rows = [(1, None), (2, ""), (3, " \n"), (4, "B a"), (4, "B a"), (None, "a  b")]
    rows += [(5, long_text), (6, long_text), (7, same_prefix_text)]
    result_df = fingerprint_documents(make_docs_df(spark, rows))
    assert_no_python_udfs(result_df)
    result_rows = result_df.collect()
    fingerprints = dict(result_rows)
    assert len(result_rows) == 8
    assert (
        fingerprints[1] == fingerprints[2] == fingerprints[3]
        and fingerprints[4] == fingerprints[None]
        and fingerprints[5] == fingerprints[6]
    )
    assert (
        signature_similarity(fingerprints[1], fingerprints[4]) == 0
        and 0.15 < signature_similarity(fingerprints[5], fingerprints[7]) < 0.55
    )
    assert fingerprint_documents(make_docs_df(spark, []), samples=4).isEmpty()


def test_similarity_estimate_and_hex_encoding(spark):
    pair_df = make_df(
        spark, [([1, -1, 3, 4], [1, 2, 3, 3])], "a array<int>, b array<int>"
    )
    assert pair_df.select(
        estimate_similarity("a", "b"), fingerprint_to_hex("a")
    ).first() == (0.5, "00000001ffffffff0000000300000004")
