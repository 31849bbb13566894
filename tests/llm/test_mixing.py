"""Tests for mixing sources according to target weights."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, when

from coplay.llm import queries
from coplay.llm.mixing import Mixture, weights_by_source, cyclic_weights
from tests.helpers import row_multiset
from tests.llm.corpora import (
    assert_no_python_udfs,
    make_docs_df,
    read_table_rows,
    split_words,
)

SCHEMA = "doc_id long, source string, text string"


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_repeats: float
) -> dict:
    targets, remaining, uncapped = {}, budget * sum(sizes.values()), set(sizes)
    while uncapped:
        targets |= {
            source: remaining * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        over_cap = {
            source
            for source in uncapped
            if targets[source] > max_repeats * sizes[source]
        }
        if not over_cap:
            break
        targets |= {source: max_repeats * sizes[source] for source in over_cap}
        remaining, uncapped = (
            remaining - sum(map(targets.get, over_cap)),
            uncapped - over_cap,
        )
    return targets


def test_query_meets_every_target_within_half_a_document(spark, data_root):
    docs = {
        row["doc_id"]: row for row in read_table_rows(data_root / "sf0.01", "documents")
    }
    result_df = queries.mix_sources(spark, str(data_root / "sf0.01"))
    assert_no_python_udfs(result_df)
    rows_by_source = defaultdict(list)
    for row in result_df.collect():
        assert row.size == len(split_words(docs[row.doc_id]["text"])) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        rows_by_source[docs.pop(row.doc_id)["source"]].append(row)
    assert not docs

    sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    targets = reference_targets(sizes, dict(zip(sorted(sizes), [5, 2, 1] * 10)), 1.5, 2)
    for source, rows in rows_by_source.items():
        assert all(
            (row.source_size, row.target)
            == (sizes[source], pytest.approx(targets[source]))
            for row in rows
        )
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )


def test_refined_thresholds_produce_exact_nested_deterministic_samples(
    spark, tiny_limits
):
    source = when(col("id") % 3 > 0, "hot").otherwise("cold")
    docs_df = spark.range(30_000).select(
        col("id").alias("doc_id"), source.alias("source"), lit("word").alias("text")
    )
    weight_fn = weights_by_source({"hot": 1, "cold": 3})
    mixture = Mixture(docs_df, weight_fn, [0.2, 0.6], max_repeats=3)
    small_sample, large_sample = (
        row_multiset(mixture.documents(budget), "doc_id", "source")
        for budget in (0.2, 0.6)
    )
    assert Counter(source for _, source in small_sample.elements()) == {
        "hot": 1500,
        "cold": 4500,
    }
    assert Counter(source for _, source in large_sample.elements()) == {
        "hot": 4500,
        "cold": 13_500,
    }
    assert small_sample <= large_sample
    assert (
        row_multiset(
            Mixture(docs_df.repartition(5), weight_fn, [0.2], 3).documents(0.2),
            "doc_id",
            "source",
        )
        == small_sample
    )


def test_handles_edge_case_rows(spark):
    rng = random.Random(0)
    sources = ["b", "B", "\N{GRINNING FACE}", "\N{REPLACEMENT CHARACTER}", "", None]
    rows = [
        (doc_id, rng.choice(sources), "w " * rng.randint(0, 9)) for doc_id in range(300)
    ]
    rows += [
        rows[0],
        (None, "b", "no id"),
        (300, "silent", None),
        (301, "b", "long " * 2000),
    ]
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(split_words(text))
    weights = dict(zip([*sorted(sizes.keys() - {None}), None], [5, 2, 1] * 3))

    docs_df = make_docs_df(spark, rows, SCHEMA)
    mixture = Mixture(docs_df, cyclic_weights([5, 2, 1]), [0.5], 2)
    shares = mixture.shares(0.5).collect()
    mixed_df = mixture.documents(0.5)
    assert len(shares) == len(rows) and max(row.copies for row in shares) <= 2
    assert {row.source: row.target for row in shares} == pytest.approx(
        reference_targets(sizes, weights, 0.5, 2)
    )
    assert mixed_df.columns == docs_df.columns
    assert row_multiset(mixed_df, "doc_id") == Counter(
        (row.doc_id,) for row in shares for _ in range(row.copies)
    )


def test_oversized_budget_is_capped_by_max_repeats(spark):
    docs_df = make_docs_df(spark, [(1, "a", "x y"), (2, "b", "z")], SCHEMA)
    assert row_multiset(
        Mixture(docs_df, weights_by_source({"a": 1}), [9], 2).documents(9), "doc_id"
    ) == {(1,): 2}


def test_empty_input_returns_no_rows(spark):
    assert (
        Mixture(make_docs_df(spark, [], SCHEMA), cyclic_weights([1]), [1.5], 2)
        .documents(1.5)
        .isEmpty()
    )
