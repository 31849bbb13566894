"""Learned models recover synthetic preferences, beat their baselines on held-out plays and avoid target leakage."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit
from coplay.operators.rerank import hit_probabilities
from coplay.operators.split import HoldoutSplit
from coplay.queries.sql import WITH_TRIAL
from tests.helpers import assert_same_rows, row_multiset, connect_duckdb, make_df


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def ask(folder):
    """Return a function that runs DuckDB SQL against the evaluation CTEs."""
    connection = connect_duckdb(folder)
    return lambda sql: connection.sql(f"{WITH_TRIAL} {sql}").fetchall()


def unit_vectors(count: int, seed: int, dimensions: int = 4) -> np.ndarray:
    vectors = np.random.default_rng(seed).normal(size=(count, dimensions))
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype("float32")


def collect_vectors(df, id_col: str) -> tuple[dict, np.ndarray]:
    """Return an ID-to-row-index mapping and the matrix of vectors, sorted by ID."""
    ids, vectors = zip(*df.select(id_col, "vector").orderBy(id_col).collect())
    return {vector_id: i for i, vector_id in enumerate(ids)}, np.array(vectors)


def assert_best_scores(
    ranked_rows, query_index: dict, item_index: dict, scores: np.ndarray
) -> None:
    top_scores = -np.sort(-scores)[:, :10]
    assert len(ranked_rows) == top_scores.size
    for query, item, score, rank, *_ in ranked_rows:
        assert score == pytest.approx(
            scores[query_index[query], item_index[item]], abs=1e-6
        )
        assert scores[query_index[query], item_index[item]] == pytest.approx(
            top_scores[query_index[query], rank - 1], abs=1e-9
        )


def test_user_labels_do_not_leak_into_own_probabilities(spark):
    def predict_probabilities(flipped: bool):
        hits = (
            (col("id") % 7 < col("id") % 5) != (lit(flipped) & (col("user_id") == 0))
        ).cast("long")
        candidates = spark.range(600, numPartitions=2).withColumn(
            "user_id", col("id") % 30
        )
        columns = {
            "item_id": "id",
            "n_models": lit(1),
            "feature_x": col("id") % 5.0,
            "feature_flat": lit(0.0),
        }
        features = candidates.withColumns(
            {name: col(c) if isinstance(c, str) else c for name, c in columns.items()}
        )
        return row_multiset(
            hit_probabilities(features.withColumn("hits", hits)).filter("user_id = 0"),
            "item_id",
            "probability",
        )

    assert_same_rows(
        predict_probabilities(flipped=False), predict_probabilities(flipped=True)
    )


def test_probabilities_are_valid_without_positive_labels(spark):
    rows = [("only user", item, 1, 0, 1.0) for item in ("", "A")]
    candidates = make_df(
        spark,
        rows,
        "user_id string, item_id string, n_models long, hits long, feature_x double",
    )
    assert row_multiset(hit_probabilities(candidates), "probability") == {(0.5,): 2}
