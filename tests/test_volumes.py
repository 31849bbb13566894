"""Data volume tests. IDs dominate table size, so shuffle them sparingly and delete large tables early."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import posexplode

from coplay.functions.bits import pack_bits, unpack_bits
from coplay.operators import (
    cooccurrence,
    joins,
    labels,
    ratios,
    rerank,
    similarity,
    tuning,
)
from coplay.operators.catalog import attach_titles
from coplay.operators.models import MODELS
from coplay.operators.split import HoldoutSplit
from coplay.queries import steps
from coplay.queries.tuning import CROSS_VALIDATE_CF_SQL
from coplay.sources import files, schemas
from coplay.sources.scratch import materialize
from tests import by_hand
from tests.costs import random_rows, shuffled, materialize_plays
from tests.helpers import (
    assert_matches_sql,
    row_multiset,
    connect_duckdb,
    make_df,
    session_conf,
    make_users_df,
)

ROWS = random_rows(users=300, items=1500, length=30)
EXPECTED_PAIR_COUNTS = by_hand.pair_counts(ROWS)


@pytest.fixture(scope="module")
def plays(spark):
    return materialize_plays(spark, ROWS)


@pytest.mark.parametrize("width", [8, 18, 24, 31, 32, 45])
def test_bit_packing_round_trips(spark, width):
    values = [2**width - 1, 0, *(7**power % 2**width for power in range(40))]
    arrays_df = make_df(
        spark,
        [(values[:length],) for length in range(len(values) + 1)],
        "codes array<long>",
    )
    df = arrays_df.select(
        pack_bits("codes", width).alias("bits"),
        posexplode("codes").alias("place", "code"),
    )
    assert row_multiset(
        df.select("place", unpack_bits("bits", "place", width))
    ) == row_multiset(df.select("place", "code"))


def test_join_by_hash_matches_on_key_value(spark):
    lookup = make_df(spark, [("a", 1), ("a", 2)], "id string, n int")
    facts = make_df(spark, [("a",), (None,)], "id string")
    with shuffled(spark):
        actual = row_multiset(
            joins.join_by_hash(
                facts, lookup, "id", joins.hash_bucket_count(lookup, "id")
            )
        )
    assert actual == Counter([("a", 1), ("a", 2)])


def test_pairs_above_threshold_are_not_shuffled(spark, plays):
    with shuffled(spark) as metrics:
        scores_df = ratios.score_matrix(cooccurrence.PlayMatrix(plays), 0.1)
        scores = {
            (a, b): p
            for a, b, p in scores_df.select(
                "driver_item_id", "also_item_id", "adjust_p"
            ).collect()
        }
    assert scores == by_hand.nb_scores(ROWS)
    assert metrics.rows < len(scores) / 2


def test_split_shuffles_little_more_than_holdout_rows(spark):
    rows = [*ROWS, ROWS[0], (None, "song", 1)]
    holdout_users = {user for user, _, _ in ROWS[:300]}
    plays = materialize_plays(spark, rows)
    with shuffled(spark) as metrics:
        split = HoldoutSplit(plays, make_users_df(spark, [*holdout_users, None]))
        assert row_multiset(split.training) == Counter(
            row for row in rows if row[0] not in holdout_users
        )
        assert row_multiset(split.holdout) == Counter(
            row for row in rows if row[0] in holdout_users
        )
    assert metrics.rows < len(rows) / 4


@pytest.fixture(scope="module")
def trial(spark, plays):
    return labels.HoldoutEvaluation(
        plays, make_users_df(spark, sorted({user for user, _, _ in ROWS})[::2])
    )


@pytest.fixture
def many_partitions(spark):
    """Use many shuffle partitions to mimic a cluster, where IDs compress only if equal values are co-located."""
    with session_conf(spark, {"spark.sql.shuffle.partitions": "200"}):
        yield


def test_label_lists_has_smaller_peak_shuffle_than_baseline(
    spark, trial, many_partitions
):
    entries_df = trial.labelled.select(
        "model", "driver_item_id", "also_item_id"
    ).distinct()
    lists = materialize(entries_df.sort("driver_item_id"))
    with shuffled(spark) as baseline_metrics:
        expected = row_multiset(
            labels.mark_hits(
                labels.recommend_for_seeds(lists, trial.seeds), trial.targets
            )
        )
    with shuffled(spark) as metrics:
        assert (
            row_multiset(labels.label_lists(lists, trial.seeds, trial.targets))
            == expected
        )
    assert metrics.heaviest < 0.9 * baseline_metrics.heaviest


@pytest.fixture(scope="module")
def folder(plays, tmp_path_factory):
    path = tmp_path_factory.mktemp("tables")
    plays.toPandas().to_parquet(path / "play_triplets.parquet")
    return path


def test_cross_validation_matches_sql_within_shuffle_budget(spark, plays, folder):
    with shuffled(spark) as metrics:
        result_df = materialize(tuning.cross_validate_cf(plays))
    assert_matches_sql(result_df, connect_duckdb(folder), CROSS_VALIDATE_CF_SQL)
    assert metrics.bytes < 300 * len(ROWS)


@pytest.fixture(scope="module")
def lists(plays):
    return materialize(cooccurrence.cf_top_k(plays))


def make_listens_df(spark, rows):
    """Build a DataFrame with one listen event per play row, at one-second intervals."""
    timestamps = [datetime(2024, 1, 1) + timedelta(seconds=i) for i in range(len(rows))]
    events = [
        (i, *rows[i][:2], timestamp, timestamp)
        for i, timestamp in enumerate(timestamps)
    ]
    schema = "event_id long, user_id string, item_id string, played_at timestamp_ntz, received_at timestamp_ntz"
    return materialize(make_df(spark, events, schema).to(schemas.LISTENS))


def test_id_lookup_join_does_not_shuffle_ratio_columns(spark, plays):
    with session_conf(spark, {"spark.coplay.broadcast_id_bytes": "0"}):
        with shuffled(spark) as baseline_metrics:
            materialize(
                ratios.nb_scores(plays).select(
                    "driver_item_id", "also_item_id", "co_count"
                )
            )
        with shuffled(spark) as metrics:
            scores_df = materialize(ratios.nb_scores(plays))
    assert {row[:2]: row.adjust_p for row in scores_df.collect()} == by_hand.nb_scores(
        ROWS
    )
    assert metrics.heaviest < 1.05 * baseline_metrics.heaviest


def test_cosine_weights_are_shuffled_unscaled(spark):
    rows = [
        (user, song, 1 + i % 3)
        for i, (user, song, _) in enumerate(random_rows(300, 300, 40))
    ]
    small_task_conf = {"spark.coplay.pairs_per_task": "5000"}
    with session_conf(spark, small_task_conf), shuffled(spark) as metrics:
        actual = similarity.cosine_neighbors(
            materialize_plays(spark, rows), k=1
        ).collect()
    vectors = {song: {} for _, song, _ in rows}
    for user, song, count in rows:
        vectors[song][user] = math.log1p(count)
    norms = {song: math.hypot(*vector.values()) for song, vector in vectors.items()}

    def cosine(a, b):
        return (
            sum(weight * vectors[b].get(user, 0) for user, weight in vectors[a].items())
            / norms[a]
            / norms[b]
        )

    expected = {a: max(cosine(a, b) for b in vectors if b != a) for a in vectors}
    assert {row.driver_item_id: row.similarity for row in actual} == pytest.approx(
        expected
    )
    assert metrics.heaviest < 200 * len(rows)


def test_item_stats_join_does_not_shuffle_recommendations(spark, folder):
    with shuffled(spark) as metrics:
        result_df = materialize(steps.attach_item_stats(spark, str(folder)))
    user_counts = Counter(song for _, song, _ in ROWS)
    top_k = by_hand.top_k(EXPECTED_PAIR_COUNTS, 10)
    assert row_multiset(result_df.drop("threshold")) == Counter(
        (a, b, EXPECTED_PAIR_COUNTS[a, b], user_counts[b])
        for a in top_k
        for b in top_k[a]
    )
    with shuffled(spark) as baseline_metrics:
        materialize(steps.cf_top_k(spark, str(folder)))
    assert metrics.rows - baseline_metrics.rows < result_df.count() / 2


def test_candidate_features_use_single_shuffle(spark, trial):
    with shuffled(spark) as metrics:
        actual = row_multiset(
            rerank.candidate_features(trial.labelled, trial.seeds, MODELS)
        )
    with session_conf(spark, {"spark.coplay.rows_per_key": "10"}):
        assert actual == row_multiset(
            rerank.candidate_features(trial.labelled, trial.seeds, MODELS)
        )
    assert metrics.rows < 1.25 * trial.labelled.count()


def test_training_rows_are_not_shuffled_with_low_broadcast_threshold(spark):
    rows = random_rows(users=2000, items=1500, length=4)
    plays = materialize_plays(spark, rows)
    holdout_users = {user for user, _, _ in rows[:400]}
    with shuffled(spark) as metrics, session_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}
    ):
        split = HoldoutSplit(plays, make_users_df(spark, sorted(holdout_users)))
        training_df = materialize(split.training)
        holdout_df = materialize(split.holdout)
    assert row_multiset(training_df) == Counter(rows[400:]) and row_multiset(
        holdout_df
    ) == Counter(rows[:400])
    assert metrics.largest < len(rows) / 4


def test_recommendations_are_shuffled_once_per_title_join(spark, lists):
    titles = [(song, song.upper(), "band") for song in {row[1] for row in ROWS}]
    songs_df = make_df(
        spark, titles, "item_id string, title string, artist_name string"
    )
    with shuffled(spark) as metrics:
        result_df = materialize(attach_titles(lists, songs_df))
    assert row_multiset(result_df) == Counter(
        (*row, row[0].upper(), "band", row[1].upper(), "band")
        for row in row_multiset(lists)
    )
    assert metrics.rows < 2.75 * lists.count()


@pytest.fixture(scope="module")
def uneven_rows():
    """Return play rows with 2 to 13 songs per user, including duplicates and null play counts."""
    rows = [
        row
        for n, row in enumerate(random_rows(users=2400, items=3000, length=13))
        if n % 13 < 2 + n // 13 % 12
    ]
    return rows + rows[::97] + [(user, song, None) for user, song, _ in rows[::101]]


def measure_largest_shuffle(spark, job):
    """Run a job on a prebuilt matrix across many tasks and return its rows and largest shuffle size in bytes."""
    with session_conf(spark, {"spark.coplay.pairs_per_task": "5000"}), shuffled(
        spark
    ) as metrics:
        rows = job().collect()
    return rows, metrics.heaviest


def test_packed_histories_add_little_shuffle_overhead(spark, uneven_rows):
    matrix = cooccurrence.PlayMatrix(materialize_plays(spark, uneven_rows))
    actual, shuffle_bytes = measure_largest_shuffle(
        spark, lambda: ratios.score_matrix(matrix, 0.2)
    )
    assert {row[:2]: row.adjust_p for row in actual} == by_hand.nb_scores(
        uneven_rows, 0.2
    )
    assert shuffle_bytes < 34 * len(uneven_rows)


def test_repeated_pairs_are_counted_from_compact_histories(spark, uneven_rows):
    matrix = cooccurrence.PlayMatrix(materialize_plays(spark, uneven_rows))
    counts = by_hand.pair_counts(uneven_rows)
    actual, shuffle_bytes = measure_largest_shuffle(
        spark, lambda: cooccurrence.pair_counts(matrix, min_count=2)
    )
    assert Counter(map(tuple, actual)) == Counter(
        (*pair, count) for pair, count in counts.items() if count > 1
    )
    assert shuffle_bytes < 34 * len(uneven_rows)
