"""Item neighbours by cosine similarity, session co-occurrence and Jaccard similarity."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    lag,
    last,
    least,
    lit,
    log,
    sqrt,
    struct,
    when,
    xxhash64,
)

from coplay.functions.numbers import (
    min_count_for_share_col,
    rounded_sort_key,
    safe_divide,
)
from coplay.functions.times import epoch_micros, time_bucket
from coplay.operators.cooccurrence import shared_user_top_k
from coplay.operators.joins import colocate_parts_by_key, join_lookup, union_all
from coplay.operators.pairs import CELL_KEY, PAIR_KEY, Histories, Selection, ascending
from coplay.operators.plays import baskets, greatest_counts
from coplay.operators.ranking import top_k_per_group, top_neighbors
from coplay.operators.tallies import explode_literals
from coplay.settings import DEFAULT_TOP_K, RANDOM_SEED
from coplay.sources.scratch import materialize, materialize_compact, scratch_scope

SESSION_GAP = timedelta(minutes=30)

# Cosines tie when they agree to nine decimals. Multiplied by a weight of at least _NEGLIGIBLE_WEIGHT,
# two weights that are _WEIGHT_MARGIN apart give products that differ by more than that tolerance.
_NEGLIGIBLE_WEIGHT = 1e-4
_WEIGHT_MARGIN = 2e-5


def _weight_leaders(k: int) -> Selection:
    """Build a selector for items that can reach a cosine top-k list through a single history: top weights and near ties."""

    def select_leaders(cells: DataFrame) -> DataFrame:
        cells = cells.withColumn("weight", col("weight") / col("norm"))
        top_weighted = top_k_per_group(cells, "user_id", "weight", "item_id", k + 1)
        cutoffs = materialize(
            top_weighted.groupBy("user_id").agg(
                (F.min("weight") - _WEIGHT_MARGIN).alias("floor")
            )
        )
        above_cutoff = join_lookup(cells, cutoffs, "user_id").filter(
            col("weight") >= col("floor")
        )
        candidates = top_k_per_group(
            above_cutoff, ["user_id", "weight"], "weight", "item_id", k + 1
        )
        return union_all([candidates, cells.filter(col("weight") < _NEGLIGIBLE_WEIGHT)])

    return select_leaders


def cosine_neighbors(plays: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each item's ``k`` nearest neighbours by the cosine ``similarity`` of their ``ln(1 + play_count)`` vectors."""

    def compute_log_weights(df: DataFrame) -> DataFrame:
        return greatest_counts(df).select(
            *CELL_KEY, log(col("play_count").cast("double") + 1).alias("weight")
        )

    def rank_by_cosine(pairs: DataFrame) -> DataFrame:
        cosine = col("product") / (col("norm") * col("also_norm"))
        return top_neighbors(
            pairs.select(*PAIR_KEY, cosine.alias("cosine")),
            rounded_sort_key("cosine"),
            k,
        )

    # Normalize the sums instead of the weights: raw weights have low cardinality and compress well in a shuffle.
    norm = sqrt(F.sum(F.pow("weight", 2))).alias("norm")
    neighbors = Histories(
        plays.filter(col("play_count") >= 1), [norm], compute_log_weights
    ).pair_sums(
        {"product": ("weight", "weight")},
        carry={"norm": col("norm")},
        leaders=_weight_leaders(k),
        also_totals=["norm"],
        keep=rank_by_cosine,
    )
    return neighbors.select(
        *PAIR_KEY, least("cosine", lit(1.0)).alias("similarity"), "rank"
    )


def assign_sessions(listens: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return the listens that have a user, item and time, with a ``session_id``; inactivity over ``gap`` ends a session.

    Listens in the same time bucket of width ``gap`` always share a session, so only a user's buckets are
    sorted. Their number is bounded by the time range, regardless of how many listens the user has.
    """
    valid_listens = listens.dropna(subset=[*CELL_KEY, "played_at"])
    bucketed = valid_listens.withColumn(
        "slot", struct("user_id", time_bucket("played_at", gap).alias("number"))
    )
    bucket_bounds = bucketed.groupBy("slot").agg(
        F.min(epoch_micros("played_at")).alias("first"),
        F.max(epoch_micros("played_at")).alias("last"),
        F.min("event_id").alias("event_id"),
    )
    user_window = Window.partitionBy("slot.user_id").orderBy("slot.number")
    is_same_session = col("first") - lag("last").over(user_window) <= gap // timedelta(
        microseconds=1
    )
    session_starts = bucket_bounds.withColumn(
        "opens", when(is_same_session, None).otherwise(col("event_id"))
    )
    sessions = session_starts.select(
        "slot", last("opens", ignorenulls=True).over(user_window).alias("session_id")
    )
    return join_lookup(bucketed, materialize(sessions), "slot").drop("slot")


def session_neighbors(
    listens: DataFrame, k: int = DEFAULT_TOP_K, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Return each item's top ``k`` neighbours by the number of sessions (``n_sessions``) containing both items."""
    sessions = assign_sessions(listens, gap).select(
        col("session_id").alias("user_id"), "item_id"
    )
    return shared_user_top_k(sessions, k).withColumnRenamed(
        "shared_users", "n_sessions"
    )


def measure_overlap(pairs: DataFrame, histories: Histories) -> DataFrame:
    """Add ``users_a``, ``users_b`` and ``shared_users`` to a materialized table of distinct ``item_a, item_b``.

    Each pair is expanded to the users of its rarer item, which are then semi-joined to the other item's
    users, so the cost of a pair depends only on its less popular item.
    """
    pair_stats = pairs
    for side in "ab":
        pair_stats = join_lookup(
            pair_stats,
            histories.audiences.toDF(f"item_{side}", f"users_{side}"),
            f"item_{side}",
            "left",
        )
    pair_stats = materialize_compact(pair_stats.fillna(0, ["users_a", "users_b"]))

    a_is_rarer = col("users_a") <= col("users_b")
    rarer_item = when(a_is_rarer, col("item_a")).otherwise(col("item_b"))
    other_item = when(a_is_rarer, col("item_b")).otherwise(col("item_a"))
    cells = histories.coded_cells.select(*CELL_KEY)
    rarer_item_users = join_lookup(
        cells, pair_stats.withColumn("item_id", rarer_item), "item_id"
    )
    shared_users = rarer_item_users.withColumn("item_id", other_item).join(
        cells, CELL_KEY, "left_semi"
    )
    overlap_counts = shared_users.groupBy("item_a", "item_b").agg(
        count("*").alias("shared_users")
    )
    return pair_stats.join(overlap_counts, ["item_a", "item_b"], "left").fillna(
        0, ["shared_users"]
    )


def _colliding_buckets(
    histories: Histories, min_users: int, num_bands: int, seed: int
) -> DataFrame:
    """Materialize the MinHash buckets with multiple items, as rows of ``user_id`` (the bucket id) and ``item_id``."""
    items = histories.items.filter(col("item_users") >= min_users).select(
        "item_id", "code"
    )
    hashed = histories.cells.select(
        "item_id", xxhash64(lit(seed), "user_id").alias("user_hash")
    )

    # The low 16 bits of a MinHash value depend only on the user, and show whether two values come from the same user.
    minhash_sql = ", ".join(
        f"min(shiftleft(xxhash64({n}, user_hash), 16) | (user_hash & 65535))"
        for n in range(2 * num_bands)
    )
    first_hash = get("picks", col("band") * 2)
    second_hash = get("picks", col("band") * 2 + 1)

    # A signature is far wider than an input row, so only hot items are partially aggregated before the shuffle.
    signature_parts = (
        part.groupBy("item_id").agg(expr(f"array({minhash_sql}) AS picks"))
        for part in colocate_parts_by_key(hashed, "item_id")
    )
    signatures = union_all(
        part.join(items.hint("shuffle_hash"), "item_id") for part in signature_parts
    )
    with scratch_scope() as keep:
        bucket_members = materialize_compact(
            signatures.withColumn("band", explode_literals(range(num_bands)))
            .filter(first_hash.bitwiseXOR(second_hash).bitwiseAND(65535) != 0)
            .select(xxhash64(first_hash, second_hash).alias("user_id"), "code")
        )
        collisions = materialize_compact(
            bucket_members.groupBy("user_id").count().filter(col("count") > 1)
        )
        colliding_members = materialize_compact(
            join_lookup(bucket_members, collisions, "user_id", "left_semi")
        )
        return keep(colliding_members.join(items, "code").select(*CELL_KEY))


def find_similar_audiences(
    plays: DataFrame,
    min_jaccard: float = 0.3,
    min_users: int = 5,
    num_bands: int = 64,
    seed: int = RANDOM_SEED,
) -> DataFrame:
    """Find item pairs with similar user sets via MinHash LSH, returning ``item_a, item_b, shared_users, jaccard``.

    In each band, two MinHash functions (Broder, 1997) each select one of an item's users. Candidates are
    the items that select the same two distinct users in some band; their exact similarity is then computed.
    One shared user is never enough, so a very long history does not make all its items candidates. With
    the defaults, the false negative rate is at most 2% right at the threshold, and far lower above it.
    """
    histories = Histories(plays, fold=baskets)

    # Treat each bucket as a history when generating pairs, so that oversized buckets are split.
    buckets = Histories(_colliding_buckets(histories, min_users, num_bands, seed))
    candidates = (
        buckets.pair_sums(keep=ascending).select(*PAIR_KEY).toDF("item_a", "item_b")
    )

    overlaps = measure_overlap(materialize_compact(candidates), histories)
    overlaps = overlaps.withColumn(
        "either", col("users_a") + col("users_b") - col("shared_users")
    )
    similar = overlaps.filter(
        col("shared_users") >= min_count_for_share_col("either", min_jaccard)
    )
    return similar.select(
        "item_a",
        "item_b",
        "shared_users",
        safe_divide("shared_users", "either").alias("jaccard"),
    )
