"""Graph algorithms on neighbour lists: connected components, PageRank and random walks.

Iterations truncate lineage with scratch tables, so losing an executor recomputes a few steps at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    stack,
    struct,
    xxhash64,
)

from coplay.functions.numbers import min_count_for_share_col, rounded_sort_key
from coplay.operators.joins import join_lookup, split_hot_keys, union_all
from coplay.operators.pairs import CELL_KEY, Histories, ascending, no_leaders
from coplay.operators.plays import baskets
from coplay.operators.ranking import top_k_per_group, with_ordered_codes
from coplay.settings import DEFAULT_TOP_K, MIN_CONFIDENCE
from coplay.sources.scratch import materialize, materialize_compact

_STEPS_PER_CHECK = 10


def mutual_links(
    plays: DataFrame, min_confidence: float = MIN_CONFIDENCE, min_users: int = 2
) -> DataFrame:
    """Return ``item_id, linked_id`` edges for pairs that meet ``min_users`` and, both ways, ``min_confidence``."""
    threshold = greatest(
        min_count_for_share_col("item_users", min_confidence), lit(min_users)
    )
    pairs = Histories(plays, fold=baskets).pair_sums(
        min_users=min_users,
        carry={"needed": threshold},
        leaders=no_leaders if min_users > 1 else None,
        keep=ascending,
    )
    shared = col("shared_users")
    mutual = pairs.filter(shared >= col("needed")).filter(
        shared >= min_count_for_share_col("also_users", min_confidence)
    )
    return mutual.select(
        col("driver_item_id").alias("item_id"), col("also_item_id").alias("linked_id")
    )


def _choose_parents(edges: DataFrame, step: int) -> DataFrame:
    """Return ``item_id, parent`` by hopping twice to the lowest-hash neighbour (or self), seeded by ``step``."""

    def priority(id_col: str) -> Column:
        return struct(
            xxhash64(lit(step), id_col).alias("hash"), col(id_col).alias("id")
        )

    min_neighbors = edges.groupBy("item_id").agg(
        F.min(priority("linked_id")).alias("ticket")
    )
    first_hop = materialize(
        min_neighbors.select(
            "item_id", least("ticket", priority("item_id"))["id"].alias("via")
        )
    )
    return join_lookup(first_hop, first_hop.toDF("via", "parent"), "via").select(
        "item_id", "parent"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute ``item_id, component_id, component_size`` from undirected ``item_id, linked_id`` edges.

    A component is identified by its smallest item id. Uses randomised contraction
    (Bögeholz, Brand and Todor, ICDE 2020), which takes a logarithmic number of steps even for a
    long chain, and never increases the edge count.
    """
    both_directions = stack(
        lit(2), "item_id", "linked_id", "linked_id", "item_id"
    ).alias("item_id", "linked_id")
    edges = materialize(edges.select(both_directions))
    parent_mappings = []
    for step in count():
        parents = materialize(_choose_parents(edges, step))
        parent_mappings.append(parents)
        # Each pass relabels one endpoint and reverses the edge, so two passes relabel both.
        for _ in range(2):
            with_parents = join_lookup(edges, parents, "item_id")
            edges = with_parents.select(
                col("linked_id").alias("item_id"), col("parent").alias("linked_id")
            )
        edges = materialize(edges.filter(col("item_id") != col("linked_id")).distinct())
        if edges.isEmpty():
            break

    roots = parent_mappings.pop().toDF("item_id", "root")
    for parents in reversed(parent_mappings):
        resolved = join_lookup(parents, roots.toDF("parent", "root"), "parent", "left")
        roots = materialize(
            resolved.select("item_id", coalesce("root", "parent").alias("root"))
        )
    components = roots.groupBy("root").agg(
        F.min("item_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return join_lookup(roots, materialize(components), "root").drop("root")


def transition_probabilities(lists: DataFrame) -> DataFrame:
    """Return ``item_id, next_id, chance`` transitions by normalising ``co_count`` within each item's CF list."""
    probability = col("co_count") / F.sum("co_count").over(
        Window.partitionBy("driver_item_id")
    )
    transitions = lists.select("driver_item_id", "also_item_id", probability)
    return materialize(transitions.toDF("item_id", "next_id", "chance"))


def _propagate_mass(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each edge's contribution to its destination as ``node, mass``."""
    return state.join(edges, "node").selectExpr(
        "next_node AS node", "mass * chance AS mass"
    )


def _sum_mass_by_node(*dfs: DataFrame) -> DataFrame:
    return union_all(dfs).groupBy("node").agg(F.sum("mass").alias("mass"))


def _solve_steady_state(
    base_mass: DataFrame, edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Solve for ``node, mass`` where each node's mass is its ``base_mass`` plus inflow over the materialized ``edges``.

    A node with no incoming edges is final. Its outflow is added to its successors' base mass and its edges are
    pruned, which may finalise more nodes. Pruning is cheaper than iterating while it removes over 10% of the edges.
    """
    finalized = []
    n_edges = edges.count()
    is_shrinking = True
    while is_shrinking:
        dst_nodes = materialize_compact(
            edges.select(col("next_node").alias("node")).distinct()
        )
        finalized.append(base_mass.join(dst_nodes, "node", "left_anti"))
        base_mass = materialize_compact(
            _sum_mass_by_node(
                base_mass.join(dst_nodes, "node", "left_semi"),
                _propagate_mass(finalized[-1], edges),
            )
        )
        edges = materialize_compact(edges.join(dst_nodes, "node", "left_semi"))
        prev_n_edges, n_edges = n_edges, edges.count()
        is_shrinking = n_edges < 0.9 * prev_n_edges

    state = base_mass.withColumn("mass", col("mass") / (1 - damping))
    max_change = float("inf")
    while max_change > tolerance:
        for _ in range(_STEPS_PER_CHECK):
            state = _sum_mass_by_node(base_mass, _propagate_mass(state, edges))
        state = materialize_compact(state)
        by_node = union_all(
            [
                base_mass,
                _propagate_mass(state, edges),
                state.withColumnRenamed("mass", "before"),
            ]
        ).groupBy("node")
        changes = by_node.agg(
            F.abs(F.sum("before") / F.sum("mass") - 1).alias("change")
        )
        max_change = changes.agg(F.max("change")).first()[0] or 0.0
    return materialize(union_all([state, *finalized]))


def page_rank(
    lists: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute weighted PageRank over CF lists, returning ``item_id, score, in_lists``.

    The walk teleports to a random item with probability ``1 - damping``, and always from a dangling node
    (an item without a list). Both jumps are uniform, so they only scale the solution and are handled by the
    final normalisation. Iteration stops when no score's relative change in one step exceeds ``tolerance``.
    """
    if not (0 <= damping < 1 and tolerance > 0):
        raise ValueError(
            f"need 0 <= damping < 1 and tolerance > 0, got {damping} and {tolerance}"
        )
    transitions = transition_probabilities(lists)
    endpoints = union_all(
        [
            transitions.select("item_id"),
            transitions.select(col("next_id").alias("item_id"), "chance"),
        ]
    )
    in_degrees = endpoints.groupBy("item_id").agg(F.count("chance").alias("in_lists"))
    items = materialize(in_degrees.withColumn("node", monotonically_increasing_id()))

    # Iterate on integer node ids, which are far cheaper to join and shuffle than item ids.
    nodes = items.select("item_id", "node")
    edges = join_lookup(
        transitions.join(nodes, "item_id"),
        nodes.toDF("next_id", "next_node"),
        "next_id",
    )
    edges = materialize_compact(
        edges.select("node", "next_node", (damping * col("chance")).alias("chance"))
    )
    state = _solve_steady_state(
        items.select("node", lit(1 - damping).alias("mass")), edges, damping, tolerance
    )

    total_mass = state.agg(F.sum("mass")).scalar()
    return state.join(items, "node").select(
        "item_id", (col("mass") / total_mass).alias("score"), "in_lists"
    )


def walk_from_seeds(
    lists: DataFrame, seeds: DataFrame, steps: int = 3, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's ``k`` most visited non-seed items in a random walk over CF lists from a random seed.

    ``score`` is the exact sum of the probabilities of being at the item after each of ``steps`` steps.
    """
    if steps < 1:
        raise ValueError(f"steps must be at least 1, got {steps}")
    edges = transition_probabilities(lists)
    nodes = with_ordered_codes(
        edges.select(explode(array("item_id", "next_id")).alias("item_id")).distinct(),
        "item_id",
    )
    users = with_ordered_codes(
        seeds.groupBy("user_id").agg((1 / F.count("*")).alias("mass")), "user_id"
    )
    users = users.withColumnRenamed("code", "walker")

    # The walk uses integer codes, and each item's outgoing edges are shuffled as arrays to the walker's partition.
    by_source = join_lookup(edges, nodes.toDF("next_id", "code"), "next_id").groupBy(
        "item_id"
    )
    adjacency = by_source.agg(
        collect_list(struct("code", "chance")).alias("exits")
    ).join(nodes, "item_id")
    adjacency = materialize_compact(
        adjacency.selectExpr("code", "exits.code AS ends", "exits.chance AS chances")
    )
    initial = join_lookup(
        join_lookup(seeds.select(*CELL_KEY), users, "user_id"), nodes, "item_id"
    )
    initial = materialize_compact(initial.select("walker", "code", "mass"))

    def advance(state: DataFrame, seed_mass: DataFrame) -> Iterator[DataFrame]:
        """Advance ``state`` by one step and add ``seed_mass``, yielding DataFrames with disjoint walkers."""
        non_hot, hot, tasks = split_hot_keys(
            union_all([state, seed_mass.withColumn("waits", lit(True))]), "walker"
        )
        for df in (non_hot, hot) if hot is not None else (non_hot,):
            outgoing = join_lookup(df.filter("waits IS NULL"), adjacency, "code").drop(
                "code"
            )
            self_loops = (
                df.filter("waits")
                .withColumns({"ends": array("code"), "chances": lit([1.0])})
                .drop("code")
            )
            combined = outgoing.unionByName(self_loops)
            combined = (
                combined.repartition(tasks, "walker") if df is non_hot else combined
            )
            by_destination = combined.select(
                "*", posexplode("ends").alias("place", "code")
            ).groupBy("walker", "code")
            yield by_destination.agg(
                expr("sum(mass * chances[place]) AS mass"),
                F.count("waits").alias("waiting"),
            )

    # Re-injecting the seed mass before every step accumulates visits for all walk lengths in a single chain.
    state = initial
    for _ in range(steps - 1):
        state = materialize_compact(union_all(advance(state, initial)).drop("waiting"))
    visits = (
        part.filter("waiting = 0").withColumnRenamed("mass", "score")
        for part in advance(state, initial)
    )
    top_k = union_all(
        top_k_per_group(part, "walker", rounded_sort_key("score"), "code", k)
        for part in visits
    )
    return (
        join_lookup(materialize_compact(top_k), nodes, "code")
        .join(users, "walker")
        .select(*CELL_KEY, "score", "rank")
    )
