"""Aggregate item pairs over their shared users, the most expensive step of every model.

A self-join on the user would shuffle ``d * (d - 1)`` rows for a history of ``d`` items, and process
the longest history in a single task. This module avoids both problems:

* Ids are shuffled once, to encode users and items as integers. Later steps shuffle only the codes.
* Each cell (user-item row) is partitioned by item, together with the rest of its history as one
  array of bit-packed codes. The task that owns the item unpacks, aggregates and ranks its pairs,
  so the pairs themselves are not shuffled.
* A **long history** is split into blocks of bounded size, which are cross-joined over many tasks.
* A **hot item** has no owning task, to avoid skew. Its pairs are pre-aggregated map-side, and only
  the partial sums are shuffled, by pair.
* A caller that only needs top-k lists selects the **leaders** (top candidates) of each long history.
  Each rare non-leader item is then paired with just the leaders of its longest histories. The rest
  of those histories is only probed, to complete the sums of pairs generated by other users. The
  cost of a very long history is therefore linear rather than quadratic, even where several overlap.

All returned sums are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_repeat,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    log,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from coplay.functions.bits import pack_bits, unpack_bits
from coplay.functions.hashing import bucket
from coplay.operators.joins import (
    fits_broadcast,
    hash_bucket_count,
    join_by_hash,
    join_lookup,
    join_salted,
    split_hot_keys,
    task_count,
    union_all,
)
from coplay.operators.ranking import top_k_per_group, with_ordered_codes
from coplay.settings import ExecutionLimits
from coplay.sources.scratch import materialize, materialize_compact

CELL_KEY = ["user_id", "item_id"]
PAIR_KEY = ["driver_item_id", "also_item_id"]

Products = Mapping[str, tuple[str, str]]
Selection = Callable[[DataFrame], DataFrame]

# An item probes a long history, instead of unpacking it, if the history's length is at least this many times
# the item's user count. Unpacking it for all other items then costs at most this many rows per cell of the table.
_PROBE_RATIO = 8

# Histories that are probed together form a tier. The first tier holds the few longest, regardless of length;
# beyond those, the lengths within a tier differ by at most a factor of _TIER_RATIO.
_GIANTS = 6
_TIER_RATIO = 8.0

# One packing task can feed this many aggregation tasks and still sort its shuffle output in memory.
_PACKING_RATIO = 16

# Input files per task when computing item totals. Larger partitions mean fewer copies of each id are shuffled.
_TOTALLING_RATIO = 8

# Packed codes are zero-padded to a multiple of this many words, because rows of equal length compress better.
_WORD_STEP = 4

# Per-item user counts are broadcast in arrays ("pages") of this many consecutive codes.
_PAGE_SIZE = 256

# Memory overhead of a broadcast row in bytes, excluding its id.
_ROW_BYTES = 40

# Caps the broadcast list of hot items that are salted in the decode join.
_MAX_HOT_ITEMS = 1000


def no_leaders(cells: DataFrame) -> DataFrame:
    """Select no leaders, for callers that do not need pairs with a single shared user."""
    return cells.limit(0)


def leaders_by_weight(k: int, weight: str | None = None) -> Selection:
    """Build a leader selector for top-k lists ranked by a sum: the top ``k + 1`` by weight, to allow for self-pairs."""
    return lambda cells: top_k_per_group(
        cells, "user_id", weight or lit(1), "item_id", k + 1
    )


def can_reach_top_k(k: int) -> Column:
    """Build a predicate for ``keep`` that rejects pairs whose only shared user has ``k`` higher-ranked items."""
    return (col("shared_users") > 1) | (col("place") <= k)


def ascending(pairs: DataFrame) -> DataFrame:
    """Deduplicate symmetric pairs, smaller id first. Used as ``keep``, Spark applies this filter before aggregating."""
    return pairs.filter(col("driver_item_id") < col("also_item_id"))


def _materialize_by_user(rows: DataFrame, fold: Selection) -> DataFrame:
    """Apply ``fold``, add ``user_code`` and ``history_size`` (both null for a null user) and materialize the result."""

    def build_user_columns(code: Column, size: Column) -> dict[str, Column]:
        has_user = col("user_id").isNotNull()
        return {"user_code": when(has_user, code), "history_size": when(has_user, size)}

    regular_rows, hot_rows, num_tasks = split_hot_keys(rows, "user_id")
    window = Window.partitionBy("user_id")
    cells = fold(regular_rows.repartition(num_tasks, "user_id")).withColumn(
        "user_code", monotonically_increasing_id()
    )
    cells = cells.withColumns(
        build_user_columns(
            F.min("user_code").over(window), count("item_id").over(window)
        )
    )
    if hot_rows is not None:
        hot_cells = materialize(fold(hot_rows))
        sizes = hot_cells.groupBy("user_id").agg(count("item_id").alias("history_size"))
        users = materialize(
            sizes.withColumns(
                build_user_columns(
                    -1 - monotonically_increasing_id(), col("history_size")
                )
            )
        )
        cells = cells.unionByName(hot_cells.join(broadcast(users), "user_id", "left"))
    return materialize_compact(cells)


@dataclass(frozen=True)
class HistoryStats:
    """Size statistics for a set of user histories.

    Attributes:
        users: Number of distinct non-null users.
        baskets: Number of those users with at least one non-null item.
        items: Number of distinct non-null items.
        id_bytes: Total length of the item ids in bytes.
        cells: Number of cells with both ids non-null.
        longest: Number of items in the longest history.
        widest: Maximum user count of any item.
        fan_out: Maximum total length of the histories that contain any one item.
        pairs: Number of ordered pairs of cells within a history, summed over all histories.
    """

    users: int
    baskets: int
    items: int
    id_bytes: int
    cells: int
    longest: int
    widest: int
    fan_out: int
    pairs: float


class Histories:
    """One row ("cell") per ``user_id, item_id``, with any non-null weight columns, materialized once for reuse.

    Args:
        rows: Input cells. Those with a null id count toward totals, but form no pairs.
        item_totals: Named per-item aggregates to include in :attr:`items`.
        fold: Aggregates ``rows`` into cells, if needed. Grouping by user and item adds no shuffle here.
        other_items: Rows whose ``item_id`` gets a code even if it has no cell, for encoding pairs from other sources.

    Attributes:
        cells: The cells with both ids non-null.
        coded_cells: The same cells with the user's integer code as ``user_id``, plus ``history_size``.
    """

    def __init__(
        self,
        rows: DataFrame,
        item_totals: Sequence[Column] = (),
        fold: Selection = lambda cells: cells,
        other_items: DataFrame | None = None,
    ) -> None:
        self._limits = ExecutionLimits.of(rows.sparkSession)
        self._item_totals = item_totals
        self._other_items = other_items
        self._rows = _materialize_by_user(rows, fold)
        valid_cells = self._rows.filter(
            col("user_code").isNotNull() & col("item_id").isNotNull()
        )
        self.cells = valid_cells.drop("user_code", "history_size")
        self.coded_cells = valid_cells.withColumn("user_id", col("user_code")).drop(
            "user_code"
        )

    @cached_property
    def items(self) -> DataFrame:
        """One row per item, with ``item_users``, the item totals and an order-preserving integer ``code``.

        ``fan_out`` is the total length of the histories that contain the item.
        """
        parallelism = self._rows.sparkSession.sparkContext.defaultParallelism
        rows = self._rows.coalesce(
            max(parallelism, len(self._rows.inputFiles()) // _TOTALLING_RATIO)
        )
        if self._other_items is not None:
            rows = union_all([rows, self._other_items.select("item_id")])
        by_item = rows.filter(col("item_id").isNotNull()).groupBy("item_id")
        size_aggs = count("user_code").alias("item_users"), F.sum("history_size").alias(
            "fan_out"
        )
        return with_ordered_codes(
            by_item.agg(*size_aggs, *self._item_totals), "item_id"
        )

    @property
    def users(self) -> DataFrame:
        """The ``user_code, user_id`` mapping for every user."""
        return (
            self._rows.filter(col("user_code").isNotNull())
            .select("user_code", "user_id")
            .distinct()
        )

    @property
    def coded_users(self) -> DataFrame:
        """Each cell's user code as ``user_id``, including cells with a null item. Much cheaper to shuffle than ids."""
        return self._rows.select(col("user_code").alias("user_id"))

    @property
    def audiences(self) -> DataFrame:
        """User counts (``item_id, item_users``) for every item with at least one user."""
        return self.items.filter(col("item_users") > 0).select("item_id", "item_users")

    @cached_property
    def shape(self) -> HistoryStats:
        """Size statistics used to plan partitioning."""
        size = col("history_size")
        sizes = (
            self._rows.filter(col("user_code").isNotNull())
            .select("user_code", size)
            .distinct()
        )
        user_stats = sizes.agg(
            count("*").alias("users"),
            count_if(size > 0).alias("baskets"),
            F.sum(size).alias("cells"),
            F.max(size).alias("longest"),
            F.sum(F.pow(size, 2)).alias("pairs"),
        )
        item_stats = self.items.agg(
            count("*").alias("items"),
            F.sum(octet_length(col("item_id").cast("string"))).alias("id_bytes"),
            F.max("item_users").alias("widest"),
            F.max("fan_out").alias("fan_out"),
        )
        stats = user_stats.collect()[0].asDict() | item_stats.collect()[0].asDict()
        return HistoryStats(**{name: value or 0 for name, value in stats.items()})

    @property
    def is_long(self) -> Column:
        """Whether a row of :attr:`coded_cells` belongs to a history longer than one block."""
        return col("history_size") > self._limits.history_block

    @property
    def long_cells(self) -> DataFrame | None:
        """The :attr:`coded_cells` of the long histories; ``None`` if there are none."""
        return (
            self.coded_cells.filter(self.is_long)
            if self.shape.longest > self._limits.history_block
            else None
        )

    def tasks(self, num_rows: float) -> int:
        """Return the number of tasks to use for ``num_rows`` unpacked rows."""
        return task_count(self.cells.sparkSession, num_rows)

    def pair_sums(
        self,
        products: Products | None = None,
        *,
        min_users: int = 1,
        drivers: DataFrame | None = None,
        involving: Column | None = None,
        carry: Mapping[str, Column] | None = None,
        leaders: Selection | None = None,
        top_k: bool = False,
        audiences: bool = False,
        also_totals: Sequence[str] = (),
        keep: Selection | None = None,
        coded: bool = False,
    ) -> DataFrame:
        """Return one row of aggregates per ordered pair of distinct items that share a user.

        The columns are ``driver_item_id``, ``also_item_id``, their user counts ``driver_users`` and
        ``also_users``, the number of ``shared_users``, the products and any pass-through columns.

        Args:
            products: Maps an output column to ``(x, y)``. The column is the sum, over the shared users,
                of weight ``x`` of the driver item's cell times weight ``y`` of the also item's cell.
            min_users: Items with fewer users are excluded from both sides.
            drivers: One row per ``item_id`` to compute pairs for. Its other columns are passed through.
            involving: Two cells are only paired if at least one of them meets this condition.
            carry: Extra output columns, computed once per driver item from :attr:`items`.
            leaders: Selects the leaders from :attr:`long_cells`. A pair may then be pruned if it has one
                shared user, whose history is long, and neither item is among that history's leaders.
            top_k: Also prune pairs that several long histories share. Items with the same weights
                in the same long histories are interchangeable there, so each such group is passed
                to ``leaders`` as a separate history.
            audiences: Make ``also_users`` available to ``keep``.
            also_totals: Totals of the also item to make available to ``keep``, as ``also_<name>``.
            keep: Ranks or filters the sums in the partitions that compute them. Its input has codes
                instead of ids, plus ``place``: the minimum 0-based index of the also item in a shared
                user's history, sorted by weight descending and then by id. ``place`` is a lower bound.
            coded: Return the output of ``keep`` undecoded: codes instead of ids, and no per-item user counts.
        """
        num_pairs = self.shape.pairs - (self.shape.longest**2 if leaders else 0)
        num_tasks = self.tasks(num_pairs)
        num_pack_tasks = self.tasks(num_pairs / _PACKING_RATIO)
        items, carry_columns = self._item_plan(min_users, drivers, carry or {})
        items, all_owned = self._mark_owned(items, num_tasks)
        metrics = {"also_users": "item_users"} if audiences else {}
        metrics |= {f"also_{name}": name for name in also_totals}
        aggregator = _PairAggregator(
            products or {},
            involving,
            metrics,
            self._pages([*metrics.values()]),
            self.shape.items,
        )

        probes, tiles = None, []
        if self.long_cells is not None:
            long_cells = join_lookup(self.long_cells, items, "item_id")
            if leaders:
                probes = _HistoryProbes(
                    long_cells.withColumn("_tier", self._tier(top_k)),
                    aggregator,
                    leaders,
                )
                if not probes.broadcast:
                    items, all_owned = probes.disown(items), False
                tiles = [
                    self._tiles(*sides, aggregator, num_pack_tasks)
                    for sides in probes.meetings()
                ]
            else:
                long_cells = materialize(long_cells)
                tiles = [
                    self._tiles(long_cells, long_cells, aggregator, num_pack_tasks)
                ]
        short_cells = self.coded_cells.filter(~self.is_long & (col("history_size") > 1))
        if aggregator.packs_figures:
            short_cells = join_lookup(short_cells, items, "item_id")
        else:
            short_cells = self._with_code(short_cells, items, "_drives", "_owned")
        short_cells = aggregator.pack(
            short_cells.repartition(num_pack_tasks, "user_id"), "user_id"
        )
        short_cells = short_cells.select(inline("_cells"), *aggregator.arrays).filter(
            "_drives"
        )
        packed = union_all(
            part.select(*aggregator.own, *aggregator.arrays)
            for part in (short_cells, *tiles)
        )

        def join_carry_columns(
            totals: DataFrame, condition: str, strategy: str
        ) -> DataFrame:
            lookup = (
                items.filter(condition)
                .filter("_drives")
                .select(col("code").alias("driver_item_id"), *carry_columns)
            )
            return (
                totals.join(lookup.hint(strategy), "driver_item_id")
                if carry_columns
                else totals
            )

        # Sorting by item improves memory locality for the aggregation and any later sort.
        by_item = (
            packed.filter("_owned")
            .repartition(num_tasks, "code")
            .sortWithinPartitions("code")
        )
        owned_sums = join_carry_columns(
            aggregator.total(aggregator.unpack(by_item, shuffled=True)),
            "_owned",
            "shuffle_hash",
        )
        parts = [
            probes.complete(owned_sums) if probes and probes.broadcast else owned_sums
        ]
        if not all_owned:
            # Hot items are few enough to broadcast, but disown() may have marked any number of items as unowned.
            strategy = "merge" if probes and not probes.broadcast else "broadcast"
            # Sort by item and zero out `place` so that adjacent partial sums differ mostly in the partner's code.
            pair_rows = aggregator.unpack(
                packed.filter("NOT _owned").sortWithinPartitions("code")
            ).withColumn("place", lit(0))
            unowned_sums = join_carry_columns(
                aggregator.total(pair_rows), "NOT _owned", strategy
            )
            parts.append(probes.complete(unowned_sums) if probes else unowned_sums)
        filtered_parts = (
            (keep(part) if keep else part).drop("place", *metrics) for part in parts
        )
        return (
            union_all(filtered_parts)
            if coded
            else self.decode(*filtered_parts, every_pair=not top_k)
        )

    def decode(self, *parts: DataFrame, every_pair: bool = False) -> DataFrame:
        """Union encoded pairs, replace their codes with ids and add the counts ``driver_users`` and ``also_users``.

        Hash joins avoid sorting and spilling the pairs. With ``every_pair``, the pair table is so much
        larger than the item table that a much higher broadcast threshold is worthwhile.
        """
        lookup = self.items.select("code", "item_id", "item_users")
        limits = self._limits
        shape = self.shape
        fits_limit = (
            limits.broadcast_bytes >= 0
            and shape.id_bytes + _ROW_BYTES * shape.items <= limits.broadcast_id_bytes
        )
        strategy = (
            "broadcast"
            if (every_pair and fits_limit) or fits_broadcast(lookup)
            else "shuffle_hash"
        )
        driver_items, also_items = (
            lookup.toDF("_code", f"{side}_item_id", f"{side}_users")
            for side in ("driver", "also")
        )
        pairs = union_all(
            part.withColumnRenamed("driver_item_id", "_code").join(
                driver_items.hint(strategy), "_code"
            )
            for part in parts
        )
        pairs = pairs.drop("_code").withColumnRenamed("also_item_id", "_code")
        hot_items = None if strategy == "broadcast" else self._crowded_items()
        if hot_items is None:
            decoded = pairs.join(also_items.hint(strategy), "_code")
        else:
            decoded = join_salted(
                pairs, also_items, "_code", hot_items, strategy=strategy
            )
        return decoded.select(*PAIR_KEY, *decoded.drop(*PAIR_KEY, "_code").columns)

    def _crowded_items(self) -> DataFrame | None:
        """Return salt bucket counts (``code, pieces``) for items that may exceed the per-key row limit, or ``None``.

        A popular item appears in nearly every list. Its partner count is bounded by its fan-out and the item count.
        """
        limit = self._limits.rows_per_key
        if min(self.shape.fan_out, self.shape.items) <= limit:
            return None
        hot_items = (
            self.items.filter(col("fan_out") > limit)
            .orderBy(desc("fan_out"), "code")
            .limit(_MAX_HOT_ITEMS)
        )
        num_salts = ceil(least("fan_out", lit(self.shape.items)) / limit)
        return hot_items.select(
            "code", least(num_salts, lit(self.tasks(self.shape.items))).alias("pieces")
        )

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace ``item_id`` with its code, for rows whose item is in :attr:`items`."""
        return (
            self._with_code(rows, self.items)
            .withColumn("item_id", col("code"))
            .select(*rows.columns)
        )

    def encode_pairs(self, pairs: DataFrame) -> DataFrame:
        """Replace both ids of stored pairs with their codes from :attr:`items`. Pairs with a null id are dropped."""
        for side in PAIR_KEY:
            pairs = self.encode(
                pairs.withColumnRenamed(side, "item_id")
            ).withColumnRenamed("item_id", side)
        return pairs

    def _with_code(self, cells: DataFrame, items: DataFrame, *flags: str) -> DataFrame:
        """Join cells to a subset of :attr:`items`, adding the item's ``code`` and boolean ``flags``."""
        return join_by_hash(
            cells, items.select("item_id", "code", *flags), "item_id", self._shelves
        )

    @cached_property
    def _shelves(self) -> int | None:
        return hash_bucket_count(self.items, "item_id")

    def _mark_owned(self, items: DataFrame, num_tasks: int) -> tuple[DataFrame, bool]:
        """Flag items whose cells and partners fit in one task as ``_owned``, and report whether all items do."""
        # A partial sum costs as much as several packed codes, so an item's user count is not treated as skew
        # until it exceeds the average size of a shuffle partition.
        num_partitions = int(
            items.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        max_users = max(
            self._limits.hot_item_users,
            self.shape.cells // min(num_tasks, num_partitions),
        )
        max_pairs = max(self._limits.hot_item_pairs, self.shape.cells // num_tasks)
        is_owned = (col("item_users") <= max_users) & (col("fan_out") <= max_pairs)
        return (
            items.withColumn("_owned", is_owned),
            self.shape.widest <= max_users and self.shape.fan_out <= max_pairs,
        )

    def _pages(self, columns: Sequence[str]) -> DataFrame | None:
        """Collect :attr:`items` columns into code-ordered arrays (``_page, _paged_<name>``), if they can be broadcast."""
        limits, shape = self._limits, self.shape
        can_broadcast = (
            limits.broadcast_bytes >= 0
            and shape.items <= limits.broadcast_audiences
            and shape.widest < 2**31
        )
        if not (columns and can_broadcast):
            return None
        sorted_items = sort_array(collect_list(struct("code", *columns)))
        items = self.items.withColumn("item_users", col("item_users").cast("int"))
        page_arrays = (sorted_items[name].alias(f"_paged_{name}") for name in columns)
        return items.groupBy(expr(f"code div {_PAGE_SIZE} AS _page")).agg(*page_arrays)

    def _tier(self, group_by_size: bool) -> Column:
        """Assign tiers to :attr:`long_cells`, lower for longer histories; one per history unless ``group_by_size``."""
        size = col("history_size")
        if not group_by_size:
            return struct(-size, "user_id")
        longest_histories = (
            self.long_cells.select("user_id", size)
            .distinct()
            .orderBy(size.desc())
            .limit(_GIANTS)
        )
        size_cutoff = longest_histories.agg(F.min(size)).first()[0]
        return when(size >= size_cutoff, 0).otherwise(
            floor(log(_TIER_RATIO, self.shape.longest / size))
        )

    def _item_plan(
        self, min_users: int, drivers: DataFrame | None, carry: Mapping[str, Column]
    ) -> tuple[DataFrame, list[str]]:
        """Return the item lookup table to join to the cells, and the names of the pass-through columns."""
        items = self.items.filter(col("item_users") >= min_users).withColumns(
            dict(carry)
        )
        if drivers is None:
            return items.withColumn("_drives", lit(True)), list(carry)
        flagged = items.join(
            drivers.withColumn("_drives", lit(True)), "item_id", "left"
        )
        return materialize(flagged), [*carry, *drivers.drop("item_id").columns]

    def _tiles(
        self,
        cells: DataFrame,
        partners: DataFrame,
        aggregator: _PairAggregator,
        num_tasks: int,
    ) -> DataFrame:
        """Join each driver cell to every block of its history's ``partners``, with each block packed into arrays."""

        def count_blocks(rows: DataFrame, count_column: str) -> DataFrame:
            num_blocks = ceil(count("*") / self._limits.history_block).cast("int")
            return rows.groupBy("user_id").agg(num_blocks.alias(count_column))

        def explode_block_ids(count_column: str) -> Column:
            return explode(sequence(lit(0), col(count_column) - 1))

        cells = aggregator.mark(cells.filter("_drives"))
        block_counts = materialize(
            count_blocks(cells, "_froms").join(
                count_blocks(partners, "_tos"), "user_id"
            )
        )
        drivers = join_lookup(cells, block_counts, "user_id").withColumn(
            "_from", bucket(col("_froms"), "code")
        )
        blocks = join_lookup(partners, block_counts, "user_id").withColumn(
            "_to", bucket(col("_tos"), "code")
        )
        blocks = aggregator.pack(blocks, "user_id", "_froms", "_to")

        # A tile pairs one block of driver cells with one block of partners, so its size is bounded.
        tile_key = ["user_id", "_from", "_to"]
        blocks = blocks.select(
            "user_id",
            explode_block_ids("_froms").alias("_from"),
            "_to",
            *aggregator.arrays,
        )
        return (
            drivers.withColumn("_to", explode_block_ids("_tos"))
            .repartition(num_tasks, *tile_key)
            .join(blocks.hint("merge"), tile_key)
        )


class _PairAggregator:
    """Packs, unpacks and aggregates the columns for one call to :meth:`Histories.pair_sums`.

    The also items' ``metrics`` are looked up in broadcast ``pages`` if available, and packed with the cells otherwise.

    Attributes:
        own: The columns that describe the cell itself.
        arrays: The columns that hold its partners.
    """

    def __init__(
        self,
        products: Products,
        involving: Column | None,
        metrics: Mapping[str, str],
        pages: DataFrame | None,
        num_items: int,
    ) -> None:
        self.products = products
        self.involving = involving
        self.figures = metrics
        self.pages = pages
        self.packs_figures = bool(metrics) and pages is None
        self.driver_weights = sorted({x for x, _ in products.values()})
        self.partner_weights = sorted({y for _, y in products.values()})
        self._code_bits = max(8, num_items.bit_length())
        self._code_type = "int" if num_items < 2**31 else "long"
        self._values = [
            *self.partner_weights,
            *(metrics.values() if self.packs_figures else []),
        ]
        self._parts = [*self._values, "size", "bits", "code"]
        self._kinds = ["_packed"] if involving is None else ["_packed", "_involved"]
        self.own = [
            "code",
            "_owned",
            *self.driver_weights,
            *([] if involving is None else ["_involves"]),
        ]
        self.arrays = [
            f"{prefix}_{part}" for prefix in self._kinds for part in self._parts
        ]

    def mark(self, cells: DataFrame) -> DataFrame:
        """Add the ``_involves`` flag if an ``involving`` condition is set."""
        return (
            cells
            if self.involving is None
            else cells.withColumn("_involves", self.involving)
        )

    def pack(self, cells: DataFrame, *block_key: str) -> DataFrame:
        """Pack each block into one row: its ``_cells``, plus parallel code and weight arrays, highest weight first.

        Blocks are sorted by size so that adjacent rows differ mostly in their codes and the rest compresses well.
        """
        sort_keys = [(-col(y)).alias(f"_minus_{y}") for y in self.partner_weights]
        cell_struct = struct(
            *sort_keys, *dict.fromkeys([*self.own, *self._values, "_drives"])
        )
        blocks = (
            self.mark(cells)
            .groupBy(*block_key)
            .agg(sort_array(collect_list(cell_struct)).alias("_cells"))
        )
        for prefix in self._kinds:
            members = (
                col("_cells")
                if prefix == "_packed"
                else F.filter("_cells", lambda cell: cell["_involves"])
            )
            blocks = blocks.withColumns(
                {
                    f"{prefix}_{field}": members[field]
                    for field in ("code", *self._values)
                }
            )
            compact_columns = {f"{prefix}_size": F.size(f"{prefix}_code")}
            # The first weight array is sorted, so truncate it after the first occurrence of its minimum.
            for name in (f"{prefix}_{y}" for y in self.partner_weights[:1]):
                min_position = array_position(name, try_element_at(name, lit(-1)))
                compact_columns[name] = F.slice(name, 1, min_position.cast("int"))
            blocks = blocks.withColumns(compact_columns)
        blocks = blocks.sortWithinPartitions(
            "_packed_size", *(f"_packed_{y}" for y in self.partner_weights[:1])
        )
        return blocks.withColumns(
            {f"{prefix}_bits": self._padded_bits(prefix) for prefix in self._kinds}
        )

    def _padded_bits(self, prefix: str) -> Column:
        padding = pmod(
            -ceil(col(f"{prefix}_size") * self._code_bits / 64), lit(_WORD_STEP)
        ).cast("int")
        return concat(
            pack_bits(f"{prefix}_code", self._code_bits),
            array_repeat(lit(0).cast("long"), padding),
        )

    def unpack(self, packed: DataFrame, shuffled: bool = False) -> DataFrame:
        """Explode to one row per cell and partner, with the partner's code and weights as ``_also_<name>``.

        Only ``shuffled`` cells use the bit-packed codes. Spark prunes whichever representation is unused.
        """
        if self.involving is not None:
            packed = packed.withColumns(
                {
                    f"_packed_{part}": expr(
                        f"if(_involves, _packed_{part}, _involved_{part})"
                    )
                    for part in self._parts
                }
            )
        if shuffled:
            slots = packed.withColumn(
                "_packed_code_slots", array_repeat(lit(0), "_packed_size")
            )
            rows = slots.select(
                *packed.columns,
                posexplode("_packed_code_slots").alias("place", "_blank"),
            )
            code = unpack_bits("_packed_bits", "place", self._code_bits)
            rows = rows.withColumn("_also_code", code.cast(self._code_type))
        else:
            rows = packed.select(
                "*", posexplode("_packed_code").alias("place", "_also_code")
            )
        values = {
            f"_also_{y}": expr(f"_packed_{y}[least(place, size(_packed_{y}) - 1)]")
            for y in self._values
        }
        return rows.withColumns(values).drop(*self.arrays)

    def total(self, pair_rows: DataFrame) -> DataFrame:
        """Aggregate by pair of codes. Metrics in ``pages`` are joined last to keep them out of the partial sums."""
        aggs = [
            F.sum(col(x) * col(f"_also_{y}")).alias(name)
            for name, (x, y) in self.products.items()
        ]
        aggs += [
            F.max(f"_also_{y}").alias(name)
            for name, y in self.figures.items()
            if self.packs_figures
        ]
        pair_key = col("code").alias("driver_item_id"), col("_also_code").alias(
            "also_item_id"
        )
        totals = (
            pair_rows.filter(col("code") != col("_also_code"))
            .groupBy(*pair_key)
            .agg(count("*").alias("shared_users"), F.min("place").alias("place"), *aggs)
        )
        if self.pages is None:
            return totals
        metrics = (
            expr(f"_paged_{y}[int(also_item_id % {_PAGE_SIZE})] AS {name}")
            for name, y in self.figures.items()
        )
        join_condition = expr(f"also_item_id div {_PAGE_SIZE} = _page")
        return totals.join(broadcast(self.pages), join_condition, "left").select(
            *totals.columns, *metrics
        )


class _HistoryProbes:
    """Uses lookups to avoid unpacking long histories for rare items.

    A rare item's ``_anchors`` are its cells in the first tier of histories in which it is not a leader.
    An anchor is paired only with its history's leaders. Its contribution to any other pair is looked up
    after that pair has been generated elsewhere.

    Attributes:
        broadcast: Whether the long histories have few enough cells to broadcast. Otherwise the pairs
            of items with anchors go through a sort-merge join, and those items have no owning task.
    """

    def __init__(
        self, long_cells: DataFrame, aggregator: _PairAggregator, leaders: Selection
    ) -> None:
        if aggregator.involving is not None:
            raise ValueError("leaders and involving cannot be combined")
        self.sums = aggregator
        tier_window = Window.partitionBy("code", "_tier")
        fingerprint = bit_xor(xxhash64("user_id", *aggregator.partner_weights)).over(
            tier_window
        )
        cells = materialize(
            long_cells.withColumn(
                "_kind", when(count("*").over(tier_window) > 1, fingerprint)
            )
        )
        leader_keys = leaders(
            cells.withColumn("user_id", struct("user_id", "_kind"))
        ).select("user_id.user_id", "item_id")
        flagged = cells.join(
            leader_keys.distinct().withColumn("_leads", lit(True)), CELL_KEY, "left"
        ).fillna({"_leads": False})

        should_probe = (
            col("_drives")
            & ~col("_leads")
            & (col("history_size") >= _PROBE_RATIO * col("item_users"))
        )
        first_tier = F.min(when(should_probe, col("_tier"))).over(
            Window.partitionBy("code")
        )
        self.cells = materialize(
            flagged.withColumn(
                "_anchor",
                (should_probe & (col("_tier") == first_tier)).eqNullSafe(True),
            )
        )
        anchors = collect_list(struct("user_id", *aggregator.driver_weights)).alias(
            "_anchors"
        )
        self.anchors = self.cells.filter("_anchor").groupBy("code").agg(anchors)

        limits = ExecutionLimits.of(cells.sparkSession)
        self.broadcast = (
            limits.broadcast_bytes >= 0 and cells.count() <= limits.probed_cells
        )

    def disown(self, rows: DataFrame) -> DataFrame:
        """Set ``_owned`` to false for items with anchors. ``rows`` may hold items or long cells."""
        flagged = rows.join(
            self.anchors.select("code", lit(True).alias("_anchored")), "code", "left"
        )
        return flagged.withColumn("_owned", col("_owned") & isnull("_anchored")).drop(
            "_anchored"
        )

    def meetings(self) -> list[tuple[DataFrame, DataFrame]]:
        """Return ``(cells, partners)`` join inputs: anchors pair with leaders, other cells with the full history."""
        cells = self.cells if self.broadcast else materialize(self.disown(self.cells))
        return [
            (cells.filter("_anchor"), cells.filter("_leads")),
            (cells.filter("NOT _anchor"), cells),
        ]

    def complete(self, pairs: DataFrame) -> DataFrame:
        """Add the skipped contributions of anchors and non-leaders to the output of :meth:`_PairAggregator.total`."""
        weights = struct("code", *self.sums.partner_weights)
        weights_by_user = map_from_entries(
            collect_list(struct("user_id", weights))
        ).alias("_follows")
        non_leaders = (
            self.cells.filter("NOT _leads").groupBy("code").agg(weights_by_user)
        )
        for side, lookup in zip(PAIR_KEY, (self.anchors, non_leaders)):
            lookup = lookup.withColumnRenamed("code", side).hint(
                "broadcast" if self.broadcast else "merge"
            )
            pairs = pairs.join(lookup, side, "left")

        def complete_sum(name: str) -> Column:
            def add_contribution(acc: Column, anchor: Column) -> Column:
                partner = try_element_at("_follows", anchor["user_id"])
                if name == "shared_users":
                    return acc + partner.isNotNull().cast("long")
                x, y = self.sums.products[name]
                return coalesce(acc + anchor[x] * partner[y], acc)

            can_probe = isnotnull("_anchors") & isnotnull("_follows")
            return when(
                can_probe, aggregate("_anchors", col(name), add_contribution)
            ).otherwise(col(name))

        totals = {
            name: complete_sum(name) for name in ("shared_users", *self.sums.products)
        }
        return pairs.withColumns(totals).drop("_anchors", "_follows")
