"""Remove exact and near-duplicate lines across a corpus.

1. Compute a MinHash signature over each line's character shingles and split it into LSH bands. Lines that
   match on a band share a bucket, and buckets with the same central line, their *pivot*, form a group.
2. Compare each line with its pivot by exact Jaccard similarity, and merge the matches with union-find.
   This is linear rather than quadratic in the group size.
3. Compare only the lines outside a group's largest component with its other lines, in tiles of bounded
   size. A small sample is probed first, to merge any other large cluster before all its pairs are compared.

No link between lines that share a bucket is missed, and every link is verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_join,
    array_size,
    broadcast,
    btrim,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    explode_outer,
    expr,
    greatest,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from coplay.functions.hashing import bucket
from coplay.llm.groups import find_roots, prefilter_by_key, union_find
from coplay.llm.line_matching import LineMatching
from coplay.llm.text import WHITE_SPACE, document_key
from coplay.operators.joins import find_hot_keys, join_lookup
from coplay.sources.scratch import materialize, releasing_shuffles, scratch_scope

# The 64-bit words of a parity bitmap that gives a lower bound on the distance between two lines.
_PARITY_COLUMNS = [f"parity_{i}" for i in range(16)]

# Unresolved lines probed per group in the first pass, and the growth factor for each later pass.
_PROBES_PER_GROUP = 32


def _lines(docs: DataFrame) -> DataFrame:
    """Return ``place, text, line`` for each non-blank line. ``line`` is a 64-bit hash of the trimmed text."""
    numbered = docs.select(document_key().alias("key"), "text").select(
        "key", posexplode_outer(split("text", "\n")).alias("number", "raw")
    )
    # Trimming scans the whole line, so only trim lines with leading or trailing whitespace.
    raw = col("raw")
    is_padded = greatest(
        *(
            predicate(space)
            for predicate in (raw.startswith, raw.endswith)
            for space in WHITE_SPACE
        )
    )
    text = when(is_padded, btrim(raw, lit(WHITE_SPACE))).otherwise(raw)
    trimmed = numbered.select(
        struct("key", "number").alias("place"), text.alias("text")
    )
    return trimmed.filter("text != ''").withColumn("line", xxhash64("text"))


def _candidate_groups(band_keys: DataFrame) -> DataFrame:
    """Return distinct ``pivot, line`` pairs. A bucket's pivot is its member with the most shared buckets."""
    members = band_keys.select("line", explode_outer("buckets").alias("bucket"))
    # Hot buckets are known to be shared, so exclude them from the window count to avoid skew.
    hot_keys = broadcast(
        materialize(find_hot_keys(members, "bucket").toDF("bucket", "pieces"))
    )
    counted = members.join(hot_keys, "bucket", "left_anti").withColumn(
        "n", count("*").over(Window.partitionBy("bucket"))
    )
    shared = (
        counted.filter("n > 1")
        .drop("n")
        .unionByName(members.join(hot_keys, "bucket", "left_semi"))
    )
    shared = materialize(
        shared.withColumn("n_shared", count("*").over(Window.partitionBy("line")))
    )
    pivots = materialize(
        shared.groupBy("bucket").agg(
            F.max(struct("n_shared", "line"))["line"].alias("pivot")
        )
    )
    return join_lookup(shared, pivots, "bucket").select("pivot", "line").distinct()


def _with_parity_bitmap(members: DataFrame, matching: LineMatching) -> DataFrame:
    """Add each line's shingle count as ``size``, and a parity bitmap in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the number of differing shingles.
    """
    shingle_sets = members.withColumn("shingles", matching.shingles("text"))
    shingles = shingle_sets.select(
        "pivot", "line", explode_outer("shingles").alias("shingle")
    )
    word_index = f"(shingle >> 6) & {len(_PARITY_COLUMNS) - 1}"
    bit_mask = "shiftleft(1L, int(shingle & 63))"
    parity_aggs = (
        expr(f"bit_xor(if({word_index} = {n}, {bit_mask}, 0L)) AS {name}")
        for n, name in enumerate(_PARITY_COLUMNS)
    )
    bitmaps = shingles.groupBy("pivot", "line").agg(
        count("*").alias("size"), *parity_aggs
    )
    return members.join(bitmaps.hint("merge"), ["pivot", "line"])


def _verified_links(
    probes: DataFrame, targets: DataFrame, matching: LineMatching, prefilter: Column
) -> DataFrame:
    """Return links ``a, b`` between the roots of similar lines that share a ``pivot`` and pass ``prefilter``.

    Each group's pairs are split into a grid of ``asking_cuts`` by ``cuts`` tiles. ``prefilter`` refers to
    the probe side as ``a`` and the target side as ``b``.
    """
    # Tiles are small but compute-heavy, so set the partition count explicitly to stop AQE from coalescing them.
    tile_keys = ["pivot", "asking_cuts", "cuts"]
    n_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def partition_by_tile(
        df: DataFrame, salt_col: str, replicate_col: str
    ) -> DataFrame:
        df = df.withColumn(salt_col, bucket(col(salt_col), "line"))
        df = df.withColumn(
            replicate_col, explode(sequence(lit(0), col(replicate_col) - 1))
        )
        return df.repartition(n_partitions, *tile_keys).withColumn(
            "shingles", matching.shingles("text")
        )

    total_size = size("a.shingles") + size("b.shingles")
    is_similar = matching.similar(
        total_size, total_size - 2 * size(array_intersect("a.shingles", "b.shingles"))
    )
    same_tile = [col(f"a.{name}") == col(f"b.{name}") for name in tile_keys]
    a = partition_by_tile(probes, "asking_cuts", "cuts").alias("a")
    b = partition_by_tile(targets, "cuts", "asking_cuts").alias("b")
    pairs = b.join(a.hint("merge"), [*same_tile, when(prefilter, is_similar)])
    return materialize(pairs.selectExpr("a.root AS a", "b.root AS b").distinct())


def _tile_count(n_lines: Column, matching: LineMatching) -> Column:
    return ceil(n_lines / matching.tile_lines).cast("int")


def _unresolved_members(members: DataFrame, forest: DataFrame) -> DataFrame:
    """Return the members of groups that span multiple components.

    Adds each member's ``root``, the root of the group's ``largest`` component, and the number of members
    outside that component as ``outsiders``.
    """
    with_roots = materialize(
        find_roots(members.drop("largest", "outsiders"), forest, "line", "root")
    )
    largest = F.max(struct("count", "root"))
    components = with_roots.groupBy("pivot", "root").count().groupBy("pivot")
    group_stats = components.agg(
        largest["root"].alias("largest"),
        (F.sum("count") - largest["count"]).alias("outsiders"),
    )
    return materialize(
        join_lookup(
            with_roots, materialize(group_stats.filter("outsiders > 0")), "pivot"
        )
    )


def _cross_component_links(
    unresolved: DataFrame, n_probes: int, matching: LineMatching
) -> DataFrame:
    """Find links by comparing about ``n_probes`` lines per group with all of the group's members.

    Probes are sampled from the lines outside the largest component. If there are at most ``n_probes``, all are used.
    """
    stride = ceil(col("outsiders") / n_probes)
    is_probe = expr("root != largest") & (bucket(stride, "line", "pivot") == 0)
    members = unresolved.withColumns(
        {
            "asks": is_probe,
            "asking_cuts": _tile_count(col("outsiders") / stride, matching),
        }
    )
    is_unique_pair = expr("if(b.asks, a.root < b.root, a.root != b.root)")
    min_distance = expr(
        " + ".join(f"bit_count(a.{name} ^ b.{name})" for name in _PARITY_COLUMNS)
    )
    prefilter = is_unique_pair & matching.similar(expr("a.size + b.size"), min_distance)
    return _verified_links(members.filter("asks"), members, matching, prefilter)


def _build_components(
    groups: DataFrame, texts: DataFrame, matching: LineMatching
) -> DataFrame:
    """Build the union-find forest that connects similar lines within each group."""
    sizes = groups.groupBy("pivot").agg(
        count("*").alias("n_lines"), _tile_count(count("*"), matching).alias("cuts")
    )
    members = materialize(
        join_lookup(groups, materialize(sizes), "pivot").join(texts, "line")
    )
    singletons = members.withColumns({"root": col("line"), "asking_cuts": lit(1)})
    pivots = singletons.filter("line = pivot")
    non_pivots = singletons.filter("line != pivot")
    forest = union_find(_verified_links(pivots, non_pivots, matching, lit(True)))

    unresolved = materialize(
        _with_parity_bitmap(
            _unresolved_members(non_pivots.filter("n_lines > 2"), forest), matching
        )
    )
    n_probes = _PROBES_PER_GROUP
    while True:
        forest = union_find(
            _cross_component_links(unresolved, n_probes, matching), forest
        )
        remaining = unresolved.filter(col("outsiders") > n_probes)
        if remaining.isEmpty():
            return forest
        unresolved = _unresolved_members(remaining, forest)
        n_probes = n_probes * _PROBES_PER_GROUP


def find_duplicate_lines(
    docs: DataFrame, matching: LineMatching = LineMatching()
) -> DataFrame:
    """Return the document ``key`` and zero-based ``number`` of every line except the first in its component."""
    lines = _lines(docs)
    with releasing_shuffles(docs.sparkSession), scratch_scope() as keep_result:
        with scratch_scope() as keep:
            band_keys = materialize(matching.band_keys(lines))
            groups = keep(_candidate_groups(band_keys))
            candidate_keys = groups.select("line").union(
                band_keys.filter("copies > 1").select("line")
            )
            candidates = keep(prefilter_by_key(lines, candidate_keys, "line"))

        forest = _build_components(
            groups, candidates.select("line", "text").dropDuplicates(["line"]), matching
        )
        occurrences = materialize(
            find_roots(candidates.drop("text"), forest, "line", "line")
        )
        first_seen = materialize(
            occurrences.groupBy("line").agg(F.min("place").alias("first"))
        )
        return keep_result(
            join_lookup(occurrences, first_seen, "line")
            .filter("place != first")
            .select("place.*")
        )


def deduplicate_lines(
    docs: DataFrame, matching: LineMatching = LineMatching()
) -> DataFrame:
    """Remove duplicate lines, returning ``doc_id, text, n_lines, removed`` for every input row.

    ``removed`` holds the zero-based numbers of the dropped lines. Text is split on line feeds, and lines of
    any length are compared after trimming whitespace. Each connected component of similar lines keeps its
    first line in the smallest ``doc_id`` (nulls last). Blank lines are always kept. Null text stays null and
    has zero lines, duplicate rows each get the result a single row would, and empty input returns no rows.
    """
    removals = (
        find_duplicate_lines(docs, matching)
        .groupBy("key")
        .agg(sort_array(collect_set("number")).alias("removed"))
    )
    # Most documents have a line removed, so this table grows with the corpus and must not be broadcast.
    joined = docs.select(document_key().alias("key"), "text").join(
        removals.hint("merge"), "key", "left"
    )
    split_docs = joined.select(
        "key.doc_id",
        split("text", "\n").alias("lines"),
        coalesce("removed", array().cast("array<int>")).alias("removed"),
    )
    retained_indices = array_except(
        sequence(lit(0), array_size("lines") - 1), "removed"
    )
    text = array_join(
        transform(retained_indices, lambda index: col("lines")[index]), "\n"
    )
    n_lines = coalesce(array_size("lines"), lit(0))
    return split_docs.select(
        "doc_id", text.alias("text"), n_lines.alias("n_lines"), "removed"
    )
