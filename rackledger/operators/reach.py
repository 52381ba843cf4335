"""Count the nodes reachable from groups of seed nodes in a directed graph, without enumerating them.

An Euler tour of a spanning forest assigns each node a range of positions that covers exactly its subtree. A group's
reachable set is then a few ranges: a chain, a tree or the dependents of a hub form one range regardless of size.
Only non-tree edges need to be traversed, and each iteration follows all that leave a group's ranges. A group that
reaches no new nodes in an iteration has converged and is excluded from later iterations.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    equal_null,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from rackledger.functions.numbers import zero_if_null
from rackledger.functions.text import ColumnOrName, as_column
from rackledger.operators.graph import (
    chain_lengths,
    checkpoint_iteration,
    min_reachable_values,
)
from rackledger.operators.ordered import (
    OrderedGroups,
    max_before,
    min_after,
    apply_per_group,
)
from rackledger.operators.relational import union_by_name
from rackledger.operators.skew import get_skew_threshold, skew_join
from rackledger.sources.storage import materialize, store_table

# The range join between ranges and edges uses bins (`cell`) whose widths are powers of 2 ** _LEVEL_BITS.
_LEVEL_BITS = 4


def count_reachable_nodes(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Count the distinct nodes reachable from the seeds of each `group`, including the seeds, as `reached`.

    `seeds` holds (`group`, `node`) pairs. `edges` holds distinct (`src`, `dst`) pairs with no self-loops.
    """
    nodes = union_by_name(
        seeds.select("node"), edges.select(explode(array("src", "dst")).alias("node"))
    ).distinct()
    ranges = store_table(
        _compute_subtree_ranges(
            store_table(_build_spanning_forest(nodes, edges), "forest")
        ),
        "ranges",
    )
    size = ranges.count() + edges.count()
    non_tree_edges = store_table(_exits(edges, ranges, size), "exits")
    reachable = skew_join(seeds, ranges, "node").select(
        "group", "low", "high", lit(True).alias("is_new")
    )
    converged_dfs = []
    for iteration in count():
        merged, has_new_ranges = checkpoint_iteration(
            _merged(reachable, "group", size), iteration, col("is_new")
        )
        converged_dfs.append(merged.filter("gains = 0"))
        if not has_new_ranges:
            break
        frontier = merged.filter("is_new").select(
            "group", struct("low", "high").alias("source")
        )
        outgoing = _merged(
            _find_outgoing_ranges(
                frontier.select("source").distinct(), non_tree_edges, size
            ),
            "source",
            size,
        ).drop("gains")
        next_ranges = skew_join(
            frontier, _checkpoint_if_large(outgoing, size), "source", "inner"
        ).drop("source")
        reachable = union_by_name(
            merged.filter("gains > 0").drop("gains").withColumn("is_new", lit(False)),
            next_ranges,
        )
    return (
        union_by_name(*converged_dfs)
        .groupBy("group")
        .agg(expr("sum(high - low + 1) div 2").alias("reached"))
    )


def _checkpoint_if_large(rows: DataFrame, size: int) -> DataFrame:
    """Checkpoint an intermediate result if the graph's `size` exceeds the skew threshold.

    This keeps skew detection from recomputing joins. Once few rows remain, it also lets Spark avoid shuffling
    the other side of a join.
    """
    return (
        store_table(rows, "step")
        if size > get_skew_threshold(rows.sparkSession)
        else rows
    )


def _build_spanning_forest(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `node` with a `parent` chosen from its predecessors, and `kin`, a hash of its predecessor set.

    The parent is the predecessor with the highest out-degree, so dependents fall under their hub. Cycles are broken.
    """
    incoming_edges = skew_join(edges, edges.groupBy("src").count(), "src").groupBy(
        col("dst").alias("node")
    )
    max_degree_parent = max_by("src", struct("count", "src")).alias("parent")
    parents = materialize(
        incoming_edges.agg(max_degree_parent, bit_xor(xxhash64("src")).alias("kin"))
    )
    parent_edges = parents.select(col("node").alias("src"), col("parent").alias("dst"))
    min_ancestors = min_reachable_values(
        parent_edges, parents.select("node", col("parent").alias("least_ancestor"))
    )
    acyclic_parent = when(col("least_ancestor") != col("node"), col("parent")).alias(
        "parent"
    )
    return nodes.join(parents.join(min_ancestors, "node"), "node", "left").select(
        "node", acyclic_parent, "kin"
    )


def _compute_subtree_ranges(forest: DataFrame) -> DataFrame:
    """Add each node's exit (`low`) and entry (`high`) positions in a single Euler tour of the forest.

    Siblings with the same `kin` are visited consecutively, so another node with edges to all of them reaches one range.
    """

    def build_visit(node: ColumnOrName, entering: bool) -> Column:
        return when(
            isnotnull(node),
            struct(as_column(node).alias("node"), lit(entering).alias("entering")),
        )

    order = ["kin", "node"]
    aggregates = {"sibling": min_after(struct(*order))}
    with_next_sibling = apply_per_group(
        forest, ["parent"], lambda rows, groups: groups.scan(rows, order, aggregates)
    )
    first_children = (
        forest.groupBy("parent").agg(F.min(struct(*order))).toDF("node", "child")
    )
    after_entry = coalesce(build_visit("child.node", True), build_visit("node", False))
    after_exit = coalesce(
        build_visit("sibling.node", True), build_visit("parent", False)
    )
    transitions = [
        struct(build_visit("node", entering).alias("src"), successor.alias("dst"))
        for entering, successor in ((True, after_entry), (False, after_exit))
    ]
    tour_edges = (
        with_next_sibling.join(first_children, "node", "left")
        .select(inline(array(*transitions)))
        .filter(isnotnull("dst"))
    )
    visits = chain_lengths(tour_edges).select("node.*", "length")
    low = zero_if_null(F.max(when(~col("entering"), col("length")))).alias("low")
    return forest.drop("kin").join(
        visits.groupBy("node").agg(low, F.max("length").alias("high")), "node"
    )


def _exits(edges: DataFrame, ranges: DataFrame, size: int) -> DataFrame:
    """Return each non-tree edge's source `position` and destination range, binned into one `cell` per `level`."""
    non_tree_edges = skew_join(
        edges, ranges.withColumnRenamed("node", "dst"), "dst"
    ).filter(~equal_null("src", "parent"))
    with_position = skew_join(
        non_tree_edges,
        ranges.select(col("node").alias("src"), col("low").alias("position")),
        "src",
    )
    levels = list(range(0, (2 * size).bit_length() + 1, _LEVEL_BITS))
    with_level = with_position.select(
        "position", "low", "high", explode(lit(levels)).alias("level")
    )
    return with_level.withColumn("cell", expr("shiftright(position, level)"))


def _find_outgoing_ranges(
    source_ranges: DataFrame, non_tree_edges: DataFrame, size: int
) -> DataFrame:
    """Return the destination ranges of edges that start inside each `source` range and lead outside it."""
    level = expr(
        f"int((length(bin(source.high - source.low)) - 1) div {_LEVEL_BITS} * {_LEVEL_BITS})"
    )
    cells = expr(
        "sequence(shiftright(source.low, level), shiftright(source.high, level))"
    )
    binned_ranges = _checkpoint_if_large(
        source_ranges.withColumn("level", level).withColumn("cell", explode(cells)),
        size,
    )
    edges_in_range = skew_join(
        non_tree_edges, binned_ranges, ["level", "cell"], "inner"
    ).filter("position BETWEEN source.low AND source.high")
    outgoing_edges = edges_in_range.filter("low < source.low OR high > source.high")
    return _checkpoint_if_large(
        outgoing_edges.select("source", "low", "high", lit(True).alias("is_new")), size
    )


def _merged(ranges: DataFrame, key: str, size: int) -> DataFrame:
    """Merge overlapping or adjacent ranges per `key`. A result `is_new` unless it equals an input not marked as new.

    `gains` is the number of new ranges for the key. The graph's `size` (nodes plus edges) is an upper bound on the
    number of ranges per key.
    """

    def merge_ranges(rows: DataFrame, groups: OrderedGroups) -> DataFrame:
        order = ["low", "high", "is_new"]
        with_running_max = groups.scan(rows, order, {"reach": max_before("high")})
        range_start = when(
            isnull("reach") | (col("low") > col("reach") + 1), col("low")
        )
        with_range_start = groups.scan(
            with_running_max.withColumn("opening", range_start),
            order,
            {"opened": max_before("opening")},
        )
        max_known_length = F.max(when(~col("is_new"), col("high") - col("low")))
        is_new = ~equal_null(max_known_length, F.max("high") - F.min("low"))
        grouped = with_range_start.groupBy(
            key, coalesce("opening", "opened").alias("start")
        )
        merged = grouped.agg(
            F.max("high").alias("high"), is_new.alias("is_new")
        ).withColumnRenamed("start", "low")
        return groups.with_total(merged, "gains", col("is_new").cast("int"))

    return apply_per_group(ranges, [key], merge_ranges, distinct=True, largest=size)
