"""Graph algorithms implemented as iterative joins and aggregations.

`edges` must contain distinct, non-null (`src`, `dst`) pairs with no self-loops. Every algorithm runs to convergence
regardless of graph depth and contracts the graph as it goes, so a chain of n edges takes about log n iterations.
Only `shortest_hops` materialises all reachable pairs; the others keep a few rows per edge.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import count
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    nullif,
    struct,
    try_add,
    when,
    xxhash64,
    zeroifnull,
)

from rackledger.operators.relational import union_by_name
from rackledger.operators.skew import get_skew_threshold, skew_join
from rackledger.sources.storage import materialize, store_table

# Tuning constants that trade iteration count against cost per iteration. They do not affect results.
_PASSES_PER_TABLE = 6
_HOPS_PER_CONTRACTION = 3
_JUMPS_PER_PASS = 3
_RANKINGS = 8
_JOIN_GROWTH = 4


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Reverse the direction of every edge."""
    return edges.select(col("dst").alias("src"), col("src").alias("dst"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge with its weakly connected `component`, identified by a representative node.

    Each iteration merges every node into the best-ranked nearby node and continues on the much smaller contracted graph.
    """
    mappings = []
    for iteration in count():
        mapping, _ = checkpoint_iteration(
            _find_best_ranked_neighbours(edges, seed=iteration), iteration
        )
        mappings.append(mapping)
        cross_edges = _join_endpoint_values(edges, mapping, "component").filter(
            col("_src") != col("_dst")
        )
        contracted = cross_edges.select(
            least("_src", "_dst").alias("src"), greatest("_src", "_dst").alias("dst")
        )
        edges, edge_count = checkpoint_iteration(contracted.distinct(), iteration)
        if not edge_count:
            break
    labels = mappings.pop()
    for mapping in reversed(mappings):
        joined = skew_join(mapping, labels.toDF("component", "_final"), "component")
        labels = joined.select(
            "node", coalesce("_final", "component").alias("component")
        )
    return labels


def _find_best_ranked_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    undirected = union_by_name(edges, reverse_edges(edges))
    best_label = min_by("component", xxhash64(lit(seed), "component")).alias(
        "component"
    )
    candidates = undirected.select(
        col("src").alias("node"), explode(array("src", "dst")).alias("component")
    )
    for _ in range(_HOPS_PER_CONTRACTION - 1):
        propagated = skew_join(
            undirected,
            candidates.groupBy(col("node").alias("src")).agg(best_label),
            "src",
            "inner",
        )
        candidates = propagated.select(
            explode(array("src", "dst")).alias("node"), "component"
        )
    return candidates.groupBy("node").agg(best_label)


def min_reachable_values(edges: DataFrame, values: DataFrame) -> DataFrame:
    """Return the minimum of each column of `values` over each `node` and all nodes reachable from it."""
    columns = [name for name in values.columns if name != "node"]
    # Each row records that `src` reaches these values and, unless `dst` is null, everything reachable from `dst`.
    initial_state = union_by_name(edges, values.withColumnRenamed("node", "src"))
    successor_aggs = [F.min(name).alias(f"_beyond_{name}") for name in columns]
    new_minimums = {name: least(name, f"_beyond_{name}") for name in columns}
    has_changed = bool_or(
        reduce(
            or_, [~value.eqNullSafe(col(name)) for name, value in new_minimums.items()]
        )
    )
    merge_aggs = [
        *[F.min(value).alias(name) for name, value in new_minimums.items()],
        has_changed.alias("_progress"),
    ]

    def step(rows: DataFrame) -> DataFrame:
        return (
            _aggregate_successors(rows, successor_aggs)
            .groupBy("src", nullif("_onward", "src").alias("dst"))
            .agg(*merge_aggs)
        )

    converged = _iterate_until_converged(initial_state, step)
    return converged.groupBy(col("src").alias("node")).agg(
        *[F.min(name).alias(name) for name in columns]
    )


def longest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return the `length` of the longest path from each `node` with an outgoing edge; null if it reaches a cycle."""
    # Each row records that `src` has a path of `longest` edges and, unless `dst` is null, one of `span` edges to `dst`.
    initial_state = edges.withColumns(
        {"longest": lit(1).cast("bigint"), "span": lit(1).cast("bigint")}
    )
    successor_aggs = [
        F.max("longest").alias("_longest"),
        F.max(when(isnotnull("dst"), col("span"))).alias("_span"),
    ]
    # Lengths around a cycle double every iteration. Overflowing to null is safe because they are never reported.
    merge_aggs = [
        F.max(greatest("longest", try_add("span", "_longest"))).alias("longest"),
        F.max(
            when(col("_exits") == 1, try_add("span", "_span")).otherwise(col("span"))
        ).alias("span"),
        bool_or(isnotnull("dst") & isnull("_onward")).alias("_progress"),
    ]

    def step(rows: DataFrame) -> DataFrame:
        return (
            _aggregate_successors(rows, successor_aggs)
            .groupBy("src", col("_onward").alias("dst"))
            .agg(*merge_aggs)
        )

    length = when(F.count("dst") == 0, F.max("longest"))
    return (
        _iterate_until_converged(initial_state, step)
        .groupBy(col("src").alias("node"))
        .agg(length.alias("length"))
    )


def chain_lengths(edges: DataFrame) -> DataFrame:
    """Compute `longest_path_lengths` for unbranched, acyclic chains, in half the iterations and without aggregation."""

    def step(rows: DataFrame) -> DataFrame:
        successors = rows.select("src", "dst", "length").toDF(
            "dst", "_onward", "_beyond"
        )
        jump_exprs = [
            col("_onward").alias("dst"),
            (col("length") + zeroifnull("_beyond")).alias("length"),
        ]
        for _ in range(_JUMPS_PER_PASS):
            rows = skew_join(rows, successors, "dst").select("src", *jump_exprs)
        return rows.withColumn("_progress", isnotnull("dst"))

    converged = _iterate_until_converged(
        edges.withColumn("length", lit(1).cast("bigint")), step
    )
    return converged.select(col("src").alias("node"), "length")


def _aggregate_successors(rows: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    """Join each row to aggregates over the rows of its `dst`, and add `_onward`, the next node to follow.

    Once its aggregates are propagated, a node with no outgoing edges needs no further visit and a node with exactly
    one is skipped by pointer jumping. Neither case adds a row.
    """
    summaries = rows.groupBy("src").agg(
        F.count("dst").alias("_exits"), F.max("dst").alias("_exit"), *aggregates
    )
    joined = skew_join(
        rows.filter(isnotnull("dst")), summaries.withColumnRenamed("src", "dst"), "dst"
    )
    next_node = when(col("_exits") > 1, col("dst")).otherwise(col("_exit"))
    return union_by_name(
        joined.withColumn("_onward", next_node), rows.filter(isnull("dst"))
    )


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Assign the same `component` to mutually reachable nodes. A node on no cycle is a singleton or is omitted.

    Under several random rankings, find each node's minimum forward-reachable and backward-reachable rank. If they are
    equal, the node is in the same component as the node with that rank. An edge whose endpoints get different ranks
    is on no cycle and is removed; the few unresolved edges are retried with new rankings.
    """
    nodes = edges.select(explode(array("src", "dst")).alias("node")).distinct()
    node_ids = materialize(nodes.withColumn("number", monotonically_increasing_id()))
    edges, edge_count = checkpoint_iteration(
        _join_endpoint_values(edges, node_ids, "number")
        .select("_src", "_dst")
        .toDF("src", "dst"),
        0,
    )
    components = node_ids.select("number", lit("").alias("component")).limit(0)
    for attempt in count():
        if not edge_count:
            return node_ids.join(components, "number").select("node", "component")
        ranks = store_table(_compute_bidirectional_ranks(edges, attempt), "ranks")
        components = union_by_name(
            components,
            ranks.filter(isnotnull("component")).select(
                col("node").alias("number"), "component"
            ),
        )
        unresolved = _join_endpoint_values(
            edges, ranks.filter(isnull("component")), "ranks"
        )
        edges, edge_count = checkpoint_iteration(
            unresolved.filter(col("_src") == col("_dst")).select("src", "dst"), attempt
        )


def _compute_bidirectional_ranks(edges: DataFrame, attempt: int) -> DataFrame:
    # Negative ids encode a reversed copy of the graph, so a single propagation covers both directions.
    mirrored = union_by_name(
        edges,
        edges.select(bitwise_not("dst").alias("src"), bitwise_not("src").alias("dst")),
    )
    node_id = greatest("node", bitwise_not("node"))
    rank_columns = [f"rank{position}" for position in range(_RANKINGS)]
    # For a fixed seed xxhash64 is a permutation of the 64-bit integers, so no two nodes share a rank.
    rank_exprs = [
        xxhash64(lit(f"{attempt}{name}"), node_id).alias(name) for name in rank_columns
    ]
    nodes = mirrored.select(explode(array("src", "dst")).alias("node")).distinct()
    min_ranks = min_reachable_values(mirrored, nodes.select("node", *rank_exprs))
    ranks_by_direction = min_ranks.groupBy(node_id.alias("node")).agg(
        max_by(struct(*rank_columns), "node").alias("ahead"),
        min_by(struct(*rank_columns), "node").alias("behind"),
    )
    forward = col("ahead")
    backward = col("behind")
    labels = {
        name: concat_ws(":", lit(f"{attempt}{name}"), forward[name])
        for name in rank_columns
    }
    matched_labels = [
        when(forward[name] == backward[name], label) for name, label in labels.items()
    ]
    return ranks_by_direction.select(
        "node",
        struct(forward, backward).alias("ranks"),
        coalesce(*matched_labels).alias("component"),
    )


def shortest_hops(edges: DataFrame) -> DataFrame:
    """Return the shortest path length in `hops` from each `src` to every other reachable node `dst`.

    Once all pairs up to some distance are known, those at exactly that distance are extended by known paths. This
    doubles the distance in a sparse graph; the join size is measured first, so a dense graph uses a shorter stride.
    Each iteration stores only new pairs. To keep plans small, all pairs are compacted while few, and periodically after.
    """
    paths, pair_count = checkpoint_iteration(edges.withColumn("hops", lit(1)), 0)
    latest_paths, distance = paths, 1
    for iteration in count(1):
        frontier = latest_paths.filter(col("hops") == distance).select(
            "src", col("dst").alias("via")
        )
        extensions = paths.withColumnRenamed("src", "via")
        stride = _max_hops_within_budget(
            frontier, extensions, _JOIN_GROWTH * pair_count
        )
        if not stride:
            return paths
        extended = skew_join(
            frontier, extensions.filter(col("hops") <= stride), "via", "inner"
        )
        candidates = extended.filter(col("src") != col("dst")).select(
            "src", "dst", col("hops") + distance
        )
        shortest = (
            paths.union(candidates)
            .groupBy("src", "dst")
            .agg(F.min("hops").alias("hops"))
        )
        should_compact = (
            pair_count <= get_skew_threshold(edges.sparkSession)
            or (iteration + 1) % (2 * _PASSES_PER_TABLE) == 0
        )
        latest_paths, stored_count = checkpoint_iteration(
            shortest if should_compact else shortest.filter(col("hops") > distance),
            iteration,
        )
        paths, pair_count = (
            (latest_paths, stored_count)
            if should_compact
            else (paths.union(latest_paths), pair_count + stored_count)
        )
        distance += stride


def _max_hops_within_budget(
    frontier: DataFrame, extensions: DataFrame, budget: int
) -> int:
    """Return the largest stride within `budget` joined rows: at least 1, or 0 if the frontier cannot be extended."""
    join_counts = skew_join(extensions, frontier.groupBy("via").count(), "via", "inner")
    stride = 0
    for hops, joined_rows in sorted(
        join_counts.groupBy("hops").agg(F.sum("count")).collect()
    ):
        budget -= joined_rows
        if stride and budget < 0:
            break
        stride = hops
    return stride


def _join_endpoint_values(edges: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join `column` from `nodes` onto both endpoints of each edge, as `_src` and `_dst`."""
    for endpoint in ("src", "dst"):
        edges = skew_join(
            edges,
            nodes.select(
                col("node").alias(endpoint), col(column).alias(f"_{endpoint}")
            ),
            endpoint,
            "inner",
        )
    return edges


def _iterate_until_converged(
    rows: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `step` repeatedly until no row has `_progress` set."""
    rows, progress_count = checkpoint_iteration(rows, 0)
    for iteration in count(1):
        if not progress_count:
            return rows
        rows, progress_count = checkpoint_iteration(
            step(rows), iteration, col("_progress")
        )


def checkpoint_iteration(
    rows: DataFrame, number: int, count_condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint an iteration to shared storage and, in the same job, count all rows or those matching `count_condition`.

    A checkpoint inherits the size estimate of its plan, and estimates multiply at every join until query planning
    itself becomes slow. Every few iterations a table is written instead, resetting the estimate to its actual size.
    """
    observation = Observation()
    observed = rows.observe(
        observation,
        (F.count("*") if count_condition is None else count_if(count_condition)).alias(
            "rows"
        ),
    )
    as_table = number % _PASSES_PER_TABLE == _PASSES_PER_TABLE - 1
    stored = store_table(observed, "graph") if as_table else materialize(observed)
    return stored, observation.get["rows"]
