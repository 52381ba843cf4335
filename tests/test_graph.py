"""Tests for graph algorithms against a breadth-first search reference, using one graph of edge-case topologies."""

import random
from collections import defaultdict
from functools import cache

import pytest

from rackledger.operators import graph, reach
from tests.support import assert_rows, frame

pytestmark = pytest.mark.side_by_side


def generate_edges():
    rng = random.Random(3)
    yield from ((f"chain{n}", f"chain{n + 1}") for n in range(70))
    yield from ((f"ring{n}", f"ring{(n + 1) % 40}") for n in range(40))
    yield from (
        (f"ladder{n}", f"ladder{n + step}") for n in range(12) for step in (1, 2)
    )
    yield from ((f"in{n}", "hub") for n in range(15))
    yield from (("hub", f"out{n}") for n in range(15))
    yield from (
        (f"any{rng.randrange(45)}", f"any{rng.randrange(45)}") for _ in range(60)
    )
    yield from [
        ("", "é"),
        ("é", ""),
        ("above", "ring3"),
        ("ring9", "between"),
        ("between", "é"),
        ("out1", "in1"),
    ]


EDGES = sorted({(src, dst) for src, dst in generate_edges() if src != dst})
NODES = sorted({node for edge in EDGES for node in edge})


@cache
def distances(start, directed=True):
    edges = EDGES if directed else EDGES + [(dst, src) for src, dst in EDGES]
    hops_by_node, frontier, hops = {}, {start}, 0
    while frontier:
        hops_by_node |= dict.fromkeys(frontier, hops)
        frontier, hops = {
            dst for src, dst in edges if src in frontier
        } - hops_by_node.keys(), hops + 1
    return hops_by_node


def find_strong_component(node):
    return frozenset(other for other in distances(node) if node in distances(other))


def group_nodes_by_label(labels_df):
    groups = defaultdict(set)
    for node, component in labels_df.select("node", "component").collect():
        groups[component].add(node)
    return {frozenset(group) for group in groups.values() if len(group) > 1}


def make_edges_df(spark):
    return frame(spark, "src string, dst string", EDGES)


def test_shortest_hops(spark, either_grouping):
    expected = [
        (src, dst, hops)
        for src in NODES
        for dst, hops in distances(src).items()
        if hops
    ]
    assert_rows(graph.shortest_hops(make_edges_df(spark)), expected)


def test_connected_components(spark):
    expected = {frozenset(distances(node, False)) for node in NODES}
    assert (
        group_nodes_by_label(graph.connected_components(make_edges_df(spark)))
        == expected
    )


def test_strongly_connected_components(spark):
    expected = {
        find_strong_component(node)
        for node in NODES
        if len(find_strong_component(node)) > 1
    }
    assert (
        group_nodes_by_label(graph.strongly_connected_components(make_edges_df(spark)))
        == expected
    )


def test_min_reachable_values(spark):
    rng = random.Random(4)
    values = {
        node: rng.choice([None] * 5 + [rng.randrange(1, 99)])
        for node in [*NODES, "alone"]
    } | {"chain70": 0}
    expected = [
        (
            node,
            min(
                (
                    values[other]
                    for other in distances(node)
                    if values[other] is not None
                ),
                default=None,
            ),
        )
        for node in values
    ]
    values_df = frame(spark, "node string, v int", values.items())
    assert_rows(graph.min_reachable_values(make_edges_df(spark), values_df), expected)


def test_longest_path_lengths(spark):
    @cache
    def get_longest_path_length(node):
        return max(
            (get_longest_path_length(dst) + 1 for src, dst in EDGES if src == node),
            default=0,
        )

    cycle_nodes = {node for node in NODES if len(find_strong_component(node)) > 1}
    expected = {
        (
            src,
            (
                None
                if cycle_nodes & distances(src).keys()
                else get_longest_path_length(src)
            ),
        )
        for src, _ in EDGES
    }
    assert_rows(graph.longest_path_lengths(make_edges_df(spark)), expected)


def test_chain_lengths(spark):
    positions = [(size, i) for size in (1, 2, 4, 5, 300) for i in range(1, size + 1)]
    edges_df = frame(
        spark,
        "src string, dst string",
        [(f"{size}.{i}", f"{size}.{i - 1}") for size, i in positions],
    )
    assert_rows(
        graph.chain_lengths(edges_df), [(f"{size}.{i}", i) for size, i in positions]
    )
    assert graph.chain_lengths(edges_df.limit(0)).isEmpty()


def test_count_reachable_nodes(spark, either_grouping):
    rng = random.Random(5)
    seeds = {f"g{n}": rng.sample([*NODES, "alone"], 3) for n in range(60)} | {
        "h": ["hub"],
        "a": ["alone"],
    }
    expected = [
        (group, len({node for seed in nodes for node in distances(seed)}))
        for group, nodes in seeds.items()
    ]
    seeds_df = frame(
        spark,
        "group string, node string",
        [(group, node) for group in seeds for node in seeds[group]],
    )
    assert_rows(reach.count_reachable_nodes(seeds_df, make_edges_df(spark)), expected)


@pytest.fixture
def stored_sizes(monkeypatch):
    """Record the row count of every materialized intermediate table."""
    row_counts = []

    def track_row_counts(store_fn):
        def store_and_count(*args):
            stored_df = store_fn(*args)
            row_counts.append(stored_df.count())
            return stored_df

        return store_and_count

    for module in (graph, reach):
        for name in ("materialize", "store_table"):
            monkeypatch.setattr(module, name, track_row_counts(getattr(module, name)))
    return row_counts


def test_count_reachable_nodes_does_not_materialize_transitive_closure(
    spark, stored_sizes
):
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(800)]
    edges += [(f"ring{n}", f"ring{(n + 1) % 500}") for n in range(500)]
    for hub in range(12):
        edges += [(f"in{hub}.{n}", f"hub{hub}") for n in range(100)]
        edges += [
            (f"hub{hub}", f"out{leaf_group % 12}.{n}")
            for n in range(100)
            for leaf_group in (hub, hub + 1)
        ]
    expected = [(f"chain{n}", 801 - n) for n in range(801)] + [
        (f"ring{n}", 500) for n in range(500)
    ]
    expected += [(f"in{hub}.{n}", 202) for hub in range(12) for n in range(100)]
    seeds_df = frame(
        spark, "group string, node string", [(node, node) for node, _ in expected]
    )
    assert_rows(
        reach.count_reachable_nodes(
            seeds_df, frame(spark, "src string, dst string", edges)
        ),
        expected,
    )
    assert max(stored_sizes) < 2 * len(edges)


def test_count_reachable_nodes_does_not_rematerialize_converged_groups(
    spark, stored_sizes
):
    # The hub is the parent of every step node in the spanning forest, so each step-to-step edge takes one iteration.
    edges = [("hub", f"step{n}") for n in range(6)] + [
        (f"step{n}", f"step{n + 1}") for n in range(5)
    ]
    shallow = [f"g{n}" for n in range(500)]
    seeds_df = frame(
        spark,
        "group string, node string",
        [("deep", "step0"), *[(group, "step5") for group in shallow]],
    )
    counts_df = reach.count_reachable_nodes(
        seeds_df, frame(spark, "src string, dst string", edges)
    )
    assert_rows(counts_df, [("deep", 6), *[(group, 1) for group in shallow]])
    assert sum(size >= len(shallow) for size in stored_sizes) == 2


def test_longest_path_lengths_handles_long_chains(spark):
    chain_df = spark.range(5000).selectExpr("id + 1 AS src", "id AS dst")
    assert graph.longest_path_lengths(chain_df).filter("length = node").count() == 5000
