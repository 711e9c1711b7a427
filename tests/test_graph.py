"""Tests for the graph algorithms against brute force, including long chains and hub nodes."""

import random
import re

import numpy as np
import pytest

from keelwatch.operators import graph
from keelwatch.queries.operations import sailing_overflow_rank
from tests.helpers import (
    row_multiset,
    make_df,
    append_file,
    plan_of,
    shipment,
    written_plans,
)

EDGE_SCHEMA = "src long, dst long"


def random_edges(num_nodes: int, num_edges: int) -> list[tuple[int, int]]:
    randrange = random.Random(num_nodes).randrange
    return [(randrange(num_nodes), randrange(num_nodes)) for _ in range(num_edges)]


def exact_page_rank(edges: list[tuple]) -> dict:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        adjacency[nodes.index(dst), nodes.index(src)] += weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def test_connected_components_handles_long_chain_hub_and_random_edges(spark):
    chain = [(n, n + 1) for n in range(1000, 1300)]
    hub = [(n, 2000) for n in range(2001, 2200)]
    edges = random_edges(150, 90) + chain + hub + [(5000, 5000)]
    expected: list[set] = []
    for edge in (set(edge) for edge in edges if edge[0] != edge[1]):
        merged = edge.union(*(group for group in expected if group & edge))
        expected = [group for group in expected if not group & edge] + [merged]

    actual: dict[int, set] = {}
    for node, component in graph.connected_components(
        make_df(spark, EDGE_SCHEMA, edges)
    ).collect():
        actual.setdefault(component, set()).add(node)
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_shortest_path_lengths_match_breadth_first_search(spark):
    edges = random_edges(25, 35) + [(n, n + 1) for n in range(24, 40)]
    expected = []
    for start in range(41):
        visited, frontier, hops = {start}, {start}, 0
        while frontier := {dst for src, dst in edges if src in frontier} - visited:
            visited, hops = visited | frontier, hops + 1
            expected += [(start, node, hops) for node in frontier]
    assert row_multiset(
        graph.shortest_path_lengths(make_df(spark, EDGE_SCHEMA, edges))
    ) == row_multiset(expected)


def test_longest_path_has_no_depth_limit(spark):
    edges = [(a, b) for a, b in random_edges(60, 90) if a < b] + [
        (n, n + 1) for n in range(20, 38)
    ]
    expected = {node: (node, 0, node) for edge in edges for node in edge}
    for src, dst in sorted(edges):
        (_, src_depth, src_min_node), (_, dst_depth, dst_min_node) = (
            expected[src],
            expected[dst],
        )
        expected[dst] = (
            dst,
            max(src_depth + 1, dst_depth),
            min(src_min_node, dst_min_node),
        )
    assert row_multiset(
        graph.longest_path_lengths(make_df(spark, EDGE_SCHEMA, edges), "node")
    ) == row_multiset(expected.values())


def test_longest_path_rejects_cyclic_graph(spark):
    with pytest.raises(ValueError, match="cycle"):
        graph.longest_path_lengths(
            make_df(spark, EDGE_SCHEMA, [(1, 2), (2, 1)]), "node"
        )


def test_longest_path_propagates_only_changed_nodes(spark, monkeypatch):
    frontier_sizes = []
    original_join_on = graph.join_on

    def count_and_join(edges_df, frontier_df, keys):
        frontier_sizes.append(frontier_df.count())
        return original_join_on(edges_df, frontier_df, keys)

    monkeypatch.setattr(graph, "join_on", count_and_join)
    isolated_edges = [(n, n + 100) for n in range(10, 60)]
    graph.longest_path_lengths(
        make_df(spark, EDGE_SCHEMA, [(1, 2), (2, 3), (3, 4), *isolated_edges]), "node"
    )
    assert frontier_sizes == [104, 53, 2, 1]


def test_page_rank_stops_at_convergence_without_reshuffling_edges(spark):
    edges = [(1, 2, 1), (2, 3, 1)]
    with written_plans() as plans:
        scores_df = graph.page_rank(
            make_df(spark, f"{EDGE_SCHEMA}, weight long", edges)
        )
    assert dict(scores_df.collect()) == pytest.approx(exact_page_rank(edges))
    iteration_plans = [plan for plan in plans if "InMemoryTableScan" in plan]
    assert len(iteration_plans) == 2
    assert not re.search(
        r"Exchange .*\n(.*Filter .*\n)?.*InMemoryTableScan", iteration_plans[-1]
    )


def test_page_rank_accelerates_convergence_when_scores_oscillate_in_spider_trap(spark):
    edges = [(1, 2, 1), (2, 3, 1), (3, 2, 1)]
    with written_plans() as plans:
        scores_df = graph.page_rank(
            make_df(spark, f"{EDGE_SCHEMA}, weight long", edges)
        )
    assert dict(scores_df.collect()) == pytest.approx(exact_page_rank(edges), rel=1e-8)
    assert sum("InMemoryTableScan" in plan for plan in plans) <= 5


def test_page_rank_does_not_broadcast_tables(spark, tmp_path):
    polls = [shipment("EM1", cycle_id, voyage=str(cycle_id)) for cycle_id in range(3)]
    append_file(tmp_path, "shipment_snapshots", polls)
    with written_plans() as plans:
        ranked_df = sailing_overflow_rank(spark, str(tmp_path))
    # Skip the first plan, which broadcasts the poll calendar to build the edges.
    assert len(plans) > 4
    assert not any(
        "BroadcastExchange" in plan for plan in [*plans[1:], plan_of(ranked_df)]
    )


def test_page_rank_of_empty_graph_is_empty(spark):
    assert graph.page_rank(make_df(spark, f"{EDGE_SCHEMA}, weight long")).isEmpty()


def test_page_rank_matches_exact_solution(spark):
    spider_traps = [
        (0, 100),
        (100, 101),
        (101, 100),
        (1, 200),
        (200, 201),
        (201, 202),
        (202, 200),
    ]
    edges = [
        (src, dst, 1 + src % 3) for src, dst in set(random_edges(40, 50) + spider_traps)
    ]
    scores_df = graph.page_rank(
        make_df(spark, f"{EDGE_SCHEMA}, weight long", edges), links_per_lane=3
    )
    assert dict(scores_df.collect()) == pytest.approx(exact_page_rank(edges), rel=1e-8)


def test_overflow_rank_uses_moves_between_non_null_sailings(spark, tmp_path):
    voyages = {"EM1": ["1", "2", "1"], "EM2": ["1", "2", "3"], "EM3": ["4", None, "5"]}
    polls = [
        shipment(code, cycle_id, voyage=voyage)
        for code, voyage_history in voyages.items()
        for cycle_id, voyage in enumerate(voyage_history)
    ]
    polls_with_gap = [shipment("EM4", 0, voyage="6"), shipment("EM4", 2, voyage="7")]
    append_file(tmp_path, "shipment_snapshots", polls + polls + polls_with_gap)

    ranked_df = sailing_overflow_rank(spark, str(tmp_path))
    expected_moves = [("1", 1, 2), ("2", 2, 2), ("3", 1, 0)]
    assert row_multiset(ranked_df, "voyage", "moves_in", "moves_out") == row_multiset(
        expected_moves
    )
    expected_scores = exact_page_rank([("1", "2", 2), ("2", "1", 1), ("2", "3", 1)])
    assert dict(ranked_df.select("voyage", "score").collect()) == pytest.approx(
        expected_scores, rel=1e-8
    )
