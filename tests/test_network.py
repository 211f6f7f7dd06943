"""Tests comparing the graph algorithms with reference implementations in plain Python."""

import heapq
import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import numpy as np
import pytest

from linepulse.operators import graphs
from linepulse.operators.betweenness import betweenness
from linepulse.plans.network import journeys, structure
from linepulse.storage.scratch import create_local_df
from tests.compare import run_statement, to_sorted_tuples


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir):
    return awkward_dir if request.param == "awkward" else f"{data_root}/sf0.01"


def load_weighted_links(data_dir, weight_col):
    return to_sorted_tuples(
        run_statement(data_dir, "station_links"),
        "from_station",
        "to_station",
        weight_col,
    )


def dijkstra(edges, origin):
    adjacency = defaultdict(list)
    for src, dst, cost in edges:
        adjacency[src].append((dst, cost))
    shortest_paths, queue = {}, [(0, 0, origin)]
    while queue:
        cost, num_edges, node = heapq.heappop(queue)
        if node not in shortest_paths:
            shortest_paths[node] = (cost, num_edges)
            for neighbour, edge_cost in adjacency[node]:
                heapq.heappush(queue, (cost + edge_cost, num_edges + 1, neighbour))
    return shortest_paths


def build_adjacency_matrix(edges):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] = weight
    return nodes, weights


def reference_betweenness(edges):
    """Compute exact betweenness, using adjacency matrix powers for distances and path counts."""
    nodes, weights = build_adjacency_matrix(edges)
    num_nodes = len(nodes)
    adjacency = ((weights + weights.T) > 0).astype(float)
    path_counts = np.eye(num_nodes)
    distance = np.where(np.eye(num_nodes), 0, np.inf)
    frontier, depth = np.eye(num_nodes), 0
    while frontier.any():
        depth += 1
        frontier = (frontier @ adjacency) * (path_counts == 0)
        path_counts += frontier
        distance[frontier > 0] = depth
    centrality = {}
    for v, node in enumerate(nodes):
        on_path = np.add.outer(distance[v], distance[v]) == distance
        path_fractions = (
            on_path
            * np.outer(path_counts[v], path_counts[v])
            / np.maximum(path_counts, 1)
        )
        path_fractions[v, :] = path_fractions[:, v] = 0
        centrality[node] = path_fractions.sum() / ((num_nodes - 1) * (num_nodes - 2))
    return centrality


def test_pagerank_matches_stationary_distribution(spark, data_dir):
    nodes, hops = build_adjacency_matrix(load_weighted_links(data_dir, "hops"))
    num_nodes = len(nodes)
    out_weights = hops.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, hops / np.maximum(out_weights, 1), 1 / num_nodes
    )
    exact = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * transition_matrix.T,
        np.full(num_nodes, 0.15 / num_nodes),
    )

    stations, scores, in_hops, out_hops = zip(
        *to_sorted_tuples(structure.station_pagerank(spark, data_dir))
    )
    assert list(stations) == nodes
    assert scores == pytest.approx(exact, rel=1e-3)
    assert sum(scores) == pytest.approx(1, abs=1e-9)
    assert (list(in_hops), list(out_hops)) == (
        list(hops.sum(axis=0)),
        list(hops.sum(axis=1)),
    )


def test_ride_times_match_dijkstra(spark, data_dir):
    out_hops = Counter()
    for station, _, hops in load_weighted_links(data_dir, "hops"):
        out_hops[station] += hops
    hub = min(out_hops, key=lambda station: (-out_hops[station], station))
    shortest_paths = dijkstra(load_weighted_links(data_dir, "median_ride"), hub)
    expected = sorted((station, hub, *path) for station, path in shortest_paths.items())
    assert to_sorted_tuples(journeys.fastest_ride_times(spark, data_dir)) == expected


def test_route_changes_match_all_pairs_dijkstra(spark, data_dir):
    route_stations = defaultdict(set)
    for route, station in to_sorted_tuples(
        run_statement(data_dir, "calls"), "route_id", "station_id"
    ):
        if route is not None:
            route_stations[route].add(station)
    transfer_edges = [
        (a, b, 1)
        for a, b in permutations(route_stations, 2)
        if route_stations[a] & route_stations[b]
    ]
    assert to_sorted_tuples(journeys.fewest_route_changes(spark, data_dir)) == sorted(
        (route, other, changes, len(route_stations[route] & route_stations[other]))
        for route in route_stations
        for other, (changes, _) in dijkstra(transfer_edges, route).items()
        if other != route
    )


def test_betweenness_is_exact_for_small_network(spark, data_dir):
    links = load_weighted_links(data_dir, "hops")
    rows = to_sorted_tuples(structure.station_betweenness_approx(spark, data_dir))
    assert {station: score for station, _, score in rows} == pytest.approx(
        reference_betweenness(links)
    )
    undirected_edges = {frozenset(link[:2]) for link in links}
    degree = Counter(station for edge in undirected_edges for station in edge)
    assert {station: neighbours for station, neighbours, _ in rows} == degree
    assert all(score == 0 for _, neighbours, score in rows if neighbours == 1)


def test_sampled_betweenness_is_within_error_bound(spark):
    rng = random.Random(3)
    pairs = [
        (node, rng.randrange(1 + node // 20))
        for node in range(1, 400)
        for _ in range(2)
    ]
    edges = create_local_df(spark, [*pairs, (500, 501)], "src int, dst int")
    exact = reference_betweenness([(*pair, 1) for pair in [*pairs, (500, 501)]])
    for max_error, tolerance in ((0.2, 0.2), (0.03, 1e-9)):
        scores_df = betweenness(edges, max_error)
        assert dict(
            to_sorted_tuples(scores_df, "node", "betweenness")
        ) == pytest.approx(exact, abs=tolerance)


def test_connected_components_handle_long_chains_with_random_node_ids(spark):
    nodes = random.Random(5).sample(range(600), 600)
    chains = [nodes[:500], nodes[500:598], nodes[598:]]
    edges = [pair for chain in chains for pair in pairwise(chain)] + [(700, 700)]
    components_df = graphs.connected_components(
        create_local_df(spark, edges, "src int, dst int")
    )
    assert to_sorted_tuples(components_df) == sorted(
        (node, min(chain)) for chain in chains for node in chain
    )


def test_shortest_paths_break_cost_ties_by_fewest_edges(spark):
    chain = [("a", "b", 1), ("b", "c", 1), ("c", "d", 1)]
    edges = [*chain, ("a", "c", 2), ("a", "d", 9), ("e", "a", 1)]
    paths_df = graphs.shortest_paths(
        create_local_df(spark, edges, "src string, dst string, cost int"),
        create_local_df(spark, [("a",), ("z",)], "origin string"),
    )
    expected = [("a", "a", 0, 0), ("a", "b", 1, 1), ("a", "c", 2, 1), ("a", "d", 3, 2)]
    assert to_sorted_tuples(paths_df) == [*expected, ("z", "z", 0, 0)]


@pytest.mark.parametrize(
    "query",
    [
        structure.station_pagerank,
        structure.station_betweenness_approx,
        journeys.fastest_ride_times,
        journeys.fewest_route_changes,
    ],
)
def test_empty_network_returns_no_rows(spark, empty_dir, query):
    assert to_sorted_tuples(query(spark, empty_dir)) == []
