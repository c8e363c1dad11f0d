"""Test the graph algorithms against brute-force results on worst-case topologies."""

import random

import numpy as np
import pytest

from postlens.operators import graphs
from tests.helpers import assert_same_rows, make_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def find_root(parents, node):
    visited = {node}
    while parents[node] in parents:
        node = parents[node]
        if node in visited:
            return None, None, "cycle"
        visited.add(node)
    return node, len(visited) - 1, "complete" if parents[node] is None else "cut"


def build_parent_chain(first_node, length, end):
    return {
        first_node: end,
        **{node + 1: node for node in range(first_node, first_node + length)},
    }


@pytest.mark.parametrize(
    "parents",
    [
        pytest.param(build_parent_chain(0, 31, end=-1), id="a cut chain alone"),
        pytest.param(build_parent_chain(0, 7, end=7), id="a cycle alone"),
        pytest.param(
            {
                **build_parent_chain(0, 70, end=None),
                **build_parent_chain(100, 3, end=-1),
                **build_parent_chain(200, 40, end=204),
                **build_parent_chain(300, 2, end=300),
                **dict.fromkeys(range(1000, 2500), 5),
            },
            id="chains, cycles with tails and a hub",
        ),
    ],
)
def test_trace_roots_matches_brute_force(spark, parents):
    roots_df = graphs.trace_roots(
        make_df(spark, parents.items(), "id BIGINT, parent BIGINT")
    )
    assert_same_rows(
        collect_sorted_rows(roots_df),
        [(node, *find_root(parents, node)) for node in parents],
    )


def test_connected_components_on_long_path_star_and_ring(spark):
    path = random.Random(0).sample(range(200), 200)
    ring = [302, 300, 304, 301, 303]
    star = range(1000, 2500)
    pairs = [
        *zip(path, path[1:]),
        *zip(ring, [*ring[1:], ring[0]]),
        *((n, 9999) for n in star),
    ]
    edges = make_df(
        spark, [(max(pair), min(pair)) for pair in pairs], "high BIGINT, low BIGINT"
    )

    expected = [
        (node, min(component))
        for component in (path, ring, [*star, 9999])
        for node in component
    ]
    assert_same_rows(collect_sorted_rows(graphs.connected_components(edges)), expected)


def test_page_rank_matches_dense_power_iteration(spark):
    rng, num_nodes = random.Random(0), 1300
    weights = np.zeros((num_nodes, num_nodes))
    weights[0, 1:] = 1
    for _ in range(900):
        weights[tuple(rng.sample(range(num_nodes), 2))] = rng.randrange(1, 5)

    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / out_weights.clip(1), 1 / num_nodes
    )
    ranks = np.full(num_nodes, 1 / num_nodes)
    for _ in range(5):
        ranks = 0.15 / num_nodes + 0.85 * ranks @ transition_matrix

    edges = [
        (int(src), int(dst), int(weights[src, dst]))
        for src, dst in np.argwhere(weights)
    ]
    ranks_df = graphs.page_rank(
        make_df(spark, edges, "source BIGINT, target BIGINT, weight BIGINT"), 5
    )
    assert_same_rows(
        collect_sorted_rows(ranks_df),
        list(zip(range(num_nodes), ranks, weights.sum(axis=0))),
    )
