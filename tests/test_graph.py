"""Test connected components, PageRank and community detection against single-machine reference results."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from shoplens.graph.communities import WeightedGraph
from shoplens.graph.components import connected_components, assign_group_ids
from shoplens.graph.pagerank import pagerank
from shoplens.plans import browsing, browsing_sql
from tests.comparing import query, collect_rows

EDGES_SCHEMA = "a bigint, b bigint, weight bigint"


def reference_components(edges):
    components = {}
    for a, b, *_ in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components.update(dict.fromkeys(merged, merged))
    return components


def exact_pagerank(edges):
    nodes = sorted({node for source, target, _ in edges for node in (source, target)})
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        transitions[node_index[target], node_index[source]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions / transitions.sum(axis=0),
        np.full(len(nodes), 0.15),
    )
    return dict(zip(nodes, scores))


def modularity(edges, labels):
    total_weight = sum(weight for _, _, weight in edges)
    volumes = Counter()
    for a, b, weight in edges:
        volumes[labels[a]] += weight
        volumes[labels[b]] += weight
    internal_weight = sum(weight for a, b, weight in edges if labels[a] == labels[b])
    return internal_weight / total_weight - sum(
        (volume / (2 * total_weight)) ** 2 for volume in volumes.values()
    )


@pytest.mark.parametrize("links_per_batch", ["10000", "1"])
def test_connected_components_with_long_chain_hub_and_random_edges(
    frame, configure, links_per_batch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_batch})
    rng = random.Random(1)
    chain_edges = [(n, n + 1) for n in range(1000)]
    hub_edges = [(5000, n) for n in range(2000, 2500)]
    random_edges = [tuple(rng.sample(range(-300, 0), 2)) for _ in range(140)]
    edges = (
        chain_edges + hub_edges + hub_edges[:9] + random_edges + [(-(2**63), 2**63 - 1)]
    )
    actual_df = assign_group_ids(
        connected_components(
            frame("a bigint, b bigint", [*edges, (9000, 9000), (9001, None)])
        )
    )
    assert sorted(collect_rows(actual_df)) == sorted(
        (n, min(component), len(component))
        for n, component in reference_components(edges).items()
    )


def test_pagerank_with_dangling_nodes_and_slowly_converging_cycle(frame):
    edges = [
        (1, 2, 1),
        (2, 1, 1),
        *((n, 1, 3) for n in range(10, 40)),
        (10, 50, 1),
        (50, 51, 2),
        (50, 52, 5),
    ]
    scores = dict(
        collect_rows(
            pagerank(frame("source bigint, target bigint, weight bigint", edges))
        )
    )
    assert scores == pytest.approx(exact_pagerank(edges), rel=0.001)


def test_pagerank_converges_on_long_chain_downstream_of_hub(frame):
    edges = [
        *((n, n + 1, 1) for n in range(80)),
        (80, 20, 1),
        *((n, 0, 1) for n in range(100, 140)),
    ]
    scores = dict(
        collect_rows(
            pagerank(frame("source bigint, target bigint, weight bigint", edges))
        )
    )
    assert scores == pytest.approx(exact_pagerank(edges), rel=0.001)


def test_product_pagerank_is_within_tolerance(spark, data_dir):
    expected = exact_pagerank(query(data_dir, browsing_sql.PRODUCT_MOVES))
    assert dict(
        collect_rows(browsing.product_pagerank(spark, data_dir))
    ) == pytest.approx(expected, rel=0.001)


def test_community_detection_recovers_cliques_connected_by_hub(frame):
    cliques = [range(start, start + 6) for start in range(10, 90, 10)]
    edges = [
        (a, b, 2) for clique in cliques for a, b in itertools.combinations(clique, 2)
    ]
    edges += [(0, node, 5) for clique in cliques for node in clique]
    labels = dict(collect_rows(WeightedGraph(frame(EDGES_SCHEMA, edges)).communities()))
    assert all(len({labels[node] for node in clique}) == 1 for clique in cliques)
    assert len({labels[clique[0]] for clique in cliques}) == len(cliques)
