"""Tests for connected components and failure clustering."""

import random

import pyarrow as pa
import pytest

from tests.builders import failed_purchase, make_df, purchase
from tests.compare import assert_rows
from tillwatch.operators.clusters import connected_components, find_failure_clusters


def make_chain_edges(nodes):
    return list(zip(nodes, nodes[1:], strict=False))


RNG = random.Random(3)
GRAPHS = {
    "ordered chain": make_chain_edges(range(500)),
    "shuffled chain": make_chain_edges(RNG.sample(range(-250, 250), 500)),
    "hub with the highest id": [(999, node) for node in range(300)],
    "sparse": [tuple(RNG.sample(range(600), 2)) for _ in range(350)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_connected_components_match_set_union_reference(spark, name):
    component_by_node = {}
    for edge in GRAPHS[name]:
        merged = set(edge).union(*(component_by_node.get(node, ()) for node in edge))
        component_by_node |= dict.fromkeys(merged, merged)
    edges = [
        {"node": max(edge), "parent": min(edge)}
        for edge in set(map(frozenset, GRAPHS[name]))
    ]
    assert_rows(
        connected_components(spark.createDataFrame(pa.Table.from_pylist(edges))),
        [
            (node, min(members))
            for node, members in component_by_node.items()
            if node != min(members)
        ],
    )


def test_edges_require_non_null_keys_and_repeated_failures_without_success(spark):
    edges = [
        (1, 10),
        (2, 10),
        (2, 11),
        (3, 11),
        (10, 1),
        (5, 10),
        (None, 10),
        (7, None),
    ]
    rows = [failed_purchase(user=user, product=product) for user, product in edges] * 3
    rows += [failed_purchase(user=4, product=10)] * 2 + [
        purchase("Pending", user=4, product=10)
    ]
    rows += [
        purchase("Pending", user=1, product=10),
        purchase("Success", user=5, product=10),
    ]
    assert_rows(
        find_failure_clusters(make_df(spark, rows)),
        [(1, 1, 3, 2), (2, 1, 3, 2), (3, 1, 3, 2), (10, 10, 1, 1)],
    )
