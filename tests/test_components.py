"""Test connected components against a pure Python label propagation reference."""

import random

import pytest

from vesselflow.operators.components import connected_components

_RNG = random.Random(2)
_SHUFFLED_NODES = _RNG.sample(range(-150, 150), 300)

GRAPHS = {
    "empty": [],
    "long_chain": [(node, node + 1) for node in range(400)],
    "shuffled_chain": list(zip(_SHUFFLED_NODES, _SHUFFLED_NODES[1:])),
    "star_and_loops": [(500, node) for node in range(250)]
    + [(900, 900), (901, 901), (901, 901)],
    "sparse": [(_RNG.randrange(500), _RNG.randrange(500)) for _ in range(260)],
}


def reference_component_labels(edges: list[tuple[int, int]]) -> dict[int, int]:
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


@pytest.mark.parametrize("name", GRAPHS)
def test_components_match_reference_across_multiple_tasks(spark, name):
    edges_df = spark.createDataFrame(GRAPHS[name], "a long, b long")
    labels = (
        connected_components(edges_df, edges_per_task=100)
        .select("node", "component")
        .collect()
    )
    assert sorted(labels) == sorted(reference_component_labels(GRAPHS[name]).items())
