import random

from tests.llm.made_up import reference_components
from topicloom.llm.components import connected_components


def test_components_match_reference_for_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(400)] + [
        (1000, leaf) for leaf in range(1001, 1500)
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ] * 2 + [(9000, 9000)]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    connected_nodes = {node for edge in edges if edge[0] != edge[1] for node in edge}
    assert reference_components(actual, actual.items()) == reference_components(
        connected_nodes, edges[:-1]
    )


def test_empty_edge_list_returns_no_components(spark):
    assert (
        connected_components(spark.createDataFrame([], "a long, b long")).collect()
        == []
    )
