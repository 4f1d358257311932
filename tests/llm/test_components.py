"""Test connected components against a reference label propagation implementation."""

from random import Random

from tests.llm.support import create_test_df
from tillroll.llm.components import connected_components


def reference_components(nodes, edges):
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_chain_star_and_random_graphs_match_reference_across_partitions(
    spark, session_settings
):
    session_settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "4",
        }
    )
    rng = Random(1)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(400, 600) if leaf != 500),
    ]
    edges += [tuple(rng.sample(range(1000, 1100), 2)) for _ in range(60)]
    ignored_edges = [edges[0], edges[0][::-1], (7000, 7000), (None, 3), (None, None)]
    actual = connected_components(
        create_test_df(spark, "a bigint, b bigint", edges + ignored_edges).select(
            "a", "b"
        )
    ).collect()
    assert sorted(actual) == sorted(
        reference_components({node for edge in edges for node in edge}, edges).items()
    )
